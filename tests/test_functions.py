"""Column helpers: rounding, ratios and changes."""

import datetime as dt


from feedpulse.functions.columns import alert_deviation, pct_change, quarter_hour, round_half_even, safe_ratio


def test_round_half_even_on_binary_doubles(spark):
    df = spark.createDataFrame([(1.015,), (0.575,), (0.545,), (2.5,), (-0.001,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [1.01, 0.57, 0.55, 2.5, 0.0]
    assert str(got[-1]) == "0.0"  # no negative zero


def test_safe_ratio_and_changes(spark):
    df = spark.createDataFrame([(1, 0), (1, 4), (None, 2), (5, 4)], "a long, b long")
    got = df.select(
        safe_ratio("a", "b").alias("r"), pct_change("a", "b").alias("p"), alert_deviation("a", "b").alias("d")
    ).collect()
    assert [tuple(r) for r in got] == [
        (None, None, None),
        (0.25, -75.0, 75.0),
        (None, None, None),
        (1.25, 25.0, -25.0),
    ]


def test_quarter_hour_buckets(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 14, 59),), (dt.datetime(2024, 1, 1, 10, 15, 0),)], "t timestamp"
    )
    got = [r[0] for r in df.select(quarter_hour("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 10, 15)]
