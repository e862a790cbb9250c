"""Detector bands and verdicts on small hand-checked series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.operators.detectors import alert_backtest, alert_incidents, band_history, iqr_bands, latest_alerts, sigma_bands

# (name, metric, values, iqr_low, iqr_up, sigma_low, sigma_up, iqr_fires, sigma_fires, alert)
CASES = [
    ("flat", "views", [10, 10, 10, 10, 10, 10, 10], 10, 10, 10, 10, False, False, False),
    ("spike", "views", [10, 10, 10, 10, 10, 10, 20], 10, 10, 6.195, 15.139, True, True, True),
    ("drop", "views", [100, 102, 98, 101, 99, 100, 40], 92.667, 106.667, 66.072, 125.662, True, True, True),
    ("near miss", "views", [100, 102, 98, 101, 99, 100, 106], 93, 107, 93.99, 106.543, False, False, False),
    ("iqr only", "views", [10, 10, 10, 10, 20], 10, 10, -1.416, 25.416, True, False, False),
    ("on the fence", "views", [90, 110, 90, 110, 90, 110, 170], 30, 170, 49.894, 159.439, False, True, False),
    ("too short", "views", [10, 10, 10, 20], None, None, None, None, False, False, False),
    ("from zero", "views", [0, 0, 0, 0, 0, 0, 5], 0, 0, -1.903, 2.569, True, True, True),
    ("ctr", "ctr", [0.25] * 8 + [0.5], 0.25, 0.25, 0.184, 0.337, True, True, True),
]


def _series(spark, metric, values):
    start = dt.datetime(2024, 1, 1)
    rows = [(metric, start + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, ts timestamp, value double")


def _close(a, b):
    if b is None:
        return a is None
    return a is not None and abs(a - b) < 1e-3


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_trailing_bands_at_last_row(spark, case):
    name, metric, values, il, iu, sl, su, iqr_f, sig_f, alert = case
    series = _series(spark, metric, values)
    bands = band_history(series, centered=False).orderBy(F.col("ts").desc()).first()
    assert _close(bands["iqr_low"], il) and _close(bands["iqr_up"], iu), bands
    assert _close(bands["sigma_low"], sl) and _close(bands["sigma_up"], su), bands
    fired = latest_alerts(series).collect()
    assert (len(fired) == 1) == alert


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_single_detector_flags(spark, case):
    name, metric, values, il, iu, sl, su, iqr_f, sig_f, alert = case
    series = _series(spark, metric, values)
    iqr_last = iqr_bands(series, centered=False).orderBy(F.col("ts").desc()).first()
    sig_last = sigma_bands(series, centered=False).orderBy(F.col("ts").desc()).first()
    assert iqr_last["is_outlier"] == iqr_f
    assert sig_last["is_outlier"] == sig_f


def test_deviation_sign_and_nulls(spark):
    spike = latest_alerts(_series(spark, "views", [10, 10, 10, 10, 10, 10, 20])).first()
    assert spike["deviation_pct"] == -100.0
    drop = latest_alerts(_series(spark, "views", [100, 102, 98, 101, 99, 100, 40])).first()
    assert drop["deviation_pct"] == 60.0
    zero = latest_alerts(_series(spark, "views", [0, 0, 0, 0, 0, 0, 5])).first()
    assert zero["deviation_pct"] is None


def test_backtest_last_row_matches_live_verdict(spark):
    values = [100, 102, 98, 101, 99, 100, 40, 100, 101, 250, 99, 100]
    series = _series(spark, "views", values)
    replay = {r["ts"] for r in alert_backtest(series).collect()}
    for cut in range(1, len(values) + 1):
        prefix = _series(spark, "views", values[:cut])
        live = latest_alerts(prefix).collect()
        last_ts = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=15 * (cut - 1))
        assert (len(live) == 1) == (last_ts in replay)


def test_centred_smoothing_uses_rows_on_both_sides(spark):
    series = _series(spark, "views", [10, 10, 10, 10, 10, 10, 20, 10, 10])
    centred = sigma_bands(series).orderBy("ts").collect()
    trailing = sigma_bands(series, centered=False).orderBy("ts").collect()
    # The sixth row's centred band also averages the next rows' raw bands, one of
    # which holds the spike; its trailing band does not.
    assert centred[5]["up"] > 10
    assert trailing[5]["up"] == 10


def test_null_value_never_alerts(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("views", start + dt.timedelta(minutes=15 * i), 10.0) for i in range(6)]
    rows.append(("views", start + dt.timedelta(minutes=90), None))
    series = spark.createDataFrame(rows, "metric string, ts timestamp, value double")
    assert latest_alerts(series).count() == 0
    assert iqr_bands(series).where("is_outlier").count() == 0


def test_incidents_merge_consecutive_firing_rows(spark, sf0001):
    from feedpulse.operators.intervals import interval_metrics_history, to_long
    from feedpulse.sources.tables import read_feed_actions, read_message_actions

    series = to_long(interval_metrics_history(read_feed_actions(spark, sf0001), read_message_actions(spark, sf0001)))
    positions = {}
    for r in series.select("metric", "ts").collect():
        positions.setdefault(r["metric"], []).append(r["ts"])
    firing = {}
    for r in alert_backtest(series).collect():
        firing.setdefault(r["metric"], set()).add(r["ts"])
    expected = []
    for metric, stamps in positions.items():
        run = []
        for t in sorted(stamps) + [None]:
            if t is not None and t in firing.get(metric, ()):
                run.append(t)
            elif run:
                expected.append((metric, run[0], run[-1], len(run)))
                run = []
    got = [(r["metric"], r["start_ts"], r["end_ts"], r["buckets"]) for r in alert_incidents(series).collect()]
    assert sorted(got) == sorted(expected)
    assert sum(e[3] for e in expected) == alert_backtest(series).count()
