"""15-minute metrics, gaps and the alert run window."""

import datetime as dt

from feedpulse.operators import intervals as I
from feedpulse.operators.detectors import latest_alerts
from tests.fixtures import feed_df, messages_df


def test_bucket_with_likes_and_no_views_has_null_ctr(spark):
    feed = feed_df(spark, [(1, 10, "like", "2024-01-08 10:01:00", 1, 20, "iOS", "ads")])
    row = I.feed_interval_metrics(feed).first()
    assert (row["views"], row["likes"], row["ctr"]) == (0, 1, None)


def test_bucket_missing_from_one_log_is_absent_and_listed_as_a_gap(spark):
    feed = feed_df(spark, [
        (1, 10, "view", "2024-01-08 10:01:00", 1, 20, "iOS", "ads"),
        (1, 10, "view", "2024-01-08 10:31:00", 1, 20, "iOS", "ads"),
    ])
    messages = messages_df(spark, [(2, 1, "2024-01-08 10:02:00"), (2, 1, "2024-01-08 10:32:00")])
    both = {r["ts"] for r in I.interval_metrics_history(feed, messages).collect()}
    assert both == {dt.datetime(2024, 1, 8, 10, 0), dt.datetime(2024, 1, 8, 10, 30)}
    gaps = [tuple(r) for r in I.interval_gaps(feed, messages).collect()]
    assert gaps == [(dt.datetime(2024, 1, 8, 10, 15), 0, 0)]


def test_alert_window_excludes_the_open_bucket(spark):
    feed = feed_df(spark, [
        (1, 10, "view", "2024-01-07 23:59:59", 1, 20, "iOS", "ads"),
        (1, 10, "view", "2024-01-08 00:00:00", 1, 20, "iOS", "ads"),
        (1, 10, "view", "2024-01-09 14:14:59", 1, 20, "iOS", "ads"),
        (1, 10, "view", "2024-01-09 14:15:00", 1, 20, "iOS", "ads"),
    ])
    messages = messages_df(spark, [
        (2, 1, "2024-01-08 00:01:00"), (2, 1, "2024-01-09 14:01:00"), (2, 1, "2024-01-09 14:16:00"),
    ])
    got = {r["ts"] for r in I.interval_metrics(feed, messages, "2024-01-09 14:20:00").collect()}
    assert got == {dt.datetime(2024, 1, 8, 0, 0), dt.datetime(2024, 1, 9, 14, 0)}


def test_empty_series_raises_no_alert(spark):
    empty = spark.createDataFrame([], "metric string, ts timestamp, value double")
    assert latest_alerts(empty).count() == 0


def test_long_form_has_six_rows_per_bucket(spark, sf0001):
    from feedpulse.sources.tables import read_feed_actions, read_message_actions

    wide = I.interval_metrics_history(read_feed_actions(spark, sf0001), read_message_actions(spark, sf0001))
    assert I.to_long(wide).count() == 6 * wide.count()
