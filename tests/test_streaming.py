"""Streaming jobs against their batch twins, with late rows and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from feedpulse.operators import detectors as D
from feedpulse.operators import intervals as I
from feedpulse.operators import kpis as K
from feedpulse.sinks import tables
from feedpulse.sources.ingest import dedup_metric_points
from feedpulse.sources.schemas import FEED_ACTIONS_SCHEMA, MESSAGE_ACTIONS_SCHEMA, METRIC_POINTS_SCHEMA
from feedpulse.sources.tables import read_feed_actions, read_message_actions, read_metric_points
from feedpulse.streaming import daily, intervals, metric_points
from feedpulse.streaming.runtime import read_stream, run_to_end
from feedpulse.plans import streaming_jobs
from tests.fixtures import feed_df, messages_df


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is not None, str(v)) for v in row])


def _split(src: str, dest_dir: str, name: str, parts: int) -> list[str]:
    """Cut a Parquet table into ``parts`` files in stored (arrival) order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(all_parts: list[str], visible_dir: str, upto: int) -> None:
    os.makedirs(visible_dir, exist_ok=True)
    for p in all_parts[:upto]:
        target = os.path.join(visible_dir, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_daily_kpis_stream_counts_late_rows_and_drops_too_late_ones(spark):
    work = tempfile.mkdtemp(prefix="stream-kpis-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    batches = [
        [(1, 1, "view", "2024-01-01 10:00:00", 1, 20, "iOS", "ads"), (2, 1, "like", "2024-01-03 10:00:00", 1, 20, "iOS", "ads")],
        [(1, 1, "view", "2024-01-10 10:00:00", 1, 20, "iOS", "ads"), (3, 1, "view", "2024-01-07 10:00:00", 1, 20, "iOS", "ads")],
        # Eight days late: beyond the four-day allowance, dropped.  Two days and 3 d 23 h late: counted.
        [(5, 1, "view", "2024-01-06 11:00:00", 1, 20, "iOS", "ads"), (4, 1, "view", "2024-01-02 10:00:00", 1, 20, "iOS", "ads"), (4, 1, "view", "2024-01-08 10:00:00", 1, 20, "iOS", "ads")],
    ]
    out = os.path.join(work, "out")
    for i, rows in enumerate(batches):
        feed_df(spark, rows).coalesce(1).write.parquet(os.path.join(inbox, f"part-{i}"))
        stream = spark.readStream.schema(FEED_ACTIONS_SCHEMA).option("recursiveFileLookup", "true").parquet(inbox)
        run_to_end(daily.start_feed_daily_kpis(stream, out))
    kept = [r for b in batches for r in b if r[3] != "2024-01-02 10:00:00"]
    expected = K.feed_kpis(feed_df(spark, kept))
    assert _sorted(daily.read_feed_daily_kpis(spark, out)) == _sorted(expected)


def test_interval_stream_counts_rows_almost_four_days_late_and_a_lagging_log(spark):
    work = tempfile.mkdtemp(prefix="stream-late-")
    feed_rows = [
        [(1, 1, "view", "2024-01-10 10:00:00", 1, 20, "iOS", "ads")],
        [(2, 1, "view", "2024-01-10 10:14:00", 1, 20, "iOS", "ads")],
        # 3 d 23 h 58 min after the newest feed row.
        [(3, 1, "view", "2024-01-06 10:16:00", 1, 20, "iOS", "ads")],
    ]
    # The messenger log lags the feed by more than the allowed lateness.
    message_rows = [[(1, 2, "2024-01-02 10:00:00")], [(2, 1, "2024-01-06 10:20:00")], [(1, 2, "2024-01-10 10:05:00")]]
    for i, (feed, messages) in enumerate(zip(feed_rows, message_rows)):
        feed_df(spark, feed).coalesce(1).write.parquet(os.path.join(work, "feed", f"part-{i}"))
        messages_df(spark, messages).coalesce(1).write.parquet(os.path.join(work, "messages", f"part-{i}"))

        def stream(schema, name):
            return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(os.path.join(work, name))

        run_to_end([intervals.start_interval_metrics(
            stream(FEED_ACTIONS_SCHEMA, "feed"), stream(MESSAGE_ACTIONS_SCHEMA, "messages"), os.path.join(work, "out")
        )])
    expected = I.interval_metrics_history(feed_df(spark, sum(feed_rows, [])), messages_df(spark, sum(message_rows, [])))
    got = intervals.read_interval_metrics(spark, os.path.join(work, "out"))
    assert _sorted(got) == _sorted(expected) and got.count() == 2


def test_interval_stream_keeps_users_in_its_table_not_in_memory(spark, sf0001):
    feed = read_stream(spark, sf0001, "feed_actions", FEED_ACTIONS_SCHEMA)
    messages = read_stream(spark, sf0001, "message_actions", MESSAGE_ACTIONS_SCHEMA)
    query = intervals.start_interval_metrics(feed, messages, tempfile.mkdtemp(prefix="stream-state-") + "/out")
    run_to_end([query])
    assert query.lastProgress["numInputRows"] > 0 and not query.lastProgress["stateOperators"]


@pytest.fixture(scope="module")
def split_logs(sf0001):
    work = tempfile.mkdtemp(prefix="stream-logs-")
    parts = {
        "feed_actions": _split(os.path.join(sf0001, "feed_actions.parquet"), work, "feed_actions", 3),
        "message_actions": _split(os.path.join(sf0001, "message_actions.parquet"), work, "message_actions", 3),
        "metric_points": _split(os.path.join(sf0001, "metric_points.parquet"), work, "metric_points", 3),
    }
    return parts


def _run_in_two_steps(spark, split_logs, tables, job):
    """Run ``job(tables_dir, drain)`` on two thirds of the files, then on all of them."""
    work = tempfile.mkdtemp(prefix="stream-run-")
    tables_dir = os.path.join(work, "tables")
    out = os.path.join(work, "out")
    for upto, drain in ((2, False), (3, True)):
        for t in tables:
            _stage(split_logs[t], os.path.join(tables_dir, t), upto)
        result = job(tables_dir, out, drain)
    return result


def test_stream_alerts_after_restart_equal_the_batch_replay(spark, sf0001, split_logs):
    result = _run_in_two_steps(
        spark, split_logs, ["feed_actions", "message_actions"],
        lambda d, out, drain: streaming_jobs.streaming_alerts(spark, d, out, drain=drain),
    )
    feed, messages = read_feed_actions(spark, sf0001), read_message_actions(spark, sf0001)
    expected = D.alert_backtest(I.to_long(I.interval_metrics_history(feed, messages)))
    assert _sorted(result.drop("message")) == _sorted(expected.select("ts", "metric", "value", "deviation_pct"))


def test_stream_interval_metrics_after_restart_equal_batch(spark, sf0001, split_logs):
    result = _run_in_two_steps(
        spark, split_logs, ["feed_actions", "message_actions"],
        lambda d, out, drain: streaming_jobs.streaming_interval_metrics(spark, d, out),
    )
    expected = I.interval_metrics_history(read_feed_actions(spark, sf0001), read_message_actions(spark, sf0001))
    assert _sorted(result) == _sorted(expected)


def test_stream_segment_alerts_after_restart_equal_the_batch_replay(spark, sf0001, split_logs):
    _check_segment_alerts(spark, sf0001, split_logs)


def test_stream_segment_alerts_are_the_same_when_many_tasks_merge_a_date(spark, sf0001, split_logs, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 500)
    _check_segment_alerts(spark, sf0001, split_logs)


def _check_segment_alerts(spark, sf0001, split_logs):
    result = _run_in_two_steps(
        spark, split_logs, ["metric_points"],
        lambda d, out, drain: streaming_jobs.streaming_segment_alerts(spark, d, out, drain=drain),
    )
    series = dedup_metric_points(read_metric_points(spark, sf0001)).drop("points")
    expected = D.alert_backtest(series, ("metric", "segment"))
    assert _sorted(result) == _sorted(expected.select("metric", "segment", "ts", "value", "deviation_pct"))


def test_stream_app_dau_and_first_seen_after_restart(spark, sf0001, split_logs):
    def job(d, out, drain):
        feed = read_stream(spark, d, "feed_actions", FEED_ACTIONS_SCHEMA)
        messages = read_stream(spark, d, "message_actions", MESSAGE_ACTIONS_SCHEMA)
        run_to_end([daily.start_app_dau(feed, messages, out), daily.start_user_first_seen(feed, out)])
        return daily.read_app_dau(spark, out), daily.read_user_first_seen(spark, out)

    dau, first = _run_in_two_steps(spark, split_logs, ["feed_actions", "message_actions"], job)
    feed, messages = read_feed_actions(spark, sf0001), read_message_actions(spark, sf0001)
    expected = K.app_dau_and_overlap(feed, messages)
    assert _sorted(dau) == _sorted(expected.select("date", "dau", "feed_only", "messenger_only", "both_products"))
    assert _sorted(first) == _sorted(K.user_first_seen(feed).drop("rows"))


def test_metric_points_upsert_replay_changes_nothing(spark, sf0001, split_logs):
    def job(d, out, drain):
        points = read_stream(spark, d, "metric_points", METRIC_POINTS_SCHEMA)
        run_to_end([metric_points.start_metric_points_upsert(points, out)])
        return metric_points.read_series(spark, out)

    result = _run_in_two_steps(spark, split_logs, ["metric_points"], job)
    expected = dedup_metric_points(read_metric_points(spark, sf0001)).drop("points")
    assert _sorted(result) == _sorted(expected)
