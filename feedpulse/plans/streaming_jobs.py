"""Streaming jobs run over the logs read as streams, to the end of the available input.

Each job starts its streams with an ``availableNow`` trigger in a fresh folder
under the shared working folder, waits until they have consumed everything, and
returns the table they maintain. In production the same functions run with a
processing-time trigger against folders that keep receiving files, and the
checkpoints let a restarted job continue where it stopped.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators.intervals import to_long
from feedpulse.plans.alert_jobs import SEGMENT_KEYS, alert_message
from feedpulse.session import new_workspace
from feedpulse.sources.schemas import FEED_ACTIONS_SCHEMA, MESSAGE_ACTIONS_SCHEMA, METRIC_POINTS_SCHEMA
from feedpulse.streaming import daily, intervals, metric_points
from feedpulse.streaming.alerts import AlertState, judge_closed
from feedpulse.streaming.runtime import read_stream, run_to_end

LATENESS = dt.timedelta(days=4)


def _feed(spark, tables_dir):
    return read_stream(spark, tables_dir, "feed_actions", FEED_ACTIONS_SCHEMA)


def _messages(spark, tables_dir):
    return read_stream(spark, tables_dir, "message_actions", MESSAGE_ACTIONS_SCHEMA)


def streaming_interval_metrics(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    run_to_end([intervals.start_interval_metrics(_feed(spark, tables_dir), _messages(spark, tables_dir), out_dir)])
    return intervals.read_interval_metrics(spark, out_dir)


def streaming_alerts(spark: SparkSession, tables_dir: str, out_dir: str, drain: bool = False) -> DataFrame:
    """Keep the bucket table current, then judge every bucket closed since the last run.

    Set ``drain`` only when the logs have ended and no row will follow.
    """
    table = streaming_interval_metrics(spark, tables_dir, out_dir)
    state = AlertState(spark, os.path.join(out_dir, "alerting"), ["metric"])
    judge_closed(state, to_long(table), LATENESS, drain=drain)
    return state.alerts().select("ts", "metric", "value", "deviation_pct", alert_message().alias("message"))


def streaming_segment_alerts(spark: SparkSession, tables_dir: str, out_dir: str, drain: bool = False) -> DataFrame:
    """Merge arriving points into the series table, then judge every closed point.

    Set ``drain`` only when the input has ended and no point will follow.
    """
    points = read_stream(spark, tables_dir, "metric_points", METRIC_POINTS_SCHEMA)
    run_to_end([metric_points.start_metric_points_upsert(points, out_dir)])
    state = AlertState(spark, os.path.join(out_dir, "alerting"), list(SEGMENT_KEYS))
    series = metric_points.read_series(spark, out_dir, with_date=True)
    judge_closed(state, series, LATENESS, drain=drain, date_column="event_date")
    return state.alerts()


def run_streaming_interval_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming_interval_metrics(spark, tables_dir, new_workspace(spark, "streaming_interval_metrics"))


def run_streaming_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming_alerts(spark, tables_dir, new_workspace(spark, "streaming_alerts"), drain=True)


def run_streaming_feed_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_workspace(spark, "streaming_feed_daily_kpis")
    run_to_end(daily.start_feed_daily_kpis(_feed(spark, tables_dir), out))
    return daily.read_feed_daily_kpis(spark, out)


def run_streaming_app_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_workspace(spark, "streaming_app_dau")
    run_to_end([daily.start_app_dau(_feed(spark, tables_dir), _messages(spark, tables_dir), out)])
    return daily.read_app_dau(spark, out)


def run_streaming_user_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_workspace(spark, "streaming_user_first_seen")
    run_to_end([daily.start_user_first_seen(_feed(spark, tables_dir), out)])
    return daily.read_user_first_seen(spark, out)


def run_metric_points_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_workspace(spark, "metric_points_upsert")
    points = read_stream(spark, tables_dir, "metric_points", METRIC_POINTS_SCHEMA)
    run_to_end([metric_points.start_metric_points_upsert(points, out)])
    return metric_points.read_series(spark, out)


def run_streaming_segment_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming_segment_alerts(spark, tables_dir, new_workspace(spark, "streaming_segment_alerts"), drain=True)
