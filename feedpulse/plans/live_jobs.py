"""Services on the delivery logs, run over their whole input in order of arrival."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse.functions.columns import as_timestamp
from feedpulse.plans.alert_jobs import alert_message
from feedpulse.plans.schedule import live_span
from feedpulse.session import new_workspace
from feedpulse.sources.arrivals import read_arrivals
from feedpulse.streaming.live_alerts import LIVE_SCHEMA, read_live_alerts, start_live_alerts
from feedpulse.streaming.live_sessions import read_session_log, start_live_sessions
from feedpulse.streaming.runtime import run_to_end

LOGS = {"feed": "feed_arrivals", "messages": "message_arrivals"}


def live_alert_log(spark: SparkSession, tables_dir: str, out_dir: str, first_check, until) -> DataFrame:
    """Go on from where ``out_dir`` was left, up to ``until``; return all alerts sent so far."""
    arrivals = read_arrivals(spark, tables_dir, LOGS, LIVE_SCHEMA, until)
    run_to_end([start_live_alerts(arrivals, out_dir, first_check)])
    return read_live_alerts(spark, out_dir).select("checked_at", "ts", "metric", "value", "deviation_pct", alert_message().alias("message"))


def run_live_alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert of two weeks in which the metrics are checked each quarter hour."""
    return live_alert_log(spark, tables_dir, new_workspace(spark, "live_alert_log"), *live_span(spark))


def live_session_log(spark: SparkSession, tables_dir: str, out_dir: str, until=None) -> DataFrame:
    """Go on from where ``out_dir`` was left, up to ``until`` or the present; return all changes published so far."""
    # A micro-batch makes the checks that the one before it reached: the second run makes the last ones.
    for end in (until, until and as_timestamp(until) + dt.timedelta(microseconds=1)):
        arrivals = read_arrivals(spark, tables_dir, LOGS, LIVE_SCHEMA, end)
        run_to_end([start_live_sessions(arrivals, out_dir)])
    return read_session_log(spark, out_dir)


def run_live_session_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit as it was published and corrected, until all rows have arrived."""
    return live_session_log(spark, tables_dir, new_workspace(spark, "live_session_log"))
