"""The daily feed and app reports, with the side tables behind their charts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import kpis as K
from feedpulse.operators.reports import app_report, feed_report
from feedpulse.plans.schedule import reported_day, run_date
from feedpulse.session import new_workspace
from feedpulse.sources.tables import read_feed_actions, read_message_actions


def write_chart_table(df: DataFrame, folder: str, name: str) -> str:
    """Write the data behind one chart as a small Parquet table in a new folder; return its path."""
    path = os.path.join(folder, name)
    df.coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def run_feed_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed report of the reported day; the 7-day KPI series is saved for its chart."""
    feed = read_feed_actions(spark, tables_dir)
    charts = new_workspace(spark, "feed_daily_report")
    write_chart_table(K.feed_daily_kpis(feed, run_date(spark), days=7), charts, "feed_daily_kpis")
    return feed_report(feed, reported_day(spark))


def run_app_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve-metric app report; its three chart series are saved beside it."""
    feed, messages = read_feed_actions(spark, tables_dir), read_message_actions(spark, tables_dir)
    d = run_date(spark)
    charts = new_workspace(spark, "app_daily_report")
    write_chart_table(K.app_daily_kpis(feed, messages, d, days=8), charts, "app_daily_kpis")
    write_chart_table(K.app_dau(feed, messages, as_of=d, days=8), charts, "app_dau")
    # First-seen dates take all feed history, which is read once: the report counts from the chart's table.
    new_users = write_chart_table(K.new_users_by_source(feed, d, days=8), charts, "new_users_by_source")
    report = app_report(feed, messages, d - dt.timedelta(days=1), new_by_source=spark.read.parquet(new_users))
    return report.orderBy("position").drop("position")
