"""The daily app report as it was sent, and what its figures became once all rows had arrived.

A report goes out in the morning after its day and knows the rows that have arrived by then.
Who is new depends on all feed history; so each report adds the rows that arrived since the
last one to a table of first-seen dates, and no report reads that history again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import in_time_range, pct_change, utc_date
from feedpulse.operators.kpis import date_range
from feedpulse.operators.reports import APP_REPORT_METRICS, AUDIENCE_METRICS, NEW_USER_METRICS, app_metric_series
from feedpulse.plans.schedule import live_span
from feedpulse.session import new_workspace
from feedpulse.sinks.tables import ensure_table, read_table, replace_partitions
from feedpulse.sources.tables import read_feed_arrivals, read_message_arrivals

SENT_AT = dt.time(11)
BEGINNING = dt.datetime(1970, 1, 1)
FIRST_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("report_date", T.DateType()),
    ]
)


def _sent(report_date: dt.date) -> dt.datetime:
    return dt.datetime.combine(report_date, SENT_AT)


def carry_first_seen(feed: DataFrame, table: str, report_date: dt.date, last_report: dt.date | None) -> None:
    """Add to ``table`` the users whose first-seen date the rows since ``last_report`` set or move back.

    Each report writes one partition with only these users; a repeated one replaces it.
    """
    spark = feed.sparkSession
    ensure_table(spark, table, FIRST_SEEN_SCHEMA, ["report_date"])
    since = _sent(last_report) if last_report else BEGINNING
    arrived = feed.where(in_time_range(since, _sent(report_date), "arrived_at"))
    arrived = arrived.groupBy("user_id", "source").agg(F.min(utc_date("time")).alias("start_date"))
    known = read_table(spark, table, FIRST_SEEN_SCHEMA).where(F.col("report_date") < F.lit(report_date))
    known = known.groupBy("user_id", "source").agg(F.min("start_date").alias("known"))
    same_user = (arrived["user_id"] == known["user_id"]) & arrived["source"].eqNullSafe(known["source"])
    changed = arrived.join(known, same_user, "left").where(F.col("known").isNull() | (F.col("start_date") < F.col("known")))
    changed = changed.select(arrived["user_id"], arrived["source"], "start_date", F.lit(report_date).alias("report_date"))
    replace_partitions(changed, table, ["report_date"], FIRST_SEEN_SCHEMA, check=False)


def new_users_as_reported(first_seen: DataFrame) -> DataFrame:
    """New users by day and source as the report of the following morning counted them."""
    later = F.lead("report_date").over(Window.partitionBy("user_id", "source").orderBy("report_date"))
    reported = F.date_add("start_date", 1)
    held = first_seen.withColumn("later", later).where((F.col("report_date") <= reported) & F.coalesce(F.col("later") > reported, F.lit(True)))
    return held.groupBy("start_date", "source").agg(F.count(F.lit(1)).alias("new_users"))


def app_report_revisions(feed: DataFrame, messages: DataFrame, first_day: dt.date, last_day: dt.date, table: str) -> DataFrame:
    """``value_sent`` and ``value_final`` of every metric and day, from delivery logs.

    Activity on the feed and new users are 0 when nothing counts; the sums of a day that
    either log lacks are null.
    """
    before = None
    for n in range((last_day - first_day).days + 1):
        report_date = first_day + dt.timedelta(days=n + 1)
        carry_first_seen(feed, table, report_date, before)
        before = report_date

    # As a plain range on arrived_at the condition would need one query per day.
    known = F.col("arrived_at") < F.date_trunc("day", "time") + F.make_dt_interval(F.lit(1), F.lit(SENT_AT.hour))
    carried = new_users_as_reported(read_table(feed.sparkSession, table, FIRST_SEEN_SCHEMA))
    sent = app_metric_series(feed.where(known), messages.where(known), first_day, last_day, new_by_source=carried)
    final = app_metric_series(feed, messages, first_day, last_day)

    values = sent.select("date", "metric", F.col("value").alias("value_sent"), F.lit(None).cast("double").alias("value_final")).unionByName(
        final.select("date", "metric", F.lit(None).cast("double").alias("value_sent"), F.col("value").alias("value_final"))
    )
    days = date_range(feed.sparkSession, first_day, last_day)
    grid = days.select("date", F.explode(F.array(*map(F.lit, APP_REPORT_METRICS))).alias("metric"))
    counted = F.when(F.col("metric").isin("dau", *AUDIENCE_METRICS, *NEW_USER_METRICS), 0.0)
    both = grid.join(values.groupBy("date", "metric").agg(F.max("value_sent").alias("value_sent"), F.max("value_final").alias("value_final")), ["date", "metric"], "left")
    return both.select(
        "date", "metric", F.coalesce("value_sent", counted).alias("value_sent"), F.coalesce("value_final", counted).alias("value_final")
    ).withColumn("revision_pct", pct_change("value_final", "value_sent"))


def run_app_report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report of the replayed days, as sent at 11:00 of the next day and as it would read now."""
    first, until = live_span(spark)
    table = new_workspace(spark, "app_report_revisions")
    feed, messages = read_feed_arrivals(spark, tables_dir), read_message_arrivals(spark, tables_dir)
    return app_report_revisions(feed, messages, first.date(), until.date() - dt.timedelta(days=1), table)
