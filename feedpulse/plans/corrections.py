"""Keeping the daily slice table right while late rows still arrive.

Every run knows the rows that arrived before it. It rewrites the slices of each day
that got new rows since the run before, and leaves all other days untouched. User
attributes come from a table to which each run adds those of its new rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import in_days, ts_literal, utc_date
from feedpulse.operators.activity import PROFILE_COLUMNS, slice_sums, user_daily_activity_history
from feedpulse.session import new_workspace
from feedpulse.sinks.tables import read_table, replace_partitions
from feedpulse.sources.schemas import FEED_ARRIVALS_SCHEMA, SLICE_METRICS, SLICE_SCHEMA
from feedpulse.sources.tables import read_feed_arrivals, read_message_arrivals

CORRECTED_SCHEMA = T.StructType(SLICE_SCHEMA.fields + [T.StructField("computed_on", T.DateType())])
ARRIVED_PROFILE_SCHEMA = T.StructType(
    [FEED_ARRIVALS_SCHEMA[c] for c in ("user_id", *PROFILE_COLUMNS)] + [T.StructField("loaded_on", T.DateType())]
)


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


def correct_slices(feed: DataFrame, messages: DataFrame, run: dt.date, last_run: dt.date | None, table: str, profiles: str) -> list[dt.date]:
    """The run at midnight of ``run``: rewrite the days with rows that arrived since ``last_run``.

    ``last_run`` is None for the first run. Returns the rewritten days. A repeated run
    writes the same rows again.
    """
    feed, messages = (log.where(F.col("arrived_at") < ts_literal(_midnight(run))) for log in (feed, messages))

    added = feed if last_run is None else feed.where(F.col("arrived_at") >= ts_literal(_midnight(last_run)))
    added = added.select("user_id", *PROFILE_COLUMNS).distinct().withColumn("loaded_on", F.lit(run))
    replace_partitions(added, profiles, ["loaded_on"], ARRIVED_PROFILE_SCHEMA, check=False)

    # A day that was not over at the last run is due even if its rows arrived before.
    due = F.lit(True) if last_run is None else F.greatest("arrived_at", "time") >= ts_literal(_midnight(last_run))
    days = feed.where(due).select(utc_date("time").alias("day")).union(messages.where(due).select(utc_date("time"))).distinct()
    touched = sorted(r.day for r in days.collect() if r.day < run)
    if touched:
        known = read_table(feed.sparkSession, profiles, ARRIVED_PROFILE_SCHEMA).where(F.col("loaded_on") <= F.lit(run))
        span, wanted = in_days(touched[0], touched[-1]), utc_date("time").isin(touched)
        activity = user_daily_activity_history(
            feed.where(span & wanted), messages.where(span & wanted), profiles=known.select("user_id", *PROFILE_COLUMNS).distinct()
        )
        slices = slice_sums(activity, ["date"]).select(
            F.date_add("date", 1).alias("event_date"), "dimension", "dimension_value", *SLICE_METRICS, F.lit(run).alias("computed_on")
        )
        replace_partitions(slices, table, ["event_date"], CORRECTED_SCHEMA)
    return touched


def run_daily_slices_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job at every midnight until all rows of the delivery logs have arrived; return the slice table."""
    feed, messages = read_feed_arrivals(spark, tables_dir), read_message_arrivals(spark, tables_dir)
    workspace = new_workspace(spark, "daily_slices_corrected")
    table, profiles = os.path.join(workspace, "daily_slices"), os.path.join(workspace, "user_profiles")
    arrived = feed.select("arrived_at", "time").union(messages.select("arrived_at", "time"))
    first, last = arrived.agg(F.min(utc_date("arrived_at")), F.max(F.to_date(F.greatest("arrived_at", "time")))).first()
    before = None
    for n in range((last - first).days + 1 if first else 0):
        run = first + dt.timedelta(days=n + 1)
        correct_slices(feed, messages, run, before, table, profiles)
        before = run
    return read_table(spark, table, CORRECTED_SCHEMA).select(*CORRECTED_SCHEMA.fieldNames())
