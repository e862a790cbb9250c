"""The daily slice job and its backfill.

The slice table holds, per run date, the six engagement metrics of the reported
day summed by os, gender and age. It is partitioned by ``event_date`` and every
write replaces exactly the dates it holds, so reruns and retries never duplicate
a day.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from feedpulse.functions.columns import as_date, in_days, utc_date
from feedpulse.operators.activity import (
    PROFILE_COLUMNS,
    dimension_slices,
    slice_sums,
    user_daily_activity,
    user_daily_activity_history,
)
from feedpulse.plans.schedule import run_date, write_run_dates
from feedpulse.session import new_workspace
from feedpulse.sinks.tables import existing_partitions, merge_keyed, read_table, replace_partitions
from feedpulse.sources.schemas import SLICE_METRICS, SLICE_SCHEMA
from feedpulse.sources.tables import read_feed_actions, read_message_actions


def slices_for_run(feed: DataFrame, messages: DataFrame, run, profiles: DataFrame | None = None) -> DataFrame:
    """Slice rows of run date ``run`` (reporting on the day before)."""
    d = as_date(run)
    activity = user_daily_activity(feed, messages, d - dt.timedelta(days=1), profiles=profiles)
    return dimension_slices(activity, d)


# The profile table: every distinct (user, age, gender, os) with the first date it
# was seen, spread over hash buckets of the user id.
PROFILE_BUCKETS = 64
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("first_seen", T.DateType()),
        T.StructField("user_bucket", T.IntegerType()),
    ]
)


def update_profile_table(feed: DataFrame, path: str, first_day=None, last_day=None, buckets: int = PROFILE_BUCKETS) -> None:
    """Merge the attribute tuples of feed rows (optionally of ``first_day..last_day``)
    into the profile table at ``path``.

    The merge keeps the earliest date per tuple, so it is idempotent: running it
    daily over the last few days (to catch rows that arrive late) keeps the table
    equal to the distinct tuples of all history, without rescanning that history.
    The first run, over all rows, builds the table.
    """
    rows = feed if first_day is None else feed.where(in_days(first_day, last_day or first_day))
    tuples = rows.groupBy("user_id", *PROFILE_COLUMNS).agg(F.min(utc_date("time")).alias("first_seen"))
    tuples = tuples.withColumn("user_bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int"))
    merge_keyed(tuples, path, PROFILE_SCHEMA, ["user_id", *PROFILE_COLUMNS], ["user_bucket"], F.min, ["first_seen"])


def read_profile_table(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PROFILE_SCHEMA).select("user_id", *PROFILE_COLUMNS)


def write_daily_slices(slices: DataFrame, table_path: str) -> int:
    """Create the slice table if absent and replace the run dates ``slices`` holds.

    The written partitions are read back and their row count checked. Returns the
    number of rows written.
    """
    return replace_partitions(slices, table_path, ["event_date"], SLICE_SCHEMA, check=True)


def read_slices(spark: SparkSession, table_path: str) -> DataFrame:
    return read_table(spark, table_path, SLICE_SCHEMA).select(*SLICE_SCHEMA.fieldNames())


def daily_slices_etl(
    feed: DataFrame,
    messages: DataFrame,
    run,
    table_path: str,
    profile_path: str | None = None,
    lateness_days: int = 4,
) -> DataFrame:
    """Run the daily job for run date ``run`` and return that date's partition.

    With ``profile_path``, user attributes come from the maintained profile table,
    which is first brought up to date (or built from all history when absent), instead of
    rescanning all feed history. The update begins ``lateness_days`` before the newest
    date in the table, so it also covers days on which the job did not run.
    """
    d = as_date(run)
    profiles = None
    if profile_path is not None:
        spark = feed.sparkSession
        fresh = not existing_partitions(spark, profile_path, "user_bucket")
        last = d - dt.timedelta(days=1)
        first = None
        if not fresh:
            newest = read_table(spark, profile_path, PROFILE_SCHEMA).agg(F.max("first_seen")).first()[0]
            first = min(newest or last, last) - dt.timedelta(days=lateness_days)
        update_profile_table(feed, profile_path, first, last if first is not None else None)
        profiles = read_profile_table(spark, profile_path)
    write_daily_slices(slices_for_run(feed, messages, d, profiles), table_path)
    return read_slices(feed.sparkSession, table_path).where(F.col("event_date") == F.lit(d))


def backfill_slices(feed: DataFrame, messages: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Slice rows for every reported day of the logs (event_date = day + 1) in one pass.

    The per-user activity of all days is computed together and summed per
    (day, dimension, value), so a backfill of N days costs one scan of each log
    rather than N.
    """
    history = user_daily_activity_history(feed, messages)
    if first_day is not None:
        history = history.where(F.col("date").between(as_date(first_day), as_date(last_day or first_day)))
    sums = slice_sums(history, ["date"])
    return sums.select(
        F.date_add("date", 1).alias("event_date"), "dimension", "dimension_value", *SLICE_METRICS
    )


def run_daily_slices_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job in a new workspace: builds the profile table, then writes the run date."""
    workspace = new_workspace(spark, "daily_slices_etl")
    return daily_slices_etl(
        read_feed_actions(spark, tables_dir),
        read_message_actions(spark, tables_dir),
        run_date(spark),
        os.path.join(workspace, "daily_slices"),
        profile_path=os.path.join(workspace, "user_profiles"),
    )


def run_daily_slices_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write several run dates into a new slice table and return the whole table.

    The profile table is built once and shared by every run date written.
    """
    feed, messages = read_feed_actions(spark, tables_dir), read_message_actions(spark, tables_dir)
    workspace = new_workspace(spark, "daily_slices_write")
    table = os.path.join(workspace, "daily_slices")
    profile_path = os.path.join(workspace, "user_profiles")
    update_profile_table(feed, profile_path)
    profiles = read_profile_table(spark, profile_path)
    for run in write_run_dates(spark):
        write_daily_slices(slices_for_run(feed, messages, run, profiles), table)
    return read_slices(spark, table)


def run_daily_slices_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every reported day into a new slice table and return the table.

    Rerunning the backfill (or any date range of it) into the same table replaces
    those dates, so the table always holds one copy of each date.
    """
    feed, messages = read_feed_actions(spark, tables_dir), read_message_actions(spark, tables_dir)
    table = os.path.join(new_workspace(spark, "daily_slices_backfill"), "daily_slices")
    write_daily_slices(backfill_slices(feed, messages), table)
    return read_slices(spark, table)
