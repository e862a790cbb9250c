"""Validating ingest of the raw logs and metric points.

Each loader classifies every row in a single pass: a row either passes the checks
or gets the reason it failed. Valid and quarantined rows are written by the same
job, so the raw input is scanned once; valid rows land partitioned by
``event_date``, quarantined rows in a table of their own with the reason.
Nothing is trimmed, case-folded or repaired.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import QUARTER_HOUR_SECONDS, utc_date
from feedpulse.functions.rows import deal
from feedpulse.sinks.tables import ensure_table, merge_keyed, read_table, spread
from feedpulse.sources.schemas import (
    FEED_ACTIONS_SCHEMA,
    INTERVAL_METRICS,
    MESSAGE_ACTIONS_SCHEMA,
    METRIC_POINTS_SCHEMA,
)

FEED_ACTIONS = ("view", "like")

VALID = "valid"
QUARANTINE = "quarantine"


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, NULL when every check passes."""
    reason = F.lit(None).cast("string")
    for failed, text in reversed(checks):
        reason = F.when(failed, F.lit(text)).otherwise(reason)
    return reason


def feed_row_problems() -> Column:
    return first_failure(
        (F.col("user_id").isNull(), "user_id is null"),
        (F.col("time").isNull(), "time is null"),
        (F.col("action").isNull() | ~F.col("action").isin(*FEED_ACTIONS), "action is not 'view' or 'like'"),
    )


def message_row_problems() -> Column:
    return first_failure(
        (F.col("user_id").isNull(), "user_id is null"),
        (F.col("time").isNull(), "time is null"),
    )


def metric_point_problems(metrics=INTERVAL_METRICS) -> Column:
    return first_failure(
        (F.col("metric").isNull() | ~F.col("metric").isin(*metrics), "unknown metric"),
        (F.col("segment").isNull(), "segment is null"),
        (
            F.col("ts").isNull() | (F.pmod(F.unix_seconds("ts"), F.lit(QUARTER_HOUR_SECONDS)) != 0),
            "ts is not on a 15-minute boundary",
        ),
        (F.isnan("value") | (F.col("value") < 0), "value is negative or not a number"),
    )


def _with_date(schema: T.StructType, date_field: str = "event_date") -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(date_field, T.DateType())])


def _quarantine_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(
        list(schema.fields)
        + [T.StructField("reason", T.StringType()), T.StructField("event_date", T.DateType())]
    )


def load_name(rows: DataFrame) -> str:
    """A name that only a load of the same rows shares, so that repeating a load replaces it."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))
    found = rows.agg(F.count(F.lit(1)).alias("n"), total.alias("total")).first()
    return f"{found['n']}_{found['total'] or 0}"


def _split_write(
    rows: DataFrame, reason: Column, time_col: str, out_dir: str, schema: T.StructType, load_id: str | None
) -> None:
    """One write job: valid rows and quarantined rows, both partitioned by date and load.

    A load only ever replaces its own partitions, so later loads add late rows to a date.
    """
    rows = rows.select(*schema.fieldNames())
    load_id = load_id or load_name(rows)
    # Dealt by time, a task writes to few dates and sorts few rows, however large the files read are.
    classified = spread(rows, [time_col], rows.count()).select(
        *schema.fieldNames(),
        reason.alias("reason"),
        utc_date(time_col).alias("event_date"),
        F.lit(load_id).alias("load_id"),
    ).withColumn("outcome", F.when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE)))
    (
        classified.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("outcome", "event_date", "load_id")
        .parquet(out_dir)
    )


def _outcome(spark: SparkSession, out_dir: str, outcome: str, schema: T.StructType) -> DataFrame:
    path = os.path.join(out_dir, f"outcome={outcome}")
    ensure_table(spark, path, schema, ["event_date"])
    return read_table(spark, path, schema)


class IngestResult:
    """Where an ingest run put its rows, with readers for both tables."""

    def __init__(self, spark: SparkSession, out_dir: str, schema: T.StructType):
        self.spark = spark
        self.out_dir = out_dir
        self.schema = schema

    def valid(self) -> DataFrame:
        full = _quarantine_schema(self.schema)
        return _outcome(self.spark, self.out_dir, VALID, full).select(*self.schema.fieldNames(), "event_date")

    def quarantined(self) -> DataFrame:
        full = _quarantine_schema(self.schema)
        return _outcome(self.spark, self.out_dir, QUARANTINE, full).select(*full.fieldNames())


def ingest_feed_actions(raw: DataFrame, out_dir: str, load_id: str | None = None) -> IngestResult:
    """Validate feed rows; write valid ones by event date and quarantine the rest.

    A row is invalid when user_id or time is NULL, or action is not exactly
    'view' or 'like'. ``load_id`` names the load and defaults to a name made from its rows.
    """
    _split_write(raw, feed_row_problems(), "time", out_dir, FEED_ACTIONS_SCHEMA, load_id)
    return IngestResult(raw.sparkSession, out_dir, FEED_ACTIONS_SCHEMA)


def ingest_message_actions(raw: DataFrame, out_dir: str, load_id: str | None = None) -> IngestResult:
    """Validate messenger rows: user_id and time must be present.

    NULL receivers and self-messages are valid messages.
    """
    _split_write(raw, message_row_problems(), "time", out_dir, MESSAGE_ACTIONS_SCHEMA, load_id)
    return IngestResult(raw.sparkSession, out_dir, MESSAGE_ACTIONS_SCHEMA)


SERIES_SCHEMA = T.StructType(list(METRIC_POINTS_SCHEMA.fields) + [T.StructField("event_date", T.DateType())])
SERIES_KEYS = ("metric", "segment", "ts")


def dedup_metric_points(points: DataFrame) -> DataFrame:
    """One row per (metric, segment, ts): the largest non-NULL value and the raw point count.

    Points repeat seldom, so they are dealt by series before they are grouped: combining them
    where they are read would hold nearly every point of a file in memory. What follows by
    series, such as a window, needs no further shuffle.
    """
    return deal(points, "metric", "segment").groupBy(*SERIES_KEYS).agg(
        F.max(F.when(~F.isnan("value"), F.col("value"))).alias("value"),
        F.count(F.lit(1)).alias("points"),
    )


def ingest_metric_points(raw: DataFrame, out_dir: str, metrics=INTERVAL_METRICS, load_id: str | None = None) -> DataFrame:
    """Validate metric points, quarantine bad ones and upsert the rest into the series table.

    The series table is keyed by (metric, segment, ts) and partitioned by the UTC
    date of ts. A key's value is the largest non-NULL value seen for it, so loading
    the same points again changes nothing. Returns the series table.
    """
    spark = raw.sparkSession
    classified = raw.select(*METRIC_POINTS_SCHEMA.fieldNames(), metric_point_problems(metrics).alias("reason"))
    quarantine_dir = os.path.join(out_dir, "quarantine")
    series_dir = os.path.join(out_dir, "series")
    bad = classified.where(F.col("reason").isNotNull()).withColumn("event_date", utc_date("ts"))
    (
        bad.withColumn("load_id", F.lit(load_id or load_name(raw.select(*METRIC_POINTS_SCHEMA.fieldNames()))))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "load_id")
        .parquet(quarantine_dir)
    )
    good = classified.where(F.col("reason").isNull()).withColumn("event_date", utc_date("ts"))
    merge_keyed(good, series_dir, SERIES_SCHEMA, SERIES_KEYS, ["event_date"], F.max, ["value"], cache=False)
    return read_table(spark, series_dir, SERIES_SCHEMA).drop("event_date")
