"""An alert service that keeps running while both logs arrive.

At every quarter hour the six 15-minute metrics are judged on the rows that have arrived by
then. A micro-batch adds to the bucket table what it brought: rows and new users by bucket
and by the first check that knows them. A bucket's value at a check is the sum of what was
known to it, so late rows change later checks only, and one batch can hold many checks.

What a batch writes goes into folders named for it. A batch that runs again after a failure
gets the same rows and replaces its own folders, so no alert is lost or sent twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.columns import as_timestamp, floor_quarter_hour, quarter_hour, safe_ratio, ts_literal
from feedpulse.operators.detectors import DEFAULT_N, latest_alerts, latest_rows
from feedpulse.operators.intervals import to_long
from feedpulse.session import ensure_checkpoint_dir
from feedpulse.sinks.tables import ensure_table, read_table, replace_partitions
from feedpulse.sources.arrivals import CLOCK

QUARTER = dt.timedelta(minutes=15)
#: Columns that the service reads from the logs "feed" and "messages".
LIVE_SCHEMA = "log string, user_id long, action string, time timestamp, arrived_at timestamp"
ADDED = ("feed_rows", "message_rows", "views", "likes", "active_users_feed", "active_users_messenger")
BUCKET_SCHEMA = T.StructType(
    [T.StructField("ts", T.TimestampType()), T.StructField("known_at", T.TimestampType())]
    + [T.StructField(c, T.LongType()) for c in ADDED]
    + [T.StructField("date", T.DateType()), T.StructField("batch", T.LongType())]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("checked_at", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("deviation_pct", T.DoubleType()),
        T.StructField("batch", T.LongType()),
    ]
)
# A user counts once per bucket. A bucket is judged for less than two days after it began,
# so who arrives again later than that no longer matters.
REMEMBERED = "3 days"


def bucket_additions(rows: DataFrame) -> DataFrame:
    """What ``rows`` add to each bucket, by the first check that knows it.

    ``rows`` hold every arrived row, and a second time with ``is_first`` one row of each user
    who is new in a bucket.
    """
    is_feed = F.col("log") == "feed"
    known_at = F.timestamp_add("MINUTE", F.lit(15), quarter_hour("arrived_at"))
    rows = rows.select("log", "user_id", "action", "is_first", quarter_hour("time").alias("ts"), known_at.alias("known_at"))
    counts = rows.where(~F.col("is_first")).groupBy("ts", "known_at").agg(
        F.count_if(is_feed).alias("feed_rows"),
        F.count_if(~is_feed).alias("message_rows"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
    )
    users = (
        rows.groupBy("ts", "log", "user_id").agg(F.bool_or("is_first").alias("is_new"), F.min("known_at").alias("known_at"))
        .where("is_new")
        .groupBy("ts", "known_at")
        .agg(F.count_if(is_feed).alias("active_users_feed"), F.count_if(~is_feed).alias("active_users_messenger"))
    )
    both = counts.unionByName(users, allowMissingColumns=True).groupBy("ts", "known_at")
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ADDED])


def series_at_checks(additions: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """The newest rows of the 15-minute series as every check from ``first`` to ``last`` sees them.

    A check sees closed buckets from 00:00 of the day before it, if both logs have them by
    then. The work depends on the number of checks and buckets, not on the logs.
    """
    by_bucket = Window.partitionBy("ts").orderBy("known_at")
    so_far = by_bucket.rowsBetween(Window.unboundedPreceding, 0)
    quarter = F.expr("INTERVAL 15 MINUTES")
    versions = additions.groupBy("ts", "known_at").agg(*[F.sum(c).alias(c) for c in ADDED]).select(
        "ts",
        F.greatest("known_at", F.col("ts") + quarter, ts_literal(first)).alias("from_check"),
        F.least(
            F.lead("known_at").over(by_bucket) - quarter,
            F.to_timestamp(F.date_add(F.to_date("ts"), 2)) - quarter,
            ts_literal(last),
        ).alias("to_check"),
        *[F.sum(c).over(so_far).alias(c) for c in ADDED],
    )
    seen = versions.where("from_check <= to_check AND feed_rows > 0 AND message_rows > 0").withColumn(
        "checked_at", F.explode(F.sequence("from_check", "to_check", quarter))
    )
    longest = DEFAULT_N + 1
    return latest_rows(seen, ["checked_at"], longest + longest // 2).select(
        "checked_at", "ts", "active_users_feed", "active_users_messenger", "views", "likes",
        safe_ratio("likes", "views").alias("ctr"), F.col("message_rows").alias("messages"),
    )


def start_live_alerts(arrivals: DataFrame, out_dir: str, first_check, available_now: bool = True) -> StreamingQuery:
    """Start the service on the logs "feed" and "messages" of :func:`feedpulse.sources.arrivals.read_arrivals`.

    Every quarter hour from ``first_check`` on that a micro-batch reaches is judged once.
    Rows dated more than a day after their arrival may count a user twice.
    """
    spark = arrivals.sparkSession
    ensure_checkpoint_dir(spark)
    buckets, alerts = os.path.join(out_dir, "buckets"), os.path.join(out_dir, "alerts")
    ensure_table(spark, buckets, BUCKET_SCHEMA, ["date", "batch"])
    ensure_table(spark, alerts, ALERT_SCHEMA, ["batch"])

    # The state store finds who is new in a bucket; the position of the stream never goes
    # back, so it drops nobody for being late.
    new_users = (
        arrivals.where(F.col("log") != CLOCK)
        .withColumn("ts", quarter_hour("time"))
        .withWatermark("arrived_at", REMEMBERED)
        .dropDuplicatesWithinWatermark(["ts", "log", "user_id"])
        .drop("ts")
    )
    rows = arrivals.withColumn("is_first", F.lit(False)).unionByName(new_users.withColumn("is_first", F.lit(True)))

    def judge(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clock = batch.where(F.col("log") == CLOCK).select(
                F.unix_seconds("time").alias("start"), F.unix_seconds("arrived_at").alias("end")
            ).first()
            if clock is None:
                return
            start, end = (dt.datetime.fromtimestamp(t, dt.timezone.utc).replace(tzinfo=None) for t in clock)
            added = bucket_additions(batch.where(F.col("log") != CLOCK))
            labelled = added.withColumns({"date": F.to_date("ts"), "batch": F.lit(batch_id).cast("long")})
            replace_partitions(labelled, buckets, ["date", "batch"], BUCKET_SCHEMA, check=False)
        finally:
            batch.unpersist()
        first, last = max(floor_quarter_hour(start) + QUARTER, as_timestamp(first_check)), floor_quarter_hour(end)
        if first > last:
            return
        table = read_table(spark, buckets, BUCKET_SCHEMA)
        known = table.where((F.col("date") >= F.lit(first.date() - dt.timedelta(days=1))) & (F.col("batch") <= batch_id))
        series = to_long(series_at_checks(known, first, last), keys=("checked_at", "ts"))
        fired = latest_alerts(series, ["checked_at", "metric"], tolerance=1e-9).withColumn("batch", F.lit(batch_id).cast("long"))
        replace_partitions(fired, alerts, ["batch"], ALERT_SCHEMA, check=False)

    writer = rows.writeStream.outputMode("append").foreachBatch(judge).option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 minutes")
    return writer.start()


def read_live_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert sent so far."""
    return read_table(spark, os.path.join(out_dir, "alerts"), ALERT_SCHEMA).drop("batch")
