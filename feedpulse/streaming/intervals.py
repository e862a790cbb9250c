"""Streaming 15-minute feed and messenger metrics.

Both logs are read as one stream. Each micro-batch is reduced to one row per (bucket, user)
with the user's views, likes, feed rows and messages, and these activity rows are kept in a
table partitioned by date and batch. The buckets of the dates a batch touches are then
computed anew from the activity of those dates and replace the old ones. Users are counted
exactly, late rows of any age count, and a replayed batch changes nothing. What a running
stream has to remember lies in that table, not in memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.columns import quarter_hour, safe_ratio
from feedpulse.session import ensure_checkpoint_dir
from feedpulse.sinks.tables import ensure_table, read_table, replace_partitions, spread

ACTIONS = ("views", "likes", "feed_rows", "messages")


def _schema(*counts: str, partition_by: T.StructType) -> T.StructType:
    longs = [T.StructField(n, T.LongType()) for n in counts]
    return T.StructType([T.StructField("ts", T.TimestampType()), *longs, *partition_by.fields])


_DATE = T.StructType([T.StructField("date", T.DateType())])
ACTIVITY_SCHEMA = _schema("user_id", *ACTIONS, partition_by=T.StructType([*_DATE.fields, T.StructField("batch", T.LongType())]))
BUCKETS_SCHEMA = _schema("active_users_feed", "active_users_messenger", "views", "likes", "messages", partition_by=_DATE)


def _both_logs(feed_stream: DataFrame, message_stream: DataFrame) -> DataFrame:
    """Both logs as one stream of (ts, user_id) with 1 or 0 for each of ``ACTIONS``."""

    def counted(stream: DataFrame, **actions: F.Column) -> DataFrame:
        ones = [F.coalesce(actions.get(a, F.lit(False)), F.lit(False)).cast("int").alias(a) for a in ACTIONS]
        return stream.where(F.col("time").isNotNull()).select(quarter_hour("time").alias("ts"), "user_id", *ones)

    action = F.col("action")
    feed = counted(feed_stream, views=action == "view", likes=action == "like", feed_rows=F.lit(True))
    return feed.unionByName(counted(message_stream, messages=F.lit(True)))


def _per_user(activity: DataFrame) -> DataFrame:
    return activity.groupBy("ts", "user_id").agg(*[F.sum(a).alias(a) for a in ACTIONS]).withColumn("date", F.to_date("ts"))


def start_interval_metrics(
    feed_stream: DataFrame, message_stream: DataFrame, out_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream behind the 15-minute metrics table."""
    spark = feed_stream.sparkSession
    ensure_checkpoint_dir(spark)
    activity_path, buckets_path = os.path.join(out_dir, "bucket_activity"), os.path.join(out_dir, "buckets")
    ensure_table(spark, activity_path, ACTIVITY_SCHEMA, ["date", "batch"])
    ensure_table(spark, buckets_path, BUCKETS_SCHEMA, ["date"])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        sizes = batch.groupBy(F.to_date("ts").alias("date")).count().collect()
        if not sizes:
            return
        # Ranges of (ts, user_id) keep a user's rows of a bucket together and the dates apart.
        users = _per_user(spread(batch, ["ts", "user_id"], sum(r["count"] for r in sizes)))
        replace_partitions(
            users.withColumn("batch", F.lit(batch_id)), activity_path, ["date", "batch"], ACTIVITY_SCHEMA, check=False
        )
        activity = read_table(batch.sparkSession, activity_path, ACTIVITY_SCHEMA)
        activity = activity.where(F.col("date").isin([r["date"] for r in sizes]))
        if not activity.where(F.col("batch") != batch_id).isEmpty():
            # Earlier batches may hold the same users.
            activity = _per_user(activity)
        buckets = activity.groupBy("date", "ts").agg(
            F.count_if(F.col("feed_rows") > 0).alias("active_users_feed"),
            F.count_if(F.col("messages") > 0).alias("active_users_messenger"),
            *[F.sum(a).alias(a) for a in ("views", "likes", "messages")],
        )
        # A date has at most 96 buckets, so one file holds it.
        replace_partitions(buckets.repartition("date"), buckets_path, ["date"], BUCKETS_SCHEMA)

    writer = (
        _both_logs(feed_stream, message_stream)
        .writeStream.outputMode("append")
        .foreachBatch(refresh)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "buckets"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_interval_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The bucket table: buckets with feed rows and messages, six metrics each."""
    buckets = read_table(spark, os.path.join(out_dir, "buckets"), BUCKETS_SCHEMA)
    return buckets.where((F.col("active_users_feed") > 0) & (F.col("active_users_messenger") > 0)).select(
        "ts",
        "date",
        "active_users_feed",
        "active_users_messenger",
        "views",
        "likes",
        safe_ratio("likes", "views").alias("ctr"),
        "messages",
    )
