"""Streaming daily KPIs, cross-product audiences and first-seen dates."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.columns import count_action, safe_ratio
from feedpulse.session import ensure_checkpoint_dir
from feedpulse.sinks.tables import ensure_table, merge_keyed, read_table, replace_partitions
from feedpulse.streaming.runtime import DEFAULT_LATENESS, upsert_stream

DAY_COUNTS_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("likes", T.LongType()), T.StructField("views", T.LongType())]
)
DAY_USERS_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("dau", T.LongType())])


def _days(stream: DataFrame, lateness: str, *cols: str) -> DataFrame:
    """Rows with their UTC day start. The watermark follows day starts, so a day is added to the lateness."""
    return stream.select(*cols, F.date_trunc("day", "time").alias("day")).withWatermark("day", f"{lateness} 24 hours")


def start_feed_daily_kpis(
    feed_stream: DataFrame, out_dir: str, lateness: str = DEFAULT_LATENESS, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the two streams behind the daily feed KPIs.

    One counts likes and views per day; the other keeps each (day, user) once in
    streaming state and counts users per day. Both write absolute values per date.
    """
    base = _days(feed_stream, lateness, "user_id", "action")
    counts = base.groupBy("day").agg(
        count_action("like").alias("likes"), count_action("view").alias("views")
    ).select(F.to_date("day").alias("date"), "likes", "views")
    users = (
        base.dropDuplicates(["day", "user_id"])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("dau"))
        .select(F.to_date("day").alias("date"), "dau")
    )
    return [
        upsert_stream(counts, os.path.join(out_dir, "day_counts"), DAY_COUNTS_SCHEMA, ["date"], ["date"], F.max,
                      os.path.join(out_dir, "_checkpoints", "day_counts"), available_now=available_now),
        upsert_stream(users, os.path.join(out_dir, "day_users"), DAY_USERS_SCHEMA, ["date"], ["date"], F.max,
                      os.path.join(out_dir, "_checkpoints", "day_users"), available_now=available_now),
    ]


def read_feed_daily_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current daily feed KPI table kept by :func:`start_feed_daily_kpis`."""
    counts = read_table(spark, os.path.join(out_dir, "day_counts"), DAY_COUNTS_SCHEMA)
    users = read_table(spark, os.path.join(out_dir, "day_users"), DAY_USERS_SCHEMA)
    return users.join(counts, "date", "inner").select(
        "date", "dau", "likes", "views", safe_ratio("likes", "views").alias("ctr")
    )


FACTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)
APP_DAU_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("dau", T.LongType()),
        T.StructField("feed_only", T.LongType()),
        T.StructField("messenger_only", T.LongType()),
        T.StructField("both_products", T.LongType()),
    ]
)


def start_app_dau(
    feed_stream: DataFrame,
    message_stream: DataFrame,
    out_dir: str,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream behind cross-product DAU and the audience split per day.

    Each (day, user, product) is emitted once by a watermarked ``dropDuplicates``
    (feed rows and *sent* messages). A micro-batch appends its new facts to a
    facts table partitioned by (date, batch) -- overwriting its own batch
    partition, so a replay is harmless -- and recomputes the touched dates of
    the daily table from the facts of those dates only.
    """
    spark = feed_stream.sparkSession
    ensure_checkpoint_dir(spark)
    facts_path = os.path.join(out_dir, "user_day_facts")
    table_path = os.path.join(out_dir, "app_dau")
    ensure_table(spark, facts_path, FACTS_SCHEMA, ["date", "batch"])
    ensure_table(spark, table_path, APP_DAU_SCHEMA, ["date"])
    feed = _days(feed_stream, lateness, "user_id").withColumn("product", F.lit("feed"))
    senders = _days(message_stream, lateness, "user_id").withColumn("product", F.lit("messenger"))
    new_facts = feed.unionByName(senders).dropDuplicates(["day", "user_id", "product"])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "user_id", "product", F.lit(batch_id).alias("batch"), F.to_date("day").alias("date")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # A micro-batch spans a few days at most: list them to prune the facts read.
            touched = [r["date"] for r in rows.select("date").distinct().collect()]
            if not touched:
                return
            replace_partitions(rows, facts_path, ["date", "batch"], FACTS_SCHEMA, check=False)
            facts = read_table(spark, facts_path, FACTS_SCHEMA).where(F.col("date").isin(touched))
            per_user = facts.groupBy("date", "user_id").agg(
                F.bool_or(F.col("product") == "feed").alias("in_feed"),
                F.bool_or(F.col("product") == "messenger").alias("in_messenger"),
            )
            daily = per_user.groupBy("date").agg(
                F.count(F.lit(1)).alias("dau"),
                F.count_if(F.col("in_feed") & ~F.col("in_messenger")).alias("feed_only"),
                F.count_if(F.col("in_messenger") & ~F.col("in_feed")).alias("messenger_only"),
                F.count_if(F.col("in_feed") & F.col("in_messenger")).alias("both_products"),
            )
            replace_partitions(daily, table_path, ["date"], APP_DAU_SCHEMA, check=True)
        finally:
            rows.unpersist()

    writer = (
        new_facts.writeStream.outputMode("append")
        .foreachBatch(refresh)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "app_dau"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_app_dau(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, os.path.join(out_dir, "app_dau"), APP_DAU_SCHEMA).select(*APP_DAU_SCHEMA.fieldNames())


# First-seen table: keyed by (user_id, source), spread over hash buckets of the
# user id so that a micro-batch rewrites only the buckets its users fall in.
USER_BUCKETS = 64
FIRST_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("user_bucket", T.IntegerType()),
    ]
)


def start_user_first_seen(
    feed_stream: DataFrame, out_dir: str, buckets: int = USER_BUCKETS, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps the earliest feed date per (user, source).

    No streaming state is needed: each micro-batch is reduced to its minimum
    date per key and merged into the table with ``min``, which moves a date back
    when a late row is earlier and is unchanged by replays.
    """
    rows = feed_stream.select("user_id", "source", "time")
    table_path = os.path.join(out_dir, "user_first_seen")
    spark = feed_stream.sparkSession
    ensure_checkpoint_dir(spark)
    ensure_table(spark, table_path, FIRST_SEEN_SCHEMA, ["user_bucket"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        reduced = (
            batch.groupBy("user_id", "source")
            .agg(F.min(F.to_date("time")).alias("start_date"))
            .withColumn("user_bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int"))
        )
        merge_keyed(reduced, table_path, FIRST_SEEN_SCHEMA, ["user_id", "source"], ["user_bucket"], F.min, ["start_date"])

    writer = (
        rows.writeStream.outputMode("append")
        .foreachBatch(merge)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "user_first_seen"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_user_first_seen(spark: SparkSession, out_dir: str) -> DataFrame:
    table = read_table(spark, os.path.join(out_dir, "user_first_seen"), FIRST_SEEN_SCHEMA)
    return table.select("user_id", "source", "start_date")
