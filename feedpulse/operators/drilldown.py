"""What moved a metric: its change between two buckets, group by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_action, quarter_hour, safe_ratio
from feedpulse.operators.detectors import alert_verdicts
from feedpulse.operators.intervals import interval_metrics_history, to_long

DIMENSIONS = ("os", "gender", "age", "source")
FEED_METRICS = ("active_users_feed", "views", "likes", "ctr")
MESSENGER_METRICS = ("active_users_messenger", "messages")


def _groups_of(dimensions: Sequence[str]) -> Column:
    pairs = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in dimensions]
    return F.inline(F.array(*pairs))


def feed_groups(feed: DataFrame, buckets: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The feed metrics of every group of rows in each of ``buckets`` (ts), in long form.

    Rows are first combined per user, so a hot bucket or a heavy user reaches the
    shuffle as few rows.
    """
    rows = feed.withColumn("ts", quarter_hour("time")).join(buckets, "ts", "left_semi")
    users = rows.groupBy("ts", "user_id", *dimensions).agg(count_action("view").alias("views"), count_action("like").alias("likes"))
    groups = users.select("ts", "user_id", "views", "likes", _groups_of(dimensions)).groupBy("ts", "dimension", "dimension_value")
    sums = groups.agg(F.count_distinct("user_id").alias("active_users_feed"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    return to_long(sums.withColumn("ctr", safe_ratio("likes", "views")), FEED_METRICS, ("ts", "dimension", "dimension_value"))


def messenger_groups(feed: DataFrame, messages: DataFrame, buckets: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The messenger metrics of every group of senders in each of ``buckets`` (ts), in long form.

    A message counts under every value its sender has in any feed row, and under NULL
    if there is no such row.
    """
    rows = messages.withColumn("ts", quarter_hour("time")).join(buckets, "ts", "left_semi")
    senders = rows.groupBy("ts", "user_id").agg(F.count("*").alias("messages"))
    known = feed.select("user_id", *dimensions).distinct().select("user_id", _groups_of(dimensions)).distinct()
    known = known.groupBy("user_id").agg(F.collect_list(F.struct("dimension", "dimension_value")).alias("groups"))
    unknown = F.array(*[F.struct(F.lit(d).alias("dimension"), F.lit(None).cast("string").alias("dimension_value")) for d in dimensions])
    grouped = senders.join(known, "user_id", "left").select("ts", "messages", F.inline(F.coalesce("groups", unknown)))
    sums = grouped.groupBy("ts", "dimension", "dimension_value").agg(F.count("*").alias("active_users_messenger"), F.sum("messages").alias("messages"))
    return to_long(sums, MESSENGER_METRICS, ("ts", "dimension", "dimension_value"))


def alert_drilldown(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every alert of the logs with the change of each group against the bucket before.

    Groups are the values of os, gender, age and source found in either bucket; NULL is
    a value of its own. Counts are 0 where a group has no rows; ``ctr`` is NULL without views.
    """
    series = to_long(interval_metrics_history(feed, messages))
    series = series.withColumn("prev_ts", F.lag("ts").over(Window.partitionBy("metric").orderBy("ts")))
    # One row per alert: a small table beside the logs.
    alerts = alert_verdicts(series).where("fires").select("metric", F.col("ts").alias("alert_ts"), "prev_ts")
    sides = alerts.select("*", F.explode(F.array("alert_ts", "prev_ts")).alias("ts"))
    buckets = sides.select("ts").distinct()
    groups = feed_groups(feed, buckets).unionByName(messenger_groups(feed, messages, buckets))

    def at(side: str) -> Column:
        found = F.max(F.when(F.col("ts") == F.col(side), F.col("value")))
        return F.when(F.col("metric") == "ctr", found).otherwise(F.coalesce(found, F.lit(0.0)))

    compared = sides.join(groups, ["metric", "ts"]).groupBy(F.col("alert_ts"), "metric", "dimension", "dimension_value", "prev_ts")
    compared = compared.agg(at("alert_ts").alias("value"), at("prev_ts").alias("prev_value"))
    return compared.withColumnRenamed("alert_ts", "ts").withColumn("change", F.col("value") - F.col("prev_value"))
