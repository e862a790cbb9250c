"""Behavioural user segments: k-means over per-user feed and messenger activity.

Per-user features are aggregated with ordinary DataFrame aggregations, scaled
(log1p, then to unit variance) and clustered with Spark ML's distributed
k-means. Cluster ids are renumbered by the overall activity of their centres, so
segment 0 is always the least active and the numbering is stable across runs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_action, utc_date

FEATURES = ("active_days", "views", "likes", "messages_sent", "messages_received")


def user_activity_features(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per user over all history: active days, views, likes, messages sent and received."""
    feed_part = feed.groupBy("user_id").agg(
        count_action("view").alias("views"), count_action("like").alias("likes")
    )
    sent = messages.groupBy("user_id").agg(F.count(F.lit(1)).alias("messages_sent"))
    received = (
        messages.where(F.col("receiver_id").isNotNull())
        .groupBy(F.col("receiver_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("messages_received"))
    )
    days = (
        feed.select("user_id", utc_date("time").alias("date"))
        .unionByName(messages.select("user_id", utc_date("time").alias("date")))
        .groupBy("user_id")
        .agg(F.count_distinct("date").alias("active_days"))
    )
    joined = days.join(feed_part, "user_id", "full").join(sent, "user_id", "full").join(received, "user_id", "full")
    return joined.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in FEATURES])


def user_activity_segments(feed: DataFrame, messages: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign every user seen in either log (as actor or receiver) to one of ``k`` activity segments."""
    features = user_activity_features(feed, messages)
    # k-means passes over its input once per iteration; keep the per-user features
    # (one small row per user) instead of recomputing them from the logs each time.
    logged = features.select(
        "user_id", *FEATURES, *[F.log1p(c).alias(f"_log_{c}") for c in FEATURES]
    ).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_log_{c}" for c in FEATURES], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
            KMeans(featuresCol="_scaled", predictionCol="_cluster", k=k, seed=seed),
        ]
    )
    try:
        model = pipeline.fit(logged)
    finally:
        logged.unpersist()
    centres = model.stages[-1].clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: (float(sum(centres[i])), i))
    renumber = F.create_map(*[x for rank, i in enumerate(order) for x in (F.lit(i), F.lit(rank))])
    assigned = model.transform(logged)
    return assigned.select("user_id", renumber[F.col("_cluster")].cast("int").alias("segment"), *FEATURES)
