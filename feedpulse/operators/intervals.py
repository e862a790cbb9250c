"""15-minute feed and messenger metrics, the input of the alert detectors.

Buckets start on UTC quarter hours. The alert series keeps only buckets present
in both logs (an inner join), so a bucket where either product is silent is
skipped, not zero; :func:`interval_gaps` lists those buckets separately.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import (
    as_timestamp,
    count_action,
    floor_quarter_hour,
    in_time_range,
    quarter_hour,
    safe_ratio,
)
from feedpulse.sources.schemas import INTERVAL_METRICS


def feed_interval_metrics(feed: DataFrame) -> DataFrame:
    """Per quarter hour with feed rows: distinct users, views, likes and CTR."""
    return (
        feed.groupBy(quarter_hour("time").alias("ts"))
        .agg(
            F.count_distinct("user_id").alias("active_users_feed"),
            count_action("view").alias("views"),
            count_action("like").alias("likes"),
        )
        .withColumn("ctr", safe_ratio("likes", "views"))
    )


def messenger_interval_metrics(messages: DataFrame) -> DataFrame:
    """Per quarter hour with messages: distinct senders and messages."""
    return messages.groupBy(quarter_hour("time").alias("ts")).agg(
        F.count_distinct("user_id").alias("active_users_messenger"),
        F.count(F.lit(1)).alias("messages"),
    )


def combine_interval_metrics(feed_side: DataFrame, messenger_side: DataFrame) -> DataFrame:
    """Join the two sides on buckets present in both and order the six metrics."""
    return feed_side.join(messenger_side, "ts", "inner").select(
        "ts",
        F.to_date("ts").alias("date"),
        "active_users_feed",
        "active_users_messenger",
        "views",
        "likes",
        "ctr",
        "messages",
    )


def interval_metrics_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The six 15-minute metrics for every bucket of the logs present in both."""
    return combine_interval_metrics(feed_interval_metrics(feed), messenger_interval_metrics(messages))


def alert_window(now, lookback_days: int = 1) -> tuple[dt.datetime, dt.datetime]:
    """Time range judged by an alert run at clock ``now``.

    From 00:00 ``lookback_days`` days before ``now``'s date up to the start of the
    bucket holding ``now``, which is still open and never counted.
    """
    clock = as_timestamp(now)
    start = dt.datetime.combine(clock.date() - dt.timedelta(days=lookback_days), dt.time())
    return start, floor_quarter_hour(clock)


def interval_metrics(feed: DataFrame, messages: DataFrame, now, lookback_days: int = 1) -> DataFrame:
    """The six 15-minute metrics from yesterday 00:00 to the last closed bucket at ``now``."""
    start, end = alert_window(now, lookback_days)
    return interval_metrics_history(
        feed.where(in_time_range(start, end)), messages.where(in_time_range(start, end))
    )


def to_long(wide: DataFrame, metrics: Sequence[str] = INTERVAL_METRICS, keys: Sequence[str] = ("ts",)) -> DataFrame:
    """Unpivot metric columns to ``(keys..., metric, value)`` with double values."""
    return wide.select(
        *keys,
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
            )
        ),
    )


def interval_gaps(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Quarter hours between the first and last bucket with rows where either log is silent.

    The calendar of buckets is generated from the two time bounds; it has one row
    per quarter hour of the covered span, independent of the number of events.
    """
    feed_rows = feed.groupBy(quarter_hour("time").alias("ts")).agg(F.count(F.lit(1)).alias("feed_rows"))
    message_rows = messages.groupBy(quarter_hour("time").alias("ts")).agg(
        F.count(F.lit(1)).alias("message_rows")
    )
    both = feed_rows.join(message_rows, "ts", "full")
    calendar = both.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 15 MINUTES"))).alias("ts")
    )
    return (
        calendar.join(both, "ts", "left")
        .select(
            "ts",
            F.coalesce(F.col("feed_rows"), F.lit(0)).cast("long").alias("feed_rows"),
            F.coalesce(F.col("message_rows"), F.lit(0)).cast("long").alias("message_rows"),
        )
        .where((F.col("feed_rows") == 0) | (F.col("message_rows") == 0))
    )
