"""Approximate distinct counts and quantiles for very large logs.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``, Apache
DataSketches). While a group is small, a sketch keeps shortened hashes of its values,
of which two may rarely be equal, so small groups take the larger count of two
sketches with independent hashes. Large ones are right within a fraction
of a percent. Sketches are combined map-side, so a post viewed by a tenth of
all users costs one sketch per task rather than a shuffle of its viewers.
Stored sketches (``*_sketch`` helpers) can be unioned later, e.g. into weekly
counts, without rereading the logs.

Quantiles use ``percentile_approx``, whose rank error is ``1/accuracy``; the
returned value is always one of the input values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_action, quarter_hour, utc_date

# log2 of the number of HLL buckets: relative standard error about 0.8%.
DEFAULT_LG_K = 14
DEFAULT_ACCURACY = 10000
# Groups below this many values are counted twice; the second sketch need not hold more.
SMALL = 64
SMALL_LG_K = 12


def distinct_sketch(c: str, lg_k: int = DEFAULT_LG_K) -> Column:
    """An HLL sketch of the distinct values of ``c`` (mergeable, binary)."""
    return F.hll_sketch_agg(F.col(c), lg_k)


def approx_distinct(c: str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct values of ``c``; see the module's text for small groups."""
    count = F.hll_sketch_estimate(distinct_sketch(c, lg_k))
    again = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), SMALL_LG_K))
    return F.when(count < SMALL, F.greatest(count, again)).otherwise(count)


def approx_app_dau(feed: DataFrame, messages: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct users with a feed row or a sent message, per UTC date.

    Both logs feed one sketch per date, so a user active in both counts once.
    """
    users = feed.select(utc_date("time").alias("date"), "user_id").unionByName(
        messages.select(utc_date("time").alias("date"), "user_id")
    )
    return users.groupBy("date").agg(approx_distinct("user_id", lg_k).alias("dau_approx"))


def daily_user_sketches(feed: DataFrame, messages: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One stored HLL sketch of active users per date, for later unions (weeks, months)."""
    users = feed.select(utc_date("time").alias("date"), "user_id").unionByName(
        messages.select(utc_date("time").alias("date"), "user_id")
    )
    return users.groupBy("date").agg(distinct_sketch("user_id", lg_k).alias("users_sketch"))


def approx_interval_active_users(feed: DataFrame, messages: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per quarter hour present in both logs: estimated feed users and senders,
    exact views and messages."""
    feed_side = feed.groupBy(quarter_hour("time").alias("ts")).agg(
        approx_distinct("user_id", lg_k).alias("feed_users_approx"), count_action("view").alias("views")
    )
    message_side = messages.groupBy(quarter_hour("time").alias("ts")).agg(
        approx_distinct("user_id", lg_k).alias("senders_approx"), F.count(F.lit(1)).alias("messages")
    )
    return feed_side.join(message_side, "ts", "inner").select(
        "ts", "feed_users_approx", "senders_approx", "views", "messages"
    )


def approx_post_reach(feed: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per post over all history: estimated distinct viewers and exact view rows."""
    views = feed.where(F.col("post_id").isNotNull() & (F.col("action") == "view"))
    return views.groupBy("post_id").agg(
        approx_distinct("user_id", lg_k).alias("viewers_approx"), F.count(F.lit(1)).alias("views")
    )


def approx_activity_quantiles(feed: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per date: active feed users and approximate p50, p90, p99 of views per user.

    Every user with a feed row that day contributes, zero views included.
    """
    per_user = feed.groupBy(utc_date("time").alias("date"), "user_id").agg(count_action("view").alias("views"))
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return per_user.groupBy("date").agg(F.count(F.lit(1)).alias("users"), q.alias("q")).select(
        "date",
        "users",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


__all__ = [
    "approx_activity_quantiles",
    "approx_rolling_active_users",
    "approx_app_dau",
    "approx_distinct",
    "approx_interval_active_users",
    "approx_post_reach",
    "daily_user_sketches",
    "distinct_sketch",
]


def approx_rolling_active_users(feed: DataFrame, messages: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated daily, 7-day and 28-day active users per date, from daily sketches.

    Each date's active users are sketched once; a window of days is the union of
    its daily sketches. The join pairs each date with the dates of its 28-day
    window over the per-date sketch table, whose size depends only on the number
    of days. The daily sketches feed both sides of the join.
    """
    daily = daily_user_sketches(feed, messages, lg_k)
    days = daily.select(F.col("date").alias("day"))
    window = days.join(
        daily, (F.col("date") <= F.col("day")) & (F.col("date") > F.date_sub(F.col("day"), 28)), "inner"
    )
    age = F.datediff(F.col("day"), F.col("date"))
    return window.groupBy(F.col("day").alias("date")).agg(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age == 0, F.col("users_sketch")))).alias("dau_approx"),
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < 7, F.col("users_sketch")))).alias("wau_approx"),
        F.hll_sketch_estimate(F.hll_union_agg(F.col("users_sketch"))).alias("mau_approx"),
    )
