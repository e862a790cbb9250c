"""Exact distinct users of any range of dates, from one small table.

A user counts in a range by their first active day in it: that is the day on which they were
active again after a pause that began before the range. So it is enough to know, for every
two dates, how many users were active on both and never between. These counts are sums over
users, however many there are, and no set of users is kept or merged for an answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUDIENCES = {"feed_users": "in_feed", "messenger_users": "in_messenger", "active_users": "in_feed OR in_messenger"}


def return_counts(days: DataFrame) -> DataFrame:
    """Users by ``audience``, ``date`` and their last active date ``before`` it (null for the first one).

    ``days`` has one row per date and active user, as :func:`feedpulse.operators.kpis.user_days` gives them.
    """
    audiences = F.filter(F.array(*[F.when(F.expr(wanted), name) for name, wanted in AUDIENCES.items()]), lambda a: a.isNotNull())
    member = days.select("date", "user_id", F.explode(audiences).alias("audience"))
    before = F.lag("date").over(Window.partitionBy("audience", "user_id").orderBy("date"))
    return member.select("audience", "date", before.alias("before")).groupBy("audience", "before", "date").agg(F.count(F.lit(1)).alias("users"))


def span_audiences(returns: DataFrame) -> DataFrame:
    """Feed, messenger, common and all active users of every range of dates in ``returns``."""
    ends = returns.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    dates = ends.select("last", F.explode(F.sequence("first", "last")).alias("from_date"))
    spans = dates.select("from_date", F.explode(F.sequence("from_date", "last")).alias("to_date"))
    # Who returns on a date is new to all ranges that begin after their last active day.
    first = F.coalesce(F.date_add("before", 1), returns.agg(F.min("date")).scalar())
    fresh = returns.select("audience", F.col("date").alias("to_date"), "users", F.explode(F.sequence(first, "date")).alias("from_date"))
    fresh = fresh.groupBy("from_date", "to_date").pivot("audience", [*AUDIENCES]).sum("users")
    so_far = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = spans.join(fresh, ["from_date", "to_date"], "left").select(
        "from_date", "to_date", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in AUDIENCES]
    )
    common = F.col("feed_users") + F.col("messenger_users") - F.col("active_users")
    return totals.select("from_date", "to_date", "feed_users", "messenger_users", common.alias("both_products"), "active_users")
