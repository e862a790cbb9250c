"""Visits and weekly growth of users across feed and messenger.

Receiving a message is no activity of one's own; sending one is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_action, quarter_hour


def user_sessions(feed: DataFrame, messages: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Split each user's actions where more than ``idle_minutes`` pass without one.

    Actions of one quarter hour are always in the same session, so they are added up
    first. What is left to order per user grows with time, not with the number of
    actions, which keeps very busy users from filling a task.
    """
    if idle_minutes < 15:
        raise ValueError("sessions need an idle time of at least a quarter hour")
    actions = feed.select("user_id", "time", "action", F.lit(True).alias("in_feed")).unionByName(
        messages.select("user_id", "time", F.lit(None).cast("string").alias("action"), F.lit(False).alias("in_feed"))
    )
    quarters = actions.groupBy("user_id", quarter_hour("time").alias("quarter")).agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.count_if("in_feed").alias("feed_rows"),
        count_action("view").alias("views"),
        count_action("like").alias("likes"),
        F.count_if(~F.col("in_feed")).alias("messages"),
    )
    by_user = Window.partitionBy("user_id").orderBy("quarter")
    idle = F.make_dt_interval(mins=F.lit(idle_minutes))
    starts = F.coalesce(F.col("first") > F.lag("last").over(by_user) + idle, F.lit(True))
    return (
        quarters.withColumn("starts", starts.cast("int"))
        .withColumn("session", F.sum("starts").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            *[F.sum(c).alias(c) for c in ("feed_rows", "views", "likes", "messages")],
        )
        .drop("session")
        .withColumn(
            "product",
            F.when(F.col("messages") == 0, "feed").when(F.col("feed_rows") == 0, "messenger").otherwise("both"),
        )
    )


def user_growth_weekly(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """New, retained, returned and lost users of every week from the first to the last one.

    Weeks start on Monday (UTC). A user who was active last week but is not this week is
    lost this week; one who comes back after at least a week's pause has returned.
    """
    week = F.to_date(F.date_trunc("week", "time")).alias("week_start")
    weeks = feed.select("user_id", week).unionByName(messages.select("user_id", week)).distinct()
    by_user = Window.partitionBy("user_id").orderBy("week_start")
    since = F.datediff("week_start", F.lag("week_start").over(by_user))
    until = F.datediff(F.lead("week_start").over(by_user), "week_start")
    per_week = (
        weeks.select("week_start", since.alias("since"), until.alias("until"))
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count_if(F.col("since").isNull()).alias("new_users"),
            F.count_if(F.col("since") == 7).alias("retained"),
            F.count_if(F.col("since") > 7).alias("returned"),
            F.count_if(F.coalesce(F.col("until") > 7, F.lit(True))).alias("leaving"),
        )
    )
    calendar = per_week.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    counted = calendar.join(per_week, "week_start", "left").na.fill(0)
    # One row per calendar week, however many users there are.
    before = F.lag("leaving", 1, 0).over(Window.orderBy("week_start"))
    return counted.select("week_start", "active", "new_users", "retained", "returned", before.alias("lost"))
