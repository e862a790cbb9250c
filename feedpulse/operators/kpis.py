"""Daily product KPIs: feed and app metrics, active users, audiences and cohorts.

All distinct counts are exact. Spark plans them as a two-level aggregation (first
on the grouping keys plus the counted column, then on the keys), so a hot day or
a hot post is spread over many tasks before its final count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, count_action, in_days, safe_ratio, utc_date
from feedpulse.functions.rows import deal


def _window_days(as_of, days: int) -> tuple[dt.date, dt.date]:
    """The ``days`` calendar days before the run date ``as_of``, ends included."""
    run = as_date(as_of)
    return run - dt.timedelta(days=days), run - dt.timedelta(days=1)


def feed_kpis(feed: DataFrame) -> DataFrame:
    """DAU, likes, views and CTR per UTC date of the given feed rows."""
    return (
        feed.groupBy(utc_date("time").alias("date"))
        .agg(
            F.count_distinct("user_id").alias("dau"),
            count_action("like").alias("likes"),
            count_action("view").alias("views"),
        )
        .withColumn("ctr", safe_ratio("likes", "views"))
    )


def feed_daily_kpis(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Feed DAU, likes, views and CTR for each of the ``days`` days before ``as_of``."""
    lo, hi = _window_days(as_of, days)
    return feed_kpis(feed.where(in_days(lo, hi)))


def feed_day_summary(feed: DataFrame, day) -> DataFrame:
    """One row for ``day``: DAU, likes and views (0 when empty) and CTR (NULL then)."""
    d = as_date(day)
    return (
        feed.where(in_days(d, d))
        .agg(
            F.count_distinct("user_id").alias("dau"),
            count_action("like").alias("likes"),
            count_action("view").alias("views"),
        )
        .select(
            F.lit(d).alias("date"),
            F.col("dau").cast("long").alias("dau"),
            F.col("likes").cast("long").alias("likes"),
            F.col("views").cast("long").alias("views"),
            safe_ratio("likes", "views").alias("ctr"),
        )
    )


def app_kpis(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Likes, views, CTR, posts acted on and messages per date present in both logs."""
    feed_side = feed.groupBy(utc_date("time").alias("date")).agg(
        count_action("like").alias("likes"),
        count_action("view").alias("views"),
        F.count_distinct("post_id").alias("uniq_posts"),
    )
    message_side = messages.groupBy(utc_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    return feed_side.join(message_side, "date", "inner").select(
        "date",
        "likes",
        "views",
        safe_ratio("likes", "views").alias("ctr"),
        "messages",
        "uniq_posts",
    )


def app_daily_kpis(feed: DataFrame, messages: DataFrame, as_of, days: int = 8) -> DataFrame:
    """:func:`app_kpis` for the ``days`` days before the run date ``as_of``."""
    lo, hi = _window_days(as_of, days)
    return app_kpis(feed.where(in_days(lo, hi)), messages.where(in_days(lo, hi)))


def user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per (date, user) active in either product, with product flags.

    Feed activity is any feed row; messenger activity is having *sent* a message.
    Both logs are reduced to distinct (date, user) with map-side combining before
    the single shuffle that merges them.
    """
    feed_users = feed.select(
        utc_date("time").alias("date"), "user_id", F.lit(True).alias("in_feed"), F.lit(False).alias("in_messenger")
    )
    senders = messages.select(
        utc_date("time").alias("date"), "user_id", F.lit(False).alias("in_feed"), F.lit(True).alias("in_messenger")
    )
    return (
        feed_users.unionByName(senders)
        .groupBy("date", "user_id")
        .agg(F.bool_or("in_feed").alias("in_feed"), F.bool_or("in_messenger").alias("in_messenger"))
    )


def _overlap_counts():
    return [
        F.count_if(F.col("in_feed") & ~F.col("in_messenger")).alias("feed_only"),
        F.count_if(F.col("in_messenger") & ~F.col("in_feed")).alias("messenger_only"),
        F.count_if(F.col("in_feed") & F.col("in_messenger")).alias("both_products"),
    ]


def app_dau_and_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per date: cross-product DAU and its split into feed-only, messenger-only, both."""
    return (
        user_days(feed, messages)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("dau"), *_overlap_counts())
    )


def app_dau(feed: DataFrame, messages: DataFrame, as_of=None, days: int = 8) -> DataFrame:
    """Distinct users with a feed row or a sent message, per date.

    With ``as_of``, only the ``days`` days before the run date.
    """
    if as_of is not None:
        lo, hi = _window_days(as_of, days)
        feed, messages = feed.where(in_days(lo, hi)), messages.where(in_days(lo, hi))
    return user_days(feed, messages).groupBy("date").agg(F.count(F.lit(1)).alias("dau"))


def audience_overlap_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed-only, messenger-only and both-product users for every date in the logs."""
    return user_days(feed, messages).groupBy("date").agg(*_overlap_counts())


def audience_overlap(feed: DataFrame, messages: DataFrame, day) -> DataFrame:
    """The audience split of one day; always one row, with zeros when it is empty."""
    d = as_date(day)
    days = user_days(feed.where(in_days(d, d)), messages.where(in_days(d, d)))
    return days.agg(*_overlap_counts()).select(
        F.lit(d).alias("date"), "feed_only", "messenger_only", "both_products"
    )


def messenger_only_users(feed: DataFrame, messages: DataFrame, day) -> DataFrame:
    """Senders of ``day`` with no feed row that day, and their message counts."""
    d = as_date(day)
    senders = (
        messages.where(in_days(d, d)).groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"))
    )
    feed_users = feed.where(in_days(d, d)).select("user_id")
    return senders.join(feed_users, "user_id", "left_anti")


def feed_only_users(feed: DataFrame, messages: DataFrame, day) -> DataFrame:
    """Feed users of ``day`` who sent no message that day, and their feed rows."""
    d = as_date(day)
    feed_users = feed.where(in_days(d, d)).groupBy("user_id").agg(F.count(F.lit(1)).alias("feed_rows"))
    senders = messages.where(in_days(d, d)).select("user_id")
    return feed_users.join(senders, "user_id", "left_anti")


def user_first_seen(feed: DataFrame) -> DataFrame:
    """First feed date and row count of every (user, acquisition source) over all history.

    A NULL source is a source of its own; a user seen under two sources has two rows.
    """
    return feed.groupBy("user_id", "source").agg(
        F.min(utc_date("time")).alias("start_date"), F.count(F.lit(1)).alias("rows")
    )


def new_users_by_source_history(feed: DataFrame) -> DataFrame:
    """New (user, source) pairs per first-seen date and source over the whole log."""
    return (
        user_first_seen(feed)
        .groupBy("start_date", "source")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


def new_users_by_source(feed: DataFrame, as_of, days: int = 8) -> DataFrame:
    """New users per first-seen date and source, for the ``days`` days before ``as_of``.

    First-seen dates come from all history, so users active earlier are never new.
    """
    lo, hi = _window_days(as_of, days)
    return new_users_by_source_history(feed).where(F.col("start_date").between(lo, hi))


def date_range(spark: SparkSession, first_day, last_day, name: str = "date") -> DataFrame:
    """One row per calendar date from ``first_day`` to ``last_day``, ends included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(first_day)), F.lit(as_date(last_day)))).alias(name)
    )


def new_users_total(feed: DataFrame, as_of, days: int = 8) -> DataFrame:
    """New users over all sources per date, one row for each of the ``days`` days, 0 if none."""
    lo, hi = _window_days(as_of, days)
    per_day = (
        new_users_by_source(feed, as_of, days)
        .groupBy(F.col("start_date").alias("date"))
        .agg(F.sum("new_users").alias("new_users"))
    )
    return (
        date_range(feed.sparkSession, lo, hi)
        .join(per_day, "date", "left")
        .select("date", F.coalesce(F.col("new_users"), F.lit(0)).cast("long").alias("new_users"))
    )


def _covered_user_counts(days: DataFrame, span: int, name: str) -> DataFrame:
    """Per date, the number of users active on any of the ``span`` days ending there.

    An active day ``a`` covers dates ``a .. a + span - 1``. Each user's active days
    are merged into maximal covered segments (a window per user, bounded by the
    number of dates), and each segment becomes a +1 at its start and a -1 after its
    end. Summing those per date leaves one small row per date, whose running total
    is the exact count. No row is fanned out per covered date.
    """
    by_user = Window.partitionBy("user_id").orderBy("date")
    gap = F.datediff("date", F.lag("date").over(by_user))
    segments = (
        days.withColumn("starts", F.when(gap.isNull() | (gap > span), 1).otherwise(0))
        .withColumn("segment", F.sum("starts").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "segment")
        .agg(F.min("date").alias("first"), F.max("date").alias("last"))
    )
    edges = segments.select(
        F.inline(
            F.array(
                F.struct(F.col("first").alias("date"), F.lit(1).alias("delta")),
                F.struct(F.date_add("last", span).alias("date"), F.lit(-1).alias("delta")),
            )
        )
    )
    return edges.groupBy("date").agg(F.sum("delta").alias(name))


def rolling_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """DAU, 7-day and 28-day active users and stickiness (DAU/MAU) per date.

    Active means a feed row or a sent message that UTC date. Dates run from the
    first to the last date with rows in either log, gaps included. The running
    totals are taken over the per-date table, which has one row per calendar date
    however large the logs are.
    """
    days = user_days(feed, messages).select("date", "user_id")
    dau = days.groupBy("date").agg(F.count(F.lit(1)).alias("dau"))
    calendar = days.agg(F.min("date").alias("first"), F.max("date").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("date")
    )
    deltas = (
        calendar.join(dau, "date", "left")
        .join(_covered_user_counts(days, 7, "wau_delta"), "date", "left")
        .join(_covered_user_counts(days, 28, "mau_delta"), "date", "left")
    )
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return deltas.select(
        "date",
        F.coalesce(F.col("dau"), F.lit(0)).cast("long").alias("dau"),
        F.sum(F.coalesce(F.col("wau_delta"), F.lit(0))).over(running).cast("long").alias("wau"),
        F.sum(F.coalesce(F.col("mau_delta"), F.lit(0))).over(running).cast("long").alias("mau"),
    ).withColumn("stickiness", safe_ratio("dau", "mau"))


def source_cohort_retention(feed: DataFrame, max_offset: int = 7) -> DataFrame:
    """Share of each (start date, source) cohort with feed activity on each later day.

    A (user, source) pair belongs to the cohort of its first-seen date; it is
    retained on day ``k`` when its user has any feed row on ``start_date + k``.
    Offsets past the last date of the log are left out.
    """
    first = user_first_seen(feed).select("user_id", "source", "start_date")
    active = feed.select("user_id", utc_date("time").alias("date")).distinct()
    # The last date of the log, as a scalar subquery evaluated once.
    last_date = feed.agg(F.max(utc_date("time"))).scalar()
    offsets = (
        first.select(
            "user_id", "source", "start_date", F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("day_offset")
        )
        .withColumn("date", F.date_add("start_date", F.col("day_offset")))
        .where(F.col("date") <= last_date)
    )
    flagged = offsets.join(
        active.withColumn("active", F.lit(True)), ["user_id", "date"], "left"
    )
    cohorts = flagged.groupBy("start_date", "source", "day_offset").agg(
        F.count(F.lit(1)).alias("cohort_users"),
        F.count_if(F.coalesce(F.col("active"), F.lit(False))).alias("retained_users"),
    )
    return cohorts.select(
        "start_date",
        "source",
        F.col("day_offset").cast("int").alias("day_offset"),
        F.col("cohort_users").cast("long").alias("cohort_users"),
        F.col("retained_users").cast("long").alias("retained_users"),
        safe_ratio("retained_users", "cohort_users").alias("retention"),
    )


def post_daily_engagement(feed: DataFrame) -> DataFrame:
    """Views, likes, distinct viewers and CTR per (date, post).

    Rows are counted per user first. They are dealt by user and post before that, as few
    of them combine where they are read; a hot post is still spread over many tasks.
    """
    users = ["date", "post_id", "user_id"]
    rows = feed.where(F.col("post_id").isNotNull()).select(utc_date("time").alias("date"), "post_id", "user_id", "action")
    return (
        deal(rows, *users)
        .groupBy(*users)
        .agg(count_action("view").alias("views"), count_action("like").alias("likes"))
        .groupBy("date", "post_id")
        .agg(
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
            F.count_if((F.col("views") > 0) & F.col("user_id").isNotNull()).alias("viewers"),
        )
        .withColumn("ctr", safe_ratio("likes", "views"))
    )


def top_posts_daily(engagement: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed posts per date, ties broken by the smaller post id.

    A per-date window over the already aggregated (date, post) rows; the window's
    rank limit lets Spark keep only the top rows per task before the shuffle.
    """
    w = Window.partitionBy("date").orderBy(F.col("views").desc(), F.col("post_id").asc())
    return (
        engagement.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int").alias("rank"), "post_id", "views", "likes")
    )


def message_reciprocity(messages: DataFrame) -> DataFrame:
    """Per date: distinct directed pairs, mutual pairs and the share of mutual ones.

    Each directed pair is keyed by its unordered pair {min, max}; a pair seen in
    both directions has two directions under that key. Self-messages and NULL
    receivers are left out.
    """
    directed = (
        messages.where(F.col("receiver_id").isNotNull() & (F.col("receiver_id") != F.col("user_id")))
        .select(utc_date("time").alias("date"), "user_id", "receiver_id")
        .distinct()
    )
    unordered = directed.groupBy(
        "date",
        F.least("user_id", "receiver_id").alias("a"),
        F.greatest("user_id", "receiver_id").alias("b"),
    ).agg(F.count(F.lit(1)).alias("directions"))
    return unordered.groupBy("date").agg(
        F.sum("directions").cast("long").alias("directed_pairs"),
        F.count_if(F.col("directions") == 2).cast("long").alias("mutual_pairs"),
    ).withColumn(
        "mutual_share", safe_ratio(F.col("mutual_pairs") * F.lit(2), "directed_pairs")
    )


def event_duplicates(log: DataFrame, name: str) -> DataFrame:
    """Per UTC date of one log: rows, distinct rows and exact repeats.

    Rows are grouped by all their columns (NULLs equal) to find copies; the
    per-row-group counts are then summed per date. Copies are few, so rows are dealt
    by their columns before they are grouped, not combined where they are read.
    """
    copies = deal(log, *log.columns).groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy(utc_date("time").alias("date")).agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select(
        F.lit(name).alias("log"),
        "date",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def event_duplicates_report(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Repeated-row counts per log and date for both logs."""
    return event_duplicates(feed, "feed_actions").unionByName(
        event_duplicates(messages, "message_actions")
    )
