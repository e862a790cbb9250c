"""Per-user daily activity and the engagement slices built from it.

The daily slice job joins three per-user tables: feed activity of the reported
day, messenger activity of the same day, and the attribute tuples each user has
shown in the feed over all history. The per-user tables are aggregated before
they are joined, so the joins see one row per user rather than raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, count_action, in_days, utc_date
from feedpulse.sources.schemas import SLICE_METRICS

FEED_METRICS = ("views", "likes")
MESSAGE_METRICS = ("messages_received", "messages_sent", "users_received", "users_sent")
PROFILE_COLUMNS = ("age", "gender", "os")
DEFAULT_DIMENSIONS = ("os", "gender", "age")


def user_feed_activity(feed: DataFrame, day) -> DataFrame:
    """Views and likes per user on ``day``.

    Every user with a feed row that day gets a row, even if the row's action is
    neither ``view`` nor ``like`` exactly.
    """
    return (
        feed.where(in_days(day, day))
        .groupBy("user_id")
        .agg(count_action("view").alias("views"), count_action("like").alias("likes"))
    )


def message_pair_counts(messages: DataFrame, day=None, last_day=None) -> DataFrame:
    """Messages per directed (sender, receiver) pair and UTC date.

    A NULL receiver forms its own pair. This is the only aggregation over raw
    messages; per-user statistics roll these pairs up, which keeps a receiver
    with millions of incoming messages down to one row per sender before the
    second shuffle.
    """
    rows = messages
    if day is not None:
        rows = rows.where(in_days(day, last_day or day))
    return rows.groupBy(utc_date("time").alias("date"), "user_id", "receiver_id").agg(
        F.count(F.lit(1)).alias("messages")
    )


def message_stats(pairs: DataFrame, keys: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """Roll the pair table up into per-user message statistics, both directions at once.

    Each pair contributes a *sent* row to its sender and a *received* row to its
    receiver (a NULL receiver gives no received row), and one aggregation per
    (keys, user) sums both kinds. So the pair table is shuffled once and no join
    between the two sides is needed. ``how="inner"`` keeps users with both sent and
    received messages, ``how="full"`` every user with either.
    """
    keys = list(keys)
    n, peer, sent = F.col("n"), F.col("peer"), F.col("is_sent")
    sides = pairs.select(
        *keys,
        F.inline(
            F.array(
                F.struct(
                    F.col("user_id").alias("uid"),
                    F.lit(True).alias("is_sent"),
                    F.col("receiver_id").alias("peer"),
                    F.col("messages").alias("n"),
                ),
                F.struct(
                    F.col("receiver_id").alias("uid"),
                    F.lit(False).alias("is_sent"),
                    F.col("user_id").alias("peer"),
                    F.col("messages").alias("n"),
                ),
            )
        ),
    ).where(F.col("uid").isNotNull())
    stats = sides.groupBy(*keys, F.col("uid").alias("user_id")).agg(
        F.coalesce(F.sum(F.when(~sent, n)), F.lit(0)).cast("long").alias("messages_received"),
        F.coalesce(F.sum(F.when(sent, n)), F.lit(0)).cast("long").alias("messages_sent"),
        F.count(F.when(~sent, peer)).cast("long").alias("users_received"),
        F.count(F.when(sent, peer)).cast("long").alias("users_sent"),
    )
    if how == "inner":
        stats = stats.where((F.col("messages_sent") > 0) & (F.col("messages_received") > 0))
    elif how != "full":
        raise ValueError(f"how must be 'inner' or 'full', not {how!r}")
    return stats


def user_message_activity(messages: DataFrame, day, how: str = "inner") -> DataFrame:
    """Messages sent and received and distinct peers each way, per user on ``day``.

    ``how="inner"`` keeps only users who both sent and received that day, as the
    daily job does; ``how="full"`` keeps every user who sent or received, with 0
    for a missing side. A self-message counts on both sides; a NULL receiver
    counts as sent only.
    """
    pairs = message_pair_counts(messages, day).drop("date")
    return message_stats(pairs, (), how)


def user_profiles(feed: DataFrame) -> DataFrame:
    """Every distinct (age, gender, os) tuple each user has shown in the feed.

    NULL is a value of its own, and text is compared exactly.
    """
    return feed.select("user_id", *PROFILE_COLUMNS).distinct()


def user_profile_conflicts(feed: DataFrame) -> DataFrame:
    """Users with more than one attribute tuple, and how many tuples and os values.

    Distinct counts treat NULL as a value, so the tuple set is first reduced to one
    row per (user, tuple) with map-side combining, then counted per user.
    """
    tuples = feed.groupBy("user_id", *PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    per_os = tuples.groupBy("user_id", "os").agg(
        F.count(F.lit(1)).alias("tuples"), F.sum("rows").alias("rows")
    )
    per_user = per_os.groupBy("user_id").agg(
        F.sum("tuples").alias("tuples"),
        F.count(F.lit(1)).alias("os_values"),
        F.sum("rows").alias("rows"),
    )
    return per_user.where(F.col("tuples") > 1).select(
        "user_id",
        F.col("tuples").cast("long").alias("tuples"),
        F.col("os_values").cast("long").alias("os_values"),
        F.col("rows").cast("long").alias("rows"),
    )


def _fill_activity(joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    return joined.select(
        *keys,
        "user_id",
        F.coalesce(F.col("age"), F.lit(0)).cast("int").alias("age"),
        F.coalesce(F.col("gender"), F.lit(0)).cast("int").alias("gender"),
        F.coalesce(F.col("os"), F.lit("0")).alias("os"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in SLICE_METRICS],
    )


def user_daily_activity(
    feed: DataFrame,
    messages: DataFrame,
    day,
    message_users: str = "inner",
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Feed and messenger metrics of ``day`` per user and profile tuple.

    Users are those with feed rows that day or with message statistics (by default
    only users who both sent and received; ``message_users="full"`` keeps every
    messaging user). Each is joined to every profile tuple from all feed history:
    users never seen in the feed drop out and a user with k tuples gives k rows.
    Missing metrics and NULL age and gender become 0; a NULL os becomes '0'.

    ``profiles`` may be a maintained profile table (see
    :func:`feedpulse.plans.daily_etl.update_profile_table`) so the day's job does
    not rescan all feed history; by default it is derived from ``feed``.
    """
    feed_part = user_feed_activity(feed, day)
    message_part = user_message_activity(messages, day, how=message_users)
    active = feed_part.join(message_part, "user_id", "full")
    tuples = user_profiles(feed) if profiles is None else profiles.select("user_id", *PROFILE_COLUMNS)
    joined = active.join(tuples, "user_id", "inner")
    return _fill_activity(joined, [])


def user_daily_activity_history(
    feed: DataFrame, messages: DataFrame, message_users: str = "inner", profiles: DataFrame | None = None
) -> DataFrame:
    """:func:`user_daily_activity` for every date of the logs, with a ``date`` column.

    One pass over each log computes all days at once: the per-user tables are keyed
    by (date, user) and the profile table is shared by every day.
    """
    feed_part = feed.groupBy(utc_date("time").alias("date"), "user_id").agg(
        count_action("view").alias("views"), count_action("like").alias("likes")
    )
    message_part = message_stats(message_pair_counts(messages), ["date"], message_users)
    active = feed_part.join(message_part, ["date", "user_id"], "full")
    tuples = user_profiles(feed) if profiles is None else profiles.select("user_id", *PROFILE_COLUMNS)
    joined = active.join(tuples, "user_id", "inner")
    return _fill_activity(joined, ["date"])


def slices_as_of(feed: DataFrame, messages: DataFrame, dimensions: Sequence[str] = DEFAULT_DIMENSIONS) -> DataFrame:
    """Slices of every date with each user once, under the attributes they had shown last by the end of that date.

    A missing attribute is passed over for an older one; of values shown at the same time
    the smallest counts; users who never showed any count under '0'. Later rows never change
    the slices of a date. The feed is reduced to one row per user and date before its
    attributes are carried forward, so a busy user has as many rows as there are dates.
    """
    latest = {d: F.min(F.when(F.col(d).isNotNull(), F.struct((-F.unix_micros("time")).alias("age_of_row"), F.col(d).alias("value")))) for d in dimensions}
    feed_part = feed.groupBy(utc_date("time").alias("date"), "user_id").agg(
        count_action("view").alias("views"), count_action("like").alias("likes"), *[value.alias(d) for d, value in latest.items()]
    )
    active = feed_part.join(message_stats(message_pair_counts(messages), ["date"], "full"), ["date", "user_id"], "full")
    so_far = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    known = [F.coalesce(F.last(d, ignorenulls=True).over(so_far)["value"].cast("string"), F.lit("0")).alias(d) for d in dimensions]
    activity = active.select("date", *known, *[F.coalesce(m, F.lit(0)).alias(m) for m in SLICE_METRICS])
    return slice_sums(activity, ["date"], dimensions).select(F.date_add("date", 1).alias("event_date"), "dimension", "dimension_value", *SLICE_METRICS)


def _unpivot_dimensions(activity: DataFrame, dimensions: Sequence[str]) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(d).alias("dimension"),
                    F.col(d).cast("string").alias("dimension_value"),
                )
                for d in dimensions
            ]
        )
    )


def slice_sums(
    activity: DataFrame,
    keys: Sequence[str] = (),
    dimensions: Sequence[str] = DEFAULT_DIMENSIONS,
    metrics: Sequence[str] = SLICE_METRICS,
) -> DataFrame:
    """Sum ``metrics`` per dimension value, for each of ``dimensions``, per ``keys``.

    The rows are fanned out to (dimension, value) pairs and summed in one
    aggregation, so all dimensions share a single shuffle of pre-combined rows.
    Values are the dimension column as text.
    """
    keys = list(keys)
    exploded = activity.select(*keys, *metrics, _unpivot_dimensions(activity, dimensions))
    return exploded.groupBy(*keys, "dimension", "dimension_value").agg(
        *[F.sum(m).cast("long").alias(m) for m in metrics]
    )


def dimension_slices(
    activity: DataFrame,
    event_date,
    dimensions: Sequence[str] = DEFAULT_DIMENSIONS,
    metrics: Sequence[str] = SLICE_METRICS,
) -> DataFrame:
    """The slice table rows of one run date from :func:`user_daily_activity` rows.

    ``users_sent`` and ``users_received`` are sums of per-user distinct counts, so a
    slice counts (user, peer) pairs, not people.
    """
    sums = slice_sums(activity, (), dimensions, metrics)
    return sums.select(
        F.lit(as_date(event_date)).alias("event_date"), "dimension", "dimension_value", *metrics
    )


def weekly_dimension_slices(
    activity_history: DataFrame,
    dimensions: Sequence[str] = DEFAULT_DIMENSIONS,
    metrics: Sequence[str] = SLICE_METRICS,
) -> DataFrame:
    """Slice sums per calendar week (Monday start) from the daily activity history."""
    weekly = activity_history.withColumn("week_start", F.date_trunc("week", "date").cast("date"))
    return slice_sums(weekly, ["week_start"], dimensions, metrics)
