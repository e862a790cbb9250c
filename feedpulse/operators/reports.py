"""Daily report tables: the feed report and the twelve-metric app report.

Reports are result rows with typed values and a readable ``message`` column; how
they are delivered (chat, mail, dashboard) is left to the caller.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, in_days, round_half_even
from feedpulse.operators.comparisons import period_over_period
from feedpulse.operators.kpis import app_kpis, feed_day_summary, new_users_by_source_history, user_days

COUNT_METRICS = ("dau", "views", "likes", "uniq_posts", "messages")
AUDIENCE_METRICS = ("feed_only", "messenger_only", "both_products")
NEW_USER_METRICS = ("new_users", "new_users_ads", "new_users_organic")
# Row order of the app report.
APP_REPORT_METRICS = (
    "dau",
    "feed_only",
    "messenger_only",
    "both_products",
    "new_users",
    "new_users_ads",
    "new_users_organic",
    "ctr",
    "views",
    "likes",
    "uniq_posts",
    "messages",
)


def signed(c: Column) -> Column:
    """Text of a rounded change with '+' before positive values, 'n/a' for NULL."""
    text = c.cast("string")
    return F.when(c.isNull(), F.lit("n/a")).when(c > 0, F.concat(F.lit("+"), text)).otherwise(text)


def feed_report(feed: DataFrame, day) -> DataFrame:
    """The feed report row of ``day``: DAU, likes, views, CTR (3 places) and a message."""
    summary = feed_day_summary(feed, day)
    ctr = round_half_even("ctr", 3)
    message = F.format_string(
        "Feed on %s: DAU %s, likes %s, views %s, CTR %s",
        F.date_format("date", "yyyy-MM-dd"),
        F.col("dau").cast("string"),
        F.col("likes").cast("string"),
        F.col("views").cast("string"),
        F.coalesce(ctr.cast("string"), F.lit("n/a")),
    )
    return summary.select("date", "dau", "likes", "views", ctr.alias("ctr"), message.alias("message"))


def _long(wide: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return wide.select(
        "date",
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ),
    )


def app_metric_series(
    feed: DataFrame,
    messages: DataFrame,
    first_day=None,
    last_day=None,
    new_user_sources=("ads", "organic"),
    new_by_source: DataFrame | None = None,
) -> DataFrame:
    """Long daily series ``(date, metric, value)`` of the app metrics.

    dau, feed_only, messenger_only and both_products come from the active
    user-days of either log; likes, views, ctr, uniq_posts and messages only exist
    on days present in both logs; new_users (all sources) and one
    ``new_users_<source>`` per listed source are 0 on active days without new
    users. With a day range, the logs are cut to it before aggregating, except the
    first-seen dates, which need all feed history unless ``new_by_source`` already
    counts new users by ``start_date`` and ``source``.
    """
    f, m = feed, messages
    if first_day is not None:
        f = feed.where(in_days(first_day, last_day or first_day))
        m = messages.where(in_days(first_day, last_day or first_day))
    days = user_days(f, m)
    audience = days.groupBy("date").agg(
        F.count(F.lit(1)).alias("dau"),
        F.count_if(F.col("in_feed") & ~F.col("in_messenger")).alias("feed_only"),
        F.count_if(F.col("in_messenger") & ~F.col("in_feed")).alias("messenger_only"),
        F.count_if(F.col("in_feed") & F.col("in_messenger")).alias("both_products"),
    )
    first = new_users_by_source_history(feed) if new_by_source is None else new_by_source
    first = first.withColumnRenamed("start_date", "date")
    if first_day is not None:
        first = first.where(F.col("date").between(as_date(first_day), as_date(last_day or first_day)))
    new_users = first.groupBy("date").agg(
        F.sum("new_users").alias("new_users"),
        *[F.sum(F.when(F.col("source") == F.lit(s), F.col("new_users"))).alias(f"new_users_{s}") for s in new_user_sources],
    )
    new_cols = ["new_users", *[f"new_users_{s}" for s in new_user_sources]]
    with_new = audience.join(new_users, "date", "left").select(
        "date",
        "dau",
        *AUDIENCE_METRICS,
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in new_cols],
    )
    kpis = app_kpis(f, m)
    return _long(with_new, ["dau", *AUDIENCE_METRICS, *new_cols]).unionByName(
        _long(kpis, ["likes", "views", "ctr", "uniq_posts", "messages"])
    )


def app_period_over_period(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Day-over-day and week-over-week change of dau, likes, views, ctr, uniq_posts,
    messages and new_users over the whole log."""
    series = app_metric_series(feed, messages, new_user_sources=()).where(
        F.col("metric").isin("dau", "likes", "views", "ctr", "uniq_posts", "messages", "new_users")
        & F.col("value").isNotNull()
    )
    return period_over_period(series)


def app_report(
    feed: DataFrame, messages: DataFrame, day, lags: Sequence[int] = (1, 7), new_by_source: DataFrame | None = None
) -> DataFrame:
    """The twelve app report rows of ``day`` with changes against ``lags`` days earlier.

    Only the reported day and the compared days are read from the logs (plus all
    feed history for first-seen dates, unless ``new_by_source`` counts new users). Audience and new-user counts are 0 when
    absent, other missing values NULL. Changes use unrounded values; the three
    audience rows carry none. CTR is shown to 3 places.
    """
    d = as_date(day)
    wanted = [d] + [d - dt.timedelta(days=k) for k in lags]
    lo = min(wanted)
    spark = feed.sparkSession
    series = app_metric_series(feed, messages, lo, d, new_by_source=new_by_source).where(F.col("date").isin(*wanted))
    zero_metrics = [*AUDIENCE_METRICS, *NEW_USER_METRICS]
    grid = spark.createDataFrame(
        [(w, m, 0.0) for w in wanted for m in zero_metrics], "date date, metric string, zero double"
    )
    filled = series.join(F.broadcast(grid), ["date", "metric"], "full").select(
        "date", "metric", F.coalesce(F.col("value"), F.col("zero")).alias("value")
    )
    changes = period_over_period(filled, lags).where(F.col("date") == F.lit(d))
    order = spark.createDataFrame(
        [(i, m) for i, m in enumerate(APP_REPORT_METRICS)], "position int, metric string"
    )
    rows = F.broadcast(order).join(changes, "metric", "left")
    shown = F.when(F.col("metric") == "ctr", round_half_even("value", 3)).otherwise(F.col("value"))
    no_change = F.col("metric").isin(*AUDIENCE_METRICS)
    out = rows.select(
        F.lit(d).alias("date"),
        "position",
        "metric",
        shown.alias("value"),
        *[
            F.when(no_change, F.lit(None).cast("double")).otherwise(F.col(f"pct_{k}d")).alias(f"pct_{k}d")
            for k in lags
        ],
    )
    value_text = F.when(
        F.col("metric") == "ctr", F.format_string("%.3f", F.col("value"))
    ).otherwise(F.format_string("%.0f", F.col("value")))
    message = F.concat_ws(
        " ",
        F.col("metric"),
        F.coalesce(value_text, F.lit("n/a")),
        F.when(
            ~no_change,
            F.concat_ws(
                ", ",
                *[F.concat(signed(F.col(f"pct_{k}d")), F.lit(f"% vs {k}d ago")) for k in lags],
            ),
        ),
    )
    return out.select("date", "metric", "value", *[f"pct_{k}d" for k in lags], message.alias("message"), "position")
