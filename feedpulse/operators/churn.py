"""Chances that users who were active last week stay away next week.

The model learns from earlier weeks of the same logs: who was active in the seven days
before a past date, and did they come back in the seven days from that date on? Nothing
from the run date on is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, ts_literal, utc_date
from feedpulse.session import ensure_checkpoint_dir

WEEK = 7


def weeks_before(feed: DataFrame, messages: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per user and date of ``dates`` with activity in the week before: ``features`` and ``left``.

    ``features`` holds a flag for each of the seven days and the numbers of feed rows and
    sent messages; ``left`` is 1 without activity in the seven days from the date on.
    """
    days = (
        feed.select("user_id", utc_date("time").alias("day"), F.lit(1).alias("feed_rows"), F.lit(0).alias("messages"))
        .unionByName(messages.select("user_id", utc_date("time").alias("day"), F.lit(0).alias("feed_rows"), F.lit(1).alias("messages")))
        .groupBy("user_id", "day")
        .agg(F.sum("feed_rows").alias("feed_rows"), F.sum("messages").alias("messages"))
    )
    age = F.datediff("date", "day")
    near = days.withColumn("date", F.explode(F.array(*map(F.lit, dates)))).withColumn("age", age).where(F.col("age").between(1 - WEEK, WEEK))
    before = F.col("age") >= 1
    flags = [F.max((F.col("age") == k).cast("double")) for k in range(1, WEEK + 1)]
    amounts = [F.log1p(F.sum(F.when(before, F.col(c)).otherwise(0)).cast("double")) for c in ("feed_rows", "messages")]
    return (
        near.groupBy("user_id", "date")
        .agg(F.bool_or(before).alias("active"), F.array(*flags, *amounts).alias("features"), F.bool_and(before).cast("double").alias("left"))
        .where("active")
        .drop("active")
    )


def user_churn_scores(feed: DataFrame, messages: DataFrame, run_date, past_dates: int = 4) -> DataFrame:
    """``churn_score`` from 0 to 1 of every user active in the week before ``run_date``.

    Learnt from the ``past_dates`` latest dates whose following week is over. If nobody left
    or nobody stayed, the score is the smoothed share of those who left.
    """
    run = as_date(run_date)
    known = F.col("time") < ts_literal(run)
    past = [run - dt.timedelta(days=WEEK + i) for i in range(past_dates)]
    ensure_checkpoint_dir(feed.sparkSession)
    weeks = weeks_before(feed.where(known), messages.where(known), [run, *past]).checkpoint()
    lessons, current = weeks.where(F.col("date") < F.lit(run)), weeks.where(F.col("date") == F.lit(run))
    users, left = lessons.agg(F.count("left"), F.coalesce(F.sum("left"), F.lit(0.0))).first()
    if left in (0, users):
        return current.select("user_id", F.lit((left + 1) / (users + 2)).alias("churn_score"))
    model = LogisticRegression(labelCol="left", regParam=0.001).fit(lessons.select("left", array_to_vector("features").alias("features")))
    # A plain expression: the fitted model holds on to the session, which can't always be sent to the executors.
    odds = F.lit(model.intercept) + sum(F.col("features")[i] * F.lit(float(c)) for i, c in enumerate(model.coefficients))
    return current.select("user_id", (1 / (1 + F.exp(-odds))).alias("churn_score"))
