"""Churn scores against what the logs show from the run date on."""

import os
import tempfile

from pyspark.sql import functions as F

from feedpulse.operators.churn import user_churn_scores
from feedpulse.sinks.tables import replace_partitions
from feedpulse.sources.tables import read_feed_actions, read_message_actions


def test_scores_rank_those_who_leave_and_ignore_later_rows(spark, sf001):
    feed, messages = read_feed_actions(spark, sf001), read_message_actions(spark, sf001)
    scores = user_churn_scores(feed, messages, "2025-03-20").toPandas().sort_values("user_id", ignore_index=True)
    known = F.col("time") < "2025-03-20"
    early = user_churn_scores(feed.where(known), messages.where(known), "2025-03-20").toPandas()
    early = early.sort_values("user_id", ignore_index=True)
    assert (scores["user_id"] == early["user_id"]).all()
    assert (scores["churn_score"] - early["churn_score"]).abs().max() < 1e-6

    active = feed.select("user_id", "time").unionByName(messages.select("user_id", "time"))
    last_week = active.where(known & (F.col("time") >= "2025-03-13")).select("user_id").distinct()
    assert set(scores["user_id"]) == {r[0] for r in last_week.collect()} and scores["user_id"].is_unique
    next_week = active.where(~known & (F.col("time") < "2025-03-27")).select("user_id").distinct()
    left = ~scores["user_id"].isin([r[0] for r in next_week.collect()])
    n_left, n_stayed = left.sum(), (~left).sum()
    assert min(n_left, n_stayed) >= 30
    right = scores["churn_score"].rank()[left].sum() - n_left * (n_left + 1) / 2
    assert right / (n_left * n_stayed) >= 0.7
    assert abs(scores["churn_score"].mean() - left.mean()) <= 0.05


def test_scores_without_anything_to_learn_from(spark):
    feed = spark.sql("SELECT 1L AS user_id, TIMESTAMP '2025-03-19 10:00:00' AS time")
    assert [tuple(r) for r in user_churn_scores(feed, feed.limit(0), "2025-03-20").collect()] == [(1, 0.5)]


def test_scores_after_a_write_was_observed(spark):
    feed = spark.sql("SELECT explode(sequence(1L, 40L)) AS user_id, TIMESTAMP '2025-03-10 10:00:00' AS time")
    feed = feed.unionByName(spark.sql("SELECT explode(sequence(1L, 20L)) AS user_id, TIMESTAMP '2025-03-15 10:00:00' AS time"))
    table = os.path.join(tempfile.mkdtemp(prefix="churn-"), "written")
    assert replace_partitions(feed, table, ["user_id"]) == 60
    assert user_churn_scores(feed, feed.limit(0), "2025-03-20").count() == 20
