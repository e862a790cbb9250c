"""Laws the tables must satisfy on real-sized input, and independence from row
order and partitioning."""

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import activity as A
from feedpulse.operators import kpis as K
from feedpulse.operators.detectors import alert_backtest
from feedpulse.operators.intervals import interval_metrics_history, to_long
from feedpulse.plans.schedule import DEFAULT_RUN_DATE
from feedpulse.sources.tables import read_feed_actions, read_message_actions

REPORTED = "2025-03-19"


@pytest.fixture(scope="module")
def logs(spark, sf001):
    return read_feed_actions(spark, sf001), read_message_actions(spark, sf001)


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is not None, str(v)) for v in row])


def test_overlap_sums_to_app_dau_every_day(logs):
    both = K.app_dau_and_overlap(*logs)
    assert both.where(F.col("dau") != F.col("feed_only") + F.col("messenger_only") + F.col("both_products")).count() == 0
    assert _set(K.app_dau(*logs)) == _set(both.select("date", "dau"))


def test_each_dimension_has_the_same_totals(logs):
    for message_users in ("inner", "full"):
        slices = A.dimension_slices(A.user_daily_activity(*logs, REPORTED, message_users), DEFAULT_RUN_DATE)
        metrics = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
        totals = slices.groupBy("dimension").agg(*[F.sum(m) for m in metrics]).drop("dimension").distinct()
        assert totals.count() == 1


def test_full_slices_are_at_least_the_inner_ones(logs):
    inner = A.dimension_slices(A.user_daily_activity(*logs, REPORTED, "inner"), DEFAULT_RUN_DATE)
    full = A.dimension_slices(A.user_daily_activity(*logs, REPORTED, "full"), DEFAULT_RUN_DATE)
    metrics = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
    a = inner.groupBy("dimension").agg(*[F.sum(m).alias(m) for m in metrics]).collect()
    b = {r["dimension"]: r for r in full.groupBy("dimension").agg(*[F.sum(m).alias(m) for m in metrics]).collect()}
    for r in a:
        assert all(b[r["dimension"]][m] >= r[m] for m in metrics)


def test_message_counts_are_conserved(logs):
    messages = logs[1]
    assert A.message_pair_counts(messages).agg(F.sum("messages")).first()[0] == messages.count()
    full = A.user_message_activity(messages, REPORTED, how="full").agg(
        F.sum("messages_sent"), F.sum("messages_received")
    ).first()
    day = messages.where(F.to_date("time") == REPORTED)
    assert full[0] == day.count()
    assert full[1] == day.where(F.col("receiver_id").isNotNull()).count()


def test_new_users_sum_to_distinct_user_source_pairs(logs):
    feed = logs[0]
    total = K.new_users_by_source_history(feed).agg(F.sum("new_users")).first()[0]
    assert total == feed.select("user_id", "source").distinct().count()


def test_row_order_and_partitioning_change_nothing(spark, logs):
    feed, messages = logs
    shuffled_feed = feed.repartition(13).orderBy(F.rand(3))
    shuffled_messages = messages.repartition(5).orderBy(F.rand(4))
    assert _set(A.user_daily_activity(feed, messages, REPORTED)) == _set(
        A.user_daily_activity(shuffled_feed, shuffled_messages, REPORTED)
    )
    assert _set(K.rolling_active_users(feed, messages)) == _set(K.rolling_active_users(shuffled_feed, shuffled_messages))
    assert _set(alert_backtest(to_long(interval_metrics_history(feed, messages)))) == _set(
        alert_backtest(to_long(interval_metrics_history(shuffled_feed, shuffled_messages)))
    )
