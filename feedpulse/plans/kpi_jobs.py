"""Daily KPI, audience, cohort and post tables as runnable jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedpulse.operators import kpis as K
from feedpulse.operators.approx import (
    approx_activity_quantiles,
    approx_app_dau,
    approx_interval_active_users,
    approx_post_reach,
    approx_rolling_active_users,
)
from feedpulse.operators.churn import user_churn_scores
from feedpulse.operators.graph import messenger_components
from feedpulse.operators.segments import user_activity_segments
from feedpulse.operators.reports import app_period_over_period
from feedpulse.operators.spans import return_counts, span_audiences
from feedpulse.operators.visits import user_growth_weekly, user_sessions
from feedpulse.plans.schedule import reported_day, run_date
from feedpulse.session import new_workspace
from feedpulse.sinks.tables import read_table, replace_partitions
from feedpulse.sources.tables import read_feed_actions, read_message_actions

USER_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("in_feed", T.BooleanType()),
        T.StructField("in_messenger", T.BooleanType()),
        T.StructField("date", T.DateType()),
    ]
)


def _logs(spark, tables_dir):
    return read_feed_actions(spark, tables_dir), read_message_actions(spark, tables_dir)


def run_feed_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.feed_daily_kpis(read_feed_actions(spark, tables_dir), run_date(spark), days=7)


def run_feed_kpis_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.feed_kpis(read_feed_actions(spark, tables_dir))


def run_app_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.app_daily_kpis(*_logs(spark, tables_dir), run_date(spark), days=8)


def run_app_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.app_dau(*_logs(spark, tables_dir), as_of=run_date(spark), days=8)


def run_app_dau_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.app_dau(*_logs(spark, tables_dir))


def run_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.audience_overlap(*_logs(spark, tables_dir), reported_day(spark))


def run_audience_overlap_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.audience_overlap_history(*_logs(spark, tables_dir))


def run_messenger_only_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.messenger_only_users(*_logs(spark, tables_dir), reported_day(spark))


def run_feed_only_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.feed_only_users(*_logs(spark, tables_dir), reported_day(spark))


def run_user_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.user_first_seen(read_feed_actions(spark, tables_dir))


def run_new_users_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.new_users_by_source(read_feed_actions(spark, tables_dir), run_date(spark), days=8)


def run_new_users_by_source_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.new_users_by_source_history(read_feed_actions(spark, tables_dir))


def run_new_users_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.new_users_total(read_feed_actions(spark, tables_dir), run_date(spark), days=8)


def run_rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.rolling_active_users(*_logs(spark, tables_dir))


def run_source_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.source_cohort_retention(read_feed_actions(spark, tables_dir))


def run_post_daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.post_daily_engagement(read_feed_actions(spark, tables_dir))


def run_top_posts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.top_posts_daily(K.post_daily_engagement(read_feed_actions(spark, tables_dir)))


def run_message_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.message_reciprocity(read_message_actions(spark, tables_dir))


def run_event_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.event_duplicates_report(*_logs(spark, tables_dir))


def run_period_over_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_period_over_period(*_logs(spark, tables_dir))


def run_approx_app_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_app_dau(*_logs(spark, tables_dir))


def run_approx_interval_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_interval_active_users(*_logs(spark, tables_dir))


def run_approx_post_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_post_reach(read_feed_actions(spark, tables_dir))


def run_approx_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_activity_quantiles(read_feed_actions(spark, tables_dir))


def run_messenger_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messenger_components(read_message_actions(spark, tables_dir))


def run_user_activity_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity_segments(*_logs(spark, tables_dir))


def run_approx_rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_rolling_active_users(*_logs(spark, tables_dir))


def run_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_sessions(*_logs(spark, tables_dir))


def run_user_growth_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_growth_weekly(*_logs(spark, tables_dir))


def run_user_churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_churn_scores(*_logs(spark, tables_dir), run_date(spark))


def run_active_users_any_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact audiences of every range of dates, answered from the stored users of each day."""
    path = os.path.join(new_workspace(spark, "active_users_any_span"), "user_days")
    days = K.user_days(*_logs(spark, tables_dir))
    replace_partitions(days, path, ["date"], USER_DAYS_SCHEMA)
    returns = return_counts(read_table(spark, path, USER_DAYS_SCHEMA))
    # One row for every two dates at most: written once, it answers all ranges.
    counts = os.path.join(os.path.dirname(path), "return_counts")
    returns.write.parquet(counts)
    return span_audiences(spark.read.schema(returns.schema).parquet(counts))
