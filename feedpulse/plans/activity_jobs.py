"""Per-user activity, profile and slice tables of the daily job, as runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import activity as A
from feedpulse.plans.schedule import reported_day, run_date
from feedpulse.sources.tables import read_feed_actions, read_message_actions


def run_user_feed_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_feed_activity(read_feed_actions(spark, tables_dir), reported_day(spark))


def run_user_message_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_message_activity(read_message_actions(spark, tables_dir), reported_day(spark), how="inner")


def run_user_message_activity_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_message_activity(read_message_actions(spark, tables_dir), reported_day(spark), how="full")


def run_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_profiles(read_feed_actions(spark, tables_dir))


def run_user_profile_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_profile_conflicts(read_feed_actions(spark, tables_dir))


def run_message_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.message_pair_counts(read_message_actions(spark, tables_dir))


def _daily_activity(spark: SparkSession, tables_dir: str, message_users: str) -> DataFrame:
    return A.user_daily_activity(
        read_feed_actions(spark, tables_dir),
        read_message_actions(spark, tables_dir),
        reported_day(spark),
        message_users=message_users,
    )


def run_user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily_activity(spark, tables_dir, "inner")


def run_user_daily_activity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_daily_activity_history(read_feed_actions(spark, tables_dir), read_message_actions(spark, tables_dir))


def run_dimension_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dimension_slices(_daily_activity(spark, tables_dir, "inner"), run_date(spark))


def run_dimension_slices_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dimension_slices(_daily_activity(spark, tables_dir, "full"), run_date(spark))


def run_weekly_dimension_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = A.user_daily_activity_history(read_feed_actions(spark, tables_dir), read_message_actions(spark, tables_dir))
    return A.weekly_dimension_slices(history)


def run_daily_slices_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slices of every day with each user under the attributes they had then."""
    return A.slices_as_of(read_feed_actions(spark, tables_dir), read_message_actions(spark, tables_dir))
