"""Validating ingest of the raw logs and metric points, as runnable jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedpulse.session import new_workspace
from feedpulse.sources.ingest import ingest_feed_actions, ingest_message_actions, ingest_metric_points
from feedpulse.sources.tables import read_feed_actions, read_message_actions, read_metric_points


def run_metric_points_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_workspace(spark, "metric_points_ingest")
    return ingest_metric_points(read_metric_points(spark, tables_dir), out)


def run_feed_actions_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = os.path.join(new_workspace(spark, "feed_actions_ingest"), "feed_actions")
    return ingest_feed_actions(read_feed_actions(spark, tables_dir), out).valid()


def run_message_actions_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = os.path.join(new_workspace(spark, "message_actions_ingest"), "message_actions")
    return ingest_message_actions(read_message_actions(spark, tables_dir), out).valid()
