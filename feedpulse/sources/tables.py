"""Readers for the raw tables.

Each reader applies the declared schema, so a file with extra columns or a
different physical type fails early instead of producing wrong results, and
only the declared columns are ever scanned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedpulse.session import prepare_session
from feedpulse.sources.schemas import (
    FEED_ACTIONS_SCHEMA,
    FEED_ARRIVALS_SCHEMA,
    MESSAGE_ACTIONS_SCHEMA,
    MESSAGE_ARRIVALS_SCHEMA,
    METRIC_POINTS_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables.

    A table is either ``<name>.parquet`` (a file or a folder of part files) or a
    plain folder ``<name>``.
    """
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if os.path.exists(candidate) or "://" in tables_dir:
        return candidate
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    # Dates and buckets are UTC; make sure the session computes them that way.
    prepare_session(spark)
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_feed_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed log: one row per view or like of a post."""
    return read_table(spark, tables_dir, "feed_actions", FEED_ACTIONS_SCHEMA)


def read_message_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messenger log: one row per message, sender to receiver."""
    return read_table(spark, tables_dir, "message_actions", MESSAGE_ACTIONS_SCHEMA)


def read_feed_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's delivery log: views and likes with the time each row arrived."""
    return read_table(spark, tables_dir, "feed_arrivals", FEED_ARRIVALS_SCHEMA)


def read_message_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messenger's delivery log: messages with the time each row arrived."""
    return read_table(spark, tables_dir, "message_arrivals", MESSAGE_ARRIVALS_SCHEMA)


def read_metric_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw 15-minute metric points, one value per metric, segment and bucket."""
    return read_table(spark, tables_dir, "metric_points", METRIC_POINTS_SCHEMA)


def read_query(spark: SparkSession, url: str, query: str, **options: str) -> DataFrame:
    """Load the result of a SQL query run by a database over JDBC as a DataFrame.

    Every operator takes plain DataFrames, so logs kept in an external database
    can be fed to the jobs this way (the database's JDBC driver must be on the
    classpath). ``options`` are passed to the JDBC source, for example ``user``,
    ``password``, ``fetchsize``, or ``partitionColumn``/``lowerBound``/
    ``upperBound``/``numPartitions`` to read in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
