"""Streaming merge of arriving metric points into the keyed series table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.session import ensure_checkpoint_dir
from feedpulse.sinks.tables import ensure_table, merge_keyed, read_table
from feedpulse.sources.ingest import SERIES_KEYS, SERIES_SCHEMA


def start_metric_points_upsert(points_stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of points into the series table, keeping the largest value.

    The table is keyed by (metric, segment, ts) and partitioned by the date of
    ts; a batch rewrites only the dates it touches. Late points of any age update
    their key, and since ``max`` is idempotent a replayed batch changes nothing.
    """
    spark = points_stream.sparkSession
    ensure_checkpoint_dir(spark)
    table_path = os.path.join(out_dir, "series")
    ensure_table(spark, table_path, SERIES_SCHEMA, ["event_date"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        points = batch.select(
            *SERIES_KEYS, F.when(~F.isnan("value"), F.col("value")).alias("value"), F.to_date("ts").alias("event_date")
        )
        merge_keyed(points, table_path, SERIES_SCHEMA, SERIES_KEYS, ["event_date"], F.max, ["value"], cache=False)

    writer = (
        points_stream.writeStream.outputMode("append")
        .foreachBatch(merge)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "series"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_series(spark: SparkSession, out_dir: str, with_date: bool = False) -> DataFrame:
    """The merged series table; ``with_date`` keeps its ``event_date`` partition column."""
    table = read_table(spark, os.path.join(out_dir, "series"), SERIES_SCHEMA)
    return table.select(*SERIES_KEYS, "value", *(["event_date"] if with_date else []))
