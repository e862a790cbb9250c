"""Stream sources, keyed-upsert sinks and run helpers."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedpulse.session import ensure_checkpoint_dir, prepare_session
from feedpulse.sinks.tables import ensure_table, merge_keyed, read_table

DEFAULT_LATENESS = "4 days"


def read_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` as a stream of its Parquet files.

    New files appearing in the table's folder are picked up by later
    micro-batches, in the order the file source lists them. A table stored as a
    single ``<name>.parquet`` file is streamed from its folder with a file-name
    filter.
    """
    prepare_session(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = os.path.join(tables_dir, f"{name}.parquet")
    if os.path.isfile(single):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    if os.path.isdir(single) or "://" in tables_dir:
        # A folder of part files, as on a cluster file system.
        return reader.parquet(single)
    return reader.parquet(os.path.join(tables_dir, name))


def upsert_stream(
    updates: DataFrame,
    table_path: str,
    schema: StructType,
    keys: Sequence[str],
    partition_by: Sequence[str],
    combine: Callable[[str], Column],
    checkpoint: str,
    output_mode: str = "update",
    query_name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that merges each micro-batch into the keyed table at ``table_path``.

    ``combine`` must be idempotent (``F.max`` or ``F.min``) so that replaying a
    batch leaves the table unchanged.
    """
    spark = updates.sparkSession
    ensure_checkpoint_dir(spark)
    ensure_table(spark, table_path, schema, partition_by)
    values = [c for c in schema.fieldNames() if c not in keys and c not in partition_by]

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(batch, table_path, schema, keys, partition_by, combine, values)

    writer = updates.writeStream.outputMode(output_mode).foreachBatch(merge).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query has processed all input available at its start."""
    for q in queries:
        q.awaitTermination()
        error = q.exception()
        if error is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed") from error


def read_keyed(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    return read_table(spark, table_path, schema)


def date_of(c: str) -> Column:
    return F.to_date(F.col(c))
