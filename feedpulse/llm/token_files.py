"""Token files: one row per document in Parquet, readable by column, row group and page.

Columns: ``doc_id``; ``file_no`` and ``file_start``, the file's place in the order of
ids and the number of ids before the document in it; ``n_tokens``; ``token_ids``. Ids
are dictionary-coded, the growing columns delta-coded, and the page index lets a
reader of some documents skip the pages of the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.tokens import WordEncoder, text_batches

SCHEMA = "doc_id bigint, file_no int, file_start bigint, n_tokens bigint, token_ids array<int>"
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#token_ids.list.element": "true",
    "parquet.page.row.count.limit": "1000",
}


def checksums(ids: np.ndarray, counts: np.ndarray) -> list[int]:
    """CRC-32 of each run of ``counts`` ids, as little-endian unsigned 32-bit integers."""
    data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    ends = np.cumsum(counts) * 4
    return [zlib.crc32(data[end - 4 * n : end]) for end, n in zip(ends.tolist(), np.asarray(counts).tolist())]


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Broadcast, end_id: int = 2, row_group_mb: int = 64
) -> None:
    """Encode the whole texts of ``docs`` (doc_id, text) and write them in ascending order of doc_id.

    ``end_id`` closes every document. A null or empty text has that id alone, a null
    doc_id comes first, repeated ids keep one row each.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = WordEncoder.shared(vocabulary), 0
        for batch in text_batches(batches):
            ids, counts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("file_no"),
                    pa.array(start + ends - counts),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.view(np.int32))),
                ],
                ["doc_id", "file_no", "file_start", "n_tokens", "token_ids"],
            )
            start += int(ends[-1])

    (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("file_no", F.spark_partition_id())
        .mapInArrow(encode, SCHEMA)
        .write.options(**LAYOUT, **{"parquet.block.size": str(row_group_mb << 20)})
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files with ``start``, the number of ids of all documents before each.

    Without ``token_ids`` in the selection, only the small columns are read.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    # One row per file, so the running total and the broadcast stay small.
    totals = files.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("file_no", (F.sum("n").over(Window.orderBy("file_no")) - F.col("n")).alias("before"))
    return files.join(F.broadcast(before), "file_no").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "token_ids"
    )


def token_checksums(documents: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``, to compare ids without moving them."""
    names = ["ids_crc32" if c == "token_ids" else c for c in documents.columns]
    types = ["bigint" if c == "token_ids" else kind for c, kind in documents.dtypes]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            found = checksums(lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy())
            columns = [pa.array(found, pa.int64()) if c == "token_ids" else batch.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names)

    return documents.mapInArrow(sums, ", ".join(f"{name} {kind}" for name, kind in zip(names, types)))
