"""Logs read as one stream in the order in which their rows arrived.

Spark's file source follows the order of files and knows nothing of the rows in them. Here
the stream's position is a time: a micro-batch holds the rows of every log that arrived
from the last position up to the new one, wherever they are stored. A restarted stream goes
on at the saved time. Rows must not be added with an ``arrived_at`` that has been read.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedpulse.functions.columns import as_timestamp
from feedpulse.session import prepare_session
from feedpulse.sources.tables import table_path

#: Value of ``log`` in the row that tells a batch's own range: it starts at ``time`` and ends before ``arrived_at``.
CLOCK = "clock"
BEGINNING = "1970-01-01T00:00:00"
# Files are complete some time after their last row has arrived.
SETTLE = dt.timedelta(minutes=1)


def _utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


class Rows(InputPartition):
    """Row groups of one file of a log."""

    def __init__(self, log: str, fragment: ds.ParquetFileFragment, start: str, end: str):
        self.log, self.fragment, self.start, self.end = log, fragment, start, end


class Clock(InputPartition):
    def __init__(self, start: str, end: str):
        self.start, self.end = start, end


class ArrivalReader(DataSourceStreamReader):
    def __init__(self, logs: dict[str, str], schema: StructType, until: str | None):
        self.logs, self.until = logs, until
        self.schema = to_arrow_schema(schema)
        self.files: dict[str, ds.ParquetFileFragment] = {}

    def initialOffset(self) -> dict:
        return {"arrived_before": BEGINNING}

    def latestOffset(self) -> dict:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - SETTLE
        return {"arrived_before": self.until or now.isoformat()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """One partition per file with rows of the range, without its row groups that have none."""
        first, last = start["arrived_before"], end["arrived_before"]
        parts: list[InputPartition] = [Clock(first, last)]
        for log, path in self.logs.items():
            for found in ds.dataset(path, format="parquet").get_fragments():
                # A file's statistics are read once, when it is new.
                fragment = self.files.setdefault(found.path, found)
                wanted = fragment.subset(self._arrived(fragment, first, last))
                if wanted.row_groups:
                    parts.append(Rows(log, wanted, first, last))
        return parts

    @staticmethod
    def _arrived(fragment: ds.ParquetFileFragment, start: str, end: str) -> ds.Expression:
        kind = fragment.physical_schema.field("arrived_at").type
        low, high = (pa.scalar(_utc(t) if kind.tz else _utc(t).replace(tzinfo=None), kind) for t in (start, end))
        return (ds.field("arrived_at") >= low) & (ds.field("arrived_at") < high)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if isinstance(partition, Clock):
            row = {"log": CLOCK, "time": _utc(partition.start), "arrived_at": _utc(partition.end)}
            yield pa.RecordBatch.from_pylist([row], self.schema)
            return
        fragment = partition.fragment
        there = [name for name in self.schema.names if name in fragment.physical_schema.names]
        for batch in fragment.to_batches(columns=there, filter=self._arrived(fragment, partition.start, partition.end)):
            columns = {name: batch.column(name) for name in there} | {"log": pa.repeat(partition.log, len(batch))}
            yield pa.RecordBatch.from_arrays(
                [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(len(batch), f.type) for f in self.schema], schema=self.schema
            )


class ArrivalLogs(DataSource):
    """Options: ``logs``, a JSON object of names and Parquet paths, and ``until``, where the stream stands still.

    Without ``until`` each micro-batch goes up to the present.
    """

    @classmethod
    def name(cls) -> str:
        return "arrivals"

    def streamReader(self, schema: StructType) -> ArrivalReader:
        return ArrivalReader(json.loads(self.options["logs"]), schema, self.options.get("until"))


def read_arrivals(spark: SparkSession, tables_dir: str, logs: dict[str, str], schema: str, until=None) -> DataFrame:
    """Stream the tables ``logs`` (name in the stream: table) in order of arrival.

    ``schema`` names the wanted columns; ``log``, ``time`` and ``arrived_at`` must be among
    them. A column that a log lacks is null in its rows.
    """
    prepare_session(spark)
    spark.dataSource.register(ArrivalLogs)
    reader = spark.readStream.format("arrivals").schema(schema)
    reader = reader.option("logs", json.dumps({log: table_path(tables_dir, table) for log, table in logs.items()}))
    if until is not None:
        reader = reader.option("until", as_timestamp(until).isoformat())
    return reader.load()
