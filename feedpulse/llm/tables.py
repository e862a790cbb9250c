"""Reading the text tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.session import new_workspace


def read_texts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``tables_dir``, by any path that Spark can read."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    What follows starts from the files, so it neither computes ``df`` again nor
    depends on the executors that did.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
