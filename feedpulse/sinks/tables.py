"""Parquet table sinks.

Tables live at a path (on the shared file system of the cluster) and are always
read with their declared schema. Writes replace whole partitions with Spark's
dynamic partition overwrite, so rerunning a job for a date replaces that date and
leaves every other partition untouched; a retried task or job never duplicates
rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedpulse.session import ensure_checkpoint_dir

# Rows that one task groups and writes; a task's memory depends on this, not on the table's size.
ROWS_PER_TASK = 500_000


class TableCheckError(RuntimeError):
    """A table read back after a write does not hold what was written."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def existing_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of a single-level partition column present at ``path``, from the directory listing."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return set()
    prefix = f"{column}="
    names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
    return {n[len(prefix):] for n in names if n.startswith(prefix)}


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]) -> bool:
    """Create an empty partitioned table at ``path`` if nothing is there yet.

    Returns True when the table was created.
    """
    if _exists(spark, path):
        return False
    empty = spark.createDataFrame([], schema)
    empty.write.mode("append").partitionBy(*partition_by).parquet(path)
    return True


def register_table(spark: SparkSession, name: str, path: str, schema: StructType, partition_by: Sequence[str]) -> None:
    """Name the table at ``path`` in the session catalog, creating the entry if absent.

    After the entry exists, partitions written since are made visible with
    ``RECOVER PARTITIONS`` where the catalog tracks partitions. Queries can then
    use ``spark.table(name)`` and partition filters prune by directory.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitions = ", ".join(f"`{p}`" for p in partition_by)
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"PARTITIONED BY ({partitions}) LOCATION '{location}'"
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    except Exception as exc:
        # Catalogs that do not track partitions list the folders on every read.
        if "NOT_SUPPORTED" not in str(exc) and "not allowed" not in str(exc).lower():
            raise


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its declared schema (partition columns included)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _partition_filter(partition_by: Sequence[str], values: Sequence) -> F.Column:
    """Rows whose partition columns equal one of ``values`` (tuples, one per partition)."""
    if len(partition_by) == 1:
        return F.col(partition_by[0]).isin([v[0] for v in values])
    cond = F.lit(False)
    for v in values:
        one = F.lit(True)
        for name, x in zip(partition_by, v):
            one = one & (F.col(name) == F.lit(x))
        cond = cond | one
    return cond


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    schema: StructType | None = None,
    check: bool = True,
) -> int:
    """Write ``df`` into the table at ``path``, replacing exactly the partitions it holds.

    The number of rows and the partition values written are observed during the
    write itself, so ``df`` is computed once. With ``check``, the written
    partitions are read back (pruned to those values) and their row count must
    match; otherwise :class:`TableCheckError` is raised. Returns the rows written.
    """
    spark = df.sparkSession
    if schema is not None:
        ensure_table(spark, path, schema, partition_by)
        df = df.select(*schema.fieldNames())
    observed = Observation("written")
    (
        df.observe(
            observed,
            F.count(F.lit(1)).alias("rows"),
            F.collect_set(F.struct(*partition_by)).alias("partitions"),
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    result = observed.get
    written = int(result["rows"])
    if check and written:
        table = read_table(spark, path, schema) if schema is not None else spark.read.parquet(path)
        values = [tuple(p) for p in result["partitions"]]
        back = table.where(_partition_filter(partition_by, values)).count()
        if back != written:
            raise TableCheckError(f"{path}: wrote {written} rows but read back {back}")
    return written


def spread(rows: DataFrame, columns: Sequence[str], total: int) -> DataFrame:
    """``rows`` dealt to tasks by ranges of ``columns``, about ``ROWS_PER_TASK`` to each of them.

    With a table's partition columns first, a large partition is written by many tasks
    and each task still writes to few partitions. ``total`` is the number of rows.
    """
    return rows.repartitionByRange(max(1, -(-total // ROWS_PER_TASK)), *columns)


def merge_keyed(
    updates: DataFrame,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    partition_by: Sequence[str],
    combine: Callable[[str], F.Column],
    value_columns: Sequence[str],
    cache: bool = True,
) -> None:
    """Upsert ``updates`` into the keyed table at ``path``.

    Only the partitions that ``updates`` touches are rewritten: their current rows
    and the updates are grouped by key and combined with ``combine(column)`` (for
    example ``F.max``), so ``updates`` may hold a key many times. With an idempotent
    ``combine`` such as ``min`` or ``max``, replaying the same updates changes nothing.
    The partition values touched are few by construction (dates, hash buckets), so they
    are listed on the driver and prune the table read statically.

    ``updates`` are evaluated several times. They are cached for that, unless ``cache`` is
    off, which is faster for rows that come straight from files.
    """
    spark = updates.sparkSession
    ensure_table(spark, path, schema, partition_by)
    group_cols = [*partition_by, *[k for k in keys if k not in partition_by]]
    updates = updates.select(*schema.fieldNames())
    if cache:
        updates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = [tuple(r) for r in updates.groupBy(*partition_by).count().collect()]
        if not sizes:
            return
        touched, total = [s[:-1] for s in sizes], sum(s[-1] for s in sizes)
        present = existing_partitions(spark, path, partition_by[0]) if len(partition_by) == 1 else None
        only_new = present is not None and not any(str(t[0]) in present for t in touched)
        rows = updates
        if not only_new:
            current = read_table(spark, path, schema).where(_partition_filter(partition_by, touched))
            rows, total = current.unionByName(updates), total + current.count()
        # The ranges keep equal keys together, so grouping needs no further shuffle.
        merged = (
            spread(rows, group_cols, total)
            .groupBy(*group_cols)
            .agg(*[combine(c).alias(c) for c in value_columns])
            .select(*schema.fieldNames())
        )
        if not only_new:
            # The merged partitions are computed from the table itself; cut the lineage
            # so that the overwrite does not read the files it is replacing.
            ensure_checkpoint_dir(spark)
            merged = merged.checkpoint(eager=True)
        replace_partitions(merged, path, partition_by, schema, check=True)
    finally:
        if cache:
            updates.unpersist()
