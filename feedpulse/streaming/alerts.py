"""Judging closed buckets of growing series, each exactly once.

A bucket is *closed* once the newest bucket seen starts at least ``lateness`` after
its end, so every row allowed to arrive late has arrived. Draining closes every bucket
and is only for the end of a finite input: an ordinary stop must not drain. Each alert step judges the buckets closed
since the previous step:

- the rows to judge are those in ``(previous boundary, boundary]``;
- their context is the *tail*: the newest ``n + n//2`` rows of each series up to
  the previous boundary, saved by the previous step (a few rows per series,
  whatever the history length);
- firing rows are merged into the alert table keyed by (series, ts);
- the new tail is saved under the new boundary, then the boundary is recorded.

A step that fails part-way is simply rerun: it recomputes the same rows from
the same tail and its merge is idempotent, so no alert is lost or repeated.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.operators.detectors import DEFAULT_A, DEFAULT_N, LONG_METRICS, alert_verdicts
from feedpulse.sinks.tables import ensure_table, merge_keyed, read_table, replace_partitions
from feedpulse.functions.columns import alert_deviation, round_half_even
from feedpulse.functions.rows import deal

# Boundaries are stored as epoch seconds, independent of any time zone; each step
# records where it saved its tail.
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("boundary", T.LongType()),
        T.StructField("tail", T.StringType()),
        T.StructField("step", T.LongType()),
    ]
)


def _alert_schema(keys: Sequence[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(k, T.StringType()) for k in keys]
        + [
            T.StructField("ts", T.TimestampType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("deviation_pct", T.DoubleType()),
            T.StructField("date", T.DateType()),
        ]
    )


def _tail_schema(keys: Sequence[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(k, T.StringType()) for k in keys]
        + [T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType())]
    )


class AlertState:
    """Where one alerting job keeps its alerts, its tails and its progress."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.alerts_path = os.path.join(root, "alerts")
        self.progress_path = os.path.join(root, "progress")
        self.tails_path = os.path.join(root, "tails")
        ensure_table(spark, self.alerts_path, _alert_schema(self.keys), ["date"])
        ensure_table(spark, self.progress_path, PROGRESS_SCHEMA, ["step"])

    def last_step(self) -> tuple[int, int | None, str | None]:
        rows = read_table(self.spark, self.progress_path, PROGRESS_SCHEMA).orderBy(F.col("step").desc()).limit(1).collect()
        return (rows[0]["step"], rows[0]["boundary"], rows[0]["tail"]) if rows else (0, None, None)

    def tail(self, path: str | None) -> DataFrame:
        schema = _tail_schema(self.keys)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def alerts(self) -> DataFrame:
        table = read_table(self.spark, self.alerts_path, _alert_schema(self.keys))
        return table.select(*self.keys, "ts", "value", "deviation_pct")


def judge_closed(
    state: AlertState,
    series: DataFrame,
    lateness: dt.timedelta,
    drain: bool = False,
    bucket: dt.timedelta = dt.timedelta(minutes=15),
    date_column: str | None = None,
    a: float = DEFAULT_A,
    n: int = DEFAULT_N,
    long_metrics: Sequence[str] = LONG_METRICS,
) -> DataFrame:
    """Judge the buckets of ``series`` closed since the last step; return new alerts.

    ``series`` is the current long series ``(keys..., ts, value)``; only its rows
    after the previous boundary are read. When the series table is partitioned by
    the date of ``ts``, naming that column in ``date_column`` prunes older
    partitions from the read.
    """
    spark = state.spark
    keys = state.keys
    step, previous, tail_path = state.last_step()

    def at(epoch: int):
        return F.timestamp_seconds(F.lit(epoch))

    newer = series
    if previous is not None:
        newer = newer.where(F.col("ts") > at(previous))
        if date_column:
            newer = newer.where(F.col(date_column) >= F.to_date(at(previous)))
    seen = newer.agg(F.max(F.unix_seconds("ts")).alias("newest"), F.count(F.lit(1)).alias("rows")).first()
    if seen["newest"] is None:
        return spark.createDataFrame([], _alert_schema(keys)).drop("date")
    boundary = int(seen["newest"] if drain else seen["newest"] - (lateness + bucket).total_seconds())
    if previous is not None and boundary <= previous:
        return spark.createDataFrame([], _alert_schema(keys)).drop("date")
    fresh = newer.where(F.col("ts") <= at(boundary)).select(*keys, "ts", "value")
    tail = state.tail(tail_path).select(*keys, "ts", "value")
    # Each series is dealt to one task, and a task gets about as many rows however long the
    # history is. The verdicts and the next tail come from the same pass over them.
    context = deal(tail.unionByName(fresh), *keys, total=seen["rows"] + tail.count())
    keep = (n + 1) + (n + 1) // 2
    in_tail = F.lead("ts", keep).over(Window.partitionBy(*keys).orderBy("ts")).isNull()
    verdicts = alert_verdicts(context.withColumn("in_tail", in_tail), keys, a, n, long_metrics)
    if previous is not None:
        verdicts = verdicts.withColumn("fires", F.col("fires") & (F.col("ts") > at(previous)))
    judged = verdicts.where(F.col("fires") | F.col("in_tail"))
    metric = F.col("metric") if "metric" in keys else F.lit(None).cast("string")
    fired = judged.where("fires").select(
        *keys,
        "ts",
        F.when(metric.isin(*long_metrics), round_half_even("value", 2)).otherwise(F.col("value")).alias("value"),
        alert_deviation("value", "prev_value").alias("deviation_pct"),
        F.to_date("ts").alias("date"),
    )
    schema = _alert_schema(keys)
    judged.persist()
    try:
        merge_keyed(fired, state.alerts_path, schema, [*keys, "ts"], ["date"], F.max, ["value", "deviation_pct"], cache=False)
        # A fresh folder per attempt: a step rerun after a failure never touches the
        # files of an earlier attempt, and only the recorded tail is ever read.
        new_tail_path = os.path.join(state.tails_path, f"step-{step + 1}-{uuid.uuid4().hex}")
        new_tail = judged.where("in_tail").select(*keys, "ts", "value").hint("rebalance")
        new_tail.write.mode("errorifexists").parquet(new_tail_path)
    finally:
        judged.unpersist()
    progress = spark.createDataFrame([(boundary, new_tail_path, step + 1)], PROGRESS_SCHEMA)
    replace_partitions(progress, state.progress_path, ["step"], PROGRESS_SCHEMA, check=False)
    return fired.drop("date")
