"""Visits of every user, published soon after they are over and corrected by late rows.

A visit is over when its last action lies more than ``IDLE`` before a check, at every
quarter hour. The stream's state holds the visits of each user and what has been published
of them. Rows never leave the logs, so a late one makes a visit longer or joins two, and only
the visits around it are looked at. A check is made once the stream has passed it, so the
result does not depend on how the input is cut into batches.
"""

from __future__ import annotations

import json
import os
from bisect import insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedpulse.session import ensure_checkpoint_dir
from feedpulse.sinks.tables import ensure_table, read_table, replace_partitions
from feedpulse.sources.arrivals import CLOCK

SECOND = 1_000_000
QUARTER, IDLE = 900 * SECOND, 1800 * SECOND
# Visits that ended longer ago are forgotten; a row that arrives later starts one of its own.
REMEMBERED = 14 * 86_400 * SECOND
COUNTS = ("feed_rows", "views", "likes", "messages")
PARTIAL = "user_group bigint, user_id bigint, known_at bigint, first bigint, last bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", arrived_at timestamp"
CHANGE_COLUMNS = ("published_at", "change", "user_id", "session_start", "session_end", *COUNTS)
CHANGES = "published_at timestamp, change string, user_id bigint, session_start timestamp, session_end timestamp, " + ", ".join(f"{c} bigint" for c in COUNTS)
LOG_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType()) for c in ("published_at", "session_start", "session_end")]
    + [T.StructField("change", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("user_id", *COUNTS, "batch")]
)


class Visits:
    """Visits of one user: start -> [end, counts], what was published of each, and rows that no check has seen yet."""

    def __init__(self, visits: Sequence = (), waiting: Sequence = ()):
        self.waiting = [*waiting]
        self.now = {start: now for start, now, _ in visits}
        self.published = {start: out for start, _, out in visits if out}

    def saved(self) -> tuple[list, list]:
        return [(start, now, self.published.get(start)) for start, now in self.now.items()], self.waiting

    def forget(self, passed: int) -> None:
        """Drop published visits that ended long before ``passed``."""
        for start in [start for start in self.published if self.now[start][0] <= passed - REMEMBERED]:
            del self.now[start], self.published[start]

    @staticmethod
    def due(end: int) -> int:
        """First check at which a visit with this end is over."""
        return (end + IDLE) // QUARTER * QUARTER + QUARTER

    def next_check(self) -> int | None:
        """The next check that can change what is published."""
        open_ends = [self.due(now[0]) for start, now in self.now.items() if start not in self.published]
        return min([*open_ends, *[row[0] for row in self.waiting]], default=None)

    def add(self, first: int, last: int, counts: list[int]) -> set[int]:
        """Join actions from ``first`` to ``last`` with the visits near them; return the starts this touches."""
        near = [start for start, now in self.now.items() if start <= last + IDLE and now[0] >= first - IDLE]
        for start in near:
            end, *others = self.now.pop(start)
            first, last, counts = min(first, start), max(last, end), [a + b for a, b in zip(counts, others)]
        self.now[first] = [last, *counts]
        return {first, *near}

    def changes(self, passed: int) -> Iterator[tuple]:
        """Make all checks up to ``passed``: (check, change, start, end, counts)."""
        self.waiting.sort()
        agenda: list[tuple[int, int]] = sorted((self.due(now[0]), start) for start, now in self.now.items() if start not in self.published)
        while True:
            check = min([*[x[0] for x in agenda[:1]], *[x[0] for x in self.waiting[:1]]], default=passed + 1)
            if check > passed:
                return
            touched = set()
            while agenda and agenda[0][0] == check:
                touched.add(agenda.pop(0)[1])
            while self.waiting and self.waiting[0][0] == check:
                _, first, last, *counts = self.waiting.pop(0)
                touched |= self.add(first, last, counts)
            for start in sorted(touched):
                now, before = self.now.get(start), self.published.pop(start, None)
                if now and check - now[0] > IDLE:
                    self.published[start] = now
                    if now != before:
                        yield check, "change" if before else "add", start, *now
                else:
                    if before:
                        yield check, "remove", start, *before
                    if now:
                        insort(agenda, (self.due(now[0]), start))


def _publish(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if pd.isna(key[0]):
        # The row that carries the stream's clock belongs to nobody.
        return
    users = {int(user): Visits(*saved) for user, saved in json.loads(state.get[0]).items()} if state.exists else {}
    if not state.hasTimedOut:
        for rows in batches:
            for user, *row in zip(*[rows[c].to_numpy().tolist() for c in ("user_id", "known_at", "first", "last", *COUNTS)]):
                users.setdefault(user, Visits()).waiting.append(row)
    passed = max(0, state.getCurrentWatermarkMs()) * 1000
    found = [(user, *change) for user, visits in users.items() for change in visits.changes(passed)]
    for visits in users.values():
        visits.forget(passed)
    users = {user: visits for user, visits in users.items() if visits.now or visits.waiting}
    if users:
        state.update((json.dumps({user: visits.saved() for user, visits in users.items()}),))
        # Without a next check the state stays until its visits are forgotten.
        checks = [check for visits in users.values() if (check := visits.next_check())]
        wake = min(checks) if checks else passed + REMEMBERED
        state.setTimeoutTimestamp(max(wake // 1000 - 1, passed // 1000 + 1))
    elif state.exists:
        state.remove()
    if found:
        user, published, change, start, end, *counts = zip(*found)
        times = [np.array(t, "datetime64[us]") for t in (published, start, end)]
        columns = [times[0], np.array(change, object), np.array(user, np.int64), *times[1:], *[np.array(c, np.int64) for c in counts]]
        yield pd.DataFrame(dict(zip(CHANGE_COLUMNS, columns)))


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the actions of a user in one quarter hour, which are always of one visit, before they are moved."""
    for batch in batches:
        keys = ["user_group", "user_id", "known_at", "quarter"]
        sums = [("at", "min"), ("at", "max"), *[(c, "sum") for c in COUNTS], ("arrived_at", "max")]
        found = pa.Table.from_batches([batch]).group_by(keys).aggregate(sums)
        columns = ["user_group", "user_id", "known_at", *[f"{c}_{how}" for c, how in sums]]
        yield from found.select(columns).rename_columns([c.split()[0] for c in PARTIAL.split(", ")]).to_batches()


def start_live_sessions(arrivals: DataFrame, out_dir: str, groups: int = 512, available_now: bool = True) -> StreamingQuery:
    """Start publishing the visits in the logs "feed" and "messages" of :func:`feedpulse.sources.arrivals.read_arrivals`.

    The state is kept for ``groups`` of users, as handing it to Python for every single user
    takes longer than the checks. Choose some thousand users a group; the number stays as
    it was when the service first started.
    """
    spark = arrivals.sparkSession
    ensure_checkpoint_dir(spark)
    log = os.path.join(out_dir, "changes")
    ensure_table(spark, log, LOG_SCHEMA, ["batch"])
    is_feed, counted = F.col("log") == "feed", F.col("log") != CLOCK
    at, arrived = F.unix_micros("time"), F.unix_micros("arrived_at")
    rows = arrivals.select(
        F.when(counted, F.pmod(F.xxhash64("user_id"), F.lit(groups))).alias("user_group"), "user_id",
        (F.floor(arrived / QUARTER) * QUARTER + QUARTER).alias("known_at"),
        at.alias("at"), F.floor(at / QUARTER).alias("quarter"),
        is_feed.cast("bigint").alias("feed_rows"), (is_feed & (F.col("action") == "view")).cast("bigint").alias("views"),
        (is_feed & (F.col("action") == "like")).cast("bigint").alias("likes"), (counted & ~is_feed).cast("bigint").alias("messages"), "arrived_at",
    )
    changes = (
        rows.mapInArrow(_combine, PARTIAL)
        .withWatermark("arrived_at", "0 seconds")
        .groupBy("user_group")
        .applyInPandasWithState(_publish, CHANGES, "visits string", "append", GroupStateTimeout.EventTimeTimeout)
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.withColumn("batch", F.lit(batch_id).cast("long")), log, ["batch"], LOG_SCHEMA, check=False)

    writer = changes.writeStream.outputMode("append").foreachBatch(store).option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 minutes")
    return writer.start()


def read_session_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every change published so far; all changes applied in order leave the visits that are over."""
    log = read_table(spark, os.path.join(out_dir, "changes"), LOG_SCHEMA)
    product = F.when(F.col("messages") == 0, "feed").when(F.col("feed_rows") == 0, "messenger").otherwise("both")
    return log.select("published_at", "change", "user_id", "session_start", "session_end", *COUNTS, product.alias("product"))
