"""Services on the delivery logs: any way to cut the input into runs gives the same result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import live_jobs
from feedpulse.sources.arrivals import CLOCK, read_arrivals
from feedpulse.streaming.live_alerts import LIVE_SCHEMA
from tests import visits
from tests.reference import compare

# Within a quarter hour, on one and twice in the same, and during the hours in which rows are held back.
CUTS = ["2025-03-19 10:07:11", "2025-03-19 10:08:11", "2025-03-20 15:00:00", "2025-03-26 03:15:00", "2025-03-29 00:00:00"]


def _arrived(spark, tables_dir, checkpoint, until):
    """Rows that one run of the stream brings, as (log, user_id, time, arrived_at)."""
    seen = []

    def add(batch, _):
        seen.extend(tuple(r) for r in batch.select("log", "user_id", "time", "arrived_at").collect())

    stream = read_arrivals(spark, tables_dir, live_jobs.LOGS, LIVE_SCHEMA, until)
    stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return seen


def test_stream_brings_every_row_once_in_order_of_arrival(spark, sf0001):
    checkpoint = tempfile.mkdtemp(prefix="arrivals-")
    parts = [_arrived(spark, sf0001, checkpoint, until) for until in [*CUTS, CUTS[-1], "2025-04-01"]]
    assert parts[-2] == []
    rows = [[r for r in part if r[0] != CLOCK] for part in parts]
    ends = [max(r[3] for r in part) for part in rows if part]
    assert all(min(r[3] for r in part) >= end for part, end in zip([p for p in rows if p][1:], ends))
    stored = [
        (log, *r)
        for log, table in live_jobs.LOGS.items()
        for r in spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).select("user_id", "time", "arrived_at").collect()
    ]
    assert sorted(r for part in rows for r in part) == sorted(stored)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_alerts_do_not_depend_on_how_the_input_is_cut(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip("table folder missing")
    compare(live_jobs.run_live_alert_log(spark, folder).drop("message"), folder, "live_alert_values")
    out = tempfile.mkdtemp(prefix="live-alerts-")
    sent = 0
    for until in CUTS:
        log = live_jobs.live_alert_log(spark, folder, out, "2025-03-15", until)
        assert log.where(F.col("checked_at") > until).isEmpty() and log.count() >= sent
        sent = log.count()
    compare(log.drop("message"), folder, "live_alert_values")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_visits_are_published_and_corrected(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip("table folder missing")
    # A few users are enough for the plain version; service account 101 is one of them.
    rows = []
    for log, table in live_jobs.LOGS.items():
        stored = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).where("user_id % 37 = 27")
        action = F.col("action") if log == "feed" else F.lit(None)
        rows += [(r[0], r[1], r[2], log, r[3]) for r in stored.select("arrived_at", "user_id", "time", action).collect()]
    expected = visits.changes(rows)
    assert expected

    def published(log):
        return sorted(tuple(r)[:-1] for r in log.where("user_id % 37 = 27").collect())

    whole = live_jobs.run_live_session_log(spark, folder)
    assert published(whole) == expected and not whole.where("change = 'change'").isEmpty()
    out = tempfile.mkdtemp(prefix="live-visits-")
    for until in [*CUTS, "2025-05-01"]:
        log = live_jobs.live_session_log(spark, folder, out, until)
    assert sorted(map(tuple, log.collect())) == sorted(map(tuple, whole.collect()))
