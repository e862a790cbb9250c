"""The command-line entry lists and runs jobs."""

import os
import tempfile

from feedpulse.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"app_daily_report", "daily_slices_etl", "streaming_alerts", "interval_alerts"} <= names
    assert len(names) >= 70


def test_runs_a_job_into_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "kpis")
    try:
        assert main(["feed_daily_kpis", "--tables", sf0001, "--out", out, "--run-date", "2025-03-20"]) == 0
    finally:
        spark.conf.unset("feedpulse.run_date")
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 7 and {r["date"].isoformat() for r in rows} >= {"2025-03-13", "2025-03-19"}
