"""The job clock.

Daily jobs run for a run date ``D`` and report on ``D - 1``; alert runs happen at a
wall-clock time ``now`` and judge the last closed 15-minute bucket. Both are read
from session settings so that a scheduler can pass them per run (and reruns
reproduce the same results):

- ``feedpulse.run_date``: run date of the daily jobs, ``YYYY-MM-DD``;
- ``feedpulse.alert_clock``: clock of an alert run, ``YYYY-MM-DD HH:MM:SS`` (UTC);
- ``feedpulse.live_from``, ``feedpulse.live_until``: first and last clock of a replay of the
  live services, ``YYYY-MM-DD HH:MM:SS`` (UTC);
- ``feedpulse.write_run_dates``: comma-separated run dates the slice-write job
  writes in order (a repeated date shows that a rewrite replaces it).

Without settings the defaults below apply; they are the example schedule used in
the documentation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from feedpulse.functions.columns import as_date, as_timestamp

DEFAULT_RUN_DATE = "2025-03-20"
DEFAULT_ALERT_CLOCK = "2025-03-18 14:20:00"
DEFAULT_LIVE_FROM = "2025-03-15 00:00:00"
DEFAULT_LIVE_UNTIL = "2025-03-29 00:00:00"
DEFAULT_WRITE_RUN_DATES = "2025-03-19,2025-03-20,2025-03-20"


def _setting(spark: SparkSession, key: str, default: str) -> str:
    return spark.conf.get(key, None) or default


def run_date(spark: SparkSession) -> dt.date:
    """Run date ``D`` of the daily jobs."""
    return as_date(_setting(spark, "feedpulse.run_date", DEFAULT_RUN_DATE))


def reported_day(spark: SparkSession) -> dt.date:
    """The day the daily jobs report on, ``D - 1``."""
    return run_date(spark) - dt.timedelta(days=1)


def alert_clock(spark: SparkSession) -> dt.datetime:
    """Wall-clock time of an alert run (UTC)."""
    return as_timestamp(_setting(spark, "feedpulse.alert_clock", DEFAULT_ALERT_CLOCK))


def live_span(spark: SparkSession) -> tuple[dt.datetime, dt.datetime]:
    """First and last clock of a replay of the live services (UTC)."""
    return (
        as_timestamp(_setting(spark, "feedpulse.live_from", DEFAULT_LIVE_FROM)),
        as_timestamp(_setting(spark, "feedpulse.live_until", DEFAULT_LIVE_UNTIL)),
    )


def write_run_dates(spark: SparkSession) -> list[dt.date]:
    text = _setting(spark, "feedpulse.write_run_dates", DEFAULT_WRITE_RUN_DATES)
    return [as_date(t.strip()) for t in text.split(",") if t.strip()]
