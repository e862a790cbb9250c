"""Memory of a task depends on the rows dealt to it, not on the size of a table."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedpulse.functions import rows
from feedpulse.operators.detectors import alert_backtest, band_history
from feedpulse.operators.forecast import fit_seasonal
from feedpulse.operators.kpis import event_duplicates, post_daily_engagement
from feedpulse.operators.long_windows import long_window_alerts
from feedpulse.sinks import tables
from feedpulse.sources.ingest import dedup_metric_points, ingest_feed_actions, ingest_metric_points
from feedpulse.streaming import alerts
from tests.fixtures import feed_df


def _points(spark):
    """400 points of one date, four for each bucket of a series."""
    n = F.col("id")
    return spark.range(400).coalesce(1).select(
        F.when(n % 2 == 0, "views").otherwise("likes").alias("metric"), F.concat(F.lit("s"), n % 10).alias("segment"),
        F.timestamp_seconds(F.lit(1704067200) + F.floor(n / 40) * 900).alias("ts"), n.cast("double").alias("value"),
    )


def _files(path):
    return len(glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True))


def test_rows_are_dealt_to_as_many_tasks_as_their_number_asks_for(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 10)
    assert rows.deal(spark.range(1000), "id").rdd.getNumPartitions() == 100


@pytest.mark.parametrize("group", [
    lambda spark: dedup_metric_points(_points(spark)),
    lambda spark: event_duplicates(feed_df(spark), "feed_actions"),
    lambda spark: post_daily_engagement(feed_df(spark)),
])
def test_rows_that_seldom_combine_are_dealt_before_they_are_grouped(spark, group):
    assert "REPARTITION_BY_NUM" in group(spark)._jdf.queryExecution().toString()


def test_seasonal_fit_never_joins_the_series_with_its_averages(spark):
    levels, weekday = fit_seasonal(_points(spark))
    assert not any("Join" in part._jdf.queryExecution().toString() for part in (levels, weekday))


def test_points_of_one_date_are_loaded_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 50)
    out = tempfile.mkdtemp(prefix="points-")
    series = ingest_metric_points(_points(spark), out)
    assert series.count() == 100 and _files(os.path.join(out, "series", "event_date=2024-01-01")) > 2


def test_feed_rows_of_one_date_are_loaded_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 50)
    feed = feed_df(spark, [(i, 1, "view", f"2024-01-01 {i % 24:02d}:00:00", 1, 20, "iOS", "ads") for i in range(400)]).coalesce(1)
    out = tempfile.mkdtemp(prefix="feed-") + "/feed"
    assert ingest_feed_actions(feed, out).valid().count() == 400 and _files(os.path.join(out, "outcome=valid")) > 2


def test_long_windows_keep_the_tasks_that_the_series_were_dealt_to(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 10)
    assert long_window_alerts(dedup_metric_points(_points(spark))).rdd.getNumPartitions() == 40


@pytest.mark.parametrize("judge", [alert_backtest, band_history])
def test_detectors_keep_the_tasks_that_the_series_were_dealt_to(spark, monkeypatch, judge):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 10)
    assert judge(dedup_metric_points(_points(spark)), ("metric", "segment")).rdd.getNumPartitions() >= 40


def test_closed_buckets_are_judged_by_as_many_tasks_as_their_number_asks_for(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 2)
    judge, tasks = alerts.alert_verdicts, []

    def counted(series, *args):
        tasks.append(series.rdd.getNumPartitions())
        return judge(series, *args)

    monkeypatch.setattr(alerts, "alert_verdicts", counted)
    state = alerts.AlertState(spark, tempfile.mkdtemp(prefix="alerting-"), ["metric", "segment"])
    series = _points(spark).dropDuplicates(["metric", "segment", "ts"])
    alerts.judge_closed(state, series, dt.timedelta(0), drain=True)
    assert tasks == [50]
    # Ten buckets of each of the ten series; the next step needs the last nine.
    assert state.tail(state.last_step()[2]).count() == 90
