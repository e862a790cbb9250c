"""Partitioned slice table writes and validating ingest."""

import glob
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.plans.daily_etl import (
    backfill_slices,
    daily_slices_etl,
    read_profile_table,
    read_slices,
    slices_for_run,
    update_profile_table,
    write_daily_slices,
)
from feedpulse.operators.activity import user_profiles
from feedpulse.sinks import tables
from feedpulse.sources.ingest import ingest_feed_actions, ingest_message_actions, ingest_metric_points
from feedpulse.sources.tables import read_feed_actions, read_message_actions, read_metric_points
from tests.fixtures import FEED_ROWS, feed_df, messages_df


def test_rewriting_a_date_replaces_only_that_date(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="slices-"), "slices")
    feed, messages = feed_df(spark), messages_df(spark)
    write_daily_slices(slices_for_run(feed, messages, "2024-01-08"), table)
    write_daily_slices(slices_for_run(feed, messages, "2024-01-09"), table)
    once = sorted(tuple(r) for r in read_slices(spark, table).collect())
    write_daily_slices(slices_for_run(feed, messages, "2024-01-09"), table)
    twice = sorted(tuple(r) for r in read_slices(spark, table).collect())
    assert once == twice
    assert {r[0].isoformat() for r in twice} == {"2024-01-08", "2024-01-09"}


def test_rerunning_the_backfill_keeps_one_copy(spark, sf0001):
    feed, messages = read_feed_actions(spark, sf0001), read_message_actions(spark, sf0001)
    table = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "slices")
    write_daily_slices(backfill_slices(feed, messages), table)
    once = read_slices(spark, table).count()
    write_daily_slices(backfill_slices(feed, messages, "2025-03-05", "2025-03-09"), table)
    write_daily_slices(backfill_slices(feed, messages), table)
    assert read_slices(spark, table).count() == once
    keys = read_slices(spark, table).select("event_date", "dimension", "dimension_value")
    assert keys.distinct().count() == once


def test_backfill_equals_daily_runs(spark, sf0001):
    feed, messages = read_feed_actions(spark, sf0001), read_message_actions(spark, sf0001)
    backfill = backfill_slices(feed, messages).where(F.col("event_date") == "2025-03-20")
    daily = slices_for_run(feed, messages, "2025-03-20")
    assert sorted(tuple(r) for r in backfill.collect()) == sorted(tuple(r) for r in daily.collect())


def test_feed_ingest_quarantines_bad_rows(spark):
    # Made-up rows with off-vocabulary actions and a missing time.
    rows = FEED_ROWS + [(1, 10, "View", "2024-01-08 10:00:00", 1, 20, "iOS", "ads"),
                        (1, 10, "like ", "2024-01-08 10:00:00", 1, 20, "iOS", "ads")]
    raw = feed_df(spark, rows).unionByName(
        spark.createDataFrame([(7, 1, "view", None, 0, 1, "iOS", "ads", None, None)], feed_df(spark).schema)
    )
    result = ingest_feed_actions(raw, os.path.join(tempfile.mkdtemp(prefix="ingest-"), "feed"))
    valid, bad = result.valid(), result.quarantined()
    assert valid.count() == len(FEED_ROWS)
    assert sorted(r["reason"] for r in bad.collect()) == [
        "action is not 'view' or 'like'", "action is not 'view' or 'like'", "time is null",
    ]
    assert valid.count() + bad.count() == raw.count()


def test_later_loads_keep_earlier_rows_and_repeated_loads_change_nothing(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "feed")
    first = feed_df(spark, [(1, 1, "view", "2024-01-08 10:00:00", 1, 20, "iOS", "ads"), (1, 1, "View", "2024-01-08 11:00:00", 1, 20, "iOS", "ads")])
    # The second load brings a late row for the first load's day.
    second = feed_df(spark, [(2, 1, "view", "2024-01-08 12:00:00", 1, 20, "iOS", "ads"), (2, 1, "view", "2024-01-09 10:00:00", 1, 20, "iOS", "ads")])
    for load in (first, second, first, second):
        result = ingest_feed_actions(load, out)
    assert result.valid().count() == 3 and result.quarantined().count() == 1


def test_message_ingest_keeps_null_receivers_and_self_messages(spark):
    raw = messages_df(spark, [(1, None, "2024-01-08 10:00:00"), (1, 1, "2024-01-08 10:00:00")])
    result = ingest_message_actions(raw, os.path.join(tempfile.mkdtemp(prefix="ingest-"), "msg"))
    assert result.valid().count() == 2 and result.quarantined().count() == 0


def test_metric_point_ingest_is_idempotent(spark, sf0001):
    raw = read_metric_points(spark, sf0001)
    # A made-up point of an unknown metric goes to quarantine.
    raw = raw.unionByName(spark.createDataFrame([("unknown", "s", None, 1.0)], raw.schema))
    out = tempfile.mkdtemp(prefix="points-")
    first = sorted(tuple(r) for r in ingest_metric_points(raw, out).collect())
    refused = spark.read.parquet(os.path.join(out, "quarantine")).count()
    again = sorted(tuple(r) for r in ingest_metric_points(raw, out).collect())
    assert first == again
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == refused > 0
    assert len(first) == raw.select("metric", "segment", "ts").distinct().count() - raw.where(
        ~F.col("metric").isin("active_users_feed", "active_users_messenger", "views", "likes", "ctr", "messages")
        | (F.pmod(F.unix_seconds("ts"), F.lit(900)) != 0)
    ).select("metric", "segment", "ts").distinct().count()


def test_maintained_profiles_equal_all_history(spark, sf0001):
    feed = read_feed_actions(spark, sf0001)
    path = os.path.join(tempfile.mkdtemp(prefix="profiles-"), "profiles")
    update_profile_table(feed, path, "2025-03-01", "2025-03-10")
    for day in ("2025-03-11", "2025-03-12"):
        update_profile_table(feed, path, day, day)
    update_profile_table(feed, path, "2025-03-13", "2025-03-28")
    update_profile_table(feed, path, "2025-03-20", "2025-03-28")  # overlapping rerun changes nothing
    def key(r):
        return [(v is not None, str(v)) for v in r]
    got = sorted((tuple(r) for r in read_profile_table(spark, path).collect()), key=key)
    expected = sorted((tuple(r) for r in user_profiles(feed).collect()), key=key)
    assert got == expected


def test_daily_job_with_profile_table_equals_full_history(spark, sf0001):
    feed, messages = read_feed_actions(spark, sf0001), read_message_actions(spark, sf0001)
    work = tempfile.mkdtemp(prefix="etl-")
    table, profiles = os.path.join(work, "slices"), os.path.join(work, "profiles")
    # The last run comes after a pause longer than rows may be late.
    for run in ("2025-03-09", "2025-03-10", "2025-03-20"):
        got = daily_slices_etl(feed, messages, run, table, profile_path=profiles)
        expected = slices_for_run(feed, messages, run)
        assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_registered_slice_table_reads_by_name(spark):
    from feedpulse.sinks.tables import register_table
    from feedpulse.sources.schemas import SLICE_SCHEMA

    table = os.path.join(tempfile.mkdtemp(prefix="named-"), "slices")
    feed, messages = feed_df(spark), messages_df(spark)
    write_daily_slices(slices_for_run(feed, messages, "2024-01-09"), table)
    register_table(spark, "slices_for_test", table, SLICE_SCHEMA, ["event_date"])
    register_table(spark, "slices_for_test", table, SLICE_SCHEMA, ["event_date"])  # already there: no error
    named = spark.table("slices_for_test").where("event_date = DATE'2024-01-09'")
    assert named.count() == read_slices(spark, table).count() > 0
    spark.sql("DROP TABLE slices_for_test")


def test_a_large_date_is_merged_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 50)
    path = os.path.join(tempfile.mkdtemp(prefix="large-date-"), "t")
    schema = T.StructType.fromDDL("id bigint, v bigint, date date")
    for high in (1, 0):
        rows = spark.range(400).select((F.col("id") % 200).alias("id"), (F.col("id") + high).alias("v"), F.lit("2024-01-01").cast("date").alias("date"))
        tables.merge_keyed(rows, path, schema, ["id"], ["date"], F.max, ["v"], cache=bool(high))
        assert len(glob.glob(os.path.join(path, "date=2024-01-01", "*.parquet"))) > 2
    assert sorted((r["id"], r["v"]) for r in tables.read_table(spark, path, schema).collect()) == [(i, i + 201) for i in range(200)]
