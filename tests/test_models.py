"""Approximate counts, messaging components, activity segments and forecasts.

These have no exact SQL twin: approximations are checked against the exact
operators within their stated error, components against a brute-force
union-find, and the forecast by its accuracy on a held-out day.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_action, utc_date
from feedpulse.operators import approx as X
from feedpulse.operators import kpis as K
from feedpulse.operators.forecast import forecast_buckets
from feedpulse.operators.graph import messenger_components
from feedpulse.operators.intervals import feed_interval_metrics, messenger_interval_metrics
from feedpulse.operators.segments import user_activity_segments
from feedpulse.sources.ingest import dedup_metric_points
from feedpulse.sources.tables import read_feed_actions, read_message_actions, read_metric_points
from tests.fixtures import messages_df


@pytest.fixture(scope="module")
def logs(spark, sf001):
    return read_feed_actions(spark, sf001), read_message_actions(spark, sf001)


def _within(approx, exact):
    return approx == exact if exact < 50 else abs(approx - exact) <= 0.05 * exact


def test_small_groups_are_counted_exactly(spark):
    # Among these 49 ids two look alike to a single sketch.
    ids = spark.range(480808 * 49, 480809 * 49).withColumn("g", F.lit(1))
    ids = ids.union(spark.sql("SELECT CAST(NULL AS BIGINT), 1 UNION ALL SELECT 7, 2 UNION ALL SELECT NULL, 2"))
    assert dict(tuple(r) for r in ids.groupBy("g").agg(X.approx_distinct("id")).collect()) == {1: 49, 2: 1}


def test_approx_app_dau_within_bounds(spark, logs):
    exact = dict(tuple(r) for r in K.app_dau(*logs).collect())
    approx = dict(tuple(r) for r in X.approx_app_dau(*logs).collect())
    assert approx.keys() == exact.keys()
    assert all(_within(approx[d], exact[d]) for d in exact)


def test_approx_rolling_active_users_within_bounds(spark, logs):
    exact = {r["date"]: r for r in K.rolling_active_users(*logs).collect()}
    approx = {r["date"]: r for r in X.approx_rolling_active_users(*logs).collect()}
    assert approx.keys() == {d for d, r in exact.items() if r["dau"] > 0}
    for d, r in approx.items():
        assert _within(r["dau_approx"], exact[d]["dau"])
        assert _within(r["wau_approx"], exact[d]["wau"])
        assert _within(r["mau_approx"], exact[d]["mau"])


def test_approx_post_reach_within_bounds(spark, logs):
    feed = logs[0]
    views = feed.where(F.col("post_id").isNotNull() & (F.col("action") == "view"))
    exact = {r[0]: (r[1], r[2]) for r in views.groupBy("post_id").agg(F.count_distinct("user_id"), F.count(F.lit(1))).collect()}
    approx = {r[0]: (r[1], r[2]) for r in X.approx_post_reach(feed).collect()}
    assert approx.keys() == exact.keys()
    for post, (viewers, rows) in exact.items():
        assert approx[post][1] == rows and _within(approx[post][0], viewers)


def test_approx_interval_users_within_bounds(spark, logs):
    feed, messages = logs
    exact = feed_interval_metrics(feed).join(messenger_interval_metrics(messages), "ts").select(
        "ts", "active_users_feed", "active_users_messenger", F.col("views").alias("exact_views"),
        F.col("messages").alias("exact_messages"),
    )
    approx = X.approx_interval_active_users(feed, messages)
    joined = approx.join(exact, "ts").collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        assert _within(r["feed_users_approx"], r["active_users_feed"])
        assert _within(r["senders_approx"], r["active_users_messenger"])
        assert (r["views"], r["messages"]) == (r["exact_views"], r["exact_messages"])


def test_approx_quantiles_lie_in_the_allowed_rank_range(spark, logs):
    feed = logs[0]
    per_user = feed.groupBy(utc_date("time").alias("date"), "user_id").agg(count_action("view").alias("v"))
    values = {}
    for r in per_user.collect():
        values.setdefault(r["date"], []).append(r["v"])
    for r in X.approx_activity_quantiles(feed).collect():
        v = sorted(values[r["date"]])
        assert r["users"] == len(v)

        def exact_q(q):
            need = q * len(v)
            for x in v:
                if sum(1 for y in v if y <= x) >= need:
                    return x
            return v[-1]

        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in v
            assert exact_q(q - 0.01) <= got <= exact_q(min(q + 0.01, 1.0))


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark, logs):
    messages = logs[1]
    rows = messages.select("user_id", "receiver_id").collect()
    nodes = {r[0] for r in rows} | {r[1] for r in rows if r[1] is not None}
    edges = [(r[0], r[1]) for r in rows if r[1] is not None]
    expected = _union_find(edges, nodes)
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in messenger_components(messages).collect()}
    assert got.keys() == nodes
    sizes = {}
    for n, root in expected.items():
        sizes[root] = sizes.get(root, 0) + 1
    for n, root in expected.items():
        assert got[n] == (root, sizes[root])


@pytest.mark.parametrize("order", ["random", "smallest ids at the ends"])
def test_components_of_a_long_path(spark, order):
    ids = list(range(200))
    if order == "random":
        random.Random(3).shuffle(ids)
    else:
        ids = [0, *range(2, 200), 1]
    messages = messages_df(spark, [(a, b, "2024-01-08 10:00:00") for a, b in zip(ids, ids[1:])])
    assert {tuple(r)[1:] for r in messenger_components(messages).collect()} == {(0, 200)}


def test_components_of_a_long_chain_and_isolated_users(spark):
    # A 40-node path needs pointer jumping to finish in few rounds; user 500 only
    # writes to itself and user 600 only to a deleted account.
    chain = [(i + 1, i, "2024-01-08 10:00:00") for i in range(100, 140)]
    rows = chain + [(500, 500, "2024-01-08 10:00:00"), (600, None, "2024-01-08 10:00:00")]
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in messenger_components(messages_df(spark, rows)).collect()}
    assert got[140] == (100, 41)
    assert got[500] == (500, 1) and got[600] == (600, 1)


def test_segments_are_ordered_by_activity_and_cover_every_user(spark, logs):
    seg = user_activity_segments(*logs).cache()
    receivers = logs[1].where(F.col("receiver_id").isNotNull()).select(F.col("receiver_id").alias("user_id"))
    users = logs[0].select("user_id").unionByName(logs[1].select("user_id")).unionByName(receivers).distinct().count()
    assert seg.count() == users
    means = [r["m"] for r in seg.groupBy("segment").agg(F.avg(F.log1p("views") + F.log1p("messages_sent")).alias("m")).orderBy("segment").collect()]
    assert means[0] == min(means) and means[-1] == max(means)


def test_forecast_beats_yesterday_on_a_held_out_day(spark, sf001):
    series = dedup_metric_points(read_metric_points(spark, sf001)).drop("points")
    series = series.where((F.col("metric") == "views"))
    cut = dt.datetime(2025, 3, 28)
    train = series.where(F.col("ts") < F.lit(cut))
    held = series.where(F.col("ts") >= F.lit(cut)).where(F.col("value").isNotNull())
    forecast = forecast_buckets(train, horizon=96)
    scored = held.join(forecast, ["metric", "segment", "ts"])
    naive = held.alias("h").join(
        train.select("metric", "segment", (F.col("ts") + F.expr("INTERVAL 1 DAY")).alias("ts"), F.col("value").alias("yesterday")),
        ["metric", "segment", "ts"],
    )
    model_mae = scored.agg(F.avg(F.abs(F.col("value") - F.col("expected")))).first()[0]
    naive_mae = naive.agg(F.avg(F.abs(F.col("value") - F.col("yesterday")))).first()[0]
    coverage = scored.agg(F.avg(F.col("value").between(F.col("low"), F.col("up")).cast("double"))).first()[0]
    assert model_mae < naive_mae
    assert coverage > 0.9
