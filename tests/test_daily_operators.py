"""Daily activity, slices, KPIs, audiences and new users on a small hand-made log."""

import datetime as dt

from pyspark.sql import functions as F

from feedpulse.operators import activity as A
from feedpulse.operators import kpis as K
from feedpulse.operators.reports import app_report, feed_report
from tests.fixtures import FEED_ROWS, MESSAGE_ROWS, feed_df, messages_df

D = dt.date
RUN = D(2024, 1, 9)
DAY = D(2024, 1, 8)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_dimension_slices_match_hand_computed_rows(spark):
    activity = A.user_daily_activity(feed_df(spark), messages_df(spark), DAY)
    slices = A.dimension_slices(activity, RUN)
    got = rows(slices.drop("event_date"), "dimension", "dimension_value")
    assert got == [
        ("age", "20", 3, 1, 3, 3, 3, 2),
        ("age", "30", 1, 0, 2, 1, 1, 1),
        ("gender", "0", 2, 0, 2, 1, 1, 1),
        ("gender", "1", 2, 1, 3, 3, 3, 2),
        ("os", "Android", 1, 0, 2, 1, 1, 1),
        ("os", "iOS", 3, 1, 3, 3, 3, 2),
    ]
    assert {r["event_date"] for r in slices.collect()} == {RUN}


def test_every_dimension_has_the_same_totals(spark):
    activity = A.user_daily_activity(feed_df(spark), messages_df(spark), DAY)
    totals = A.dimension_slices(activity, RUN).groupBy("dimension").agg(
        *[F.sum(c).alias(c) for c in ("views", "likes", "messages_received", "messages_sent", "users_received", "users_sent")]
    )
    assert len({tuple(r)[1:] for r in totals.collect()}) == 1


def test_two_tuples_count_twice_and_null_attributes_become_zero(spark):
    extra = FEED_ROWS + [
        (1, 13, "view", "2024-01-08 13:00:00", 1, 20, "IOS", "ads"),  # a second phone
        (6, 13, "view", "2024-01-08 13:00:00", None, None, None, None),
    ]
    activity = A.user_daily_activity(feed_df(spark, extra), messages_df(spark), DAY)
    user1 = activity.where("user_id = 1").collect()
    assert sorted(r["os"] for r in user1) == ["IOS", "iOS"]
    user6 = activity.where("user_id = 6").first()
    assert (user6["age"], user6["gender"], user6["os"]) == (0, 0, "0")


def test_users_sent_sums_per_user_peers(spark):
    # Users 7 and 8 share a profile and both write to user 1: their slice counts two pairs.
    feed = FEED_ROWS + [
        (7, 10, "view", "2024-01-08 08:00:00", 1, 55, "iOS", "ads"),
        (8, 10, "view", "2024-01-08 08:00:00", 1, 55, "iOS", "ads"),
    ]
    messages = MESSAGE_ROWS + [
        (7, 1, "2024-01-08 09:00:00"), (8, 1, "2024-01-08 09:00:00"),
        (1, 7, "2024-01-08 09:30:00"), (1, 8, "2024-01-08 09:30:00"),
    ]
    activity = A.user_daily_activity(feed_df(spark, feed), messages_df(spark, messages), DAY)
    age55 = A.dimension_slices(activity, RUN).where("dimension = 'age' AND dimension_value = '55'").first()
    assert (age55["users_sent"], age55["users_received"]) == (2, 2)


def test_message_activity_inner_and_full(spark):
    inner = {r["user_id"]: tuple(r)[1:] for r in A.user_message_activity(messages_df(spark), DAY).collect()}
    assert inner == {1: (3, 3, 3, 2), 2: (2, 1, 1, 1), 4: (1, 1, 1, 1)}
    full = {r["user_id"]: tuple(r)[1:] for r in A.user_message_activity(messages_df(spark), DAY, how="full").collect()}
    assert full[3] == (0, 1, 0, 1)
    assert full[4] == (1, 1, 1, 1)


def test_null_receiver_counts_as_sent_and_self_message_on_both_sides(spark):
    messages = [(9, None, "2024-01-08 09:00:00"), (9, 9, "2024-01-08 09:01:00")]
    full = A.user_message_activity(messages_df(spark, messages), DAY, how="full").collect()
    assert [tuple(r) for r in full] == [(9, 1, 2, 1, 1)]


def test_feed_kpis(spark):
    got = rows(K.feed_daily_kpis(feed_df(spark), RUN, days=7), "date")
    assert got == [(D(2024, 1, 7), 1, 1, 1, 1.0), (D(2024, 1, 8), 3, 1, 4, 0.25)]


def test_app_kpis_drop_days_missing_from_a_log(spark):
    got = rows(K.app_daily_kpis(feed_df(spark), messages_df(spark), RUN, days=8), "date")
    assert [(r[0], r[4], r[5]) for r in got] == [(D(2024, 1, 7), 1, 1), (D(2024, 1, 8), 6, 2)]


def test_app_dau_and_overlap(spark):
    dau = dict(rows(K.app_dau(feed_df(spark), messages_df(spark), RUN, days=8), "date"))
    assert dau == {D(2024, 1, 1): 1, D(2024, 1, 7): 1, D(2024, 1, 8): 5}
    overlap = K.audience_overlap(feed_df(spark), messages_df(spark), DAY).first()
    assert tuple(overlap)[1:] == (1, 2, 2)
    assert sum(tuple(overlap)[1:]) == dau[DAY]


def test_empty_day_overlap_is_zero(spark):
    overlap = K.audience_overlap(feed_df(spark), messages_df(spark), D(2024, 1, 3)).first()
    assert tuple(overlap) == (D(2024, 1, 3), 0, 0, 0)


def test_new_users_by_source(spark):
    got = rows(K.new_users_by_source(feed_df(spark), RUN, days=8), "start_date", "source")
    assert got == [(D(2024, 1, 1), "ads", 1), (D(2024, 1, 7), "organic", 1), (D(2024, 1, 8), "ads", 1), (D(2024, 1, 8), "organic", 1)]
    total = dict(rows(K.new_users_total(feed_df(spark), RUN, days=8), "date"))
    assert len(total) == 8 and total[D(2024, 1, 8)] == 2 and total[D(2024, 1, 5)] == 0


def test_user_new_under_two_sources_counts_twice(spark):
    feed = FEED_ROWS + [(1, 10, "view", "2024-01-08 15:00:00", 1, 20, "iOS", "organic")]
    total = dict(rows(K.new_users_total(feed_df(spark, feed), RUN, days=8), "date"))
    assert total[D(2024, 1, 8)] == 3


def test_liked_but_not_viewed_post(spark):
    feed = FEED_ROWS + [(1, 99, "like", "2024-01-08 16:00:00", 1, 20, "iOS", "ads")]
    posts = K.post_daily_engagement(feed_df(spark, feed)).where("post_id = 99").first()
    assert (posts["views"], posts["likes"], posts["ctr"]) == (0, 1, None)
    kpis = {r["date"]: r["uniq_posts"] for r in K.app_daily_kpis(feed_df(spark, feed), messages_df(spark), RUN).collect()}
    assert kpis[DAY] == 3


def test_app_report_changes(spark):
    report = {r["metric"]: r for r in app_report(feed_df(spark), messages_df(spark), DAY).collect()}
    assert len(report) == 12
    assert (report["dau"]["pct_1d"], report["dau"]["pct_7d"]) == (400.0, 400.0)
    assert (report["views"]["pct_1d"], report["views"]["pct_7d"]) == (300.0, None)
    assert report["feed_only"]["pct_1d"] is None
    assert report["new_users_ads"]["value"] == 1.0
    assert report["dau"]["message"].count("+400.0") == 2


def test_feed_report_on_an_empty_day(spark):
    row = feed_report(feed_df(spark), D(2024, 1, 4)).first()
    assert (row["dau"], row["likes"], row["views"], row["ctr"]) == (0, 0, 0, None)
    assert "2024-01-04" in row["message"]


def test_rolling_active_users_counts_windows(spark):
    got = {r["date"]: r for r in K.rolling_active_users(feed_df(spark), messages_df(spark)).collect()}
    assert len(got) == 9  # every date from the 1st to the 9th, gaps included
    assert got[D(2024, 1, 8)]["wau"] == 5 and got[D(2024, 1, 8)]["mau"] == 5
    assert got[D(2024, 1, 4)]["dau"] == 0 and got[D(2024, 1, 4)]["wau"] == 1
    assert got[D(2024, 1, 9)]["wau"] == 5


def test_reciprocity(spark):
    got = {r["date"]: tuple(r)[1:] for r in K.message_reciprocity(messages_df(spark)).collect()}
    assert got[DAY] == (5, 2, 0.8)
