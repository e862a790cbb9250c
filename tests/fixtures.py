"""Small hand-made event logs used by the unit tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from feedpulse.sources.schemas import FEED_ACTIONS_SCHEMA, MESSAGE_ACTIONS_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# (user_id, post_id, action, time, gender, age, os, source)
FEED_ROWS = [
    (1, 10, "view", "2024-01-01 09:00:00", 1, 20, "iOS", "ads"),
    (2, 10, "view", "2024-01-07 09:00:00", 0, 30, "Android", "organic"),
    (2, 10, "like", "2024-01-07 09:01:00", 0, 30, "Android", "organic"),
    (1, 10, "view", "2024-01-08 00:00:00", 1, 20, "iOS", "ads"),
    (1, 11, "view", "2024-01-08 10:00:00", 1, 20, "iOS", "ads"),
    (1, 11, "like", "2024-01-08 10:01:00", 1, 20, "iOS", "ads"),
    (5, 10, "view", "2024-01-08 12:00:00", 0, 30, "iOS", "ads"),
    (3, 10, "view", "2024-01-08 23:59:59", 0, 20, "Android", "organic"),
    (3, 12, "view", "2024-01-09 00:00:00", 0, 20, "Android", "organic"),
]

# (user_id, receiver_id, time)
MESSAGE_ROWS = [
    (2, 1, "2024-01-07 10:00:00"),
    (1, 2, "2024-01-08 10:05:00"),
    (1, 2, "2024-01-08 10:06:00"),
    (2, 1, "2024-01-08 10:07:00"),
    (3, 1, "2024-01-08 11:00:00"),
    (4, 1, "2024-01-08 11:30:00"),
    (1, 4, "2024-01-08 11:31:00"),
]


def feed_df(spark, rows=FEED_ROWS):
    full = [(u, p, a, ts(t), g, age, os, src, None, None) for (u, p, a, t, g, age, os, src) in rows]
    return spark.createDataFrame(full, FEED_ACTIONS_SCHEMA)


def messages_df(spark, rows=MESSAGE_ROWS):
    return spark.createDataFrame([(u, r, ts(t)) for (u, r, t) in rows], MESSAGE_ACTIONS_SCHEMA)
