"""Declared schemas of the raw logs and of the tables the jobs write."""

from pyspark.sql import types as T

FEED_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

MESSAGE_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
    ]
)

# The delivery logs: when each row reached the log.
FEED_ARRIVALS_SCHEMA = T.StructType(FEED_ACTIONS_SCHEMA.fields[:8] + [T.StructField("arrived_at", T.TimestampType())])
MESSAGE_ARRIVALS_SCHEMA = T.StructType(MESSAGE_ACTIONS_SCHEMA.fields + [T.StructField("arrived_at", T.TimestampType())])

METRIC_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# The daily slice table; event_date is its partition column.
SLICE_METRICS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)

SLICE_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
    ]
    + [T.StructField(m, T.LongType()) for m in SLICE_METRICS]
)

# The six 15-minute metrics, in the order the alert job reports them.
INTERVAL_METRICS = (
    "active_users_feed",
    "active_users_messenger",
    "views",
    "likes",
    "ctr",
    "messages",
)
