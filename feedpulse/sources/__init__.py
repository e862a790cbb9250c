"""Declared schemas, table readers and validating ingest of the raw logs."""

from feedpulse.sources.schemas import (
    FEED_ACTIONS_SCHEMA,
    MESSAGE_ACTIONS_SCHEMA,
    METRIC_POINTS_SCHEMA,
    SLICE_SCHEMA,
)
from feedpulse.sources.tables import (
    read_feed_actions,
    read_message_actions,
    read_metric_points,
    table_path,
)

__all__ = [
    "FEED_ACTIONS_SCHEMA",
    "MESSAGE_ACTIONS_SCHEMA",
    "METRIC_POINTS_SCHEMA",
    "SLICE_SCHEMA",
    "read_feed_actions",
    "read_message_actions",
    "read_metric_points",
    "table_path",
]
