"""Table writers: date-partitioned tables replaced one partition at a time, and
keyed tables merged by key."""

from feedpulse.sinks.tables import (
    TableCheckError,
    ensure_table,
    merge_keyed,
    read_table,
    replace_partitions,
)

__all__ = ["TableCheckError", "ensure_table", "merge_keyed", "read_table", "replace_partitions"]
