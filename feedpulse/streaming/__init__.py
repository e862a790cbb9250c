"""Incremental jobs over the logs read as streams (Structured Streaming).

Every job follows one pattern. A stateful streaming aggregation in update mode
emits, per micro-batch, the current *absolute* value of each key it touched
(exact distinct counts come from a watermarked ``dropDuplicates`` followed by a
count). ``foreachBatch`` merges those values into a keyed Parquet table with an
idempotent combine (``max`` for counts, which only grow; ``min`` for first-seen
dates), rewriting only the partitions the batch touched. A replayed batch after
a failure therefore changes nothing, and a stop and restart from the checkpoint
continues exactly where it left off.

The watermark delay (``lateness``) bounds how late an event may arrive and still
count, and how long streaming state is kept.
"""
