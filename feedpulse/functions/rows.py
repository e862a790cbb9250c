"""How rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def deal(rows: DataFrame, *columns: str, total: int | None = None) -> DataFrame:
    """``rows`` dealt by ``columns`` to as many tasks as their number asks for.

    For groupings in which few rows combine: grouped where they are read, a task would hold
    nearly every row of its files, and files of such tables are small for their many rows.
    The rows are counted at once, unless ``total`` says how many they are.
    """
    total = rows.count() if total is None else total
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // ROWS_PER_TASK))
    return rows.repartition(tasks, *columns)
