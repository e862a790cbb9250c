"""Period-over-period changes of daily metric series.

Series are long tables ``(date, metric, value)``: one row per day a metric has a
value. The series has one row per day and metric, so the window that looks up
earlier days stays small however large the logs are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import pct_change


def period_over_period(series: DataFrame, lags: Sequence[int] = (1, 7), keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Add ``pct_<k>d`` = change against ``k`` calendar days earlier, for each lag.

    The change is ``value*100/base - 100`` rounded half to even to 2 places; NULL when
    the earlier day has no row, either value is NULL or the base is 0. The earlier
    value is read with a calendar range frame (exactly ``k`` days back, by day
    number), so a missing day gives NULL instead of an older row, and the series is
    read once.
    """
    by_day = Window.partitionBy(*keys).orderBy(F.unix_date("date"))
    return series.select(
        "date",
        *keys,
        "value",
        *[
            pct_change("value", F.first("value").over(by_day.rangeBetween(-lag, -lag))).alias(f"pct_{lag}d")
            for lag in lags
        ],
    )
