"""Seasonal forecast of 15-minute metric series.

Each (metric, segment) series is modelled as a daily shape times a weekly factor:

- ``slot_level``: median value at each quarter hour of the day over the
  training history;
- ``weekday_factor``: mean value on each weekday relative to the series mean;
- expected value ``slot_level * weekday_factor``, with a band of ``+- a`` residual
  standard deviations of that quarter hour.

Everything is grouped per series, slot and weekday, so the model tables have at
most 96 x 7 rows per series whatever the history length. Forecasts cover the
``horizon`` buckets after each series' last point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _slot() -> F.Column:
    """Quarter hour of the day, 0 to 95."""
    return ((F.hour("ts") * 60 + F.minute("ts")) / 15).cast("int")


def _weekday() -> F.Column:
    return F.dayofweek("ts")


def fit_seasonal(series: DataFrame, keys: Sequence[str] = ("metric", "segment")) -> tuple[DataFrame, DataFrame]:
    """Fit the slot levels (with residual spread) and weekday factors of each series."""
    keys = list(keys)

    def over(*more: str):
        return Window.partitionBy(*keys, *more)

    # Windows within a series: its rows are shuffled once and never joined with their own averages.
    factor = F.coalesce(F.try_divide(F.avg("value").over(over("weekday")), F.avg("value").over(over())), F.lit(1.0))
    fitted = (
        series.where(F.col("value").isNotNull())
        .select(*keys, "value", _slot().alias("slot"), _weekday().alias("weekday"))
                .withColumn("weekday_factor", factor)
        .withColumn("slot_level", F.percentile("value", 0.5).over(over("slot")))
        .withColumn("residual", F.col("value") - F.col("slot_level") * F.col("weekday_factor"))
    )
    levels = fitted.groupBy(*keys, "slot").agg(
        F.first("slot_level").alias("slot_level"), F.coalesce(F.stddev_samp("residual"), F.lit(0.0)).alias("residual_sd")
    )
    return levels, fitted.groupBy(*keys, "weekday").agg(F.first("weekday_factor").alias("weekday_factor"))


def forecast_buckets(
    series: DataFrame,
    horizon: int = 96,
    a: float = 3.0,
    keys: Sequence[str] = ("metric", "segment"),
) -> DataFrame:
    """Expected value and band for the ``horizon`` quarter hours after each series' end."""
    keys = list(keys)
    levels, weekday = fit_seasonal(series, keys)
    ends = series.groupBy(*keys).agg(F.max("ts").alias("last_ts"))
    future = ends.select(
        *keys,
        F.explode(
            F.sequence(
                F.col("last_ts") + F.expr("INTERVAL 15 MINUTES"),
                F.col("last_ts") + F.make_dt_interval(mins=F.lit(15 * horizon)),
                F.expr("INTERVAL 15 MINUTES"),
            )
        ).alias("ts"),
    ).select(*keys, "ts", _slot().alias("slot"), _weekday().alias("weekday"))
    joined = future.join(levels, [*keys, "slot"], "left").join(weekday, [*keys, "weekday"], "left")
    expected = F.col("slot_level") * F.coalesce(F.col("weekday_factor"), F.lit(1.0))
    return joined.select(
        *keys,
        "ts",
        expected.alias("expected"),
        (expected - F.lit(a) * F.col("residual_sd")).alias("low"),
        (expected + F.lit(a) * F.col("residual_sd")).alias("up"),
    )
