"""Rolling anomaly detectors over ordered metric series.

A series is a long DataFrame ``(keys..., ts, value)``; rows are ordered by ``ts``
within each key and windows count rows, not time. Two detectors give bands:

- IQR: ``q25 - a*IQR .. q75 + a*IQR`` of the ``n`` values ending at a row, with
  linearly interpolated quartiles (the values are gathered with ``lag`` and
  sorted as a small array per row);
- sigma: ``mean -+ a*sd`` of those values, with the sample standard deviation.

A raw band is NULL unless all ``n`` values are present. Each band is then
smoothed by averaging the non-NULL raw bands of nearby rows. For charts the
smoothing is centred; for verdicts it is trailing (the row and the ``n//2`` rows
before it), which is what a live run sees at the newest row, so replaying history
uses no future rows.

The smoothing matters: a point can be at most ``(n-1)/sqrt(n)`` sample deviations
from the mean of a window that contains it, so the raw 3-sigma band alone could
never fire.

The window length is ``n`` for most metrics and ``n + 1`` for the ratio metrics in
``long_metrics`` (CTR). Frame bounds must be constants, so the series are split
by window length and each part is processed with its own fixed frames.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import alert_deviation, round_half_even

DEFAULT_A = 3.0
DEFAULT_N = 5
LONG_METRICS = ("ctr",)


def _ordered(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("ts")


def by_window_length(
    series: DataFrame, n: int, long_metrics: Sequence[str], build: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Apply ``build(rows, length)`` with length ``n``, and ``n + 1`` for ``long_metrics``.

    Window frames must be constants, so the series is split by window length and
    each part gets its own fixed frames. The parts are disjoint series, the split
    sits above the shuffle that groups the series, and Spark reuses that shuffle
    for both parts.
    """
    if "metric" not in series.columns or not long_metrics:
        return build(series, n)
    is_long = F.coalesce(F.col("metric").isin(*long_metrics), F.lit(False))
    return build(series.where(~is_long), n).unionByName(build(series.where(is_long), n + 1))


def _quantile(sorted_values: Column, n: int, p: float) -> Column:
    """Linearly interpolated ``p`` quantile of ``n`` sorted values.

    Same arithmetic as Spark's ``percentile``: position ``p*(n-1)``, and between
    two neighbours ``(higher - pos) * low + (pos - lower) * high``.
    """
    pos = p * (n - 1)
    lower, higher = math.floor(pos), math.ceil(pos)
    if lower == higher:
        return sorted_values[lower]
    return F.lit(higher - pos) * sorted_values[lower] + F.lit(pos - lower) * sorted_values[higher]


def _raw_iqr(keys, n: int, a: float) -> dict[str, Column]:
    # The n values ending at the row come from n - 1 lags (constant work per row)
    # and are sorted as a small array, instead of building a percentile buffer
    # for every frame.
    ordered = _ordered(keys)
    full = F.count("value").over(ordered.rowsBetween(-(n - 1), 0)) == n
    values = F.array_sort(F.array(*[F.lag("value", k).over(ordered) for k in range(n - 1, 0, -1)], F.col("value")))
    q25 = F.when(full, _quantile(values, n, 0.25))
    q75 = F.when(full, _quantile(values, n, 0.75))
    iqr = q75 - q25
    return {"q25": q25, "q75": q75, "iqr": iqr, "low": q25 - F.lit(a) * iqr, "up": q75 + F.lit(a) * iqr}


def _raw_sigma(keys, n: int, a: float) -> dict[str, Column]:
    trail = _ordered(keys).rowsBetween(-(n - 1), 0)
    full = F.count("value").over(trail) == n
    mean = F.when(full, F.avg("value").over(trail))
    sd = F.when(full, F.stddev_samp("value").over(trail))
    return {"mean": mean, "sd": sd, "low": mean - F.lit(a) * sd, "up": mean + F.lit(a) * sd}


def _smoothed(keys, n: int, column: str, centered: bool) -> Column:
    after = (n - 1) // 2 if centered else 0
    return F.avg(column).over(_ordered(keys).rowsBetween(-(n // 2), after))


def _outside(value: Column, low: Column, up: Column, tolerance: float = 0.0) -> Column:
    known = value.isNotNull() & low.isNotNull() & up.isNotNull()
    return F.when(known, (value < low - F.lit(tolerance)) | (value > up + F.lit(tolerance))).otherwise(F.lit(False))


def _add_bands(
    rows: DataFrame,
    keys: Sequence[str],
    n: int,
    a: float,
    centered: bool,
    detectors: Sequence[tuple[str, Callable, Sequence[str]]],
) -> DataFrame:
    """Add raw statistics and smoothed bands of each detector for window length ``n``.

    ``detectors`` lists ``(prefix, raw_band_function, statistics_to_keep)``.
    """
    raw_cols = []
    for prefix, raw, stats in detectors:
        band = raw(keys, n, a)
        raw_cols += [band[s].alias(f"{prefix}{s}") for s in stats]
        raw_cols += [band["low"].alias(f"{prefix}_raw_low"), band["up"].alias(f"{prefix}_raw_up")]
    with_raw = rows.select("*", *raw_cols)
    hidden = {f"{p}_raw_{side}" for p, _, _ in detectors for side in ("low", "up")}
    smoothed = [
        _smoothed(keys, n, f"{p}_raw_{side}", centered).alias(f"{p}{side}")
        for p, _, _ in detectors
        for side in ("low", "up")
    ]
    return with_raw.select(*[c for c in with_raw.columns if c not in hidden], *smoothed)


def iqr_bands(
    series: DataFrame,
    keys: Sequence[str] = ("metric",),
    a: float = DEFAULT_A,
    n: int = DEFAULT_N,
    long_metrics: Sequence[str] = LONG_METRICS,
    centered: bool = True,
) -> DataFrame:
    """Series rows with ``q25, q75, iqr``, the smoothed band ``low, up`` and ``is_outlier``."""
    out = by_window_length(
        series, n, long_metrics,
        lambda rows, m: _add_bands(rows, keys, m, a, centered, [("", _raw_iqr, ("q25", "q75", "iqr"))]),
    )
    return out.withColumn("is_outlier", _outside(F.col("value"), F.col("low"), F.col("up")))


def sigma_bands(
    series: DataFrame,
    keys: Sequence[str] = ("metric",),
    a: float = DEFAULT_A,
    n: int = DEFAULT_N,
    long_metrics: Sequence[str] = LONG_METRICS,
    centered: bool = True,
) -> DataFrame:
    """Series rows with ``mean, sd``, the smoothed band ``low, up`` and ``is_outlier``."""
    out = by_window_length(
        series, n, long_metrics,
        lambda rows, m: _add_bands(rows, keys, m, a, centered, [("", _raw_sigma, ("mean", "sd"))]),
    )
    return out.withColumn("is_outlier", _outside(F.col("value"), F.col("low"), F.col("up")))


BOTH = [("iqr_", _raw_iqr, ()), ("sigma_", _raw_sigma, ())]


def band_history(
    series: DataFrame,
    keys: Sequence[str] = ("metric",),
    a: float = DEFAULT_A,
    n: int = DEFAULT_N,
    long_metrics: Sequence[str] = LONG_METRICS,
    centered: bool = True,
) -> DataFrame:
    """Both smoothed bands side by side: ``iqr_low, iqr_up, sigma_low, sigma_up``."""
    return by_window_length(series, n, long_metrics, lambda rows, m: _add_bands(rows, keys, m, a, centered, BOTH))


def _verdicts(rows: DataFrame, keys: Sequence[str], n: int, a: float, tolerance: float = 0.0) -> DataFrame:
    bands = _add_bands(rows, keys, n, a, False, BOTH)
    value = F.col("value")
    return bands.select(
        "*",
        F.lag("value").over(_ordered(keys)).alias("prev_value"),
        (
            _outside(value, F.col("iqr_low"), F.col("iqr_up"), tolerance)
            & _outside(value, F.col("sigma_low"), F.col("sigma_up"), tolerance)
        ).alias("fires"),
    )


def alert_verdicts(
    series: DataFrame,
    keys: Sequence[str] = ("metric",),
    a: float = DEFAULT_A,
    n: int = DEFAULT_N,
    long_metrics: Sequence[str] = LONG_METRICS,
) -> DataFrame:
    """Every row judged as if it were the newest: trailing bands, both detectors.

    Adds ``prev_value`` (the previous row of the series), the four verdict bounds
    and ``fires``: the value is present and strictly outside both bands.
    """
    return by_window_length(series, n, long_metrics, lambda rows, m: _verdicts(rows, keys, m, a))


def _report(verdicts: DataFrame, keys: Sequence[str], long_metrics: Sequence[str]) -> DataFrame:
    metric = F.col("metric") if "metric" in verdicts.columns else F.lit(None).cast("string")
    shown = F.when(metric.isin(*long_metrics), round_half_even("value", 2)).otherwise(F.col("value"))
    return verdicts.where("fires").select(
        *keys,
        "ts",
        shown.alias("value"),
        alert_deviation("value", "prev_value").alias("deviation_pct"),
    )


def alert_backtest(
    series: DataFrame,
    keys: Sequence[str] = ("metric",),
    a: float = DEFAULT_A,
    n: int = DEFAULT_N,
    long_metrics: Sequence[str] = LONG_METRICS,
) -> DataFrame:
    """One row per (series, ts) that would have fired had it been the newest row.

    ``value`` is shown rounded to 2 places for ratio metrics; ``deviation_pct`` is
    ``100 - value*100/previous`` on the unrounded values.
    """
    return _report(alert_verdicts(series, keys, a, n, long_metrics), keys, long_metrics)


def latest_rows(series: DataFrame, keys: Sequence[str], rows: Column | int) -> DataFrame:
    """The newest ``rows`` rows of each series (a per-row count is allowed)."""
    newest_first = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    limit = rows if isinstance(rows, Column) else F.lit(rows)
    return series.withColumn("_age", F.row_number().over(newest_first)).where(F.col("_age") <= limit)


def latest_alerts(
    series: DataFrame,
    keys: Sequence[str] = ("metric",),
    a: float = DEFAULT_A,
    n: int = DEFAULT_N,
    long_metrics: Sequence[str] = LONG_METRICS,
    tolerance: float = 0.0,
) -> DataFrame:
    """Judge only the newest row of each series; one row per series that fires.

    The verdict at the newest row depends on its last ``n + n//2`` rows (the
    smoothing span plus the band length), so each series is first cut to those
    rows and the detectors never scan older history. An empty series gives no row.
    A value within ``tolerance`` of a bound is not outside it.
    """

    def judge(rows: DataFrame, m: int) -> DataFrame:
        recent = latest_rows(rows, keys, m + m // 2)
        return _verdicts(recent, keys, m, a, tolerance).where(F.col("_age") == 1)

    return _report(by_window_length(series, n, long_metrics, judge), keys, long_metrics)


def alert_incidents(
    series: DataFrame,
    keys: Sequence[str] = ("metric",),
    a: float = DEFAULT_A,
    n: int = DEFAULT_N,
    long_metrics: Sequence[str] = LONG_METRICS,
) -> DataFrame:
    """Merge runs of consecutive firing rows of a series into incidents.

    Rows are consecutive when no other row of the series lies between them (rows,
    not time, as for the detectors). Each incident reports its first and last
    bucket, its length in rows and the deviation of largest magnitude. The run is
    found with two row numbers per series (all rows, firing rows); their
    difference is constant within a run.
    """
    keys = list(keys)
    judged = alert_verdicts(series, keys, a, n, long_metrics)
    judged = judged.withColumn("_position", F.row_number().over(_ordered(keys)))
    firing = judged.where("fires").withColumn(
        "_run", F.col("_position") - F.row_number().over(_ordered(keys))
    )
    deviation = alert_deviation("value", "prev_value")
    return (
        firing.withColumn("_deviation", deviation)
        .groupBy(*keys, "_run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("buckets"),
            F.max_by("_deviation", F.abs(F.coalesce(F.col("_deviation"), F.lit(0.0)))).alias("peak_deviation_pct"),
        )
        .drop("_run")
    )
