"""Verdicts on series against a day and a week of earlier values, and lasting changes of their level."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY, WEEK = 96, 672
SERIES_ALERTS = "metric string, segment string, ts timestamp, value double, day_low double, day_up double, week_low double, week_up double"
LEVELS = "metric string, from_ts timestamp, to_ts timestamp, points bigint, level double, previous_level double"


class SlidingQuartiles:
    """The last ``size`` values in order of size, so that a step costs about the same for any ``size``."""

    def __init__(self, size: int):
        self.size, self.ordered, self.recent = size, [], deque()

    def add(self, value: float) -> None:
        if len(self.recent) == self.size:
            del self.ordered[bisect_left(self.ordered, self.recent.popleft())]
        self.recent.append(value)
        insort(self.ordered, value)

    def at(self, share: float) -> float:
        """Quantile with linear interpolation between neighbours."""
        place = share * (self.size - 1)
        low = int(place)
        return self.ordered[low] + (place - low) * (self.ordered[low + 1] - self.ordered[low])

    def band(self, a: float) -> tuple[float, float]:
        q25, q75 = self.at(0.25), self.at(0.75)
        return q25 - a * (q75 - q25), q75 + a * (q75 - q25)


def long_window_alerts(series: DataFrame, a: float = 3.0, tolerance: float = 1e-9) -> DataFrame:
    """Points of ``series`` (metric, segment, ts, value) outside the bands of both the day and the week before them.

    Windows count rows with a value. A point with fewer than a week of rows before it is not
    judged. Each series streams through one task in order of time, with a week of its values
    in memory.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for i, (place, value) in enumerate(zip(rows.pop("place").tolist(), rows["value"].tolist())):
                if place == 1:
                    day, week = SlidingQuartiles(DAY), SlidingQuartiles(WEEK)
                if len(week.recent) == WEEK:
                    bands = [*day.band(a), *week.band(a)]
                    if all(value < low - tolerance or value > up + tolerance for low, up in (bands[:2], bands[2:])):
                        found.append((i, *bands))
                day.add(value)
                week.add(value)
            if found:
                places, *bands = zip(*found)
                names = ("day_low", "day_up", "week_low", "week_up")
                yield rows.iloc[list(places)].reset_index(drop=True).assign(**dict(zip(names, bands)))

    # Numbering the rows brings each series together in order of time, without a shuffle if it was dealt by series before.
    place = F.row_number().over(Window.partitionBy("metric", "segment").orderBy("ts"))
    rows = series.where(F.col("value").isNotNull()).select("metric", "segment", "ts", "value", place.alias("place"))
    return rows.mapInPandas(judge, SERIES_ALERTS)


def cut_levels(y: np.ndarray, least: int, price: float) -> list[int]:
    """Ends of the runs that make the squared distances to their means, plus ``price`` for each, least.

    Every run has at least ``least`` values. Of equally good cuts one with the fewest runs
    is taken; costs that differ by rounding alone count as equal.
    """
    size = len(y)
    if size < 2 * least:
        return [size]
    y = y - y.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (y, y * y))
    equal = 1e-9 * squares[-1] / size
    cost, runs, came = np.full(size + 1, np.inf), np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64)
    cost[0] = 0.0
    for end in range(least, size + 1):
        start = np.arange(end - least + 1)
        total = cost[start] + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + price
        good = np.flatnonzero(total <= total.min() + equal)
        came[end] = good[runs[good].argmin()]
        cost[end], runs[end] = total[came[end]], runs[came[end]] + 1
    ends = [size]
    while came[ends[-1]]:
        ends.append(int(came[ends[-1]]))
    return ends[::-1]


def level_shifts(series: DataFrame, least: int = DAY) -> DataFrame:
    """The levels at which each metric of ``series`` (ts, metric, value) stayed for a day or longer, in order.

    The usual shape of a day, the median of all values at the same time of day, is taken off
    first. A metric has one row per quarter hour, however large the logs are.
    """

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts", ignore_index=True)
        y = (rows["value"] - rows.groupby(rows["ts"].dt.time)["value"].transform("median")).to_numpy()
        ends = cut_levels(y, least, 3 * np.log(len(y)) * y.var())
        starts = [0, *ends[:-1]]
        levels = [rows["value"].iloc[i:j].mean() for i, j in zip(starts, ends)]
        return pd.DataFrame({
            "metric": rows["metric"].iloc[0], "from_ts": rows["ts"].iloc[starts].to_numpy(), "to_ts": rows["ts"].iloc[[j - 1 for j in ends]].to_numpy(),
            "points": np.subtract(ends, starts), "level": levels, "previous_level": [None, *levels[:-1]],
        })

    return series.where(F.col("value").isNotNull()).select("metric", "ts", "value").groupBy("metric").applyInPandas(cut, LEVELS)
