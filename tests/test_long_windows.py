"""Sliding quartiles and lasting levels against plain versions."""

import datetime as dt
import itertools

import numpy as np
import pytest

from feedpulse.operators.long_windows import SlidingQuartiles, cut_levels, level_shifts


@pytest.mark.parametrize("size", [4, 96, 672])
def test_sliding_quartiles_match_percentiles(size):
    values = np.random.default_rng(2).integers(0, 50, 2 * size).astype(float)
    window = SlidingQuartiles(size)
    for i, value in enumerate(values):
        if i >= size:
            assert np.allclose([window.at(0.25), window.at(0.75)], np.percentile(values[i - size : i], [25, 75]))
        window.add(value)


def test_cuts_are_the_cheapest_of_all():
    rng = np.random.default_rng(4)
    for _ in range(60):
        y = rng.integers(0, 4, rng.integers(1, 14)).astype(float) + 3 * (np.arange(1) > 0)
        price, least = rng.choice([0.5, 2.0, 5.0]), 3
        ends = range(least, len(y))
        cuts = [c for n in range(len(y) // least) for c in itertools.combinations(ends, n)]
        cuts = [[0, *c, len(y)] for c in cuts if min(np.diff([0, *c, len(y)])) >= least] or [[0, len(y)]]
        costs = [sum(((y[i:j] - y[i:j].mean()) ** 2).sum() + price for i, j in zip(c, c[1:])) for c in cuts]
        fewest = min(len(c) for c, cost in zip(cuts, costs) if cost <= min(costs) + 1e-9)
        found = [0, *cut_levels(y, least, price)]
        assert len(found) == fewest and costs[cuts.index(found)] <= min(costs) + 1e-9


def test_planted_shift_is_found_and_flat_series_stay_whole(spark):
    start = dt.datetime(2024, 1, 1)
    noise = np.random.default_rng(1).normal(0, 1, 960)
    rows = []
    for i in range(960):
        ts, daily = start + dt.timedelta(minutes=15 * i), 10 * np.sin(2 * np.pi * (i % 96) / 96)
        rows += [(ts, "moved", float(50 + daily + noise[i] + 20 * (i >= 500))), (ts, "scaled", float(7 * (50 + daily + noise[i] + 20 * (i >= 500))))]
        rows += [(ts, "flat", 5.0), (ts, "daily", float(daily + noise[i])), (ts, "empty", None)]
    found = level_shifts(spark.createDataFrame(rows, "ts timestamp, metric string, value double")).collect()
    by_metric = {m: [r for r in sorted(found) if r.metric == m] for m in ("moved", "scaled", "flat", "daily", "empty")}
    assert {m: len(r) for m, r in by_metric.items()} == {"moved": 2, "scaled": 2, "flat": 1, "daily": 1, "empty": 0}
    first, second = by_metric["moved"]
    assert abs((second.from_ts - start) / dt.timedelta(minutes=15) - 500) <= 2 and second.previous_level == first.level
    assert [r.from_ts for r in by_metric["scaled"]] == [r.from_ts for r in by_metric["moved"]]
