"""Lasting changes of usage against all divisions of short series."""

from itertools import combinations

import numpy as np

from logtally.plans.change_points import change_points, level_runs


def test_cheapest_of_all_divisions():
    rng = np.random.default_rng(2)
    for n in [1, 2, 5, 6, *[12] * 30]:
        values = rng.integers(0, 4, n).astype(float)
        options = []
        for runs in range(n // 3 + 1):
            for begins in combinations(range(1, n), runs):
                parts = np.split(values, begins)
                if not runs or min(map(len, parts)) >= 3:
                    options.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + runs, 6), runs, list(begins)))
        assert level_runs(values) == min(options)[2]


def test_a_lasting_rise_counts_and_a_peak_does_not(spark):
    rows = [(2021, m, "up", 10 if m < 7 else 1000) for m in range(1, 13)] + [(2021, m, "peak", 500 if m == 5 else 400) for m in range(1, 13)]
    rows += [(2021, 12, "new", 3), (None, None, "up", 9)]
    usage = spark.createDataFrame(rows, "year int, month int, ontology string, count long")
    assert [tuple(r) for r in change_points(usage).collect()] == [("up", 2021, 7, 10.0, 1000.0)]
    assert change_points(usage.limit(0)).collect() == []
