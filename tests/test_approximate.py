"""Approximate medians and bin edges stay within their stated rank error (brute force)."""

from __future__ import annotations

import bisect

from tabprep.operators import binning
from tabprep.plans import encoding, profiles
from tabprep.sources.tables import read_passengers, read_train
from tests.conftest import data_dir

ERROR = 0.001


def _within(sorted_values, v, target):
    n = len(sorted_values)
    below = bisect.bisect_left(sorted_values, v)
    at_or_below = bisect.bisect_right(sorted_values, v)
    return below <= target + ERROR * n and at_or_below >= target - ERROR * n


def test_approx_group_median(spark):
    d = data_dir()
    got = {(r["Sex"], r["Pclass"]): r for r in profiles.approx_group_median(spark, d).collect()}
    rows = read_train(spark, d, columns=["Sex", "Pclass", "Age"]).collect()
    for key, r in got.items():
        values = sorted(x["Age"] for x in rows if (x["Sex"], x["Pclass"]) == key and x["Age"] is not None)
        assert r["NonNull"] == len(values)
        if values:
            assert r["AgeMedian"] in values
            assert _within(values, r["AgeMedian"], 0.5 * len(values))
        else:
            assert r["AgeMedian"] is None


def test_approx_quantile_bins(spark):
    d = data_dir()
    rows = read_passengers(spark, d, columns=["PassengerId", "Fare"])
    values = sorted(r["Fare"] for r in rows.collect() if r["Fare"] is not None)
    inner = binning.approx_edges(rows, "Fare", 13)
    for i, e in enumerate(inner, start=1):
        assert _within(values, e, i * len(values) / 13)
    edges = sorted(set(inner))
    fares = {r["PassengerId"]: r["Fare"] for r in rows.collect()}
    for r in encoding.approx_quantile_bins(spark, d).collect():
        fare = fares[r["PassengerId"]]
        want = None if fare is None else bisect.bisect_left(edges, fare)
        assert r["FareBin"] == want
