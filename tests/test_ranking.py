"""Exact medians, quantile edges and level codes over skewed, repeated and extreme values."""

from __future__ import annotations

import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.operators.aggregates import exact_median, exact_medians, quantile_edges
from tabprep.operators.ranking import level_codes, sorted_ranges


def test_medians_of_hot_small_and_empty_groups(spark):
    rng = np.random.default_rng(1)
    groups = {"hot": rng.normal(size=5001).tolist(), "ties": [2.0] * 900 + [7.0] * 900, "one": [3.0], None: [1.0, 4.0], "none": []}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None), ("none", None), ("one", None)]
    found = {r["g"]: (r["m"], r["n"]) for r in exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", "m", "n").collect()}
    assert found == {g: (statistics.median(v) if v else None, len(v)) for g, v in groups.items()}


def test_one_hot_group_is_spread_over_many_ranges(spark):
    rows = spark.range(20_000).select(F.lit("hot").alias("g"), F.col("id").cast("double").alias("v"))
    sizes = [r["count"] for r in sorted_ranges(rows, ["g", "v"]).groupBy("_part").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 0.3 * sum(sizes)


def test_edges_of_several_columns_with_an_extreme_value(spark):
    rng = np.random.default_rng(2)
    a = np.concatenate((rng.integers(0, 50, 700) / 4, [1e300]))
    b = [None if i % 3 == 0 else float(i % 17) for i in range(701)]
    df = spark.createDataFrame([(float(x), y) for x, y in zip(a, b)], "a double, b double")
    found = quantile_edges(df, {"a": 10, "b": 7})
    assert found["a"] == pytest.approx(np.quantile(a, np.arange(11) / 10).tolist())
    assert found["b"] == pytest.approx(np.quantile([y for y in b if y is not None], np.arange(8) / 7).tolist())
    widest = sorted_ranges(df, ["a"]).groupBy("_part").count().agg(F.max("count")).first()[0]
    assert widest < 350  # one extreme value does not push all others into one range


def test_medians_of_whole_columns(spark):
    df = spark.createDataFrame([(1.0, 5), (2.0, None), (None, 7)], "a double, b int")
    assert exact_medians(df, {"a": "x", "b": "y"}).first().asDict() == {"x": 1.5, "y": 6.0}
    with pytest.raises(ValueError, match="no non-null values"):
        quantile_edges(df.limit(0), {"a": 3})


def test_level_codes_follow_each_columns_own_order(spark):
    df = spark.createDataFrame([(10, "b"), (9, "B"), (9, None), (None, "é"), (-1, "a b")], "n int, t string")
    found = level_codes(df, ["n", "t"], with_null=True).collect()
    assert sorted((r["code"], r["level"]) for r in found if r["column"] == "n") == [(0, "-1"), (1, "9"), (2, "10"), (3, None)]
    assert [r["level"] for r in sorted(found, key=lambda r: r["code"]) if r["column"] == "t"] == ["B", "a b", "b", "é", None]
    assert level_codes(df, ["n"]).where("level is null").count() == 0
