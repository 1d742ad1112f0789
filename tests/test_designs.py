"""Held-out comparison of the designs, ROC curves of fold forests, and coverage of levels."""

from __future__ import annotations

import pytest

from tabprep.plans import coverage, crossval
from tests.conftest import assert_same_rows, data_dir

SMALL = {"numTrees": 12, "maxDepth": 5}


def test_curves_and_band_of_fold_scores(spark):
    rows = [(fold, i % 2, ((i * 37 + fold) % 100 + 40 * (i % 2)) / 140) for fold in range(1, 6) for i in range(120)]
    found = crossval.curves_with_band(spark.createDataFrame(rows, "fold int, Survived int, p double")).collect()
    assert len(found) == 600
    for fold in (1, 2, 3, 4, 5, None):
        curve = sorted((r for r in found if r["fold"] == fold), key=lambda r: r["grid_index"])
        tpr = [r["tpr"] for r in curve]
        assert tpr[0] == 0 and tpr[-1] == 1 and tpr == sorted(tpr) and len({r["auc"] for r in curve}) == 1
        assert all((r["lower"] is None) == (fold is not None) for r in curve)


def test_level_coverage_matches_sql(spark, duck):
    df = coverage.level_coverage(spark, data_dir())
    found = duck.execute(coverage.LEVEL_COVERAGE_SQL).fetchall()
    assert df.columns == [d[0] for d in duck.description]
    assert_same_rows(df, found)


def test_levels_found_only_in_test_rows_raise_a_warning(spark, tmp_path):
    rows = spark.createDataFrame([("train", 1, "a", 1), ("train", 0, None, 1), ("test", None, "b", 1)], "split string, Survived int, kind string, n int")
    with pytest.warns(UserWarning, match="1 levels .*kind=b"):
        found = coverage.stored_with_warning(coverage.count_levels(rows, ["kind", "n"]), str(tmp_path / "levels"))
    assert {tuple(r) for r in found.collect()} == {
        ("kind", "a", 1, 0, 1.0), ("kind", None, 1, 0, 0.0), ("kind", "b", 0, 1, None), ("n", "1", 2, 1, 0.5)}
