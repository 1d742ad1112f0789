"""Hand-worked small tables for the operators' edge cases (values made up for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabprep.errors import ColumnNotFoundError, RepeatedEdgeError, require_columns
from tabprep.functions import bands, text
from tabprep.operators import aggregates as agg
from tabprep.operators import binning, metrics, relational
from tabprep.operators.encode import (
    OneHotEncoder,
    OrdinalEncoder,
    StandardScaler,
    TargetEncoder,
    target_encode_cross_fit,
)
from tabprep.operators.folds import stratified_folds
from tabprep.operators.impute import ModeImputer, WithinClassImputer, impute_group_median
from tabprep.sources import sinks


@pytest.fixture
def impute_rows(spark):
    rows = [
        ("train", "a", 10.0), ("train", "a", 20.0), ("train", "a", 60.0), ("train", "a", None),
        ("test", "a", None), ("test", "a", 1000.0),
        ("train", "b", None), ("test", "b", None),
        ("test", "c", None),
        ("train", "d", 1.0), ("train", "d", 2.0), ("test", "d", None),
        ("train", None, 7.0), ("train", None, None),
    ]
    return spark.createDataFrame(rows, "split string, g string, v double")


def _by_group(df, col="v"):
    out = {}
    for r in df.collect():
        out.setdefault(r["g"], []).append(r[col])
    return {k: sorted(v, key=lambda x: (x is None, x)) for k, v in out.items()}


def test_group_median_train_scope(spark, impute_rows):
    train = impute_rows.where("split = 'train'")
    out = impute_group_median(impute_rows, "v", ["g"], fit_rows=train)
    got = _by_group(out.where("split = 'test'"))
    assert got["a"] == [20.0, 1000.0]
    assert got["b"] == [None] and got["c"] == [None]
    assert got["d"] == [1.5]


def test_group_median_all_rows_scope(spark, impute_rows):
    med = agg.exact_median(impute_rows.where(F.col("g").isNotNull()), ["g"], "v", "m")
    got = {r["g"]: r["m"] for r in med.collect()}
    assert got["a"] == 40.0 and got["d"] == 1.5 and got["b"] is None


def test_within_class_imputer_keeps_present_values(spark, impute_rows):
    train = impute_rows.where("split = 'train'")
    model = WithinClassImputer(column="v", classCols=["g"], strategy="mean").fit(train)
    out = model.transform(impute_rows)
    null_key = [r["v"] for r in out.where(F.col("g").isNull()).collect()]
    assert sorted(null_key, key=lambda x: (x is None, x)) == [7.0, None]
    got = _by_group(out.where("split = 'test'"))
    assert got["a"] == [30.0, 1000.0] and got["d"] == [1.5] and got["c"] == [None]


def test_global_imputer_and_bad_strategy(spark, impute_rows):
    train = impute_rows.where("split = 'train'")
    med = WithinClassImputer(column="v", strategy="median").fit(train)
    assert med.statistics == 8.5
    mean = WithinClassImputer(column="v").fit(train)
    assert math.isclose(mean.statistics, 100 / 6)
    with pytest.raises(ValueError):
        WithinClassImputer(column="v", strategy="mode").fit(train)


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([(v,) for v in ["S", "S", "C", "C", None, None, None]], "e string")
    row = agg.column_mode(df, "e").first()
    assert row["e"] == "C" and row["Rows"] == 2
    model = ModeImputer(column="e").fit(df)
    assert model.mode == "C"


def test_missing_columns_named(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ColumnNotFoundError) as err:
        require_columns(df, ["a", "b", "c"])
    assert "['a', 'b', 'c']" in str(err.value)


def test_string_rules(spark):
    # made-up names and cabins covering the odd cases
    rows = [
        ("O'Hara-Lee, Mrs. Ann (A. Roe)", "C23 C25"),
        ("van Dam, the Countess. of X", "T"),
        ('Roe, Rev. Sam "Sy"', "F G73"),
        ("Poe, Prof. Kim", "Z9"),
        ("Mononym", None),
    ]
    df = spark.createDataFrame(rows, "name string, cabin string")
    out = df.select(
        text.surname("name").alias("s"),
        text.merge_values(text.raw_title("name"), text.TITLE_GROUPS).alias("t"),
        text.equals_flag(text.raw_title("name"), "Mrs").alias("m"),
        text.deck("cabin").alias("d"),
    ).collect()
    assert [r["s"] for r in out] == ["OHaraLee", "van Dam", "Roe", "Poe", "Mononym"]
    assert [r["t"] for r in out] == ["Mrs/Ms/Miss", "Mrs/Ms/Miss", "Dr/Military/Noble/Clergy", "Prof", None]
    assert [r["m"] for r in out] == [1, 0, 0, 0, 0]
    assert [r["d"] for r in out] == ["ABC", "ABC", "FG", "Z", "M"]


def test_bands(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 2, 4, 5, 6, 7, None]], "s int")
    out = df.select(bands.fixed_bins("s").alias("f"), bands.case_bands("s").alias("c")).collect()
    assert [r["f"] for r in out] == [None, "Alone", "Small", "Small", "Medium", "Medium", "Large", None]
    assert [r["c"] for r in out] == ["Small", "Alone", "Small", "Small", "Medium", "Medium", "Large", None]


def test_group_rate_rule(spark):
    rows = [
        ("train", "a", 3, 1), ("train", "a", 3, 0), ("test", "a", 3, None),
        ("train", "b", 2, 1), ("train", "b", 2, 1),
        ("train", "c", 1, 0), ("test", "c", 1, None),
        ("test", "d", 4, None),
        ("train", "e", 2, 1), ("test", "e", 2, None),
    ]
    df = spark.createDataFrame(rows, "split string, g string, size int, y int")
    out = relational.shared_group_rate(df, "g", "size", "y", "rate", "flag")
    got = {(r["g"], r["split"]): (r["rate"], r["flag"]) for r in out.collect()}
    prior = 4 / 6
    assert got[("a", "test")] == (0.5, 1)
    assert math.isclose(got[("b", "train")][0], prior) and got[("b", "train")][1] == 0
    assert math.isclose(got[("c", "test")][0], prior) and got[("c", "test")][1] == 0
    assert math.isclose(got[("d", "test")][0], prior) and got[("d", "test")][1] == 0
    assert got[("e", "test")] == (1.0, 1)


def test_pooled_bins_and_repeated_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5]], "x double")
    out, edges = binning.pooled_bins(df, {"x": 2}, out={"x": "b"})
    assert [r["b"] for r in out.orderBy("x").collect()] == [0, 0, 0, 1, 1]
    bad = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 1, 5]], "x double")
    with pytest.raises(RepeatedEdgeError):
        binning.pooled_bins(bad, {"x": 2})


def test_fitted_bins_outliers(spark):
    fit = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5]], "x double")
    model = binning.QuantileBinner(columns=["x"], numBins=[2], outputCols=["b"]).fit(fit)
    apply = spark.createDataFrame([(float(v),) for v in [-9, 2, 3, 99]], "x double")
    assert [r["b"] for r in model.transform(apply).orderBy("x").collect()] == [0, 0, 1, 1]


def test_quantile_edges_match_numpy(spark):
    import numpy as np

    values = [float(v) for v in np.random.default_rng(7).integers(0, 50, 997)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = agg.quantile_edges(df, {"x": 13})["x"]
    want = np.quantile(np.array(values), [i / 13 for i in range(14)])
    assert np.allclose(got, want, rtol=0, atol=1e-12)


def test_ordinal_encoder_sorts_numerically_and_fails_unseen(spark):
    fit = spark.createDataFrame([(10,), (2,), (1,)], "v int")
    model = OrdinalEncoder(inputCols=["v"], outputCols=["c"]).fit(fit)
    seen = spark.createDataFrame([(1,), (2,), (10,)], "v int")
    assert [r["c"] for r in model.transform(seen).orderBy("v").collect()] == [0, 1, 2]
    unseen = spark.createDataFrame([(5,)], "v int")
    with pytest.raises(Exception):
        model.transform(unseen).collect()


def test_one_hot_unseen_is_all_zero(spark):
    fit = spark.createDataFrame([("b",), ("a",)], "v string")
    model = OneHotEncoder(inputCols=["v"]).fit(fit)
    assert model.feature_names() == ["v_a", "v_b"]
    out = model.transform(spark.createDataFrame([("a",), ("z",)], "v string")).orderBy("v").collect()
    assert [(r["v_a"], r["v_b"]) for r in out] == [(1.0, 0.0), (0.0, 0.0)]


def test_standard_scaler_population_sd(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (3.0, 4.0)], "a double, b double")
    out = StandardScaler(inputCols=["a", "b"]).fit(df).transform(df).orderBy("a").collect()
    assert [round(r["a"], 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0]


def test_target_encoder_shrinkage(spark):
    rows = [("a", 1), ("a", 1), ("a", 0), ("b", 0), ("b", 0), ("c", 1)]
    df = spark.createDataFrame(rows, "k string, y int")
    model = TargetEncoder(categoryCol="k", labelCol="y", outputCol="code").fit(df)
    probe = spark.createDataFrame([("a",), ("b",), ("c",), ("z",)], "k string")
    got = {r["k"]: r["code"] for r in model.transform(probe).collect()}
    assert math.isclose(got["a"], 22 / 35) and got["b"] == 0.0 and got["c"] == 1.0
    assert math.isclose(got["z"], 0.5)


def test_cross_fit_ignores_own_label(spark):
    rows = [(i, "fam" if i % 3 else "other", i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, k string, y int")
    folded = stratified_folds(df, "id", "y", 5, 123)
    base = {r["id"]: r["c"] for r in target_encode_cross_fit(folded, "k", "y", "fold", "c").collect()}
    flipped = folded.withColumn("y", F.when(F.col("id") == 7, 1 - F.col("y")).otherwise(F.col("y")))
    again = {r["id"]: r["c"] for r in target_encode_cross_fit(flipped, "k", "y", "fold", "c").collect()}
    assert base[7] == again[7]


def test_stratified_folds_balanced_and_partition_free(spark):
    df = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1, 203)], "id long, y int")
    a = {r["id"]: r["fold"] for r in stratified_folds(df, "id", "y").collect()}
    b = {r["id"]: r["fold"] for r in stratified_folds(df.repartition(7), "id", "y").collect()}
    assert a == b
    for y in (0, 1):
        sizes = [sum(1 for i, f in a.items() if f == k and int(i % 3 == 0) == y) for k in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1


def test_roc_curve_auc_and_interpolation(spark):
    rows = [(1, 0.9), (1, 0.7), (0, 0.7), (1, 0.4), (0, 0.2), (0, 0.1)]
    df = spark.createDataFrame(rows, "y int, s double").withColumn("g", F.lit(1))
    pts = metrics.roc_points(df, ["g"], "y", "s")
    curve = sorted((r["fpr"], r["tpr"]) for r in pts.collect())
    want = sorted([(0, 0), (0, 1 / 3), (1 / 3, 2 / 3), (1 / 3, 1), (2 / 3, 1), (1, 1)])
    assert all(math.isclose(a[0], b[0]) and math.isclose(a[1], b[1]) for a, b in zip(curve, want))
    auc = metrics.roc_auc_from_points(pts, ["g"]).first()["auc"]
    assert math.isclose(auc, 5 / 6)
    grid = {r["grid_index"]: r["tpr"] for r in metrics.roc_interpolate(pts, ["g"]).collect()}
    assert len(grid) == 100
    assert grid[0] == 0 and math.isclose(grid[11], 4 / 9) and grid[33] == 1 and grid[99] == 1


def test_roc_interpolation_matches_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 400)
    s = np.round(rng.random(400) * 0.5 + 0.3 * y, 2)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "y int, s double")
    pts = metrics.roc_points(df.withColumn("g", F.lit(1)), ["g"], "y", "s")
    ordered = sorted(pts.collect(), key=lambda r: -r["threshold"])
    fpr = np.array([r["fpr"] for r in ordered])
    tpr = np.array([r["tpr"] for r in ordered])
    want = np.interp(np.linspace(0, 1, 100), fpr, tpr)
    want[0] = 0.0
    got = {r["grid_index"]: r["tpr"] for r in metrics.roc_interpolate(pts, ["g"]).collect()}
    assert np.allclose([got[i] for i in range(100)], want, atol=1e-12)


def test_ensemble_and_threshold(spark):
    df = spark.createDataFrame([(1, 0.25), (1, 0.75)], "k long, p double")
    out = metrics.threshold_predict(metrics.ensemble_mean(df, "k", "p"), "p", 0.5).first()
    assert out["p"] == 0.5 and out["Survived"] == 1


def test_interpolated_roc_without_positive_labels_is_null(spark):
    scored = spark.createDataFrame([(1, 0, 0.2), (1, 0, 0.7), (2, 1, 0.9), (2, 0, 0.1)], "fold int, y int, p double")
    curve = metrics.roc_interpolate(metrics.roc_points(scored, ["fold"], "y", "p"), ["fold"], 4)
    rates = {(r["fold"], r["grid_index"]): r["tpr"] for r in curve.collect()}
    assert all(rates[1, i] is None for i in range(1, 5))
    assert rates[2, 4] == 1.0


def test_missing_token_is_null_in_numeric_csv_columns(spark, tmp_path):
    # made-up row
    (tmp_path / "a.csv").write_text('id,Age,Name\n7,NA,"Quill, Zed"\n8,2.5,NA\n')
    schema = "id long, Age double, Name string"
    got = sinks.read_passenger_csv(spark, str(tmp_path / "a.csv"), spark.createDataFrame([], schema).schema)
    assert [tuple(r) for r in got.collect()] == [(7, None, "Quill, Zed"), (8, 2.5, None)]


def test_few_statistics_are_sent_to_the_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id int, k string")
    table = spark.createDataFrame([("a", 0.5)], "k string, v double")
    for count in (1, relational.SMALL_ROWS + 1, None):
        joined = relational.attach(rows, table, ["k"], count)
        assert {r["id"]: r["v"] for r in joined.collect()} == {1: 0.5, 2: None, 3: None}
        hinted = "broadcast" in joined._jdf.queryExecution().logical().toString().lower()
        assert hinted == (count == 1)
