"""Laws of the five-fold forest run (the learner's randomness fixes no exact values)."""

from __future__ import annotations

import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabprep.plans import crossval, encoding
from tabprep.sources.tables import read_table, read_test
from tabprep.streaming import arrivals
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def run(spark):
    return crossval.complete_run(spark, data_dir("sf0.001"))


def test_fits(spark, run):
    fits = run.table("fits").collect()
    width = encoding.feature_matrix(spark, data_dir("sf0.001")).count()
    assert sorted(r["fold"] for r in fits) == [1, 2, 3, 4, 5]
    assert all(r["trees"] == 1750 and r["max_depth"] <= 7 and r["features"] == width for r in fits)


def test_metrics(spark, run):
    rows = run.table("metrics").collect()
    assert len(rows) == 5
    for r in rows:
        assert 0 <= r["oob_accuracy"] <= 1
        assert r["validation_auc"] > 0.7
        assert r["train_auc"] >= r["validation_auc"] - 0.02


def test_probabilities(spark, run):
    probs = run.table("probabilities")
    assert probs.where((F.col("p") < 0) | (F.col("p") > 1)).count() == 0
    roles = probs.groupBy("PassengerId").pivot("role", ["fit", "validation", "test"]).count()
    bad = roles.where(
        ~(((F.col("fit") == 4) & (F.col("validation") == 1) & F.col("test").isNull())
          | (F.col("fit").isNull() & F.col("validation").isNull() & (F.col("test") == 5)))
    )
    assert bad.count() == 0


def test_importances(spark, run):
    imps = run.table("importances")
    assert imps.where(F.col("Importance") < 0).count() == 0
    for r in imps.groupBy("Fold").agg(F.sum("Importance").alias("s")).collect():
        assert abs(r["s"] - 1) < 1e-9


def test_oob(spark, run):
    rows = run.table("oob").collect()
    assert len(rows) == 5
    assert all(0 <= r["oob_accuracy"] <= 1 and r["coverage"] > 0.99 for r in rows)


def test_fold_summary(spark, run):
    rows = {r["metric"]: r for r in crossval.summarise_folds(run.table("metrics")).collect()}
    aucs = [r["validation_auc"] for r in run.table("metrics").collect()]
    assert set(rows) == {"train_auc", "validation_auc", "oob_accuracy"}
    assert rows["validation_auc"]["mean"] == pytest.approx(statistics.fmean(aucs))
    assert rows["validation_auc"]["std"] == pytest.approx(statistics.pstdev(aucs))
    gap = spark.createDataFrame([(1, 0.9, 0.8, None), (2, 0.9, 0.8, 0.7)],
                                "fold int, train_auc double, validation_auc double, oob_accuracy double")
    assert crossval.summarise_folds(gap).where("metric = 'oob_accuracy'").first()["mean"] is None


def test_forest_accepts_the_train_fitted_matrix(spark):
    matrix, names = crossval.fitted_matrix(spark, data_dir("sf0.001"))
    found = crossval.CrossValidation(matrix, names, settings={"numTrees": 40}).fit().table("importances").collect()
    assert {r["Feature"] for r in found} == set(names) and len(found) == 5 * len(names)
    for fold in range(1, 6):
        own = {r["Feature"]: r["Importance"] for r in found if r["Fold"] == fold}
        assert sum(own.values()) == pytest.approx(1)
        assert sum(v for name, v in own.items() if name.startswith(("Sex_", "Title_"))) > 0.4


def test_submission(spark, run):
    pred = crossval.submission(run)
    test = read_test(spark, data_dir("sf0.001"))
    assert pred.count() == test.count() == pred.select("PassengerId").distinct().count()
    share = pred.agg(F.avg("Survived")).first()[0]
    assert 0.2 <= share <= 0.6
    by_sex = {r["Sex"]: r["rate"] for r in pred.join(test, "PassengerId")
              .groupBy("Sex").agg(F.avg("Survived").alias("rate")).collect()}
    assert by_sex["female"] > by_sex["male"]


def test_scoring_stream_restart_matches_submission(spark, run, tmp_path):
    d = data_dir("sf0.001")
    src = str(tmp_path / "src")
    read_table(spark, d, "passenger_test").orderBy(F.rand(5)).repartition(3).write.parquet(src)
    state = arrivals.ScoringState(run.out_dir)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = arrivals.score_arrivals_stream(spark, state.path, src, max_files=1)
    arrivals.run_to_sink(stream, out, ckpt, stop_after_batches=1)
    stream = arrivals.score_arrivals_stream(spark, state.path, src, max_files=1)
    arrivals.run_to_sink(stream, out, ckpt)
    got = sorted((r["PassengerId"], r["Survived"]) for r in spark.read.parquet(out).collect())
    want = sorted((r["PassengerId"], r["Survived"]) for r in crossval.submission(run).collect())
    assert got == want
