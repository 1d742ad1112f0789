"""Five-fold cross-validation of the random forest, and the fold-ensembled submission.

A run stores the assembled matrix with its folds once and then takes the steps
that a job asks for: fit a forest per fold, score all rows, or measure accuracy
out of bag.  Every step writes its results beside the matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forest as rf
from ..operators.folds import stratified_folds as assign_folds
from ..operators.metrics import band_area, mean_roc_band, roc_auc, roc_auc_from_points, roc_interpolate, roc_points
from ..session import materialize, run_dir
from ..sources import sinks
from ..sources.tables import KEY, LABEL, read_train
from . import fitted, pooled

FOLDS, FOLD_SEED = 5, 123
OOB_GROUPS, OOB_TREES = 3, 60


def pooled_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, list[str]]:
    """Assembled pooled matrix of both splits and the feature names.

    With ``out_dir`` the fitted cleaner, features and encoding are saved there,
    so that new passengers can be scored later.
    """
    _, features, cleaner, feats = pooled.pooled_features(spark, data_dir)
    wide, chain, names = pooled.encode_features(features)
    if out_dir:
        for stage, name in ((cleaner, "cleaner"), (feats, "features"), (chain, "encoding")):
            stage.write().overwrite().save(f"{out_dir}/state/{name}")
    slots = [pooled.slot(i + 1) for i in range(len(names))]
    return rf.assemble(wide, slots).select("split", KEY, LABEL, "features"), names


def fitted_matrix(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Assembled train rows of the train-fitted preprocessing and the feature names."""
    train = read_train(spark, data_dir).withColumn("split", F.lit("train"))
    model, coded = fitted.fit_preprocessing(train, pooled.title_groups(spark, data_dir))
    names = model.feature_names
    slots = [pooled.slot(i + 1) for i in range(len(names))]
    wide = rf.assemble(model.suffix.transform(coded), slots).select("split", KEY, "features")
    return wide.join(train.select(KEY, LABEL), KEY).select("split", KEY, LABEL, "features"), names


class CrossValidation:
    """One run over an assembled matrix ``(split, key, label, features)``."""

    def __init__(self, matrix: DataFrame, names: list[str], out_dir: str | None = None, folds: int = FOLDS,
                 settings: dict | None = None):
        self.spark, self.names, self.folds = matrix.sparkSession, names, folds
        self.out_dir = out_dir or run_dir(self.spark, "cross_validation")
        self.settings = settings
        self.forests: dict[int, rf.Forest] = {}
        train = matrix.where(F.col("split") == "train")
        fold_of = assign_folds(train.select(KEY, LABEL), KEY, LABEL, folds, FOLD_SEED).select(KEY, "fold")
        matrix.join(fold_of, KEY, "left").write.mode("overwrite").parquet(f"{self.out_dir}/matrix")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/{name}")

    def fit(self) -> "CrossValidation":
        """Fit and save a forest per fold on the other folds; write ``fits`` and ``importances``."""
        train, numbers = self.table("matrix").where(F.col("split") == "train"), range(1, self.folds + 1)
        forests = rf.grow(train, LABEL, len(self.names), [F.col("fold") != fold for fold in numbers], self.settings)
        self.forests = dict(zip(numbers, forests))
        for fold, forest in self.forests.items():
            forest.save(self.spark, f"{self.out_dir}/models/fold={fold}")
        sizes = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}
        self._write([(fold, sum(sizes.values()) - sizes.get(fold, 0), forest.trees, forest.depth, len(self.names))
                     for fold, forest in self.forests.items()],
                    "fold int, fit_rows bigint, trees int, max_depth int, features int", "fits")
        self._write([(name, fold, value) for fold, forest in self.forests.items() for name, value in forest.importances(self.names)],
                    "Feature string, Fold int, Importance double", "importances")
        return self

    def score(self, held_out_only: bool = False) -> "CrossValidation":
        """Score every row, or just those held out, with every fitted forest; write ``probabilities``."""
        rows = self.table("matrix")
        if held_out_only:
            rows = rows.where(F.col("split") == "train")
        scored = rf.probabilities(rows.withColumnRenamed("fold", "_own"), list(self.forests.values()))
        each = scored.select("*", F.posexplode("p").alias("_i", "_p")).withColumn("fold", F.col("_i") + 1)
        role = F.when(F.col("split") == "test", "test").when(F.col("fold") == F.col("_own"), "validation").otherwise("fit")
        wanted = each.where(F.col("fold") == F.col("_own")) if held_out_only else each
        wanted.select(role.alias("role"), KEY, F.col("_p").alias("p"), LABEL, "fold").write.mode("overwrite").partitionBy(
            "fold").parquet(f"{self.out_dir}/probabilities")
        return self

    def out_of_bag(self) -> "CrossValidation":
        """Measure each fold's accuracy on rows that the trees have not seen; write ``oob``.

        For each fold its fit rows fall into ``OOB_GROUPS`` by a hash of their key.
        ``OOB_TREES`` trees per group, with the fold forest's settings, are grown on
        bootstrap samples of the other groups and score it, so that every row is
        scored by trees whose samples left it out.
        """
        train = self.table("matrix").where(F.col("split") == "train")
        pairs = [(fold, group) for fold in range(1, self.folds + 1) for group in range(OOB_GROUPS)]

        def group_in(fold: int):
            return F.pmod(F.xxhash64(F.lit(1000 * fold), KEY), F.lit(OOB_GROUPS))

        members = [(F.col("fold") != fold) & (group_in(fold) != group) for fold, group in pairs]
        forests = rf.grow(train, LABEL, len(self.names), members, {**(self.settings or {}), "numTrees": OOB_TREES})
        scored = rf.probabilities(train, forests)
        own = F.array(*[F.struct(F.lit(fold).alias("of"), F.get("p", (F.lit((fold - 1) * OOB_GROUPS) + group_in(fold)).cast("int")).alias("oob_p"))
                        for fold in range(1, self.folds + 1)])
        fit_rows = scored.select("fold", LABEL, F.explode(own).alias("_s")).select("fold", LABEL, "_s.*").where(F.col("fold") != F.col("of"))
        right = ((F.col("oob_p") >= 0.5).cast("int") == F.col(LABEL)).cast("double")
        fit_rows.groupBy(F.col("of").alias("fold")).agg(
            F.avg(right).alias("oob_accuracy"), F.avg(F.col("oob_p").isNotNull().cast("double")).alias("coverage")).write.mode(
            "overwrite").parquet(f"{self.out_dir}/oob")
        return self

    def measure(self) -> "CrossValidation":
        """Write ``metrics``: areas under the ROC curves and the out-of-bag accuracy per fold."""
        areas = roc_auc(self.table("probabilities").where(F.col("role") != "test"), ["fold", "role"], LABEL, "p")
        by_fold = areas.groupBy("fold").pivot("role", ["fit", "validation"]).agg(F.first("auc"))
        by_fold.select(F.col("fold").cast("int").alias("fold"), F.col("fit").alias("train_auc"),
                       F.col("validation").alias("validation_auc")).join(
            self.table("oob").select("fold", "oob_accuracy"), "fold", "left").write.mode("overwrite").parquet(f"{self.out_dir}/metrics")
        return self

    def _write(self, rows: list, schema: str, name: str) -> None:
        self.spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{self.out_dir}/{name}")


def pooled_run(spark: SparkSession, data_dir: str, settings: dict | None = None) -> CrossValidation:
    """A run over the pooled matrix, with the fitted preprocessing saved beside it."""
    out_dir = run_dir(spark, "cross_validation")
    matrix, names = pooled_matrix(spark, data_dir, out_dir)
    return CrossValidation(matrix, names, out_dir, settings=settings)


def complete_run(spark: SparkSession, data_dir: str) -> CrossValidation:
    """All steps over the pooled matrix."""
    return pooled_run(spark, data_dir).fit().score().out_of_bag().measure()


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: train and validation AUC of the fold forest, and out-of-bag accuracy."""
    return complete_run(spark, data_dir).table("metrics").select("fold", "train_auc", "validation_auc", "oob_accuracy")


def fold_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation over the folds of each metric of one complete run."""
    return summarise_folds(complete_run(spark, data_dir).table("metrics"))


def summarise_folds(metrics: DataFrame) -> DataFrame:
    """One row per metric; mean and deviation are null if a fold has no value."""
    names = ["train_auc", "validation_auc", "oob_accuracy"]
    long = metrics.unpivot("fold", names, "metric", "value")
    full = F.count("value") == F.count("*")
    return long.groupBy("metric").agg(F.when(full, F.avg("value")).alias("mean"), F.when(full, F.stddev_pop("value")).alias("std"))


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: rows fitted on, tree count, deepest tree and matrix width."""
    return pooled_run(spark, data_dir).fit().table("fits")


def forest_predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class probability per (fold, role, passenger); roles fit, validation, test."""
    return pooled_run(spark, data_dir).fit().score().table("probabilities").select(
        F.col("fold").cast("int").alias("fold"), "role", KEY, "p")


def curves_with_band(scored: DataFrame) -> DataFrame:
    """ROC curves of ``scored (fold, label, p)`` on the common grid, then their mean (fold NULL) with its band."""
    points = materialize(roc_points(scored, ["fold"], LABEL, "p"))
    curves = materialize(roc_interpolate(points, ["fold"]))
    none = F.lit(None).cast("double")
    each = curves.join(roc_auc_from_points(points, ["fold"]), "fold").select(
        F.col("fold").cast("int").alias("fold"), "grid_index", "fpr", "tpr", none.alias("lower"), none.alias("upper"), "auc")
    band = mean_roc_band(curves)
    mean = band.crossJoin(F.broadcast(band_area(band))).select(  # one row
        F.lit(None).cast("int").alias("fold"), "grid_index", "fpr", F.col("mean_tpr").alias("tpr"), "lower", "upper",
        F.col("mean_auc").alias("auc"))
    return each.unionByName(mean)


def forest_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curves of the fold forests on the rows that each has not seen, with areas, mean and band."""
    return curves_with_band(pooled_run(spark, data_dir).fit().score(held_out_only=True).table("probabilities"))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised impurity importance of each feature in each fold's forest."""
    return pooled_run(spark, data_dir).fit().table("importances")


def fitted_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for forests on the train-fitted matrix, to compare the two designs."""
    return CrossValidation(*fitted_matrix(spark, data_dir)).fit().table("importances")


def oob_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-bag accuracy and coverage per fold, plus a row (fold NULL) of their means.

    Scored on a companion ensemble with the fold forest's depth, leaf size and
    feature subsets (see :meth:`CrossValidation.out_of_bag`).
    """
    per_fold = pooled_run(spark, data_dir).out_of_bag().table("oob")
    return per_fold.unionByName(per_fold.agg(
        F.lit(None).cast("int").alias("fold"), F.avg("oob_accuracy").alias("oob_accuracy"), F.avg("coverage").alias("coverage")))


def submission(run: CrossValidation) -> DataFrame:
    """0/1 prediction per test passenger from the mean probability of all fold forests."""
    tested = run.table("probabilities").where(F.col("role") == "test")
    columns = [f"_p{fold}" for fold in range(1, run.folds + 1)]
    wide = tested.groupBy(KEY).agg(*[F.max(F.when(F.col("fold") == i + 1, F.col("p"))).alias(c) for i, c in enumerate(columns)])
    return wide.select(KEY, rf.ensemble_vote([F.col(c) for c in columns]).alias(LABEL))


def predict_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """End to end: mean test probability over the fold forests, thresholded at 0.5.

    Writes ``PassengerId,Survived`` as a CSV folder, and the per-fold metrics.
    """
    run = complete_run(spark, data_dir)
    out_dir = out_dir or run_dir(spark, "submission")
    sinks.write_csv(submission(run), f"{out_dir}/submission")
    run.table("metrics").write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return spark.read.schema("PassengerId bigint, Survived int").options(**sinks.CSV_OPTIONS).csv(f"{out_dir}/submission")
