"""Binning, encoding, scaling and fold jobs, and the saveable stage demonstrations."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text
from ..operators import binning
from ..operators.encode import (
    OneHotEncoder,
    OrdinalEncoder,
    StandardScaler,
    TargetEncoder,
    target_encode_cross_fit as cross_fit,
)
from ..operators.folds import stratified_folds as assign_folds
from ..operators.stages import ExpressionStage
from ..session import materialize, run_dir
from ..sources.tables import read_passengers, read_test, read_train
from . import pooled
from .derived import BOTH, DECK_SQL, SURNAME_SQL
from .profiles import DISTINCT_TEST, DISTINCT_TRAIN
from .sqlparts import edges_sql as _edges_sql

FOLD_SEED, FOLDS = 123, 5


def quantile_bins_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed equal-frequency bins over both tables: Age 10, Fare 13.

    Equal edges fail the job before any row is binned.
    """
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Age", "Fare"]).drop("split")
    binned, _ = binning.pooled_bins(rows, {"Age": 10, "Fare": 13}, out={"Age": "AgeBin", "Fare": "FareBin"})
    return binned.select("PassengerId", "AgeBin", "FareBin")


QUANTILE_BINS_POOLED_SQL = f"""
WITH b AS (SELECT PassengerId, Age, Fare FROM {BOTH}),
{_edges_sql('b', 'Age', 10, 'ea')},
{_edges_sql('b', 'Fare', 13, 'ef')}
SELECT PassengerId,
       CASE WHEN Age IS NOT NULL THEN
         (SELECT count(*) FROM ea WHERE i BETWEEN 1 AND 9 AND edge < b.Age)::INTEGER END AS AgeBin,
       CASE WHEN Fare IS NOT NULL THEN
         (SELECT count(*) FROM ef WHERE i BETWEEN 1 AND 12 AND edge < b.Fare)::INTEGER END AS FareBin
FROM b
"""


def fitted_bins_model(cleaned: DataFrame) -> binning.QuantileBinnerModel:
    train = cleaned.where(F.col("split") == "train")
    return binning.QuantileBinner(columns=["Age", "Fare"], numBins=[10, 13],
                                  outputCols=["AgeBin", "FareBin"]).fit(train)


def quantile_bins_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-closed bins learned on the cleaned train rows (close edges merged),
    applied to both splits; outliers go to the end bins."""
    cleaned, _ = pooled.clean(pooled.load_rows(spark, data_dir))
    model = fitted_bins_model(cleaned)
    return model.transform(cleaned).select("PassengerId", "split", "AgeBin", "FareBin")


_CLEANED_SQL = f"""
r AS (SELECT 'train' AS split, PassengerId, Sex, Pclass, SibSp, Parch, Age, Fare FROM {DISTINCT_TRAIN}
      UNION ALL SELECT 'test', PassengerId, Sex, Pclass, SibSp, Parch, Age, Fare FROM {DISTINCT_TEST}),
am AS (SELECT Sex, Pclass, median(Age) AS am FROM r WHERE split = 'train' GROUP BY ALL),
fm AS (SELECT Pclass, SibSp, Parch, median(Fare) AS fm FROM r WHERE split = 'train' GROUP BY ALL),
c AS (SELECT split, PassengerId, coalesce(Age, am) AS Age, coalesce(Fare, fm) AS Fare
      FROM r LEFT JOIN am USING (Sex, Pclass) LEFT JOIN fm USING (Pclass, SibSp, Parch)),
ct AS (SELECT * FROM c WHERE split = 'train')"""


def _kept_sql(name: str) -> str:
    return f"""
{name}_k AS (SELECT i, edge FROM (SELECT i, edge, lag(edge) OVER (ORDER BY i) AS prev FROM {name})
             WHERE prev IS NULL OR edge - prev > 1e-8),
{name}_in AS (SELECT edge FROM {name}_k
              WHERE i > (SELECT min(i) FROM {name}_k) AND i < (SELECT max(i) FROM {name}_k))"""


QUANTILE_BINS_FITTED_SQL = f"""
WITH {_CLEANED_SQL},
{_edges_sql('ct', 'Age', 10, 'ea')},
{_edges_sql('ct', 'Fare', 13, 'ef')},
{_kept_sql('ea')},
{_kept_sql('ef')}
SELECT PassengerId, split,
       (SELECT count(*) FROM ea_in WHERE edge <= c.Age)::INTEGER AS AgeBin,
       (SELECT count(*) FROM ef_in WHERE edge <= c.Fare)::INTEGER AS FareBin
FROM c
"""


def approx_quantile_bins(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Fare bins (13) from approximate edges: rank error at most n/accuracy per edge."""
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Fare"]).drop("split")
    inner = binning.approx_edges(rows, "Fare", 13, accuracy)
    return rows.select("PassengerId", binning.approx_bin("Fare", inner).alias("FareBin"))


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pclass and Embarked coded by rank among train values; unseen values fail."""
    model = OrdinalEncoder(inputCols=["Pclass", "Embarked"],
                           outputCols=["PclassCode", "EmbarkedCode"])
    cols = ["PassengerId", "Pclass", "Embarked"]
    model = model.fit(read_train(spark, data_dir, columns=cols))
    rows = read_passengers(spark, data_dir, columns=cols)
    return model.transform(rows).select("PassengerId", "PclassCode", "EmbarkedCode")


ORDINAL_ENCODE_SQL = f"""
WITH pc AS (SELECT Pclass, (row_number() OVER (ORDER BY Pclass) - 1)::INTEGER AS code
            FROM (SELECT DISTINCT Pclass FROM passenger_train WHERE Pclass IS NOT NULL)),
     em AS (SELECT Embarked, (row_number() OVER (ORDER BY Embarked COLLATE "C") - 1)::INTEGER AS code
            FROM (SELECT DISTINCT Embarked FROM passenger_train WHERE Embarked IS NOT NULL))
SELECT b.PassengerId, pc.code AS PclassCode, em.code AS EmbarkedCode
FROM {BOTH} b LEFT JOIN pc USING (Pclass) LEFT JOIN em USING (Embarked)
"""


ONE_HOT_COLUMNS = ["Sex", "Embarked", "Deck"]


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex, Embarked and Deck one-hot over train levels (NULL a level, last), long form."""
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Sex", "Embarked", "Cabin"]).withColumn(
        "Deck", text.deck("Cabin"))
    model = OneHotEncoder(inputCols=ONE_HOT_COLUMNS).fit(rows.where(F.col("split") == "train"))
    names = model.feature_names()
    wide = rows.select("PassengerId", *[
        (F.col(c).isNull() if lv is None else F.col(c).eqNullSafe(F.lit(lv))).cast("double").alias(f"f{i}")
        for i, (c, lv) in enumerate((c, lv) for c in ONE_HOT_COLUMNS for lv in model.levels[c])
    ])
    return pooled.to_long(wide.select("PassengerId", *[F.col(f"f{i}").alias(pooled.slot(i + 1))
                                                      for i in range(len(names))]),
                          ["PassengerId"], names).select("PassengerId", "feature", "value")


def _one_hot_sql() -> str:
    parts = []
    for c in ONE_HOT_COLUMNS:
        expr = DECK_SQL if c == "Deck" else c
        parts.append(f"""
SELECT b.PassengerId, CASE WHEN l.v IS NULL THEN '{c}_null' ELSE '{c}_' || l.v END AS feature,
       CASE WHEN l.v IS NULL THEN (b.v IS NULL)::DOUBLE ELSE coalesce(b.v = l.v, false)::DOUBLE END AS value
FROM (SELECT PassengerId, {expr} AS v FROM {BOTH}) b
CROSS JOIN (SELECT DISTINCT {expr} AS v FROM {DISTINCT_TRAIN}) l""")
    return "\nUNION ALL\n".join(parts)


ONE_HOT_ENCODE_SQL = _one_hot_sql()

SCALED = ["Pclass", "Age", "SibSp", "Parch", "Fare"]


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-score Pclass, Age, SibSp, Parch and Fare with train mean and population sd."""
    model = StandardScaler(inputCols=SCALED).fit(read_train(spark, data_dir, columns=SCALED))
    rows = read_passengers(spark, data_dir, columns=SCALED)
    return model.transform(rows).select("PassengerId", "split", *[F.col(c).cast("double") for c in SCALED])


STANDARD_SCALE_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"avg({c}::DOUBLE) AS m_{c}, CASE WHEN stddev_pop({c}::DOUBLE) = 0 THEN 1 "
                f"ELSE stddev_pop({c}::DOUBLE) END AS s_{c}" for c in SCALED)
    + f" FROM {DISTINCT_TRAIN})\n"
    + "SELECT PassengerId, split, "
    + ", ".join(f"({c}::DOUBLE - m_{c}) / s_{c} AS {c}" for c in SCALED)
    + f" FROM (SELECT 'train' AS split, * FROM {DISTINCT_TRAIN} UNION ALL "
    + f"SELECT 'test', PassengerId, NULL, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked "
    + f"FROM {DISTINCT_TEST}) CROSS JOIN m"
)


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surname codes for test passengers from the train label, shrunk to the prior."""
    train = read_train(spark, data_dir, columns=["Name", "Survived"]).withColumn("Family", text.surname("Name"))
    model = TargetEncoder(categoryCol="Family", labelCol="Survived", outputCol="FamilyCode").fit(train)
    test = read_test(spark, data_dir, columns=["Name"]).withColumn("Family", text.surname("Name"))
    return model.transform(test).select("PassengerId", "Family", "FamilyCode")


_TE_STATS = """
w AS (SELECT count(*)::DOUBLE AS n, sum(Survived)::DOUBLE AS s FROM tr),
g AS (SELECT s / n AS mu, s / n - (s / n) * (s / n) AS s2 FROM w),
c AS (SELECT Family, count(*)::DOUBLE AS n, sum(Survived)::DOUBLE AS s FROM tr GROUP BY Family),
code AS (SELECT Family,
                coalesce((n * s2 / (n * s2 + (s / n - (s / n) * (s / n)))) * (s / n)
                         + (1 - n * s2 / (n * s2 + (s / n - (s / n) * (s / n)))) * mu, mu) AS FamilyCode
         FROM c CROSS JOIN g)"""

TARGET_ENCODE_SQL = f"""
WITH tr AS (SELECT {SURNAME_SQL} AS Family, Survived FROM {DISTINCT_TRAIN}),
{_TE_STATS}
SELECT t.PassengerId, t.Family, coalesce(code.FamilyCode, (SELECT mu FROM g)) AS FamilyCode
FROM (SELECT PassengerId, {SURNAME_SQL} AS Family FROM {DISTINCT_TEST}) t
LEFT JOIN code ON t.Family IS NOT DISTINCT FROM code.Family
"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded class-balanced folds 1..5 of the labelled passengers."""
    train = read_train(spark, data_dir, columns=["Survived"])
    return assign_folds(train, "PassengerId", "Survived", FOLDS, FOLD_SEED)


STRATIFIED_FOLDS_SQL = f"""
SELECT PassengerId, Survived,
       ((row_number() OVER (PARTITION BY Survived ORDER BY md5('123:' || PassengerId::VARCHAR), PassengerId)
         - 1) % 5 + 1)::INTEGER AS fold
FROM {DISTINCT_TRAIN}
"""


def target_encode_cross_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold surname codes for labelled passengers (own label never used)."""
    train = read_train(spark, data_dir, columns=["Name", "Survived"]).withColumn("Family", text.surname("Name"))
    folded = assign_folds(train, "PassengerId", "Survived", FOLDS, FOLD_SEED)
    return cross_fit(folded, "Family", "Survived", "fold", "FamilyCode").select(
        "PassengerId", "fold", "Family", "FamilyCode"
    )


TARGET_ENCODE_CROSS_FIT_SQL = f"""
WITH f AS (SELECT PassengerId, Survived, {SURNAME_SQL} AS Family,
                  ((row_number() OVER (PARTITION BY Survived
                    ORDER BY md5('123:' || PassengerId::VARCHAR), PassengerId) - 1) % 5 + 1)::INTEGER AS fold
           FROM {DISTINCT_TRAIN}),
ff AS (SELECT fold, count(*)::DOUBLE AS n, sum(Survived)::DOUBLE AS s FROM f GROUP BY fold),
tot AS (SELECT sum(n) AS tn, sum(s) AS ts FROM ff),
g AS (SELECT fold, (ts - s) / (tn - n) AS mu,
             (ts - s) / (tn - n) - ((ts - s) / (tn - n)) * ((ts - s) / (tn - n)) AS s2 FROM ff, tot),
cf AS (SELECT Family, fold, count(*)::DOUBLE AS n, sum(Survived)::DOUBLE AS s FROM f GROUP BY ALL),
ct AS (SELECT Family, sum(n) AS n, sum(s) AS s FROM cf GROUP BY Family),
o AS (SELECT f.PassengerId, f.fold, f.Family, ct.n - coalesce(cf.n, 0) AS n, ct.s - coalesce(cf.s, 0) AS s,
             g.mu, g.s2
      FROM f JOIN g USING (fold)
      LEFT JOIN cf ON cf.Family IS NOT DISTINCT FROM f.Family AND cf.fold = f.fold
      LEFT JOIN ct ON ct.Family IS NOT DISTINCT FROM f.Family)
SELECT PassengerId, fold, Family,
       CASE WHEN n = 0 THEN mu ELSE
         coalesce((n * s2 / (n * s2 + (s / n - (s / n) * (s / n)))) * (s / n)
                  + (1 - n * s2 / (n * s2 + (s / n - (s / n) * (s / n)))) * mu, mu) END AS FamilyCode
FROM o
"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered feature names of the pooled matrix fitted on the train rows."""
    _, features, _, _ = pooled.pooled_features(spark, data_dir)
    router = pooled.ColumnRouter(keyCols=pooled.ID_COLUMNS, ordinalCols=pooled.ORDINAL,
                                 oneHotCols=pooled.CATEGORICAL, passthroughCols=pooled.PASSTHROUGH)
    names = router.fit(features.where(F.col("split") == "train")).feature_names()
    return spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(names)], "position int, feature string"
    )


def chain_fit_transform(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit encoding + scaling on train rows, save and reload the chain, apply it to test rows."""
    features = materialize(pooled.pooled_features(spark, data_dir)[1])  # read by every stage
    chain = pooled.encoding_chain().fit(features.where(F.col("split") == "train"))
    path = path or run_dir(spark, "encoding_chain")
    chain.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    names = pooled.feature_names(reloaded)
    wide = reloaded.transform(features.where(F.col("split") == "test"))
    return pooled.to_long(wide, ["PassengerId"], names).select(
        "PassengerId", F.col("position").cast("int").alias("position"), "feature", "value"
    )


def function_stage(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The deck rule as a saveable stage of a chain: fit, save, reload, apply."""
    stage = ExpressionStage(outputCol="Deck", expression=text.deck_sql("Cabin"), dropCols=["Cabin"])
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Cabin"])
    model = Pipeline(stages=[stage]).fit(rows)
    path = path or run_dir(spark, "deck_stage")
    model.write().overwrite().save(path)
    return PipelineModel.load(path).transform(rows).select("PassengerId", "Deck")


FUNCTION_STAGE_SQL = f"SELECT PassengerId, {DECK_SQL} AS Deck FROM {BOTH}"


def column_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw passenger columns to encoders side by side: ordinal Pclass,
    one-hot Sex and Embarked, passthrough SibSp, Parch; other columns dropped.
    Returns the long matrix of both splits."""
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Pclass", "Sex", "Embarked", "SibSp", "Parch"])
    router = pooled.ColumnRouter(keyCols=["split", "PassengerId"], ordinalCols=["Pclass"],
                                 oneHotCols=["Sex", "Embarked"], passthroughCols=["SibSp", "Parch"])
    model = router.fit(rows.where(F.col("split") == "train"))
    return pooled.to_long(model.transform(rows), ["split", "PassengerId"], model.feature_names()).select(
        "split", "PassengerId", F.col("position").cast("int").alias("position"), "feature", "value"
    )



def _chain_sql() -> tuple[str, str]:
    engineered = pooled.ENGINEER_FEATURES_SQL
    chain = f"SELECT PassengerId, position, feature, value FROM ({engineered}) WHERE split = 'test'"
    names = f"SELECT DISTINCT position, feature FROM ({engineered})"
    return chain, names


# The reloaded chain reproduces the engineered test rows; the matrix's names are its features.
CHAIN_FIT_TRANSFORM_SQL, FEATURE_MATRIX_SQL = _chain_sql()
