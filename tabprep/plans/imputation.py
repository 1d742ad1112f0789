"""Imputation jobs: group medians, within-class statistics, global and mode fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.impute import ModeImputer, WithinClassImputer, impute_group_median as fill_median
from ..sources.tables import read_passengers, read_test, read_train
from .profiles import DISTINCT_TEST, DISTINCT_TRAIN


def impute_group_median(spark: SparkSession, data_dir: str, scope: str = "all") -> DataFrame:
    """Fill NULL fares with the exact median of the (Pclass, SibSp, Parch) group.

    ``scope`` = 'all' learns the medians over both splits, 'train' over
    labelled rows only.  ``Imputed`` marks filled rows.
    """
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Pclass", "SibSp", "Parch", "Fare"])
    fit = rows if scope == "all" else rows.where(F.col("split") == "train")
    out = fill_median(rows, "Fare", ["Pclass", "SibSp", "Parch"], fit_rows=fit, flag="Imputed")
    return out.select("PassengerId", "Fare", "Imputed")


IMPUTE_GROUP_MEDIAN_SQL = f"""
WITH r AS (SELECT PassengerId, Pclass, SibSp, Parch, Fare FROM {DISTINCT_TRAIN}
           UNION ALL SELECT PassengerId, Pclass, SibSp, Parch, Fare FROM {DISTINCT_TEST}),
     m AS (SELECT Pclass, SibSp, Parch, median(Fare) AS med FROM r GROUP BY ALL)
SELECT PassengerId, coalesce(Fare, med) AS Fare,
       (Fare IS NULL AND med IS NOT NULL)::INTEGER AS Imputed
FROM r LEFT JOIN m USING (Pclass, SibSp, Parch)
"""


def impute_within_class(spark: SparkSession, data_dir: str, strategy: str = "mean") -> DataFrame:
    """Learn mean age per (Sex, Pclass) on train; fill the test passengers' missing ages."""
    model = WithinClassImputer(column="Age", classCols=["Sex", "Pclass"], strategy=strategy).fit(
        read_train(spark, data_dir, columns=["Sex", "Pclass", "Age"])
    )
    test = read_test(spark, data_dir, columns=["Sex", "Pclass", "Age"])
    return model.transform(test).select("PassengerId", "Sex", "Pclass", "Age")


IMPUTE_WITHIN_CLASS_SQL = f"""
SELECT t.PassengerId, t.Sex, t.Pclass, coalesce(t.Age, m.a) AS Age
FROM {DISTINCT_TEST} t
LEFT JOIN (SELECT Sex, Pclass, avg(Age) AS a FROM {DISTINCT_TRAIN}
           WHERE Sex IS NOT NULL AND Pclass IS NOT NULL GROUP BY ALL) m USING (Sex, Pclass)
"""


def impute_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill NULL fares of both tables with the train mean fare."""
    cols = ["PassengerId", "Fare"]
    model = WithinClassImputer(column="Fare", strategy="mean").fit(read_train(spark, data_dir, columns=cols))
    return model.transform(read_passengers(spark, data_dir, columns=cols)).select(*cols)


IMPUTE_GLOBAL_SQL = f"""
SELECT PassengerId, coalesce(Fare, (SELECT avg(Fare) FROM {DISTINCT_TRAIN})) AS Fare
FROM (SELECT PassengerId, Fare FROM {DISTINCT_TRAIN} UNION ALL SELECT PassengerId, Fare FROM {DISTINCT_TEST})
"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill NULL ports of both tables with the train's most frequent port."""
    cols = ["PassengerId", "Embarked"]
    model = ModeImputer(column="Embarked").fit(read_train(spark, data_dir, columns=cols))
    return model.transform(read_passengers(spark, data_dir, columns=cols)).select(*cols)


IMPUTE_MODE_SQL = f"""
WITH m AS (SELECT Embarked FROM {DISTINCT_TRAIN} WHERE Embarked IS NOT NULL
           GROUP BY Embarked ORDER BY count(*) DESC, Embarked COLLATE "C" LIMIT 1)
SELECT PassengerId, coalesce(r.Embarked, (SELECT Embarked FROM m)) AS Embarked
FROM (SELECT PassengerId, Embarked FROM {DISTINCT_TRAIN}
      UNION ALL SELECT PassengerId, Embarked FROM {DISTINCT_TEST}) r
"""


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (split, Sex, Pclass): rows, ages imputed and mean age after train-median imputation."""
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Sex", "Pclass", "Age"])
    train = rows.where(F.col("split") == "train")
    filled = fill_median(rows.withColumn("_was_null", F.col("Age").isNull()), "Age",
                         ["Sex", "Pclass"], fit_rows=train)
    return filled.groupBy("split", "Sex", "Pclass").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_was_null").alias("imputed"),
        F.avg("Age").alias("mean_age"),
    )


IMPUTATION_REPORT_SQL = f"""
WITH r AS (SELECT 'train' AS split, Sex, Pclass, Age FROM {DISTINCT_TRAIN}
           UNION ALL SELECT 'test', Sex, Pclass, Age FROM {DISTINCT_TEST}),
     m AS (SELECT Sex, Pclass, median(Age) AS med FROM r WHERE split = 'train' GROUP BY ALL)
SELECT split, Sex, Pclass, count(*)::BIGINT AS rows, count(*) FILTER (WHERE Age IS NULL)::BIGINT AS imputed,
       avg(coalesce(Age, med)) AS mean_age
FROM r LEFT JOIN m USING (Sex, Pclass) GROUP BY split, Sex, Pclass
"""
