"""Profiles and grouped statistics of the passenger tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs (distinct
rows: re-sent copies count once) and returns a DataFrame.  The ``*_SQL``
constants state the same results in DuckDB SQL over views named after the
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import household_size
from ..functions.text import surname
from ..operators import aggregates as agg
from ..sources.tables import read_passengers, read_test, read_train

DISTINCT_TRAIN = "(SELECT DISTINCT * FROM passenger_train)"
DISTINCT_TEST = "(SELECT DISTINCT * FROM passenger_test)"


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median age per (Sex, Pclass) over labelled passengers, with the non-null count."""
    train = read_train(spark, data_dir, columns=["Sex", "Pclass", "Age"])
    return agg.exact_median(train, ["Sex", "Pclass"], "Age", "AgeMedian", count_out="NonNull")


GROUP_MEDIAN_SQL = f"""
SELECT Sex, Pclass, median(Age) AS AgeMedian, count(Age)::BIGINT AS NonNull
FROM {DISTINCT_TRAIN} GROUP BY Sex, Pclass
"""


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, mean household size and survival rate per surname (text before ',')."""
    train = read_train(spark, data_dir, columns=["Name", "SibSp", "Parch", "Survived"]).withColumn(
        "Family", surname("Name", ","))
    return agg.group_mean(
        train, ["Family"], {"MeanFamilySize": household_size(), "SurvivalMean": F.col("Survived")}
    )


GROUP_MEAN_SQL = f"""
SELECT regexp_replace(split_part(Name, ',', 1), '[[:punct:]]', '', 'g') AS Family,
       count(*)::BIGINT AS Rows, avg(SibSp + Parch + 1) AS MeanFamilySize,
       avg(Survived) AS SurvivalMean
FROM {DISTINCT_TRAIN} GROUP BY 1
"""


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival prior and the mean and exact median of Age and Fare."""
    train = read_train(spark, data_dir, columns=["Survived", "Age", "Fare"])
    base = train.agg(
        F.count(F.lit(1)).alias("Rows"), F.avg("Survived").alias("Prior"),
        F.avg("Age").alias("AgeMean"), F.avg("Fare").alias("FareMean"),
    )
    return base.crossJoin(agg.exact_medians(train, {"Age": "AgeMedian", "Fare": "FareMedian"})).select(
        "Rows", "Prior", "AgeMean", "AgeMedian", "FareMean", "FareMedian"
    )


GLOBAL_STATS_SQL = f"""
SELECT count(*)::BIGINT AS Rows, avg(Survived) AS Prior, avg(Age) AS AgeMean,
       median(Age) AS AgeMedian, avg(Fare) AS FareMean, median(Fare) AS FareMedian
FROM {DISTINCT_TRAIN}
"""


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent non-null port over all passengers (ties: smallest value)."""
    rows = read_passengers(spark, data_dir, columns=["Embarked"])
    return agg.column_mode(rows, "Embarked", "Rows")


COLUMN_MODE_SQL = f"""
SELECT Embarked, count(*)::BIGINT AS Rows
FROM (SELECT Embarked FROM {DISTINCT_TRAIN} UNION ALL SELECT Embarked FROM {DISTINCT_TEST})
WHERE Embarked IS NOT NULL GROUP BY Embarked
ORDER BY Rows DESC, Embarked COLLATE "C" ASC LIMIT 1
"""


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct ticket text among the unlabelled passengers."""
    return read_test(spark, data_dir, distinct=False).select("Ticket").distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT Ticket FROM passenger_test"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per column of each passenger table, with its distinct row count."""
    return agg.null_profile(read_train(spark, data_dir), "passenger_train").unionByName(
        agg.null_profile(read_test(spark, data_dir), "passenger_test")
    )


def _null_profile_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS rows "
        f"FROM (SELECT DISTINCT * FROM {table})"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


_TRAIN_COLS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
               "Ticket", "Fare", "Cabin", "Embarked"]
NULL_PROFILE_SQL = (
    _null_profile_sql("passenger_train", _TRAIN_COLS)
    + "\nUNION ALL\n"
    + _null_profile_sql("passenger_test", [c for c in _TRAIN_COLS if c != "Survived"])
)


def median_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tab of exact median age: one row per sex, one column per class."""
    train = read_train(spark, data_dir, columns=["Sex", "Pclass", "Age"])
    return agg.median_pivot(train, "Sex", "Pclass", "Age", [1, 2, 3], "class_")


MEDIAN_PIVOT_SQL = f"""
SELECT Sex,
       median(Age) FILTER (WHERE Pclass = 1) AS class_1,
       median(Age) FILTER (WHERE Pclass = 2) AS class_2,
       median(Age) FILTER (WHERE Pclass = 3) AS class_3
FROM {DISTINCT_TRAIN} GROUP BY Sex
"""


def group_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers sharing each row's ticket, over both tables."""
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Ticket"]).drop("split")
    counts = agg.group_frequency(rows, "Ticket", "TicketFrequency")
    return rows.join(counts, "Ticket", "left").select("PassengerId", "Ticket", "TicketFrequency")


GROUP_FREQUENCY_SQL = f"""
WITH r AS (SELECT PassengerId, Ticket FROM {DISTINCT_TRAIN}
           UNION ALL SELECT PassengerId, Ticket FROM {DISTINCT_TEST})
SELECT PassengerId, Ticket, (count(Ticket) OVER (PARTITION BY Ticket))::BIGINT AS TicketFrequency
FROM r
"""


def approx_group_median(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median age per (Sex, Pclass): rank error at most n/accuracy.

    ``percentile_approx`` keeps a bounded sketch per group, so a group's cost
    does not grow with its distinct values; the count is exact.
    """
    train = read_train(spark, data_dir, columns=["Sex", "Pclass", "Age"])
    return train.groupBy("Sex", "Pclass").agg(
        F.percentile_approx("Age", 0.5, accuracy).alias("AgeMedian"),
        F.count("Age").alias("NonNull"),
    )
