"""Relational jobs: unions, splits, projections, lookups and key sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import household_size
from ..functions.text import surname
from ..operators import relational as rel
from ..operators.aggregates import exact_median
from ..sources.tables import read_passengers, read_test, read_train, tagged_union
from .profiles import DISTINCT_TEST, DISTINCT_TRAIN

def tagged_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of both tables (copies included) with a split tag; test Survived is NULL."""
    return tagged_union(read_train(spark, data_dir, distinct=False),
                        read_test(spark, data_dir, distinct=False))


TAGGED_UNION_SQL = f"""
SELECT 'train' AS split, * FROM passenger_train
UNION ALL
SELECT 'test' AS split, PassengerId, NULL::INTEGER AS Survived, Pclass, Name, Sex, Age, SibSp,
       Parch, Ticket, Fare, Cabin, Embarked FROM passenger_test
"""


def select_split(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    """Rows of one split of the tagged union, unchanged."""
    return rel.select_split(tagged_union_job(spark, data_dir), split)


SELECT_SPLIT_SQL = f"SELECT * FROM ({TAGGED_UNION_SQL}) WHERE split = 'test'"


def split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed label table of the labelled passengers (the feature side is
    :func:`split_features`)."""
    _, labels = rel.split_label(read_train(spark, data_dir), "PassengerId", "Survived")
    return labels


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _ = rel.split_label(read_train(spark, data_dir), "PassengerId", "Survived")
    return features


SPLIT_LABEL_SQL = f"SELECT PassengerId, Survived FROM {DISTINCT_TRAIN}"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep PassengerId, Name and Ticket (renamed TicketCode) of every row."""
    return rel.project_columns(read_train(spark, data_dir, distinct=False),
                               ["PassengerId", "Name", "Ticket"], {"Ticket": "TicketCode"})


PROJECT_COLUMNS_SQL = "SELECT PassengerId, Name, Ticket AS TicketCode FROM passenger_train"


def filter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket groups whose mean household size over train rows exceeds one."""
    train = read_train(spark, data_dir, columns=["Ticket", "SibSp", "Parch", "Survived"])
    return rel.filter_groups(train, "Ticket", household_size(), "Survived")


FILTER_GROUPS_SQL = f"""
SELECT Ticket, count(*)::BIGINT AS train_rows, avg(SibSp + Parch + 1) AS mean_family_size,
       avg(Survived) AS survival_mean
FROM {DISTINCT_TRAIN} GROUP BY Ticket HAVING avg(SibSp + Parch + 1) > 1
"""


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age from a scalar (28.0), Cabin from Ticket, Embarked from a scalar ('S')."""
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Age", "Cabin", "Ticket", "Embarked"])
    filled = rel.fill_nulls(rows, {"Age": 28.0, "Cabin": F.col("Ticket"), "Embarked": "S"})
    return filled.select("PassengerId", "Age", "Cabin", "Embarked")


FILL_NULLS_SQL = f"""
SELECT PassengerId, coalesce(Age, 28.0) AS Age, coalesce(Cabin, Ticket) AS Cabin,
       coalesce(Embarked, 'S') AS Embarked
FROM (SELECT PassengerId, Age, Cabin, Ticket, Embarked FROM {DISTINCT_TRAIN}
      UNION ALL SELECT PassengerId, Age, Cabin, Ticket, Embarked FROM {DISTINCT_TEST})
"""


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the train median fare of each (Pclass, SibSp, Parch) group to every row."""
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Pclass", "SibSp", "Parch", "Fare"])
    keys = ["Pclass", "SibSp", "Parch"]
    stat = exact_median(rows.where(F.col("split") == "train"), keys, "Fare", "FareMedian")
    return rel.lookup_join(rows, stat, keys).select(
        "PassengerId", "Pclass", "SibSp", "Parch", "Fare", "FareMedian"
    )


LOOKUP_JOIN_SQL = f"""
WITH r AS (SELECT PassengerId, Pclass, SibSp, Parch, Fare FROM {DISTINCT_TRAIN}
           UNION ALL SELECT PassengerId, Pclass, SibSp, Parch, Fare FROM {DISTINCT_TEST}),
     m AS (SELECT Pclass, SibSp, Parch, median(Fare) AS FareMedian FROM {DISTINCT_TRAIN}
           GROUP BY ALL)
SELECT r.PassengerId, r.Pclass, r.SibSp, r.Parch, r.Fare, m.FareMedian
FROM r LEFT JOIN m USING (Pclass, SibSp, Parch)
"""


def semi_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticket train survival statistics, kept only for tickets seen in test."""
    train = read_train(spark, data_dir, columns=["Ticket", "Survived"])
    stat = train.groupBy("Ticket").agg(
        F.count(F.lit(1)).alias("train_rows"), F.avg("Survived").alias("survival_mean")
    )
    return rel.semi_join_keys(stat, read_test(spark, data_dir, distinct=False), "Ticket")


SEMI_JOIN_KEYS_SQL = f"""
SELECT Ticket, count(*)::BIGINT AS train_rows, avg(Survived) AS survival_mean
FROM {DISTINCT_TRAIN} WHERE Ticket IN (SELECT Ticket FROM passenger_test) GROUP BY Ticket
"""


def membership_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for passengers whose ticket occurs among both labelled and unlabelled passengers."""
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Ticket"]).drop("split")
    both = rel.shared_keys(read_train(spark, data_dir, distinct=False),
                           read_test(spark, data_dir, distinct=False), "Ticket")
    return rel.membership_flag(rows, both, "Ticket", "InBoth").select("PassengerId", "Ticket", "InBoth")


MEMBERSHIP_FLAG_SQL = f"""
SELECT PassengerId, Ticket,
       (Ticket IN (SELECT Ticket FROM passenger_train)
        AND Ticket IN (SELECT Ticket FROM passenger_test))::INTEGER AS InBoth
FROM (SELECT PassengerId, Ticket FROM {DISTINCT_TRAIN}
      UNION ALL SELECT PassengerId, Ticket FROM {DISTINCT_TEST})
"""


def shared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickets and surnames (text before ',') found in both tables."""
    train = read_train(spark, data_dir, distinct=False)
    test = read_test(spark, data_dir, distinct=False)
    tickets = rel.shared_keys(train, test, "Ticket").select(
        F.lit("Ticket").alias("kind"), F.col("Ticket").alias("value")
    )
    fam = [t.select(surname("Name", ",").alias("Family")) for t in (train, test)]
    families = rel.shared_keys(fam[0], fam[1], "Family").select(
        F.lit("Family").alias("kind"), F.col("Family").alias("value")
    )
    return tickets.unionByName(families)


_FAMILY = "regexp_replace(split_part(Name, ',', 1), '[[:punct:]]', '', 'g')"
SHARED_KEYS_SQL = f"""
SELECT 'Ticket' AS kind, Ticket AS value FROM passenger_train WHERE Ticket IS NOT NULL
INTERSECT SELECT 'Ticket', Ticket FROM passenger_test
UNION ALL
(SELECT 'Family' AS kind, {_FAMILY} AS value FROM passenger_train WHERE Name IS NOT NULL
 INTERSECT SELECT 'Family', {_FAMILY} FROM passenger_test)
"""


def shared_group_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket survival rate for shared multi-member tickets, else the prior, with a flag."""
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Ticket", "Survived"])
    out = rel.shared_group_rate(rows, "Ticket", None, "Survived", "TicketSurvivalRate", "TicketSurvivalRateNA")
    return out.select("PassengerId", "split", "Ticket", "TicketSurvivalRate", "TicketSurvivalRateNA")


SHARED_GROUP_RATE_SQL = f"""
WITH r AS (SELECT 'train' AS split, PassengerId, Ticket, Survived FROM {DISTINCT_TRAIN}
           UNION ALL SELECT 'test', PassengerId, Ticket, NULL FROM {DISTINCT_TEST}),
     f AS (SELECT *, count(Ticket) OVER (PARTITION BY Ticket) AS TicketFrequency FROM r),
     g AS (SELECT Ticket, avg(Survived) FILTER (WHERE split = 'train') AS rate FROM f
           GROUP BY Ticket
           HAVING count(*) FILTER (WHERE split = 'train') > 0
              AND count(*) FILTER (WHERE split = 'test') > 0
              AND avg(TicketFrequency) FILTER (WHERE split = 'train') > 1),
     p AS (SELECT avg(Survived) AS prior FROM r WHERE split = 'train')
SELECT f.PassengerId, f.split, f.Ticket, coalesce(g.rate, p.prior) AS TicketSurvivalRate,
       (g.rate IS NOT NULL)::INTEGER AS TicketSurvivalRateNA
FROM f LEFT JOIN g USING (Ticket) CROSS JOIN p
"""
