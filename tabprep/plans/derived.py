"""Derived-column jobs: decks, household bands, surnames, titles, flags, blends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bands, text
from ..operators import relational as rel
from ..sources.tables import read_category_groups, read_passengers
from .profiles import DISTINCT_TEST, DISTINCT_TRAIN

BOTH = (f"(SELECT * FROM {DISTINCT_TRAIN} UNION ALL "
        f"SELECT PassengerId, NULL::INTEGER AS Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, "
        f"Fare, Cabin, Embarked FROM {DISTINCT_TEST})")

DECK_SQL = ("CASE WHEN coalesce(substr(Cabin, 1, 1), 'M') IN ('A', 'B', 'C', 'T') THEN 'ABC' "
            "WHEN coalesce(substr(Cabin, 1, 1), 'M') IN ('D', 'E') THEN 'DE' "
            "WHEN coalesce(substr(Cabin, 1, 1), 'M') IN ('F', 'G') THEN 'FG' "
            "ELSE coalesce(substr(Cabin, 1, 1), 'M') END")
RAW_TITLE_SQL = "CASE WHEN strpos(Name, ', ') > 0 THEN split_part(split_part(Name, ', ', 2), '.', 1) END"
SURNAME_SQL = "regexp_replace(split_part(Name, ', ', 1), '[[:punct:]]', '', 'g')"


def prefix_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deck band from the cabin's first character (M when there is no cabin)."""
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Cabin"])
    return rows.select("PassengerId", "Cabin", text.deck("Cabin").alias("Deck"))


PREFIX_CATEGORY_SQL = f"SELECT PassengerId, Cabin, {DECK_SQL} AS Deck FROM {BOTH}"


def household_size(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "SibSp", "Parch"])
    return rows.select("PassengerId", bands.household_size().alias("FamilySize"))


HOUSEHOLD_SIZE_SQL = f"SELECT PassengerId, SibSp + Parch + 1 AS FamilySize FROM {BOTH}"


def fixed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household size with right-closed fixed bands (sizes <= 0 give NULL)."""
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "SibSp", "Parch"]).withColumn(
        "FamilySize", bands.household_size())
    return rows.select("PassengerId", "FamilySize", bands.fixed_bins("FamilySize").alias("FamilySizeGroup"))


FIXED_BINS_SQL = f"""
SELECT PassengerId, FamilySize,
       CASE WHEN FamilySize > 0 AND FamilySize <= 1 THEN 'Alone'
            WHEN FamilySize > 1 AND FamilySize <= 4 THEN 'Small'
            WHEN FamilySize > 4 AND FamilySize <= 6 THEN 'Medium'
            WHEN FamilySize > 6 THEN 'Large' END AS FamilySizeGroup
FROM (SELECT PassengerId, SibSp + Parch + 1 AS FamilySize FROM {BOTH})
"""


def case_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household size banded by first match (sizes <= 0 are Small)."""
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "SibSp", "Parch"]).withColumn(
        "FamilySize", bands.household_size())
    return rows.select("PassengerId", "FamilySize", bands.case_bands("FamilySize").alias("FamilySizeGroup"))


CASE_BANDS_SQL = f"""
SELECT PassengerId, FamilySize,
       CASE WHEN FamilySize = 1 THEN 'Alone' WHEN FamilySize <= 4 THEN 'Small'
            WHEN FamilySize <= 6 THEN 'Medium' WHEN FamilySize > 6 THEN 'Large' END AS FamilySizeGroup
FROM (SELECT PassengerId, SibSp + Parch + 1 AS FamilySize FROM {BOTH})
"""


def extract_surname(spark: SparkSession, data_dir: str, separator: str = ", ") -> DataFrame:
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Name"])
    return rows.select("PassengerId", "Name", text.surname("Name", separator).alias("Family"))


EXTRACT_SURNAME_SQL = f"SELECT PassengerId, Name, {SURNAME_SQL} AS Family FROM {BOTH}"


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Name"])
    return rows.select("PassengerId", "Name", text.raw_title("Name").alias("RawTitle"))


EXTRACT_TITLE_SQL = f"SELECT PassengerId, Name, {RAW_TITLE_SQL} AS RawTitle FROM {BOTH}"


def merge_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw titles into groups through the category lookup; unlisted titles pass.

    The lookup is joined (not inlined), so it may grow without a code change;
    Spark broadcasts it when its measured size is small.
    """
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Name"]).select(
        "PassengerId", text.raw_title("Name").alias("RawTitle")
    )
    lookup = read_category_groups(spark, data_dir).where(F.col("field") == "Title").select(
        F.col("raw_value").alias("RawTitle"), "group_value"
    )
    return rows.join(lookup, "RawTitle", "left").select(
        "PassengerId", "RawTitle", F.coalesce("group_value", "RawTitle").alias("Title")
    )


MERGE_CATEGORIES_SQL = f"""
SELECT r.PassengerId, r.RawTitle, coalesce(g.group_value, r.RawTitle) AS Title
FROM (SELECT PassengerId, {RAW_TITLE_SQL} AS RawTitle FROM {BOTH}) r
LEFT JOIN (SELECT DISTINCT raw_value, group_value FROM category_groups WHERE field = 'Title') g
  ON r.RawTitle = g.raw_value
"""


def equality_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Married flag: the raw (unmerged) title is exactly 'Mrs'."""
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Name"])
    return rows.select("PassengerId", text.equals_flag(text.raw_title("Name"), "Mrs").alias("IsMarried"))


EQUALITY_FLAG_SQL = f"""
SELECT PassengerId, coalesce(({RAW_TITLE_SQL}) = 'Mrs', false)::INTEGER AS IsMarried FROM {BOTH}
"""


def blend_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family and ticket shared-group rates of the cleaned rows and their row means."""
    rows = read_passengers(spark, data_dir, columns=["PassengerId", "Survived", "Name", "SibSp", "Parch", "Ticket"]).select(
        "split", "PassengerId", "Survived", "Ticket",
        text.surname("Name", ",").alias("Family"), bands.household_size().alias("FamilySize"),
    )
    rows = rel.shared_group_rate(rows, "Family", "FamilySize", "Survived",
                                 "FamilySurvivalRate", "FamilySurvivalRateNA")
    rows = rel.shared_group_rate(rows, "Ticket", None, "Survived",
                                 "TicketSurvivalRate", "TicketSurvivalRateNA")
    return rows.select(
        "PassengerId", "FamilySurvivalRate", "TicketSurvivalRate",
        ((F.col("FamilySurvivalRate") + F.col("TicketSurvivalRate")) / 2).alias("SurvivalRate"),
        ((F.col("FamilySurvivalRateNA") + F.col("TicketSurvivalRateNA")) / 2).cast("double")
        .alias("SurvivalRateNA"),
    )


BLEND_COLUMNS_SQL = f"""
WITH r AS (SELECT 'train' AS split, PassengerId, Survived, Ticket, Name, SibSp, Parch FROM {DISTINCT_TRAIN}
           UNION ALL SELECT 'test', PassengerId, NULL, Ticket, Name, SibSp, Parch FROM {DISTINCT_TEST}),
     f AS (SELECT *, regexp_replace(split_part(Name, ',', 1), '[[:punct:]]', '', 'g') AS Family,
                  SibSp + Parch + 1 AS FamilySize,
                  count(Ticket) OVER (PARTITION BY Ticket) AS TicketFrequency FROM r),
     p AS (SELECT avg(Survived) AS prior FROM r WHERE split = 'train'),
     fam AS (SELECT Family, avg(Survived) FILTER (WHERE split = 'train') AS rate FROM f
             WHERE Family IS NOT NULL GROUP BY Family
             HAVING count(*) FILTER (WHERE split = 'train') > 0
                AND count(*) FILTER (WHERE split = 'test') > 0
                AND avg(FamilySize) FILTER (WHERE split = 'train') > 1),
     tkt AS (SELECT Ticket, avg(Survived) FILTER (WHERE split = 'train') AS rate FROM f
             WHERE Ticket IS NOT NULL GROUP BY Ticket
             HAVING count(*) FILTER (WHERE split = 'train') > 0
                AND count(*) FILTER (WHERE split = 'test') > 0
                AND avg(TicketFrequency) FILTER (WHERE split = 'train') > 1),
     j AS (SELECT f.PassengerId, coalesce(fam.rate, p.prior) AS FamilySurvivalRate,
                  coalesce(tkt.rate, p.prior) AS TicketSurvivalRate,
                  (fam.rate IS NOT NULL)::INTEGER AS fna, (tkt.rate IS NOT NULL)::INTEGER AS tna
           FROM f LEFT JOIN fam USING (Family) LEFT JOIN tkt USING (Ticket) CROSS JOIN p)
SELECT PassengerId, FamilySurvivalRate, TicketSurvivalRate,
       (FamilySurvivalRate + TicketSurvivalRate) / 2 AS SurvivalRate,
       (fna + tna) / 2 AS SurvivalRateNA
FROM j
"""
