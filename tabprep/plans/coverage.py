"""Levels of the features that encoders will meet, compared between the splits."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import LABEL
from . import pooled

CODED = [*pooled.ORDINAL, *pooled.CATEGORICAL]


def count_levels(features: DataFrame, columns: list[str], label: str = LABEL, split_col: str = "split") -> DataFrame:
    """Rows of either split and the train label mean of every level, with null as a level of its own.

    One pass: rows are combined per level before they are shuffled, so a level that
    most rows share costs no more than a rare one.
    """
    train = F.col(split_col) == "train"
    cell = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in columns]))
    return features.select(split_col, label, cell.alias("_c")).groupBy("_c.feature", "_c.level").agg(
        F.count_if(train).alias("train_rows"), F.count_if(F.col(split_col) == "test").alias("test_rows"),
        F.avg(F.when(train, F.col(label))).alias("survival_rate"))


def stored_with_warning(levels: DataFrame, path: str) -> DataFrame:
    """Write the counts, and warn if some levels occur only in test rows: encoders cannot learn them."""
    seen = Observation("levels")
    only_test = F.col("train_rows") == 0
    levels.observe(seen, F.count_if(only_test).alias("unseen"), F.min(F.when(only_test, F.concat_ws("=", "feature", "level"))).alias("first")).write.parquet(path)
    if seen.get["unseen"]:
        warnings.warn(f"{seen.get['unseen']} levels occur only in test rows, such as {seen.get['first']}", stacklevel=2)
    return levels.sparkSession.read.parquet(path)


def level_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of every ordinal and categorical feature with their rows in both splits and train survival."""
    return stored_with_warning(count_levels(pooled.create_features(spark, data_dir), CODED), run_dir(spark, "level-coverage"))


LEVEL_COVERAGE_SQL = "WITH f AS (" + pooled.CREATE_FEATURES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c}::VARCHAR AS level, count(*) FILTER (WHERE split = 'train') AS train_rows, "
    f"count(*) FILTER (WHERE split = 'test') AS test_rows, avg(Survived) FILTER (WHERE split = 'train') AS survival_rate "
    f"FROM f GROUP BY {c}" for c in CODED)
