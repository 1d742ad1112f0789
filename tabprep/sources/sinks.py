"""Sinks: the cleaned table by split, processed matrices, predictions.

Every writer overwrites its target, so a rerun replaces the earlier output.
CSV output quotes with ``"`` and escapes a quote by doubling it, so names
holding commas or quotes survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}


def write_by_split(df: DataFrame, path: str, split_col: str = "split") -> None:
    """One Parquet table partitioned by split: the root reads whole, each
    ``split=...`` folder reads one split (partition pruning on a filter)."""
    df.write.mode("overwrite").partitionBy(split_col).parquet(path)


def read_by_split(spark: SparkSession, path: str, split: str | None = None,
                  split_col: str = "split") -> DataFrame:
    df = spark.read.parquet(path)
    return df.where(F.col(split_col) == split) if split is not None else df


def write_processed(long: DataFrame, labels: DataFrame, path: str, key: str = "PassengerId",
                    label: str = "Survived", split_col: str = "split") -> None:
    """Train features, test features and train labels, each keyed by ``key``.

    ``labels`` has one row per key, so that the long rows need not be made once more for them.

    Features are written long (``key, position, feature, value``): encoded
    names may differ only in case, which a wide Parquet schema cannot hold.
    """
    feats = long.select(split_col, key, "position", "feature", "value")
    for split, name in (("train", "X_train"), ("test", "X_test")):
        feats.where(F.col(split_col) == split).drop(split_col).write.mode("overwrite").parquet(
            f"{path}/{name}"
        )
    labels.where(F.col(split_col) == "train").select(key, label).write.mode("overwrite").parquet(f"{path}/y_train")


def write_csv(df: DataFrame, path: str) -> None:
    """A headered CSV folder with doubled-quote escaping."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def read_passenger_csv(spark: SparkSession, path: str, schema, missing_token: str = "NA") -> DataFrame:
    """Read exported passenger CSV files with an explicit schema (never inferred).

    Fields may be quoted with ``"`` (a quote inside is doubled); empty fields
    and ``missing_token`` are NULL in every column.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(texts).options(**CSV_OPTIONS, nullValue="", mode="FAILFAST").csv(path)
    return raw.select(*[F.nullif(F.col(f.name), F.lit(missing_token)).cast(f.dataType).alias(f.name) for f in schema.fields])
