"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One Parquet table of ``data_dir``, on any file system that Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    The result has no lineage: it survives lost executors, is computed once
    however often it is read, and later steps read only the columns they need.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, used to spread hot groups."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_in_slices(rows: DataFrame, per_key: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Inner join of ``rows`` with one row per ``key``, however many rows a key has.

    The rows of a key are dealt out in slices by ``spread_by``; the other side is
    repeated only for the slices that its key fills.
    """
    cut = rows.withColumn("_slice", F.pmod(F.xxhash64(spread_by), F.lit(shuffle_width(rows.sparkSession))))
    dealt = cut.select(key, "_slice").distinct().join(per_key, key)
    return cut.join(dealt, [key, "_slice"]).drop("_slice")
