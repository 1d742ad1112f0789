"""Seeded, class-balanced (stratified) fold assignment.

Within each label value, rows are ordered by the MD5 hex digest of
``"<seed>:<key>"`` and then by key; the r-th row (from 1) gets fold
``((r - 1) mod k) + 1``.  The order depends only on the key, so the result is
the same for any partitioning or row order, and any engine that has MD5 can
reproduce it.

A window partitioned by the label alone would send each class to one task.
Instead the digest's leading hex characters cut each class into
order-preserving buckets: bucket sizes are counted (a bounded table of at most
``2 * 16**prefix`` rows, broadcast), their running offsets give each bucket's
first rank, and ranks inside a bucket come from a window over that small
bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..errors import require_columns


def fold_digest(key: str | Column, seed: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 123,
                     out: str = "fold", prefix: int = 4) -> DataFrame:
    """Add ``out`` (1..k) to every row; fold sizes within a class differ by at most 1."""
    require_columns(df, [key, label])
    digest, bucket = "_digest", "_bucket"
    rows = df.withColumn(digest, fold_digest(key, seed)).withColumn(
        bucket, F.substring(F.col(digest), 1, prefix)
    )
    sizes = rows.groupBy(label, bucket).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(label).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        label, bucket, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(label, bucket).orderBy(digest, key)
    ranked = rows.join(F.broadcast(offsets), [label, bucket], "left").withColumn(
        "_rank", F.col("_offset") + F.row_number().over(within)
    )
    fold = (((F.col("_rank") - 1) % k) + 1).cast("int").alias(out)
    return ranked.select(*df.columns, fold)
