"""Keyed relational operators: splits, projections, lookups, key sets, group rates.

Per-group statistics stay DataFrames and are attached with equi-joins.  The
statistics tables grow with the number of groups (tickets, families), so they
are never broadcast blindly: Spark's adaptive execution broadcasts them only
when their measured size is small, and splits skewed partitions of the row
side (a hot ticket) when it is not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..errors import require_columns


# A table of statistics up to this long is sent to every task.
SMALL_ROWS = 100_000


def attach(rows: DataFrame, statistics: DataFrame, keys: Sequence[str], count: int | None) -> DataFrame:
    """Left join to a table of ``count`` statistics, one per key; if they are few, the rows stay where they are."""
    few = count is not None and count <= SMALL_ROWS
    return rows.join(F.broadcast(statistics) if few else statistics, list(keys), "left")


def select_split(df: DataFrame, split: str, split_col: str = "split") -> DataFrame:
    """Rows whose split tag equals ``split`` exactly; copies stay copies."""
    return df.where(F.col(split_col) == F.lit(split))


def split_label(df: DataFrame, key: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Separate the label: ``(features without label, keyed label table)``.

    The two sides share the key column; nothing is aligned by position.
    """
    require_columns(df, [key, label])
    return df.drop(label), df.select(key, label)


def project_columns(df: DataFrame, keep: Sequence[str],
                    rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep ``keep`` (in that order), rename some of them, drop the rest."""
    require_columns(df, keep)
    out = df.select(*keep)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def fill_nulls(df: DataFrame, fills: Mapping[str, Column | str | float | int]) -> DataFrame:
    """Fill NULLs of each column from another column (``Column``) or a scalar."""
    require_columns(df, fills.keys())
    return df.withColumns(
        {c: F.coalesce(F.col(c), v if isinstance(v, Column) else F.lit(v)) for c, v in fills.items()}
    )


def lookup_join(df: DataFrame, stat: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Many-to-one left equi-join of a per-group statistic; every row is kept once.

    ``stat`` must be unique on ``keys``; NULL keys never match.
    """
    require_columns(df, keys)
    require_columns(stat, keys)
    return df.join(stat, list(keys), "left")


def semi_join_keys(stat: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``stat`` whose ``key`` occurs in ``keys`` (each stat row once)."""
    return stat.join(keys.select(key).distinct(), key, "left_semi")


def shared_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of ``key`` present on both sides."""
    a = left.select(key).where(F.col(key).isNotNull()).distinct()
    b = right.select(key).where(F.col(key).isNotNull()).distinct()
    return a.join(b, key, "left_semi")


def membership_flag(df: DataFrame, key_set: DataFrame, key: str, out: str) -> DataFrame:
    """``out`` = 1 when the row's key is in ``key_set`` (a distinct key table), else 0."""
    marked = key_set.select(key).distinct().withColumn("_member", F.lit(1))
    return df.join(marked, key, "left").withColumn(
        out, F.coalesce(F.col("_member"), F.lit(0)).cast("int")
    ).drop("_member")


def filter_groups(df: DataFrame, key: str, size: Column, label: str) -> DataFrame:
    """Groups whose mean size exceeds one, with row count, mean size and label mean."""
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("train_rows"),
            F.avg(size).alias("mean_family_size"),
            F.avg(label).alias("survival_mean"),
        )
        .where(F.col("mean_family_size") > 1)
    )


def shared_group_rate_table(
    rows: DataFrame, key: str, size: str | None, label: str, split_col: str = "split",
    train: str = "train", test: str = "test", count_out: str = "_rows",
) -> DataFrame:
    """Number of rows per key and, for keys that qualify, the label mean of its train rows.

    A key qualifies when it occurs in both splits and the mean of ``size`` over
    its train rows is above 1; without ``size`` the key's number of rows in both
    splits is its size.  One aggregate over the rows as they are answers all of
    this, so a hot key is combined before the only shuffle.  Returns ``(key,
    count_out, _rate)``, with a null rate for keys that do not qualify.
    """
    is_train = F.col(split_col) == train
    is_test = F.col(split_col) == test
    mean_size = F.avg(F.when(is_train, F.col(size))) if size else F.count(F.lit(1))
    qualifies = (F.count_if(is_train) > 0) & (F.count_if(is_test) > 0) & (mean_size > 1)
    rate = F.avg(F.when(is_train, F.col(label)))
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(count_out), F.when(qualifies, rate).alias("_rate"))


def label_prior(rows: DataFrame, label: str, split_col: str = "split",
                train: str = "train") -> DataFrame:
    """One-row table with the mean label over train rows (``_prior``)."""
    return rows.where(F.col(split_col) == train).agg(F.avg(label).alias("_prior"))


def apply_group_rate(rows: DataFrame, rate_table: DataFrame, prior: DataFrame, key: str,
                     rate_out: str, flag_out: str) -> DataFrame:
    """Attach a qualifying key's rate (flag 1) or the prior (flag 0) to every row.

    The prior is a one-row table, so its cross join is a broadcast of one row.
    """
    joined = rows.join(rate_table, key, "left").crossJoin(F.broadcast(prior))
    return joined.withColumn(rate_out, F.coalesce(F.col("_rate"), F.col("_prior"))).withColumn(
        flag_out, F.col("_rate").isNotNull().cast("int")
    ).drop("_rate", "_prior")


def shared_group_rate(rows: DataFrame, key: str, size: str | None, label: str, rate_out: str,
                      flag_out: str, split_col: str = "split") -> DataFrame:
    """Train label mean per shared, multi-member group, else the train prior.

    ``rows`` holds both splits, tagged by ``split_col``; a train row's own
    label is part of its group's rate.  ``size`` as in :func:`shared_group_rate_table`.
    """
    require_columns(rows, [key, *([size] if size else []), label, split_col])
    table = shared_group_rate_table(rows, key, size, label, split_col).where("_rate is not null").select(key, "_rate")
    prior = label_prior(rows, label, split_col)
    return apply_group_rate(rows, table, prior, key, rate_out, flag_out)
