"""Grouped statistics: exact medians and quantiles, means, modes, profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import edge_ranks, middle_ranks, order_statistics


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median", count_out: str | None = None) -> DataFrame:
    """Exact median of non-null ``value`` per group: the middle value, or the
    mean of the middle two for an even count; NULL when the group has none.

    One row per group present in ``df`` (also groups whose values are all NULL).
    """
    found = order_statistics(df, keys, {value: middle_ranks})
    aggs = [F.avg("value").alias(out)]
    if count_out:
        aggs.append(F.max("total").alias(count_out))
    return found.groupBy(*keys, "column").agg(*aggs).drop("column")


def exact_medians(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row with the exact median of each whole column, under its new name."""
    found = order_statistics(df, [], {c: middle_ranks for c in columns})
    return found.agg(*[F.avg(F.when(F.col("column") == c, F.col("value"))).alias(name) for c, name in columns.items()])


def quantile_edges(df: DataFrame, bins: Mapping[str, int]) -> dict[str, list[float]]:
    """Edges ``e_0..e_q`` of ``q`` equally full bins for each ``column: q``, all in one pass.

    With ``v_0 <= ... <= v_(n-1)`` the sorted non-null values and ``k, r`` the integer
    quotient and remainder of ``i*(n-1)`` by ``q``, the edge is
    ``e_i = v_k + (r/q) * (v_(k+1) - v_k)`` (``v_k`` when ``r`` is 0).  Integer rank
    arithmetic keeps values that sit exactly on an edge stable.  Only the values
    around the edges are collected.
    """
    found: dict[str, dict[int, float]] = {c: {} for c in bins}
    totals = dict.fromkeys(bins, 0)
    for row in order_statistics(df, [], {c: edge_ranks(q) for c, q in bins.items()}).collect():
        totals[row["column"]] = row["total"]
        found[row["column"]][row["rank"]] = row["value"]
    edges = {}
    for column, q in bins.items():
        if not totals[column]:
            raise ValueError(f"no non-null values in {column!r} to bin")
        values, edges[column] = found[column], []
        for i in range(q + 1):
            k, r = divmod(i * (totals[column] - 1), q)
            edges[column].append(values[k] + (r / q) * (values[k + 1] - values[k]) if r else values[k])
    return edges


def group_mean(df: DataFrame, keys: Sequence[str], columns: dict[str, Column | str],
               count_out: str | None = "Rows") -> DataFrame:
    """Mean of one or more columns or expressions per group (NULLs skipped)."""
    aggs = [F.avg(c).alias(name) for name, c in columns.items()]
    if count_out:
        aggs.insert(0, F.count(F.lit(1)).alias(count_out))
    return df.groupBy(*keys).agg(*aggs)


def column_mode(df: DataFrame, column: str, count_out: str = "Rows") -> DataFrame:
    """Most frequent non-null value and its count; ties go to the smallest value.

    Counting is a partial aggregation; only distinct values reach the final
    ordering, which keeps one row.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_out)
    )
    best = counts.agg(
        F.min_by(F.struct(F.col(count_out), F.col(column)),
                 F.struct(-F.col(count_out), F.col(column))).alias("_best")
    )
    return best.select(
        F.col(f"_best.{column}").alias(column), F.col(f"_best.{count_out}").alias(count_out)
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null count per column in one pass, unpivoted to (table_name, column_name, ...)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    long = counts.unpivot("_rows", df.columns, "column_name", "null_count")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        F.col("_rows").cast("long").alias("rows"),
    )


def group_frequency(df: DataFrame, key: str, out: str) -> DataFrame:
    """Per-key row count as a table ``(key, out)``, NULL keys excluded.

    Aggregate-and-join replaces a window partitioned by the key: the counting
    is map-side combined, so a hot key never lands in one task.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def median_pivot(df: DataFrame, row_key: str, col_key: str, value: str,
                 col_values: Sequence, prefix: str) -> DataFrame:
    """Cross-tab of exact medians: one row per ``row_key``, one column per ``col_key`` value."""
    med = exact_median(df, [row_key, col_key], value, "_m")
    return (
        med.groupBy(row_key)
        .pivot(col_key, list(col_values))
        .agg(F.first("_m"))
        .select(row_key, *[F.col(str(v)).alias(f"{prefix}{v}") for v in col_values])
    )


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name_col: str,
                    value_col: str) -> DataFrame:
    """Wide to long: one row per (ids..., column) holding that column's value."""
    return df.unpivot(list(ids), list(columns), name_col, value_col)


def rank_by_mean(df: DataFrame, key: str, value: str, mean_out: str, rank_out: str) -> DataFrame:
    """Mean of ``value`` per ``key``, ranked 1.. by descending mean, ties by key ascending.

    The ranking window runs over one row per key (features, not data rows).
    """
    means = df.groupBy(key).agg(F.avg(value).alias(mean_out))
    order = Window.orderBy(F.col(mean_out).desc(), F.col(key).asc())
    return means.withColumn(rank_out, F.row_number().over(order).cast("int"))
