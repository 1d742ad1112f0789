"""Exact ranks in columns and groups of any size.

Rows are first counted by value, so ties cost one row.  Spark's range partitioning
then deals the distinct values out in sorted ranges of about equal length, wherever
the values lie and whatever group they belong to.  The sizes of these ranges, a
few rows per group, tell the first rank of each; only ranges that hold a wanted
rank are put in order.  A hot group is therefore spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import require_columns
from ..session import materialize


def sorted_ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_part``, the number of a range in the sort order of ``order``; the result is stored, so it never changes."""
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(rows.repartitionByRange(width, *order).withColumn("_part", F.spark_partition_id()))


def range_sizes(ranged: DataFrame, group: Sequence[str], size: Column) -> DataFrame:
    """Per group and range: ``_size``, the sum ``_before`` it in its group, and the group's ``_total``."""
    sizes = ranged.groupBy(*group, "_part").agg(size.alias("_size"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumns({
        "_before": F.coalesce(F.sum("_size").over(before), F.lit(0)), "_total": F.sum("_size").over(Window.partitionBy(*group))})


def join_same(rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, which may be null on both sides; the keys of ``rows`` are kept."""
    renamed = other.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return rows.join(renamed, same, how).drop(*[f"_of_{k}" for k in keys])


def order_statistics(df: DataFrame, keys: Sequence[str], ranks: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Values at chosen ranks of each group's non-null values, for several numeric columns in one pass.

    ``ranks`` maps a column to a function from the number of its non-null values in a
    group to an array of ranks from 0.  Returns ``(keys..., column, total, rank, value)``;
    a group without any value has one row with ``total`` 0 and nulls.
    """
    require_columns(df, [*keys, *ranks])
    group = [*keys, "column"]
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in ranks]
    cell = F.explode(F.array(*cells)) if len(cells) > 1 else cells[0]
    counts = df.select(*keys, cell.alias("_cell")).select(*keys, "_cell.*").groupBy(*group, "value").agg(F.count("value").alias("_n"))
    ranged = sorted_ranges(counts, [*group, "value"])

    chosen = F.lit(None).cast("array<bigint>")
    for column, places in ranks.items():
        chosen = F.when(F.col("column") == column, places(F.col("_total")).cast("array<bigint>")).otherwise(chosen)
    sizes = range_sizes(ranged, group, F.sum("_n"))
    none = F.array(F.lit(None).cast("bigint"))  # for a group without values
    held = F.when(F.col("_total") == 0, none).otherwise(
        F.filter(chosen, lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_size"))))
    wanted = sizes.select(*group, "_part", "_before", F.col("_total").alias("total"), held.alias("_ranks")).where(F.size("_ranks") > 0)
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*group, "_part").orderBy("value"))
    placed = join_same(ranged, wanted, [*group, "_part"]).withColumn("_upto", upto)
    hits = F.filter("_ranks", lambda r: r.isNull() | (r >= F.col("_upto") - F.col("_n")) & (r < F.col("_upto")))
    return placed.select(*group, "total", F.explode(hits).alias("rank"), "value")


def middle_ranks(total: Column) -> Column:
    """The middle rank, or the two around the middle of an even number."""
    return F.array_distinct(F.array(F.floor((total - 1) / 2), F.floor(total / 2)))


def edge_ranks(bins: int) -> Callable[[Column], Column]:
    """The ranks between which the edges of ``bins`` equally full bins are interpolated."""
    def ranks(total: Column) -> Column:
        below = F.transform(F.sequence(F.lit(0), F.lit(bins)), lambda i: F.floor(i * (total - 1) / bins))
        return F.array_distinct(F.concat(below, F.transform(below, lambda r: r + 1)))

    return ranks


def level_codes(df: DataFrame, columns: Sequence[str], with_null: bool = False) -> DataFrame:
    """Number the distinct values of each column from 0 in ascending order: ``(column, level, code)``.

    Numbers follow their value, texts their bytes; ``level`` is the value as text.  With
    ``with_null`` a null, if there is one, comes last, else it has no code.  The
    table may grow with the data: nothing is collected.
    """
    require_columns(df, columns)
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    cells = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(c).isNull().alias("missing"),
        F.lit(None).cast("decimal(38,9)").alias("number") if c in texts else F.col(c).cast("double").cast("decimal(38,9)").alias("number"),
        F.col(c).cast("string").alias("level")) for c in columns]))
    levels = df.select(cells.alias("_c")).select("_c.*").distinct()
    order = ["column", "missing", "number", "level"]
    ranged = sorted_ranges(levels if with_null else levels.where("not missing"), order)
    sizes = range_sizes(ranged, ["column"], F.count("*")).select("column", "_part", "_before")
    place = F.row_number().over(Window.partitionBy("column", "_part").orderBy("missing", "number", "level"))
    return ranged.join(sizes, ["column", "_part"]).select("column", "level", (F.col("_before") + place - 1).cast("int").alias("code"))
