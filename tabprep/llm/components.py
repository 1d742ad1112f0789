"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import join_in_slices, stored


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Map every node of the undirected edges ``(a, b)`` to the smallest node it reaches.

    Returns ``(id, component)`` for the nodes that are not themselves the
    smallest of their component.  Each turn attaches the larger neighbours of a
    node, then its smaller ones, to the least of them, so the graph becomes a
    set of stars in a number of turns that grows with the logarithm of its
    size.  Edges with a null end and loops are ignored.
    """
    links = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(F.col("a") > F.col("b")).distinct(), "components")
    before = _checksum(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upper = (join_in_slices(both, low, "a", "b").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = upper.groupBy("a").agg(F.min("b").alias("low"))
        turned = join_in_slices(upper, low, "a", "b").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        links = stored(turned.select("e.a", "e.b").where(F.col("a") > F.col("b")).distinct(), "components")
        after = _checksum(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
