"""Mix sources to target weights by capped water-filling.

Every source receives its weight's share of the whole corpus, but no more than
``max_epochs`` times its own size; what a full source cannot take flows to the
others by weight until none is above its cap.  A source's target is then met by
whole repetitions of all its documents and one more copy of a seeded part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"
CYCLE = (5.0, 2.0, 1.0)
SLOTS = 4096
SLOT_WIDTH = 1 << 40


def cycled_weights(sources: DataFrame, cycle=CYCLE) -> DataFrame:
    """Give the sources, in code point order with null last, the weights of ``cycle`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, place % len(cycle)))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``.

    Sources fill up in the order of cap by weight.  If all before one source are
    full, the others share the rest at one level; the level at which that source
    stays below its cap is the final one.  Targets add up to all sizes unless
    every source is full.  A source without weight or size gets nothing.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    sized = sources.withColumn("cap", cap).withColumn("ratio", F.try_divide("cap", "weight"))
    order = Window.orderBy(F.col("ratio").asc_nulls_last(), F.col("source").isNull(), "source")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    levels = sized.withColumn("level", F.try_divide(rest, F.sum("weight").over(later)))
    fits = F.when(F.col("level") <= F.col("ratio"), F.col("level"))
    final = levels.withColumn("final", F.max(fits).over(Window.partitionBy()))
    target = F.least("cap", F.coalesce(F.col("final") * F.col("weight"), "cap"))
    return final.select("source", "source_size", "weight", F.when(F.col("weight") > 0, target).otherwise(0.0).alias("target"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             max_epochs: float = 3.0, seed: int = 11, weights: DataFrame | None = None) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns ``(id, source, size, source_size, target, copies)``, one row per
    input row.  A document's size is its number of words; null and empty texts
    have none.  Sources may be null, which is a source of its own.  ``weights``
    holds ``(source, weight)``; without it the weights 5, 2, 1 take turns.
    Documents of a source are ordered by a seeded hash of their id, and those
    before a cut get the extra copy, so a source misses its target by at most
    about half a document.  Rows with equal ids and source are taken alike.
    """
    sizes, known = _filled(docs, id_col, text_col, source_col, max_epochs, seed, weights)
    return sizes.join(known, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "source_size", "target", _copies(F.col("spot"), F.col("whole"), F.col("cut")).alias("copies"))


def _spot(id_col: str, seed: int) -> Column:
    """A document's place in the order in which its source gives extra copies."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(SLOTS * SLOT_WIDTH))


def _copies(spot: Column, whole: Column, cut: Column) -> Column:
    """Whole repetitions of the source, and one more copy of documents before its cut."""
    return whole + (spot < F.coalesce(cut, F.lit(0))).cast("long")


def _filled(docs: DataFrame, id_col: str, text_col: str, source_col: str, max_epochs: float, seed: int,
            weights: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """``(id, source, spot, size)`` of every document, and per source ``of`` its target, repetitions and cut."""
    sizes = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), _spot(id_col, seed).alias("spot"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighted = cycled_weights(totals)
    else:
        given = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
        weighted = totals.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select(
            "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = stored(
        water_fill(weighted, max_epochs).withColumn("whole", F.floor(epochs + 1e-12))
        .withColumn("part", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))), "mix-targets")
    cuts = _cuts(sizes, targets)
    # one row per source, stored so that Spark sees its size and need not deal out documents by source
    known = stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source").withColumnRenamed(
        "source", "of"), "mix-plan")
    return sizes, known


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the hash value below which documents add up to ``part``.

    Sizes are first summed per slot of hash values; only the documents of the
    slot that holds the cut are then ordered one by one.
    """
    slot = F.floor(F.col("spot") / SLOT_WIDTH).alias("slot")
    slots = sizes.groupBy("source", slot).agg(F.sum("size").alias("inside"))
    running = F.sum("inside").over(Window.partitionBy("source").orderBy("slot"))
    wanted = targets.select(F.col("source").alias("of"), "part")
    edge = stored(
        slots.withColumn("upto", running)
        .join(wanted, F.col("source").eqNullSafe(F.col("of")))
        .where("upto - inside < part and part <= upto + 0.5").groupBy("of")
        .agg(F.min_by(F.struct("slot", (F.col("upto") - F.col("inside")).alias("before"), "part"), "slot").alias("e"))
        .select("of", F.col("e.slot").alias("edge"), "e.before", "e.part"), "mix-edges")
    inner = sizes.join(edge, F.col("source").eqNullSafe(F.col("of")) & (slot == F.col("edge")))
    upto = F.col("before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("spot").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ends = inner.withColumn("total", upto).select("source", "part", (F.col("spot") + 1).alias("cut"), "total")
    starts = edge.select(F.col("of").alias("source"), "part", (F.col("edge") * SLOT_WIDTH).alias("cut"), F.col("before").alias("total"))
    return ends.union(starts).groupBy("source").agg(
        F.min_by("cut", F.struct(F.abs(F.col("total") - F.col("part")), "cut")).alias("cut")).withColumnRenamed("source", "cut_source")


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             max_epochs: float = 3.0, seed: int = 11, weights: DataFrame | None = None) -> DataFrame:
    """The mixed corpus itself: the rows of ``docs``, each as often as :func:`plan_mix` takes it.

    A document's id and its source's cut tell how often, so texts stay where they are.
    """
    known = _filled(docs, id_col, text_col, source_col, max_epochs, seed, weights)[1].select(F.struct("of", "whole", "cut").alias("_plan"))
    copies = _copies(_spot(id_col, seed), F.col("_plan.whole"), F.col("_plan.cut"))
    names = [F.col(f"`{c}`") for c in docs.columns]
    taken = docs.join(known, F.col(source_col).eqNullSafe(F.col("_plan.of"))).withColumn("_copies", copies).where("_copies > 0")
    return taken.select(*names, F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_nth")).drop("_nth")
