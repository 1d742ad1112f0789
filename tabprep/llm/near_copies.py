"""Near-duplicate documents: MinHash bands propose, odd sketches sift, full sets decide.

The job never lists the pairs of a group.  Documents that share a band key form
families; inside a family every task holds a bounded block of documents and
walks it from link to link, comparing each document it reaches only with those
not reached yet.  A family too large for one block first falls apart into documents
that share one of their rarest shingles, without which no two can be alike enough;
so pages that only have a template in common are never compared.  What is still
too large is split, and its blocks are tied together by shared pivot documents;
whatever the pivots leave apart is then compared with every block.  So all links
inside a family are found, and the output is one row per document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import smallest_reachable
from .id_filter import filter_place, id_bitmap, marked
from .sketches import band_keys, minhash, most_ones, odd_sketch, shingle_sets
from .storage import join_in_slices, stored
from .words import bounded_slices, release_memory

BLOCK_DOCS = 512
BLOCK_SHINGLES = 1 << 20
PIVOTS = 24
RARITY_BITS = 18  # shingles are counted in so many places, which only sorts them by rarity


def _banded(width: int):
    """(id, text) batches to (id, n_shingles, digest of the shingle set, band keys)."""

    def run(batches):
        for part in bounded_slices(batches, "text"):
            sets = shingle_sets(part.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                          pa.binary()),
                 pa.array([band_keys(minhash(s)) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["id", "n_shingles", "digest", "bands"])

    return run


def _full_sets(width: int, wanted: Broadcast):
    """(id, place, text) batches to (id, shingle set, odd sketch), both as bytes, for wanted ids."""

    def run(batches):
        chosen = (b.filter(pa.array(marked(wanted, b.column("place").to_numpy()))) for b in batches)
        for part in bounded_slices(chosen, "text"):
            sets = shingle_sets(part.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array([odd_sketch(minhash(s)).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["id", "shingles", "sketch"])

    return run


def link_block(ids: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> np.ndarray:
    """The least id that each document reaches through links inside one block.

    Two documents are linked if 100 times their common shingles is at least
    ``percent`` times their union.  Odd sketches leave out documents that are
    clearly less alike; the rest are compared on their full sets.
    """
    lengths = np.array([len(s) for s in sets])
    flat, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(lengths)))
    places = [codes[a:b] for a, b in zip(starts[:-1], starts[1:])]
    seen = np.zeros(len(flat), bool)
    limit = most_ones(percent / 100)
    labels = np.full(len(ids), -1, np.int64)
    left = np.argsort(ids, kind="stable")
    while len(left):
        label, queue, left = ids[left[0]], [left[0]], left[1:]
        labels[queue[0]] = label
        while queue and len(left):
            at = queue.pop()
            close = np.bitwise_count(sketches[left] ^ sketches[at]).sum(axis=1, dtype=np.int64) <= limit
            close &= 100 * np.minimum(lengths[left], lengths[at]) >= percent * np.maximum(lengths[left], lengths[at])
            near = left[close]
            if not len(near):
                continue
            seen[places[at]] = True
            hits = seen[np.concatenate([places[i] for i in near])]
            common = np.add.reduceat(hits, np.cumsum(lengths[near]) - lengths[near], dtype=np.int64)
            seen[places[at]] = False
            linked = 100 * common >= percent * (lengths[near] + lengths[at] - common)
            found = near[linked]
            labels[found] = label
            queue.extend(found.tolist())
            left = left[~np.isin(left, found)]
    return labels


def _walk_blocks(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        _, first = np.unique(ids, return_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").take(first).to_pylist()]
        sketches = np.array([np.frombuffer(s, np.uint64) for s in table.column("sketch").take(first).to_pylist()])
        labels = link_block(ids[first], sets, sketches, percent)
        release_memory()
        return pa.table({"a": pa.array(ids[first], pa.int64()), "b": pa.array(labels, pa.int64())})

    return run


def _linked(placed: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` found inside the blocks of ``placed (family, block, other, id, shingles, sketch)``."""
    return placed.groupBy("family", "block", "other").applyInArrow(_walk_blocks(percent), "a long, b long")


def _places(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def _shingle_counts(batches):
    """Shingle sets to how many shingles fall on each place."""
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    for batch in batches:
        for shingles in batch.column("shingles"):
            counts += np.bincount(_places(np.frombuffer(shingles.as_buffer(), np.uint64)), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["place", "number"])


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, so many that any set ``percent`` % alike shares one of them and of its own rarest."""
    order = np.lexsort((shingles, counts[_places(shingles)]))
    return shingles[order[: len(shingles) + percent * len(shingles) // -100 + 1]]


def _rare_shingles(counts: Broadcast, percent: int):
    def run(batches):
        for batch in batches:
            kept = [rarest(np.frombuffer(s.as_buffer(), np.uint64), counts.value, percent) for s in batch.column("shingles")]
            ids = np.repeat(batch.column("id").to_numpy(), [len(k) for k in kept])
            flat = np.concatenate(kept) if kept else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(flat.view(np.int64))], names=["id", "shingle"])

    return run


def _divided(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Families of the documents that share a rare shingle; documents that share none have no link and are left out."""
    members = sets.join(families.select("id"), "id", "left_semi").select("id", "shingles")
    found = members.select("shingles").mapInArrow(_shingle_counts, "place long, number long").groupBy("place").agg(
        F.sum("number").alias("number")).toArrow()  # one row per place at most
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    counts[found.column("place").to_numpy()] = found.column("number").to_numpy()
    rare = stored(members.mapInArrow(
        _rare_shingles(members.sparkSession.sparkContext.broadcast(counts), percent), "id long, shingle long"), "near-rare")
    hubs = rare.groupBy("shingle").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").drop("last")
    grouped = smallest_reachable(join_in_slices(rare, hubs, "shingle", "id").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    roots = grouped.select("component").distinct()
    whole = grouped.select("id", F.col("component").alias("family")).union(roots.select("component", F.col("component").alias("family")))
    return whole.join(families.select("id", "weight"), "id")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                percent: int = 80, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Group documents whose ``width``-word shingle sets overlap by ``percent`` or more.

    Returns ``(id, n_shingles, component_id)``, one row per input row;
    ``component_id`` is the smallest id reachable over links.  Words are runs of
    characters other than ASCII white space, A-Z folded.  A document with fewer
    than ``width`` words has its whole sequence as its only shingle.  Null,
    empty and blank texts have no shingle and link with nothing.  Equal shingle
    sets are always linked; other pairs are missed with a chance below 1e-4 (a
    pair exactly at 80 %) when no band of their samples agrees.  Rows that repeat
    an id are treated as copies of one document, and each of their texts is
    compared.  Rows with a null id keep a null component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    if texts.where("id is not null").groupBy("id").count().where("count > 1").limit(1).count():
        return _tied_by_id(texts, width, percent, block_docs)
    prints = stored(texts.mapInArrow(
        _banded(width), "id long, n_shingles long, digest binary, bands array<long>"), "near-prints")
    known = prints.where("id is not null and digest is not null")
    classes = stored(known.groupBy("digest").agg(F.min("id").alias("first")), "near-classes")
    firsts = known.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi")

    keyed = firsts.select("id", F.posexplode("bands").alias("band", "key"))
    shared = keyed.groupBy("band", "key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    edges = keyed.join(shared, ["band", "key"]).select(F.col("id").alias("a"), F.col("hub").alias("b"))
    grouped = smallest_reachable(edges)
    roots = grouped.select("component").distinct()
    families = grouped.select("id", F.col("component").alias("family")).union(
        roots.select(F.col("component").alias("id"), F.col("component").alias("family")))
    families = stored(families.join(known.groupBy("id").agg(F.max("n_shingles").alias("weight")), "id"), "near-families")

    sets = stored(texts.select("id", filter_place("id").alias("place"), "text").mapInArrow(
        _full_sets(width, id_bitmap(families, "id")), "id long, shingles binary, sketch binary").where("sketch is not null")
        .join(families.select("id"), "id", "left_semi"), "near-sets")
    links = _family_links(families, sets, percent, block_docs)
    merged = stored(smallest_reachable(links), "near-merged")
    first_of = merged.select(F.col("id").alias("first"), "component")
    by_digest = classes.join(first_of, "first", "left").select("digest", F.coalesce("component", "first").alias("found"))
    return (prints.join(by_digest, "digest", "left")
            .select("id", "n_shingles", F.coalesce("found", "id").alias("component_id")))


def _tied_by_id(texts: DataFrame, width: int, percent: int, block_docs: int) -> DataFrame:
    """Near copies where ids repeat: every row is compared under a number of its own, then rows of one id are tied."""
    rows = stored(texts.withColumn("row", F.when(F.col("id").isNotNull(), F.monotonically_increasing_id())), "near-rows")
    found = near_copies(rows, "row", "text", width, percent, block_docs).withColumnRenamed("id", "row")
    found = stored(found.join(rows.select("row", "id"), "row").unionByName(
        found.where("row is null").withColumn("id", F.lit(None).cast("long"))), "near-found")
    members = found.where("n_shingles > 0 and id is not null").select("component_id", "id").distinct()
    hubs = members.groupBy("component_id").agg(F.min("id").alias("hub"))
    ties = join_in_slices(members, hubs, "component_id", "id").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    merged = smallest_reachable(ties)
    return found.select("id", "n_shingles").join(merged, "id", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"))


def _with_blocks(families: DataFrame, block_docs: int) -> DataFrame:
    """Add how many ``docs`` each family has and into how many ``blocks`` it must be cut."""
    sizes = families.groupBy("family").agg(F.count("*").alias("docs"), F.sum("weight").alias("weight"))
    return families.join(sizes.select("family", "docs", F.greatest(
        F.ceil(F.col("docs") / block_docs), F.ceil(F.col("weight") / BLOCK_SHINGLES)).cast("int").alias("blocks")), "family")


def _family_links(families: DataFrame, sets: DataFrame, percent: int, block_docs: int) -> DataFrame:
    """All links inside families, as edges that connect what is linked."""
    placed = stored(_with_blocks(families, block_docs), "near-placed")
    large = placed.where("blocks > 1")
    if large.limit(1).count():
        placed = stored(placed.where("blocks = 1").unionByName(_with_blocks(_divided(large, sets, percent), block_docs)), "near-placed")
    totals = placed.where("blocks = 1").agg(F.count("*").alias("docs"), F.sum("weight").alias("weight")).first()
    # small families share blocks of a common size
    bins = max(1, 4 * max(totals["docs"] // block_docs, (totals["weight"] or 0) // BLOCK_SHINGLES))
    small = placed.where("blocks = 1").join(sets, "id").select(
        F.lit(-1).cast("long").alias("family"), F.pmod(F.xxhash64("family"), F.lit(bins)).cast("int").alias("block"),
        F.lit(0).alias("other"), "id", "shingles", "sketch")
    large = placed.where("blocks > 1").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    if not large.limit(1).count():
        return stored(_linked(small, percent), "near-links")

    # sets are attached before documents are repeated, so that none is looked up many times
    held = large.join(sets, "id")
    pivots = held.where(F.pmod(F.xxhash64("id", F.lit("pivot")), F.col("docs")) < PIVOTS)
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    one = F.lit(0).alias("other")
    first = small.union(held.select("family", F.col("own").alias("block"), one, "id", "shingles", "sketch")).union(
        pivots.select("family", every, one, "id", "shingles", "sketch"))
    links = stored(_linked(first, percent), "near-links")

    reached = smallest_reachable(links)
    large = stored(large.join(reached, "id", "left").withColumn("component", F.coalesce("component", "id")), "near-large")
    parts = large.groupBy("family", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    apart = large.join(main, "family").where("component <> main").drop("main")
    groups = apart.groupBy("family").agg(F.ceil(F.count("*") / block_docs).cast("int").alias("groups"))
    other = F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("other")
    again = F.pmod(F.xxhash64("id", F.lit("apart")), F.col("groups")).cast("int").alias("other")
    second = large.join(groups, "family").join(sets, "id").select(
        "family", F.col("own").alias("block"), other, "id", "shingles", "sketch").union(
        apart.join(groups, "family").join(sets, "id").select("family", every, again, "id", "shingles", "sketch"))
    return links.union(stored(_linked(second, percent), "near-links"))
