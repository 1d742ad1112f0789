"""Pack tokenised documents into sequences of fixed capacity.

Only the number of pieces of each length matters for a packing, and lengths are
at most the capacity.  So the plan is made from that bounded table: first the
reduction of Martello and Toth fixes sets that dominate every alternative, then
the rest is packed best-fit, longest first.  Both treat all pieces of one length
together.  The plan is then dealt out to the documents by their rank within a
length, which Spark computes in parallel.
"""

from __future__ import annotations

import bisect
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import shuffle_width, stored
from .tokens import text_encoder
from .words import bounded_slices

PIECES = "id long, piece int, start long, length long, ids_crc32 long"


def _cut(tokenizer: str, capacity: int, end_id: int):
    """Texts to pieces of at most ``capacity`` ids; all but the first are full."""

    def run(batches):
        for part in bounded_slices(batches, "text"):
            ids, starts = text_encoder(tokenizer).encode(part.column("text"))
            rows = []
            for doc, a, b in zip(part.column("id").to_pylist(), starts[:-1], starts[1:]):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                end = len(own) % capacity or capacity
                start = 0
                for piece in range(-(-len(own) // capacity)):
                    rows.append((doc, piece, start, end - start, zlib.crc32(own[start:end])))
                    start, end = end, end + capacity
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["id", "piece", "start", "length", "ids_crc32"])

    return run


class _Plan:
    """Placements ``(length, from_rank, to_rank, sequence, per_sequence, offset)``: pieces of
    ``length`` with a rank in the range go to consecutive sequences, so many to each."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {size: n for size, n in counts.items() if n}
        self.rank = dict.fromkeys(self.left, 0)
        self.rows: list[tuple[int, int, int, int, int, int]] = []
        self.sequences = 0

    def place(self, size: int, items: int, sequence: int, each: int, offset: int) -> None:
        start = self.rank[size]
        self.rows.append((size, start, start + items, sequence, each, offset))
        self.rank[size] += items
        self.left[size] -= items
        if not self.left[size]:
            del self.left[size]

    def open(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences


def _reduce(plan: _Plan) -> None:
    """Fix pieces, longest first, whose best companions are beyond doubt.

    Alone, if nothing fits beside the piece; with the longest piece that fits,
    if that fills the sequence or if no two others fit together.
    """
    for size in sorted(plan.left, reverse=True):
        while size in plan.left:
            room = plan.capacity - size
            sizes = sorted(plan.left)
            if room < sizes[0] or (plan.left == {size: 1}):
                plan.place(size, plan.left[size], plan.open(plan.left[size]), 1, 0)
                continue
            mate = sizes[bisect.bisect_right(sizes, room) - 1]
            least = sizes[0] + (sizes[0] if plan.left[sizes[0]] > 1 else sizes[1] if len(sizes) > 1 else plan.capacity)
            if mate != room and least <= room:
                break
            if mate == size:
                pairs = plan.left[size] // 2
                if not pairs:
                    break
                plan.place(size, 2 * pairs, plan.open(pairs), 2, 0)
                continue
            pairs = min(plan.left[size], plan.left[mate])
            sequence = plan.open(pairs)
            plan.place(size, pairs, sequence, 1, 0)
            plan.place(mate, pairs, sequence, 1, size)


def _best_fit(plan: _Plan) -> None:
    """Put every remaining piece, longest first, into the fullest sequence that holds it."""
    rooms: dict[int, list[tuple[int, int]]] = {}  # free places: [(first sequence, how many)]
    for size in sorted(plan.left, reverse=True):
        for room in [r for r in sorted(rooms) if r >= size] + [plan.capacity]:
            opened = rooms.pop(room, [])
            while size in plan.left and (opened or room == plan.capacity):
                each = room // size
                if not opened:
                    many = -(-plan.left[size] // each)
                    opened = [(plan.open(many), many)]
                sequence, many = opened.pop()
                full = min(many, plan.left[size] // each)
                if full:
                    plan.place(size, full * each, sequence, each, plan.capacity - room)
                    rooms.setdefault(room - each * size, []).append((sequence, full))
                elif size in plan.left:
                    rest, full = plan.left[size], 1
                    plan.place(size, rest, sequence, rest, plan.capacity - room)
                    rooms.setdefault(room - rest * size, []).append((sequence, 1))
                if many > full:
                    opened.append((sequence + full, many - full))
            if opened:
                rooms.setdefault(room, []).extend(opened)
            if size not in plan.left:
                break


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int, int]], int]:
    """Placements for ``counts`` pieces of each length, and the number of sequences."""
    plan = _Plan(counts, capacity)
    _reduce(plan)
    _best_fit(plan)
    return plan.rows, plan.sequences


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise documents, cut those that are too long, and pack all pieces.

    ``tokenizer`` is a file of byte-level BPE ranks; ``end_id`` follows every
    document.  Returns ``(id, piece, start, length, ids_crc32, sequence_id,
    offset)``, one row per piece; a sequence is filled from 0 without gaps.  Null
    and empty texts are just the end id.  Repeated rows are packed repeatedly.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    pieces = stored(texts.mapInArrow(_cut(tokenizer, capacity, end_id), PIECES), "packing-pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    rows, _ = plan_sequences(counts, capacity)
    spark = docs.sparkSession
    # an Arrow table reaches Spark without Python workers of its own
    places = np.array(rows, np.int64).reshape(-1, 6)
    plan = spark.createDataFrame(pa.table(dict(zip(["length", "low", "high", "first", "each", "base"], places.T))))

    # ranks within a length: counts per part of the rows, then places inside each part
    part = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(shuffle_width(spark))).alias("part")
    dealt = pieces.select("*", part)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = dealt.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(before, F.lit(0)).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32"))
    ranked = dealt.withColumn("inside", inside).join(offsets, ["length", "part"]).withColumn(
        "rank", F.col("earlier") + F.col("inside") - 1)
    # the plan has at most capacity**2 rows, whatever the number of documents
    own = F.col("rank") - F.col("low")
    placed = ranked.join(F.broadcast(plan), ["length"]).where("low <= rank and rank < high")
    return placed.select("id", "piece", "start", "length", "ids_crc32",
                         (F.col("first") + F.floor(own / F.col("each"))).alias("sequence_id"),
                         (F.col("base") + own % F.col("each") * F.col("length")).alias("offset"))
