"""The trie of conversation prefixes, built by halving depths.

Conversations that begin with the same turns share those prefixes, whose tokens a
trainer or a cache needs only once.  All sequences are cut at half their depth:
what lies above the cut forms the upper trie, what lies below it forms one forest
per cut prefix, and both are cut again in the same way.  Every turn of this
recursion is one aggregation over all subproblems, which merges equal parts
early, so a deep trie takes a number of steps that grows with the logarithm of
its depth.  Totals then return by the same cuts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import join_in_slices, stored

CODE = 20  # bytes of a turn in a sequence: 16 of its digest, 4 with its number of code points
PIECE = 4096  # turns; longer conversations are cut into pieces of this depth first
ROOT = bytes(16)
SPREAD = 4096  # neighbouring ids or turn numbers that one task puts in order


def numbered(rows: DataFrame, key: str, order: str, *ties: str) -> DataFrame:
    """Add ``place``, from 1, of each row within its ``key`` by the whole number ``order``, null first.

    A task orders only rows whose numbers are close to each other, however many a key has.
    """
    near = F.coalesce(F.floor(F.col(order) / SPREAD), F.lit(-(1 << 62)))
    cut = rows.withColumn("_near", near)
    sizes = cut.groupBy(key, "_near").agg(F.count("*").alias("_size"))
    before = F.coalesce(F.sum("_size").over(
        Window.partitionBy(key).orderBy("_near").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = F.row_number().over(Window.partitionBy(key, "_near").orderBy(F.col(order).asc_nulls_first(), *ties))
    return (cut.withColumn("_inside", inside).join(sizes.select(key, "_near", before.alias("_before")), [key, "_near"])
            .withColumn("place", F.col("_before") + F.col("_inside")).drop("_near", "_inside", "_before"))


def _digest(value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def _below(root: Column, part: Column) -> Column:
    """The name of the prefix that ``part`` leads to from the prefix ``root``."""
    return _digest(F.concat(root, part))


def _turns(part: Column, first: Column | int, number: Column | int) -> Column:
    """``number`` turns of ``part`` after the ``first`` ones."""
    return F.substring(part, F.lit(first) * CODE + 1, F.lit(number) * CODE)


def _sequences(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, code)`` to pieces ``(conv_id, start, root, part, end, last)``.

    ``root`` and ``end`` name the prefixes before and after a piece; only full
    pieces have their end named here.
    """
    placed = numbered(turns, "conv_id", "turn", "code").withColumn("piece", F.floor((F.col("place") - 1) / PIECE))
    listed = F.array_sort(F.collect_list(F.struct("place", "code")))
    pieces = placed.groupBy("conv_id", "piece").agg(F.unhex(F.array_join(F.transform(listed, lambda t: t["code"]), "")).alias("part"))
    # the name of a prefix of whole pieces adds up what they hold, so that no task needs them side by side
    upto = Window.partitionBy("conv_id").orderBy("piece")
    marks = [F.xxhash64(F.lit(seed), "piece", "part") for seed in (1, 2)]
    sums = [F.bit_xor(mark).over(upto).alias(f"sum{i}") for i, mark in enumerate(marks)]
    named = pieces.select("*", *sums).withColumn(
        "end", _digest(F.concat_ws(":", F.col("piece") + 1, "sum0", "sum1").cast("binary")))
    root = F.coalesce(F.lag("end").over(upto), F.lit(ROOT))
    full = F.octet_length("part") == PIECE * CODE
    return named.select("conv_id", (F.col("piece") * PIECE).alias("start"), root.alias("root"), "part",
                        F.when(full, F.col("end")).alias("end"), F.lead("piece").over(upto).isNull().alias("last"))


def _last_prefix(span: int) -> Column:
    """Name of the prefix that a piece ends with, by the cuts that the recursion makes on its way there."""
    size = F.octet_length("part") / CODE
    halves = F.array(*[F.lit(span >> k) for k in range(1, span.bit_length())])

    def step(state: Column, half: Column) -> Column:
        taken = state["at"] + half <= size
        return F.struct(F.when(taken, state["at"] + half).otherwise(state["at"]).alias("at"),
                        F.when(taken, _below(state["name"], _turns(F.col("part"), state["at"], half))).otherwise(state["name"]).alias("name"))

    start = F.struct(F.lit(0).alias("at"), F.col("root").alias("name"))
    return F.coalesce("end", F.aggregate(halves, start, step, lambda state: state["name"]))


def _halved(parts: DataFrame, half: int) -> DataFrame:
    """Cut all parts after ``half`` turns; equal parts below the same prefix become one row."""
    size = F.octet_length("part") / CODE
    cut = F.when(size >= half, _below(F.col("root"), _turns(F.col("part"), 0, half)))
    upper = F.struct("start", "root", cut.alias("end"), _turns(F.col("part"), 0, half).alias("part"))
    lower = F.struct((F.col("start") + half).alias("start"), cut.alias("root"), "end", _turns(F.col("part"), half, half).alias("part"))
    both = F.when(size > half, F.array(upper, lower)).otherwise(F.array(upper))
    return (parts.select(F.explode(both).alias("p"), "n_convs", "conv_id").groupBy("p.start", "p.root", "p.end", "p.part")
            .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")))


def _long_steps(pieces: DataFrame, k: int) -> DataFrame:
    """``(start, root, end)`` for steps of ``2**k`` turns, of one or more whole pieces."""
    number = (1 << k) // PIECE
    ahead = F.lead("end", number - 1).over(Window.partitionBy("conv_id").orderBy("start"))
    return pieces.select("start", "root", ahead.alias("end")).where((F.col("start") % (1 << k) == 0) & F.col("end").isNotNull()).distinct()


def _below_each(steps: list[DataFrame], own: DataFrame) -> DataFrame:
    """Sums of ``own (name, leaves, saved)`` over everything below each prefix ``(name, depth)``.

    ``steps[k] (start, root, end)`` lead from depths that ``2**k`` divides to prefixes
    ``2**k`` turns deeper.  First the totals of the forests below each cut are grafted
    onto the prefixes they hang from, which doubles the depth that a total covers;
    then each prefix adds what lies beyond its own forest.
    """
    def grafted(k: int, odd: int, values: DataFrame) -> DataFrame:
        step = steps[k].where(F.col("start") % (2 << k) == odd << k)
        return step.join(values.select(F.col("name").alias("end"), "leaves", "saved"), "end").select(
            F.col("root").alias("name"), F.col("start").alias("depth"), "leaves", "saved")

    def summed(rows: DataFrame) -> DataFrame:
        return stored(rows.groupBy("name", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "trie-sums")

    near = [summed(grafted(0, 0, own).union(grafted(0, 1, own)))]
    for k in range(len(steps)):
        near.append(summed(near[k].where(F.col("depth") % (2 << k) == 0).union(grafted(k, 0, near[k]))))
    whole = near[-1]
    for k in reversed(range(len(steps))):
        whole = whole.union(summed(near[k].where(F.col("depth") % (2 << k) == 1 << k).union(grafted(k, 1, whole))))
    return whole


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", order_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Every distinct prefix of the conversations in ``turns``, and where each conversation ends.

    Returns ``(nodes, ends)``.  ``nodes`` has one row per prefix, the empty one included:
    ``(name, parent, conv_id, parent_conv_id, depth, n_convs, n_children, n_leaves, saved_tokens)``.
    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin with the
    prefix, ``n_leaves`` counts the prefixes without continuation in its subtree, and
    ``saved_tokens`` adds up, over the subtree, the code points of each last text that
    other conversations repeat.  ``ends`` is ``(conv_id, name)``, one row per conversation.

    Turns follow ``order_col``, a whole number, null first; turns with equal numbers
    follow a digest of their content.  A null role or text is empty, repeated rows are
    repeated turns, and rows without an id are left out.  ``conversations`` may add
    ids that have no turns.  Without any conversation both tables are empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text).cast("binary"), 256), 1, 32)
    code = F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0")).alias("code")
    coded = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(order_col).cast("long").alias("turn"), code).where("conv_id is not null")
    pieces = stored(_sequences(coded), "trie-pieces")
    deepest = pieces.agg(F.max(F.col("start") + F.octet_length("part") / CODE)).first()[0] or 1
    height = int(deepest).bit_length()
    span = min(1 << height, PIECE)
    last = pieces.where("last").select("conv_id", _last_prefix(span).alias("name"))
    if conversations is not None:
        named = conversations.select(F.col(id_col).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        last = named.join(last, "conv_id", "left").select("conv_id", F.coalesce("name", F.lit(ROOT)).alias("name"))
    ends = stored(last, "trie-ends")

    parts, steps = pieces.select("start", "root", "end", "part", F.lit(1).cast("long").alias("n_convs"), "conv_id"), []
    for k in reversed(range(span.bit_length() - 1)):
        parts = stored(_halved(parts, 1 << k), "trie-parts")
        steps.insert(0, parts.where(F.octet_length("part") == CODE << k).select("start", "root", "end"))
    steps += [stored(_long_steps(pieces, k), "trie-steps") for k in range(len(steps), height)]

    whole = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    top = whole.select(F.lit(ROOT).alias("name"), F.lit(None).cast("binary").alias("parent"), "conv_id", F.lit(0).cast("long").alias("depth"),
                       "n_convs", F.lit(0).cast("long").alias("chars"))
    chars = F.conv(F.hex(F.substring("part", 17, 4)), 16, 10).cast("long")
    below = parts.select(F.col("end").alias("name"), F.col("root").alias("parent"), "conv_id", F.col("start") + 1, "n_convs", chars)
    children = below.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = stored(top.union(below).join(children, "name", "left").select(
        "name", "parent", "conv_id", "depth", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")), "trie-nodes")
    under = _below_each(steps, nodes).select("name", F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = join_in_slices(nodes.select("name", "parent").where("parent is not null"), parents, "parent", "name").drop("parent")
    totals = [(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(to) for c, to in (("leaves", "n_leaves"), ("saved", "saved_tokens"))]
    return nodes.join(under, "name", "left").join(linked, "name", "left").select(
        "name", "parent", "conv_id", "parent_conv_id", "depth", "n_convs", "n_children", *totals), ends


def _hashed(batches):
    """SHA-256 of each name's strings in order, comma-joined; the rows of a name are neighbours."""
    name, state = None, None

    def row(names, states):
        return pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array([s.hexdigest() for s in states], pa.string())],
                                          names=["name", "digest"])

    for batch in batches:
        names, states = [], []
        for own, ids in zip(batch.column("name").to_pylist(), batch.column("ids")):
            if own != name:
                if state:
                    names.append(name)
                    states.append(state)
                name, state = own, hashlib.sha256()
            else:
                state.update(b",")
            state.update(ids.as_buffer())
        yield row(names, states)
    if state:
        yield row([name], [state])


def id_list_digests(members: DataFrame) -> DataFrame:
    """``(name, digest)``: SHA-256 of the comma-joined ascending ``conv_id`` of each ``name``.

    Lists are joined in short runs by many tasks, then hashed as a stream, so none is ever held whole.
    """
    run = F.floor(F.col("conv_id") / SPREAD).alias("run")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    runs = members.groupBy("name", run).agg(ids.alias("ids"))
    return runs.repartition("name").sortWithinPartitions("name", "run").select("name", "ids").mapInArrow(_hashed, "name binary, digest string")
