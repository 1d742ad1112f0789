"""Conversation tries, exact clusters and toxicity scores against plain computations.

All conversations, words and labels are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabprep.llm import centroid_search, conversation_trie
from tabprep.llm.queries import conversation_prefixes
from tabprep.llm.toxicity import fit_label_model, fit_toxicity, word_starts

TURNS = "conv_id long, turn long, role string, text string, name string"


def plain_trie(sequences: dict[int, tuple]) -> set[tuple]:
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for prefix in members:
        children[prefix[:-1]] += bool(prefix)
    for prefix, convs in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += children[prefix] == 0
            saved[prefix[:depth]] += (len(convs) - 1) * len(prefix[-1][1]) if prefix else 0
    ends = {p: ",".join(str(c) for c in sorted(m) if len(sequences[c]) == len(p)) for p, m in members.items()}
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
             hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items()}


@pytest.mark.parametrize("piece,spread", [(4096, 4096), (4, 3)])
def test_trie_matches_a_plain_one(spark, monkeypatch, piece, spread):
    monkeypatch.setattr(conversation_trie, "PIECE", piece)  # short pieces take the path of very long conversations
    monkeypatch.setattr(conversation_trie, "SPREAD", spread)
    rng = random.Random(3)
    texts = ["", "hi", "é ü", "word " * 40]
    sequences = {c: tuple((rng.choice("ua"), rng.choice(texts)) for _ in range(rng.choice([1, 2, 3, 4, 7, 8, 21]))) for c in range(40)}
    for c in range(40, 80):  # many share a start, or are copies
        sequences[c] = sequences[c % 5][: rng.randint(1, 30)] + sequences[c % 7][: rng.randint(0, 2)]
    rows = [(c, None if i == 0 else i * 2, r or None, t or None, "x") for c, turns in sequences.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "u", "no id", "x"))
    ids = [*sequences, 90, 91]  # two have no turns
    found = conversation_prefixes(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in ids], "conv_id long"))
    got = [tuple(r) for r in found.collect()]
    want = plain_trie(sequences | {90: (), 91: ()})
    assert len(got) == len(want) and set(got) == want


def test_trie_of_no_conversations_is_empty(spark):
    assert conversation_prefixes(spark.createDataFrame([], TURNS)).count() == 0


def test_places_follow_the_order_whatever_the_gaps(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SPREAD", 5)
    rows = [(1, n, str(i)) for i, n in enumerate([-7, 0, 3, 4, 5, 11, 900])] + [(1, None, "a"), (2, 8, "b"), (2, 8, "a")]
    found = conversation_trie.numbered(spark.createDataFrame(rows, "k long, n long, t string"), "k", "n", "t").collect()
    assert [r["t"] for r in sorted(found, key=lambda r: r["place"]) if r["k"] == 1] == ["a", *"0123456"]
    assert sorted((r["place"], r["t"]) for r in found if r["k"] == 2) == [(1, "a"), (2, "b")]


def test_search_finds_the_nearest_centroid_and_breaks_ties():
    rng = np.random.default_rng(1)
    for scale in (3, 400, 1 << 24):  # the last needs more than 64 bits for the coefficients
        vectors, centroids = (rng.integers(-scale, scale, (n, 64)) for n in (300, 40))
        centroids[7] = centroids[3]
        vectors[:5] = centroids[3]
        apart = vectors[:, None].astype(object) - centroids[None].astype(object)
        distances = (apart * apart).sum(axis=2)
        cluster, distance = centroid_search.nearest(vectors, centroids)
        assert cluster.tolist() == [min(range(40), key=lambda k: (row[k], k)) for row in distances]
        assert distance.tolist() == distances.min(axis=1).tolist()


def test_transform_keeps_distances():
    vectors = np.random.default_rng(2).integers(-99, 99, (20, 64))
    assert ((centroid_search.transform(vectors) ** 2).sum(axis=1) == 64 * (vectors ** 2).sum(axis=1)).all()


def test_clusters_match_plain_rounds(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 4, 1.5) for _ in range(64)], i) for i in range(200)]
    rows += [(i + 200, rows[i][1], 0) for i in range(30)]  # repeated vectors
    odd = [(900, None, 0), (901, [1.0] * 63, 0), (902, [None] + [1.0] * 63, 0), (903, [float("nan")] + [1.0] * 63, 0), (904, [float("inf")] * 64, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int")
    members, _ = centroid_search.cluster_vectors(table, clusters=9, rounds=3)
    points = np.array([[math.floor(256 * x) for x in v] for _, v, _ in rows])
    first = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest())[:9]
    centroids = points[first]
    for turn in range(4):
        distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if turn < 3:
            centroids = np.array([points[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any() else centroids[k] for k in range(9)])
    assert sorted(tuple(r) for r in members.collect()) == [(i, int(k), int(distances[i, k])) for i, k in enumerate(cluster)]
    assert centroid_search.cluster_vectors(table.limit(0))[0].count() == 0
    assert centroid_search.cluster_vectors(table.where("vec_id < 3"))[0].where("distance = 0").count() == 3


def toxic_corpus(rng, number):
    """Invented sentences; every fifth holds one to four invented insults of one of two languages."""
    plain = [a + b for a in ("lum", "ter", "noa", "vis", "gar", "pel") for b in ("", "en", "ota", "ir", "ado", "use", "im")]
    insults = [["grobnik", "blarg", "snozz", "fleeb"], ["dumpfo", "krasto"]]
    texts = []
    for i in range(number):
        words = rng.choices(plain, k=rng.randint(8, 60))
        if i % 5 == 0:
            kind = insults[i % 2]
            for word in rng.sample(kind, rng.randint(1, len(kind))):
                words.insert(rng.randrange(len(words)), word + rng.choice(["", ".", "s", "!"]))
        texts.append(" ".join(words))
    return texts


def test_toxicity_of_held_out_texts(spark):
    texts = toxic_corpus(random.Random(4), 900)
    odd = [None, "", " \n", "x" * 50_000, "word " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string").withColumn("toxic", F.lit("other"))
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"), F.lit("x").alias("text")).where("doc_id < 600")
    model = fit_toxicity(docs, labels.union(labels.limit(20)).union(spark.createDataFrame([(None, 1, "x"), (7, None, "x")], labels.schema)))
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    held_out = range(600, 900)
    assert np.mean([(scores[i] >= 0.5) == (i % 5 == 0) for i in held_out]) > 0.98
    assert all(scores[i] < 0.5 for i in range(900, 905))


def test_toxicity_without_both_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    for labels in ([(1, 1)], []):
        model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert docs.where(model.score(F.col("text")) < 0.01).count() == 3


def test_label_model_trusts_voters_that_agree():
    rng = np.random.default_rng(6)
    truth = rng.random(4000) < 0.1
    votes = np.column_stack([np.where(truth, rng.random(4000) < 0.6, rng.random(4000) < 0.002) for _ in range(5)] + [rng.random(4000) < 0.2])
    model = fit_label_model(votes.astype(float), lexicon=5)
    assert np.mean((model.posterior(votes.astype(float)) >= 0.5) == truth) > 0.98


def test_word_starts_are_distinct_beginnings_in_lower_case():
    owner, place, starts = word_starts(pa.array(["Über über (überall) ab", None, "a"]))
    found = {(int(o), starts[int(p)].as_py()) for o, p in zip(owner, place)}
    assert found == {(0, "übe"), (0, "über"), (0, "übera"), (0, "überal")} and len(owner) == 4
