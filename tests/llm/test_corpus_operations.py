"""Corpus operations against brute force on small tables built here.

All texts, names, numbers and keys are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import distinct_content, distinct_texts, good_quality, mixed_sources, packed_sequences, run
from tabprep.llm import mixing, sketches
from tabprep.llm.components import smallest_reachable
from tabprep.llm.exact_copies import exact_copies
from tabprep.llm.lattice import lattice_scores, marginal, piece_automaton
from tabprep.llm.near_copies import RARITY_BITS, _divided, near_copies, rarest
from tabprep.llm.outliers import COUNTS, statistical_outliers, text_counts
from tabprep.llm.packing import pack_documents, plan_sequences
from tabprep.llm.personal_data import personal_spans
from tabprep.llm import quality
from tabprep.llm.quality import KEEP_SCORE, fit_quality
from tabprep.llm.queries import exact_copy_groups
from tabprep.llm.revisits import canonical_url, resolve_revisits
from tabprep.llm.token_files import document_lengths
from tabprep.llm.tokens import text_encoder

SCHEMA = "doc_id long, text string, lang string, source string, id string, size int"
ODD = [None, "", "   \n ", "One", "one", "a b", "ß É　x  y", "word " * 3000, "x" * 5000]


def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def table(spark, texts, start=0):
    """Documents with two extra columns whose names the operations also use."""
    rows = [(start + i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "other", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(rng, length):
    return " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta"]) + str(rng.randint(0, 30)) for _ in range(length))


def test_every_operation_accepts_odd_and_empty_tables(spark):
    labels = spark.createDataFrame([(3, 1), (5, 0), (5, 0), (None, 1), (6, None)], "doc_id long, quality int")
    odd = table(spark, ODD + ODD[:4])
    repeated = odd.union(odd.limit(2))
    for docs in (odd, repeated, odd.limit(0)):
        n = docs.count()
        assert exact_copies(docs).count() == n
        assert near_copies(docs).count() == n
        assert statistical_outliers(docs).count() == n
        assert mixing.plan_mix(docs).count() == n
        assert lattice_scores(docs, ranks()).count() == n
        assert pack_documents(docs, ranks()).where("piece = 0").count() == n
        assert docs.select(F.size(personal_spans(F.col("text"))).alias("n")).where("n is null").count() == 0
        scores = docs.select(fit_quality(docs, labels).score(F.col("text")).alias("s"))
        assert scores.where("s between 0 and 1").count() == n
        assert mixing.take_mix(docs).columns == docs.columns


def test_exact_copies_keep_the_largest_id(spark):
    found = {r["id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies(
        table(spark, ["Same Text", "same text", "same text ", None, "", "É", "é", "p" * 300 + "a", "p" * 300 + "b"])).collect()}
    assert found == {0: (1, 2, False), 1: (1, 2, True), 2: (2, 1, True), 3: (4, 2, False), 4: (4, 2, True),
                     5: (5, 1, True), 6: (6, 1, True), 7: (7, 1, True), 8: (8, 1, True)}


def test_copy_report_has_one_row_per_document_where_ids_repeat_or_are_missing(spark, tmp_path):
    docs = [(1, "Twice"), (1, "twice"), (1, "other"), (None, "twice"), (None, "alone"), (2, None), (2, ""), (None, "alone too")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = exact_copy_groups(spark, str(tmp_path)).collect()
    found = sorted((str(r["doc_id"]), r["text_sha256"], r["group_size"]) for r in rows)
    folded = [(i, (t or "").lower()) for i, t in docs]
    assert found == sorted((str(i), hashlib.sha256(t.encode()).hexdigest(), sum(t == u for _, u in folded)) for i, t in folded)
    assert sum(r["kept"] for r in rows) == len({t for _, t in folded})


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(40, 60)] + [(7, 7), (None, 3)]
    found = {r["id"]: r["component"] for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 31)} | {i: 40 for i in [*range(41, 60), 100]}


@pytest.mark.parametrize("block_docs", [512, 20])
def test_near_copies_match_all_pairs(spark, block_docs):
    rng = random.Random(4)
    texts = ["", None, "two words", "two  words"] + [sentence(rng, 60) for _ in range(10)]
    base = sentence(rng, 80).split()
    for _ in range(90):  # a family whose members are more or less alike
        own = list(base)
        for _ in range(rng.randint(0, 5)):
            own[rng.randrange(80)] = "changed" + str(rng.randint(0, 99))
        texts.append(" ".join(own))
    sets = [set(s.tolist()) for s in sketches.shingle_sets(pa.array(texts, pa.string()))]
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    found = near_copies(table(spark, texts), width=3, percent=85, block_docs=block_docs)
    assert {r["id"]: r["component_id"] for r in found.collect()} == dict(enumerate(label))


def test_near_copies_compare_every_text_of_a_repeated_id(spark):
    rng = random.Random(8)
    one, two, three = (sentence(rng, 80) for _ in range(3))
    rows = [(5, one), (5, two), (5, ""), (7, one + " more"), (3, two + " more"), (9, three), (None, one), (9, three)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["id"]), r["n_shingles"] > 0, r["component_id"]) for r in found if r["id"]) == [
        ("3", True, 3), ("5", False, 5), ("5", True, 3), ("5", True, 3), ("7", True, 3), ("9", True, 9), ("9", True, 9)]
    assert [r["component_id"] for r in found if r["id"] is None] == [None]


def test_copies_are_dropped_without_other_texts_of_their_id(spark):
    rng = random.Random(5)
    long, other = sentence(rng, 80), sentence(rng, 80)
    schema = "doc_id long, text string"
    exact = distinct_texts(spark, spark.createDataFrame([(5, "a"), (9, "a"), (5, "b"), (None, "b"), (9, "A")], schema), "")
    assert sorted((r["doc_id"], r["text"].lower()) for r in exact.collect()) == [(5, "b"), (9, "a")]
    near = distinct_content(spark, spark.createDataFrame([(2, long), (5, long + " more"), (5, other)], schema), "")
    assert sorted(near.collect()) == [(2, long), (5, other)]


def test_odd_sketches_estimate_high_similarities():
    rng = np.random.default_rng(2)
    for similarity in (0.95, 0.8):
        errors = []
        for _ in range(30):
            pool = rng.integers(0, 1 << 63, 2000).astype(np.uint64)
            shared = int(1000 * 2 * similarity / (1 + similarity))
            a, b = pool[:1000], np.concatenate((pool[:shared], pool[1000 : 2000 - shared]))
            ones = int(np.bitwise_count(sketches.odd_sketch(sketches.minhash(a)) ^ sketches.odd_sketch(sketches.minhash(b))).sum())
            assert ones <= sketches.most_ones(similarity)
            errors.append(sketches.estimated_similarity(ones) - similarity)
        assert abs(np.mean(errors)) < 0.03


def test_packing_plan_places_every_piece_once():
    rng = random.Random(1)
    for _ in range(60):
        capacity = rng.choice([10, 64])
        counts = {}
        for _ in range(rng.choice([1, 6, 400])):
            size = rng.randint(1, capacity)
            counts[size] = counts.get(size, 0) + 1
        rows, number = plan_sequences(counts, capacity)
        filled, ranked = {}, {}
        for size, low, high, first, each, offset in rows:
            for i in range(high - low):
                filled.setdefault(first + i // each, []).append((offset + i % each * size, size))
                ranked.setdefault(size, []).append(low + i)
        assert {size: sorted(r) for size, r in ranked.items()} == {size: list(range(n)) for size, n in counts.items()}
        for pieces in filled.values():
            ends = [0] + [start + size for start, size in sorted(pieces)]
            assert [start for start, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity
        least = math.ceil(sum(size * n for size, n in counts.items()) / capacity)
        assert len(filled) == number <= max(least + 1, 1.25 * least)


def test_packed_pieces_rebuild_each_document(spark):
    from tokenizers import Tokenizer

    texts = ["a  b \n c", "long text here " * 900, "", None, "naïve <|endoftext|> x"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(table(spark, texts), ranks(), capacity=100).collect()
    for i, text in enumerate(texts):
        own = sorted((r["piece"], r["start"], r["length"]) for r in rows if r["id"] == i)
        size = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert sum(r[2] for r in own) == size and own[0][1] == 0
        assert all(b[1] == a[1] + a[2] for a, b in zip(own, own[1:])) and all(r[2] == 100 for r in own[1:])


def test_marginal_sums_all_segmentations():
    pieces = {"a": 0.3, "b": 0.2, "ab": 0.1, "ba": 0.15, "aba": 0.05}

    def total(text):
        return 1.0 if not text else sum(p * total(text[len(s):]) for s, p in pieces.items() if text.startswith(s))

    automaton = piece_automaton(list(pieces), np.log(list(pieces.values())))
    for text in ("a", "ab", "ababa", "bbaabab"):
        assert math.exp(marginal(text, automaton)) == pytest.approx(total(text))


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(9)
    good = [sentence(rng, rng.randint(5, 60)).capitalize() + "." for _ in range(80)]
    bad = [" ".join(w + "%%" for w in sentence(rng, rng.randint(5, 60)).split()) for _ in range(30)]
    docs = table(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 80).cast("int").alias("quality"))
    model = fit_quality(docs, labels.where("doc_id % 3 <> 0"))
    scores = docs.where("doc_id % 3 = 0").select("doc_id", model.score(F.col("text")).alias("s")).collect()
    assert all((r["s"] >= KEEP_SCORE) == (r["doc_id"] < 80) for r in scores)


def test_text_counts_match_a_plain_count():
    texts = ["a b c d e a b c d e x", "l1 x\nl1 x\n\n \n l1 x\nl1 x", "#é$ <ü>", None, "q " * 7]
    got = text_counts(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r")]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert tuple(got[c][i] for c in COUNTS) == want


def test_outliers_are_found_in_their_own_group(spark):
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(30, 60)) for _ in range(120)] + [" ".join(["$$$", "|||"] * 20)] * 2
    docs = table(spark, texts).withColumn("lang", F.lit("en")).withColumn("source", F.lit("s"))
    found = {r["id"]: r["typical"] for r in statistical_outliers(docs).collect()}
    assert not found[120] and not found[121] and sum(found.values()) >= 115


def test_documents_of_tiny_groups_are_judged_by_their_language(spark):
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(30, 60)) for _ in range(150)] + [" ".join(["$$$", "|||"] * 20)] * 2
    docs = table(spark, texts).withColumn("lang", F.lit("en")).withColumn("source", F.col("doc_id").cast("string"))
    found = {r["id"]: r["typical"] for r in statistical_outliers(docs).collect()}
    assert len(found) == 152 and not found[150] and not found[151] and sum(found.values()) >= 145


def test_water_filling_respects_caps_and_total(spark):
    sizes = spark.createDataFrame([("a", 100, 5.0), ("b", 1000, 2.0), ("c", 900, 1.0), (None, 0, 4.0)], "source string, source_size long, weight double")
    found = {r["source"]: r["target"] for r in mixing.water_fill(sizes, 3.0).collect()}
    assert found["a"] == 300 and found[None] == 0
    assert found["b"] == pytest.approx(1700 * 2 / 3) and found["c"] == pytest.approx(1700 / 3)


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 50 + 1), "abc"[i % 3]) for i in range(900)], "doc_id long, text string, source string")
    rows = mixing.plan_mix(docs).collect()
    assert sorted(rows) == sorted(mixing.plan_mix(docs.repartition(7)).collect())
    for source in "abc":
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 50
    assert mixing.take_mix(docs).count() == sum(r["copies"] for r in rows)


def test_personal_data_needs_checksum_or_context(spark):
    texts = ["é me.x@mail.example.com, a@b", "4539 1488 0343 6467 and 4539 1488 0343 6468", "at 10.0.0.255 not 10.0.0.256",
             "+1 (202) 555-0143", "GB82 WEST 1234 5698 7654 32 or GB82 WEST 1234 5698 7654 33", "call 202-555-0143", "code 202-555-0143",
             "x@" * 3000, "a" * 100_000]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["s"]] for r in
             table(spark, texts).select("doc_id", personal_spans(F.col("text")).alias("s")).collect()}
    assert found == {0: [("email", 2, 23)], 1: [("card", 0, 19)], 2: [("ip", 3, 13)], 3: [("phone", 0, 17)], 4: [("iban", 0, 27)],
                     5: [("local_phone", 5, 17)], 6: [], 7: [], 8: []}


def test_addresses_count_whatever_words_stand_before_them(spark):
    texts = ["in order to reach 10.0.0.1", "version 10.2.3.4", "order 10.2.3.999"]
    found = table(spark, texts).select("doc_id", personal_spans(F.col("text")).alias("s")).collect()
    assert {r["doc_id"]: [(s["kind"], s["value"]) for s in r["s"]] for r in found} == {0: [("ip", "10.0.0.1")], 1: [("ip", "10.2.3.4")], 2: []}


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "response", "http://www.Site.example/p?b=2&a=1#x", 1, {"etag": "A", "server": "one", "date": "d1"}),
            (2, "response", "https://site.example/p/?a=1&b=2&utm_source=q", 200_000, {"etag": "B"}),
            (3, "revisit", "http://site.example:80/p?a=1&b=2", 100_000, {"etag": "A", "server": "two", "date": "d3"}),
            (4, "revisit", "http://site.example/p?a=1&b=2", 900_000, {"etag": "A"}), (5, "revisit", "http://site.example/p?a=1&b=2", 900_001, None),
            (6, "revisit", "http://site.example/p?a=1&b=2", 0, None), (7, "revisit", None, 5, None)]
    records = spark.createDataFrame(rows, "record_id long, record_type string, url string, t long, headers map<string,string>").withColumn(
        "fetched_at", F.timestamp_seconds("t"))
    found = {r["record_id"]: r for r in resolve_revisits(records).collect()}
    assert {k: (r["outcome"], r["response_id"]) for k, r in found.items()} == {
        3: ("resolved", 1), 4: ("changed", None), 5: ("resolved", 2), 6: ("missing", None), 7: ("missing", None)}
    assert found[3]["headers"] == {"etag": "A", "server": "one", "date": "d3"}
    assert records.select(canonical_url(F.col("url")).alias("u")).where("u is not null").distinct().count() == 1


def test_revisits_of_one_busy_page_are_spread_over_a_day(spark):
    rng = random.Random(2)
    rows = [(i, "response" if rng.random() < 0.1 else "revisit", rng.randrange(400_000)) for i in range(500)]
    records = spark.createDataFrame(rows, "record_id long, record_type string, t long").select(
        "record_id", "record_type", F.lit("a.example/").alias("url"), F.timestamp_seconds("t").alias("fetched_at"),
        F.create_map().cast("map<string,string>").alias("headers"))
    found = resolve_revisits(records)
    full = sorted((t, i) for i, kind, t in rows if kind == "response")
    want = {i: max((f for f in full if f[0] <= t), default=(0, None))[1] for i, kind, t in rows if kind == "revisit"}
    assert {r["record_id"]: r["response_id"] for r in found.collect()} == want
    # responses and revisits are put in order per page and minute
    assert re.search(r"windowspecdefinition\(page#\d+, period#\d+", found._jdf.queryExecution().optimizedPlan().toString())


def test_only_whole_names_are_tracking_parameters(spark):
    urls = ["a.example/item?reference=12", "a.example/item?reference=13", "a.example/item?refine=red", "a.example/item?ref=x&utm_source_platform=y&gclid"]
    found = spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url(F.col("url"))).collect()
    assert [r[0] for r in found] == [*urls[:3], "a.example/item"]


def test_token_files_are_cut_across_blocks(spark, tmp_path):
    rng = random.Random(6)
    lengths = [0, 3, 25, 0, 1] + [rng.randint(0, 12) for _ in range(40)]
    ids = np.concatenate([np.append(rng.choices(range(10, 99), k=n), 7) for n in lengths] + [np.array([50, 51])]).astype("<u2")
    (tmp_path / "a.bin").write_bytes(ids.tobytes())
    (tmp_path / "b.bin").write_bytes(b"")
    rows = sorted(document_lengths(spark, str(tmp_path), 7, block_tokens=10).collect(), key=lambda r: r["document"])
    assert [r["n_tokens"] for r in rows] == lengths + [2]
    assert [r["closed"] for r in rows] == [True] * len(lengths) + [False]
    assert all(b["start"] == a["start"] + a["n_tokens"] + 1 for a, b in zip(rows, rows[1:]))


def test_rarest_shingles_of_similar_sets_meet():
    rng = np.random.default_rng(7)
    pool = rng.integers(0, 1 << 63, 4000).astype(np.uint64) * np.uint64(2)
    counts = rng.integers(0, 50, 1 << RARITY_BITS)
    for size in (1, 2, 7, 40, 333):
        for _ in range(40):
            a = rng.choice(pool, size, replace=False)
            b = np.concatenate((a[: rng.integers(0, size + 1)], rng.choice(pool, rng.integers(1, 9))))
            if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)):
                assert len(np.intersect1d(rarest(np.unique(a), counts, 85), rarest(np.unique(b), counts, 85)))


def test_pages_of_one_template_are_not_compared(spark):
    rng = random.Random(12)
    template = sentence(rng, 300)  # most of every page, but none is 85 % alike
    texts = [template + " " + " ".join(f"own{i}x{k}" for k in range(80)) for i in range(300)]
    texts += [texts[5] + " end", texts[5] + " close"]
    found = {r["id"]: r["component_id"] for r in near_copies(table(spark, texts), width=3, percent=85, block_docs=20).collect()}
    assert found == {i: i for i in range(300)} | {300: 5, 301: 5}
    sets = sketches.shingle_sets(pa.array(texts, pa.string()), 3)
    rows = spark.createDataFrame([(i, s.tobytes()) for i, s in enumerate(sets)], "id long, shingles binary")
    left = _divided(rows.select("id", F.lit(0).alias("family"), F.lit(1).alias("weight")), rows, 85)
    assert {(r["id"], r["family"]) for r in left.collect()} == {(5, 5), (300, 5), (301, 5)}


def test_repeated_archive_records_are_answered_once_each(spark):
    rows = [(1, "response", 1), (1, "response", 1), (2, "revisit", 5), (2, "revisit", 5), (3, "revisit", 0)]
    records = spark.createDataFrame(rows, "record_id long, record_type string, t long").select(
        "record_id", "record_type", F.lit("a.example/").alias("url"), F.timestamp_seconds("t").alias("fetched_at"),
        F.create_map(F.lit("etag"), F.lit("A")).alias("headers"))
    found = sorted((r["record_id"], r["response_id"], r["outcome"]) for r in resolve_revisits(records).collect() if r["response_id"])
    assert found == [(2, 1, "resolved")] * 2 and resolve_revisits(records).count() == 3


def test_end_markers_in_a_text_can_be_ordinary_text():
    encoder = text_encoder(ranks())
    texts = pa.array(["a <|endoftext|> b", "c", None])
    ids, starts = encoder.encode(texts, markers=False)
    assert encoder.size not in ids.tolist() and starts[-1] == len(ids)
    assert encoder.encode(texts)[0].tolist().count(encoder.size) == 1


def test_personal_data_of_a_long_list_keeps_its_places(spark):
    text = " ".join(f"n{i}@mail.example {i:05d}" for i in range(1500))  # more matches than one run holds
    found = table(spark, [text]).select(personal_spans(F.col("text")).alias("s")).first()["s"]
    want = [(m.start(), m.end()) for m in re.finditer(r"n\d+@mail\.example", text)]
    assert [(s["start"], s["end"]) for s in found] == want


def test_stages_of_the_pipeline_run_in_turn(spark, tmp_path):
    rng = random.Random(11)
    good = [sentence(rng, rng.randint(20, 90)).capitalize() + "." for _ in range(60)]
    bad = [" ".join(w + "%%" for w in sentence(rng, 30).split()) for _ in range(25)]
    texts = good + bad + good[:5] + [None, ""]
    docs = table(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.where("doc_id < 85").select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    kept = good_quality(spark, docs, str(tmp_path))
    ids = {r["doc_id"] for r in kept.collect()}
    assert set(range(60)) <= ids and not ids & set(range(60, 85)) and kept.columns == docs.columns
    mixed = mixed_sources(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} <= set(range(len(texts)))
    pieces = packed_sequences(spark, docs, str(tmp_path))
    assert pieces.where("piece = 0").count() == len(texts)
    found = run(spark, str(tmp_path))
    left = {r["id"] for r in found.select("id").distinct().collect()}
    assert left and not left & set(range(60, 85)) and not {0, 85} <= left


def test_quality_is_learned_from_every_labelled_document(spark, monkeypatch):
    tables = {}

    def kept(df, job, store=quality.stored):
        tables[job] = store(df, job)
        return tables[job]

    monkeypatch.setattr(quality, "stored", kept)
    # short texts made up for the test
    docs = spark.range(20_500).selectExpr("id doc_id", "if(id % 2 = 0, 'A calm, plain sentence.', '$$ ## || $$') text")
    model = fit_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 2 = 0) quality"))
    assert tables["quality-labelled"].count() == 20_500
    low, high = (docs.where(f"doc_id = {i}").select(model.score(F.col("text"))).first()[0] for i in (1, 0))
    assert low < KEEP_SCORE < high


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_labels_meet_features_and_not_texts(spark, monkeypatch):
    plans = {}
    monkeypatch.setattr(quality, "stored", lambda df, job, store=quality.stored: plans.update({job: plan_of(df)}) or store(df, job))
    docs = spark.range(3_000).selectExpr("id doc_id", "concat('text ', id % 2900) text")
    fit_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 2) quality"))
    measured = plans["quality-labelled"]
    assert measured.index("Join") < measured.index("ArrowEvalPython")  # the join is above the features


def test_texts_stay_where_they_are(spark, tmp_path):
    docs = spark.range(3_000).selectExpr("id doc_id", "concat('text ', id % 2900) text", "string(id % 3) source")
    left = distinct_texts(spark, docs, str(tmp_path))
    assert plan_of(left).startswith("Union") and left.count() == 2_900  # only doubtful rows meet the dropped ones
    mixed = mixed_sources(spark, docs, str(tmp_path))
    assert plan_of(mixed).count("Join") == 1 and plan_of(mixed).count("<=>") == 1  # with one row per source
    want = {r["id"]: r["copies"] for r in mixing.plan_mix(docs).where("copies > 0").collect()}
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == want
