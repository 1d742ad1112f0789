"""Language-model score of whole texts over all their segmentations into subwords.

A text is a sequence of words and an end.  One vocabulary holds the pieces of an
existing subword vocabulary, the words of the training texts, and the end.
Whatever may begin a token shares one distribution, and whatever may follow inside
a word, its end included, another, so the probabilities of all tokens add up to
one.  A word may be put together in many ways.  No entry crosses a word, so the probability of a text, summed
over all segmentations, is the product of that of its words.  Each distinct word of the corpus is therefore walked once, and tasks
look up only the distinct words of their own part of the corpus.
"""

from __future__ import annotations

import base64
import functools
import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .tokens import text_encoder
from .words import bounded_slices, split_words

PART_BYTES = 32 << 20
LEAST = 0.1  # count of a piece that no training word needs
LN10 = math.log(10)


def _part_words(batches):
    """Per part of the corpus its texts as word codes, and a row for each distinct word.

    Frequent words get small codes, which compress well.
    """
    task, number = TaskContext.get().partitionId(), 0
    for part in bounded_slices(batches, "text", PART_BYTES):
        words = split_words(part.column("text"), lower=True)
        size = len(words.vocabulary)
        order = np.argsort(-np.bincount(words.codes, minlength=size), kind="stable")
        code = np.empty(size, np.int32)
        code[order] = np.arange(size, dtype=np.int32)
        codes = code[words.codes]
        train = np.repeat(part.column("train").to_numpy(zero_copy_only=False), np.diff(words.starts))
        counts = np.bincount(codes[train.astype(bool)], minlength=size)
        key = task << 32 | number
        number += 1
        rows, none = part.num_rows, pa.nulls
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(rows, key)), part.column("id"), part.column("train"),
             pa.array([codes[a:b].tobytes() for a, b in zip(words.starts[:-1], words.starts[1:])], pa.binary()),
             none(rows, pa.string()), none(rows, pa.int32()), none(rows, pa.int64())], names=_PART_NAMES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(size, key)), none(size, pa.int64()), none(size, pa.bool_()), none(size, pa.binary()),
             words.vocabulary.take(pa.array(order)).cast(pa.string()), pa.array(np.arange(size, dtype=np.int32)),
             pa.array(counts, pa.int64())], names=_PART_NAMES)


_PART_NAMES = ["part", "id", "train", "codes", "word", "code", "count"]
_PART_SCHEMA = "part long, id long, train boolean, codes binary, word string, code int, count long"


def _piece_counts(tokenizer: str):
    """(word, count) to how often the vocabulary's own segmentation uses each piece."""

    def run(batches):
        encoder = text_encoder(tokenizer)
        totals = np.zeros(encoder.size + 1)
        for batch in batches:
            # a word is written with the space before it
            ids, starts = encoder.encode(pa.array([" " + w for w in batch.column("word").to_pylist()], pa.string()))
            weights = np.repeat(batch.column("count").to_numpy().astype(float), np.diff(starts))
            totals += np.bincount(ids, weights, minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used])], names=["piece", "uses"])

    return run


@functools.lru_cache(maxsize=2)
def _pieces(tokenizer: str) -> list[str]:
    """The vocabulary's pieces by id; each character stands for one byte."""
    with open(tokenizer, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token).decode("latin-1") for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def marginal(word: str, automaton) -> float:
    """Natural logarithm of the probability of ``word`` over all its segmentations.

    ``automaton`` finds every piece in a string of bytes and yields its end,
    length and log probability; the recursion adds up all ways to reach each
    place.  Every single byte is a piece, so each place can be reached.
    """
    text = word.encode().decode("latin-1")
    reached = [0.0] + [-math.inf] * len(text)
    for end, (length, weight) in automaton.iter(text):
        new, old = reached[end + 1 - length] + weight, reached[end + 1]
        if old < new:
            old, new = new, old
        reached[end + 1] = old + math.log1p(math.exp(new - old)) if new > -math.inf else old
    return reached[-1]


def piece_automaton(pieces: list[str], weights: np.ndarray):
    """Finds all ``pieces`` in a text, with their lengths and log probabilities."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for piece, weight in zip(pieces, weights.tolist()):
        automaton.add_word(piece, (len(piece), weight))
    automaton.make_automaton()
    return automaton


def _either(pieces: float, whole: float) -> float:
    """Log10 of the sum of two probabilities, given as natural logarithms."""
    high, low = max(pieces, whole), min(pieces, whole)
    return (high + math.log1p(math.exp(low - high))) / LN10


def _word_scores(tokenizer: str, weights, entries: float, ending: float):
    def run(batches):
        automaton = piece_automaton(_pieces(tokenizer), weights.value)
        for batch in batches:
            scores = [_either(marginal(" " + w, automaton) + ending, math.log(n / entries) if n else -math.inf)
                      for w, n in zip(batch.column("word").to_pylist(), batch.column("count").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("count"), pa.array(scores)],
                                             names=["word", "count", "score"])

    return run


def _text_scores(end_score: float, tokens: int, distinct: int, trained: int):
    scale = math.log10(tokens + distinct + 1)

    def run(key, texts: pa.Table, words: pa.Table) -> pa.Table:
        codes = words.column("code").to_numpy()
        count, score = np.zeros(len(codes)), np.zeros(len(codes))
        count[codes], score[codes] = words.column("count").to_numpy(), words.column("score").to_numpy()
        base = np.log10(count + 1) - scale
        out = []
        for text in texts.column("codes").to_pylist():
            own = np.frombuffer(text, np.int32)
            out.append((len(own) + 1, int((count[own] > 0).sum()) + int(trained > 0),
                        base[own].sum() + math.log10(trained + 1) - scale, score[own].sum() + end_score))
        number, known, plain, full = zip(*out) if out else ((), (), (), ())
        return pa.table({"id": texts.column("id"), "train": texts.column("train"), "n_tokens": pa.array(number, pa.int64()),
                         "n_known": pa.array(known, pa.int64()), "base_score": pa.array(plain, pa.float64()),
                         "score": pa.array(full, pa.float64())})

    return run


def lattice_scores(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   train_col: str | None = None) -> DataFrame:
    """Score every text by a subword model learned from the rows where ``train_col`` is true.

    Without ``train_col`` all rows are learned from.  ``tokenizer`` is a file of
    byte-level BPE ranks, whose pieces are entries of the vocabulary, as are all training
    words.  An entry's probability is its share in the counts of its distribution: words
    by their number, pieces by the segmentation of words that occur once, which tell how
    often a new word comes up and how it is spelled.  Rows that repeat an id are texts of their own.
    Words are runs of characters other than ASCII white
    space, A-Z folded.  Returns ``(id, train, n_tokens, n_known, train_tokens,
    base_score, score)``: ``score`` is the log10 probability of the text,
    ``base_score`` that of a word model with one added to each count, and the end
    of a text counts as a token.  Null and empty texts are just their end.
    """
    train = F.coalesce(F.col(train_col), F.lit(False)) if train_col else F.lit(True)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), train.alias("train"), F.col(text_col).cast("string").alias("text"))
    parts = stored(rows.mapInArrow(_part_words, _PART_SCHEMA), "lattice-parts")
    texts = parts.where("codes is not null").select(F.col("part").alias("of"), "id", "train", "codes")
    words = parts.where("word is not null").select("part", "word", "code", "count")

    vocabulary = stored(words.groupBy("word").agg(F.sum("count").alias("count")), "lattice-words")
    totals = vocabulary.agg(F.sum("count").alias("tokens"), F.count_if(F.col("count") > 0).alias("distinct")).first()
    trained = texts.where("train").count()
    tokens = (totals["tokens"] or 0) + trained
    distinct = totals["distinct"] + int(trained > 0)

    once = vocabulary.where("count = 1")
    uses = once.mapInArrow(_piece_counts(tokenizer), "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
    counts = np.full(text_encoder(tokenizer).size + 1, LEAST)
    for row in uses.collect():  # at most one row per piece of the vocabulary
        counts[row["piece"]] += row["uses"]
    counts = counts[:-1]
    begins = np.array([piece.startswith(" ") for piece in _pieces(tokenizer)])
    number = vocabulary.agg(F.sum("count"), F.count_if(F.col("count") == 1)).first()
    entries = counts[begins].sum() + (number[0] or 0) + trained + LEAST
    inside = counts[~begins].sum() + number[1] + LEAST
    weights = np.log(counts / np.where(begins, entries, inside))

    shared = docs.sparkSession.sparkContext.broadcast(weights)
    scored = stored(vocabulary.mapInArrow(_word_scores(tokenizer, shared, float(entries), math.log((number[1] + LEAST) / inside)), "word string, count long, score double"), "lattice-scores")
    looked_up = words.drop("count").join(scored, "word").select("part", "code", "count", "score")
    score = _text_scores(math.log10((trained + LEAST) / entries), tokens, distinct, trained)
    schema = "id long, train boolean, n_tokens long, n_known long, base_score double, score double"
    spoken = texts.groupBy("of").cogroup(looked_up.groupBy("part")).applyInArrow(score, schema)
    return spoken.select("id", "train", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
