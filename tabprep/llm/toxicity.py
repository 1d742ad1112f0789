"""Toxic texts by weak supervision.

Many voters, each a word beginning from a lexicon or a pattern, say whether a text
looks toxic.  A generative model of their votes estimates how reliable each voter
is and which ones go together; its posterior labels then train a linear
classifier over a wider vocabulary, which scores every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sketches import shingle_sets
from .storage import stored
from .words import bounded_slices, by_slices, split_words

STARTS = (3, 4, 5, 6, 8)  # letters of a word that may give it away
# Spellings that are common in insults whatever the words: a masked word, repeated marks, a shouted address.
PATTERNS = (r"\b\pL+[*@#$]{2,}\pL*", r"[!?]{3,}", r"\b(YOU|DU|TU|VOUS|USTED)\b")


def word_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Distinct (text, word beginning) pairs, the beginnings as places in the returned list.

    Words are in lower case, from their first letter to their last; one
    that is too short for a beginning of some length has none of that length.
    """
    words = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"^\PL+|\PL+$", "")
    lengths = pc.utf8_length(plain).to_numpy(zero_copy_only=False)
    cut = [pc.if_else(pa.array(lengths >= n), pc.utf8_slice_codeunits(plain, 0, n), None) for n in STARTS]
    coded = pa.concat_arrays([c.cast(pa.string()) for c in cut]).dictionary_encode()
    places = pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False).reshape(len(STARTS), -1).astype(np.int64)
    size = len(words.vocabulary)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(words.starts))
    distinct = np.unique(owner * max(size, 1) + words.codes)
    owner, codes = distinct // max(size, 1), distinct % max(size, 1)
    found = places[:, codes]
    pairs = np.unique((owner * (len(coded.dictionary) + 1) + found)[found >= 0])
    return pairs // (len(coded.dictionary) + 1), pairs % (len(coded.dictionary) + 1), coded.dictionary


@F.arrow_udf(T.LongType())
def _least_shingle(texts: pa.Array) -> pa.Array:
    """The least hash of each text's five-word runs, which near copies mostly share; 0 without words."""
    return by_slices(texts, lambda part: pa.array(
        [int(s[0].view(np.int64)) if len(s) else 0 for s in shingle_sets(part, 5)], pa.int64()))


def _start_counts(batches):
    """(text, toxic) batches to how many texts of either label have a word beginning."""
    for part in bounded_slices(batches, "text"):
        owner, place, starts = word_starts(part.column("text"))
        toxic = part.column("toxic").to_numpy(zero_copy_only=False)[owner].astype(bool)
        counts = [np.bincount(place[toxic == label], minlength=len(starts)) for label in (True, False)]
        yield pa.RecordBatch.from_arrays([starts.cast(pa.string()), *map(pa.array, counts)], names=["start", "toxic", "clean"])


def _present(texts: pa.Array, lexicon: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs: the beginnings in ``lexicon``, then the patterns."""
    owner, place, starts = word_starts(texts)
    known = pc.fill_null(pc.index_in(starts.cast(pa.string()), value_set=lexicon), -1).to_numpy(zero_copy_only=False)
    feature = known[place] if len(place) else np.zeros(0, np.int64)
    owner, feature = owner[feature >= 0], feature[feature >= 0]
    filled = pc.fill_null(texts, "")
    seen = [np.flatnonzero(pc.match_substring_regex(filled, p).to_numpy(zero_copy_only=False)) for p in PATTERNS]
    return (np.concatenate([owner, *seen]).astype(np.int64),
            np.concatenate([feature, *[np.full(len(s), len(lexicon) + i) for i, s in enumerate(seen)]]).astype(np.int64))


@dataclass(frozen=True)
class LabelModel:
    """How often each voter fires on clean texts and on each kind of toxic text, and the kinds' shares.

    Voters that fire together make a kind, for instance texts full of the insults of
    one language, and votes are independent only within a kind.  Row 0 is clean.
    """

    rates: np.ndarray
    shares: np.ndarray

    def kinds(self, votes: np.ndarray) -> np.ndarray:
        """Probability of each row of ``rates`` for each text, given its votes."""
        strength = votes @ (np.log(self.rates) - np.log1p(-self.rates)).T + np.log1p(-self.rates).sum(axis=1) + np.log(self.shares)
        odds = np.exp(strength - strength.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic, given its votes."""
        return 1 - self.kinds(votes)[:, 0]


def voter_kinds(votes: np.ndarray, most: int = 8) -> np.ndarray:
    """A kind from 1 for each voter: those that fire with the busiest voter left over, several times as often as by chance, join it."""
    together, number = votes.T @ votes, len(votes)
    fired = np.maximum(together.diagonal(), 1)
    related = together > np.maximum(5 * np.outer(fired, fired) / number, 0.02 * np.minimum.outer(fired, fired))
    kinds = np.zeros(votes.shape[1], np.int64)
    for kind in range(1, most + 1):
        left = np.flatnonzero(kinds == 0)
        if len(left):
            first = left[np.argmax(fired[left])]
            kinds[left[related[first, left] | (left == first)]] = kind
    kinds[kinds == 0] = most
    return kinds


def fit_label_model(votes: np.ndarray, lexicon: int, rounds: int = 25) -> LabelModel:
    """Expectation maximisation over 0/1 ``votes`` (texts by voters), without any label.

    The first ``lexicon`` voters are taken to mean toxic at first; how far that and
    the other voters can be trusted follows from their agreement.
    """
    kinds = voter_kinds(votes[:, :lexicon])
    member = np.equal.outer(kinds, np.arange(1, kinds.max() + 1)).astype(float)
    heard = votes[:, :lexicon] @ member
    loud = 2 * heard > member.sum(axis=0)  # some texts hold most voters of a kind, others only one or two
    part = 0.9 * heard / np.maximum(heard.sum(axis=1, keepdims=True), 1)
    guess = np.column_stack([np.where(heard.any(axis=1), 0.1, 1), part * loud, part * ~loud])
    for _ in range(rounds):
        number = guess.sum(axis=0)
        model = LabelModel((guess.T @ votes + 0.02) / (number[:, None] + 1), (number + 0.1) / (number + 0.1).sum())
        guess = model.kinds(votes)
    return model


@dataclass(frozen=True)
class ToxicityModel:
    """Word beginnings with a weight each, then the patterns' weights, and what a text without any of them gets."""

    lexicon: tuple[str, ...]
    weights: tuple[float, ...]
    base: float

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that each text is toxic; a null text is empty."""
        lexicon, weights, base = pa.array(self.lexicon, pa.string()), np.array(self.weights), self.base

        def strengths(part: pa.Array) -> pa.Array:
            owner, feature = _present(part, lexicon)
            total = base + np.bincount(owner, weights[feature], minlength=len(part))
            return pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return by_slices(texts, strengths)

        return scored(F.coalesce(text.cast("string"), F.lit("")))


def _chosen(counts: DataFrame, toxic: int, clean: int, number: int) -> list[str]:
    """Up to ``number`` beginnings that toxic texts have more often than chance explains, none of which begins another.

    Chance is what the best of all beginnings would reach if labels meant nothing
    (the Chernoff bound of their number of toxic texts, times the number of beginnings).
    """
    seen, share = F.col("toxic") + F.col("clean"), toxic / (toxic + clean)
    part = F.col("toxic") / seen
    apart = part * F.log(part / share) + F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - share))).otherwise(0.0)
    held = stored(counts, "toxicity-starts")
    by_chance = float(np.log(max(held.count(), 1)))
    ranked = held.select("start", (seen * apart).alias("evidence"), part.alias("part")).where(
        (F.col("part") > max(0.5, 2 * share)) & (F.col("evidence") > by_chance)).orderBy(
        F.desc("evidence"), F.desc(F.length("start")), "start").limit(20 * number).collect()
    lexicon: list[str] = []
    for row in ranked:
        if len(lexicon) < number and not any(row["start"].startswith(s) or s.startswith(row["start"]) for s in lexicon):
            lexicon.append(row["start"])
    return lexicon


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 max_labelled: int = 20_000, voters: int = 64, vocabulary: int = 192, seed: int = 7) -> ToxicityModel:
    """Learn from documents labelled 1 (toxic) or 0.

    At most ``max_labelled`` labelled documents, chosen by a seeded hash of the id, are
    used.  Their labels only choose the lexicon: its first ``voters`` entries vote
    together with the patterns, and the classifier learns from the posterior of
    their votes over all ``vocabulary`` entries.  Rows without a label or an id are left
    out; an id that labels repeat counts as toxic if any of them says so.  Copies and
    most near copies count once, lest all their words look telling.  Without both
    labels every text scores 0.
    """
    named = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic")).where(
        "id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    chosen = named.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(max_labelled)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # the sample is bounded, so it may be sent to every task
    texts = rows.join(F.broadcast(chosen), "id").withColumn("mark", _least_shingle(F.coalesce("text", F.lit(""))))
    sample = stored(texts.groupBy("toxic", "mark").agg(F.min_by("text", F.struct("id", "text")).alias("text")).drop("mark"), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    counts = sample.mapInArrow(_start_counts, "start string, toxic long, clean long").groupBy("start").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lexicon = _chosen(counts, sizes.get(1, 0), sizes.get(0, 0), vocabulary) if len(sizes) == 2 else []
    if not lexicon:
        return ToxicityModel((), (0.0,) * len(PATTERNS), -500.0)

    known, width = pa.array(lexicon, pa.string()), len(lexicon) + len(PATTERNS)
    voting = np.r_[: min(voters, len(lexicon)), len(lexicon) : width]

    def rows_of(part: pa.Array) -> pa.Array:
        owner, feature = _present(part, known)
        table = np.zeros((len(part), width))
        table[owner, feature] = 1
        return pa.array(list(table), pa.list_(pa.float64()))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return by_slices(texts, rows_of)

    table = stored(sample.select(features(F.coalesce("text", F.lit(""))).alias("x")), "toxicity-features")
    votes = np.array([r["x"] for r in table.collect()])[:, voting]  # at most max_labelled rows
    model = fit_label_model(votes, min(voters, len(lexicon)))

    @F.arrow_udf("double")
    def posterior(x: pa.Array) -> pa.Array:
        return pa.array(model.posterior(x.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)[:, voting]))

    judged = stored(table.withColumn("p", posterior("x")), "toxicity-posterior")
    outcome = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")),
                                F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight"))))
    weighted = judged.select(array_to_vector("x").alias("features"), outcome.alias("o")).select("features", "o.*").where("weight > 0.001")
    fitted = LogisticRegression(weightCol="weight", standardization=False, regParam=1e-6, maxIter=100).fit(weighted)
    return ToxicityModel(tuple(lexicon), tuple(float(w) for w in fitted.coefficients.toArray()), float(fitted.intercept))
