"""Text quality from pairwise preferences (a Bradley-Terry model).

Each labelled good document is preferred to a labelled bad one.  A logistic loss
on the differences of their features gives every text a strength; the strength
below which the share of bad labels lies is the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import order_statistics, range_sizes, sorted_ranges
from .id_filter import rows_that_may_be_in
from .storage import stored
from .words import by_slices, byte_classes, split_words

MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LOWER, _UPPER, _DIGIT, _SPACE, _LINE, _OTHER = range(6)
CLASSES = np.full(256, _OTHER, np.uint8)
CLASSES[ord("a") : ord("z") + 1] = _LOWER
CLASSES[ord("A") : ord("Z") + 1] = _UPPER
CLASSES[ord("0") : ord("9") + 1] = _DIGIT
CLASSES[[ord(c) for c in " \t\r\f\v"]] = _SPACE
CLASSES[ord("\n")] = _LINE
CLASSES[[ord(c) for c in MARKS]] = _OTHER + 1 + np.arange(len(MARKS))
FEATURES = _OTHER + 1 + len(MARKS) + 3
KEEP_SCORE = 0.3


def text_features(texts: pa.Array) -> np.ndarray:
    """Square roots of the share of each character class (every punctuation mark is one), the
    share of distinct words, the mean word length and the length, all on comparable scales."""
    counts = byte_classes(texts, CLASSES).astype(float)
    words = split_words(texts)
    number = np.diff(words.starts)
    owner = np.repeat(np.arange(len(texts)), number)
    pairs = np.unique(owner * (len(words.vocabulary) + 1) + words.codes)
    distinct = np.bincount(pairs // (len(words.vocabulary) + 1), minlength=len(texts))
    total = np.maximum(counts.sum(axis=1), 1)
    letters = total - counts[:, _SPACE] - counts[:, _LINE]
    return np.column_stack([
        np.sqrt(counts / total[:, None]), distinct / np.maximum(number, 1) * np.log1p(number) / 5,
        np.log1p(letters / np.maximum(number, 1)), np.log1p(number) / 5])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    return by_slices(texts, lambda part: pa.array(list(text_features(part)), pa.list_(pa.float64())))


@dataclass(frozen=True)
class QualityModel:
    """A weight per feature and the strength at which a text is just good enough."""

    weights: tuple[float, ...]
    threshold: float

    def score(self, text: Column) -> Column:
        """A score from 0 to 1 for each text; ``KEEP_SCORE`` is the threshold.  Null is empty."""
        weights, shift = np.array(self.weights), np.log(KEEP_SCORE / (1 - KEEP_SCORE)) - self.threshold

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return by_slices(texts, lambda part: pa.array(
                1 / (1 + np.exp(-np.clip(text_features(part) @ weights + shift, -500, 500)))))

        return scored(F.coalesce(text.cast("string"), F.lit("")))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", pairs_each: int = 4, seed: int = 5) -> QualityModel:
    """Learn from documents labelled 1 (good) or 0 (bad).

    Every labelled document is used, and each of the more frequent label meets
    ``pairs_each`` documents of the other label.  Rows without a label or an id are left out; an id that labels repeat
    counts as good if any of them says so, and every row that repeats a document
    is learned from.  With one label only, or
    none, every text scores alike: just good enough.
    """
    named = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("good")).where(
        "id is not null and good in (0, 1)").groupBy("id").agg(F.max("good").alias("good"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # texts stay where they are: only features of documents that may be labelled meet the labels
    measured = rows_that_may_be_in(rows, named, "id").select("id", _features("text").alias("x"))
    known = stored(measured.join(named, "id").select("id", "good", "x"), "quality-labelled")
    sizes = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return QualityModel((0.0,) * FEATURES, 0.0)

    # places in a random order of each label, counted on from one range of it to the next
    ranged = sorted_ranges(known.withColumn("_order", F.xxhash64(F.lit(seed + 1), "id")), ["good", "_order", "id"])
    within = F.row_number().over(Window.partitionBy("good", "_part").orderBy("_order", "id"))
    placed = ranged.join(F.broadcast(range_sizes(ranged, ["good"], F.count("*"))), ["good", "_part"]).withColumn(
        "place", F.col("_before") + within - 1)
    good, bad = placed.where("good = 1"), placed.where("good = 0")
    turns = F.explode(F.sequence(F.lit(0), F.lit(pairs_each - 1))).alias("turn")
    many, few = (good, bad) if sizes[1] >= sizes[0] else (bad, good)
    fewer = min(sizes.values())
    met = many.select("x", "place", turns).select(
        "x", ((F.col("place") + F.col("turn") * (fewer // pairs_each + 1)) % fewer).alias("place"), "turn")
    pairs = met.join(few.select(F.col("x").alias("y"), "place"), "place")
    sign = 1.0 if sizes[1] >= sizes[0] else -1.0
    ahead = F.zip_with("x", "y", lambda a, b: (a - b) * F.lit(sign))
    # half of the differences are turned round, so that both outcomes occur
    won = (F.col("turn") % 2 == 0).cast("int")
    faced = F.when(won == 1, ahead).otherwise(F.transform(ahead, lambda v: -v))
    table = stored(pairs.select(array_to_vector(faced).alias("features"), won.cast("double").alias("label")), "quality-pairs")
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-4, maxIter=60).fit(table)
    weights = model.coefficients.toArray()

    terms = F.zip_with("x", F.lit([float(w) for w in weights]), lambda value, weight: value * weight)
    strengths = known.select(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term).alias("strength"))
    around = F.array(*[F.lit(rank) for rank in sorted({max(sizes[0] - 1, 0), sizes[0]})])
    threshold = order_statistics(strengths, [], {"strength": lambda total: around}).agg(F.avg("value")).first()[0]
    return QualityModel(tuple(float(w) for w in weights), float(threshold))
