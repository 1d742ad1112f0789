"""Documents whose statistics are unlike those of their language and source.

The minimum covariance determinant describes the tightest half or so of a group,
so outliers cannot hide by stretching the estimate.  Its concentration steps run
for all groups at once as aggregates over a small table of statistics: measure
every document's distance, keep the nearest part of each group, estimate again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import stored
from .words import bounded_slices, byte_classes, hash_runs, hash_strings, mix, split_words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 5
_LETTER, _SPACE, _SYMBOL, _TAIL = range(4)
CLASSES = np.zeros(256, np.uint8)
CLASSES[[ord(c) for c in " \t\n\v\f\r"]] = _SPACE
CLASSES[[ord(c) for c in "#*$%&|<>"]] = _SYMBOL
CLASSES[0x80:0xC0] = _TAIL  # bytes that continue a character
# Smallest spread that each transformed statistic is given, so that a group whose
# documents mostly agree in one of them does not reject everything else.
LEAST_SPREAD = (0.5, 0.15, 0.08, 0.12, 0.12)
MEDIAN_DISTANCE = 4.351  # of a normal vector with five parts


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Whole-text counts: words, characters in words, symbols ``#*$%&|<>``, lines with a word that
    equal an earlier line, and words inside five-word windows that occur twice or more."""
    number = len(texts)
    words = split_words(texts)
    classes = byte_classes(texts, CLASSES)

    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    coded = lines.flatten().dictionary_encode()
    filled = pc.match_substring_regex(coded.dictionary, r"[^\x20\t-\r]").to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(number), np.diff(lines.offsets.to_numpy()))
    codes = coded.indices.to_numpy(zero_copy_only=False)
    owner, codes = owner[filled[codes]], codes[filled[codes]]
    first = np.unique(owner * np.int64(len(filled)) + codes) // max(len(filled), 1)
    dup_lines = np.bincount(owner, minlength=number) - np.bincount(first, minlength=number)

    repeated = np.zeros(number, np.int64)
    sizes = np.diff(words.starts)
    if len(words.codes) >= WINDOW:
        owner = np.repeat(np.arange(number), sizes)
        runs = hash_runs(hash_strings(words.vocabulary)[words.codes], WINDOW)
        inside = np.flatnonzero(owner[: len(runs)] == owner[WINDOW - 1 :])
        keys = mix(runs[inside] + mix(owner[inside].astype(np.uint64)))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(order), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        edges = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(edges, inside[again], 1)
        np.subtract.at(edges, inside[again] + WINDOW, 1)
        repeated = np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=number)
    return {"n_words": sizes, "word_chars": classes[:, _LETTER] + classes[:, _SYMBOL],
            "n_symbols": classes[:, _SYMBOL], "n_dup_lines": dup_lines, "n_repeat_words": repeated}


def _count(batches):
    for part in bounded_slices(batches, "text"):
        counts = text_counts(part.column("text"))
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in ("id", "lang", "source")), *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
            names=["id", "lang", "source", *COUNTS])


def _vector():
    """Logarithms of the lengths and square roots of the shares, which spread evenly."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return F.array(F.log1p("n_words"), F.log1p(F.col("word_chars") / words),
                   F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
                   F.sqrt(F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _inverse(rows: pd.Series) -> pd.Series:
    """Inverse covariance from mean values and mean products, with the least spread added."""
    size = len(LEAST_SPREAD)

    def one(row):
        mean, products = np.asarray(row[:size], float), np.asarray(row[size:], float)
        spread = products.reshape(size, size) - np.outer(mean, mean)
        return np.linalg.inv(spread + np.diag(np.square(LEAST_SPREAD))).ravel()

    return pd.Series([one(row) for row in rows])


def _distance(size: int):
    """Squared Mahalanobis distance of ``x`` from ``mean`` by ``inverse``."""
    apart = [F.col("x")[i] - F.col("mean")[i] for i in range(size)]
    return sum(F.col("inverse")[i * size + j] * apart[i] * apart[j] for i in range(size) for j in range(size))


def _blended(rows: DataFrame, values: list[Column], weight: float) -> DataFrame:
    """``(group, found)``: the ``values`` of each group, drawn towards those of its language.

    A language's values count as much as ``weight`` documents of the group, and
    those of all documents as much within the language.  Rows whose ``x`` is null do
    not count; a group of such rows takes its language's values.
    """
    levels = stored(rows.rollup("family", "group").agg(F.count("x").alias("n"), F.array(*values).alias("v")), "outlier-levels")
    drawn = F.zip_with("v", "wider", lambda own, wider: (F.coalesce(own, F.lit(0.0)) * F.col("n") + wider * weight) / (F.col("n") + weight))
    whole = levels.where("family IS NULL").select(F.col("v").alias("wider"))  # one row
    families = levels.where("family IS NOT NULL AND group IS NULL").crossJoin(whole).select("family", drawn.alias("wider"))
    # stored, so that Spark sees the size of a table with a row per group and need not deal out documents by group
    return stored(levels.where("group IS NOT NULL").join(families, "family").select("group", drawn.alias("found")), "outlier-groups")


def statistical_outliers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         source_col: str = "source", share: float = 0.75, steps: int = 4, weight: float = 50.0,
                         cut: float = 72.0) -> DataFrame:
    """Count each text's statistics and reject those far from their group's.

    A group is a language and a source; null is a value of its own.  Estimates of
    a group are blended with those of its language, which count like ``weight``
    documents, so small groups lean on their language and large ones on
    themselves.  Starting from medians, ``steps`` concentration steps keep about the
    nearest ``share`` of each group.  Distances are scaled to the median that
    normal data would have, and a document is typical if its own is at most
    ``cut``.  Returns ``(id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, distance, typical)``, one row per input row.  Texts without
    words (null, empty, blank) have no distance and are not typical.
    """
    size = len(LEAST_SPREAD)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(lang_col).cast("string").alias("lang"),
                       F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    family = F.xxhash64(F.col("lang").isNull(), "lang")
    group = F.xxhash64(F.col("lang").isNull(), "lang", F.col("source").isNull(), "source")
    table = stored(rows.mapInArrow(_count, schema).select("id", *COUNTS, family.alias("family"), group.alias("group"), _vector().alias("x")),
                   "outlier-counts")
    spoken = table.where("n_words > 0").select("family", "group", "x")
    parts = [F.col("x")[i] for i in range(size)]
    products = [a * b for a in parts for b in parts]

    def measured(fits: DataFrame) -> DataFrame:
        return spoken.join(fits, "group").select("family", "group", "x", _distance(size).alias("distance"))

    plain = [1 / LEAST_SPREAD[i] ** 2 if i == j else 0.0 for i in range(size) for j in range(size)]
    medians = _blended(spoken, [F.percentile_approx(part, 0.5, 1000) for part in parts], weight)
    fits = medians.select("group", F.col("found").alias("mean"), F.array(*map(F.lit, plain)).alias("inverse"))
    for _ in range(steps):
        near = _blended(measured(fits), [F.percentile_approx("distance", share, 1000)], weight)
        kept = measured(fits).join(near, "group").withColumn("x", F.when(F.col("distance") <= F.col("found")[0], F.col("x")))
        moments = _blended(kept, [F.avg(v) for v in parts + products], weight)
        fits = stored(moments.select("group", F.slice("found", 1, size).alias("mean"), _inverse("found").alias("inverse")), "outlier-fits")
    middle = _blended(measured(fits), [F.percentile_approx("distance", 0.5, 1000)], weight)
    scale = F.greatest(F.col("found")[0] / MEDIAN_DISTANCE, F.lit(0.05))
    final = stored(fits.join(middle, "group").select("group", "mean", "inverse", scale.alias("scale")), "outlier-scales")
    distance = F.when(F.col("n_words") > 0, _distance(size) / F.col("scale"))
    return table.join(final, "group", "left").select("id", *COUNTS, distance.alias("distance")).withColumn(
        "typical", F.coalesce(F.col("distance") <= cut, F.lit(False)))
