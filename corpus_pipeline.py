"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor left and the folder
with the other tables.  Stages are written as Parquet and read again, so a lost
executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.exact_copies import exact_copies
from tabprep.llm.id_filter import parted_by_ids
from tabprep.llm.mixing import take_mix
from tabprep.llm.near_copies import near_copies
from tabprep.llm.packing import pack_documents
from tabprep.llm.quality import KEEP_SCORE, fit_quality
from tabprep.llm.queries import byte_ranks
from tabprep.llm.storage import read_corpus, stored


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_row`` of its own for each document, in the order of ``doc_id``.

    That is the id itself, unless rows share an id or have none: then different
    texts are different documents, and equal rows are one.
    """
    if not docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count():
        return docs.withColumn("_row", F.col("doc_id"))
    ordered = docs.dropDuplicates(["doc_id", "text"]).orderBy("doc_id", F.xxhash64("text"))
    return stored(ordered.withColumn("_row", F.monotonically_increasing_id()), "pipeline-rows")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose number is not in ``dropped (id)``; most of them are never moved."""
    ids = stored(dropped.select(F.col("id").alias("_row")), "pipeline-dropped")
    doubtful, kept = parted_by_ids(rows, ids, "_row")
    return kept.unionByName(doubtful.join(ids, "_row", "left_anti")).drop("_row")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the preference model finds worse than its threshold."""
    model = fit_quality(docs, read_corpus(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= KEEP_SCORE)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = _numbered(docs)
    return _without(rows, exact_copies(rows, "_row").where("id <> keep_id"))


def distinct_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, 80 %)."""
    rows = _numbered(docs)
    return _without(rows, near_copies(rows, "_row").where("id <> component_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return take_mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 1024 tokens."""
    return pack_documents(docs, byte_ranks())


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_content),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
