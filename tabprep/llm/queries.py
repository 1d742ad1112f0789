"""Ready-made jobs over the tables of one folder, each with the operator's production settings.

Every job takes the session and the folder that holds ``documents.parquet`` and
the other tables, and returns one row per document unless it says otherwise.
``TOKENIZER_DIR`` names the folder of vocabulary files on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .centroid_search import centroid_digests, cluster_vectors
from .conversation_trie import id_list_digests, prefix_trie
from .exact_copies import exact_copies, full_digest, outline
from .lattice import lattice_scores
from .mixing import plan_mix
from .near_copies import near_copies
from .outliers import COUNTS, statistical_outliers
from .packing import pack_documents
from .personal_data import BASE_KINDS, personal_spans
from .quality import KEEP_SCORE, fit_quality
from .storage import read_corpus
from .toxicity import fit_toxicity


def byte_ranks() -> str:
    """The byte-level BPE vocabulary that token counts and language-model scores use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _fold(id_col: str, folds: int) -> Column:
    """A document's fold for held-out checks, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens: one row per piece of a document with its place."""
    return pack_documents(read_corpus(spark, data_dir), byte_ranks()).withColumnRenamed("id", "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that has not seen the labels of fold 0."""
    docs, labels = read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    model = fit_quality(docs, labels.where(_fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a model that has not learned from fold 2 of 7."""
    docs = read_corpus(spark, data_dir).withColumn("learned", _fold("doc_id", 7) != 2)
    return lattice_scores(docs, byte_ranks(), train_col="learned").select(
        F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the smallest id stays."""
    found = near_copies(read_corpus(spark, data_dir), width=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents and each one's SHA-256; the largest id stays."""
    docs = read_corpus(spark, data_dir)
    prints = ["id", "length", "prefix"]
    digests = outline(docs).select(*prints, full_digest(F.col("text")).alias("text_sha256")).distinct()
    found, own = exact_copies(docs).alias("found"), digests.alias("own")
    # length and prefix tell texts without a digest apart, also where rows repeat an id or have none
    same = [F.col(f"found.{c}").eqNullSafe(F.col(f"own.{c}")) for c in prints]
    same.append(F.coalesce("digest", "text_sha256") == F.col("text_sha256"))
    return found.join(own, same).select(F.col("found.id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def document_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and its group's estimate accept it."""
    found = statistical_outliers(read_corpus(spark, data_dir)).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    return found.select(F.col("id").alias("doc_id"), *COUNTS, "base_failed", (~F.col("base_failed") & F.col("typical")).alias("kept"),
                        "distance")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with weights 5, 2, 1 and at most three epochs."""
    return plan_mix(read_corpus(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places of all accepted spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = read_corpus(spark, data_dir).select("doc_id", personal_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct conversation prefix with its totals, and a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    empty = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.join(id_list_digests(ends), "name", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("digest", empty).alias("ends_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster and distance, with the inertia of the cluster and of all."""
    members, centroids = cluster_vectors(read_corpus(spark, data_dir, "embeddings"))
    inertia = {r["cluster"]: r["inertia"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(centroid_digests(centroids))]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # one row per centroid, so it may be sent to every task
    return members.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the labels of fold 0."""
    docs, labels = read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(_fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
