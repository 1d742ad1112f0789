"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full text.

Each step looks closer at fewer documents.  Only documents whose length and
prefix hash occur more than once have their whole text folded and hashed, and no
text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .id_filter import rows_that_may_be_in
from .storage import join_in_slices, stored

PREFIX_CHARS = 200
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; null is empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, UPPER.lower())


def full_digest(text: Column) -> Column:
    """SHA-256 of the folded text in UTF-8, in lower-case hexadecimal."""
    return F.sha2(folded(text).cast("binary"), 256)


def outline(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, length, prefix, text)``: length in bytes and the hash of the first characters."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).select(
        "id", F.octet_length("text").alias("length"), F.xxhash64(folded(F.substring("text", 1, PREFIX_CHARS))).alias("prefix"), "text")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the copies of each text, equal but for the case of A-Z.

    Returns ``(id, keep_id, group_size, kept, length, prefix, digest)``, one row per
    input row: the largest id of the group stays.  ``digest`` is null where length
    and prefix already tell the text from all others.  Null and empty texts are
    equal.  If rows repeat an id within a group, all rows of the largest id count
    in ``group_size`` and one of them is kept.  A null id is smaller than any other.
    """
    rows = outline(docs, id_col, text_col)
    prints = stored(rows.drop("text"), "copy-prints")

    same_length = prints.groupBy("length").agg(F.count("*").alias("n")).where("n > 1").select("length")
    same_prefix = stored(
        prints.join(same_length, "length", "left_semi").groupBy("length", "prefix")
        .agg(F.count("*").alias("n")).where("n > 1").select("length", "prefix", F.xxhash64("length", "prefix").alias("key")),
        "copy-prefixes")
    single = prints.join(same_prefix, ["length", "prefix"], "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        "length", "prefix", F.lit(None).cast("string").alias("digest"))

    close = rows_that_may_be_in(rows.withColumn("key", F.xxhash64("length", "prefix")), same_prefix, "key")
    whole = close.select("id", "length", "prefix", full_digest(F.col("text")).alias("digest")).join(
        same_prefix.drop("key"), ["length", "prefix"], "left_semi")
    per_id = stored(whole.groupBy("digest", "length", "prefix", "id").agg(F.count("*").alias("rows")), "copy-digests")
    groups = per_id.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("rows").alias("group_size"))
    grouped = join_in_slices(per_id, groups, "digest", "id").select(
        "id", "keep_id", "group_size", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("nth"), "length", "prefix", "digest")
    return single.union(grouped.select(
        "id", "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
        "length", "prefix", "digest"))
