"""Documents and their token counts in flat token files that have no index.

A flat file is nothing but fixed-width token ids; an end-of-document id closes
each document.  Files are looked at block by block: array searches find the end
ids of a block, and a running sum over the blocks' summaries carries the length
of a document that began in an earlier block to the one where it ends.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import shuffle_width, stored

BLOCK_TOKENS = 1 << 20


def _open(path: str):
    """Open a file, on any store that Arrow knows, so that parts of it can be read."""
    scheme, host, place = re.fullmatch(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(//[^/]*)?(/.*)", path).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem().open_input_file(place)
    # Arrow has one name for the S3 schemes of Hadoop
    store, base = fs.FileSystem.from_uri(f"{re.sub('^s3[an]$', 's3', scheme)}:{host or '//'}/")
    return store.open_input_file(base.rstrip("/") + place)


def _ends(end_id: int, dtype: str, block_tokens: int):
    """Rows of ``(path, block)`` to ``(path, block, size, ends)``: the places of end ids in each block."""
    width = np.dtype(dtype).itemsize

    def run(batches):
        for batch in batches:
            for path, block in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()):
                with _open(path) as file:
                    content = file.read_at(block_tokens * width, block * block_tokens * width)
                ids = np.frombuffer(content, np.dtype(dtype))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block], pa.int64()), pa.array([len(ids)], pa.int64()),
                     pa.array([np.flatnonzero(ids == end_id)], pa.list_(pa.int64()))],
                    names=["path", "block", "size", "ends"])

    return run


def document_lengths(spark: SparkSession, path: str, end_id: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Find every document of the token files under ``path``.

    Returns ``(path, document, start, n_tokens, closed)``: the document's number
    in its file from 0, its first token's place, and its length without the end
    id.  An end id right after another closes an empty document.  Tokens after
    the last end id are a document that is not ``closed``.  Empty files have no
    documents.  Every block is read on its own, so files may have any size; they
    must lie on a store that Arrow opens (shared folders, HDFS, S3, GCS or ABFS).
    """
    size = block_tokens * np.dtype(dtype).itemsize
    # without the column of contents Spark only lists the files
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / size))).alias("block"))
    dealt = ranges.repartition(shuffle_width(spark), "path", "block")
    blocks = stored(dealt.mapInArrow(_ends(end_id, dtype, block_tokens), "path string, block long, size long, ends array<long>"), "token-blocks")
    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # prefix scan over one summary per block: tokens and documents before it, and where the open document began
    summary = blocks.select("path", "block", "size", F.size("ends").alias("number"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    based = summary.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0)))
    scanned = based.select(
        "path", "block", "base", F.coalesce(F.sum("number").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.last(F.col("base") + F.col("last") + 1, ignorenulls=True).over(before), F.lit(0)).alias("opened"),
        F.lead("block").over(order).isNull().alias("final"))
    placed = blocks.join(scanned, ["path", "block"])
    ends = F.transform("ends", lambda e: e + F.col("base"))
    starts = F.concat(F.array("opened"), F.transform(ends, lambda e: e + 1))
    tail = F.when(F.col("final"), F.array(F.col("base") + F.col("size"))).otherwise(F.array().cast("array<long>"))
    found = placed.select("path", "earlier", F.size("ends").alias("closed"), F.posexplode(F.arrays_zip(
        F.slice(starts, F.lit(1), F.size("ends") + F.size(tail)).alias("start"), F.concat(ends, tail).alias("end"))).alias("nth", "span"))
    return found.select("path", (F.col("earlier") + F.col("nth")).alias("document"), F.col("span")["start"].alias("start"),
                        (F.col("span")["end"] - F.col("span")["start"]).alias("n_tokens"),
                        (F.col("nth") < F.col("closed")).alias("closed")).where("closed or n_tokens > 0")
