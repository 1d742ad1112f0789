"""A bounded set of ids that a scan can test rows against, without moving their texts.

The ids are hashed to a bitmap of fixed size, so the broadcast never grows with
the data.  A row outside the set passes with a small chance (the share of ones),
hence callers still join on the id; but the texts of most other rows are never
shuffled or looked at.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_BITS = 32768
PAGES = 1024


def filter_place(column: str) -> Column:
    """The bit of the bitmap that stands for an id."""
    return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(PAGES * PAGE_BITS))


def id_bitmap(ids: DataFrame, column: str) -> Broadcast:
    """``ids`` as a broadcast bitmap of ``PAGES * PAGE_BITS`` bits (4 MB), whatever their number."""
    pages = (ids.select(filter_place(column).alias("place"))
             .groupBy(F.shiftright("place", 15).cast("int").alias("page"))
             .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(PAGE_BITS - 1)).alias("bits")).collect())
    bits = np.zeros((PAGES, PAGE_BITS // 8), np.uint8)
    for row in pages:
        bits[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return ids.sparkSession.sparkContext.broadcast(bits.ravel())


def marked(bitmap: Broadcast, places: np.ndarray) -> np.ndarray:
    """Whether the bit of each place is set."""
    return (bitmap.value[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def parted_by_ids(docs: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose ``column`` may be among ``ids``, and those whose ``column`` surely is not."""
    bitmap = id_bitmap(ids, column)

    @F.pandas_udf("boolean")
    def passes(places: pd.Series) -> pd.Series:
        return pd.Series(marked(bitmap, places.to_numpy(np.int64)))

    found = passes(filter_place(column))
    return docs.where(found), docs.where(~found)


def rows_that_may_be_in(docs: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows of ``docs`` whose ``column`` is among ``ids``, and a few others."""
    return parted_by_ids(docs, ids, column)[0]
