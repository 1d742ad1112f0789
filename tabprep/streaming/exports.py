"""Raw export lines that arrive in pieces, in any order, read by their files' headers.

A file's header is its line with the smallest number, so each new piece may
change it.  Every micro-batch stores its lines, reads them by the headers known
by then, and reads a file's earlier lines again if its header has changed; in a
random order that happens about as often as the logarithm of the number of
batches.  Readers of the result keep only what was read by the final headers.

The three tables only grow.  A batch that is repeated after a failure adds rows
that are there already, which readers drop, and headers are added last, so a
half-finished batch is done again in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.ingest import VALID_COLUMNS
from ..session import run_dir
from ..sources.csv_lines import first_lines, invalid_lines, read_fields, split_lines, valid_passengers
from ..sources.tables import MANIFEST_LINES_SCHEMA, table_path
from .arrivals import run_available, table_stream

HEADER_SCHEMA = "file_name string, first struct<line_no: int, header: string>"


class ExportStore:
    """The tables ``lines``, ``parsed`` and ``headers`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._add(spark.createDataFrame([], HEADER_SCHEMA), "headers")

    def _add(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("append").parquet(f"{self.path}/{name}")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def headers(self) -> DataFrame:
        """The header of each file by all lines so far."""
        return self._table("headers").groupBy("file_name").agg(F.min("first").alias("first"))

    def add(self, lines: DataFrame, batch: int) -> None:
        """Take in one micro-batch of lines."""
        lines = lines.persist()
        self._add(lines, "lines")
        before = self.headers().withColumnRenamed("first", "before")
        found = first_lines(lines).join(before, "file_name", "left").select(
            "file_name", F.least("first", "before").alias("first"), "before").persist()
        headers = found.select("file_name", "first.header")
        changed = found.where("before.header <> first.header").select("file_name")
        again = self._table("lines").join(changed, "file_name", "left_semi")
        kept = lines.join(changed, "file_name", "left_anti")
        self._add(read_fields(split_lines(kept.unionByName(again)), headers), "parsed")
        self._add(found.select("file_name", "first"), "headers")
        found.unpersist()
        lines.unpersist()

    def _current(self) -> DataFrame:
        headers = self.headers().select("file_name", "first.header")
        return self._table("parsed").join(headers, ["file_name", "header"])

    def passengers(self) -> DataFrame:
        """One typed row per PassengerId of all lines so far."""
        return valid_passengers(self._current()).select(*VALID_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Every invalid line so far, once, with the reason."""
        return invalid_lines(self._current().where("reason IS NOT NULL").dropDuplicates(["line_id"]))


def read_exports(spark: SparkSession, source_dir: str, path: str, max_files: int | None = None,
                 stop_after_batches: int | None = None) -> ExportStore:
    """Take in the Parquet files of lines under ``source_dir`` that ``path`` does not hold yet."""
    store = ExportStore(spark, path)
    lines = table_stream(spark, MANIFEST_LINES_SCHEMA, source_dir, max_files=max_files)
    run_available(lines.writeStream.foreachBatch(store.add), f"{path}/checkpoint", stop_after_batches)
    return store


def stream_read_exports(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Typed passengers of ``manifest_lines``, read as a stream; invalid lines are written to ``quarantine``."""
    store = read_exports(spark, table_path(data_dir, "manifest_lines"), path or run_dir(spark, "stream_read_exports"))
    store.quarantine().write.parquet(run_dir(spark, "stream_read_exports-quarantine"))
    return store.passengers()
