"""Structured Streaming: apply saved fitted state to passengers as they arrive.

The stream never refits.  Saved statistics are static tables joined to each
micro-batch; everything else is a projection, so the plans are the batch
transforms themselves.  Later copies of a PassengerId are dropped by a
checkpointed de-duplication state; the Parquet file sink commits each batch
exactly once, so a stop and a restart from the checkpoint yield every row
once.
"""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ..operators import forest as rf
from ..plans import crossval, pooled
from ..plans.fitted import FittedPreprocessing, fit_preprocessing
from ..session import run_dir
from ..sources.tables import KEY, LABEL, TEST_SCHEMA, table_path

# State provider for de-duplication: RocksDB keeps large key sets off the JVM heap.
STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def arrivals(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
             max_files: int | None = None) -> DataFrame:
    """Unlabelled passengers read as a stream of Parquet files, with an explicit schema.

    ``source_dir`` is a folder of files or one file.
    """
    return table_stream(spark, TEST_SCHEMA, source_dir, pattern, max_files)


def table_stream(spark: SparkSession, schema: StructType, source_dir: str, pattern: str = "*.parquet",
                 max_files: int | None = None) -> DataFrame:
    """A folder of Parquet files, or one file, as a stream of rows of ``schema``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # as a pattern that matches only itself, the path may also be a single file
    path = source_dir.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_to_sink(stream: DataFrame, out_dir: str, checkpoint: str,
                stop_after_batches: int | None = None):
    """Write to an exactly-once Parquet sink and process what is available.

    With ``stop_after_batches`` the query is stopped early (as a crash or an
    operator would); rerunning with the same checkpoint resumes where it left.
    """
    return run_available(stream.writeStream.format("parquet").option("path", out_dir), checkpoint, stop_after_batches)


def run_available(writer: DataStreamWriter, checkpoint: str, stop_after_batches: int | None = None):
    """Process what is available now, keeping progress in ``checkpoint``; may stop early."""
    query = writer.outputMode("append").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if stop_after_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and len(query.recentProgress) < stop_after_batches:
            time.sleep(0.1)
        query.stop()
    return query


_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    """Prefer RocksDB state unless the session already chose a provider."""
    if spark.conf.get(_PROVIDER_KEY, _DEFAULT_PROVIDER) == _DEFAULT_PROVIDER:
        spark.conf.set(_PROVIDER_KEY, STATE_PROVIDER)


def fitted_transform_stream(spark: SparkSession, model_path: str, source_dir: str,
                            pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Long feature rows of arriving passengers under the saved fitted preprocessing."""
    model = FittedPreprocessing.load(model_path)
    rows = arrivals(spark, source_dir, pattern, max_files).dropDuplicates([KEY])
    rows = rows.withColumn("split", F.lit("test")).withColumn(LABEL, F.lit(None).cast("int"))
    return model.to_long(model.transform_test(rows)).select(KEY, "position", "feature", "value")


def stream_fitted_transform(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Fit and save the train-fitted preprocessing once, then transform the test
    passengers read as a stream; returns the sink's final rows."""
    _use_rocksdb(spark)
    work = work or run_dir(spark, "stream_fitted_transform")
    rows = pooled.load_rows(spark, data_dir)
    fitted, _ = fit_preprocessing(rows, pooled.title_groups(spark, data_dir))
    fitted.save(f"{work}/model")
    stream = fitted_transform_stream(spark, f"{work}/model", table_path(data_dir, "passenger_test"))
    run_to_sink(stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


class ScoringState:
    """Saved batch state for scoring: cleaner, pooled features, encoding chain, fold forests."""

    def __init__(self, path: str):
        self.path = path

    @staticmethod
    def from_cross_validation(spark: SparkSession, data_dir: str) -> "ScoringState":
        """Fit and save what scoring needs: cleaner, features, chain and fold forests."""
        return ScoringState(crossval.pooled_run(spark, data_dir).fit().out_dir)

    def score(self, rows: DataFrame) -> DataFrame:
        """0/1 prediction per row: mean fold-forest probability >= 0.5 (no refitting)."""
        cleaner = pooled.PassengerCleanerModel.load(f"{self.path}/state/cleaner")
        feats = pooled.PooledFeaturesModel.load(f"{self.path}/state/features")
        chain = PipelineModel.load(f"{self.path}/state/encoding")
        names = pooled.feature_names(chain)
        wide = chain.transform(feats.transform(cleaner.transform(rows)))
        slots = [pooled.slot(i + 1) for i in range(len(names))]
        scored = rf.assemble(wide, slots).select(KEY, "features")
        forests = [rf.Forest.load(rows.sparkSession, f"{self.path}/models/fold={f}") for f in range(1, crossval.FOLDS + 1)]
        votes = [F.get("p", F.lit(i)) for i in range(len(forests))]
        return rf.probabilities(scored, forests).select(KEY, rf.ensemble_vote(votes).alias(LABEL))


def score_arrivals_stream(spark: SparkSession, state_path: str, source_dir: str,
                          pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    rows = arrivals(spark, source_dir, pattern, max_files).dropDuplicates([KEY])
    rows = rows.withColumn("split", F.lit("test")).withColumn(LABEL, F.lit(None).cast("int"))
    return ScoringState(state_path).score(rows.select("split", *[c for c in pooled.TRAIN_COLUMNS]))


def stream_score_arrivals(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Score test passengers read as a stream with the saved batch state and fold forests."""
    _use_rocksdb(spark)
    work = work or run_dir(spark, "stream_score_arrivals")
    state = ScoringState.from_cross_validation(spark, data_dir)
    stream = score_arrivals_stream(spark, state.path, table_path(data_dir, "passenger_test"))
    run_to_sink(stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def _stream_sql() -> str:
    from ..plans.fitted import FITTED_PREPROCESS_SQL

    return (f"SELECT PassengerId, position, feature, value FROM ({FITTED_PREPROCESS_SQL}) "
            f"WHERE split = 'test'")


# The stream's final rows are the test rows of the batch fitted preprocessing.
STREAM_FITTED_TRANSFORM_SQL = _stream_sql()
