"""Persistence for ``pyspark.ml`` stages whose fitted state includes tables.

A fitted stage keeps two kinds of state:

- bounded state (vocabularies, bin edges, means) as JSON in the stage metadata;
- state that grows with the data (per-group statistics) as DataFrames, written
  as Parquet beside the metadata and read back lazily.

Stages written this way load through ``pyspark.ml.PipelineModel.load`` like
any built-in stage.
"""

from __future__ import annotations

from typing import Any

from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession


class StateWriter(MLWriter):
    def __init__(self, instance: "StatefulStage"):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        extra = {"state": self.instance._get_state()}
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession, extraMetadata=extra)
        for name, frame in self.instance._get_frames().items():
            frame.write.mode("overwrite").parquet(f"{path.rstrip('/')}/frames/{name}")


class StateReader(MLReader):
    def __init__(self, cls: type):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> "StatefulStage":
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        instance = self.cls()
        instance._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(instance, metadata)
        state = metadata.get("state", {})
        frames = {
            name: self.sparkSession.read.parquet(f"{path.rstrip('/')}/frames/{name}")
            for name in instance._frame_names()
        }
        instance._set_state(state, frames)
        return instance


class StatefulStage(MLReadable, MLWritable):
    """Mixin: JSON state plus named DataFrames, saved beside the params."""

    _FRAMES: tuple[str, ...] = ()

    def _get_state(self) -> dict[str, Any]:
        return {}

    def _get_frames(self) -> dict[str, DataFrame]:
        return {}

    def _frame_names(self) -> tuple[str, ...]:
        return self._FRAMES

    def _set_state(self, state: dict[str, Any], frames: dict[str, DataFrame]) -> None:
        pass

    def write(self) -> MLWriter:
        return StateWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return StateReader(cls)


def active_session() -> SparkSession:
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    return spark
