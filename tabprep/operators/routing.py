"""Stages side by side on chosen columns, and user functions as saveable stages."""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..errors import require_columns
from .persist import StatefulStage

OUTPUT_PARAMS = ("outputCol", "outputCols", "column", "columns")


class FunctionStage(Transformer, StatefulStage):
    """A user's function of one or more columns as a stage that is saved with its function.

    Without ``returnType`` the function takes and returns Spark columns and runs
    inside Spark.  With a ``returnType`` (as DDL text) it is a vectorised Python
    function: it takes a pandas Series per input column and returns one.  A saved
    stage holds the pickled function, so load it only from folders you trust;
    functions of importable modules are saved by name.
    """

    def __init__(self, function: Callable | None = None, inputCols: Sequence[str] = (), outputCol: str | None = None,
                 returnType: str | None = None):
        super().__init__()
        self.function, self.inputs, self.output, self.return_type = function, list(inputCols), outputCol, returnType

    @property
    def output_names(self) -> list[str]:
        return [self.output]

    def _get_state(self):
        packed = base64.b64encode(cloudpickle.dumps(self.function)).decode("ascii")
        return {"function": packed, "inputs": self.inputs, "output": self.output, "return_type": self.return_type}

    def _set_state(self, state, frames):
        self.function = cloudpickle.loads(base64.b64decode(state["function"]))
        self.inputs, self.output, self.return_type = state["inputs"], state["output"], state["return_type"]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.inputs)
        function = F.pandas_udf(self.function, self.return_type) if self.return_type else self.function
        return df.withColumn(self.output, function(*[F.col(c) for c in self.inputs]))


def _outputs(stage, before: Sequence[str], after: Sequence[str]) -> list[str]:
    """Columns that a stage has written: those it names as its outputs and those it has added."""
    named = list(getattr(stage, "output_names", []))
    for param in OUTPUT_PARAMS:
        if not named and stage.hasParam(param) and stage.isDefined(param):
            value = stage.getOrDefault(param)
            named = list(value) if isinstance(value, (list, tuple)) else [value]
    return list(dict.fromkeys([*(c for c in named if c in after), *(c for c in after if c not in before)]))


class SideBySide(Estimator):
    """Apply stages to the same input rows, each on its own columns.

    ``routes`` lists ``(name, stage, columns)``; a stage is any estimator or
    transformer.  Every stage sees the input as it came, also columns that
    another one consumes.  The columns it is given disappear, and what it writes
    joins the result under its own name, in the order of the list.  Columns that no
    stage is given stay as they are, or go with ``keep_rest=False`` unless ``keys``
    names them.  Two stages that write the same column, or one that writes over a
    column that stays, are an error.
    """

    def __init__(self, routes: Sequence[tuple[str, object, Sequence[str]]], keep_rest: bool = True, keys: Sequence[str] = ()):
        super().__init__()
        names = [name for name, _, _ in routes]
        if len(set(names)) < len(names):
            raise ValueError(f"stage names repeat: {names}")
        self.routes = [(name, stage, list(columns)) for name, stage, columns in routes]
        self.keep_rest, self.keys = keep_rest, list(keys)

    def _fit(self, df: DataFrame) -> "SideBySideModel":
        require_columns(df, [*self.keys, *(c for _, _, columns in self.routes for c in columns)])
        fitted = [(name, stage.fit(df) if isinstance(stage, Estimator) else stage, columns) for name, stage, columns in self.routes]
        return SideBySideModel(fitted, self.keep_rest, self.keys)


class SideBySideModel(Model, MLReadable, MLWritable):
    """The fitted stages of :class:`SideBySide`; saved and loaded together with them."""

    def __init__(self, routes: Sequence[tuple[str, Transformer, list[str]]] = (), keep_rest: bool = True, keys: Sequence[str] = ()):
        super().__init__()
        self.routes, self.keep_rest, self.keys = list(routes), keep_rest, list(keys)

    def stage(self, name: str) -> Transformer:
        return next(stage for own, stage, _ in self.routes if own == name)

    def _transform(self, df: DataFrame) -> DataFrame:
        consumed = {c for _, _, columns in self.routes for c in columns}
        rest = [c for c in df.columns if c in self.keys or (self.keep_rest and c not in consumed)]
        kept = {c: f"_input_{i}" for i, c in enumerate(df.columns)}
        rows, results = df.withColumnsRenamed(kept), {}
        for name, stage, _ in self.routes:
            # the stage meets the input under its own names, whatever earlier stages have made of it
            offered = rows.select("*", *[F.col(k).alias(c) for c, k in kept.items()])
            after = stage.transform(offered)
            written = _outputs(stage, offered.columns, after.columns)
            clash = [c for c in written if c in results or c in rest]
            if clash:
                raise ValueError(f"stage {name!r} writes columns that exist already: {clash}")
            new = {c: f"_output_{len(results) + i}" for i, c in enumerate(written)}
            rows = after.select(*rows.columns, *[F.col(f"`{c}`").alias(n) for c, n in new.items()])
            results |= new
        return rows.select(*[F.col(kept[c]).alias(c) for c in rest], *[F.col(n).alias(c) for c, n in results.items()])

    def write(self) -> MLWriter:
        return _RoutesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _RoutesReader()


class _RoutesWriter(MLWriter):
    def __init__(self, model: SideBySideModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        routes = [[name, columns] for name, _, columns in self.model.routes]
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={
            "routes": routes, "keep_rest": self.model.keep_rest, "keys": self.model.keys})
        PipelineModel([stage for _, stage, _ in self.model.routes]).write().overwrite().save(f"{path.rstrip('/')}/stages")


class _RoutesReader(MLReader):
    def load(self, path: str) -> SideBySideModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stages = PipelineModel.load(f"{path.rstrip('/')}/stages").stages
        routes = [(name, stage, columns) for (name, columns), stage in zip(metadata["routes"], stages)]
        model = SideBySideModel(routes, metadata["keep_rest"], metadata["keys"])
        model._resetUid(metadata["uid"])
        return model
