"""Imputation: group medians, a within-class imputer stage, and a mode imputer stage.

Statistics are learned on fit rows only and applied to any later table.
Per-class statistics stay a DataFrame (checkpointed at fit so later changes
to the source cannot alter a fitted model); a single statistic is a scalar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..errors import require_columns
from ..session import materialize
from .aggregates import column_mode, exact_median
from .persist import StatefulStage
from .relational import attach

STRATEGIES = ("mean", "median")


def group_statistic(df: DataFrame, keys: Sequence[str], value: str, strategy: str,
                    out: str) -> DataFrame:
    """Per-group mean or exact median of non-null ``value``; NULL group keys are skipped."""
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, got {strategy!r}")
    rows = df
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    if strategy == "median":
        return exact_median(rows, keys, value, out)
    return rows.groupBy(*keys).agg(F.avg(value).alias(out))


def impute_group_median(
    df: DataFrame, value: str, keys: Sequence[str], fit_rows: DataFrame | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Fill NULL ``value`` with the exact median of its group over ``fit_rows``.

    ``fit_rows`` defaults to ``df`` itself (all rows); pass the train rows to
    learn on train only.  A group with no fit value stays NULL; present values
    never change.  ``flag`` names an optional 0/1 column marking filled rows.
    """
    require_columns(df, [value, *keys])
    stats = group_statistic(fit_rows if fit_rows is not None else df, keys, value, "median", "_stat")
    out = df.join(stats, list(keys), "left")
    if flag:
        out = out.withColumn(flag, (F.col(value).isNull() & F.col("_stat").isNotNull()).cast("int"))
    return out.withColumn(value, F.coalesce(F.col(value), F.col("_stat"))).drop("_stat")


class _ImputerParams(Params):
    column = Param(Params._dummy(), "column", "column to impute", TypeConverters.toString)
    classCols = Param(Params._dummy(), "classCols", "class key columns (empty: one statistic)",
                      TypeConverters.toListString)
    strategy = Param(Params._dummy(), "strategy", "mean or median", TypeConverters.toString)
    missingValue = Param(Params._dummy(), "missingValue",
                         "sentinel treated as missing in fit and transform", TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(classCols=[], strategy="mean")

    def _missing(self, c: Column) -> Column:
        if self.isDefined(self.missingValue):
            return F.when(c == F.lit(self.getOrDefault(self.missingValue)), F.lit(None)).otherwise(c)
        return c


class WithinClassImputer(Estimator, _ImputerParams, StatefulStage):
    """Learn a mean (default) or exact median per class and fill missing values.

    With no class columns one statistic covers the whole column.  Rows with a
    NULL class key are ignored at fit; at transform they, and rows of classes
    not seen at fit, keep their value (or stay NULL).
    """

    def __init__(self, column: str | None = None, classCols: Sequence[str] | None = None,
                 strategy: str = "mean", missingValue: float | None = None):
        super().__init__()
        if column is not None:
            self._set(column=column)
        if classCols is not None:
            self._set(classCols=list(classCols))
        self._set(strategy=strategy)
        if missingValue is not None:
            self._set(missingValue=missingValue)

    def _fit(self, df: DataFrame) -> "WithinClassImputerModel":
        column = self.getOrDefault(self.column)
        keys = self.getOrDefault(self.classCols)
        strategy = self.getOrDefault(self.strategy)
        if strategy not in STRATEGIES:
            raise ValueError(f"strategy must be one of {STRATEGIES}, got {strategy!r}")
        require_columns(df, [column, *keys])
        rows = df.select(*keys, self._missing(F.col(column)).alias(column))
        model = WithinClassImputerModel()
        self._copyValues(model)
        if keys:
            stats = materialize(group_statistic(rows, keys, column, strategy, "_stat"))
            model._stats, model._stat_rows = stats, stats.count()
        else:
            row = group_statistic(rows, [], column, strategy, "_stat").first()
            model._scalar = None if row is None else row["_stat"]
        return model


class WithinClassImputerModel(Model, _ImputerParams, StatefulStage):
    _FRAMES = ("stats",)

    def __init__(self):
        super().__init__()
        self._stats: DataFrame | None = None
        self._stat_rows: int | None = None
        self._scalar: float | None = None

    def _frame_names(self):
        return self._FRAMES if self.getOrDefault(self.classCols) else ()

    def _get_state(self):
        return {"scalar": self._scalar, "stat_rows": self._stat_rows}

    def _get_frames(self):
        return {"stats": self._stats} if self._stats is not None else {}

    def _set_state(self, state, frames):
        self._scalar = state.get("scalar")
        self._stat_rows = state.get("stat_rows")
        self._stats = frames.get("stats")

    @property
    def statistics(self) -> DataFrame | float | None:
        return self._stats if self.getOrDefault(self.classCols) else self._scalar

    def _transform(self, df: DataFrame) -> DataFrame:
        column = self.getOrDefault(self.column)
        keys = self.getOrDefault(self.classCols)
        value = self._missing(F.col(column))
        if not keys:
            return df.withColumn(column, F.coalesce(value, F.lit(self._scalar).cast("double")))
        joined = attach(df, self._stats, keys, self._stat_rows)
        return joined.withColumn(column, F.coalesce(value, F.col("_stat"))).drop("_stat")


class _ModeParams(Params):
    column = Param(Params._dummy(), "column", "column to fill", TypeConverters.toString)


class ModeImputer(Estimator, _ModeParams, StatefulStage):
    """Fill NULLs with the most frequent non-null value learned at fit (ties: smallest)."""

    def __init__(self, column: str | None = None):
        super().__init__()
        if column is not None:
            self._set(column=column)

    def _fit(self, df: DataFrame) -> "ModeImputerModel":
        column = self.getOrDefault(self.column)
        require_columns(df, [column])
        row = column_mode(df.select(column), column).first()
        model = ModeImputerModel()
        self._copyValues(model)
        model._mode = None if row is None else row[column]
        return model


class ModeImputerModel(Model, _ModeParams, StatefulStage):
    def __init__(self):
        super().__init__()
        self._mode: str | None = None

    def _get_state(self):
        return {"mode": self._mode}

    def _set_state(self, state, frames):
        self._mode = state.get("mode")

    @property
    def mode(self) -> str | None:
        return self._mode

    def _transform(self, df: DataFrame) -> DataFrame:
        column = self.getOrDefault(self.column)
        return df.withColumn(column, F.coalesce(F.col(column), F.lit(self._mode)))
