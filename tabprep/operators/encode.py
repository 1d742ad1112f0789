"""Encoders and scaling as ``pyspark.ml`` stages with saveable fitted state.

- :class:`OrdinalEncoder`: 0-based code in the sorted order of fit values,
  in the column's own type (numbers numerically); unseen values fail the job.
- :class:`OneHotEncoder`: one 0/1 double column per fit level, named
  ``column_level`` (``column_null`` for NULL, sorted last); none dropped.
- :class:`StandardScaler`: centre and divide by the population deviation of
  the fit rows (by 1 when it is 0); NULL stays NULL.
- :class:`TargetEncoder`: category label mean shrunk to the prior by a
  variance-based weight; :func:`target_encode_cross_fit` is its out-of-fold
  form for training rows.

Vocabularies, means and deviations are bounded and kept as JSON; per-category
target statistics grow with the data and stay a checkpointed DataFrame.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..errors import require_columns
from ..session import materialize
from .persist import StatefulStage


def sorted_levels(df: DataFrame, column: str, with_null: bool) -> list:
    """Distinct values of ``column`` in ascending (binary for text) order.

    With ``with_null`` a NULL level, if present, is placed last.
    """
    distinct = df.select(column).distinct()
    if not with_null:
        distinct = distinct.where(F.col(column).isNotNull())
    return [r[0] for r in distinct.orderBy(F.col(column).asc_nulls_last()).collect()]


class _ColumnsParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input columns", TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "output columns", TypeConverters.toListString)
    dropInput = Param(Params._dummy(), "dropInput", "drop the input columns", TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(dropInput=False)

    def _init_cols(self, inputCols, outputCols, dropInput):
        if inputCols is not None:
            self._set(inputCols=list(inputCols))
            self._set(outputCols=list(outputCols or inputCols))
        if dropInput is not None:
            self._set(dropInput=dropInput)

    def _io(self):
        return self.getOrDefault(self.inputCols), self.getOrDefault(self.outputCols)


class OrdinalEncoder(Estimator, _ColumnsParams, StatefulStage):
    def __init__(self, inputCols=None, outputCols=None, dropInput=None):
        super().__init__()
        self._init_cols(inputCols, outputCols, dropInput)

    def _fit(self, df: DataFrame) -> "OrdinalEncoderModel":
        ins, _ = self._io()
        require_columns(df, ins)
        model = OrdinalEncoderModel()
        self._copyValues(model)
        model._vocab = {c: sorted_levels(df, c, with_null=False) for c in ins}
        return model


class OrdinalEncoderModel(Model, _ColumnsParams, StatefulStage):
    def __init__(self):
        super().__init__()
        self._vocab: dict[str, list] = {}

    @property
    def vocabulary(self) -> dict[str, list]:
        return self._vocab

    def _get_state(self):
        return {"vocab": self._vocab}

    def _set_state(self, state, frames):
        self._vocab = state["vocab"]

    def code(self, column: str, c: Column, unseen: str = "error") -> Column:
        """The code of ``c`` in the vocabulary of ``column``; an ``unseen`` value fails the job or gives ``null``."""
        levels = self._vocab[column]
        pairs = []
        for i, v in enumerate(levels):
            pairs += [F.lit(v), F.lit(i)]
        lookup = F.try_element_at(F.create_map(*pairs), c) if pairs else F.lit(None).cast("int")
        if unseen == "null":
            return lookup
        failure = F.raise_error(F.concat(F.lit(f"value not seen at fit in {column}: "), c.cast("string")))
        return F.when(c.isNull(), F.lit(None).cast("int")).when(lookup.isNull(), failure).otherwise(lookup)

    def _transform(self, df: DataFrame) -> DataFrame:
        ins, outs = self._io()
        out = df.withColumns({o: self.code(i, F.col(i)) for i, o in zip(ins, outs)})
        drop = [i for i in ins if i not in outs]
        return out.drop(*drop) if self.getOrDefault(self.dropInput) else out


def one_hot_name(column: str, level) -> str:
    return f"{column}_null" if level is None else f"{column}_{level}"


class OneHotEncoder(Estimator, _ColumnsParams, StatefulStage):
    def __init__(self, inputCols=None, dropInput=None):
        super().__init__()
        self._init_cols(inputCols, None, dropInput)

    def _fit(self, df: DataFrame) -> "OneHotEncoderModel":
        ins, _ = self._io()
        require_columns(df, ins)
        model = OneHotEncoderModel()
        self._copyValues(model)
        model._levels = {c: sorted_levels(df, c, with_null=True) for c in ins}
        return model


class OneHotEncoderModel(Model, _ColumnsParams, StatefulStage):
    def __init__(self):
        super().__init__()
        self._levels: dict[str, list] = {}

    @property
    def levels(self) -> dict[str, list]:
        return self._levels

    def feature_names(self) -> list[str]:
        ins, _ = self._io()
        return [one_hot_name(c, lv) for c in ins for lv in self._levels[c]]

    def _get_state(self):
        return {"levels": self._levels}

    def _set_state(self, state, frames):
        self._levels = state["levels"]

    def _transform(self, df: DataFrame) -> DataFrame:
        ins, _ = self._io()
        cols = {}
        for c in ins:
            for lv in self._levels[c]:
                hit = F.col(c).isNull() if lv is None else F.col(c).eqNullSafe(F.lit(lv))
                cols[one_hot_name(c, lv)] = hit.cast("double")
        out = df.withColumns(cols)
        return out.drop(*ins) if self.getOrDefault(self.dropInput) else out


class StandardScaler(Estimator, _ColumnsParams, StatefulStage):
    """z-score with the fit rows' mean and *population* deviation (1 when it is 0)."""

    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._init_cols(inputCols, outputCols, None)

    def _fit(self, df: DataFrame) -> "StandardScalerModel":
        ins, _ = self._io()
        require_columns(df, ins)
        aggs = []
        for i, c in enumerate(ins):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        model = StandardScalerModel()
        self._copyValues(model)
        model._moments = {c: [row[f"m{i}"], row[f"s{i}"]] for i, c in enumerate(ins)}
        return model


class StandardScalerModel(Model, _ColumnsParams, StatefulStage):
    def __init__(self):
        super().__init__()
        self._moments: dict[str, list] = {}

    @property
    def moments(self) -> dict[str, list]:
        return self._moments

    def _get_state(self):
        return {"moments": self._moments}

    def _set_state(self, state, frames):
        self._moments = state["moments"]

    def _transform(self, df: DataFrame) -> DataFrame:
        ins, outs = self._io()
        cols = {}
        for c, o in zip(ins, outs):
            mean, sd = self._moments[c]
            scale = 1.0 if sd is None or sd == 0 else sd
            cols[o] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(scale)
        return df.withColumns(cols)


def _shrunk_code(n: Column, s: Column, ss: Column, mu: Column, s2: Column) -> Column:
    """w*m + (1-w)*mu with w = n*s2 / (n*s2 + v); mu when w is undefined or n is 0."""
    m = F.try_divide(s, n)
    v = F.try_divide(ss, n) - m * m
    w = F.try_divide(n * s2, n * s2 + v)
    return F.coalesce(w * m + (F.lit(1.0) - w) * mu, mu)


class _TargetParams(Params):
    categoryCol = Param(Params._dummy(), "categoryCol", "category column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "code column", TypeConverters.toString)
    dropInput = Param(Params._dummy(), "dropInput", "drop the category column", TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(dropInput=False)


def _target_sums(df: DataFrame, label: str) -> list[Column]:
    y = F.col(label).cast("double")
    return [F.count(y).cast("double").alias("_n"), F.sum(y).alias("_s"), F.sum(y * y).alias("_ss")]


class TargetEncoder(Estimator, _TargetParams, StatefulStage):
    """Category label mean shrunk to the prior (variance-based weight).

    Let the label have mean ``mu`` and population variance ``s2``, and a
    category ``n`` rows, mean ``m`` and population variance ``v``.  The code is
    ``w*m + (1-w)*mu`` with ``w = n*s2 / (n*s2 + v)``; unseen categories and an
    undefined weight give ``mu``.  NULL is a category of its own.
    """

    def __init__(self, categoryCol=None, labelCol=None, outputCol=None, dropInput=None):
        super().__init__()
        for name, value in (("categoryCol", categoryCol), ("labelCol", labelCol),
                            ("outputCol", outputCol), ("dropInput", dropInput)):
            if value is not None:
                self._set(**{name: value})

    def _fit(self, df: DataFrame) -> "TargetEncoderModel":
        cat, label = self.getOrDefault(self.categoryCol), self.getOrDefault(self.labelCol)
        require_columns(df, [cat, label])
        rows = df.where(F.col(label).isNotNull())
        g = rows.agg(*_target_sums(rows, label)).first()
        mu = g["_s"] / g["_n"]
        s2 = g["_ss"] / g["_n"] - mu * mu
        stats = rows.groupBy(cat).agg(*_target_sums(rows, label)).select(
            cat, _shrunk_code(F.col("_n"), F.col("_s"), F.col("_ss"), F.lit(mu), F.lit(s2)).alias("_code")
        )
        stats = materialize(stats)
        model = TargetEncoderModel()
        self._copyValues(model)
        model._mu, model._stats, model._stat_rows = mu, stats, stats.count()
        return model


class TargetEncoderModel(Model, _TargetParams, StatefulStage):
    _FRAMES = ("codes",)

    def __init__(self):
        super().__init__()
        self._mu: float | None = None
        self._stats: DataFrame | None = None
        self._stat_rows: int | None = None

    @property
    def prior(self) -> float | None:
        return self._mu

    @property
    def codes(self) -> DataFrame | None:
        return self._stats

    def _get_state(self):
        return {"mu": self._mu, "stat_rows": self._stat_rows}

    def _get_frames(self):
        return {"codes": self._stats}

    def _set_state(self, state, frames):
        self._mu, self._stat_rows = state["mu"], state["stat_rows"]
        self._stats = frames["codes"]

    def _transform(self, df: DataFrame) -> DataFrame:
        cat, out = self.getOrDefault(self.categoryCol), self.getOrDefault(self.outputCol)
        stats = self._stats.withColumnRenamed(cat, "_cat")
        joined = df.join(stats, F.col(cat).eqNullSafe(F.col("_cat")), "left").drop("_cat")
        res = joined.withColumn(out, F.coalesce(F.col("_code"), F.lit(self._mu))).drop("_code")
        return res.drop(cat) if self.getOrDefault(self.dropInput) and cat != out else res


def target_encode_cross_fit(df: DataFrame, category: str, label: str, fold: str,
                            out: str) -> DataFrame:
    """Out-of-fold target codes: a row in fold f is coded by the encoder fitted
    only on rows outside f (its prior, variance and category statistics).

    Sums are taken once per (category, fold); a category's out-of-fold sums are
    its totals minus its own fold's, so no fold is refitted.  A row's own label
    never reaches its code.
    """
    require_columns(df, [category, label, fold])
    rows = df.where(F.col(label).isNotNull())
    per_fold = rows.groupBy(fold).agg(*_target_sums(rows, label))
    totals = per_fold.agg(F.sum("_n").alias("_tot_n"), F.sum("_s").alias("_tot_s"),
                          F.sum("_ss").alias("_tot_ss"))
    folds = per_fold.crossJoin(totals).select(
        fold,
        ((F.col("_tot_s") - F.col("_s")) / (F.col("_tot_n") - F.col("_n"))).alias("_mu"),
        (F.col("_tot_ss") - F.col("_ss")).alias("_oss"),
        (F.col("_tot_n") - F.col("_n")).alias("_on"),
    ).select(fold, "_mu", (F.col("_oss") / F.col("_on") - F.col("_mu") * F.col("_mu")).alias("_s2"))
    cat_fold = rows.groupBy(category, fold).agg(*_target_sums(rows, label))
    by_cat = Window.partitionBy(category)
    cat_fold = cat_fold.select(
        F.col(category).alias("_cat"), F.col(fold).alias("_fold"),
        (F.sum("_n").over(by_cat) - F.col("_n")).alias("_cn"),
        (F.sum("_s").over(by_cat) - F.col("_s")).alias("_cs"),
        (F.sum("_ss").over(by_cat) - F.col("_ss")).alias("_css"),
    )
    cond = F.col(category).eqNullSafe(F.col("_cat")) & (F.col(fold) == F.col("_fold"))
    joined = df.join(F.broadcast(folds), fold, "left").join(cat_fold, cond, "left").drop("_cat", "_fold")
    code = _shrunk_code(F.col("_cn"), F.col("_cs"), F.col("_css"), F.col("_mu"), F.col("_s2"))
    return joined.withColumn(out, code).drop("_mu", "_s2", "_cn", "_cs", "_css")
