"""Equal-frequency binning with exact (or, on request, approximate) edges.

Edges are a bounded result (``q + 1`` numbers per column), so they are
collected to the driver and applied as a literal comparison chain: binning a
row is a pure projection inside whole-stage code generation, with no join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..errors import RepeatedEdgeError, require_columns
from .aggregates import quantile_edges
from .persist import StatefulStage

# Edges closer than this to the edge before them are merged (fitted binning).
MERGE_TOLERANCE = 1e-8


def check_distinct_edges(column: str, edges: Sequence[float]) -> None:
    for a, b in zip(edges, edges[1:]):
        if a == b:
            raise RepeatedEdgeError(
                f"bin edges of {column!r} are not unique: {list(edges)}"
            )


def count_below(c: Column, inner_edges: Sequence[float], inclusive: bool) -> Column:
    """Number of ``inner_edges`` strictly below (or at or below) ``c``; NULL stays NULL."""
    terms = [((c >= F.lit(e)) if inclusive else (c > F.lit(e))).cast("int") for e in inner_edges]
    total = F.lit(0)
    for t in terms:
        total = total + t
    return F.when(c.isNotNull(), total)


def pooled_bin(c: str | Column, edges: Sequence[float]) -> Column:
    """Right-closed bin: count of inner edges strictly below the value.

    A value equal to an edge takes the lower bin and the minimum is in bin 0.
    """
    col = F.col(c) if isinstance(c, str) else c
    return count_below(col, list(edges)[1:-1], inclusive=False)


def pooled_bins(df: DataFrame, spec: Mapping[str, int], fit_rows: DataFrame | None = None,
                out: Mapping[str, str] | None = None) -> tuple[DataFrame, dict[str, list[float]]]:
    """Replace (or add) right-closed equal-frequency bins for each ``column: q``.

    Edges come from ``fit_rows`` (default: ``df``, all rows).  Equal edges
    raise :class:`RepeatedEdgeError` before any row is binned.
    Returns the binned frame and the edges used.
    """
    require_columns(df, spec.keys())
    source = fit_rows if fit_rows is not None else df
    edges = quantile_edges(source, spec)
    for column in spec:
        check_distinct_edges(column, edges[column])
    out = dict(out or {})
    binned = df.withColumns(
        {out.get(c, c): pooled_bin(c, e) for c, e in edges.items()}
    )
    return binned, edges


def merge_close_edges(edges: Sequence[float], tol: float = MERGE_TOLERANCE) -> list[float]:
    """Drop each edge not more than ``tol`` above the edge before it."""
    kept = [edges[0]]
    for prev, e in zip(edges, edges[1:]):
        if e - prev > tol:
            kept.append(e)
    return kept


def fitted_bin(c: Column, kept_edges: Sequence[float], column: str, nulls: str = "error") -> Column:
    """Left-closed bin: count of kept inner edges at or below the value.

    Values outside the fitted range fall into the end bins; NULL fails the job,
    or stays NULL if ``nulls`` is ``keep``.
    """
    bin_ = count_below(c, list(kept_edges)[1:-1], inclusive=True)
    if nulls == "keep":
        return bin_
    return F.when(c.isNull(), F.raise_error(F.lit(f"NULL value in binned column {column}"))).otherwise(bin_)


class _BinnerParams(Params):
    columns = Param(Params._dummy(), "columns", "columns to bin", TypeConverters.toListString)
    numBins = Param(Params._dummy(), "numBins", "bins per column", TypeConverters.toListInt)
    outputCols = Param(Params._dummy(), "outputCols", "output columns", TypeConverters.toListString)
    nulls = Param(Params._dummy(), "nulls", "'error' or 'keep' for rows without a value", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(nulls="error")


class QuantileBinner(Estimator, _BinnerParams, StatefulStage):
    """Equal-frequency bins learned on the fit rows, left-closed, close edges merged.

    Edges are the exact interpolated quantiles of the fit rows; the transform
    is a projection with literal edges, so it streams and never refits.
    """

    def __init__(self, columns: Sequence[str] | None = None, numBins: Sequence[int] | None = None,
                 outputCols: Sequence[str] | None = None, nulls: str = "error"):
        super().__init__()
        self._set(nulls=nulls)
        if columns is not None:
            self._set(columns=list(columns))
            self._set(outputCols=list(outputCols or columns))
        if numBins is not None:
            self._set(numBins=list(numBins))

    def _fit(self, df: DataFrame) -> "QuantileBinnerModel":
        cols = self.getOrDefault(self.columns)
        qs = self.getOrDefault(self.numBins)
        require_columns(df, cols)
        model = QuantileBinnerModel()
        self._copyValues(model)
        model._edges = {c: merge_close_edges(e) for c, e in quantile_edges(df, dict(zip(cols, qs))).items()}
        return model


class QuantileBinnerModel(Model, _BinnerParams, StatefulStage):
    def __init__(self):
        super().__init__()
        self._edges: dict[str, list[float]] = {}

    @property
    def edges(self) -> dict[str, list[float]]:
        return self._edges

    def _get_state(self):
        return {"edges": self._edges}

    def _set_state(self, state, frames):
        self._edges = {k: [float(x) for x in v] for k, v in state["edges"].items()}

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.columns)
        outs = self.getOrDefault(self.outputCols)
        return df.withColumns(
            {o: fitted_bin(F.col(c), self._edges[c], c, self.getOrDefault(self.nulls)) for c, o in zip(cols, outs)}
        )


def approx_edges(df: DataFrame, column: str, q: int, accuracy: int = 10_000) -> list[float]:
    """Inner edges from ``percentile_approx``; the rank error is at most n/accuracy."""
    probs = [i / q for i in range(1, q)]
    row = df.agg(F.percentile_approx(column, probs, accuracy).alias("e")).first()
    return [float(x) for x in row["e"]]


def approx_bin(c: str | Column, inner_edges: Sequence[float]) -> Column:
    """Count of *distinct* inner edges strictly below the value; equal edges do not fail."""
    col = F.col(c) if isinstance(c, str) else c
    return count_below(col, sorted(set(inner_edges)), inclusive=False)
