"""Errors raised before any job starts, or by a job when data breaks a rule."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class ColumnNotFoundError(KeyError):
    """Raised when requested columns are missing; lists every requested column."""

    def __init__(self, requested: Iterable[str], missing: Iterable[str]):
        self.requested = list(requested)
        self.missing = list(missing)
        super().__init__(
            f"columns {self.missing} not found; requested columns: {self.requested}"
        )


class RepeatedEdgeError(ValueError):
    """Raised when equal-frequency binning produces two equal edges."""


class UnseenValueError(ValueError):
    """Raised when a fitted encoder meets a value it has not seen."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast, naming all requested columns, if any is absent from ``df``."""
    requested = list(columns)
    present = set(df.columns)
    missing = [c for c in requested if c not in present]
    if missing:
        raise ColumnNotFoundError(requested, missing)
