"""Household size and its labelled bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def household_size(sibsp: str | Column = "SibSp", parch: str | Column = "Parch") -> Column:
    """Siblings and spouses plus parents and children plus one; NULL if either is NULL."""
    return _col(sibsp) + _col(parch) + F.lit(1)


def fixed_bins(size: str | Column) -> Column:
    """Right-closed intervals: (0,1] Alone, (1,4] Small, (4,6] Medium, (6,inf) Large.

    Sizes at or below 0, and NULL, give NULL.
    """
    s = _col(size)
    return (
        F.when((s > 0) & (s <= 1), "Alone")
        .when((s > 1) & (s <= 4), "Small")
        .when((s > 4) & (s <= 6), "Medium")
        .when(s > 6, "Large")
    )


def case_bands(size: str | Column) -> Column:
    """First match of =1 Alone, <=4 Small, <=6 Medium, >6 Large.

    Unlike :func:`fixed_bins`, a size at or below 0 is Small; NULL stays NULL.
    """
    s = _col(size)
    return (
        F.when(s == 1, "Alone")
        .when(s <= 4, "Small")
        .when(s <= 6, "Medium")
        .when(s > 6, "Large")
    )
