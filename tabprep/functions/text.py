"""String-derived columns as native Spark expressions (no Python UDFs).

All functions take and return ``Column`` objects, so they stay inside
whole-stage code generation and work on any table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \p{Punct}: the 32 printable ASCII punctuation characters.
_PUNCT_CLASS = r"[\p{Punct}]"

# Title groups: raw titles that merge into one group; Mr and Master pass through.
TITLE_GROUPS = {
    "Mrs/Ms/Miss": ["Miss", "Mrs", "Ms", "Mlle", "Lady", "Mme", "the Countess", "Dona"],
    "Dr/Military/Noble/Clergy": ["Dr", "Col", "Major", "Jonkheer", "Capt", "Sir", "Don", "Rev"],
}

# Deck groups: first letter of the cabin code merged into deck bands.
DECK_GROUPS = {"ABC": ["A", "B", "C", "T"], "DE": ["D", "E"], "FG": ["F", "G"]}

MISSING_DECK = "M"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii_punctuation(c: str | Column) -> Column:
    """Remove the 32 ASCII punctuation characters; everything else is kept."""
    return F.regexp_replace(_col(c), _PUNCT_CLASS, "")


def text_before(c: str | Column, separator: str) -> Column:
    """Text before the first ``separator``, or the whole text when it has none."""
    return F.substring_index(_col(c), separator, 1)


def surname(c: str | Column, separator: str = ", ") -> Column:
    """Family name: text before the first separator, less ASCII punctuation.

    Spaces, case and non-ASCII letters are kept; NULL stays NULL.
    """
    return strip_ascii_punctuation(text_before(c, separator))


def raw_title(c: str | Column) -> Column:
    """Second ``", "``-separated piece of a name, up to its first full stop.

    NULL when the name has no ``", "``; no trimming and no case change.
    """
    name = _col(c)
    second = F.get(F.split(name, ", ", -1), 1)
    return F.when(F.instr(name, ", ") > 0, F.substring_index(second, ".", 1))


def merge_values(c: str | Column, groups: Mapping[str, list[str]]) -> Column:
    """Many-to-one remap of whole values; unlisted values pass through."""
    col = _col(c)
    out = None
    for label, values in groups.items():
        cond = col.isin(values)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return col if out is None else out.otherwise(col)


def first_character(c: str | Column, missing: str = MISSING_DECK) -> Column:
    """First character as stored (no trimming), or ``missing`` for NULL."""
    return F.coalesce(F.substring(_col(c), 1, 1), F.lit(missing))


def deck(c: str | Column) -> Column:
    """Deck band from a cabin code: first letter, M when NULL, then grouped."""
    return merge_values(first_character(c), DECK_GROUPS)


def equals_flag(c: str | Column, value: str) -> Column:
    """1 when the value equals ``value`` exactly, else 0 (NULL gives 0)."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")


def deck_sql(column: str) -> str:
    """The deck rule as a SQL expression over ``column`` (for saveable stages)."""
    first = f"coalesce(substring(`{column}`, 1, 1), '{MISSING_DECK}')"
    cases = " ".join(
        f"WHEN {first} IN ({', '.join(repr(v) for v in values)}) THEN '{label}'"
        for label, values in DECK_GROUPS.items()
    )
    return f"CASE {cases} ELSE {first} END"
