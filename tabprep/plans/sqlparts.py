"""Shared pieces of the DuckDB statements that state the jobs' results."""

from __future__ import annotations


def edges_sql(source: str, column: str, q: int, name: str) -> str:
    """CTEs computing exact interpolated edges e_0..e_q of ``column`` into ``name``."""
    return f"""
{name}_v AS (SELECT {column} AS x, row_number() OVER (ORDER BY {column}) - 1 AS k
             FROM {source} WHERE {column} IS NOT NULL),
{name}_n AS (SELECT count(*) AS n FROM {name}_v),
{name}_i AS (SELECT range AS i, (range * (n - 1)) // {q} AS k, (range * (n - 1)) % {q} AS r
             FROM range(0, {q + 1}), {name}_n),
{name} AS (SELECT i, CASE WHEN r = 0 THEN a.x ELSE a.x + (r / {q}) * (b.x - a.x) END AS edge
           FROM {name}_i JOIN {name}_v a ON a.k = {name}_i.k LEFT JOIN {name}_v b ON b.k = {name}_i.k + 1)"""
