"""Grouped counts and the rating pivot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.names import col


def group_counts(df: DataFrame, keys: Sequence[str], names: dict[str, str] | None = None) -> DataFrame:
    """Per key, the non-null count of every other column; rows with a null key are dropped."""
    names = names or {}
    others = [c for c in df.columns if c not in keys]
    keyed = df.where(_all_not_null(keys))
    return keyed.groupBy(*[col(k) for k in keys]).agg(*[F.count(col(c)).alias(names.get(c, c)) for c in others])


def _all_not_null(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & col(k).isNotNull()
    return cond


def distinct_values(df: DataFrame, column: str) -> list:
    """Sorted distinct non-null values of a low-cardinality column (pivot headers)."""
    return sorted(r[0] for r in df.where(col(column).isNotNull()).select(col(column)).distinct().collect())


def pivot_label(prefix: str, value) -> str:
    """Column name of one pivot value."""
    return f"{prefix}{value}"


def pivot_counts(
    df: DataFrame,
    index: str,
    column: str,
    counted: str,
    prefix: str = "",
    values: Sequence | None = None,
    fill: int | None = None,
) -> DataFrame:
    """One row per ``index``, one column per value of ``column`` in ascending order.

    Each cell counts non-null ``counted`` values; missing cells are null
    unless ``fill`` is given.  With known ``values`` this is one aggregation
    of conditional counts, so the rows are shuffled once and pre-aggregated
    per task (a hot index value costs nothing extra).
    """
    if values is None:
        values = distinct_values(df, column)
    c = col(column)
    aggs = []
    for v in values:
        n = F.count(F.when(c == F.lit(v), col(counted)))
        cell = F.coalesce(F.when(n > 0, n), F.lit(fill)) if fill is not None else F.when(n > 0, n)
        aggs.append(cell.alias(pivot_label(prefix, v)))
    return df.where(col(index).isNotNull() & c.isNotNull()).groupBy(col(index)).agg(*aggs)
