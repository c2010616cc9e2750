"""Row and column operators on ordinary tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.names import col


def require_columns(df: DataFrame | Iterable[str], cols: Iterable[str]):
    """Stop with a message naming every missing column; ``df`` may also be a list of names."""
    present = df.columns if isinstance(df, DataFrame) else list(df)
    missing = [c for c in cols if c not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df


def dedup_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the smallest ``order_by`` per key; null keys form one group.

    Built as a grouped ``min_by`` so each task pre-aggregates before the
    shuffle: a key holding a large share of the rows costs one row per task,
    never one task holding the whole group.
    """
    others = [c for c in df.columns if c not in keys]
    if others == [order_by]:
        return df.groupBy(*[col(k) for k in keys]).agg(F.min(col(order_by)).alias(order_by)).select(
            *[col(c) for c in df.columns]
        )
    row = F.struct(*[col(c) for c in others])
    picked = df.groupBy(*[col(k) for k in keys]).agg(F.min_by(row, col(order_by)).alias("_row"))
    return picked.select(*[col(k) for k in keys], *[F.col("_row")[c].alias(c) for c in others]).select(
        *[col(c) for c in df.columns]
    )


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> dict[str, int]:
    """Null count per column in one pass; a schema-sized result."""
    cols = list(cols or df.columns)
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    ).first()
    out = {c: row[f"n{i}"] for i, c in enumerate(cols)}
    out["__rows"] = row["__rows"]
    return out


def drop_sparse_columns(df: DataFrame, threshold: float = 0.9, keep: Sequence[str] = ()) -> DataFrame:
    """Keep a column only if its null count is below ``threshold`` × rows, plus ``keep``."""
    counts = null_counts(df)
    rows = counts.pop("__rows")
    chosen = [c for c in df.columns if c in keep or counts[c] < rows * threshold]
    return df.select(*[col(c) for c in chosen])


def filter_null(df: DataFrame, column: str, is_null: bool = False) -> DataFrame:
    """Rows whose column is null (``is_null``) or not null."""
    c = col(column)
    return df.where(c.isNull() if is_null else c.isNotNull())


def keep_flag(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose ``column`` is exactly ``value``, then drop the column."""
    return df.where(col(column) == F.lit(value)).drop(column)


def out_of_domain(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value is not one of ``allowed``; null counts as outside."""
    return df.where(~F.coalesce(col(column).isin(*allowed), F.lit(False)))


def mismatched_rows(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where two columns differ; a null on either side counts as differing."""
    return df.where(~col(a).eqNullSafe(col(b)) | col(a).isNull() | col(b).isNull())


def blank_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is null or the empty string."""
    return df.where(F.coalesce(col(column), F.lit("")) == "")


def drop_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; unknown keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def fill_nulls(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Replace nulls of ``cols`` by ``value``."""
    return df.withColumns({c: F.coalesce(col(c), F.lit(value)) for c in cols})


def fill_zero_from(df: DataFrame, primary: str, fallback: str) -> DataFrame:
    """Replace zeros of ``primary`` by ``fallback``, then drop ``fallback``.

    Only zero is replaced: null stays null, and zero with a null fallback
    becomes null.
    """
    p = col(primary)
    return df.withColumn(primary, F.when(p == 0, col(fallback).cast(df.schema[primary].dataType)).otherwise(p)).drop(
        fallback
    )


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project and reorder, names with dots or spaces included."""
    return df.select(*[col(c) for c in cols])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a mapping."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns, stopping if one is missing."""
    require_columns(df, cols)
    return df.drop(*cols)


def filter_bounds(df: DataFrame, above: Mapping[str, object] = {}, below: Mapping[str, object] = {}) -> DataFrame:
    """Strict bounds: ``column > value`` for ``above``, ``column < value`` for ``below``."""
    cond = F.lit(True)
    for c, v in above.items():
        cond = cond & (col(c) > F.lit(v))
    for c, v in below.items():
        cond = cond & (col(c) < F.lit(v))
    return df.where(cond)


def non_string_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose VARIANT cell holds a list, number, boolean or object (not a string, not null)."""
    from marquee.functions.variants import value_kind

    kind = value_kind(col(column))
    return df.where(kind.isNotNull() & ~kind.isin("string", "null"))


def unmatched_rows(df: DataFrame, column: str, patterns: Sequence[str], ignore_case: bool = True) -> DataFrame:
    """Non-null rows whose text matches none of the regular expressions."""
    flag = "(?i)" if ignore_case else ""
    c = col(column)
    cond = c.isNotNull()
    for p in patterns:
        cond = cond & ~c.rlike(flag + p)
    return df.where(cond)
