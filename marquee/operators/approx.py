"""Approximate profiles for data too large to count exactly in one pass.

Sketches (theta sketches for distinct counts, Greenwald-Khanna for quantiles,
a frequent-items sketch) are built per task and merged in the shuffle, so a
hot key costs one small sketch per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.names import col, quote

# Most counters a frequent-items sketch can keep.
MOST_COUNTERS = 1_000_000


def _distinct_estimate(value: Column, log_size: int) -> Column:
    """Estimated distinct non-null values, exact while they fit the sketch's 2^log_size entries."""
    # The sketch skips empty text, so every text gets a character of its own.
    text = F.concat(F.lit("="), value.cast("string"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(text, log_size)).cast("long")


def approx_distinct_per_column(df: DataFrame, columns: Sequence[str], log_size: int = 12) -> DataFrame:
    """Per column: exact row count and estimated distinct non-null values.

    The columns are stacked as (column_name, value) and sketched in one
    grouped aggregation.  With the default size, counts of up to 4,096 are
    exact and the standard error beyond is 1.6%.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in columns])
    stacked = df.select(F.explode(pairs).alias("e")).select("e.*")
    return stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), _distinct_estimate(F.col("value"), log_size).alias("distinct_values")
    )


def approx_distinct_by_key(df: DataFrame, key: str, counted: str, log_size: int = 12, out: str = "distinct") -> DataFrame:
    """Per key, an estimate of distinct non-null ``counted`` values in one pass; groups that fit the sketch are exact."""
    return df.groupBy(col(key)).agg(_distinct_estimate(col(counted), log_size).alias(out))


def approx_quantiles_by_key(
    df: DataFrame, key: str, value: str, probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000
) -> DataFrame:
    """Per key: exact non-null count and quantiles with rank error at most n / accuracy.

    Each quantile is one of the group's own values.
    """
    v = col(value)
    a = (
        df.where(v.isNotNull())
        .groupBy(col(key))
        .agg(F.count(v).alias("n"), F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("_q"))
    )
    names = [f"q{int(round(p * 100))}" for p in probs]
    return a.select(col(key), "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def frequent_items(df: DataFrame, item: str, support: float, rows: int, out: str = "estimate") -> DataFrame:
    """Items occurring at least ``support`` × ``rows`` times, with estimated counts.

    One pass with a frequent-items sketch (``approx_top_k``) of the largest
    size Spark accepts: a count is off by at most 3.5 / 1,000,000 of all
    occurrences.
    """
    top = df.agg(F.expr(f"approx_top_k({quote(item)}, {MOST_COUNTERS}, {MOST_COUNTERS})").alias("top"))
    found = top.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias(item), F.col("e.count").cast("long").alias(out)
    )
    return found.where(F.col(out) >= F.lit(support * rows))
