"""Joins that keep both sources' columns apart.

No broadcast hint is given: both sides grow with the data, so the choice is
left to adaptive execution, which broadcasts only a side whose measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` and splits skewed
partitions of a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.names import col


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_left", "_right"),
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``on``; other names present on both sides, in any case, get the suffixes.

    Null keys match each other only with ``null_safe=True``.
    """
    clash = ({c.lower() for c in left.columns} & {c.lower() for c in right.columns}) - {k.lower() for k in on}
    lren = {c: c + suffixes[0] for c in left.columns if c.lower() in clash}
    rren = {c: c + suffixes[1] for c in right.columns if c.lower() in clash}
    l = left.withColumnsRenamed(lren)
    r = right.withColumnsRenamed({**rren, **{k: f"__r_{k}" for k in on}})
    cond = None
    for k in on:
        c = col(k).eqNullSafe(col(f"__r_{k}")) if null_safe else (l[k] == r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, how)
    if how in ("inner", "left", "left_outer"):
        return joined.drop(*[f"__r_{k}" for k in on])
    return joined.withColumns({k: F.coalesce(col(k), col(f"__r_{k}")) for k in on}).drop(*[f"__r_{k}" for k in on])


def left_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left join on ``left_on = right_on``, keeping unmatched left rows and dropping the right key."""
    r = right.withColumnRenamed(right_on, "__rkey")
    return left.join(r, col(left_on) == F.col("__rkey"), "left").drop("__rkey")
