"""Profiling operators: counts, frequency tables, summaries, histograms, slices, samples.

Each check is one Spark job that returns a small report table; none brings
data rows to the driver except the few scalars that size a histogram.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.names import col
from marquee.session import materialize


def row_count(df: DataFrame, label: str | None = None) -> DataFrame:
    """Number of rows, optionally labelled with a stage name."""
    out = df.agg(F.count(F.lit(1)).alias("rows"))
    return out.select(F.lit(label).alias("stage"), "rows") if label is not None else out


def type_name(dt: T.DataType) -> str:
    """SQL name of a Spark type, upper case."""
    return dt.simpleString().upper()


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: name, type, null count and non-null count, in one pass."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)]
    counted = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(type_name(f.dataType)).alias("data_type"),
                F.col(f"c{i}").alias("non_nulls"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counted.select(F.col("__rows"), F.explode(entries).alias("e")).select(
        F.col("e.column_name").alias("column_name"),
        F.col("e.data_type").alias("data_type"),
        (F.col("__rows") - F.col("e.non_nulls")).alias("nulls"),
        F.col("e.non_nulls").alias("non_nulls"),
    )


def value_counts(df: DataFrame, column: str | Column, dropna: bool = True, name: str = "value") -> DataFrame:
    """Frequency table, most frequent first; nulls form their own row unless ``dropna``."""
    c = col(column) if isinstance(column, str) else column
    keyed = df.select(c.alias(name))
    if dropna:
        keyed = keyed.where(F.col(name).isNotNull())
    return keyed.groupBy(name).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), F.asc_nulls_first(name))


def value_counts_many(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency tables of several columns at once: column_name, value (as text), rows.

    The columns are stacked and counted in one aggregation, so the table is
    read and shuffled once whatever the number of columns.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in columns])
        ).alias("e")
    ).select("e.*")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def _as_text(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        return F.to_json(c)
    return c.cast("string")


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding exactly one value over all rows, null counting as a value.

    Reported, not dropped: column_name and the value as text (null when all
    rows are null).  An input without rows reports nothing.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        t = _as_text(col(f.name), f.dataType) if not isinstance(f.dataType, T.AtomicType) else col(f.name)
        aggs += [F.count(col(f.name)).alias(f"n{i}"), F.min(t).alias(f"lo{i}"), F.max(t).alias(f"hi{i}")]
    a = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        all_null = F.col(f"n{i}") == 0
        one_value = (F.col(f"n{i}") == F.col("__rows")) & (F.col(f"lo{i}") == F.col(f"hi{i}"))
        text = _as_text(F.col(f"lo{i}"), f.dataType) if isinstance(f.dataType, T.AtomicType) else F.col(f"lo{i}")
        entries.append(
            F.when(
                (F.col("__rows") > 0) & (all_null | one_value),
                F.struct(F.lit(f.name).alias("column_name"), F.when(~all_null, text).alias("value")),
            )
        )
    return a.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).select("e.*")


# Distinct values per range partition when locating exact order statistics.
VALUES_PER_PARTITION = 1_000_000


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75)
) -> dict[str, list[float | None]]:
    """Exact quantiles by linear interpolation (position p × (n - 1), 0-based), per column.

    Distributed selection: the columns are stacked as (column, value) and
    counted per distinct value; the counts are range-partitioned on
    (column, value) and written with their partition number, so every
    partition holds a contiguous, ordered slice of one or more columns.  Only per-partition totals reach
    the driver; the partitions holding the wanted ranks are then scanned with
    a running sum inside each partition.  Memory per task is bounded by the
    partition size whatever the number of rows or distinct values.
    """
    from pyspark.sql import Window

    spark = df.sparkSession
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), col(c).cast("double").alias("v")) for c in columns])).alias("e")
    ).select("e.*")
    counts = materialize(
        stacked.where(F.col("v").isNotNull()).groupBy("k", "v").agg(F.count(F.lit(1)).alias("c")), "value-counts"
    )
    parts = -(-counts.count() // VALUES_PER_PARTITION) or 1
    ranged = materialize(
        counts.repartitionByRange(parts, "k", "v").withColumn("pid", F.spark_partition_id()), "value-ranges"
    )
    totals = ranged.groupBy("k", "pid").agg(F.sum("c").alias("t")).orderBy("k", "pid").collect()
    spans: dict[str, list[tuple[int, int, int]]] = {c: [] for c in columns}
    for r in totals:
        start = spans[r["k"]][-1][2] if spans[r["k"]] else 0
        spans[r["k"]].append((r["pid"], start, start + r["t"]))
    wanted: dict[tuple[str, int], tuple[int, int]] = {}
    plan: dict[str, list[tuple[int, int, float]]] = {}
    for c in columns:
        n = spans[c][-1][2] if spans[c] else 0
        plan[c] = []
        for p in probs:
            if n == 0:
                continue
            pos = p * (n - 1)
            lo_rank = int(pos)
            hi_rank = min(lo_rank + 1, n - 1)
            plan[c].append((lo_rank, hi_rank, pos - lo_rank))
            for rank in (lo_rank, hi_rank):
                pid, start, _ = next(s for s in spans[c] if s[1] <= rank < s[2])
                wanted[(c, rank)] = (pid, rank - start)
    found: dict[tuple[str, int], float] = {}
    if wanted:
        pids = sorted({pid for pid, _ in wanted.values()})
        running = F.sum("c").over(
            Window.partitionBy("k", "pid").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        scanned = ranged.where(F.col("pid").isin(*pids)).withColumn("cum", running)
        asks = spark.createDataFrame(
            [(c, rank, pid, local) for (c, rank), (pid, local) in wanted.items()],
            "k STRING, rank BIGINT, pid INT, local BIGINT",
        )
        # Per wanted rank, the smallest value whose running count passes it.
        hits = (
            scanned.join(F.broadcast(asks), ["k", "pid"])
            .where(F.col("cum") > F.col("local"))
            .groupBy("k", "rank")
            .agg(F.min("v").alias("v"))
            .collect()
        )
        found = {(r["k"], r["rank"]): r["v"] for r in hits}
    out: dict[str, list[float | None]] = {}
    for c in columns:
        if not plan[c]:
            out[c] = [None] * len(probs)
            continue
        vals = []
        for lo_rank, hi_rank, frac in plan[c]:
            a, b = found[(c, lo_rank)], found[(c, hi_rank)]
            vals.append(a + (b - a) * frac if frac else a)
        out[c] = vals
    return out


def describe_numeric(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample deviation, min, quantiles (linear interpolation) and max per column.

    Moments come from one aggregation over all columns; the quantiles are
    exact order statistics found by ``exact_quantiles``.
    """
    quantiles = exact_quantiles(df, columns, probs)
    aggs = []
    for i, c in enumerate(columns):
        x = col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    a = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        q = quantiles[c]
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
                F.col(f"min{i}").alias("min"),
                F.lit(q[0]).cast("double").alias("q25"),
                F.lit(q[1]).cast("double").alias("q50"),
                F.lit(q[2]).cast("double").alias("q75"),
                F.col(f"max{i}").alias("max"),
            )
        )
    return a.select(F.explode(F.array(*rows)).alias("e")).select("e.*")


def bin_of(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin 1..bins of ``x``: bin b covers [lo + (b-1)w, lo + bw), the maximum in bin ``bins``.

    ``lo == hi`` widens the range by 0.5 each way.
    """
    lo2 = F.when(lo == hi, lo - 0.5).otherwise(lo)
    hi2 = F.when(lo == hi, hi + 0.5).otherwise(hi)
    w = (hi2 - lo2) / bins
    b = F.floor((x - lo2) / w).cast("int") + 1
    # Correct the division's rounding against the stated edges.
    b = F.when(x < lo2 + (b - 1) * w, b - 1).when(x >= lo2 + b * w, b + 1).otherwise(b)
    return F.least(F.greatest(b, F.lit(1)), F.lit(bins))


def _checkpointed(df: DataFrame) -> DataFrame:
    """Write a narrow intermediate to the shared checkpoint folder and read it from there.

    The bounds and the counts are then two cheap scans of it instead of two
    runs of whatever produced it, and a lost executor costs no recomputation.
    """
    return materialize(df, "points")


def _widened(lo: float, hi: float) -> tuple[float, float]:
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def histogram(df: DataFrame, column: str | Column, bins: int = 10) -> DataFrame:
    """Equal-width bin counts of the non-null values, empty bins included.

    The values are checkpointed, their range read (one row to the driver),
    and the counts are one aggregation with the bounds as literals; the
    ``bins`` edge rows are joined to the at most ``bins`` count rows.  No row
    when there are no values.
    """
    x = (col(column) if isinstance(column, str) else column).cast("double")
    vals = _checkpointed(df.select(x.alias("x")).where(F.col("x").isNotNull()))
    r = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    if r["lo"] is None:
        return spark.createDataFrame([], "bin INT, lower DOUBLE, upper DOUBLE, rows BIGINT")
    lo, hi = _widened(r["lo"], r["hi"])
    w = (hi - lo) / bins
    counts = (
        vals.select(bin_of(F.col("x"), F.lit(r["lo"]), F.lit(r["hi"]), bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("id") * F.lit(w)).alias("upper"),
    )
    return (
        edges.join(F.broadcast(counts), "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows"))
        .orderBy("bin")
    )


def pair_density(df: DataFrame, x: Column, y: Column, bins: int = 10) -> DataFrame:
    """Two-dimensional equal-width bin counts of (x, y); only non-empty cells.

    Rows with a null on either axis are skipped; fill them first to count
    them.  The points are checkpointed and their ranges read first, as in
    ``histogram``.
    """
    pts = _checkpointed(
        df.select(x.alias("x"), y.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )
    r = pts.agg(F.min("x").alias("xl"), F.max("x").alias("xh"), F.min("y").alias("yl"), F.max("y").alias("yh")).first()
    if r["xl"] is None:
        return df.sparkSession.createDataFrame([], "x_bin INT, y_bin INT, rows BIGINT")
    return (
        pts.select(
            bin_of(F.col("x"), F.lit(r["xl"]), F.lit(r["xh"]), bins).alias("x_bin"),
            bin_of(F.col("y"), F.lit(r["yl"]), F.lit(r["yh"]), bins).alias("y_bin"),
        )
        .groupBy("x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def pattern_coverage(df: DataFrame, text: Column, patterns: Mapping[str, Column]) -> DataFrame:
    """How many texts satisfy each named match condition, in one pass."""
    return df.agg(
        F.count(text).alias("texts"), *[F.count_if(text.isNotNull() & m).alias(n) for n, m in patterns.items()]
    )


def slice_rows(df: DataFrame, order_by: str, n: int, offset: int = 0, from_end: bool = False, total: int | None = None):
    """Rows at positions [offset, offset + n) in ``order_by`` order, or the last ``n`` rows.

    Adds ``position``, the 0-based place in the whole order.  Planned as a
    distributed top-k: each task keeps at most ``offset + n`` rows.
    """
    if from_end:
        if total is None:
            total = df.count()
        last = df.orderBy(F.desc(order_by)).limit(n)
        start = max(total - n, 0)
        ranked = last.withColumn("_r", F.row_number().over(_whole_order(order_by)) - 1)
        return ranked.withColumn("position", (F.lit(start) + F.col("_r")).cast("long")).drop("_r")
    part = df.orderBy(order_by).offset(offset).limit(n) if offset else df.orderBy(order_by).limit(n)
    ranked = part.withColumn("_r", F.row_number().over(_whole_order(order_by)) - 1)
    return ranked.withColumn("position", (F.lit(offset) + F.col("_r")).cast("long")).drop("_r")


def _whole_order(order_by: str):
    from pyspark.sql import Window

    # Applied only to an already limited handful of rows.
    return Window.orderBy(order_by)


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) distinct rows, uniformly without replacement, repeatable by seed.

    Rows are ranked by a seeded 64-bit hash of their key, a random
    permutation, and the first ``n`` are kept: a distributed top-k.
    """
    h = F.xxhash64(F.lit(seed), col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")
