"""What each document filter removes in every order of application.

Filters overlap, so what one removes depends on those before it.  Documents
are first counted by the set of filters they fail (a mask cell).  A recursive
query then extends every order of filters by each filter not yet in it and
reads that step's losses off the cells, so no order touches the documents again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.names import col
from marquee.session import materialize, table_path

#: The filters by letter; a document's mask holds bit 2 ** i if it fails the i-th.
FILTERS = {
    "A": "under 50 words",
    "B": "under 65 % of the words are distinct",
    "C": "over 5 % of the characters are capitals A to Z",
    "D": "holds one of # $ % & * |",
    "E": "the same text stands under a smaller id",
}
COPY_BIT = 1 << list(FILTERS).index("E")

_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def _mask(text: Column) -> Column:
    """Bits of the filters that look at the text alone."""
    spaced = text
    for space in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    words = F.array_remove(F.split(spaced, " "), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = (
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals > 5 * F.char_length(text),
        text.rlike(r"[#$%&*|]"),
    )
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def failure_cells(
    documents: DataFrame, labels: DataFrame, part: str = "source", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row ``(part, cells)`` per value of ``part``: documents counted by the filters they fail.

    ``cells`` is an array of ``(mask, n, good, toxic)`` with at most one entry
    per mask; ``good`` and ``toxic`` count documents labelled ``quality = 1``
    and ``toxic = 1``.  A null text counts as empty, and a null part as the
    empty string.  Of rows with one text, the one with the smallest ``key`` is
    the original and all others are copies, also those that repeat its key;
    null keys come last.
    """
    marks = labels.groupBy(col(key).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    whole = F.coalesce(col(text), F.lit(""))
    judged = documents.select(
        col(key).alias("id"),
        F.coalesce(col(part).cast("string"), F.lit("")).alias("part"),
        _mask(whole).alias("mask"),
        F.unhex(F.sha2(whole, 256)).alias("digest"),
    )
    judged = materialize(judged.join(marks, "id", "left").fillna(0, ["good", "toxic"]), "filter-failures")
    groups = ("part", "mask")
    counts = [F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    # All rows count as copies at first; then each text's first row moves to the originals.
    rows = judged.groupBy(*groups).agg(*counts)
    place = F.struct(F.col("id").isNull(), "id", "part", "mask")
    firsts = judged.groupBy("digest").agg(F.min_by(F.struct("part", "mask", "good", "toxic"), place).alias("first"))
    firsts = firsts.select("first.*").groupBy(*groups).agg(*counts)
    copied = F.col("mask").bitwiseOR(F.lit(COPY_BIT)).alias("mask")
    sums = ("n", "good", "toxic")
    every = (
        rows.select("part", copied, *sums)
        .unionByName(firsts)
        .unionByName(firsts.select("part", copied, *[(-F.col(c)).alias(c) for c in sums]))
    )
    cells = every.groupBy(*groups).agg(*[F.sum(c).alias(c) for c in sums]).where(F.col("n") > 0)
    return cells.groupBy("part").agg(F.collect_list(F.struct("mask", *sums)).alias("cells"))


def _total(what: str, where: str) -> str:
    return f"aggregate(cells, 0L, (total, x) -> total + if({where}, x.{what}, 0L))"


_FAILS = "(x.mask & f.bit) <> 0"
_NEW = f"{_FAILS} AND (x.mask & applied) = 0"
_LETTERS = ", ".join(f"named_struct('letter', '{letter}', 'bit', {1 << i})" for i, letter in enumerate(FILTERS))

#: Every beginning of every order, one filter longer at each level, with what its last filter does there.
FILTER_STEPS = f"""
WITH RECURSIVE steps(part, prefix, applied, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, '', 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {{cells}}
  UNION ALL
  SELECT part, prefix || f.letter, applied | f.bit,
         {_total("n", "(x.mask & (applied | f.bit)) = 0")},
         {_total("n", _NEW)},
         {_total("n", f"{_FAILS} AND (x.mask & applied) <> 0")},
         {_total("n", "x.mask = f.bit")},
         {_total("good", _NEW)},
         {_total("toxic", _NEW)}
  FROM (SELECT part, prefix, applied, explode(filter(array({_LETTERS}), l -> (l.bit & applied) = 0)) AS f FROM steps)
  JOIN {{cells}} USING (part)
)
SELECT * FROM steps WHERE prefix <> ''
"""


def audit_orders(cells: DataFrame) -> DataFrame:
    """One row per part, ``filter_order`` and ``step``: what the step's filter does after those before it.

    ``cells`` comes from ``failure_cells``.  Documents are counted as ``kept``
    after the step, ``removed`` by it, ``redundant`` (it fails them, but an
    earlier filter did too), ``unique_fails`` (no other filter fails them), and
    ``good_lost`` and ``toxic_lost`` among the removed.  ``shapley`` sums what
    the filter removes over all orders.  Counts of zero are included.
    """
    spark = cells.sparkSession
    cells = materialize(cells, "filter-cells")
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")  # the query returns 325 rows for each part, however many parts there are
    try:
        steps = materialize(spark.sql(FILTER_STEPS, cells=cells), "filter-steps")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
    size = len(FILTERS)
    orders = steps.where(F.length("prefix") == size).select(
        "part",
        F.col("prefix").alias("filter_order"),
        F.explode(F.sequence(F.lit(1), F.lit(size))).alias("step"),
        F.expr("left(prefix, step)").alias("prefix"),
    )
    # A beginning of k filters belongs to (size - k)! orders.
    orders_with = F.factorial(size - F.length("prefix"))
    shares = steps.groupBy("part", F.right("prefix", F.lit(1)).alias("letter")).agg(F.sum(F.col("removed") * orders_with).alias("shapley"))
    each = orders.join(steps, ["part", "prefix"]).withColumn("letter", F.right("prefix", F.lit(1))).join(shares, ["part", "letter"])
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return each.select("part", "filter_order", "step", *counts)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effect of each document filter at each step of every order, per source."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return audit_orders(failure_cells(documents, labels))
