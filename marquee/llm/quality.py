"""Quality rules with a certified limit on wrongly rejected documents.

Documents that are too short or mostly repeat themselves are rejected
outright.  The rest get a junk score, and a cutoff per stratum decides.  A
cutoff is only used when labelled documents prove, by an exact binomial bound,
that it rejects at most a stated share of that stratum's good documents.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.names import col
from marquee.session import materialize, table_path

#: Junk scores above which a document may be rejected, most lenient first.
CUTOFFS = (4.0, 3.0, 2.5, 2.0, 1.5, 1.25, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1)


def _held(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, even when a lambda reads it many times."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``_quality`` of counts over each whole text.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_marks`` (``!`` and
    ``?``), ``n_lines`` and ``n_dup_lines`` (lines with a word, and those equal
    to an earlier line), ``n_repeat_words`` (words in three-word windows found
    more than once in the text), ``base_failed`` and ``junk``, the score that
    the cutoffs apply to.  A null text counts as an empty one.
    """
    text_or_empty = F.coalesce(col(text), F.lit(""))
    spaced = text_or_empty
    for space in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    df = _held(documents, "_words", F.array_remove(F.split(spaced, " "), ""))
    words, n = F.col("_words"), F.size("_words")
    df = _held(
        df,
        "_windows",
        F.transform(
            F.slice(words, 1, F.greatest(n - 2, F.lit(0))),
            lambda w, i: F.coalesce(F.xxhash64(w, words[i + 1], words[i + 2]), F.lit(0).cast("long")),
        ),
    )
    windows = F.col("_windows")
    # In texts that repeat a window, each hash takes the window's position into its low bits, and sorting
    # brings equal windows together.
    df = _held(df, "_low", F.call_function("shiftleft", F.lit(1).cast("long"), F.char_length(F.bin(n))) - 1)
    low = F.col("_low")
    df = _held(
        df,
        "_sorted",
        F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.sort_array(F.transform(windows, lambda h, i: F.coalesce(h.bitwiseOR(low) - low + i, F.lit(0).cast("long")))),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    ordered = F.col("_sorted")
    df = _held(
        df,
        "_alike",
        F.filter(
            ordered,
            lambda x, i: (x.bitwiseOR(low) >= F.get(ordered, i + 1)) | (x <= F.get(ordered, i - 1).bitwiseOR(low)),
        ),
    )
    alike = F.col("_alike")

    def window(x: Column) -> Column:
        return F.slice(words, x.bitwiseAND(low).cast("int") + 1, 3)

    df = _held(
        df,
        "_repeated",
        F.sort_array(
            F.transform(
                F.filter(
                    alike, lambda x, i: (window(x) == window(F.get(alike, i + 1))) | (window(x) == window(F.get(alike, i - 1)))
                ),
                lambda x: x.bitwiseAND(low).cast("int"),
            )
        ),
    )
    repeated = F.col("_repeated")
    covered = F.aggregate(
        F.transform(repeated, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(repeated, i + 1) - x, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda a, b: a + b,
    )
    df = _held(df, "_lines", F.filter(F.split(text_or_empty, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")))
    df = _held(df, "_signs", F.array_join(F.regexp_extract_all(text_or_empty, F.lit("[#*$%&|<>!?]+"), F.lit(0)), ""))
    df = _held(
        df,
        "_counts",
        F.struct(
            n.cast("long").alias("n_words"),
            F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace("_signs", "[!?]", "")).cast("long").alias("n_symbols"),
            F.char_length(F.regexp_replace("_signs", "[^!?]", "")).cast("long").alias("n_marks"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            covered.alias("n_repeat_words"),
        ),
    )
    c = F.col("_counts")
    failed = (c.n_words < 50) | (100 * c.n_repeat_words > 50 * c.n_words)
    junk = (c.n_symbols + c.n_marks + c.n_repeat_words) / F.greatest(c.n_words, F.lit(1)) + c.n_dup_lines / F.greatest(
        c.n_lines, F.lit(1)
    )
    made = ("_words", "_windows", "_low", "_sorted", "_alike", "_repeated", "_lines", "_signs", "_counts")
    return df.withColumn("_quality", c.withField("base_failed", failed).withField("junk", junk)).drop(*made)


def _binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term from k down; exact for k below n * p."""
    log_choose = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        F.lit(0.0),
        lambda total, i: total + F.log((n - k + i) / i),
    )
    first = F.exp(log_choose + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def step(a: Column, i: Column) -> Column:
        term = a.term * i * (1 - p) / ((n - i + 1) * p)
        return F.struct(term.alias("term"), (a.total + term).alias("total"))

    down = F.when(k > 0, F.sequence(k, F.lit(1).cast("long"), F.lit(-1).cast("long")))
    return first * F.coalesce(F.aggregate(down, start, step, lambda a: a.total), F.lit(1.0))


def certified_cutoffs(
    judged: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    key: str = "doc_id",
    most_rejected: float = 0.02,
    risk: float = 0.05,
    cutoffs: Sequence[float] = CUTOFFS,
) -> DataFrame:
    """One row ``(_stratum, _cutoff)`` per stratum that has a certified cutoff.

    ``judged`` holds ``key``, ``stratum`` and ``_quality``; ``labels`` holds
    ``key`` and ``quality`` (1 good, 0 bad; others are ignored).  In each
    stratum the cutoffs are tested from the most lenient on, and testing ends
    at the first that cannot be certified, so each test may use the stratum's
    whole share of ``risk``; the strata share ``risk`` equally.  With
    probability ``1 - risk`` no cutoff returned rejects over ``most_rejected``
    of the good documents in its stratum.  Of those certified, the one is taken
    that rejects most bad documents after taking off the good ones, the more
    lenient on a tie.  A stratum
    with too few labels gets none, and nothing in it is rejected by score.
    """
    marks = labels.where(F.col("quality").isin(0, 1)).select(col(key).alias("_key"), F.col("quality").alias("_good")).distinct()
    known = (
        judged.where(~F.col("_quality.base_failed"))
        .select(col(key).alias("_key"), col(stratum).alias("_stratum"), F.col("_quality.junk").alias("_junk"))
        .join(marks, "_key")
    )
    counts = [F.sum("_good").alias("_n"), F.count_if(F.col("_good") == 0).alias("_bad")]
    for i, cut in enumerate(cutoffs):
        over = F.col("_junk") > cut
        counts += [F.count_if(over & (F.col("_good") == 1)).alias(f"_k{i}"), F.count_if(over & (F.col("_good") == 0)).alias(f"_b{i}")]
    tests = F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(c).alias("_cutoff"), F.col(f"_k{i}").alias("k"), F.col(f"_b{i}").alias("caught")) for i, c in enumerate(cutoffs)]
    )
    each = known.groupBy("_stratum").agg(*counts)
    strata = Window.partitionBy()  # a row per stratum
    each = each.withColumn("_strata", F.count(F.lit(1)).over(strata)).select("_stratum", "_n", "_strata", F.explode(tests).alias("t"))
    k, n = F.col("t.k"), F.col("_n")
    proven = F.when(k < n * most_rejected, _binomial_tail(k, n, most_rejected) <= risk / F.col("_strata")).otherwise(False)
    failed_before = F.max((~F.col("_proven")).cast("int")).over(Window.partitionBy("_stratum").orderBy("t.i"))
    return (
        each.withColumn("_proven", proven)
        .withColumn("_failed", failed_before)
        .where((F.col("_failed") == 0) & (F.col("t.caught") > 0))
        .groupBy("_stratum")
        .agg(F.max_by("t._cutoff", F.struct(F.col("t.caught") - k, -F.col("t.i"))).alias("_cutoff"))
    )


def with_verdict(judged: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add boolean ``_kept``: false for a failed base rule or a junk score above the stratum's cutoff."""
    kept = ~F.col("_quality.base_failed") & (F.col("_cutoff").isNull() | (F.col("_quality.junk") <= F.col("_cutoff")))
    return (
        judged.join(cutoffs, col(stratum).eqNullSafe(F.col("_stratum")), "left").withColumn("_kept", kept).drop("_stratum", "_cutoff")
    )


def keep_good_documents(documents: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id") -> DataFrame:
    """The documents that pass the rules, with their columns unchanged.

    Rows are judged one by one, so repeated rows share their fate.  Documents
    with a null or empty text fail the length rule.
    """
    # The caller's columns travel inside one, so none of their names can clash.
    rows = documents.select(
        F.struct(*[col(c) for c in documents.columns]).alias("row"),
        col(key).alias("key"),
        col(stratum).alias("stratum"),
        col("text").alias("text"),
    )
    known = labels.select(col(key).alias("key"), "quality")
    # All texts are measured before they meet the labels: a join of the texts would shuffle the whole corpus.
    cutoffs = materialize(certified_cutoffs(with_measures(rows.drop("row")), known, "stratum", "key"), "quality-cutoffs")
    return with_verdict(with_measures(rows), cutoffs, "stratum").where("_kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, whether a base rule failed, and whether it is kept."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    judged = materialize(with_measures(documents).drop("text"), "quality-measures")
    decided = with_verdict(judged, certified_cutoffs(judged, labels))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "junk")
    return decided.select("doc_id", *[F.col(f"_quality.{n}").alias(n) for n in names], F.col("_kept").alias("kept"))
