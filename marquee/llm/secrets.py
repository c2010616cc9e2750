"""Search for secrets in whole texts through a trigram index.

A rule's regular expression says which three-letter sequences a match must
contain.  An inverted index of those trigrams names the documents that can
match at all, and only they are searched with the expression.  Rules without
mandatory trigrams are searched in every document.  Everything runs as
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.names import col
from marquee.session import materialize, table_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


_KEY = "[A-Za-z0-9+/=]"
_WRAP = r"""[\s\\"'>#|,]"""
_LINE_END = r"""(?=[\x20\t\\"',]*+(?![^\r\n]))"""
#: A private key from its BEGIN to its END line.  Where the next dashes are no
#: END line, it ends with the key's lines: header fields, runs of at least 16
#: base64 characters, and a shorter last one that fills its line or has a digit,
#: a sign or mixed case.  Lines may be quoted, indented, or broken by ``\n``.
#: Single characters are repeated, not groups, so long keys need no deep stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?>[\s\S]*?(?=-----))-----END [A-Z ]*PRIVATE KEY-----|"
    rf"(?:(?:{_WRAP}*+[A-Za-z-]+:\x20[^\n\\]*+){{0,9}}+(?={_WRAP}*+{_KEY}{{16}})"
    rf"(?>[\s\S]*?{_KEY}(?!{_KEY})(?!{_WRAP}*+{_KEY}{{16}}))(?:\r?\n[\x20\t>#|\"']*+{_KEY}++{_LINE_END})?)?"
    rf"(?:{_WRAP}++(?=[A-Za-z]*+[0-9+/=]|[A-Z]*+[a-z]++[A-Z]){_KEY}++)?)?"
)

RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("private_key", PRIVATE_KEY),
)
BASE_KINDS = ("assign", "access", "hex")

#: Documents whose ids fall into one range of this length share a list of postings.
BLOCK_IDS = 4096

_GAP = "\0"


def _skeletons(parsed, most: int = 64) -> set[str]:
    """The literal texts that matches are made of, lower-cased, with a gap where anything may stand."""
    parts: list[set[str]] = []
    for kind, value in parsed:
        if kind is op.LITERAL:
            part = {chr(value).lower()}
        elif kind is op.SUBPATTERN:
            part = _skeletons(value[-1])
        elif kind is op.BRANCH:
            part = set().union(*(_skeletons(branch) for branch in value[1]))
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1) and all(k is op.LITERAL for k, _ in value[2]):
            part = {""} | _skeletons(value[2])
        elif kind is op.MAX_REPEAT and value[0] == 1:
            part = {text + _GAP for text in _skeletons(value[2])}
        elif kind is op.AT:
            part = {""}
        else:
            part = {_GAP}
        parts.append(part)
    if reduce(lambda n, part: n * len(part), parts, 1) > most:
        return {_GAP}
    return {"".join(texts) for texts in product(*parts)}


def trigram_query(pattern: str) -> list[set[str]]:
    """Sets of trigrams; a match contains all trigrams of at least one set, in either case.

    Empty when some match needs no trigram, so every text must be searched.
    """
    sets = []
    for skeleton in sorted(_skeletons(_parser.parse(pattern))):
        sets.append({run[i : i + 3] for run in skeleton.split(_GAP) for i in range(len(run) - 2)})
    return sets if all(sets) else []


def candidates(documents: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``(key, _rules)`` per document that the index names for at least one rule, with their numbers."""
    queries = {i: query for i, rule in enumerate(rules) if (query := trigram_query(rule.pattern))}
    trigrams = sorted(set().union(*(s for query in queries.values() for s in query)))
    lowered = documents.select(col(key).alias("_id"), F.explode(F.array(F.lower(col(text)))).alias("_text"))
    found = F.array_compact(F.array(*[F.when(F.contains("_text", F.lit(t)), F.lit(t)) for t in trigrams]))
    postings = (
        lowered.select("_id", F.explode(found).alias("_trigram"))
        .groupBy(F.floor(F.col("_id") / BLOCK_IDS).alias("_block"), "_trigram")
        .agg(F.collect_set("_id").alias("_ids"))
    )
    blocks = postings.groupBy("_block").agg(F.map_from_entries(F.collect_list(F.struct("_trigram", "_ids"))).alias("_index"))
    none = F.array().cast("array<bigint>")

    def listed(trigram: str) -> Column:
        return F.coalesce(F.col("_index")[trigram].cast("array<bigint>"), none)

    def hits(number: int) -> Column:
        ids = reduce(F.array_union, [reduce(F.array_intersect, [listed(t) for t in sorted(s)]) for s in queries[number]])
        return F.transform(ids, lambda x: F.struct(x.alias("_id"), F.lit(number).alias("_rule")))

    return (
        blocks.select(F.explode(F.concat(*map(hits, queries))).alias("h"))
        .groupBy(F.col("h._id").alias(key))
        .agg(F.collect_set("h._rule").alias("_rules"))
    )


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """The spans of a rule's matches: start and end in characters and the rule's number."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    matches = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
        between.alias("before"),
    )
    kind = "struct<start:int,kind:int,end:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("spans"))

    def step(a: Column, m: Column) -> Column:
        begin = a["at"] + F.char_length(m["before"])
        end = begin + F.char_length(m["all"])
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end")).cast(kind)
        long_enough = F.char_length(m["part"]) >= rule.least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(a["spans"], F.array(span))).otherwise(a["spans"]).alias("spans"))

    whole = F.filter(matches, lambda m: m["all"].isNotNull())
    return F.when(text.rlike(rule.pattern), F.aggregate(whole, start, step, lambda a: a["spans"]))


def with_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``_secrets``: all spans ``(start, kind, end)`` of a text, by start and then by rule.

    ``kind`` is the rule's number; positions count characters from 0, the end
    exclusive.  Matches of one rule do not overlap, those of two rules may.  A
    null text has none.  ``key`` is an integer; documents without one are
    searched with every rule, and rows that share one are searched each.
    """
    known = materialize(candidates(documents, rules, key, text), "secret-candidates").withColumnRenamed(key, "_candidate")
    joined = documents.join(known, col(key) == F.col("_candidate"), "left")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    found = []
    for i, rule in enumerate(rules):
        spans = _spans(col(text), i, rule)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("_rules", i) | col(key).isNull(), spans)
        found.append(F.coalesce(spans, none))
    return joined.withColumn("_secrets", F.sort_array(F.concat(*found))).drop("_candidate", "_rules")


def mask_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace each secret in ``text`` by ``<secret>``, overlapping ones by a single mark; other columns stay."""
    found = F.col("_secrets")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(a: Column, s: Column) -> Column:
        fresh = F.concat(a["out"], F.substring("text", a["at"] + 1, s["start"] - a["at"]), F.lit("<secret>"))
        return F.struct(
            F.greatest(a["at"], s["end"]).alias("at"), F.when((s["start"] >= a["at"]), fresh).otherwise(a["out"]).alias("out")
        )

    masked = F.aggregate(
        found, start, step, lambda a: F.concat(a["out"], F.substring("text", a["at"] + 1, F.char_length("text")))
    )
    clean = F.when(F.size(found) > 0, masked).otherwise(F.col("text"))
    # The caller's columns travel inside one, so none of their names can clash.
    others = F.struct(*[col(c) for c in documents.columns if c != text])
    rows = with_secrets(documents.select(others.alias("row"), col(key).alias("key"), col(text).alias("text")), rules, "key", "text")
    return rows.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: how many of each base kind, where all of them are, and a digest of the base ones."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    kinds = F.array(*[F.lit(r.kind) for r in RULES])
    number = {r.kind: i for i, r in enumerate(RULES)}

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")

    def of(*names: str) -> Column:
        return F.filter("_secrets", lambda s: s["kind"].isin(*[number[n] for n in names]))

    held = with_secrets(documents).select("doc_id", F.explode(F.array("_secrets")).alias("_secrets"))
    return held.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(written(of(*BASE_KINDS)), 256).alias("base_sha256"),
        written(F.col("_secrets")).alias("spans"),
    )
