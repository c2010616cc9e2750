"""Operators on records held as ``MAP<STRING, VARIANT>``.

Filtering and renaming look at key presence, which a map keeps and a wide
table loses (an absent key and JSON null would both become null).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.records import FIELDS


def has_key(fields: Column, key: str) -> Column:
    """Whether the record holds the key, even with a JSON null value."""
    return F.map_contains_key(fields, F.lit(key))


def holds_keys(fields: Column, any_of: Sequence[str] = (), all_of: Sequence[str] = (), none_of: Sequence[str] = ()) -> Column:
    """Whether a record has at least one of ``any_of``, all of ``all_of`` and none of ``none_of``.

    A key holding JSON null counts as present.
    """
    cond = F.lit(True)
    if any_of:
        anyc = F.lit(False)
        for k in any_of:
            anyc = anyc | has_key(fields, k)
        cond = cond & anyc
    for k in all_of:
        cond = cond & has_key(fields, k)
    for k in none_of:
        cond = cond & ~has_key(fields, k)
    return cond


def filter_by_keys(
    records: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
    fields: str = FIELDS,
) -> DataFrame:
    """Keep the records for which ``holds_keys`` is true."""
    return records.where(holds_keys(F.col(fields), any_of, all_of, none_of))


def _key_list(keys: Sequence[str]) -> Column:
    return F.array(*[F.lit(k) for k in keys])


def folded_entries(fields: Column, keys: Sequence[str]) -> Column:
    """The entries of ``keys`` present in the record, as a map."""
    names = _key_list(keys)
    return F.map_filter(fields, lambda k, v: F.array_contains(names, k))


def fold_keys(records: DataFrame, keys: Sequence[str], into: str, fields: str = FIELDS) -> DataFrame:
    """Move the present ``keys`` into one object-valued key ``into``, omitted when none is present."""
    m = F.col(fields)
    names = _key_list(keys)
    rest = F.map_filter(m, lambda k, v: ~F.array_contains(names, k) & (k != F.lit(into)))
    folded = folded_entries(m, keys)
    grouped = F.create_map(F.lit(into), F.to_variant_object(folded))
    merged = F.when(F.cardinality(folded) > 0, F.map_concat(rest, grouped)).otherwise(
        F.map_filter(m, lambda k, v: ~F.array_contains(names, k))
    )
    return records.withColumn(fields, merged)


def alias_winners(fields: Column, rules: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Per target, the first present key of its list: ``array<struct<target, source_key, value>>``.

    ``rules`` pairs each target with its keys in precedence order (the
    target's own name belongs in the list where it ranks).  Targets with no
    present key are left out.
    """
    entries = []
    for target, sources in rules:
        pick = None
        for key in reversed(list(sources)):
            hit = F.struct(
                F.lit(target).alias("target"),
                F.lit(key).alias("source_key"),
                F.try_element_at(fields, F.lit(key)).alias("value"),
            )
            pick = F.when(has_key(fields, key), hit) if pick is None else F.when(has_key(fields, key), hit).otherwise(pick)
        entries.append(pick)
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def merge_aliases(records: DataFrame, rules: Sequence[tuple[str, Sequence[str]]], fields: str = FIELDS) -> DataFrame:
    """Replace alias keys by their target; the winning value is kept, the others dropped.

    Values are never combined.
    """
    m = F.col(fields)
    involved = sorted({k for t, srcs in rules for k in (*srcs, t)})
    names = _key_list(involved)
    rest = F.map_filter(m, lambda k, v: ~F.array_contains(names, k))
    winners = alias_winners(m, rules)
    merged = F.map_from_entries(F.transform(winners, lambda e: F.struct(e["target"], e["value"])))
    return records.withColumn(fields, F.map_concat(rest, merged))
