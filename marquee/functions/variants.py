"""Expressions over single JSON values held as VARIANT.

A scraped infobox value is a string, a list of strings, a number, JSON null
or, rarely, an object.  These helpers name the kind of a value and flatten it
to text the way the cleaning job reads it: lists joined by single spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def value_kind(v: Column) -> Column:
    """'null', 'string', 'array', 'number', 'boolean' or 'object'; SQL null if absent."""
    head = F.substring_index(F.schema_of_variant(v), "<", 1)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(head == "STRING", F.lit("string"))
        .when(head == "ARRAY", F.lit("array"))
        .when(head == "OBJECT", F.lit("object"))
        .when(head == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def is_json_string(v: Column) -> Column:
    """Whether the value is a JSON string."""
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def string_value(v: Column) -> Column:
    """The text of a JSON string; null for every other kind."""
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))


def value_text(v: Column, sep: str = " ") -> Column:
    """A string's own text, a list's elements joined by ``sep``, other values as JSON text.

    JSON null and absent values give null.  A value is a list exactly when
    it casts to ``array<string>``; any other value reads as its string text
    (numbers, booleans and objects as JSON).  Two casts, no type dispatch,
    so wide projections stay small for code generation.
    """
    items = F.try_variant_get(v, "$", "array<string>")
    return F.when(items.isNotNull(), F.array_join(items, sep)).otherwise(F.try_variant_get(v, "$", "string"))


def text_list(v: Column) -> Column:
    """A list as its texts, any other non-null value as a one-item list, null as null."""
    items = F.try_variant_get(v, "$", "array<string>")
    text = F.try_variant_get(v, "$", "string")
    return F.coalesce(items, F.when(text.isNotNull(), F.array(text)))


def value_json(v: Column) -> Column:
    """Compact JSON text of a value, non-ASCII characters kept as they are; null for JSON null."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))
