"""Literal text of nested catalog columns."""

from __future__ import annotations

import ast
import json

import pytest
from pyspark.sql import functions as F

from marquee.functions.literals import read_literal
from marquee.plans.catalog import NESTED_COLUMNS, next_catalog, typed_catalog_lists

ITEMS = "array<struct<id:bigint,name:string>>"
READABLE = {
    "[]": [],
    " [ ] ": [],
    "[{'id': 1, 'name': 'Drama'}]": [(1, "Drama")],
    '[{\'name\': "O\'Neil", \'extra\': [1, {\'x\': None}], \'id\': 7}]': [(7, "O'Neil")],
    r"""[{'id': 1, 'name': 'say "hi", it\'s a \\'}]""": [(1, 'say "hi", it\'s a \\')],
    r'''[{"id": 1, "name": "a \"b\" c \\\" d"}]''': [(1, 'a "b" c \\" d')],
    "[{'id': None, 'name': None}, {'id': 2}, {'id': 2}]": [(None, None), (2, None), (2, None)],
    "[{'id': 3, 'name': 'tab\t line\n {}[],: None é 漢'}]": [(3, "tab\t line\n {}[],: None é 漢")],
    "[{'id': 4, 'name': '" + "long \\' " * 20_000 + "'}]": [(4, "long ' " * 20_000)],
}
UNREADABLE = [
    None, "", "nan", "[", "[{'id': 1}", "{'id': 1}", "[{'id': 1}] x", "[{'id': 1}] []", "[{'id': 1}], []",
    "[{'id' 1}]", "[{'id': 1, 'name': 'A''B'}]", "[{'id': 1, 'name': 'A}]", "['a']", "Drama",
]


def test_lists_of_items(spark):
    rows = [(i, t) for i, t in enumerate([*READABLE, *UNREADABLE])]
    df = spark.createDataFrame(rows, "i int, t string").select("i", "t", read_literal(F.col("t"), ITEMS).alias("v"))
    for row in df.collect():
        want = READABLE.get(row.t) if row.i < len(READABLE) else None
        assert (None if row.v is None else [tuple(x) for x in row.v]) == want, row.t


@pytest.mark.parametrize("text,want", [("{'name': 'B', 'id': 5}", (5, "B")), ("[]", None), ("[{'id': 5}]", None), ("{}", (None, None)), (None, None)])
def test_one_item(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string").select(read_literal(F.col("t"), "struct<id:bigint,name:string>").alias("v"))
    found = df.first().v
    assert (None if found is None else tuple(found)) == want


def test_catalog_lists_agree_with_python(spark, data_dir):
    tables = f"{data_dir}/sf0.01"

    def plain(value):
        return value.asDict() if hasattr(value, "asDict") else [v.asDict() for v in value] if value is not None else None

    got = sorted(json.dumps([r.id, *[plain(r[c]) for c in NESTED_COLUMNS]], sort_keys=True) for r in typed_catalog_lists(spark, tables).collect())
    kept = next_catalog(spark, tables).where("adult = 'False'").collect()
    want = sorted(json.dumps([int(r.id), *[None if r[c] is None else ast.literal_eval(r[c]) for c in NESTED_COLUMNS]], sort_keys=True) for r in kept)
    assert got == want and len(got) > 500
