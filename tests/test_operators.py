"""Operators on small hand-made tables, including odd rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from marquee.operators import profile
from marquee.operators.aggregates import pivot_counts
from marquee.operators.joins import join_with_suffixes
from marquee.operators.records import filter_by_keys, fold_keys, merge_aliases
from marquee.operators.tables import dedup_first, drop_rows, drop_sparse_columns, fill_zero_from, keep_flag, mismatched_rows
from marquee.plans import infobox
from marquee.plans.movies import attach_rating_counts
from marquee.sources.records import parse_records, records_to_table


def _records(spark, objs):
    rows = [(i, o if isinstance(o, str) else json.dumps(o)) for i, o in enumerate(objs)]
    return parse_records(spark.createDataFrame(rows, "record_ord long, record_json string"))


def test_film_filter_counts_null_keys_as_present(spark):
    recs = _records(
        spark,
        [
            {"Director": None, "imdb_link": "x"},
            {"Directed by": "a", "imdb_link": "x", "No. of episodes": None},
            {"Director": "a"},
            {"Directed by": "b", "imdb_link": None},
        ],
    )
    kept = filter_by_keys(recs, any_of=infobox.DIRECTOR_KEYS, all_of=("imdb_link",), none_of=("No. of episodes",))
    assert sorted(r.record_ord for r in kept.collect()) == [0, 3]


def test_fold_and_merge(spark):
    recs = _records(
        spark,
        [
            {"title": "t", "Writer(s)": "A", "Story by": "B", "Written by": "C"},
            {"Released": "A", "Release Date": "B", "Release date": "C", "Japanese": "j", "Hepburn": "h"},
            {"McCune–Reischauer": "dash", "Length": "90 min"},
        ],
    )
    out = merge_aliases(fold_keys(recs, infobox.ALT_TITLE_KEYS, "alt_titles"), infobox.ALIAS_RULES)
    rows = {r.record_ord: r.fields for r in out.collect()}
    assert str(rows[0]["Writer(s)"]) == '"C"' and "Story by" not in rows[0] and "alt_titles" not in rows[0]
    assert str(rows[1]["Release date"]) == '"A"'
    assert json.loads(str(rows[1]["alt_titles"])) == {"Japanese": "j", "Hepburn": "h"}
    assert "McCune–Reischauer" in rows[2] and "alt_titles" not in rows[2]
    assert str(rows[2]["Running time"]) == '"90 min"'


def test_repeated_key_keeps_last_and_non_objects_fail(spark):
    recs = _records(spark, ['{"a": 1, "a": 2}'])
    assert str(recs.first().fields["a"]) == "2"
    with pytest.raises(Exception, match="not a JSON object"):
        _records(spark, ["[1, 2]"]).collect()


def test_drop_sparse(spark):
    rows = [(i, None if i < 8 else 1, None if i < 9 else 1) for i in range(10)]
    df = spark.createDataFrame(rows, "id int, a int, b int")
    assert drop_sparse_columns(df).columns == ["id", "a"]
    assert drop_sparse_columns(df, keep=["b"]).columns == ["id", "a", "b"]


def test_keep_flag_mismatch_drop_fill(spark):
    flags = spark.createDataFrame([("False", 1), ("True", 2), ("junk", 3), (None, 4)], "adult string, k int")
    assert [r.k for r in keep_flag(flags, "adult", "False").collect()] == [1]
    pairs = spark.createDataFrame([("a", "a", 1), ("a", "b", 2), ("a", None, 3), (None, None, 4)], "x string, y string, k int")
    assert sorted(r.k for r in mismatched_rows(pairs, "x", "y").collect()) == [2, 3, 4]
    dated = spark.createDataFrame(
        [("2006-12-18", "1953-08-28", 1), (None, "1953-08-28", 2)], "w string, c string, k int"
    ).select(F.to_date("w").alias("w"), F.to_date("c").alias("c"), "k")
    cond = (F.col("w") > F.lit("1996-01-01").cast("date")) & (F.col("c") < F.lit("1965-01-01").cast("date"))
    assert [r.k for r in drop_rows(dated, cond).collect()] == [2]
    z = spark.createDataFrame([(0.0, 7.0), (5.0, 7.0), (None, 7.0), (0.0, None)], "p double, f double")
    assert [r.p for r in fill_zero_from(z, "p", "f").collect()] == [7.0, 5.0, None, None]


def test_dedup_first_null_keys_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4)], "k string, o long")
    out = sorted(dedup_first(df, ["k"], "o").collect(), key=lambda r: r.o)
    assert [(r.k, r.o) for r in out] == [("a", 1), (None, 3)]
    again = sorted(dedup_first(dedup_first(df, ["k"], "o"), ["k"], "o").collect(), key=lambda r: r.o)
    assert again == out


def test_constant_columns_and_describe(spark):
    df = spark.createDataFrame([("x", None, "x"), ("x", None, None)], "a string, b string, c string")
    got = {r.column_name: r.value for r in profile.constant_columns(df).collect()}
    assert got == {"a": "x", "b": None}
    assert profile.constant_columns(df.limit(0)).count() == 0
    nums = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    d = profile.describe_numeric(nums, ["v"]).first()
    assert (d.q25, d.q50, d.q75) == (1.75, 2.5, 3.25)


def test_join_keeps_repeats(spark):
    left = spark.createDataFrame([("i", "L")], "id string, title string")
    right = spark.createDataFrame([("i", "R1"), ("i", "R2"), (None, "R3")], "id string, title string")
    out = join_with_suffixes(left, right, ["id"], ("_wiki", "_kaggle"))
    assert sorted(r.title_kaggle for r in out.collect()) == ["R1", "R2"]
    assert out.columns == ["id", "title_wiki", "title_kaggle"]


def test_rating_counts_zero_filled(spark):
    movies = spark.createDataFrame([(1,), (2,)], "kaggle_id long")
    rt = spark.createDataFrame([(10, 1, 4.0), (11, 1, 4.0), (12, 1, 0.5), (13, None, 3.0)], "userId long, movieId long, rating double")
    out = {r.kaggle_id: r for r in attach_rating_counts(movies, rt).collect()}
    assert (out[1]["rating_0.5"], out[1]["rating_4.0"], out[2]["rating_0.5"], out[2]["rating_4.0"]) == (1, 2, 0, 0)
    cells = pivot_counts(rt, "movieId", "rating", "userId", prefix="rating_")
    assert cells.where("movieId = 1").first()["rating_3.0"] is None


def test_wide_table_suffixes_case_clashes(spark):
    recs = _records(spark, [{"Budget": "$1", "budget": "$2"}, {"x.y": 1}])
    wide = records_to_table(recs)
    assert wide.columns == ["record_ord", "Budget", "budget_2", "x.y"]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "v double")
    rows = profile.histogram(df, "v", bins=10).collect()
    assert [r.rows for r in rows] == [1, 0, 0, 0, 0, 1, 0, 0, 0, 1]
    one = profile.histogram(spark.createDataFrame([(3.0,)], "v double"), "v", bins=10).collect()
    assert one[0].lower == 2.5 and one[-1].upper == 3.5 and sum(r.rows for r in one) == 1


def test_exact_quantiles_across_many_range_partitions(spark, monkeypatch):
    import numpy as np

    monkeypatch.setattr(profile, "VALUES_PER_PARTITION", 7)
    rng = np.random.default_rng(5)
    a = rng.integers(0, 60, 500).astype(float)
    b = rng.normal(size=300)
    rows = [(float(x), float(b[i]) if i < len(b) else None) for i, x in enumerate(a)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = profile.exact_quantiles(df, ["a", "b"], (0.25, 0.5, 0.75, 0.9))
    for name, vals in (("a", a), ("b", b)):
        want = np.percentile(vals, [25, 50, 75, 90])
        assert np.allclose(got[name], want), (name, got[name], want)
    empty = profile.exact_quantiles(df.where("a < 0"), ["a"], (0.5,))
    assert empty == {"a": [None]}


def test_non_string_and_unmatched_rows(spark):
    from marquee.operators.tables import non_string_rows, unmatched_rows

    recs = _records(spark, [{"v": "s"}, {"v": None}, {"v": [1]}, {"v": 3}, {}])
    cells = recs.select("record_ord", F.try_element_at("fields", F.lit("v")).alias("v"))
    assert sorted(r.record_ord for r in non_string_rows(cells, "v").collect()) == [2, 3]
    texts = spark.createDataFrame([("102 minutes",), ("1 hr",), (None,), ("Unknown",)], "t string")
    assert [r.t for r in unmatched_rows(texts, "t", [r"^\d*\s*m", r"hr"]).collect()] == ["Unknown"]


def test_value_text_and_json_of_every_kind(spark):
    from marquee.functions.variants import text_list, value_json, value_kind, value_text

    # Made-up record holding one value of each JSON kind.
    recs = _records(spark, ['{"s": "é x", "a": ["p", "q"], "n": 1988, "z": null, "b": true, "o": {"k": 1}}'])
    m = F.col("fields")
    row = recs.select(
        *[value_kind(F.try_element_at(m, F.lit(k))).alias(f"k_{k}") for k in "sanzbo"],
        *[value_text(F.try_element_at(m, F.lit(k))).alias(f"t_{k}") for k in "sanzbox"],
        *[value_json(F.try_element_at(m, F.lit(k))).alias(f"j_{k}") for k in "sanzx"],
        text_list(F.try_element_at(m, F.lit("s"))).alias("l_s"),
        text_list(F.try_element_at(m, F.lit("z"))).alias("l_z"),
    ).first()
    assert [row[f"k_{k}"] for k in "sanzbo"] == ["string", "array", "number", "null", "boolean", "object"]
    assert [row[f"t_{k}"] for k in "sanzbx"] == ["é x", "p q", "1988", None, "true", None]
    assert row["t_o"] == '{"k":1}'
    assert [row[f"j_{k}"] for k in "sanzx"] == ['"é x"', '["p","q"]', "1988", None, None]
    assert row["l_s"] == ["é x"] and row["l_z"] is None
