"""Jobs over whole movies tables: history, refreshes, genres, revenue and changed catalog files, against plain Python."""

from __future__ import annotations

import tempfile
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators.tables import dedup_first, filter_null
from marquee.plans import changes, genres, loads, movies, revenue
from marquee.plans.catalog import clean, next_catalog
from marquee.sources.records import ORD
from marquee.sources.sinks import TableTarget, read_table, write_table
from marquee.sources.tables import CATALOG_COLUMNS
from marquee.streaming.infobox import version_facts

FILM = {"imdb_id": "tt0000001", "kaggle_id": 1}


@pytest.fixture(scope="module")
def shape(spark, data_dir):
    return movies.build_movies(spark, f"{data_dir}/sf0.001").schema


def _table(spark, shape, *rows):
    return spark.createDataFrame([tuple((FILM | r).get(c) for c in shape.names) for r in rows], shape)


def _plain(rows):
    return sorted((tuple(repr(v) for v in r) for r in rows))


def test_history_holds_the_table_after_every_batch(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    arrivals = spark.read.parquet(f"{tables}/infobox_arrivals.parquet").where("batch <> 5")
    catalog = clean(next_catalog(spark, tables)).cache()
    found = changes.history(arrivals.orderBy(F.rand(1)), catalog).toPandas()
    batches = sorted(r.batch for r in arrivals.select("batch").distinct().collect())
    assert 5 not in batches and found.from_batch.isin(batches).all() and found.to_batch.dropna().isin(batches[:-1]).all()
    assert found.to_batch.notna().any() and (found.from_batch > 1).any()
    for batch in batches[::3]:
        facts = filter_null(version_facts(arrivals.where(F.col("batch") <= batch).drop("batch")), "imdb_id")
        want = movies.build(dedup_first(facts, ["imdb_id"], ORD), catalog).distinct().toPandas()
        got = found[(found.from_batch <= batch) & ~(found.to_batch < batch)].drop(columns=["from_batch", "to_batch"])
        assert len(want) and _plain(got.itertuples(index=False)) == _plain(want.itertuples(index=False))


def test_history_of_a_film_that_leaves_and_comes_back(spark, data_dir):
    """Made-up versions of two pages for one film; a version that changes nothing does not end a run."""
    tables = f"{data_dir}/sf0.001"
    imdb_id = next_catalog(spark, tables).where("adult = 'False' AND imdb_id IS NOT NULL").agg(F.min("imdb_id")).first()[0]
    page = '{"Director": "%s", "imdb_link": "' + imdb_id + '", "note": "%s"}'
    rows = [(1, 1, 9, 1, page % ("A", "")), (2, 3, 9, 2, page % ("A", "new")), (3, 4, 9, 4, None), (4, 6, 9, 3, page % ("old", ""))]
    rows += [(5, 7, 9, 5, page % ("A", "")), (6, 8, 2, 1, page % ("B", "")), (7, 9, 50, 1, None)]
    arrivals = spark.createDataFrame(rows, "arrival_no long, batch long, record_ord long, revision long, record_json string")
    catalog = clean(next_catalog(spark, tables)).where(F.col("imdb_id") == imdb_id).dropDuplicates(["imdb_id"])
    found = changes.history(arrivals, catalog).select("director", "from_batch", "to_batch").collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [(["A"], 1, 3), (["A"], 7, 7), (["B"], 8, None)]


def test_changed_films(spark, shape):
    old = [{"title": "a"}, {"title": "b"}, {"kaggle_id": 2, "tagline": None, "starring": ["x", "y"]}, {"kaggle_id": 3}, {"kaggle_id": 4, "budget": 1.0}]
    new = [{"title": "b"}, {"title": "a"}, {"title": "a"}, {"kaggle_id": 2, "tagline": "", "starring": ["y", "x"]}, {"kaggle_id": 5}, {"kaggle_id": 4, "budget": 1.0}]
    target = TableTarget("movies", path=f"{tempfile.mkdtemp(prefix='refresh-')}/movies")
    write_table(_table(spark, shape, *old), target)
    newer = _table(spark, shape, *new)
    found = sorted(tuple(r) for r in changes.refresh_movies(newer, target).collect())
    one = FILM["imdb_id"]
    assert found == [(one, 2, "changed", ["starring", "tagline"]), (one, 3, "removed", None), (one, 5, "added", None)]
    assert read_table(spark, target).count() == len(new) and changes.refresh_movies(newer, target).count() == 0


def test_values_may_pair_up_differently_without_a_change(spark, shape):
    old = _table(spark, shape, {"title": "a", "tagline": "x"}, {"title": "b", "tagline": "y"})
    new = _table(spark, shape, {"title": "a", "tagline": "y"}, {"title": "b", "tagline": "x"})
    assert changes.changed_films(old, new).count() == 0


def test_genres_and_years_count_no_film_twice(spark, shape):
    named = "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'War'}, {'id': 3, 'name': 'Drama'}]"
    rows = [{"genres": named, "release_date": date(1999, 1, 2), "revenue": 5.0}] * 2
    rows += [{"genres": named, "release_date": date(1999, 1, 2), "revenue": 7.0}, {"kaggle_id": 2, "genres": "[]", "budget": 3.0}]
    rows += [{"kaggle_id": 3, "genres": "broken", "release_date": date(1999, 5, 5)}, {"kaggle_id": 4, "genres": "[{'id': 2, 'name': 'War'}]"}]
    ratings = spark.createDataFrame([(1, 4.0), (1, 4.0), (1, None), (2, 1.0), (9, 5.0)], "movieId long, rating double")
    found = {(r.genre, r.release_year): tuple(r)[2:] for r in genres.by_genre_and_year(_table(spark, shape, *rows), ratings).collect()}
    assert found == {
        (None, None): (4, 12.0, 3.0, 3, 3.0),
        (None, 1999): (2, 12.0, None, 2, 4.0),
        ("Drama", None): (1, 12.0, None, 2, 4.0),
        ("Drama", 1999): (1, 12.0, None, 2, 4.0),
        ("War", None): (2, 12.0, None, 2, 4.0),
        ("War", 1999): (1, 12.0, None, 2, 4.0),
    }


def test_revenue_estimates(spark, data_dir, shape):
    table = movies.build_movies(spark, f"{data_dir}/sf0.1").cache()
    found = revenue.estimate_revenue(table).toPandas()
    tests = found[found.kind == "test"]
    known = table.where("revenue > 0").select("kaggle_id", "revenue").toPandas()
    learned = np.log10(known.revenue[known.kaggle_id % 5 != 0])
    assert len(found) == len(tests) + table.count() - len(known) and len(tests) == len(known) - len(learned) >= 200
    assert (found.predicted > 0).all() and found.revenue[found.kind == "estimate"].isna().all()
    truth = np.log10(tests.revenue)
    error, plain = (np.sqrt(np.mean((truth - p) ** 2)) for p in (np.log10(tests.predicted), learned.mean()))
    assert error < 0.95 * plain


def test_revenue_estimates_from_few_films(spark, shape):
    bare = [{"kaggle_id": 5, "revenue": 9.0, "imdb_id": "x"}, {"kaggle_id": 2, "revenue": 0.0}, {"kaggle_id": 3}]
    nothing = revenue.estimate_revenue(_table(spark, shape, *bare)).collect()
    assert sorted((r.kind, r.kaggle_id, r.revenue, r.predicted) for r in nothing) == [("estimate", 2, None, None), ("estimate", 3, None, None), ("test", 5, 9.0, None)]
    one = revenue.estimate_revenue(_table(spark, shape, *bare, {"kaggle_id": 4, "revenue": 100.0})).collect()
    assert [round(r.predicted, 6) for r in one] == [100.0] * 3


def test_catalog_file_with_changed_columns(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="changed-")
    tables = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{tables}/wiki_infobox.parquet").orderBy("record_ord").select("record_json").write.text(f"{folder}/records")
    whole = next_catalog(spark, tables)

    def load(table, name, **kw):
        table.write.csv(f"{folder}/{name}", header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        target = TableTarget("movies", path=f"{folder}/{name}-movies")
        left_out = loads.load_movies_from_changed_catalog(spark, f"{folder}/records", f"{folder}/{name}", target, json_lines=True, **kw)
        return left_out, read_table(spark, target)

    changed = whole.select(*[F.col(c) for c in reversed(CATALOG_COLUMNS) if c not in ("budget", "runtime", "homepage")], F.lit("x").alias("budget note"))
    left_out, found = load(changed.withColumnRenamed("imdb_id", "imdb title"), "short", renamed={"imdb title": "imdb_id"})
    nothing, want = load(whole, "whole")
    assert (left_out, nothing) == (["runtime", "budget"], [])
    want = want.drop("budget", "runtime")
    assert found.columns == want.columns and found.exceptAll(want).count() == want.exceptAll(found).count() == 0 < found.count()
    for name in ("imdb_id", "id", "adult"):
        with pytest.raises(ValueError, match=f"missing columns: {name}$"):
            load(whole.drop(name), f"no-{name}")
