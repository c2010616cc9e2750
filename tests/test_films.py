"""Jobs on the reconciled films, on small made-up records and catalog rows."""

from __future__ import annotations

import json
import tempfile

import pytest

from marquee.plans import loads, movies
from marquee.plans.catalog import clean, raw_catalog
from marquee.plans.credits import credits
from marquee.plans.linking import link_by_title
from marquee.plans.infobox import film_facts
from marquee.plans.quarantine import run_etl_with_quarantine
from marquee.sources.records import parse_records
from marquee.sources.sinks import TableTarget, read_table
from marquee.sources.tables import CATALOG_COLUMNS

FILM = {"Directed by": "Ann Lee", "imdb_link": "https://films.example/title/tt0000001/", "title": "One"}
ROW = {"adult": "False", "budget": "0", "id": "1", "imdb_id": "tt0000001", "title": "One", "release_date": "1999-05-01"}


def _records(spark, *records):
    rows = [(i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "record_ord long, record_json string")


def _catalog(spark, *rows):
    schema = ", ".join(f"{c} string" for c in CATALOG_COLUMNS)
    return spark.createDataFrame([tuple((ROW | r).get(c) for c in CATALOG_COLUMNS) for r in rows], schema)


def _folder(purpose: str) -> str:
    return tempfile.mkdtemp(prefix=f"{purpose}-")


def test_bad_rows_are_set_aside_and_never_hold_up_others(spark):
    records = _records(spark, FILM, "not json", "[1, 2]", '"text"', FILM | {"imdb_link": "tt0000002"})
    rows = [{}, {"id": None, "budget": "x"}, {"adult": None}, {"adult": "a text", "id": "1999-01-01"}, {"adult": "True", "id": "x"}]
    rows += [{"id": "2", "imdb_id": "tt0000002"}, {"id": "2", "imdb_id": "tt0000002", "runtime": "long", "release_date": "soon"}]
    work = _folder("quarantine")
    stored, bad = TableTarget("movies", path=f"{work}/movies"), TableTarget("bad", path=f"{work}/bad")
    run_etl_with_quarantine(records, _catalog(spark, *rows), stored, bad)
    found = sorted((r.source, r.row_id or "", r.reasons) for r in read_table(spark, bad).collect())
    assert found == [
        ("film_catalog", "", ["budget", "id"]),
        ("film_catalog", "1", ["adult"]),
        ("film_catalog", "1999-01-01", ["adult"]),
        ("film_catalog", "2", ["release_date", "runtime"]),
        *[("wiki_infobox", str(i), ["record_json"]) for i in (1, 2, 3)],
    ]
    whole = [json.loads(r.row_json) for r in read_table(spark, bad).where("row_id = '2' AND source = 'film_catalog'").collect()]
    assert whole == [{c: (ROW | rows[-1]).get(c) for c in CATALOG_COLUMNS}]
    assert sorted((r.imdb_id, r.kaggle_id) for r in read_table(spark, stored).collect()) == [("tt0000001", 1), ("tt0000002", 2)]


def test_quarantine_accounts_for_every_row(spark, data_dir):
    """On tables with bad rows, those set aside, the adult films and the usable rows add up to the input."""
    catalog, work = raw_catalog(spark, f"{data_dir}/odd"), _folder("quarantine-odd")
    stored, bad = TableTarget("movies", path=f"{work}/movies"), TableTarget("bad", path=f"{work}/bad")
    run_etl_with_quarantine(movies.raw_records(spark, f"{data_dir}/odd"), catalog, stored, bad)
    # Here only ids and budgets are missing and adult flags shifted.
    used = catalog.where("adult = 'False' AND id IS NOT NULL AND budget IS NOT NULL")
    set_aside = read_table(spark, bad).count()
    assert set_aside > 0 and used.count() + set_aside + catalog.where("adult = 'True'").count() == catalog.count()
    want = movies.build(film_facts(movies.raw_records(spark, f"{data_dir}/odd")), clean(used))
    got = read_table(spark, stored)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 < got.count()


def test_job_from_source_files(spark):
    """Records as one JSON array, CSV columns in another order, texts with quotes, line breaks and outer blanks."""
    work = _folder("files")
    films = [FILM | {"Starring": ["A", None, "B"], "Budget": "$2 million"}, FILM | {"title": "Later page"}]
    with open(f"{work}/films.json", "w") as out:
        json.dump(films, out)
    overview = ' He said "no", then\r\n\\ left. '
    row = ROW | {"overview": overview, "tagline": "", "revenue": "5.0"}
    with open(f"{work}/catalog.csv", "w", newline="") as out:
        names = sorted(CATALOG_COLUMNS, reverse=True)
        out.write(",".join(names) + "\n" + ",".join('"' + (row.get(c) or "").replace('"', '""') + '"' for c in names) + "\n")
    with open(f"{work}/ratings.csv", "w") as out:
        out.write("userId,movieId,rating,timestamp\n1,1,4.0,1260759144\n2,1,4.0,1260759145\n2,1,0.5,\n")
    targets = [TableTarget(n, path=f"{work}/{n}") for n in ("movies", "ratings")]
    result = loads.run_etl_from_files(spark, f"{work}/films.json", f"{work}/catalog.csv", f"{work}/ratings.csv", *targets)
    film = result.movies.first()
    assert result.movies.count() == 1 and (film.overview, film.tagline, film.title) == (overview, None, "One")
    assert (film.starring, film.director, film.budget, film.revenue) == (["A", None, "B"], ["Ann Lee"], 2e6, 5.0)
    counts = result.movies_with_ratings.first()
    assert (counts["rating_4.0"], counts["rating_0.5"]) == (2, 1) and read_table(spark, targets[1]).count() == 3

    with open(f"{work}/short.csv", "w") as out:
        out.write("id,imdb_id,adult\n1,tt0000001,False\n")
    with pytest.raises(ValueError, match="missing columns: .*budget.*vote_count"):
        loads.run_etl_from_files(spark, f"{work}/films.json", f"{work}/short.csv", f"{work}/ratings.csv")
    with pytest.raises(ValueError, match="imdb_link"):
        loads.run_etl(_records(spark, {"title": "x"}), _catalog(spark, {}), spark.createDataFrame([], "userId long, movieId long, rating double, timestamp long"))


def test_credits_keep_places_and_come_once(spark):
    record = FILM | {"Starring": ["B", "", None, "A", "B", "a"], "Produced by": "A"}
    table = movies.build(film_facts(_records(spark, record)), clean(_catalog(spark, {}, {}, {"id": "9"})))
    assert table.count() == 3
    found = sorted((r.role, r.person, r.position) for r in credits(table).collect())
    assert found == [("director", "Ann Lee", 1), ("producers", "A", 1), ("starring", "A", 4), ("starring", "B", 1), ("starring", "a", 6)]


def test_titles_find_none_one_or_several_films(spark):
    wanted = [
        ({"title": " the  ONE (Film)", "year": 1999}, 1, 1),
        ({"title": "The One", "year": 2000}, 0, None),
        ({"title": "Twice", "year": 1999}, 2, None),
        ({"title": "Thé One", "year": 1999}, 0, None),
        ({"title": ["The One"], "year": 1999}, 0, None),
        ({"title": "The One", "year": "1999"}, 0, None),
        ({"title": " (film)", "year": 1999}, 0, None),
        ({"title": None}, 0, None),
    ]
    rows = [{"title": "The One"}, {"title": "the one (film)"}, {"title": "Twice", "id": "2"}, {"title": "TWICE", "id": "3"}]
    rows += [{"title": "(film)", "id": "4"}, {"title": None, "id": "5"}, {"title": "The One", "id": "6", "release_date": None}]
    found = link_by_title(parse_records(_records(spark, *[w[0] for w in wanted])), clean(_catalog(spark, *rows)))
    assert {r.record_ord: (r.candidates, r.kaggle_id) for r in found.collect()} == {i: w[1:] for i, w in enumerate(wanted)}


def _write_tables(spark, records, catalog) -> str:
    folder = _folder("tables")
    records.write.parquet(f"{folder}/wiki_infobox.parquet")
    for name in ("film_catalog", "film_catalog_next"):
        catalog.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_constant_columns_of_the_joined_table(spark):
    """Keys equal up to case stay apart, and one value plus a null is not constant."""
    films = [FILM | {"imdb_link": f"tt000000{i}", "Country": ["A", "B"], "Same": "x", "same": i, "Budget": "$5"} for i in (1, 2)]
    films[0]["Half"] = "y"
    rows = [{"id": str(i), "imdb_id": f"tt000000{i}", "title": f"T{i}", "status": "Released"} for i in (1, 2)]
    tables = _write_tables(spark, _records(spark, *films, {"title": "not a film", "Same": "z"}), _catalog(spark, *rows))
    found = {r.column_name for r in movies.movies_constant_columns(spark, tables).collect()}
    assert {"Country", "Same", "status", "Director", "video", "budget_kaggle", "release_date_kaggle", "Based on", "runtime"} <= found
    assert not found & {"same", "Half", "id", "imdb_id", "imdb_link", "title_kaggle", "Budget", "title"}
    nothing = _write_tables(spark, _records(spark, FILM | {"imdb_link": "tt0000009"}), _catalog(spark, {}))
    assert movies.movies_constant_columns(spark, nothing).count() == 0


def test_revenue_per_collection(spark):
    films = [FILM | {"imdb_link": f"tt000000{i}", "Box office": "$3 million"} for i in (1, 2, 3)]
    named = "{'id': %d, 'name': '%s', 'poster_path': None}"
    rows = [{"belongs_to_collection": named % (7, "Set B"), "revenue": "0.0", "budget": "10"}] * 2
    rows += [{"id": "2", "imdb_id": "tt0000002", "belongs_to_collection": named % (7, "Set A"), "revenue": "5.0"}]
    rows += [{"id": "3", "imdb_id": "tt0000003", "belongs_to_collection": named % (8, "Set A")}, {"id": "4", "belongs_to_collection": "broken"}]
    tables = _write_tables(spark, _records(spark, *films), _catalog(spark, *rows))
    found = sorted(tuple(r) for r in movies.movies_collection_revenue(spark, tables).collect())
    assert found == [(7, "Set A", 2, 5.0, 10, 3_000_005.0, 10.0), (8, "Set A", 1, None, 0, None, None)]
