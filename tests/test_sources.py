"""Reading records from JSON files and the catalog from CSV."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

import pytest
from pyspark import cloudpickle

from marquee.sources.records import _array_cutter, parse_records, read_json_records
from marquee.sources.tables import CATALOG_COLUMNS, read_catalog_csv, read_ratings_csv


def test_json_lines_keep_file_order(spark):
    folder = tempfile.mkdtemp(prefix="jsonl-")
    recs = [{"n": i, "title": f"t{i}"} for i in range(30)]
    for f in range(3):
        with open(os.path.join(folder, f"part{f}.json"), "w") as out:
            for r in recs[f * 10 : (f + 1) * 10]:
                out.write(json.dumps(r) + "\n")
            out.write("\n")
    df = read_json_records(spark, folder)
    rows = df.orderBy("record_ord").collect()
    assert [json.loads(r.record_json)["n"] for r in rows] == list(range(30))
    assert len({r.record_ord for r in rows}) == 30


def test_json_array_file(spark):
    folder = tempfile.mkdtemp(prefix="jsonarr-")
    # Made-up records for the test; the second repeats a key and holds a null.
    with open(os.path.join(folder, "movies.json"), "w") as out:
        out.write('[{"title": "A", "Director": "x"}, {"title": "B", "title": "C", "Budget": null}]')
    df = parse_records(read_json_records(spark, folder, lines=False))
    rows = df.orderBy("record_ord").collect()
    assert [str(r.fields["title"]) for r in rows] == ['"A"', '"C"']
    assert "Budget" in rows[1].fields


def test_json_array_of_any_items_keeps_them_in_order(spark):
    folder = tempfile.mkdtemp(prefix="jsonarr-")
    # Made-up items with brackets and quotes inside texts, nested values, and items that are no objects.
    items = [1, {"a": 'x}, {"b": "\\'}, {"c": [{"d": {}}, "]"], "e": "\\\\"}, [], "t}", {}, None, {"f": "é}\n"}, 2.5]
    for name, layout, some in (("a", {}, items), ("b", {"indent": 1}, items), ("c", {}, []), ("d", {}, [7]), ("e", {"ensure_ascii": False}, items[:4])):
        with open(os.path.join(folder, name), "w") as out:
            json.dump(some, out, **layout)
    rows = read_json_records(spark, folder, lines=False).orderBy("record_ord").collect()
    assert [json.loads(r.record_json or "null") for r in rows] == items + items + [7] + items[:4]
    assert len({r.record_ord for r in rows}) == len(rows)


def test_broken_json_array_stops_the_job(spark):
    # Made-up files, each broken in another way.
    for text in ('[{"a": 1}', '[{"a": 1},]', '[{"a": 1} {"a": 2}]', '{"a": {"b": 1}}'):
        folder = tempfile.mkdtemp(prefix="jsonarr-")
        with open(os.path.join(folder, "broken.json"), "w") as out:
            out.write(text)
        with pytest.raises(Exception, match="MALFORMED|INVALID"):
            read_json_records(spark, folder, lines=False).collect()


def test_json_array_longer_than_one_parsed_value_may_be(spark):
    folder = tempfile.mkdtemp(prefix="jsonarr-")
    # Made-up records; parsed as a whole, they would exceed the 128 MB that one value may have.
    with open(os.path.join(folder, "movies.json"), "w") as out:
        out.write("[" + ",".join(json.dumps({"n": i, "plot": "word " * 400}) for i in range(70_000)) + "]")
    rows = read_json_records(spark, folder, lines=False)
    found = rows.selectExpr("CAST(get_json_object(record_json, '$.n') AS BIGINT) AS n", "length(record_json) AS size")
    assert found.selectExpr("count(DISTINCT n)", "max(n)", "min(size) > 2000").first()[:] == (70_000, 69_999, True)


def test_json_arrays_are_cut_where_the_package_is_not_installed():
    load = "import pickle, sys; print(pickle.load(sys.stdin.buffer).__name__)"
    done = subprocess.run([sys.executable, "-I", "-c", load], input=cloudpickle.dumps(_array_cutter()), capture_output=True)
    assert done.stdout.strip() == b"cut_arrays", done.stderr.decode()


def test_catalog_csv_multiline_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(CATALOG_COLUMNS)
    # Made-up rows: an overview with a quote and a line break, and an empty field.
    values = {c: "" for c in CATALOG_COLUMNS}
    values.update(adult="False", id="7", title="X", overview='"He said ""hi""\nthen left"', budget="0")
    row = ",".join(values[c] for c in CATALOG_COLUMNS)
    with open(os.path.join(folder, "movies.csv"), "w") as out:
        out.write(header + "\n" + row + "\n")
    df = read_catalog_csv(spark, folder)
    r = df.first()
    assert df.count() == 1 and r.overview == 'He said "hi"\nthen left' and r.homepage is None and r.id == "7"


def test_ratings_csv(spark):
    folder = tempfile.mkdtemp(prefix="ratings-")
    with open(os.path.join(folder, "ratings.csv"), "w") as out:
        out.write("userId,movieId,rating,timestamp\n1,31,4.5,1260759144\n2,31,,\n")
    rows = read_ratings_csv(spark, folder).collect()
    assert rows[0].rating == 4.5 and rows[1].rating is None and rows[1].timestamp is None


def test_csv_columns_are_found_by_name(spark):
    folder = tempfile.mkdtemp(prefix="ratings-")
    with open(os.path.join(folder, "ratings.csv"), "w") as out:
        out.write("movieId,timestamp,userId,rating\n31,1260759144,1,4.5\n")
    assert read_ratings_csv(spark, folder).first().asDict() == {"userId": 1, "movieId": 31, "rating": 4.5, "timestamp": 1260759144}


def test_json_array_files_keep_file_order(spark):
    folder = tempfile.mkdtemp(prefix="jsonarr-")
    for f in range(3):
        with open(os.path.join(folder, f"part{f}.json"), "w") as out:
            json.dump([{"n": 10 * f + i} for i in range(10)], out)
    rows = read_json_records(spark, folder, lines=False).orderBy("record_ord").collect()
    assert [json.loads(r.record_json)["n"] for r in rows] == list(range(30))


def test_json_lines_without_file_order_keeps_every_record(spark):
    folder = tempfile.mkdtemp(prefix="jsonl-")
    with open(os.path.join(folder, "part.json"), "w") as out:
        for i in range(25):
            out.write(json.dumps({"n": i}) + "\n")
    rows = read_json_records(spark, folder, keep_file_order=False).collect()
    assert sorted(json.loads(r.record_json)["n"] for r in rows) == list(range(25))
    assert len({r.record_ord for r in rows}) == 25
