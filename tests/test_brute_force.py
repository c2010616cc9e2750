"""Record jobs without a SQL statement, checked against plain Python over the same rows."""

from __future__ import annotations

import json
import re
from itertools import groupby

import duckdb
import pytest

from marquee.plans import infobox
from marquee.plans.ratings import with_ratings_before
from marquee.session import materialize


def _records(data_dir: str, scale: str) -> list[tuple[int, dict]]:
    rows = duckdb.sql(
        f"SELECT record_ord, record_json FROM read_parquet('{data_dir}/{scale}/wiki_infobox.parquet') ORDER BY record_ord"
    ).fetchall()
    return [(o, json.loads(j)) for o, j in rows]


def _normalized(rec: dict) -> dict:
    rec = dict(rec)
    alt = {k: rec.pop(k) for k in infobox.ALT_TITLE_KEYS if k in rec}
    if alt:
        rec["alt_titles"] = alt
    for target, sources in infobox.ALIAS_RULES:
        present = [k for k in sources if k in rec]
        if present:
            value = rec[present[0]]
            for k in sources:
                rec.pop(k, None)
            rec[target] = value
    return rec


def _imdb(rec: dict):
    link = rec.get("imdb_link")
    if not isinstance(link, str):
        return None
    m = re.search(r"tt[0-9]{7}", link)
    return m.group(0) if m else None


def _firsts(records):
    films = [
        (o, r)
        for o, r in records
        if ("Director" in r or "Directed by" in r) and "imdb_link" in r and "No. of episodes" not in r
    ]
    seen, out = set(), []
    for o, r in films:
        key = _imdb(r)
        if key not in seen:
            seen.add(key)
            out.append((o, key, _normalized(r)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sparse_keys(spark, data_dir, scale):
    firsts = _firsts(_records(data_dir, scale))
    n = len(firsts)
    keys = {k for _, _, r in firsts for k in r}
    want = {k: sum(1 for _, _, r in firsts if r.get(k) is None) for k in keys}
    want["imdb_id"] = sum(1 for _, i, _ in firsts if i is None)
    got = {r.key: (r.nulls, r.kept) for r in infobox.sparse_infobox_keys(spark, f"{data_dir}/{scale}").collect()}
    assert got == {k: (v, v < 0.9 * n) for k, v in want.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_infobox_rows_and_columns(spark, data_dir, scale):
    firsts = _firsts(_records(data_dir, scale))
    n = len(firsts)
    kept = {k for k in {k for _, _, r in firsts for k in r} if sum(1 for _, _, r in firsts if r.get(k) is None) < 0.9 * n}
    out = infobox.clean_infobox(spark, f"{data_dir}/{scale}")
    rows = out.collect()
    assert sorted((r.record_ord, r.imdb_id) for r in rows) == sorted((o, i) for o, i, _ in firsts)
    raw = {"Box office", "Budget", "Release date", "Running time"}
    assert (kept - raw) <= set(out.columns)
    assert {"box_office", "budget", "release_date", "running_time"} <= set(out.columns)
    by_ord = {r.record_ord: r for r in rows}
    for o, _, rec in firsts:
        director = rec.get("Director")
        want = None if director is None else (director if isinstance(director, list) else [director])
        assert by_ord[o]["Director"] == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wide_table_has_every_key(spark, data_dir, scale):
    records = _records(data_dir, scale)
    keys = {k for _, r in records for k in r}
    wide = infobox.infobox_wide_table(spark, f"{data_dir}/{scale}")
    assert len(wide.columns) == len(keys) + 1
    assert wide.count() == len(records)


def test_ratings_before_every_rating(spark):
    ratings = spark.range(20_000).selectExpr(
        "id % 300 AS userId", "id % 7 AS movieId", "CAST(id % 10 AS DOUBLE) / 2 AS rating", "id * 40000 % 900000000 AS timestamp"
    )
    found = with_ratings_before(materialize(ratings, "test-ratings"))
    rows = found.collect()
    log = sorted((r["timestamp"], r["userId"], r["movieId"], r["rating"]) for r in rows)
    for key, name, at in (("userId", "user", 1), ("movieId", "film", 2)):
        before: dict = {}
        expected = {}
        for time, same in groupby(log, key=lambda r: r[0]):
            same = list(same)
            expected.update({(time, r[at]): before.get(r[at], (0, 0.0)) for r in same})
            for r in same:
                n, stars = before.get(r[at], (0, 0.0))
                before[r[at]] = (n + 1, stars + r[3])
        for r in rows:
            n, stars = expected[r["timestamp"], r[key]]
            assert (r[f"{name}_ratings_before"], r[f"{name}_mean_before"]) == (n, stars / n if n else None)
    # The log is grouped for the totals per span only, not once more for every second.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 2
