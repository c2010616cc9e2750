"""Approximate profiles stay within their stated error of exact DuckDB counts."""

from __future__ import annotations

import duckdb
import pytest

from marquee.plans import catalog, infobox, ratings
from marquee.sources.tables import CATALOG_COLUMNS


def _t(data_dir: str, scale: str, name: str) -> str:
    return f"read_parquet('{data_dir}/{scale}/{name}.parquet')"


def test_catalog_distinct_values(spark, data_dir):
    got = {r.column_name: (r.rows, r.distinct_values) for r in catalog.approx_catalog_distinct_values(spark, f"{data_dir}/sf0.01").collect()}
    assert set(got) == set(CATALOG_COLUMNS)
    for c in CATALOG_COLUMNS:
        rows, exact = duckdb.sql(f"SELECT count(*), count(DISTINCT {c}) FROM {_t(data_dir, 'sf0.01', 'film_catalog')}").fetchall()[0]
        assert got[c][0] == rows
        if exact <= 100:
            assert got[c][1] == exact, c
        else:
            assert abs(got[c][1] - exact) <= 0.1 * exact, c


def test_distinct_raters(spark, data_dir):
    got = {r.movieId: r.raters for r in ratings.approx_distinct_raters_per_film(spark, f"{data_dir}/sf0.01").collect()}
    exact = dict(
        duckdb.sql(f"SELECT movieId, count(DISTINCT userId) FROM {_t(data_dir, 'sf0.01', 'film_ratings')} GROUP BY 1").fetchall()
    )
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= 0.1 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(got[k] == v for k, v in exact.items() if v <= 100)


def test_rating_quartiles(spark, data_dir):
    got = ratings.approx_rating_quartiles(spark, f"{data_dir}/sf0.01").collect()
    rows = duckdb.sql(
        f"SELECT movieId, list(rating ORDER BY rating) FROM {_t(data_dir, 'sf0.01', 'film_ratings')} "
        "WHERE rating IS NOT NULL GROUP BY 1"
    ).fetchall()
    values = dict(rows)
    assert {r.movieId for r in got} == set(values)
    for r in got:
        vals = values[r.movieId]
        n = len(vals)
        assert r.n == n and r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            # Rank error allowed: 1% of n, and at least one place for tiny groups.
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 1.0), (r.movieId, p)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_key_frequencies(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    got = {r.key: r.present_estimate for r in infobox.approx_infobox_key_frequencies(spark, tables).collect()}
    exact = {r.key: r.present for r in infobox.infobox_key_presence(spark, tables).collect()}
    n = duckdb.sql(f"SELECT count(*) FROM {_t(data_dir, scale, 'wiki_infobox')}").fetchall()[0][0]
    for k, v in exact.items():
        if v >= 0.01 * n:
            assert k in got
        if v < 0.005 * n:
            assert k not in got
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_record_sample(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    a = infobox.record_sample(spark, tables).collect()
    b = infobox.record_sample(spark, tables).collect()
    assert len(a) == 5 and len({r.record_ord for r in a}) == 5
    assert sorted(a) == sorted(b)
    raw = dict(duckdb.sql(f"SELECT record_ord, record_json FROM {_t(data_dir, 'sf0.01', 'wiki_infobox')}").fetchall())
    assert all(raw[r.record_ord] == r.record_json for r in a)
