"""Density grids of the matches against the binning rule written in Python over DuckDB's matched rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb
import pytest

from marquee.plans import movies


def _matched(tables: str) -> list[dict]:
    con = duckdb.connect()
    for t in ("wiki_infobox", "film_catalog", "film_ratings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    rel = con.sql(movies._MATCHED_SQL)
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def _bins(values: list[float], bins: int = 10) -> list[int]:
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    out = []
    for v in values:
        b = math.floor((v - lo) / w) + 1
        if v < lo + (b - 1) * w:
            b -= 1
        elif v >= lo + b * w:
            b += 1
        out.append(min(max(b, 1), bins))
    return out


def _grid(xs, ys) -> dict:
    return dict(Counter(zip(_bins(xs), _bins(ys))))


def _days(d):
    return (d - datetime.date(1970, 1, 1)).days


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_density_grids(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    rows = _matched(tables)

    def z(v):
        return 0.0 if v is None else float(v)

    want = {
        movies.runtime_pair_density: _grid([z(r["running_time"]) for r in rows], [z(r["runtime_kaggle"]) for r in rows]),
        movies.budget_pair_density: _grid([z(r["budget_wiki"]) for r in rows], [z(r["budget_kaggle"]) for r in rows]),
        movies.revenue_pair_density: _grid([z(r["box_office"]) for r in rows], [z(r["revenue_kaggle"]) for r in rows]),
    }
    dated = [r for r in rows if r["release_date_wiki"] is not None and r["release_date_kaggle"] is not None]
    want[movies.release_date_pair_density] = _grid(
        [float(_days(r["release_date_wiki"])) for r in dated], [float(_days(r["release_date_kaggle"])) for r in dated]
    )
    for job, grid in want.items():
        got = {(r.x_bin, r.y_bin): r.rows for r in job(spark, tables).collect()}
        assert got == grid, job.__name__
