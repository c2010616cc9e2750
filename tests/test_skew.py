"""Results stay exact when one key holds a third of the rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marquee.operators.aggregates import pivot_counts
from marquee.operators.approx import approx_distinct_by_key
from marquee.operators.tables import dedup_first


def _skewed(spark, n: int = 30_000, parts: int = 24):
    # Made-up ratings: film 31 gets a third of the rows, user 7 a fifth.
    rng = random.Random(11)
    rows = []
    for i in range(n):
        movie = 31 if i % 3 == 0 else rng.randrange(1, 400)
        user = 7 if i % 5 == 0 else rng.randrange(1, 3000)
        rows.append((user, movie, rng.choice([0.5, 1.0, 3.0, 4.5]), i))
    return rows, spark.createDataFrame(rows, "userId long, movieId long, rating double, ts long").repartition(parts)


def test_hot_key_dedup_pivot_and_distinct(spark):
    rows, df = _skewed(spark)
    first = {r.movieId: r.ts for r in dedup_first(df.select("movieId", "ts", "userId"), ["movieId"], "ts").collect()}
    want_first = {}
    for u, m, r, t in rows:
        want_first[m] = min(t, want_first.get(m, t))
    assert first == want_first
    cells = pivot_counts(df, "movieId", "rating", "userId", prefix="r_", values=[0.5, 1.0, 3.0, 4.5], fill=0)
    hot = cells.where(F.col("movieId") == 31).first()
    assert sum(hot[c] for c in ("r_0.5", "r_1.0", "r_3.0", "r_4.5")) == sum(1 for r in rows if r[1] == 31)
    raters = {r.movieId: r.raters for r in approx_distinct_by_key(df, "movieId", "userId", out="raters").collect()}
    exact = {}
    for u, m, _, _ in rows:
        exact.setdefault(m, set()).add(u)
    assert abs(raters[31] - len(exact[31])) <= 0.1 * len(exact[31])
    assert all(raters[m] == len(us) for m, us in exact.items() if len(us) <= 100)
