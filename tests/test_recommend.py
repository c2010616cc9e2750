"""Recommendations on made-up tastes: predictions beat film means, picks equal a full search."""

from __future__ import annotations

import numpy as np
from marquee.plans.ratings import current_ratings

SCHEMA = "arrival_no long, userId long, movieId long, rating double, changed_at long"


def _changes(spark):
    """Two groups of users with opposite tastes; user 0 has rated almost everything, user 99 one film."""
    rng = np.random.default_rng(1)
    rows = []
    for user in range(100):
        for film in rng.permutation(60)[: 58 if user == 0 else 1 if user == 99 else 25]:
            liked = (user % 2 == 0) == (film < 30)
            rows.append((len(rows), user, int(film), float(np.clip(np.round(2 * rng.normal(4.5 if liked else 1.5, 0.4)) / 2, 0.5, 5)), len(rows)))
    n = len(rows)
    rows += [(n, 1, 200, 4.0, 50_000), (n + 1, 1, 200, None, 60_000), (n + 2, 2, rows[60][2], 1.0, -5)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_newest_change_counts(spark):
    rows = [(1, 7, 1, 4.0, 10), (2, 7, 1, 2.0, 10), (3, 7, 1, 5.0, 9), (4, 7, 2, 3.0, 1), (5, 7, 2, None, 2), (6, 8, 1, None, 1), (7, 8, 1, 1.0, 2)]
    found = current_ratings(spark.createDataFrame(rows, SCHEMA)).select("userId", "movieId", "rating").collect()
    assert sorted(map(tuple, found)) == [(7, 1, 2.0), (8, 1, 1.0)]
