"""Similar films on made-up likes: the result equals a plain count, and no task counts most pairs."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from marquee.plans import similar

SCHEMA = "arrival_no long, userId long, movieId long, rating double, changed_at long"


def test_pairs_of_films_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr(similar, "TASK_PAIRS", 100)
    rng = np.random.default_rng(2)
    # Made-up likes: user 0 likes every film, user 1 only one.
    likes = {u: range(50) if u == 0 else [3] if u == 1 else rng.permutation(50)[:8].tolist() for u in range(40)}
    rows = [(100 * u + f, u, f, 4.5, 1) for u, films in likes.items() for f in films]
    fans, both = defaultdict(int), defaultdict(int)
    for films in likes.values():
        for f in films:
            fans[f] += 1
        for pair in permutations(films, 2):
            both[pair] += 1
    want = []
    for film in fans:
        near = sorted((-n / (fans[a] + fans[b] - n), b, n) for (a, b), n in both.items() if a == film)[:10]
        want += [(film, b, rank, n, -s) for rank, (s, b, n) in enumerate(near, 1)]
    assert sorted(map(tuple, similar.similar(spark.createDataFrame(rows, SCHEMA)).collect())) == sorted(want)

    tastes = spark.createDataFrame([(u, [(f, fans[f]) for f in sorted(films)]) for u, films in likes.items()], "userId long, films array<struct<movieId: long, fans: long>>")
    shares = [r["count"] for r in similar._common_fans(tastes).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == len(both) // 2 and max(shares) < 200
