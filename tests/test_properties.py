"""Properties: results do not depend on partitioning, dedup is idempotent, pivot cells add up."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators.aggregates import pivot_counts
from marquee.operators.tables import dedup_first

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "tt0000001"]))
rows = st.lists(st.tuples(keys, st.integers(0, 10_000)), min_size=0, max_size=40, unique_by=lambda r: r[1])
ratings = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 5)),
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.5, 4.0, 5.0])),
    ),
    max_size=40,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=rows, parts=st.integers(1, 7))
def test_dedup_is_idempotent_and_partition_free(spark, data, parts):
    df = spark.createDataFrame(data, "k string, o long")
    once = sorted(dedup_first(df, ["k"], "o").collect(), key=lambda r: r.o)
    spread = sorted(dedup_first(df.repartition(parts), ["k"], "o").collect(), key=lambda r: r.o)
    twice = sorted(dedup_first(dedup_first(df, ["k"], "o"), ["k"], "o").collect(), key=lambda r: r.o)
    assert once == spread == twice
    firsts = {}
    for k, o in sorted(data, key=lambda r: r[1]):
        firsts.setdefault(k, o)
    assert sorted((r.k, r.o) for r in once if r.k is not None) == sorted((k, o) for k, o in firsts.items() if k is not None)


@SETTINGS
@given(data=ratings, parts=st.integers(1, 5))
def test_pivot_cells_sum_to_complete_ratings(spark, data, parts):
    df = spark.createDataFrame(data, "userId long, movieId long, rating double").repartition(parts)
    values = [0.5, 1.0, 2.5, 4.0, 5.0]
    cells = pivot_counts(df, "movieId", "rating", "userId", prefix="r_", values=values, fill=0)
    labels = [f"r_{v}" for v in values]
    got = {r.movieId: sum(r[c] for c in labels) for r in cells.collect()}
    want: dict[int, int] = {}
    for u, m, r in data:
        if m is not None and r is not None:
            want[m] = want.get(m, 0) + (u is not None)
    assert got == want
    assert cells.select(F.col("movieId")).distinct().count() == len(want)
