"""Plan checks: no row-at-a-time or Arrow Python evaluation in any job, scans read only needed columns."""

from __future__ import annotations

import pytest

from marquee.operators.tables import dedup_first
from marquee.plans import catalog, infobox, movies, ratings
from marquee.session import materialize

JOBS = [
    catalog.clean_catalog,
    catalog.catalog_numeric_summary,
    catalog.catalog_cast_failures,
    infobox.infobox_key_values,
    infobox.release_dates_wiki,
    infobox.budget_amounts,
    infobox.merged_alias_keys,
    infobox.first_record_per_imdb,
    infobox.clean_infobox,
    ratings.ratings_group_counts,
    ratings.most_rated_films,
    ratings.approx_distinct_raters_per_film,
    movies.matched_films,
    movies.movies_with_rating_counts,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_ratings_are_scanned_once_for_three_columns(spark, data_dir, monkeypatch):
    """Columns and cells of the pivot come from one count per film and value."""
    written = []

    def spy(df, purpose):
        written.append(_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(movies, "materialize", spy)
    plan = _plan(movies.movies_with_rating_counts(spark, f"{data_dir}/sf0.001"))
    assert "film_ratings" not in plan
    assert len(written) == 1 and written[0].count("film_ratings") == 1
    assert "struct<userId:bigint,movieId:bigint,rating:double>" in written[0]


def test_group_count_filter_reaches_scan(spark, data_dir):
    df = ratings.ratings_group_counts(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(movieId)]" in plan or "isnotnull(movieId" in plan


def test_dedup_pre_aggregates_before_the_shuffle(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), (None, 3, "z")], "k string, o long, v string")
    plan = _plan(dedup_first(df, ["k"], "o"))
    assert "partial_min_by" in plan and "Window" not in plan


def test_rating_pivot_is_one_shuffle(spark, data_dir):
    from marquee.plans.movies import rating_counts
    from marquee.plans.ratings import raw_ratings

    plan = _plan(rating_counts(raw_ratings(spark, f"{data_dir}/sf0.001"), [0.5, 1.0, 4.0]))
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_count" in plan
