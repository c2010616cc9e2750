"""Every job with a DuckDB statement of its result matches it on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from marquee.plans import catalog, infobox, loads, movies, ratings, similar
from marquee.streaming import infobox as infobox_stream
from marquee.streaming import ratings as ratings_stream
from tests.compare import assert_same

CASES = [
    (catalog.clean_catalog, catalog.CLEAN_CATALOG_SQL),
    (catalog.catalog_out_of_domain_rows, catalog.CATALOG_OUT_OF_DOMAIN_ROWS_SQL),
    (catalog.catalog_value_counts, catalog.CATALOG_VALUE_COUNTS_SQL),
    (catalog.catalog_column_profile, catalog.CATALOG_COLUMN_PROFILE_SQL),
    (catalog.catalog_constant_columns, catalog.CATALOG_CONSTANT_COLUMNS_SQL),
    (catalog.catalog_numeric_summary, catalog.CATALOG_NUMERIC_SUMMARY_SQL),
    (catalog.catalog_runtime_histogram, catalog.CATALOG_RUNTIME_HISTOGRAM_SQL),
    (catalog.catalog_cast_failures, catalog.CATALOG_CAST_FAILURES_SQL),
    (catalog.catalog_blank_titles, catalog.CATALOG_BLANK_TITLES_SQL),
    (ratings.ratings_describe, ratings.RATINGS_DESCRIBE_SQL),
    (ratings.rating_value_counts, ratings.RATING_VALUE_COUNTS_SQL),
    (ratings.ratings_group_counts, ratings.RATINGS_GROUP_COUNTS_SQL),
    (ratings.unrated_catalog_films, ratings.UNRATED_CATALOG_FILMS_SQL),
    (ratings.orphan_ratings, ratings.ORPHAN_RATINGS_SQL),
    (ratings.ratings_per_year, ratings.RATINGS_PER_YEAR_SQL),
    (ratings.most_rated_films, ratings.MOST_RATED_FILMS_SQL),
    (infobox.film_records, infobox.FILM_RECORDS_SQL),
    (infobox.imdb_ids, infobox.IMDB_IDS_SQL),
    (infobox.first_record_per_imdb, infobox.FIRST_RECORD_PER_IMDB_SQL),
    (infobox.duplicate_imdb_links, infobox.DUPLICATE_IMDB_LINKS_SQL),
    (infobox.infobox_key_presence, infobox.INFOBOX_KEY_PRESENCE_SQL),
    (infobox.infobox_key_values, infobox.INFOBOX_KEY_VALUES_SQL),
    (infobox.sparse_infobox_keys, infobox.SPARSE_INFOBOX_KEYS_SQL),
    (infobox.alt_titles_fold, infobox.ALT_TITLES_FOLD_SQL),
    (infobox.merged_alias_keys, infobox.MERGED_ALIAS_KEYS_SQL),
    (infobox.box_office_amounts, infobox.BOX_OFFICE_AMOUNTS_SQL),
    (infobox.budget_amounts, infobox.BUDGET_AMOUNTS_SQL),
    (infobox.release_dates_wiki, infobox.RELEASE_DATES_WIKI_SQL),
    (infobox.running_times_wiki, infobox.RUNNING_TIMES_WIKI_SQL),
    (infobox.money_pattern_coverage, infobox.MONEY_PATTERN_COVERAGE_SQL),
    (infobox.money_unmatched_values, infobox.MONEY_UNMATCHED_VALUES_SQL),
    (infobox.running_time_pattern_coverage, infobox.RUNNING_TIME_PATTERN_COVERAGE_SQL),
    (infobox.running_time_unmatched_values, infobox.RUNNING_TIME_UNMATCHED_VALUES_SQL),
    (infobox.release_date_pattern_coverage, infobox.RELEASE_DATE_PATTERN_COVERAGE_SQL),
    (infobox.release_date_unmatched_values, infobox.RELEASE_DATE_UNMATCHED_VALUES_SQL),
    (infobox.non_string_infobox_values, infobox.NON_STRING_INFOBOX_VALUES_SQL),
    (infobox.record_slices, infobox.RECORD_SLICES_SQL),
    (movies.matched_films, movies.MATCHED_FILMS_SQL),
    (movies.title_mismatches, movies.TITLE_MISMATCHES_SQL),
    (movies.date_conflict_matches, movies.DATE_CONFLICT_MATCHES_SQL),
    (movies.filled_runtime_budget_revenue, movies.FILLED_RUNTIME_BUDGET_REVENUE_SQL),
    (movies.language_value_counts, movies.LANGUAGE_VALUE_COUNTS_SQL),
    (movies.original_language_counts, movies.ORIGINAL_LANGUAGE_COUNTS_SQL),
    (movies.stage_row_counts, movies.STAGE_ROW_COUNTS_SQL),
    (movies.build_movies, movies.BUILD_MOVIES_SQL),
    (movies.movies_column_profile, movies.MOVIES_COLUMN_PROFILE_SQL),
    (movies.rating_count_totals, movies.RATING_COUNT_TOTALS_SQL),
    (catalog.catalog_genre_counts, catalog.CATALOG_GENRE_COUNTS_SQL),
    (catalog.catalog_collection_sizes, catalog.CATALOG_COLLECTION_SIZES_SQL),
    (infobox.infobox_list_lengths, infobox.INFOBOX_LIST_LENGTHS_SQL),
    (ratings.rating_revisions, ratings.RATING_REVISIONS_SQL),
    (ratings.duplicate_rating_rows, ratings.DUPLICATE_RATING_ROWS_SQL),
    (ratings.ratings_so_far, ratings.RATINGS_SO_FAR_SQL),
    (similar.similar_films, similar.SIMILAR_FILMS_SQL),
    (movies.runtime_pair_density, movies.RUNTIME_PAIR_DENSITY_SQL),
    (movies.budget_pair_density, movies.BUDGET_PAIR_DENSITY_SQL),
    (movies.revenue_pair_density, movies.REVENUE_PAIR_DENSITY_SQL),
    (movies.release_date_pair_density, movies.RELEASE_DATE_PAIR_DENSITY_SQL),
    (loads.load_typed_ratings, ratings.TYPED_RATINGS_SQL),
    (loads.bulk_copy_raw_ratings, ratings.RAW_RATINGS_SQL),
    (ratings_stream.stream_ratings_ingest, ratings_stream.STREAM_RATINGS_INGEST_SQL),
    (ratings_stream.stream_daily_rating_activity, ratings_stream.STREAM_DAILY_RATING_ACTIVITY_SQL),
    (infobox_stream.stream_infobox_upsert, infobox_stream.STREAM_INFOBOX_UPSERT_SQL),
]


# On the odd tables some kept catalog rows have no id or budget, so the strict
# cleaning step must stop every job over its output.
STOPS_ON_ODD = {
    "clean_catalog",
    "catalog_column_profile",
    "catalog_constant_columns",
    "catalog_numeric_summary",
    "catalog_runtime_histogram",
    "catalog_blank_titles",
    "build_movies",
    "movies_column_profile",
    "rating_count_totals",
    "unrated_catalog_films",
}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_dir, job, sql, scale):
    tables = f"{data_dir}/{scale}"
    if scale == "odd" and job.__name__ in STOPS_ON_ODD:
        with pytest.raises(Exception, match="cannot convert"):
            job(spark, tables).collect()
        return
    assert_same(job(spark, tables), tables, sql)
