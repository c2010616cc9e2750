"""Every named job: the whole pipeline, its loads, its reports and its streams.

Each takes ``(spark, tables_dir)`` and returns a DataFrame; see
``python -m marquee --help`` to run one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import catalog, changes, credits, genres, infobox, linking, loads, movies, quarantine, ratings, recommend, revenue, similar
from marquee.streaming import infobox as infobox_stream
from marquee.streaming import ratings as ratings_stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # infobox records
    "infobox_key_values": infobox.infobox_key_values,
    "infobox_key_presence": infobox.infobox_key_presence,
    "infobox_wide_table": infobox.infobox_wide_table,
    "film_records": infobox.film_records,
    "alt_titles_fold": infobox.alt_titles_fold,
    "merged_alias_keys": infobox.merged_alias_keys,
    "imdb_ids": infobox.imdb_ids,
    "first_record_per_imdb": infobox.first_record_per_imdb,
    "duplicate_imdb_links": infobox.duplicate_imdb_links,
    "sparse_infobox_keys": infobox.sparse_infobox_keys,
    "drop_sparse_infobox_columns": infobox.drop_sparse_infobox_columns,
    "non_string_infobox_values": infobox.non_string_infobox_values,
    "box_office_amounts": infobox.box_office_amounts,
    "budget_amounts": infobox.budget_amounts,
    "release_dates_wiki": infobox.release_dates_wiki,
    "running_times_wiki": infobox.running_times_wiki,
    "money_pattern_coverage": infobox.money_pattern_coverage,
    "money_unmatched_values": infobox.money_unmatched_values,
    "running_time_pattern_coverage": infobox.running_time_pattern_coverage,
    "running_time_unmatched_values": infobox.running_time_unmatched_values,
    "release_date_pattern_coverage": infobox.release_date_pattern_coverage,
    "release_date_unmatched_values": infobox.release_date_unmatched_values,
    "record_slices": infobox.record_slices,
    "record_sample": infobox.record_sample,
    "approx_infobox_key_frequencies": infobox.approx_infobox_key_frequencies,
    "infobox_list_lengths": infobox.infobox_list_lengths,
    # catalog
    "catalog_out_of_domain_rows": catalog.catalog_out_of_domain_rows,
    "catalog_value_counts": catalog.catalog_value_counts,
    "catalog_column_profile": catalog.catalog_column_profile,
    "catalog_constant_columns": catalog.catalog_constant_columns,
    "catalog_numeric_summary": catalog.catalog_numeric_summary,
    "catalog_runtime_histogram": catalog.catalog_runtime_histogram,
    "catalog_cast_failures": catalog.catalog_cast_failures,
    "catalog_blank_titles": catalog.catalog_blank_titles,
    "catalog_genre_counts": catalog.catalog_genre_counts,
    "catalog_collection_sizes": catalog.catalog_collection_sizes,
    "typed_catalog_lists": catalog.typed_catalog_lists,
    "approx_catalog_distinct_values": catalog.approx_catalog_distinct_values,
    # ratings
    "ratings_describe": ratings.ratings_describe,
    "rating_value_counts": ratings.rating_value_counts,
    "ratings_group_counts": ratings.ratings_group_counts,
    "unrated_catalog_films": ratings.unrated_catalog_films,
    "orphan_ratings": ratings.orphan_ratings,
    "ratings_per_year": ratings.ratings_per_year,
    "most_rated_films": ratings.most_rated_films,
    "rating_revisions": ratings.rating_revisions,
    "duplicate_rating_rows": ratings.duplicate_rating_rows,
    "approx_rating_quartiles": ratings.approx_rating_quartiles,
    "approx_distinct_raters_per_film": ratings.approx_distinct_raters_per_film,
    "ratings_so_far": ratings.ratings_so_far,
    "recommend_films": recommend.recommend_films,
    "similar_films": similar.similar_films,
    # reconciliation checks
    "matched_films": movies.matched_films,
    "title_mismatches": movies.title_mismatches,
    "runtime_pair_density": movies.runtime_pair_density,
    "budget_pair_density": movies.budget_pair_density,
    "revenue_pair_density": movies.revenue_pair_density,
    "release_date_pair_density": movies.release_date_pair_density,
    "date_conflict_matches": movies.date_conflict_matches,
    "filled_runtime_budget_revenue": movies.filled_runtime_budget_revenue,
    "language_value_counts": movies.language_value_counts,
    "original_language_counts": movies.original_language_counts,
    "stage_row_counts": movies.stage_row_counts,
    "movies_column_profile": movies.movies_column_profile,
    "movies_constant_columns": movies.movies_constant_columns,
    "rating_count_totals": movies.rating_count_totals,
    # reports and tables from the movies
    "film_credits": credits.film_credits,
    "movies_collection_revenue": movies.movies_collection_revenue,
    "movies_by_genre_and_year": genres.movies_by_genre_and_year,
    "movies_history": changes.movies_history,
    "movies_refresh_changes": changes.movies_refresh_changes,
    "estimate_missing_revenue": revenue.estimate_missing_revenue,
    "link_unlinked_records": linking.link_unlinked_records,
    # the pipeline and its loads
    "run_movies_etl": loads.run_movies_etl,
    "etl_with_quarantine": quarantine.etl_with_quarantine,
    "clean_infobox": infobox.clean_infobox,
    "clean_catalog": catalog.clean_catalog,
    "build_movies": movies.build_movies,
    "build_movies_drop_date_conflicts": movies.build_movies_drop_date_conflicts,
    "movies_with_rating_counts": movies.movies_with_rating_counts,
    "load_movies_table": loads.load_movies_table,
    "load_typed_ratings": loads.load_typed_ratings,
    "bulk_copy_raw_ratings": loads.bulk_copy_raw_ratings,
    # streams
    "stream_ratings_ingest": ratings_stream.stream_ratings_ingest,
    "stream_daily_rating_activity": ratings_stream.stream_daily_rating_activity,
    "stream_infobox_upsert": infobox_stream.stream_infobox_upsert,
}
