"""Loading the results: the movies table, the typed ratings, a raw copy, and the whole job.

Targets are JDBC tables or parquet folders (``TableTarget``).  The
registered jobs load into fresh folders under the shared checkpoint folder
and return what was stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import profile
from marquee.operators.records import filter_by_keys
from marquee.operators.tables import require_columns
from marquee.plans import infobox, movies
from marquee.plans.catalog import clean, raw_catalog
from marquee.plans.ratings import raw_ratings, typed
from marquee.session import materialize, new_work_dir, table_path
from marquee.sources.records import JSON, ORD, parse_records, read_json_records, read_record_table
from marquee.sources.sinks import TableTarget, load_in_batches, read_table, write_table
from marquee.sources.tables import CATALOG_COLUMNS, RATINGS_SCHEMA, read_catalog_csv, read_ratings_csv


@dataclass
class EtlResult:
    movies: DataFrame
    movies_with_ratings: DataFrame
    ratings: DataFrame
    # Movies columns holding a single value (reported, not dropped).
    constant_columns: DataFrame


def run_etl(
    records: DataFrame,
    catalog: DataFrame,
    ratings: DataFrame,
    movies_target: TableTarget | None = None,
    ratings_target: TableTarget | None = None,
    drop_date_conflicts: bool = False,
) -> EtlResult:
    """The whole job: clean both film sources, reconcile them, pivot the ratings, load.

    ``records`` holds record_ord and record_json, ``catalog`` the catalog
    columns as text and ``ratings`` the raw log.  The movies table is
    written once to the shared checkpoint folder, since it is both loaded and
    joined with the counts.
    Bad input (a missing column, no record with a link, an unconvertible
    catalog value) stops the job.
    """
    require_columns(records, (ORD, JSON))
    require_columns(ratings, RATINGS_SCHEMA.names)
    if filter_by_keys(parse_records(records), all_of=(infobox.LINK_KEY,)).isEmpty():
        raise ValueError(f"missing columns: {infobox.LINK_KEY}")
    built = movies.build(infobox.film_facts(records), clean(catalog), drop_date_conflicts)
    if movies_target is not None and movies_target.path is not None:
        # The loaded files double as the materialized table.
        write_table(built, movies_target, mode="overwrite")
        built = read_table(records.sparkSession, movies_target)
    else:
        built = materialize(built, "movies")
        if movies_target is not None:
            write_table(built, movies_target, mode="overwrite")
    with_counts = movies.attach_rating_counts(built, ratings)
    typed_ratings = typed(ratings)
    if ratings_target is not None:
        load_in_batches(typed_ratings, ratings_target)
    return EtlResult(built, with_counts, typed_ratings, profile.constant_columns(built))


def run_etl_from_files(
    spark: SparkSession,
    records_path: str,
    catalog_path: str,
    ratings_path: str,
    movies_target: TableTarget | None = None,
    ratings_target: TableTarget | None = None,
    json_lines: bool = False,
) -> EtlResult:
    """The whole job from its source files: scraped records as JSON, the catalog and the ratings as CSV.

    The records are one JSON array per file or, with ``json_lines``, one object per line.
    """
    return run_etl(
        read_json_records(spark, records_path, lines=json_lines),
        read_catalog_csv(spark, catalog_path),
        read_ratings_csv(spark, ratings_path),
        movies_target,
        ratings_target,
    )


def load_movies_from_changed_catalog(
    spark: SparkSession,
    records_path: str,
    catalog_path: str,
    target: TableTarget,
    renamed: dict[str, str] | None = None,
    json_lines: bool = False,
) -> list[str]:
    """Load the movies table from a catalog file whose columns changed; return the movies columns left out.

    ``renamed`` maps the file's names to the catalog's.  A column of the movies
    table that the file lacks is left out, also where the infobox could fill it:
    such values would not mean the same.  All other columns are as from a
    complete file.  Without ``imdb_id``, ``id`` or ``adult`` the job stops.
    """
    catalog = read_catalog_csv(spark, catalog_path, renamed, required=("imdb_id", "id", "adult"))
    missing = [c for c in CATALOG_COLUMNS if c not in catalog.columns]
    # The strict typing wants a budget; this one leaves with its column.
    catalog = catalog.withColumns({c: F.lit("0" if c == "budget" else None).cast("string") for c in missing})
    built = movies.build(infobox.film_facts(read_json_records(spark, records_path, lines=json_lines)), clean(catalog))
    left_out = [c for c in built.columns if c in missing]
    if left_out:
        print(f"{target.name}: the catalog file has no {', '.join(left_out)}; left out", flush=True)
    write_table(built.drop(*left_out), target)
    return left_out


def _folder_target(spark: SparkSession, purpose: str, name: str) -> TableTarget:
    return TableTarget(name, path=f"{new_work_dir(spark, purpose)}/{name}")


def load_movies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the movies table, replacing any existing one, and return what was stored."""
    target = _folder_target(spark, "movies-load", "movies")
    write_table(movies.build_movies(spark, tables_dir), target, mode="overwrite")
    return read_table(spark, target)


def load_typed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every rating, time typed, into table ratings in batches; return the stored rows."""
    target = _folder_target(spark, "ratings-load", "ratings")
    load_in_batches(typed(raw_ratings(spark, tables_dir)), target)
    return read_table(spark, target)


def bulk_copy_raw_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the ratings unchanged into a table in batches; return the stored rows."""
    target = _folder_target(spark, "ratings-copy", "ratings")
    load_in_batches(raw_ratings(spark, tables_dir), target)
    return read_table(spark, target)


def run_movies_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole job into fresh tables; return the movies with their rating counts."""
    work = new_work_dir(spark, "film-load")
    result = run_etl(
        read_record_table(spark, table_path(tables_dir, "wiki_infobox")),
        raw_catalog(spark, tables_dir),
        raw_ratings(spark, tables_dir),
        movies_target=TableTarget("movies", path=f"{work}/movies"),
        ratings_target=TableTarget("ratings", path=f"{work}/ratings"),
    )
    return result.movies_with_ratings
