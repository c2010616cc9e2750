"""The movies job on dirty sources: bad rows are set aside with their reasons, the rest is loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import infobox, movies
from marquee.plans.catalog import clean, conversion_checks, raw_catalog
from marquee.session import allow_duplicate_json_keys, new_work_dir
from marquee.sources.records import JSON, ORD, is_record
from marquee.sources.sinks import TableTarget, read_table, write_table

ADULT_FLAGS = ("True", "False")


def catalog_problems() -> Column:
    """Names of the columns that make a catalog row unusable, in ascending order; empty for a good row.

    A row whose adult flag is neither True nor False has its fields shifted, so
    only the flag is named.  Adult films are never read, so nothing is wrong with them.
    """
    names = F.array_sort(F.array_compact(F.array(*[F.when(bad, F.lit(c)) for c, bad in conversion_checks()])))
    adult = F.coalesce(F.col("adult"), F.lit(""))
    none = F.array().cast("array<string>")
    return F.when(~adult.isin(*ADULT_FLAGS), F.array(F.lit("adult"))).when(adult == "False", names).otherwise(none)


def _set_aside(rows: DataFrame, source: str, row_id: str) -> DataFrame:
    """Bad rows as they are stored: the whole row is kept as JSON, nulls included."""
    whole = F.to_json(F.struct(*[F.col(c) for c in rows.columns if c != "reasons"]), {"ignoreNullFields": "false"})
    return rows.where(F.size("reasons") > 0).select(
        F.lit(source).alias("source"), F.col(row_id).cast("string").alias("row_id"), "reasons", whole.alias("row_json")
    )


def run_etl_with_quarantine(records: DataFrame, catalog: DataFrame, movies_target: TableTarget, quarantine_target: TableTarget) -> None:
    """Write the bad rows of both sources to one table and build the movies table from all others.

    A record is bad if it is not one JSON object, a catalog row if its adult
    flag is unreadable or a typed column does not convert.  Every row is judged
    on its own, so a bad row never keeps another out of the movies table.
    """
    allow_duplicate_json_keys(records.sparkSession)
    no_object = F.array_compact(F.array(F.when(~is_record(F.col(JSON)), F.lit(JSON))))
    judged_records = records.select(ORD, JSON, no_object.alias("reasons"))
    judged_films = catalog.withColumn("reasons", catalog_problems())
    bad = _set_aside(judged_records, "wiki_infobox", ORD).unionByName(_set_aside(judged_films, "film_catalog", "id"))
    write_table(bad, quarantine_target)
    good_records = records.where(is_record(F.col(JSON)))
    good_films = judged_films.where(F.size("reasons") == 0).drop("reasons")
    write_table(movies.build(infobox.film_facts(good_records), clean(good_films)), movies_target)


def etl_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the movies table from whatever rows are usable; return the bad ones with their reasons."""
    work = new_work_dir(spark, "quarantine")
    bad = TableTarget("quarantine", path=f"{work}/quarantine")
    run_etl_with_quarantine(
        movies.raw_records(spark, tables_dir), raw_catalog(spark, tables_dir), TableTarget("movies", path=f"{work}/movies"), bad
    )
    return read_table(spark, bad).select("source", "row_id", "reasons")
