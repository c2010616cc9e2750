"""Catalog films for scraped film pages whose link to the film database is missing or unusable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.variants import string_value, value_kind
from marquee.operators.records import filter_by_keys
from marquee.plans import infobox
from marquee.plans.catalog import clean, next_catalog
from marquee.sources.records import ORD


def title_key(title: Column) -> Column:
    """A title as it is compared: lower case, single spaces, without a final "(film)"; null if nothing is left."""
    spaced = F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))
    return F.nullif(F.regexp_replace(spaced, r" ?\(film\)\z", ""), F.lit(""))


def link_by_title(records: DataFrame, catalog_clean: DataFrame) -> DataFrame:
    """For parsed records, the catalog films with the same title that came out in the record's year.

    ``candidates`` counts their ids, and ``kaggle_id`` is the only one, or
    null.  The catalog is first counted per title and year, so a common title
    joins one row to each record however many films bear it.
    """
    year = infobox.field_value("year")
    wanted = records.select(
        ORD,
        title_key(string_value(infobox.field_value("title"))).alias("title"),
        F.when(value_kind(year) == "number", F.try_variant_get(year, "$", "double")).alias("year"),
    )
    films = (
        catalog_clean.select(title_key(F.col("title")).alias("title"), F.year("release_date").cast("double").alias("year"), "id")
        .where(F.col("title").isNotNull() & F.col("year").isNotNull() & F.col("id").isNotNull())
        .groupBy("title", "year")
        .agg(F.count_distinct("id").alias("films"), F.min("id").alias("id"))
    )
    return wanted.join(films, ["title", "year"], "left").select(
        ORD, F.coalesce("films", F.lit(0)).alias("candidates"), F.when(F.col("films") == 1, F.col("id")).alias("kaggle_id")
    )


def link_unlinked_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates in the newest catalog for every film record without a usable link."""
    films = filter_by_keys(infobox.records(spark, tables_dir), any_of=infobox.DIRECTOR_KEYS, none_of=(infobox.EPISODES_KEY,))
    unlinked = infobox.with_imdb_id(films).where(F.col("imdb_id").isNull())
    return link_by_title(unlinked, clean(next_catalog(spark, tables_dir)))
