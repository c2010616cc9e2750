"""People of the movies table as rows, to find films by person and role."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import infobox, movies
from marquee.plans.catalog import clean, next_catalog

# Columns of the movies table that list people.
ROLES = ("producers", "director", "starring", "cinematography", "editors", "writers", "composers")


def credits(movies_table: DataFrame) -> DataFrame:
    """One row per film, role and person, with the person's first place in the film's list.

    Null and empty names give no row but keep their place, and a film with
    several rows gives its credits once.  Names are compared exactly.
    """
    lists = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("people")) for role in ROLES])
    each = movies_table.select("imdb_id", F.explode(lists).alias("l"))
    named = each.select("imdb_id", "l.role", F.posexplode("l.people").alias("place", "person"))
    return (
        named.where(F.col("person") != "")
        .groupBy("imdb_id", "role", "person")
        .agg((F.min("place") + 1).alias("position"))
    )


def film_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits of every film that the newest catalog and the scraped records share."""
    films = infobox.film_facts(movies.raw_records(spark, tables_dir))
    return credits(movies.build(films, clean(next_catalog(spark, tables_dir))))
