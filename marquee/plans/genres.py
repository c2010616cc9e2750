"""Films, money and ratings by genre and release year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import infobox, movies
from marquee.plans.catalog import clean, next_catalog, with_typed_lists
from marquee.plans.ratings import raw_ratings


def by_genre_and_year(movies_table: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per genre and year, per genre, per year, and for all films; a null says that all are in it.

    A film of several genres counts once in each of them and once in every
    subtotal.  Films without a genre or a date count only in the groups that
    need none.  Rows of the movies table alike in every column count once.
    """
    names = F.array_distinct(F.array_compact(F.transform("genres", lambda g: g["name"])))
    films = with_typed_lists(movies_table.distinct(), ["genres"]).select(
        "kaggle_id",
        "revenue",
        "budget",
        F.array_append(F.coalesce(names, F.array().cast("array<string>")), F.lit(None)).alias("genres"),
        F.array_distinct(F.array(F.year("release_date"), F.lit(None).cast("int"))).alias("years"),
    )
    groups = films.withColumn("genre", F.explode("genres")).withColumn("release_year", F.explode("years"))
    # A film with several rows has its ratings counted once per group.
    money = groups.groupBy("genre", "release_year", "kaggle_id").agg(F.sum("revenue").alias("revenue"), F.sum("budget").alias("budget"))
    rated = ratings.where(F.col("rating").isNotNull()).groupBy(F.col("movieId").alias("kaggle_id"))
    rated = rated.agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("stars"))
    return money.join(rated, "kaggle_id", "left").groupBy("genre", "release_year").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("revenue").alias("revenue"),
        F.sum("budget").alias("budget"),
        F.coalesce(F.sum("ratings"), F.lit(0)).alias("ratings"),
        (F.sum("stars") / F.sum("ratings")).alias("mean_rating"),
    )


def movies_by_genre_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films, money and ratings of the newest catalog's films by genre and release year, with subtotals."""
    table = movies.build(infobox.film_facts(movies.raw_records(spark, tables_dir)), clean(next_catalog(spark, tables_dir)))
    return by_genre_and_year(table, raw_ratings(spark, tables_dir))
