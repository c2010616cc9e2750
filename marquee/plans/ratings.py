"""The ratings log: typing, per-film counts and the checks around the rating pivot.

The log is by far the largest input and one film holds about a tenth of its
rows, so every per-film result is aggregated before it is joined, and
aggregations pre-aggregate per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import casts
from marquee.operators import approx, profile
from marquee.operators.aggregates import group_counts
from marquee.plans.catalog import clean_catalog, raw_catalog
from marquee.session import materialize
from marquee.sources.tables import RATINGS_SCHEMA, read_table


def raw_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The film_ratings table of ``tables_dir``."""
    return read_table(spark, tables_dir, "film_ratings")


def newest_changes(changes: DataFrame) -> DataFrame:
    """The newest change of each user's rating of a film: userId, movieId, changed_at, arrival_no, rating.

    Of changes made at the same time, the one delivered last counts.  A null
    rating means that the user withdrew it.
    """
    newest = changes.groupBy("userId", "movieId").agg(F.max(F.struct("changed_at", "arrival_no", "rating")).alias("newest"))
    return newest.select("userId", "movieId", "newest.*")


def current_ratings(changes: DataFrame) -> DataFrame:
    """What every user currently gives each film, withdrawn ratings left out."""
    return newest_changes(changes).where(F.col("rating").isNotNull())


def typed(ratings: DataFrame) -> DataFrame:
    """Ratings with ``timestamp`` as TIMESTAMP_NTZ (UTC) instead of epoch seconds."""
    return ratings.withColumn("timestamp", casts.from_epoch_seconds(F.col("timestamp")))


def ratings_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the rating values."""
    d = profile.describe_numeric(raw_ratings(spark, tables_dir), ["rating"])
    return d.drop("column_name")


def rating_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each rating value occurs."""
    r = raw_ratings(spark, tables_dir).where(F.col("rating").isNotNull())
    return r.groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))


def ratings_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, the non-null counts of the other columns (rows, not distinct values)."""
    return group_counts(
        raw_ratings(spark, tables_dir), ["movieId"], names={"userId": "users", "rating": "ratings", "timestamp": "timestamps"}
    ).select("movieId", "users", "ratings", "timestamps")


def rated_films(ratings: DataFrame) -> DataFrame:
    """Distinct films with at least one non-null rating (pre-aggregated per task)."""
    return ratings.where(F.col("rating").isNotNull()).select("movieId").distinct()


def unrated_catalog_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalog films nobody rated: id and the smallest title."""
    films = clean_catalog(spark, tables_dir).groupBy("id").agg(F.min("title").alias("title"))
    rated = rated_films(raw_ratings(spark, tables_dir))
    return films.join(rated, films["id"] == rated["movieId"], "left_anti")


def catalog_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids of every catalog row (adult or not) whose id is plain ASCII digits."""
    ids = raw_catalog(spark, tables_dir).where(F.col("id").rlike(r"^[0-9]+\z"))
    return ids.select(F.col("id").try_cast("bigint").alias("id")).where(F.col("id").isNotNull()).distinct()


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films rated but absent from the catalog, with their number of rating rows."""
    per_film = raw_ratings(spark, tables_dir).groupBy("movieId").agg(F.count(F.lit(1)).alias("rows"))
    ids = catalog_ids(spark, tables_dir)
    return per_film.join(ids, per_film["movieId"] == ids["id"], "left_anti")


def ratings_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows and mean rating per UTC calendar year of their time."""
    r = raw_ratings(spark, tables_dir)
    year = F.year(casts.epoch_day(F.col("timestamp"))).cast("int")
    return r.groupBy(year.alias("year")).agg(F.count(F.lit(1)).alias("rows"), F.avg("rating").alias("mean_rating"))


#: Seconds of a span, within which ratings are ordered: a year or so.
SPAN = 1 << 25


def add_rated_before(ratings: DataFrame, all_ratings: DataFrame, key: str, name: str) -> DataFrame:
    """Add the number and mean of the ratings that each row's ``key`` had in earlier seconds.

    A running total over a hot film's whole history would be one task's work.
    So rows are ordered within spans of time only, and what a key had in the
    spans before is added from one total per key and span.  The rows are
    shuffled once and the totals, added up per task first, stay few.
    """
    span = F.floor(F.col("timestamp") / SPAN)
    spans = all_ratings.groupBy(F.col(key).alias("_key"), span.alias("_span")).agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_stars"))
    past = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_key", "_span", F.sum("_n").over(past).alias("_past_n"), F.sum("_stars").over(past).alias("_past_stars"))
    earlier = Window.partitionBy("_key", "_span").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    rows = ratings.withColumns({"_key": F.col(key), "_span": span}).withColumns(
        {"_n": F.count(F.lit(1)).over(earlier), "_stars": F.sum("rating").over(earlier)}
    )
    n, stars = (F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_past{c}"), F.lit(0)) for c in ("_n", "_stars"))
    return rows.join(spans, ["_key", "_span"]).select(
        *ratings.columns, n.alias(f"{name}_ratings_before"), F.when(n > 0, stars / n).alias(f"{name}_mean_before")
    )


def with_ratings_before(ratings: DataFrame) -> DataFrame:
    """Every complete rating with the number and mean of what its film and its user had by then.

    Only strictly earlier seconds count, whatever the order of the rows, so
    nothing learned from these columns looks ahead.
    """
    complete = ratings.where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull()).select(*RATINGS_SCHEMA.names)
    known = add_rated_before(complete, complete, "movieId", "film")
    return typed(add_rated_before(known, complete, "userId", "user"))


def ratings_so_far(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every rating, how its film and its user had been rating until then."""
    return with_ratings_before(raw_ratings(spark, tables_dir))


def most_rated_films(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most rated films, ties at the boundary kept, with their catalog title.

    The log is counted once.  Ranks come from the k largest distinct counts,
    so ranking stays small however many films share a count.
    """
    counts = materialize(
        raw_ratings(spark, tables_dir)
        .where(F.col("rating").isNotNull())
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("ratings")),
        "film-counts",
    )
    levels = counts.groupBy("ratings").agg(F.count(F.lit(1)).alias("films")).orderBy(F.desc("ratings")).limit(k)
    before = F.sum("films").over(Window.orderBy(F.desc("ratings"))) - F.col("films")
    ranks = levels.select("ratings", (before + 1).cast("int").alias("rank")).where(F.col("rank") <= k)
    top = counts.join(ranks, "ratings").withColumn("id", F.col("movieId").cast("string"))
    titles = (
        raw_catalog(spark, tables_dir).join(top.select("id"), "id", "left_semi").groupBy("id").agg(F.min("title").alias("title"))
    )
    return top.join(titles, "id", "left").select("movieId", "ratings", "rank", "title")


def approx_rating_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film: exact count and quartiles with rank error below 1% of the count."""
    return approx.approx_quantiles_by_key(raw_ratings(spark, tables_dir), "movieId", "rating", accuracy=10000)


def approx_distinct_raters_per_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film: estimated distinct raters (standard error 1.6%), exact up to 4,096 raters."""
    return approx.approx_distinct_by_key(raw_ratings(spark, tables_dir), "movieId", "userId", out="raters")


# ---------------------------------------------------------------- the same results in DuckDB SQL
# DuckDB statements of the same results over views named like the tables;
# the tests compare the Spark jobs with them.

RATINGS_SO_FAR_SQL = """
SELECT userId, movieId, rating, TIMESTAMP '1970-01-01' + to_seconds(timestamp) AS timestamp,
       count(*) OVER film AS film_ratings_before, avg(rating) OVER film AS film_mean_before,
       count(*) OVER fan AS user_ratings_before, avg(rating) OVER fan AS user_mean_before
FROM film_ratings WHERE rating IS NOT NULL AND timestamp IS NOT NULL
WINDOW film AS (PARTITION BY movieId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       fan AS (PARTITION BY userId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

RATINGS_DESCRIBE_SQL = """
SELECT count(rating)::BIGINT AS n, avg(rating) AS mean,
       CASE WHEN count(rating) >= 2 THEN stddev_samp(rating) END AS std, min(rating) AS min,
       quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS q50, quantile_cont(rating, 0.75) AS q75,
       max(rating) AS max
FROM film_ratings
"""

RATING_VALUE_COUNTS_SQL = """
SELECT rating, count(*)::BIGINT AS rows FROM film_ratings WHERE rating IS NOT NULL GROUP BY rating
"""

RATINGS_GROUP_COUNTS_SQL = """
SELECT movieId, count(userId)::BIGINT AS users, count(rating)::BIGINT AS ratings,
       count(timestamp)::BIGINT AS timestamps
FROM film_ratings WHERE movieId IS NOT NULL GROUP BY movieId
"""

UNRATED_CATALOG_FILMS_SQL = """
SELECT CAST(id AS BIGINT) AS id, min(title) AS title FROM film_catalog
WHERE adult = 'False'
  AND CAST(id AS BIGINT) NOT IN (SELECT movieId FROM film_ratings WHERE rating IS NOT NULL)
GROUP BY 1
"""

ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*)::BIGINT AS rows FROM film_ratings
WHERE movieId NOT IN (SELECT TRY_CAST(id AS BIGINT) FROM film_catalog
                      WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL)
GROUP BY movieId
"""

RATINGS_PER_YEAR_SQL = """
SELECT CAST(year(to_timestamp(timestamp)::TIMESTAMP) AS INTEGER) AS year, count(*)::BIGINT AS rows,
       avg(rating) AS mean_rating
FROM film_ratings GROUP BY 1
"""

MOST_RATED_FILMS_SQL = """
WITH c AS (SELECT movieId, count(*)::BIGINT AS ratings FROM film_ratings WHERE rating IS NOT NULL GROUP BY movieId),
r AS (SELECT movieId, ratings, CAST(rank() OVER (ORDER BY ratings DESC) AS INTEGER) AS rank FROM c)
SELECT r.movieId, r.ratings, r.rank,
       (SELECT min(title) FROM film_catalog f WHERE f.id = CAST(r.movieId AS VARCHAR)) AS title
FROM r WHERE rank <= 10
"""


def rating_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user, film) pairs rated more than once with different values: the re-ratings in the log.

    Per pair: how many rating rows, how many distinct values, and the first
    and last time.  Grouped on both keys, so a heavy rater or a hot film is
    spread over many groups.
    """
    r = raw_ratings(spark, tables_dir).where(F.col("rating").isNotNull())
    return (
        r.groupBy("userId", "movieId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("rating").alias("values"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .where(F.col("values") > 1)
    )


def duplicate_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows repeated exactly (all four columns equal, nulls equal), with their copies."""
    r = raw_ratings(spark, tables_dir)
    cols = ["userId", "movieId", "rating", "timestamp"]
    return r.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


RATING_REVISIONS_SQL = """
SELECT userId, movieId, count(*)::BIGINT AS rows, count(DISTINCT rating)::BIGINT AS values,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM film_ratings WHERE rating IS NOT NULL GROUP BY userId, movieId HAVING count(DISTINCT rating) > 1
"""

DUPLICATE_RATING_ROWS_SQL = """
SELECT userId, movieId, rating, timestamp, count(*)::BIGINT AS copies
FROM film_ratings GROUP BY userId, movieId, rating, timestamp HAVING count(*) > 1
"""

TYPED_RATINGS_SQL = """
SELECT userId, movieId, rating, make_timestamp(timestamp * 1000000) AS timestamp FROM film_ratings
"""

RAW_RATINGS_SQL = "SELECT userId, movieId, rating, timestamp FROM film_ratings"
