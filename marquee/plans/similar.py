"""Films liked by the same people, for a list on each film's page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.ratings import current_ratings
from marquee.session import materialize, table_path

#: Lowest current rating that says a user likes a film.
LIKED = 4.0
#: Pairs of films that one task counts, about.
TASK_PAIRS = 1 << 20


def _common_fans(tastes: DataFrame) -> DataFrame:
    """``(a, b, both, fans)``: how many users like both films, for ``a < b``, and the films' ``fans`` added up.

    ``tastes`` holds each user's liked ``films`` (movieId, fans) in order.  Such
    a list is short next to the pairs it makes, so users are dealt to tasks by
    their pairs, and the pairs of a user with very many films to several tasks.
    """
    n = F.size("films").cast("long")
    made = n * n / 2
    tastes = tastes.where(n > 1)
    tasks = int((tastes.agg(F.sum(made)).first()[0] or 0) // TASK_PAIRS) + 1
    shares = F.least(F.ceil(made / (TASK_PAIRS / 4)), n - 1)  # small enough to even out
    dealt = (
        tastes.select("userId", "films", shares.alias("shares"), F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)).alias("share"))
        .withColumn("task", F.pmod(F.xxhash64("userId", "share"), F.lit(tasks)))
        .repartition(tasks, "task")
    )
    firsts = dealt.select("task", "films", F.explode(F.sequence(F.col("share"), n - 2, F.col("shares"))).alias("at"))
    at = F.col("at").cast("int")
    later = F.slice("films", at + 2, F.size("films"))
    pairs = firsts.select("task", F.get("films", at).alias("one"), F.explode(later).alias("other"))
    films = F.col("one.movieId").alias("a"), F.col("other.movieId").alias("b")
    fans = F.max(F.col("one.fans") + F.col("other.fans")).alias("fans")
    # Counted within each task first, as many users like the same films.
    counts = pairs.groupBy("task", *films).agg(F.count(F.lit(1)).alias("both"), fans)
    return counts.repartition(tasks, "a", "b").groupBy("a", "b").agg(F.sum("both").alias("both"), F.max("fans").alias("fans"))


def similar(changes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films most similar to each film: users who like both, of those who like at least one.

    ``changes`` holds rating changes (userId, movieId, rating, changed_at,
    arrival_no).  A film's number of fans travels with each like, so pairs of
    films are counted where they arise and meet no other table.  A pair is
    counted in one direction only; films without a common fan are not similar.
    """
    liked = materialize(current_ratings(changes).where(F.col("rating") >= LIKED).select("userId", "movieId"), "liked-films")
    fans = liked.groupBy("movieId").agg(F.count(F.lit(1)).alias("fans"))
    films = F.sort_array(F.collect_list(F.struct("movieId", "fans"))).alias("films")
    common = _common_fans(materialize(liked.join(fans, "movieId").groupBy("userId").agg(films), "liked-by-user"))
    ways = [F.struct(F.col(film).alias("movieId"), F.col(other).alias("similar_id")) for film, other in (("a", "b"), ("b", "a"))]
    similarity = F.col("both") / (F.col("fans") - F.col("both"))
    each = common.select(F.explode(F.array(*ways)).alias("way"), F.col("both").alias("common_users"), similarity.alias("similarity"))
    rank = F.row_number().over(Window.partitionBy("movieId").orderBy(F.desc("similarity"), "similar_id"))
    ranked = each.select("way.*", "common_users", "similarity").withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("movieId", "similar_id", "rank", "common_users", "similarity")


def similar_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten similar films for every film, from the log of rating changes."""
    return similar(spark.read.parquet(table_path(tables_dir, "rating_arrivals")))


# The same result in DuckDB SQL over a view named rating_arrivals; the tests compare them.
SIMILAR_FILMS_SQL = f"""
WITH newest AS (SELECT userId, movieId, rating FROM rating_arrivals
                QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY changed_at DESC, arrival_no DESC) = 1),
likes AS (SELECT userId, movieId FROM newest WHERE rating >= {LIKED}),
fans AS (SELECT movieId, count(*) AS n FROM likes GROUP BY movieId),
common AS (SELECT a.movieId AS a, b.movieId AS b, count(*) AS n
           FROM likes a JOIN likes b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY ALL),
scored AS (SELECT a, b, c.n, c.n::DOUBLE / (f.n + g.n - c.n) AS similarity
           FROM common c JOIN fans f ON f.movieId = a JOIN fans g ON g.movieId = b)
SELECT a AS movieId, b AS similar_id, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rank,
       n AS common_users, similarity
FROM scored QUALIFY rank <= 10
"""
