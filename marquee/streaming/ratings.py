"""Streaming jobs over the ratings log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.casts import epoch_day
from marquee.plans.ratings import current_ratings, newest_changes, typed
from marquee.session import new_work_dir, table_glob
from marquee.sources.tables import RATINGS_SCHEMA
from marquee.streaming.batches import read_batches, read_stream, trigger, write_batches


def ratings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet rating files arriving under ``path``, read as a stream."""
    return read_stream(spark, path, RATINGS_SCHEMA, max_files_per_trigger)


def ingest_ratings(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving ratings, time typed, to the parquet table at ``table``.

    The file sink commits each micro-batch in its log under the checkpoint's
    progress, so every row is stored exactly once across restarts.
    """
    writer = typed(stream).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start(table)


ACTIVITY_SCHEMA = "day DATE, userId BIGINT, rows BIGINT, rating_sum DOUBLE, rated BIGINT"


def daily_activity(stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Maintain daily rating activity under ``folder``, for ``read_daily_activity``.

    Each micro-batch stores its sums per UTC day and user, so rows of any
    lateness count in their own day.
    """
    rows = stream.where(F.col("timestamp").isNotNull()).select(epoch_day(F.col("timestamp")).alias("day"), "userId", "rating")

    def sums(batch: DataFrame) -> DataFrame:
        return batch.groupBy("day", "userId").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("rated")
        )

    return write_batches(rows, folder, sums, available_now)


def read_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The maintained result: day, rows, mean_rating, users (empty before the first rows arrive)."""
    sums = read_batches(spark, folder, ACTIVITY_SCHEMA)
    totals = [F.sum(c).alias(c) for c in ("rows", "rating_sum", "rated")]
    days = sums.groupBy("day", "userId").agg(*totals).groupBy("day").agg(*totals, F.count("userId").alias("users"))
    return days.select("day", "rows", F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("mean_rating"), "users")


CHANGES_SCHEMA = "userId BIGINT, movieId BIGINT, changed_at BIGINT, arrival_no BIGINT, rating DOUBLE"


def keep_newest_changes(stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Take in rating changes (userId, movieId, changed_at, arrival_no, rating), for ``read_rating_counts``.

    Each micro-batch stores the newest change per user and film.
    """
    return write_batches(stream, folder, newest_changes, available_now)


def read_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users who currently give each film each rating, as of the last micro-batch: movieId, rating, users.

    A changed rating counts at its new value only and a withdrawn one nowhere,
    in whatever order and in however many micro-batches the changes came.
    """
    current = current_ratings(read_batches(spark, folder, CHANGES_SCHEMA))
    return current.groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("users"))


def stream_ratings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ratings into table ratings and return the stored rows."""
    work = new_work_dir(spark, "ratings-stream")
    q = ingest_ratings(ratings_stream(spark, table_glob(tables_dir, "film_ratings")), f"{work}/ratings", f"{work}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/ratings")


def stream_daily_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain daily activity over the ratings stream and return the final result."""
    work = new_work_dir(spark, "daily-activity")
    daily_activity(ratings_stream(spark, table_glob(tables_dir, "film_ratings")), work).awaitTermination()
    return read_daily_activity(spark, work)


# The same final results in DuckDB SQL over a view named film_ratings; the tests compare them.
STREAM_RATINGS_INGEST_SQL = """
SELECT userId, movieId, rating, make_timestamp(timestamp * 1000000) AS timestamp FROM film_ratings
"""

STREAM_DAILY_RATING_ACTIVITY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day, count(*)::BIGINT AS rows,
       avg(rating) AS mean_rating, count(DISTINCT userId)::BIGINT AS users
FROM film_ratings WHERE timestamp IS NOT NULL GROUP BY 1
"""
