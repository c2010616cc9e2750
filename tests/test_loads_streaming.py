"""Batched loads and streaming jobs: every row stored once, also across a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.plans import infobox
from marquee.plans.ratings import raw_ratings
from marquee.sources.sinks import TableTarget, load_in_batches, read_table
from marquee.streaming.infobox import read_upserted, records_stream, upsert_first_records
from marquee.streaming.ratings import daily_activity, ingest_ratings, ratings_stream, read_daily_activity


def _split(df, folder: str, parts: int, order: str):
    """Write ``df`` as ``parts`` parquet files, numbered in ``order`` order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p:02d}")


def _stop_before_commit(folder: str) -> None:
    """As if the job had stopped while writing its last micro-batch: half of it is stored, and it is not committed."""
    commits = f"{folder}/_checkpoint/commits"
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(f"{commits}/{last}")
    os.remove(f"{commits}/.{last}.crc")
    written = f"{folder}/rows/batch={last}"
    os.remove(f"{written}/_SUCCESS")
    files = sorted(n for n in os.listdir(written) if n.endswith(".parquet"))
    for name in files[: (len(files) + 1) // 2]:
        os.remove(f"{written}/{name}")


def test_batched_load_bounds_batches_and_reruns(spark, data_dir):
    ratings = raw_ratings(spark, f"{data_dir}/sf0.001")
    folder = tempfile.mkdtemp(prefix="load-")
    target = TableTarget("ratings", path=f"{folder}/ratings")
    seen = []
    report = load_in_batches(ratings, target, batch_rows=1000, report=lambda t, n, s: seen.append((n, s)))
    total = ratings.count()
    assert report.rows == total and report.batches == len(seen) >= total / 1000
    stored = read_table(spark, target)
    per_file = stored.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_file) <= 1000
    assert stored.count() == total
    assert sum(n for n, _ in seen) == total and sorted(n for n, _ in seen) == sorted(r["count"] for r in per_file)
    load_in_batches(ratings, target, batch_rows=1000, report=None)
    assert read_table(spark, target).exceptAll(ratings).count() == 0
    assert read_table(spark, target).count() == total


def test_ratings_ingest_resumes(spark, data_dir):
    work = tempfile.mkdtemp(prefix="ingest-")
    src = f"{work}/in"
    ratings = raw_ratings(spark, f"{data_dir}/sf0.001")
    _split(ratings, src, 4, "timestamp")
    first = [f"{src}/part01", f"{src}/part02"]
    landing = f"{work}/landing"
    os.makedirs(landing)
    for f in first:
        os.rename(f, f"{landing}/{os.path.basename(f)}")
    q = ingest_ratings(ratings_stream(spark, f"{landing}/*", max_files_per_trigger=1), f"{work}/ratings", f"{work}/cp")
    q.awaitTermination()
    for f in (f"{src}/part03", f"{src}/part04"):
        os.rename(f, f"{landing}/{os.path.basename(f)}")
    q = ingest_ratings(ratings_stream(spark, f"{landing}/*", max_files_per_trigger=1), f"{work}/ratings", f"{work}/cp")
    q.awaitTermination()
    stored = spark.read.parquet(f"{work}/ratings")
    assert stored.count() == ratings.count()
    assert stored.select("userId", "movieId", "rating").exceptAll(ratings.select("userId", "movieId", "rating")).count() == 0
    assert dict(stored.dtypes)["timestamp"] == "timestamp_ntz"


def test_daily_activity_restart_matches_batch(spark, data_dir):
    work = tempfile.mkdtemp(prefix="daily-")
    src = f"{work}/in"
    ratings = raw_ratings(spark, f"{data_dir}/sf0.001")
    # Files arrive newest first, so every older day is late.
    _split(ratings.withColumn("neg", -F.col("timestamp")), src, 3, "neg")
    landing = f"{work}/landing"
    os.makedirs(landing)
    os.rename(f"{src}/part01", f"{landing}/part01")

    def stream():
        return ratings_stream(spark, f"{landing}/*", max_files_per_trigger=1)

    daily_activity(stream(), f"{work}/out").awaitTermination()
    # As if the job had stopped after writing the micro-batch but before committing it: it runs again.
    commits = f"{work}/out/_checkpoint/commits"
    for name in os.listdir(commits):
        os.remove(f"{commits}/{name}")
    for p in ("part02", "part03"):
        os.rename(f"{src}/{p}", f"{landing}/{p}")
    daily_activity(stream(), f"{work}/out").awaitTermination()
    got = {r.day: (r.rows, r.users, r.mean_rating) for r in read_daily_activity(spark, f"{work}/out").collect()}
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    want = (
        ratings.where(F.col("timestamp").isNotNull())
        .groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("userId").alias("users"), F.avg("rating").alias("m"))
        .collect()
    )
    assert len(got) == len(want)
    for r in want:
        rows, users, mean = got[r.day]
        assert (rows, users) == (r.rows, r.users)
        assert (mean is None and r.m is None) or abs(mean - r.m) < 1e-9


def test_infobox_upsert_any_order(spark, data_dir):
    work = tempfile.mkdtemp(prefix="upsert-")
    src = f"{work}/in"
    raw = spark.read.parquet(f"{data_dir}/sf0.01/wiki_infobox.parquet")
    # Later records arrive first, so earlier ones must replace them.
    _split(raw.withColumn("neg", -F.col("record_ord")), src, 3, "neg")
    landing = f"{work}/landing"
    os.makedirs(landing)
    os.rename(f"{src}/part01", f"{landing}/part01")

    def stream():
        return records_stream(spark, f"{landing}/*", max_files_per_trigger=1)

    upsert_first_records(stream(), f"{work}/table").awaitTermination()
    _stop_before_commit(f"{work}/table")
    for p in ("part02", "part03"):
        os.rename(f"{src}/{p}", f"{landing}/{p}")
    upsert_first_records(stream(), f"{work}/table").awaitTermination()
    got = sorted((r.imdb_id, r.record_ord) for r in read_upserted(spark, f"{work}/table").collect())
    want = sorted(
        (r.imdb_id, r.record_ord)
        for r in infobox.first_record_per_imdb(spark, f"{data_dir}/sf0.01").collect()
        if r.imdb_id is not None
    )
    assert got == want


def test_bulk_load_csv_keeps_every_row(spark):
    from marquee.sources.sinks import bulk_load_csv
    from marquee.sources.tables import RATINGS_SCHEMA

    folder = tempfile.mkdtemp(prefix="bulk-")
    with open(f"{folder}/ratings.csv", "w") as out:
        out.write("userId,movieId,rating,timestamp\n")
        for i in range(2500):
            out.write(f"{i % 7},{i % 31},{(i % 10 + 1) / 2},{1260759144 + i}\n")
        out.write("1,31,4.0,1260759144\n1,31,4.0,1260759144\n")
    target = TableTarget("ratings", path=f"{folder}/stored")
    report = bulk_load_csv(spark, f"{folder}/ratings.csv", target, schema=RATINGS_SCHEMA, batch_rows=600, report=None)
    stored = read_table(spark, target)
    assert report.rows == 2502 and stored.count() == 2502
    assert stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 600


def test_pivot_counts_agree_with_ratings(spark, data_dir):
    from marquee.plans.movies import rating_count_totals

    rows = rating_count_totals(spark, f"{data_dir}/sf0.01").collect()
    assert rows and all(r.agree for r in rows)


def test_whole_job_loads_both_tables(spark, data_dir):
    from marquee.plans.catalog import raw_catalog
    from marquee.plans.loads import run_etl
    from marquee.sources.records import read_record_table

    tables = f"{data_dir}/sf0.01"
    folder = tempfile.mkdtemp(prefix="etl-")
    movies_t = TableTarget("movies", path=f"{folder}/movies")
    ratings_t = TableTarget("ratings", path=f"{folder}/ratings")
    ratings = raw_ratings(spark, tables)
    result = run_etl(
        read_record_table(spark, f"{tables}/wiki_infobox.parquet"), raw_catalog(spark, tables), ratings, movies_t, ratings_t
    )
    stored_movies = read_table(spark, movies_t)
    assert len(stored_movies.columns) == 31 and stored_movies.count() == result.movies.count() > 0
    assert read_table(spark, ratings_t).count() == ratings.count()
    counts = result.movies_with_ratings
    assert counts.count() == stored_movies.count()
    assert [c for c in counts.columns if c.startswith("rating_")][0] == "rating_0.5"
    assert result.constant_columns.count() >= 0


def test_daily_activity_of_an_empty_stream(spark):
    work = tempfile.mkdtemp(prefix="daily-empty-")
    os.makedirs(f"{work}/landing")
    daily_activity(ratings_stream(spark, f"{work}/landing"), f"{work}/out").awaitTermination()
    assert read_daily_activity(spark, f"{work}/out").count() == 0
