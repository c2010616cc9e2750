"""What a new movies table changes in the one it replaces, and what the table said after earlier batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.tables import filter_null
from marquee.plans import infobox, movies
from marquee.plans.catalog import clean, next_catalog
from marquee.session import materialize, new_work_dir, table_path
from marquee.sources.records import JSON, ORD, parse_records
from marquee.sources.sinks import TableTarget, read_table, write_table

FILM = ("imdb_id", "kaggle_id")
#: Marks of the tables that hold a row or value; one in both has both.
_OLD, _NEW, _BOTH = 1, 2, 3
#: End of a span that goes on.
_OPEN = 2**63 - 1


def changed_films(old: DataFrame, new: DataFrame) -> DataFrame:
    """Films added, removed or changed between two movies tables, and the names of their changed columns.

    A column is changed if it holds other values over the film's rows than
    before, whatever their number and order.  Rows that both tables hold are
    matched first, so only films with some other row are compared by column.
    """
    both = old.withColumn("tables", F.lit(_OLD)).unionByName(new.withColumn("tables", F.lit(_NEW)))
    rows = materialize(both.groupBy(*new.columns).agg(F.bit_or("tables").alias("tables")), "compared-movies")
    touched = rows.where(F.col("tables") != _BOTH).select(*FILM).distinct()
    cells = [
        F.struct(F.lit(c).alias("column"), F.to_json(F.struct(c), {"ignoreNullFields": "false"}).alias("value"))
        for c in new.columns
        if c not in FILM
    ]
    values = rows.join(touched, list(FILM), "left_semi").select(*FILM, "tables", F.explode(F.array(*cells)).alias("cell"))
    values = values.groupBy(*FILM, "cell").agg(F.bit_or("tables").alias("tables"))
    names = F.array_sort(F.collect_set(F.when(F.col("tables") != _BOTH, F.col("cell.column"))))
    films = values.groupBy(*FILM).agg(names.alias("columns"), F.bit_or("tables").alias("tables"))
    change = F.when(F.col("tables") == _NEW, "added").when(F.col("tables") == _OLD, "removed").otherwise("changed")
    return films.where((F.col("tables") != _BOTH) | (F.size("columns") > 0)).select(
        *FILM, change.alias("change"), F.when(F.col("tables") == _BOTH, F.col("columns")).alias("changed_columns")
    )


def refresh_movies(new: DataFrame, target: TableTarget) -> DataFrame:
    """Replace the stored movies table by ``new`` and return what that changed."""
    new = materialize(new, "new-movies")
    changes = materialize(changed_films(read_table(new.sparkSession, target), new), "changed-films")
    write_table(new, target)
    return changes


def movies_refresh_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the movies table, refresh it from the later catalog export, and report the films that differ."""
    target = TableTarget("movies", path=f"{new_work_dir(spark, 'movies-refreshed')}/movies")
    write_table(movies.build_movies(spark, tables_dir), target)
    facts = infobox.film_facts(movies.raw_records(spark, tables_dir))
    return refresh_movies(movies.build(facts, clean(next_catalog(spark, tables_dir))), target)


def current_spans(arrivals: DataFrame) -> DataFrame:
    """Versions of records that were the newest after some batch: arrival_no, since, until.

    ``until`` is the batch that brought a newer version, or ``_OPEN``.
    """
    version = F.max(F.struct("revision", "arrival_no")).alias("version")
    batches = Window.partitionBy(ORD).orderBy("batch")
    before = F.max("version").over(batches.rowsBetween(Window.unboundedPreceding, -1))
    newest = arrivals.groupBy(ORD, "batch").agg(version).withColumn("before", before)
    newest = newest.where(F.col("before").isNull() | (F.col("version") > F.col("before")))
    until = F.coalesce(F.lead("batch").over(batches), F.lit(_OPEN))
    return newest.select("version.arrival_no", F.col("batch").alias("since"), until.alias("until"))


def first_record_spans(spans: DataFrame) -> DataFrame:
    """Which record version gave a film its row, and when: arrival_no, since, until.

    ``spans`` holds imdb_id, record_ord, arrival_no, since and until.  A film's
    first record can change only where one of its spans begins or ends.
    """
    edges = spans.select("imdb_id", F.explode(F.array("since", "until")).alias("edge")).distinct()
    edges = edges.withColumn("next", F.lead("edge").over(Window.partitionBy("imdb_id").orderBy("edge")))
    holds = (F.col("since") <= F.col("edge")) & (F.col("edge") < F.col("until"))
    first = F.min(F.struct(ORD, "arrival_no")).alias("first")
    firsts = edges.join(spans, "imdb_id").where(holds).groupBy("imdb_id", "edge", "next").agg(first)
    return firsts.select("first.arrival_no", F.col("edge").alias("since"), F.col("next").alias("until"))


def history(arrivals: DataFrame, catalog_clean: DataFrame) -> DataFrame:
    """Every row that the movies table ever held, with the first and last batch of each unbroken run.

    ``arrivals`` holds versions of scraped records (arrival_no, batch,
    record_ord, revision, record_json).  ``to_batch`` is null for rows that the
    table still holds.  No state is rebuilt per batch: versions become spans of
    batches, and a span meets the catalog once.
    """
    versions = arrivals.join(current_spans(arrivals), "arrival_no").withColumn(JSON, F.coalesce(JSON, F.lit("{}")))
    films = infobox.film_filter(parse_records(versions))
    facts = filter_null(infobox.movie_fields(films, "arrival_no", "since", "until"), "imdb_id")
    facts = materialize(infobox.parse_facts(facts), "record-versions")
    firsts = first_record_spans(facts.select("imdb_id", ORD, "arrival_no", "since", "until"))
    table = movies.build(facts.drop("since", "until").join(firsts, "arrival_no"), catalog_clean, keep=("since", "until"))

    columns = [c for c in table.columns if c not in ("since", "until")]
    alike = Window.partitionBy(*columns).orderBy("since")
    before = F.max("until").over(alike.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("since") <= before, 0).otherwise(1)
    runs = table.withColumn("begins", begins).withColumn("run", F.sum("begins").over(alike))
    runs = runs.groupBy(*columns, "run").agg(F.min("since").alias("from_batch"), F.max("until").alias("until"))
    # One row per batch number, so one task can order them.
    batches = arrivals.select(F.col("batch").alias("until")).distinct()
    batches = batches.withColumn("to_batch", F.lag("until").over(Window.orderBy("until")))
    return runs.join(batches, "until", "left").select(*columns, "from_batch", "to_batch")


def movies_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past state of the movies table while re-scraped records arrived."""
    return history(spark.read.parquet(table_path(tables_dir, "infobox_arrivals")), clean(next_catalog(spark, tables_dir)))
