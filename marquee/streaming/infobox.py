"""Tables of films kept right while scraped records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.tables import dedup_first, drop_columns, filter_null
from marquee.plans import movies
from marquee.plans.infobox import film_filter, is_film, movie_fields, parse_facts, with_imdb_id
from marquee.session import new_work_dir, table_glob
from marquee.sources.records import JSON, ORD, parse_records
from marquee.streaming.batches import read_batches, read_stream, write_batches

RECORD_SCHEMA = T.StructType([T.StructField(ORD, T.LongType()), T.StructField(JSON, T.StringType())])
TABLE_SCHEMA = "imdb_id STRING, record_ord BIGINT, record_json STRING"
#: Deliveries of record versions; a null record_json says that the page is gone.
VERSION_SCHEMA = "arrival_no BIGINT, record_ord BIGINT, revision BIGINT, record_json STRING"


def records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet record files (record_ord, record_json) arriving under ``path``, read as a stream."""
    return read_stream(spark, path, RECORD_SCHEMA, max_files_per_trigger)


def upsert_first_records(stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Keep, per non-null imdb_id, the film record with the smallest record_ord seen so far.

    Each micro-batch stores its own first records; ``read_upserted`` picks the
    first of them all.
    """

    def firsts(batch: DataFrame) -> DataFrame:
        films = filter_null(with_imdb_id(film_filter(parse_records(batch))), "imdb_id")
        return dedup_first(films.select("imdb_id", ORD, JSON), ["imdb_id"], ORD)

    return write_batches(stream, folder, firsts, available_now)


def read_upserted(spark: SparkSession, folder: str) -> DataFrame:
    """The current table: imdb_id, record_ord, record_json."""
    return dedup_first(read_batches(spark, folder, TABLE_SCHEMA), ["imdb_id"], ORD)


def stream_infobox_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert arriving records into a table keyed by imdb_id; return the final table."""
    folder = new_work_dir(spark, "infobox-upsert")
    upsert_first_records(records_stream(spark, table_glob(tables_dir, "wiki_infobox")), folder).awaitTermination()
    return read_upserted(spark, folder)


def newest_versions(rows: DataFrame) -> DataFrame:
    """The row with the highest revision per record_ord; of equal revisions, the one delivered last."""
    others = [F.col(f"`{c}`") for c in rows.columns if c != ORD]
    newest = rows.groupBy(ORD).agg(F.max_by(F.struct(*others), F.struct("revision", "arrival_no")).alias("row"))
    return newest.select(ORD, "row.*")


def version_facts(versions: DataFrame) -> DataFrame:
    """The newest version of each record with its fields of the movies table.

    Versions that are no film, or whose page is gone, stay as rows without an
    imdb_id: they replace older versions that were.
    """
    parsed = parse_records(newest_versions(versions).withColumn(JSON, F.coalesce(JSON, F.lit("{}"))))
    fields = movie_fields(parsed.withColumn("film", is_film()), "revision", "arrival_no", "film")
    return parse_facts(fields.withColumn("imdb_id", F.when(F.col("film"), F.col("imdb_id"))).drop("film"))


def keep_record_versions(stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Take in versions of scraped records (see ``VERSION_SCHEMA``), for ``read_movies``.

    Each record is parsed once, in the micro-batch that brings it; what is
    stored is the newest version's fields.
    """
    return write_batches(stream, folder, version_facts, available_now)


def read_movies(spark: SparkSession, folder: str, catalog_clean: DataFrame) -> DataFrame:
    """The movies table as of the last micro-batch.

    The newest version of every record counts, whenever it came.  A film has
    the first of the records that now link to it, so a record whose link
    changed moves to its new film, and a film without records is gone.
    """
    schema = version_facts(spark.createDataFrame([], VERSION_SCHEMA)).schema
    current = drop_columns(newest_versions(read_batches(spark, folder, schema)), ["revision", "arrival_no"])
    return movies.build(dedup_first(filter_null(current, "imdb_id"), ["imdb_id"], ORD), catalog_clean)


# The same final table in DuckDB SQL over a view named wiki_infobox; the tests compare them.
STREAM_INFOBOX_UPSERT_SQL = """
SELECT f.imdb_id, f.record_ord, w.record_json
FROM (SELECT imdb_id, min(record_ord) AS record_ord
      FROM (SELECT record_ord,
                   CASE WHEN json_type(record_json->'imdb_link') = 'VARCHAR'
                        THEN nullif(regexp_extract(record_json->>'imdb_link', 'tt[0-9]{7}'), '') END AS imdb_id
            FROM wiki_infobox
            WHERE (list_contains(json_keys(record_json), 'Director') OR list_contains(json_keys(record_json), 'Directed by'))
              AND list_contains(json_keys(record_json), 'imdb_link')
              AND NOT list_contains(json_keys(record_json), 'No. of episodes'))
      WHERE imdb_id IS NOT NULL GROUP BY imdb_id) f
JOIN wiki_infobox w USING (record_ord)
"""
