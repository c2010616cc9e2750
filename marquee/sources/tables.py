"""Readers for the catalog and ratings in their exported forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.tables import require_columns

# Column order of the catalog export.
CATALOG_COLUMNS = (
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id",
    "imdb_id", "original_language", "original_title", "overview", "popularity",
    "poster_path", "production_companies", "production_countries", "release_date",
    "revenue", "runtime", "spoken_languages", "status", "tagline", "title",
    "video", "vote_average", "vote_count",
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)


def read_catalog_csv(
    spark: SparkSession, path: str, renamed: dict[str, str] | None = None, required: tuple[str, ...] = CATALOG_COLUMNS
) -> DataFrame:
    """The catalog CSV, every column as text, found by its name in the header.

    ``renamed`` gives the catalog's name for columns that the file calls
    otherwise.  Columns that are not ``required`` may be missing, and are then
    missing in the result too; columns unknown to the catalog are ignored.

    Overviews hold quotes and line breaks, so records may span lines; such a
    file is read by one task per file, so split a large export into many
    files.  Only empty fields are null, quoted or not: words like ``NA`` stay
    text.  Files whose headers differ stop the job, and so does a missing column.
    """
    rows = spark.read.csv(path, header=True, enforceSchema=False, multiLine=True, escape='"', mode="PERMISSIVE")
    rows = rows.withColumnsRenamed(renamed or {})
    require_columns(rows, required)
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in CATALOG_COLUMNS if c in rows.columns])


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ratings CSV, typed, its columns found by name in the header; splits across tasks.

    Unreadable numbers are null.  Files whose headers differ stop the job.
    """
    rows = spark.read.csv(path, header=True, enforceSchema=False)
    require_columns(rows, RATINGS_SCHEMA.names)
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RATINGS_SCHEMA])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
