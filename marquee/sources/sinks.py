"""Loading tables into a relational target (JDBC) or a folder of parquet files.

A load replaces the target once and then appends every row in batches of
bounded size: files of at most that many rows, or batches that the JDBC writer
sends over a bounded number of connections.  The batches are written by one Spark job, in parallel across
executors; a rerun after a stop starts again by replacing the target, so it
ends with every row stored exactly once.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.names import col as qcol

BATCH_ROWS = 1_000_000
# Connections, each with one transaction, that a JDBC load opens at most.
CONNECTIONS = 32


@dataclass(frozen=True)
class TableTarget:
    """A table to load: ``name`` at a JDBC ``url``, or parquet files under ``path``."""

    name: str
    url: str | None = None
    properties: dict = field(default_factory=dict)
    path: str | None = None

    def __post_init__(self):
        if (self.url is None) == (self.path is None):
            raise ValueError("give exactly one of url and path")


@dataclass
class LoadReport:
    table: str
    rows: int
    batches: int
    seconds: float
    # One row per stored batch: batch, rows, and seconds from the load's start until it was stored.
    stored: DataFrame


def _jdbc_ready(df: DataFrame, url: str) -> DataFrame:
    """Lists become JSON text for databases without array columns (Derby); PostgreSQL keeps arrays."""
    if url.startswith("jdbc:postgresql"):
        return df
    return df.select(
        *[
            F.to_json(qcol(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.MapType)) else qcol(f.name)
            for f in df.schema.fields
        ]
    )


def write_table(df: DataFrame, target: TableTarget, mode: str = "overwrite") -> None:
    """Write ``df`` to the target; ``mode`` is overwrite, append or errorifexists."""
    if target.url is not None:
        _jdbc_ready(df, target.url).write.jdbc(target.url, target.name, mode=mode, properties=dict(target.properties))
    else:
        df.write.mode(mode).parquet(target.path)


def read_table(spark: SparkSession, target: TableTarget) -> DataFrame:
    """Read back what a target holds."""
    if target.url is not None:
        return spark.read.jdbc(target.url, target.name, properties=dict(target.properties))
    return spark.read.parquet(target.path)


def _print_progress(table: str, rows: int, seconds: float) -> None:
    print(f"{table}: batch of {rows} rows stored after {seconds:.1f} s", flush=True)


def _stored_files(spark: SparkSession, path: str, started: float) -> DataFrame:
    """Each stored file's rows and the seconds until it was written, without reading its columns."""
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_modification_time")
    seconds = F.greatest(F.col("file_modification_time").cast("double") - F.lit(started), F.lit(0.0))
    return files.groupBy(F.col("file_path").alias("batch"), seconds.alias("seconds")).agg(F.count(F.lit(1)).alias("rows"))


def load_in_batches(
    df: DataFrame,
    target: TableTarget,
    batch_rows: int = BATCH_ROWS,
    report: Callable[[str, int, float], None] | None = _print_progress,
) -> LoadReport:
    """Replace the target once, then append every row in batches of at most ``batch_rows``.

    Into files, each task writes its rows as files of at most ``batch_rows``
    rows: no shuffle, and ``report`` gets the table, the rows and the seconds
    of every stored file, in the order in which they were stored.  Over JDBC
    the writer sends batches of that size at most over ``CONNECTIONS``
    connections, and the load is reported as a whole.
    """
    spark = df.sparkSession
    started = time.time()
    write_table(df.limit(0), target, mode="overwrite")
    if target.url is not None:
        sent = Observation()
        props = {"batchsize": str(min(batch_rows, 10_000)), "numPartitions": str(CONNECTIONS), **target.properties}
        counted = _jdbc_ready(df, target.url).observe(sent, F.count(F.lit(1)).alias("rows"))
        counted.write.jdbc(target.url, target.name, mode="append", properties=props)
        whole = [(target.name, time.time() - started, sent.get["rows"])]
        stored = spark.createDataFrame(whole, "batch STRING, seconds DOUBLE, rows BIGINT")
    else:
        df.write.mode("append").option("maxRecordsPerFile", batch_rows).parquet(target.path)
        stored = _stored_files(spark, target.path, started)
    seconds = time.time() - started
    if report:
        for batch in stored.orderBy("seconds", "batch").toLocalIterator():
            report(target.name, batch["rows"], batch["seconds"])
    total = stored.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("batches")).first()
    return LoadReport(target.name, total["rows"], total["batches"], seconds, stored)


def bulk_load_csv(
    spark: SparkSession,
    path: str,
    target: TableTarget,
    schema: T.StructType | str | None = None,
    batch_rows: int = BATCH_ROWS,
    report: Callable[[str, int, float], None] | None = _print_progress,
) -> LoadReport:
    """Load a large CSV with a header into the target unchanged, in bounded batches.

    Without a schema every column is read as text; give one (the ratings
    reader's, for example) to store typed columns.
    """
    reader = spark.read.option("header", True)
    df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    return load_in_batches(df, target, batch_rows=batch_rows, report=report)
