"""Streams whose result is small per micro-batch and is put together when it is read.

Every micro-batch is reduced and written to a folder of its own.  Nothing is
kept in streaming state, so rows may be late by any time, and a micro-batch
that runs again after a stop replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def read_stream(spark: SparkSession, path: str, schema: T.StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path``, read as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def trigger(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Read what is there and end, or look for new files every ten seconds."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def write_batches(stream: DataFrame, folder: str, reduce: Callable[[DataFrame], DataFrame], available_now: bool = True) -> StreamingQuery:
    """Store ``reduce`` of every micro-batch under ``folder``, for ``read_batches``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{folder}/rows/batch={batch_id}")

    return trigger(stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/_checkpoint"), available_now).start()


def read_batches(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """The rows of all micro-batches so far; none before the first."""
    try:
        return spark.read.schema(schema).parquet(f"{folder}/rows").drop("batch")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
