"""Helpers to run Structured Streaming jobs over the engine's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelftrack.schemas import TABLE_SCHEMAS


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    The path is a brace glob naming exactly ``{name}.parquet``, so a folder
    holding all tables streams only this one; new files appear as new batches.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}}}.parquet")


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume its input, raising its failure if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
