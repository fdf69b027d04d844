"""Typed reads of the engine's Parquet tables.

Each table of a data set lives at ``{data_dir}/{name}.parquet``. Reads always
declare the schema, so Parquet column pruning and filter pushdown work and no
type is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftrack.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the engine's tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "categories")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runs")


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_captures")


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_current")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_history")


def history_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_archive")
