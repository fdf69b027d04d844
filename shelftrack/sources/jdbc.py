"""Relational tables over JDBC: partitioned reads and appends.

Reads split the table on a numeric column into ranges, one task per range,
so a large table is read in parallel; appends write each partition with its
own connection in batches. Text columns can be declared with explicit
database types, since a database's default text type may be too short for
long titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 column_types: str | None = None, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table``; ``column_types`` is used when the table is created."""
    writer = df.write.mode("append").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def read_table(spark: SparkSession, url: str, table: str, split_column: str, partitions: int,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``split_column``.

    The bounds are read first with one small aggregate query; rows outside
    them are still read, by the first and last range.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.option("preferTimestampNTZ", "true")
        .jdbc(url, table, properties=props)
        .agg(F.min(split_column), F.max(split_column))
        .first()
    )
    lower, upper = bounds[0], bounds[1]
    reader = spark.read.option("preferTimestampNTZ", "true")
    if lower is None:
        return reader.jdbc(url, table, properties=props)
    return reader.jdbc(
        url, table, column=split_column, lowerBound=int(lower), upperBound=int(upper) + 1,
        numPartitions=max(1, partitions), properties=props,
    )
