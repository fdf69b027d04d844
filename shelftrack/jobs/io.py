"""Source jobs: typed reads of captured pages in any supported format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftrack.sources import storage
from shelftrack.sources.captures import scan_page_captures as _scan
from shelftrack.sources.tables import table_path


def scan_page_captures(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                       path: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Read captures with the declared schema; rows with unparsable keys go to a quarantine table.

    ``path`` defaults to the data folder's capture table.
    """
    scan = _scan(spark, path or table_path(data_dir, "page_captures"), fmt)
    root = work_dir or storage.new_work_dir(spark, "scan_page_captures")
    scan.rejected.write.mode("overwrite").parquet(f"{root}/quarantine")
    return scan.captures
