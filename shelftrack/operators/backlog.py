"""Publish many staged runs at once.

Publishing runs one after another rewrites the catalog for each. What that leads to can
be said directly: after a run, an item's row is its newest sighting in the newest run so far that saw it,
or its old catalog row if none did. So one pass over the sightings gives the snapshots of all runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.operators.catalog import catalog_survivors, price_snapshot
from shelftrack.schemas import CATALOG_COLUMNS, PRICE_HISTORY


def staged_runs(staging: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, started_at, place``: the runs with sightings, numbered from 1; those missing from ``runs`` are left out."""
    place = F.row_number().over(Window.orderBy("run_id"))  # one row per run
    return (runs.join(staging.select("run_id").distinct(), "run_id", "left_semi")
            .select("run_id", "started_at", place.cast("long").alias("place")))


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    # Ranked on both sides of the shuffle: each task passes on one row per key, also of an item that fills a tenth of all rows.
    order = Window.partitionBy(*keys).orderBy(F.col("run_id").desc(), F.col("idx").desc())
    return rows.withColumn("nth", F.row_number().over(order)).where("nth = 1").drop("nth")


def backlog_snapshots(catalog: DataFrame, staging: DataFrame, runs: DataFrame) -> DataFrame:
    """The price snapshot that each staged run appends when all are published in order."""
    order = staged_runs(staging, runs)
    seen = _newest(staging.where(F.col("item_id").isNotNull()).select("run_id", "idx", "item_id", "price"), ["item_id", "run_id"])
    versions = seen.join(order, "run_id").select("item_id", "price", F.col("started_at").alias("written_at"), "place").unionByName(
        price_snapshot(catalog).withColumn("place", F.lit(0).cast("long")))
    following = F.lead("place").over(Window.partitionBy("item_id").orderBy("place"))
    until = F.coalesce("following", F.col("last") + 1) - 1
    first = F.greatest("place", F.lit(1))
    lasting = versions.select("*", following.alias("following"), order.agg(F.max("place")).scalar().alias("last")).withColumn("until", until).where(F.col("until") >= first)
    return (lasting.select("item_id", "price", "written_at", F.explode(F.sequence(first, F.col("until"))).alias("place"))
            .join(order.select("place", F.col("run_id").alias("snapshot_run_id")), "place").select(*PRICE_HISTORY.fieldNames()))


def backlog_catalog(catalog: DataFrame, staging: DataFrame, runs: DataFrame) -> DataFrame:
    """The catalog after all staged runs were published in order."""
    staged = staging.join(staged_runs(staging, runs).select("run_id", F.col("started_at").alias("written_at")), "run_id")
    newest = _newest(staged.where(F.col("item_id").isNotNull()), ["item_id"]).select(*CATALOG_COLUMNS)
    return catalog_survivors(catalog, staged).unionByName(newest)
