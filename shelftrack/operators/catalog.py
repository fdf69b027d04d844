"""Latest-row selection, catalog upsert and price snapshot.

The catalog is a type-1 dimension keyed by ``item_id``: publishing a run
replaces every catalog row of each item the run saw by the item's newest
sighting (largest ``idx``) and keeps every other row. The history receives,
per publish, each item's current price with the catalog row's own timestamp.

All operators here are pure ``DataFrame -> DataFrame`` functions. They shuffle
on ``item_id`` only; the one promoted item that fills about a tenth of all
listing slots is collapsed map-side (partial window-group limit or partial
aggregation) before any shuffle, so no task receives the hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.functions.text import MICROS_PER_DAY, floor_div_micros, wall_clock
from shelftrack.schemas import CATALOG_COLUMNS, STAGING_COLUMNS


def _newest_per_key(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The whole row with the largest ``order`` per non-NULL ``key``.

    ``row_number() == 1`` plans as a window-group limit that runs on both
    sides of the shuffle, so each map task forwards at most one row per key.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (
        rows.where(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def staged_run(staging: DataFrame, run_id: int) -> DataFrame:
    return staging.where(F.col("run_id") == F.lit(run_id))


def max_idx_per_item(staging: DataFrame, run_id: int) -> DataFrame:
    """Largest ``idx`` per item among one run's sightings; NULL ids form a group."""
    return staged_run(staging, run_id).groupBy("item_id").agg(F.max("idx").alias("max_idx"))


def latest_per_item(staging: DataFrame, run_id: int | None = None) -> DataFrame:
    """The newest sighting (largest ``idx``) of each non-NULL item, whole row.

    With ``run_id`` None the input is taken to be one run's rows already.
    """
    rows = staging if run_id is None else staged_run(staging, run_id)
    return _newest_per_key(rows.select(*STAGING_COLUMNS), "item_id", [F.col("idx").desc()])


def latest_newest_first(latest: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` latest sightings with the largest ``idx``, newest first (a top-k)."""
    return latest.orderBy(F.col("idx").desc()).limit(k)


def _item_keys(df: DataFrame) -> DataFrame:
    # Distinct keys first: partial aggregation collapses hot items map-side.
    return df.select("item_id").where(F.col("item_id").isNotNull()).distinct()


def catalog_matches(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """Catalog rows whose item was seen again, changed or not."""
    return catalog.join(_item_keys(latest), "item_id", "left_semi").select(*CATALOG_COLUMNS)


def catalog_survivors(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """Catalog rows whose item was not seen; NULL item ids survive."""
    return catalog.join(_item_keys(latest), "item_id", "left_anti").select(*CATALOG_COLUMNS)


def new_items(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Latest sightings of items the catalog has never held."""
    return latest.join(_item_keys(catalog), "item_id", "left_anti").select(*STAGING_COLUMNS)


def catalog_upsert(catalog: DataFrame, sightings: DataFrame, written_at) -> DataFrame:
    """Replace the rows of items seen in one run's ``sightings`` by the newest of them, stamped ``written_at``.

    Whole rows are replaced, so text columns set outside the job are reset to
    the staged values. Items not seen are kept, however old. Which items were seen is read off
    the sightings' ids alone, so the newest rows are looked for only once.
    """
    stamped = latest_per_item(sightings).withColumn("written_at", wall_clock(written_at))
    return catalog_survivors(catalog, sightings).unionByName(stamped)


def newest_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Per non-NULL item, the catalog row with the largest ``(run_id, idx)``."""
    return _newest_per_key(
        catalog.select(*CATALOG_COLUMNS), "item_id", [F.col("run_id").desc(), F.col("idx").desc()]
    )


def price_snapshot(catalog: DataFrame) -> DataFrame:
    """Each catalog item's current price with the catalog row's own timestamp."""
    return newest_catalog_rows(catalog).select("item_id", "price", "written_at")


def _changed(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new)


def _paired(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    old = newest_catalog_rows(catalog).alias("o")
    new = latest.alias("n")
    return old.join(new, F.col("o.item_id") == F.col("n.item_id"), "inner")


def catalog_diff(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """Which of price, title, image and rating changed for items seen again."""
    o, n = F.col, F.col
    return _paired(catalog, latest).select(
        o("n.item_id").alias("item_id"),
        o("o.price").alias("old_price"),
        n("n.price").alias("new_price"),
        _changed(o("o.price"), n("n.price")).alias("price_changed"),
        _changed(o("o.title"), n("n.title")).alias("title_changed"),
        _changed(o("o.image_url"), n("n.image_url")).alias("image_changed"),
        (_changed(o("o.review_star"), n("n.review_star")) | _changed(o("o.review_count"), n("n.review_count"))).alias(
            "rating_changed"
        ),
    )


def review_count_changes(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """Review growth between an item's catalog row and its newest sighting."""
    c = F.col
    return (
        _paired(catalog, latest)
        .where(c("o.review_count").isNotNull() & c("n.review_count").isNotNull())
        .select(
            c("n.item_id").alias("item_id"),
            c("o.review_count").alias("old_count"),
            c("n.review_count").alias("new_count"),
            (c("n.review_count") - c("o.review_count")).alias("delta"),
            c("o.review_star").alias("old_star"),
            c("n.review_star").alias("new_star"),
        )
    )


def unseen_items(catalog: DataFrame, staging: DataFrame, as_of) -> DataFrame:
    """Catalog rows of items no staged run ever saw, with their age in whole days."""
    return (
        catalog.join(_item_keys(staging), "item_id", "left_anti")
        .select(
            "run_id",
            "idx",
            "item_id",
            "written_at",
            floor_div_micros(wall_clock(as_of), F.col("written_at"), MICROS_PER_DAY).alias(
                "age_days"
            ),
        )
    )
