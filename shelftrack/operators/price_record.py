"""The whole price record: the recent history and the archive of older snapshots.

Every published run should have appended a full snapshot, and published items stay in the
catalog. So from the first snapshot that holds an item on, every later one should hold it too.
These operators find where the record falls short of that, fill it in, and put it to use.

The record has one row per item and snapshot, so no item has more rows than there are runs.
It is dealt out by item once; what follows works within items and shuffles nothing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.operators.catalog import newest_catalog_rows, price_snapshot
from shelftrack.schemas import PRICE_HISTORY

RECORD = PRICE_HISTORY.fieldNames()


def published_snapshots(runs: DataFrame) -> DataFrame:
    """``snapshot_run_id, published_at, place``: the published runs, numbered from 1 in order of their ids.

    ``runs`` holds one row per run, so ordering it whole is cheap.
    """
    published = runs.where(F.col("published_at").isNotNull())
    place = F.row_number().over(Window.orderBy("run_id"))
    return published.select(F.col("run_id").alias("snapshot_run_id"), "published_at", place.alias("place"))


def price_record(history: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per item and snapshot; where both tables hold it, the row of ``history`` counts."""
    rows = history.select(*RECORD, F.lit(0).alias("source")).unionByName(archive.select(*RECORD, F.lit(1).alias("source")))
    first = F.row_number().over(Window.partitionBy("item_id", "snapshot_run_id").orderBy("source", "written_at", "price"))
    return rows.repartition("item_id").withColumn("nth", first).where("nth = 1").select(*RECORD)


def _by_place() -> Window:
    return Window.partitionBy("item_id").orderBy("place")


def history_gaps(history: DataFrame, archive: DataFrame, runs: DataFrame) -> DataFrame:
    """Unbroken stretches of published snapshots that lack an item held before.

    ``gap_from`` and ``gap_to`` are the first and last run of a stretch of ``n_missing`` snapshots; ``returned`` tells
    whether a later one holds the item again.
    """
    expected = published_snapshots(runs)
    held = (history.select("item_id", "snapshot_run_id").unionByName(archive.select("item_id", "snapshot_run_id"))
            .join(expected, "snapshot_run_id").select("item_id", "place").repartition("item_id").distinct())
    newest = expected.agg(F.max("place")).scalar()
    gaps = (held.withColumn("next", F.lead("place").over(_by_place()))
            .select("item_id", (F.col("place") + 1).alias("from"), (F.coalesce("next", newest + 1) - 1).alias("to"),
                    F.col("next").isNotNull().alias("returned"))
            .where(F.col("from") <= F.col("to")))

    def run_at(place: str, name: str) -> DataFrame:
        return expected.select(F.col("place").alias(place), F.col("snapshot_run_id").alias(name))

    return gaps.join(run_at("from", "gap_from"), "from").join(run_at("to", "gap_to"), "to").select(
        "item_id", "gap_from", "gap_to", (F.col("to") - F.col("from") + 1).cast("long").alias("n_missing"), "returned")


def repaired_history(history: DataFrame, archive: DataFrame, catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """The price record with the rows that published snapshots lack, marked ``restored``.

    The newest snapshot takes missing items over from the catalog. Any other gap is filled from the item's row in
    the next snapshot that holds it, if the catalog had that row already when the run was published (its
    ``written_at`` isn't later), otherwise from the last row before the gap. What came before an item's
    first row and can't be known stays missing. Repairing a repaired history adds nothing.
    """
    record = price_record(history, archive)
    expected = published_snapshots(runs)
    newest = expected.agg(F.max("place")).scalar()
    current = (price_snapshot(catalog).select("item_id", "price", "written_at", newest.alias("place"), F.lit(True).alias("restored"))
               .where(F.col("place").isNotNull()))
    held = (record.join(expected, "snapshot_run_id")
            .select("item_id", "price", "written_at", "place", F.lit(False).alias("restored")).unionByName(current))
    own = F.row_number().over(Window.partitionBy("item_id", "place").orderBy("restored"))
    held = held.repartition("item_id").withColumn("nth", own).where("nth = 1").drop("nth")

    # Each row answers for the gap before it; the last one, also for the snapshots after it.
    before = F.lag(F.struct("place", "price", "written_at")).over(_by_place())
    rows = held.select("*", before.alias("before"), F.lead("place").over(_by_place()).isNull().alias("last"),
                       newest.alias("newest"))
    first, end = F.coalesce("before.place", F.lit(0)) + 1, F.when(F.col("last"), F.col("newest")).otherwise(F.col("place"))
    row = F.struct("price", "written_at")
    filled = (rows.select("item_id", "restored", row.alias("row"), F.col("place").alias("held_at"),
                          F.when(F.col("before").isNotNull(), F.struct("before.price", "before.written_at")).alias("earlier"),
                          F.explode(F.sequence(first, end)).alias("place"))
              .where((F.col("place") != F.col("held_at")) | F.col("restored"))
              .join(expected, "place"))
    known = (F.col("place") >= F.col("held_at")) | (F.col("row.written_at") <= F.col("published_at"))
    added = (filled.select("item_id", F.when(known, F.col("row")).otherwise(F.col("earlier")).alias("row"), "snapshot_run_id")
             .where(F.col("row").isNotNull())
             .select("item_id", "row.price", "row.written_at", "snapshot_run_id", F.lit(True).alias("restored")))
    return record.withColumn("restored", F.lit(False)).unionByName(added)


def price_charts(catalog: DataFrame, history: DataFrame, archive: DataFrame) -> DataFrame:
    """One document per catalog item: its newest row and all prices ever recorded for it.

    ``points`` lists the distinct pairs of write time and price in order; it is empty if no price is known.
    """
    items = newest_catalog_rows(catalog).select("item_id", "category_code", "title", "image_url", "price", "written_at")
    seen = ["item_id", "written_at", "price"]
    points = (history.select(*seen).unionByName(archive.select(*seen)).unionByName(items.select(*seen))
              .where(F.col("price").isNotNull()).groupBy("item_id")
              .agg(F.sort_array(F.collect_set(F.struct("written_at", "price"))).alias("points")))
    none = F.expr("array()").cast(points.schema["points"].dataType)
    prices = F.transform("points", lambda p: p["price"])
    return (items.join(points, "item_id", "left").withColumn("points", F.coalesce("points", none))
            .select("item_id", "category_code", "title", "image_url", "price", F.array_min(prices).alias("lowest_price"),
                    F.array_max(prices).alias("highest_price"), "points"))


def claimed_discounts(catalog: DataFrame, history: DataFrame, archive: DataFrame) -> DataFrame:
    """Each discounted catalog item's claimed price before discount against the highest price really recorded before.

    Only prices written before the catalog row count. ``real_discount`` is negative if the item was never dearer.
    """
    items = newest_catalog_rows(catalog).where((F.col("base_price") > 0) & F.col("price").isNotNull()).select(
        "item_id", "base_price", "price", F.col("written_at").alias("seen_at"))
    recorded = ["item_id", "written_at", F.col("price").alias("recorded")]
    earlier = (history.select(*recorded).unionByName(archive.select(*recorded)).join(items.select("item_id", "seen_at"), "item_id")
               .where(F.col("written_at") < F.col("seen_at")).groupBy("item_id").agg(F.max("recorded").alias("highest_before")))
    highest = F.col("highest_before")
    return items.join(earlier, "item_id", "left").select(
        "item_id", "base_price", "price", ((F.col("base_price") - F.col("price")) / F.col("base_price")).alias("claimed_discount"),
        "highest_before", F.when(highest != 0, (highest - F.col("price")) / highest).alias("real_discount"),
        (highest >= F.col("base_price")).alias("ever_charged"))


def recorded_lows(catalog: DataFrame, history: DataFrame, archive: DataFrame) -> DataFrame:
    """``item_id, recorded_low``: the lowest price above 0 ever recorded for each item."""
    prices = [table.select("item_id", "price") for table in (catalog, history, archive)]
    return (prices[0].unionByName(prices[1]).unionByName(prices[2]).where((F.col("price") > 0) & F.col("item_id").isNotNull())
            .groupBy("item_id").agg(F.min("price").alias("recorded_low")))
