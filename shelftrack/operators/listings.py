"""What listings show from run to run: places, competing offers, and crawls that broke off early."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.operators.crawl_log import CATEGORY_KEY, EMPTY
from shelftrack.operators.extract import IDX_CATEGORY, sighting_idx


def listing_rank_changes(staging: DataFrame) -> DataFrame:
    """Each item's place in its category's listing, and how far it climbed since the category was last staged.

    All sightings take places, also those without an item id. The table is dealt out by run and category once; one more
    shuffle, of one row per listed item, compares runs.
    """
    category = F.floor(F.col("idx") / IDX_CATEGORY).cast("long")
    sightings = (staging.select("run_id", category.alias("category_idx"), "idx", "item_id")
                 .repartition(*CATEGORY_KEY).dropDuplicates([*CATEGORY_KEY, "idx"]))
    place = F.row_number().over(Window.partitionBy(*CATEGORY_KEY).orderBy("idx")).cast("long")
    places = (sightings.withColumn("place", place).where(F.col("item_id").isNotNull())
              .groupBy(*CATEGORY_KEY, "item_id").agg(F.min("place").alias("place")))
    runs = staging.select("run_id", category.alias("category_idx")).distinct()
    earlier = runs.withColumn("prev_run_id", F.lag("run_id").over(Window.partitionBy("category_idx").orderBy("run_id")))
    last = F.lag(F.struct("run_id", "place")).over(Window.partitionBy("category_idx", "item_id").orderBy("run_id"))
    prev_place = F.when(F.col("last.run_id") == F.col("prev_run_id"), F.col("last.place"))
    return (places.withColumn("last", last).join(earlier, CATEGORY_KEY).withColumn("prev_place", prev_place)
            .select(*CATEGORY_KEY, "item_id", "place", "prev_run_id", "prev_place", (F.col("prev_place") - F.col("place")).alias("climbed")))


def product_best_offers(records: DataFrame) -> DataFrame:
    """The cheapest offer of each product in each run, among the card records of accepted pages.

    An offer is a product, item and vendor item; its card listed last counts. Offers without a price above 0 drop out.
    Ties go to the smaller item id, then the smaller vendor item id.
    """
    offer = ["run_id", "product_id", "item_id", "vendor_item_id"]
    named = (records.select("run_id", "ids.*", "title", "url", "price", sighting_idx().alias("idx"))
             .where((F.col("product_id") != "") & (F.col("item_id") != "")))
    newest = F.row_number().over(Window.partitionBy(*offer).orderBy(F.col("idx").desc()))
    offers = (named.withColumn("nth", newest).where("nth = 1")
              .where((F.col("price") > 0) & (F.col("price") < float("inf"))))
    vendor = F.struct(F.col("vendor_item_id").isNull().alias("none"), F.col("vendor_item_id").alias("id"))
    best = F.min(F.struct("price", "item_id", vendor.alias("vendor"), "title", "url"))
    return (offers.groupBy("run_id", "product_id")
            .agg(F.count(F.lit(1)).alias("n_offers"), best.alias("best"), F.max("price").alias("highest_price"))
            .select("run_id", "product_id", "n_offers", "best.item_id", F.col("best.vendor.id").alias("vendor_item_id"),
                    "best.title", "best.url", "best.price", "highest_price"))


def cut_short_crawls(ends: DataFrame, cards: DataFrame, runs: DataFrame) -> DataFrame:
    """Crawls that an empty page ended, with the share of the previous crawl's items that they lack.

    A block page without cards ends a crawl like the end of the listing does, but then most items are gone.
    ``cards`` are those of accepted pages. A crawl is compared with the category's last one that found any item.
    """
    items = cards.where(F.col("item_id") != "").select(*CATEGORY_KEY, "item_id").distinct()
    counts = items.groupBy(*CATEGORY_KEY).agg(F.count(F.lit(1)).alias("n_items"))
    crawls = (ends.where(F.col("end_outcome") == EMPTY).join(runs.select("run_id", "started_at"), "run_id")
              .join(counts, CATEGORY_KEY, "left")
              .select(*CATEGORY_KEY, "started_at", (F.col("accepted") + 1).cast("int").alias("end_page"),
                      F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items")))
    before = Window.partitionBy("category_idx").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    full = F.last(F.when(F.col("n_items") > 0, F.struct("run_id", "n_items")), ignorenulls=True).over(before)
    crawls = crawls.withColumn("prev", full).select("*", F.col("prev.run_id").alias("prev_run_id"), F.col("prev.n_items").alias("n_prev"))
    earlier = items.withColumnRenamed("run_id", "prev_run_id")
    kept = (crawls.select(*CATEGORY_KEY, "prev_run_id").join(items, CATEGORY_KEY).join(earlier, ["prev_run_id", "category_idx", "item_id"])
            .groupBy(*CATEGORY_KEY).agg(F.count(F.lit(1)).alias("n_kept")))
    lost = F.col("n_prev") - F.coalesce("n_kept", F.lit(0))
    return crawls.join(kept, CATEGORY_KEY, "left").select(
        *CATEGORY_KEY, "end_page", "n_items", "prev_run_id", "n_prev", lost.alias("n_lost"), (lost / F.col("n_prev")).alias("lost_share"))
