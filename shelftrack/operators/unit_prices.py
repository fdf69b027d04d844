"""Prices per 100 g or 100 ml, read off pack sizes in titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.operators.catalog import newest_catalog_rows

# A number and a unit that stand by themselves, and how many packs there are: "1,000ml", "2L x 6", "1.5 kg".
SIZE = (
    r"(?iU)(?<![\p{IsLatin}0-9.])([0-9]++(?:,[0-9]++)*+(?:\.[0-9]++)?+)\s*+(kg|g|l|ml)(?![\p{IsLatin}0-9])"
    r"(?:\s*+[x×*]\s*+([0-9]++)(?!\.[0-9]))?"
)


def unit_price_comparison(catalog: DataFrame) -> DataFrame:
    """Each item's price per 100 g or ml, beside the lowest of its category for the same measure.

    The first size in a title counts. Items without a size or a price above 0 are left out; items without a category
    are compared with each other.
    """
    def part(group: int):
        return F.regexp_extract("title", SIZE, group)

    unit, packs = F.lower(part(2)), part(3)
    in_base = F.when(unit.isin("kg", "l"), 1000.0).otherwise(1.0)
    amount = F.translate(part(1), ",", "").try_cast("double") * in_base * F.when(packs == "", 1.0).otherwise(packs.try_cast("double"))
    sized = (newest_catalog_rows(catalog)
             .select("item_id", "category_code", F.when(unit.isin("kg", "g"), "g").otherwise("ml").alias("measure"), amount.alias("amount"), "price")
             .where((F.col("amount") > 0) & (F.col("price") > 0))
             .withColumn("unit_price", F.col("price") * 100 / F.col("amount")))
    # Aggregated before the shuffle, so that a category with a large part of all items is no burden.
    lowest = sized.groupBy(F.col("category_code").alias("code"), F.col("measure").alias("of")).agg(F.min("unit_price").alias("category_lowest"))
    same = F.col("category_code").eqNullSafe(F.col("code")) & (F.col("measure") == F.col("of"))
    return sized.join(lowest, same).select("item_id", "category_code", "measure", "amount", "price", "unit_price", "category_lowest")
