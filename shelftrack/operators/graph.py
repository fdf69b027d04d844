"""Groups of items linked through shared product ids (connected components).

Every item is linked to the smallest item id that shares one of its product
ids; the components of those links are the groups, named by their smallest
item id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.operators.components import connected_components


def item_product_edges(cards: DataFrame) -> DataFrame:
    """Distinct (item, product) pairs of cards where both ids are present and non-empty."""
    present = (F.col("item_id").isNotNull() & (F.col("item_id") != "")
               & F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    return cards.where(present).select("item_id", "product_id").distinct()


def connected_items(edges: DataFrame) -> DataFrame:
    """``item_id, group_id`` with ``group_id`` the smallest item id of the component."""
    first = edges.groupBy("product_id").agg(F.min("item_id").alias("dst"))
    links = edges.join(first, "product_id").select(F.col("item_id").alias("src"), "dst").distinct()
    return connected_components(links).select(F.col("node").alias("item_id"), F.col("component").alias("group_id"))


def product_groups(cards: DataFrame) -> DataFrame:
    """Each linked item with its group's smallest item id and the group's size."""
    groups = connected_items(item_product_edges(cards))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("item_id", "group_id", "group_size")
