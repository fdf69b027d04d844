"""Connected components of an undirected edge list.

Each round joins every node to the smallest node it can see, first over its
larger neighbours, then over its smaller ones. A chain of links shrinks by a
constant factor per round, so the number of rounds grows with the logarithm of
the longest chain, and links that already lead straight to each group's smallest
node need no round at all. Both steps are a grouped minimum (combined before the
shuffle) and an equi-join that adaptive execution can split, so one node with
very many links does not land in one task. Every round is written as Parquet
in the job's work folder; nothing but one yes or no per round reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.sources.storage import new_work_dir


def _toward_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours (the larger or the smaller ones) of each node to the smallest node near it."""
    if larger:
        around = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    else:
        around = edges
    least = around.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    moved = around.join(least, "src")
    if larger:
        moved = moved.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = (moved.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                 .union(least.select("src", F.col("low").alias("dst"))))
    return moved.where(F.col("src") != F.col("dst")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    several = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return several.isEmpty() and edges.join(edges.select(F.col("dst").alias("src")), "src", "left_semi").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``src``, ``dst``).

    ``component`` is the smallest node reachable. Self-links, repeated links
    and links with a NULL end are allowed; a NULL is no node. An empty edge
    list gives an empty result.
    """
    spark = edges.sparkSession
    root = new_work_dir(spark, "components")
    both = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    alone = both.where(F.col("src") == F.col("dst")).select("src").distinct()
    state = both.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    step = 0
    while True:
        path = f"{root}/round={step}"
        state.write.parquet(path)
        state = spark.read.parquet(path)
        if _settled(state):
            break
        step += 1
        state = _toward_minimum(_toward_minimum(state, larger=True), larger=False)
    roots = state.select(F.col("dst").alias("node")).union(alone.select(F.col("src").alias("node"))).distinct()
    return (state.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .union(roots.join(state, F.col("node") == F.col("src"), "left_anti")
                   .select("node", F.col("node").alias("component"))))
