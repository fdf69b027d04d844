"""Category work state: claiming, status updates, staleness and the publish gate.

``categories`` is a dimension (one row per tracked shop category). Status
codes: 0 pending, 1 running, 2 done, 3 error (see :mod:`shelftrack.schemas`).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.text import MICROS_PER_HOUR, floor_div_micros, js_trim, wall_clock
from shelftrack.schemas import PENDING, RUNNING

CATEGORY_COLUMNS = ["category_idx", "category_code", "name", "status", "updated_at"]
DEFAULT_STALE_AFTER = timedelta(hours=24)


def pending_categories(categories: DataFrame) -> DataFrame:
    """Key, shop code and name of categories with status 0 (NULL is not pending)."""
    return categories.where(F.col("status") == PENDING).select("category_idx", "category_code", "name")


def next_category(categories: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` pending categories with the smallest key, in key order (a top-k)."""
    return pending_categories(categories).orderBy("category_idx").limit(k)


def reset_stale_categories(categories: DataFrame, as_of, stale_after: timedelta = DEFAULT_STALE_AFTER) -> DataFrame:
    """Make categories pending again when their last change is strictly older than ``stale_after``.

    NULL timestamps never count as stale; timestamps, codes and names are kept.
    """
    cutoff = wall_clock(as_of - stale_after)
    return categories.select(
        "category_idx",
        "category_code",
        "name",
        F.when(F.col("updated_at") < cutoff, F.lit(PENDING)).otherwise(F.col("status")).cast("int").alias("status"),
        "updated_at",
    )


def set_category_status(categories: DataFrame, outcomes: DataFrame, started_at) -> DataFrame:
    """Write crawl outcomes back: status, and ``ended_at`` (or ``started_at``) as time.

    ``outcomes`` has one row per category: ``category_idx, status, ended_at``.
    Categories without an outcome keep status and timestamp.
    """
    o = outcomes.select(
        "category_idx", F.col("status").alias("_new_status"), F.col("ended_at").alias("_ended_at")
    )
    started = wall_clock(started_at)
    # Both sides are category-sized; adaptive execution broadcasts the
    # outcomes at run time when their measured size is small.
    joined = categories.join(o, "category_idx", "left")
    has = F.col("_new_status").isNotNull()
    return joined.select(
        "category_idx",
        "category_code",
        "name",
        F.when(has, F.col("_new_status")).otherwise(F.col("status")).cast("int").alias("status"),
        F.when(has, F.coalesce(F.col("_ended_at"), started)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def publish_gate(categories: DataFrame) -> DataFrame:
    """One row: ``gate`` is true when no category is pending or running."""
    blocking = F.count_if(F.col("status").isin(PENDING, RUNNING)).cast("long")
    return categories.agg(blocking.alias("blocking")).select(
        (F.col("blocking") == 0).alias("gate"), "blocking"
    )


def gate_blockers(categories: DataFrame, as_of) -> DataFrame:
    """Categories holding the gate closed, with whole hours since their last change."""
    return categories.where(F.col("status").isin(PENDING, RUNNING)).select(
        *CATEGORY_COLUMNS,
        floor_div_micros(wall_clock(as_of), F.col("updated_at"), MICROS_PER_HOUR).alias(
            "age_hours"
        ),
    )


def category_status_counts(categories: DataFrame) -> DataFrame:
    """Categories per status (NULL its own group) and how many were never updated."""
    return categories.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("updated_at").isNull()).cast("long").alias("n_never_updated")
    )


def category_name_lookup(catalog: DataFrame, categories: DataFrame) -> DataFrame:
    """Catalog rows with the key and trimmed name of every category sharing their code."""
    names = categories.select(
        "category_code", "category_idx", js_trim(F.col("name")).alias("name")
    ).where(F.col("category_code").isNotNull())
    return catalog.select("run_id", "idx", "item_id", "category_code").join(
        names, "category_code", "left"
    ).select("run_id", "idx", "item_id", "category_code", "category_idx", "name")

