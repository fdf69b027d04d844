"""Price analytics over the append-only price history.

The history holds one row per catalog item per published snapshot, so an
item that was not seen again repeats its earlier price and timestamp. Most
reports first reduce it to one observation per item and snapshot, then work
per item with windows ordered by snapshot. Per-item frames are bounded by the
number of snapshots, so no window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.operators.catalog import latest_per_item

ITEM_SNAPSHOT = ["item_id", "snapshot_run_id"]


def snapshot_prices(history: DataFrame, keep_null: bool = False) -> DataFrame:
    """One price per item and snapshot.

    Among a snapshot's rows for an item, non-NULL prices win; of those, the
    row with the largest ``written_at`` and then the largest price. With
    ``keep_null`` a snapshot holding only NULL prices gives a NULL price,
    otherwise it is left out.
    """
    rows = history.select("item_id", "snapshot_run_id", "price", "written_at").where(F.col("item_id").isNotNull())
    if not keep_null:
        rows = rows.where(F.col("price").isNotNull())
    chosen = F.max(F.when(F.col("price").isNotNull(), F.struct("written_at", "price")))
    return rows.groupBy(*ITEM_SNAPSHOT).agg(chosen.alias("_c")).select(
        *ITEM_SNAPSHOT, F.col("_c.price").alias("price")
    )


def _by_snapshot() -> Window:
    return Window.partitionBy("item_id").orderBy("snapshot_run_id")


def price_change_events(history: DataFrame) -> DataFrame:
    """Snapshots at which an item's price differs from its previous recorded price."""
    p = snapshot_prices(history).withColumn("old_price", F.lag("price").over(_by_snapshot()))
    return p.where(F.col("old_price").isNotNull() & (F.col("price") != F.col("old_price"))).select(
        "item_id",
        "snapshot_run_id",
        "old_price",
        F.col("price").alias("new_price"),
        F.when(F.col("old_price") != 0, (F.col("price") - F.col("old_price")) / F.col("old_price")).alias(
            "change_ratio"
        ),
    )


def price_validity_intervals(history: DataFrame) -> DataFrame:
    """Stretches of unchanged price per item (NULL equal to NULL), with the current one marked."""
    w = _by_snapshot()
    p = snapshot_prices(history, keep_null=True)
    prev = F.lag("price").over(w)
    first = F.row_number().over(w) == 1
    p = p.withColumn("_start", F.when(first | ~prev.eqNullSafe(F.col("price")), 1).otherwise(0))
    p = p.withColumn("_stretch", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    stretches = p.groupBy("item_id", "_stretch").agg(
        F.first("price").alias("price"),
        F.min("snapshot_run_id").alias("valid_from"),
        F.max("snapshot_run_id").alias("valid_to"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )
    last = F.max("_stretch").over(Window.partitionBy("item_id"))
    return stretches.withColumn("is_current", F.col("_stretch") == last).select(
        "item_id", "price", "valid_from", "valid_to", "n_snapshots", "is_current"
    )


def item_price_extremes(history: DataFrame) -> DataFrame:
    """Lowest, highest and latest recorded price per item, and whether it sits at its low."""
    p = snapshot_prices(history)
    return p.groupBy("item_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max("snapshot_run_id").alias("last_snapshot"),
        F.max_by("price", "snapshot_run_id").alias("last_price"),
        F.count(F.lit(1)).alias("n_snapshots"),
    ).select(
        "item_id",
        "min_price",
        "max_price",
        "last_snapshot",
        "last_price",
        (F.col("last_price") == F.col("min_price")).alias("at_low"),
        "n_snapshots",
    )


def moving_average_price(history: DataFrame, window: int = 3) -> DataFrame:
    """Mean of each recorded price and up to ``window - 1`` preceding ones of the item."""
    frame = _by_snapshot().rowsBetween(-(window - 1), 0)
    return snapshot_prices(history).select(
        "item_id",
        "snapshot_run_id",
        "price",
        F.avg("price").over(frame).alias("avg_price"),
        F.count(F.lit(1)).over(frame).cast("int").alias("n_used"),
    )


def price_trend_slope(history: DataFrame) -> DataFrame:
    """Least-squares slope of price over snapshot number, per item with two or more points."""
    p = snapshot_prices(history)
    x, y = F.col("snapshot_run_id").cast("double"), F.col("price")
    return (
        p.groupBy("item_id")
        .agg(
            (F.covar_pop(x, y) / F.var_pop(x)).alias("slope"),
            F.count(F.lit(1)).alias("n_points"),
            F.min_by("price", "snapshot_run_id").alias("first_price"),
            F.max_by("price", "snapshot_run_id").alias("last_price"),
        )
        .where(F.col("n_points") >= 2)
    )


def history_distinct_observations(history: DataFrame) -> DataFrame:
    """Distinct ``(item, price, written_at)`` triples with the snapshots that repeat them."""
    return history.groupBy("item_id", "price", "written_at").agg(
        F.min("snapshot_run_id").alias("first_snapshot"),
        F.max("snapshot_run_id").alias("last_snapshot"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def latest_price_order() -> list[Column]:
    """Newest snapshot first, then newest write, then non-NULL and larger price."""
    return [
        F.col("snapshot_run_id").desc(),
        F.col("written_at").desc(),
        F.col("price").isNull().asc(),
        F.col("price").desc(),
    ]


def latest_prices(history: DataFrame) -> DataFrame:
    """Each item's latest recorded row (see :func:`latest_price_order`)."""
    w = Window.partitionBy("item_id").orderBy(*latest_price_order())
    return (
        history.where(F.col("item_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("item_id", "price", "written_at", "snapshot_run_id")
    )


def price_drop_alerts(staging_run: DataFrame, history: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Items whose newly staged price is at least ``threshold`` below their last recorded price."""
    new = latest_per_item(staging_run).where(F.col("price").isNotNull()).select(
        "item_id", F.col("price").alias("new_price")
    )
    ext = item_price_extremes(history).select("item_id", "last_price", "min_price")
    j = new.join(ext, "item_id", "inner").where(F.col("last_price") > 0)
    ratio = (F.col("last_price") - F.col("new_price")) / F.col("last_price")
    return j.where(ratio >= threshold).select(
        "item_id", "last_price", "new_price", ratio.alias("drop_ratio"),
        (F.col("new_price") < F.col("min_price")).alias("new_low"),
    )


def next_price_forecast(history: DataFrame, fewest_trials: int = 3) -> DataFrame:
    """Forecast each item's price at the snapshot after its last one.

    Most prices stay where they are or move without pattern, and then the last price is the best forecast. An item's
    trend (its average change per snapshot since the first) is added only as far as it has proved itself: from
    the third recorded price on, each price is forecast from those before it, once with the trend and once
    without. ``damping`` is 1 if the trend was always right, and 0 if its errors weren't less than half as large
    or there were fewer than ``fewest_trials`` such forecasts. The result is never below zero.
    """
    ahead = _by_snapshot()
    so_far = ahead.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at, price = F.col("snapshot_run_id"), F.col("price")
    slope = F.coalesce(F.try_divide(price - F.first("price").over(so_far), at - F.first("snapshot_run_id").over(so_far)), F.lit(0.0))
    steps = snapshot_prices(history).withColumn("slope", slope).withColumn("before", F.lag(F.struct("price", "slope", "snapshot_run_id")).over(ahead))
    tried = F.row_number().over(ahead) > 2
    plain = price - F.col("before.price")
    trials = steps.select("*", F.when(tried, F.abs(plain)).alias("miss"), F.when(
        tried, F.abs(plain - F.col("before.slope") * (at - F.col("before.snapshot_run_id")))).alias("trend_miss"))
    items = trials.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.max("snapshot_run_id").alias("last_snapshot"),
        F.max_by("price", "snapshot_run_id").alias("last_price"),
        F.max_by("slope", "snapshot_run_id").alias("slope"),
        F.count("miss").alias("trials"),
        F.try_divide(F.sum("trend_miss"), F.sum("miss")).alias("ratio"),
    )
    damping = F.when(F.col("trials") >= fewest_trials, F.greatest(1 - 2 * F.col("ratio"), F.lit(0.0)))
    return items.withColumn("damping", F.coalesce(damping, F.lit(0.0))).select(
        "item_id",
        "last_snapshot",
        "last_price",
        (F.col("last_snapshot") + 1).alias("forecast_snapshot"),
        "slope",
        "damping",
        F.greatest(F.col("last_price") + F.col("damping") * F.col("slope"), F.lit(0.0)).alias("forecast_price"),
        "n_points",
    )


# A staged price this many times below or above the item's typical price
# looks like a lost or an extra digit.
DIGIT_SHIFT = 8.0
# Prices at or below this look like placeholders rather than real offers.
PLACEHOLDER_MAX = 10.0


def price_anomaly_flags(staging: DataFrame, history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flag staged prices that look wrong for their item or category.

    An item's typical price is the median of its recorded prices (history and
    current catalog); a category's is the median catalog price of its code.
    Flags: ``placeholder`` (price at or below a token amount, or a run of
    nines such as 9999999), ``digit_lost`` / ``digit_added`` (about ten times
    below / above the item's typical price), ``category_outlier`` (a hundred
    times away from the category's typical price, for items without history),
    ``above_base_price`` (price higher than the price before discount).
    """
    typical_item = (
        history.select("item_id", "price")
        .unionByName(catalog.select("item_id", "price"))
        .where(F.col("price").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.percentile_approx("price", 0.5, 1000).alias("item_typical"))
    )
    typical_cat = (
        catalog.where(F.col("price").isNotNull())
        .groupBy("category_code")
        .agg(F.percentile_approx("price", 0.5, 1000).alias("category_typical"))
    )
    rows = (
        staging.where(F.col("price").isNotNull())
        .join(typical_item, "item_id", "left")
        .join(typical_cat, "category_code", "left")
    )
    p, it, ct = F.col("price"), F.col("item_typical"), F.col("category_typical")
    nines = p.try_cast("long").cast("string").rlike("^9{5,}$")
    flags = {
        "placeholder": (p <= PLACEHOLDER_MAX) | nines,
        "digit_lost": (it > 0) & (p * DIGIT_SHIFT <= it),
        "digit_added": (it > 0) & (p >= it * DIGIT_SHIFT),
        "category_outlier": it.isNull() & (ct > 0) & ((p * 100 <= ct) | (p >= ct * 100)),
        "above_base_price": (F.col("base_price") > 0) & (p > F.col("base_price")),
    }
    arr = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in flags.items()]), lambda x: x.isNotNull()
    )
    return rows.select(
        "run_id", "idx", "item_id", "category_code", "price", it.alias("item_typical"),
        ct.alias("category_typical"), F.explode(arr).alias("flag"),
    )
