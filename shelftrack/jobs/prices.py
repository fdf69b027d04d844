"""Jobs over the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftrack.jobs import params
from shelftrack.operators import catalog as cat
from shelftrack.operators import history as h
from shelftrack.operators import price_record as rec
from shelftrack.schemas import PRICE_CHART
from shelftrack.sources import storage
from shelftrack.sources import tables as t


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.price_change_events(t.price_history(spark, data_dir))


def price_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.price_validity_intervals(t.price_history(spark, data_dir))


def item_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.item_price_extremes(t.price_history(spark, data_dir))


def moving_average_price(spark: SparkSession, data_dir: str, window: int = 3) -> DataFrame:
    return h.moving_average_price(t.price_history(spark, data_dir), window)


def price_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.price_trend_slope(t.price_history(spark, data_dir))


def history_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.history_distinct_observations(t.price_history(spark, data_dir))


def next_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.next_price_forecast(t.price_history(spark, data_dir))


def price_drop_alerts(spark: SparkSession, data_dir: str, run_id: int | None = None, threshold: float = 0.1) -> DataFrame:
    staging = t.staging(spark, data_dir)
    run = params.latest_staged_run(staging) if run_id is None else run_id
    return h.price_drop_alerts(cat.staged_run(staging, run), t.price_history(spark, data_dir), threshold)


def price_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.price_anomaly_flags(
        t.staging(spark, data_dir), t.price_history(spark, data_dir), t.catalog(spark, data_dir)
    )


def price_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose price record skips published snapshots."""
    return rec.history_gaps(t.price_history(spark, data_dir), t.history_archive(spark, data_dir), t.runs(spark, data_dir))


def price_history_repair(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the complete price history as a new table and return it; the given tables stay as they are."""
    repaired = rec.repaired_history(t.price_history(spark, data_dir), t.history_archive(spark, data_dir),
                                    t.catalog(spark, data_dir), t.runs(spark, data_dir))
    path = f"{work_dir or storage.new_work_dir(spark, 'price_history_repair')}/history"
    repaired.write.mode("overwrite").parquet(path)
    return spark.read.schema(repaired.schema).parquet(path)


def price_chart_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each catalog item's price chart as a line of JSON, and return the documents as read back."""
    charts = rec.price_charts(t.catalog(spark, data_dir), t.price_history(spark, data_dir), t.history_archive(spark, data_dir))
    path = f"{out_dir or storage.new_work_dir(spark, 'price_chart_export')}/charts"
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    charts.write.mode("overwrite").options(**exact).json(path, ignoreNullFields=False)
    return spark.read.schema(PRICE_CHART).options(**exact).json(path)


def claimed_discount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check claimed prices before discount against the prices really recorded."""
    return rec.claimed_discounts(t.catalog(spark, data_dir), t.price_history(spark, data_dir), t.history_archive(spark, data_dir))
