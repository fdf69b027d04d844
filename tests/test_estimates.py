"""Forecasts on held-back snapshots, and flags for planted wrong prices."""

from datetime import datetime

from pyspark.sql import functions as F

from shelftrack.operators.history import next_price_forecast, price_anomaly_flags, snapshot_prices
from shelftrack.schemas import CATALOG, PRICE_HISTORY, STAGING
from shelftrack.sources import tables as t

DAY = datetime(2024, 1, 1)


def test_forecast_is_as_good_as_the_last_price_or_better(spark, sf001):
    history = t.price_history(spark, sf001)
    newest = history.agg(F.max("snapshot_run_id")).first()[0]
    # Made-up items whose price falls steadily, among the recorded ones.
    falling = spark.range(300).select(F.concat(F.lit("falling"), "id").alias("item_id"), F.explode(F.sequence(F.lit(newest - 9), F.lit(newest))).alias("snapshot_run_id"))
    falling = falling.select("item_id", (50_000 - 300.0 * (F.col("snapshot_run_id") - newest)).alias("price"), F.lit(DAY).cast("timestamp_ntz").alias("written_at"), "snapshot_run_id")
    for rows, at_most in ((history, 1.02), (history.unionByName(falling), 0.95)):
        actual = snapshot_prices(rows.where(F.col("snapshot_run_id") == newest)).select("item_id", "price")
        found = next_price_forecast(rows.where(F.col("snapshot_run_id") < newest)).join(actual, "item_id")
        error = found.agg(F.avg(F.abs(F.col("forecast_price") - F.col("price"))), F.avg(F.abs(F.col("last_price") - F.col("price")))).first()
        assert error[0] <= at_most * error[1]


def test_planted_wrong_digits_are_flagged(spark, sf001):
    catalog, history, staging = t.catalog(spark, sf001), t.price_history(spark, sf001), t.staging(spark, sf001)
    known = history.groupBy("item_id").agg(F.max("price").alias("was")).where("was >= 1000").limit(100)
    row = staging.where(F.col("price").isNotNull()).limit(1).drop("item_id", "price", "base_price")
    planted = row.crossJoin(known.select("item_id", F.explode(F.array(F.col("was") / 20, F.col("was") * 20)).alias("price"))).withColumn("base_price", F.lit(0.0))
    flags = price_anomaly_flags(planted, history, catalog).groupBy("item_id").agg(F.sort_array(F.collect_set("flag")).alias("flags"))
    assert flags.where(F.array_contains("flags", "digit_lost") & F.array_contains("flags", "digit_added")).count() == 100
    ordinary = price_anomaly_flags(staging, history, catalog).select("run_id", "idx").distinct().count()
    assert ordinary <= 0.001 * staging.count()


def test_placeholders_and_unknown_items(spark):
    def staged(idx, item, price, base=0.0):
        return (1, idx, item, 7, 7, "t", None, None, base, price, None, None, None, None)

    catalog = spark.createDataFrame([(*staged(i, f"c{i}", 5000.0), DAY) for i in range(5)], CATALOG)
    rows = [staged(1, "a", 1.0), staged(2, "b", 9999999.0), staged(3, "c", 4000.0), staged(4, "c0", 400.0), staged(5, "c1", 5000.0, 4000.0), staged(6, None, 30.0)]
    got = price_anomaly_flags(spark.createDataFrame(rows, STAGING), spark.createDataFrame([], PRICE_HISTORY), catalog)
    assert sorted((r.idx, r.flag) for r in got.collect()) == [
        (1, "category_outlier"), (1, "placeholder"), (2, "category_outlier"), (2, "placeholder"), (4, "digit_lost"), (5, "above_base_price"), (6, "category_outlier")]
