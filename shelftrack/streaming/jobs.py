"""Incremental jobs with Structured Streaming.

Every query keeps its progress in a streaming checkpoint folder, so a restart
resumes after the last committed batch. Sinks are written per batch id
(``foreachBatch``) and overwritten when a batch is replayed, which makes the
output exactly-once even though batches may run twice after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.operators import crawl_log as cl
from shelftrack.operators import extract as ex
from shelftrack.operators.history import latest_prices
from shelftrack.plans import cycle as cy
from shelftrack.plans.crawl import CrawlAnalysis
from shelftrack.schemas import CAPTURE_KEY, STAGING, STAGING_COLUMNS
from shelftrack.sources import storage, tables
from shelftrack.streaming.runner import drain, stream_table


# -- latest price per item ---------------------------------------------------

def latest_price_updates(history_stream: DataFrame) -> DataFrame:
    """Streaming aggregation of each item's latest recorded row.

    ``max`` over the struct (snapshot, write time, has price, price) orders
    rows exactly as :func:`shelftrack.operators.history.latest_price_order`;
    it is idempotent, so repeated rows change nothing and an older snapshot
    arriving late never replaces a newer one. State is one row per item.
    """
    best = F.max(F.struct("snapshot_run_id", "written_at", F.col("price").isNotNull().alias("_has"), "price"))
    return history_stream.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(best.alias("b")).select(
        "item_id", F.col("b.price").alias("price"), F.col("b.written_at").alias("written_at"),
        F.col("b.snapshot_run_id").alias("snapshot_run_id"),
    )


class CurrentPricesTable:
    """A queryable table of current prices, one complete version per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def versions(self) -> list[int]:
        vs = storage.partition_values(self.spark, self.root, "version")
        return [v for v in vs if storage.is_complete(self.spark, self._path(v))]

    def read(self) -> DataFrame:
        vs = self.versions()
        if not vs:
            return self.spark.createDataFrame([], "item_id string, price double, written_at timestamp_ntz, snapshot_run_id long")
        return self.spark.read.parquet(self._path(vs[-1]))

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        earlier = [v for v in self.versions() if v < batch_id]
        current = self.spark.read.parquet(self._path(earlier[-1])) if earlier else None
        rows = updates if current is None else current.unionByName(updates)
        latest_prices(rows).write.mode("overwrite").parquet(self._path(batch_id))


def run_latest_price_stream(spark: SparkSession, data_dir: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    table = CurrentPricesTable(spark, f"{work_dir}/current_prices")
    updates = latest_price_updates(stream_table(spark, data_dir, "price_history", max_files))
    q = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoints/latest_price")
        .foreachBatch(lambda df, batch_id: table.merge(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    return table.read()


# -- hourly failure rates ----------------------------------------------------

def failure_windows(capture_stream: DataFrame) -> DataFrame:
    """Attempts and failures per hour of fetch time, each capture attempt counted once.

    Repeated capture rows are dropped by key with streaming deduplication (no
    watermark, so rows arriving days late still count); the hourly counts are
    a streaming aggregation whose state is one row per hour.
    """
    s = F.col("http_status")
    rows = capture_stream.select(*CAPTURE_KEY, "http_status", "fetched_at").dropDuplicates(CAPTURE_KEY)
    w = F.window("fetched_at", "1 hour")
    agg = rows.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(s.isNull()).cast("long").alias("n_no_response"),
        F.count_if(s.isNotNull() & ~cl.is_2xx(s)).cast("long").alias("n_error_status"),
        F.count_if(s == 500).cast("long").alias("n_fatal"),
    )
    return agg.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "n_attempts",
        "n_no_response",
        "n_error_status",
        "n_fatal",
        ((F.col("n_no_response") + F.col("n_error_status")) / F.col("n_attempts")).alias("failure_rate"),
    )


def run_failure_windows(spark: SparkSession, data_dir: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    out = f"{work_dir}/failure_windows"

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/version={batch_id}")

    windows = failure_windows(stream_table(spark, data_dir, "page_captures", max_files))
    q = (
        windows.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{work_dir}/checkpoints/failure_windows")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    versions = [v for v in storage.partition_values(spark, out, "version")
                if storage.is_complete(spark, f"{out}/version={v}")]
    if not versions:
        return spark.createDataFrame([], windows.schema)
    return spark.read.parquet(f"{out}/version={versions[-1]}")


# -- staging rows as captures arrive ----------------------------------------

class CaptureIngest:
    """Keeps staging rows of accepted pages up to date as captures stream in.

    Each batch parses only its new captures and appends the parsed rows (cards
    instead of page bodies) to a table keyed by batch. The crawls it touched,
    ``(run_id, category_idx)``, are then re-decided from all parsed rows of
    those crawls, and their staging rows are written as that batch's version.
    Reading keeps, per crawl, the version of the newest batch that touched it,
    so a later deciding attempt can revise a crawl but no row appears twice.
    """

    def __init__(self, spark: SparkSession, root: str, categories: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.categories = categories

    def _dir(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch={batch_id}"

    def _batches(self, table: str) -> list[int]:
        vs = storage.partition_values(self.spark, f"{self.root}/{table}", "batch")
        return [v for v in vs if storage.is_complete(self.spark, self._dir(table, v))]

    def _read(self, table: str, upto: int | None = None) -> DataFrame | None:
        bs = [b for b in self._batches(table) if upto is None or b <= upto]
        if not bs:
            return None
        return self.spark.read.option("basePath", f"{self.root}/{table}").parquet(
            *[self._dir(table, b) for b in bs]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = ex.parse_captures(batch)
        parsed.write.mode("overwrite").parquet(self._dir("parsed", batch_id))
        mine = self.spark.read.parquet(self._dir("parsed", batch_id))
        touched = mine.select(*cl.CATEGORY_KEY).distinct()
        touched.write.mode("overwrite").parquet(self._dir("touched", batch_id))
        everything = self._read("parsed", upto=batch_id).withColumn(ex.ROW, F.struct("batch", ex.ROW)).drop("batch")
        relevant = everything.join(
            self.spark.read.parquet(self._dir("touched", batch_id)), cl.CATEGORY_KEY, "left_semi"
        )
        analysis = CrawlAnalysis.from_parsed(relevant)
        rows = analysis.staging(self.categories).withColumn(
            "_crawl", (F.col("idx") / F.lit(ex.IDX_CATEGORY)).cast("long")
        )
        rows.write.mode("overwrite").parquet(self._dir("rows", batch_id))

    def read(self) -> DataFrame:
        touched = self._read("touched")
        rows = self._read("rows")
        if touched is None or rows is None:
            return self.spark.createDataFrame([], STAGING)
        newest = touched.groupBy(*cl.CATEGORY_KEY).agg(F.max("batch").alias("batch"))
        keep = newest.select("run_id", F.col("category_idx").alias("_crawl"), "batch")
        return rows.join(keep, ["run_id", "_crawl", "batch"], "left_semi").select(*STAGING_COLUMNS)


def run_capture_stream_ingest(spark: SparkSession, data_dir: str, work_dir: str, categories: DataFrame,
                              max_files: int | None = None) -> DataFrame:
    sink = CaptureIngest(spark, f"{work_dir}/capture_ingest", categories)
    q = (
        stream_table(spark, data_dir, "page_captures", max_files)
        .writeStream.option("checkpointLocation", f"{work_dir}/checkpoints/capture_ingest")
        .foreachBatch(sink.process)
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    return sink.read()


# -- record lows as captures arrive --------------------------------------------

class RecordLowWatch:
    """Reports items listed below every recorded price, from captures in any order.

    Per batch, ``lows`` keeps each such item's lowest price in the batch and when it was first seen;
    the lowest over all batches is the state. ``alerts`` keeps those that fell below what earlier
    batches had found. Both are written per batch and replaced when a batch is run again, so a restart neither
    loses nor repeats an alert.
    """

    SCHEMA = "item_id string, recorded_low double, price double, seen_at timestamp_ntz"

    def __init__(self, spark: SparkSession, root: str, recorded: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.recorded = recorded

    def _path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch={batch_id}"

    def read(self, table: str, before: int | None = None) -> DataFrame:
        batches = [b for b in storage.partition_values(self.spark, f"{self.root}/{table}", "batch")
                   if (before is None or b < before) and storage.is_complete(self.spark, self._path(table, b))]
        if not batches:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(*[self._path(table, b) for b in batches])

    @staticmethod
    def lowest(rows: DataFrame) -> DataFrame:
        """Each item's lowest price and the first time it was seen at it."""
        return rows.groupBy("item_id", "recorded_low").agg(F.min(F.struct("price", "seen_at")).alias("low")).select(
            "item_id", "recorded_low", "low.price", "low.seen_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pages = cl.page_outcomes(ex.parse_captures(batch.where(cl.is_2xx(F.col("http_status"))))).where(F.col("outcome") == cl.OK)
        cards = pages.select("fetched_at", F.explode("cards").alias("card")).select(
            F.col("card.item_id").alias("item_id"), F.col("card.price_text").alias("price_text"), F.col("fetched_at").alias("seen_at"))
        priced = cards.where(F.col("item_id") != "").select("item_id", ex.price_expr("price_text").alias("price"), "seen_at")
        # An item is on many pages: its lowest price goes into the join, not its cards.
        best = priced.where((F.col("price") > 0) & (F.col("price") < float("inf"))).groupBy("item_id").agg(
            F.min(F.struct("price", "seen_at")).alias("low")).select("item_id", "low.price", "low.seen_at")
        lows = best.join(self.recorded, "item_id").where(F.col("price") < F.col("recorded_low"))
        lows.select("item_id", "recorded_low", "price", "seen_at").write.mode("overwrite").parquet(self._path("lows", batch_id))
        lows = self.spark.read.schema(self.SCHEMA).parquet(self._path("lows", batch_id))
        earlier = self.lowest(self.read("lows", before=batch_id)).select("item_id", F.col("price").alias("known"))
        lows.join(earlier, "item_id", "left").where(F.col("known").isNull() | (F.col("price") < F.col("known"))).drop("known").write.mode(
            "overwrite").parquet(self._path("alerts", batch_id))

    def result(self) -> DataFrame:
        return self.lowest(self.read("lows"))


def run_record_low_watch(spark: SparkSession, data_dir: str, work_dir: str, recorded: DataFrame, max_files: int | None = None) -> DataFrame:
    watch = RecordLowWatch(spark, f"{work_dir}/record_lows", recorded)
    q = (
        stream_table(spark, data_dir, "page_captures", max_files)
        .writeStream.option("checkpointLocation", f"{work_dir}/checkpoints/record_lows")
        .foreachBatch(watch.process)
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    return watch.result()


# -- the daily cycle per arriving run -----------------------------------------

class CycleSink:
    """Applies the daily cycle to each run row that arrives on the runs stream.

    Runs are applied in run-id order within a batch. A run without captures is
    skipped; a run starting before an already applied run is rejected and
    changes nothing; a run already completed in the store (a replayed batch)
    is not applied again. The tables are opened anew for every batch, because a
    DataFrame does not see files added after it was opened.
    """

    def __init__(self, store: cy.StateStore, data_dir: str):
        self.store = store
        self.data_dir = data_dir
        self.rejected: list[int] = []

    def _newest_applied_start(self, runs: DataFrame):
        done = self.store.completed_runs()
        if not done:
            return None
        return runs.where(F.col("run_id").isin(done)).agg(F.max("started_at")).first()[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("run_id", "started_at").orderBy("run_id").collect()
        if not arrived:
            return
        runs = tables.runs(self.store.spark, self.data_dir)
        captures = tables.page_captures(self.store.spark, self.data_dir)
        captured = set(
            r[0] for r in captures.where(F.col("run_id").isin([a["run_id"] for a in arrived]))
            .select("run_id").distinct().collect()
        )
        for row in arrived:
            run_id, started = row["run_id"], row["started_at"]
            if run_id not in captured or run_id in self.store.completed_runs():
                continue
            newest = self._newest_applied_start(runs)
            if newest is not None and started < newest:
                self.rejected.append(run_id)
                continue
            cy.daily_cycle(self.store, runs, captures, run_id, started_at=started)


def run_cycle_stream(spark: SparkSession, data_dir: str, store: cy.StateStore, work_dir: str,
                     max_files: int | None = None) -> DataFrame:
    sink = CycleSink(store, data_dir)
    q = (
        stream_table(spark, data_dir, "runs", max_files)
        .writeStream.option("checkpointLocation", f"{work_dir}/checkpoints/cycle")
        .foreachBatch(sink.process)
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    return store.current_catalog()

