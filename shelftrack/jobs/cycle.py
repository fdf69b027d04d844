"""Pipeline jobs: ingest a run, run the daily cycle, replay runs, publish and append.

Jobs that write state do so in a fresh folder under the session's shared
checkpoint folder (or ``work_dir`` when given) and return what they wrote,
read back. Unless given, ``run_id`` is the first run with captures, the next
run the cycle has to process.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.jobs import params
from shelftrack.operators import backlog
from shelftrack.operators import catalog as cat
from shelftrack.operators import categories as cs
from shelftrack.operators import crawl_log as cl
from shelftrack.operators.price_record import repaired_history
from shelftrack.plans import cycle as cy
from shelftrack.plans.replay import Replay
from shelftrack.schemas import CATALOG, PRICE_HISTORY, STAGING
from shelftrack.sources import storage
from shelftrack.sources import tables as t

STALE = cs.DEFAULT_STALE_AFTER


def _run(spark: SparkSession, data_dir: str, run_id: int | None) -> int:
    return params.first_captured_run(t.page_captures(spark, data_dir)) if run_id is None else run_id


def seed_from(spark: SparkSession, data_dir: str, empty_catalog: bool = False) -> cy.Seed:
    """Initial state from a data folder: its categories, catalog and history (or empty ones)."""
    if empty_catalog:
        return cy.Seed(t.categories(spark, data_dir), cy.empty(spark, CATALOG), cy.empty(spark, PRICE_HISTORY))
    return cy.Seed(t.categories(spark, data_dir), t.catalog(spark, data_dir), t.price_history(spark, data_dir))


def open_store(spark: SparkSession, data_dir: str, job: str, work_dir: str | None = None,
               empty_catalog: bool = False) -> cy.StateStore:
    root = work_dir or storage.new_work_dir(spark, job)
    return cy.StateStore(spark, root, seed_from(spark, data_dir, empty_catalog))


def _ingest(spark: SparkSession, data_dir: str, run_id: int | None, stale_after: timedelta) -> cy.IngestResult:
    run = _run(spark, data_dir, run_id)
    started = params.started_at(t.runs(spark, data_dir), run)
    return cy.ingest_listings(
        t.categories(spark, data_dir), t.page_captures(spark, data_dir), run, started, stale_after
    )


def category_outcomes(spark: SparkSession, data_dir: str, run_id: int | None = None,
                      stale_after: timedelta = STALE) -> DataFrame:
    """How each category pending for the run ended: done, error or still running."""
    return cl.category_outcomes(_ingest(spark, data_dir, run_id, stale_after).ends)


def set_category_status(spark: SparkSession, data_dir: str, run_id: int | None = None,
                        stale_after: timedelta = STALE) -> DataFrame:
    """Category work state after writing back one run's outcomes."""
    return _ingest(spark, data_dir, run_id, stale_after).categories_after


def ingest_listings(spark: SparkSession, data_dir: str, run_id: int | None = None,
                    stale_after: timedelta = STALE, work_dir: str | None = None) -> DataFrame:
    """Ingest one run: write its staging (replacing earlier rows) and new category state.

    Returns the staging rows written for the run.
    """
    store = open_store(spark, data_dir, "ingest_listings", work_dir)
    ing = _ingest(spark, data_dir, run_id, stale_after)
    attempt = store.start_attempt(ing.run_id)
    staged = attempt.write(ing.staging, "staging")
    attempt.complete(ing.categories_after)
    return staged


def run_events(spark: SparkSession, data_dir: str, run_id: int | None = None,
               work_dir: str | None = None) -> DataFrame:
    """Events of one run of the daily cycle over the data folder's state."""
    store = open_store(spark, data_dir, "run_events", work_dir)
    run = _run(spark, data_dir, run_id)
    cy.daily_cycle(store, t.runs(spark, data_dir), t.page_captures(spark, data_dir), run)
    return store.events(run)


def daily_cycle(spark: SparkSession, data_dir: str, run_id: int | None = None,
                stale_after: timedelta = STALE, work_dir: str | None = None) -> DataFrame:
    """One run end to end; returns the catalog after the run."""
    store = open_store(spark, data_dir, "daily_cycle", work_dir)
    run = _run(spark, data_dir, run_id)
    cy.daily_cycle(store, t.runs(spark, data_dir), t.page_captures(spark, data_dir), run, stale_after)
    return store.current_catalog()


def replay_run(spark: SparkSession, data_dir: str, run_id: int | None = None,
               work_dir: str | None = None) -> DataFrame:
    """Recovery drill: stop run ``run_id`` after its catalog write, then run it again.

    Runs from the first captured run up to ``run_id`` are applied in order
    (by default the first three). The stopped run leaves the previous catalog
    readable; the rerun leaves the same tables as one clean run. Returns the
    catalog after the rerun.
    """
    runs = t.runs(spark, data_dir)
    captures = t.page_captures(spark, data_dir)
    applied, _ = cy.applicable_runs(runs, captures)
    order = [r for r, _ in applied]
    target = order[min(2, len(order) - 1)] if run_id is None else run_id
    store = open_store(spark, data_dir, "replay_run", work_dir)
    for r in order:
        if r >= target:
            break
        cy.daily_cycle(store, runs, captures, r)
    try:
        cy.daily_cycle(store, runs, captures, target, stop_after="catalog")
    except cy.StopRequested:
        pass
    cy.daily_cycle(store, runs, captures, target)
    return store.current_catalog()


def multi_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the catalog from an empty one by replaying every captured run in order.

    Computed in one pass over all runs (see :mod:`shelftrack.plans.replay`);
    equal to applying the daily cycle run by run.
    """
    r = Replay(t.categories(spark, data_dir), t.runs(spark, data_dir), t.page_captures(spark, data_dir))
    return r.final_catalog(cy.empty(spark, CATALOG))


def multi_run_replay_stepwise(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The same rebuild applying the daily cycle run after run, writing every run's state."""
    store = open_store(spark, data_dir, "multi_run_replay", work_dir, empty_catalog=True)
    cy.replay_all(store, t.runs(spark, data_dir), t.page_captures(spark, data_dir))
    return store.current_catalog()


def category_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category's pending flag, status and timestamp, and the gate, after each replayed run."""
    r = Replay(t.categories(spark, data_dir), t.runs(spark, data_dir), t.page_captures(spark, data_dir))
    return r.status_timeline()


def catalog_upsert(spark: SparkSession, data_dir: str, run_id: int | None = None, written_at=None,
                   work_dir: str | None = None) -> DataFrame:
    """Upsert the newest staged run into the catalog and write it as a new snapshot."""
    staging = t.staging(spark, data_dir)
    run = params.latest_staged_run(staging) if run_id is None else run_id
    stamp = params.started_at(t.runs(spark, data_dir), run) if written_at is None else written_at
    root = work_dir or storage.new_work_dir(spark, "catalog_upsert")
    new = cat.catalog_upsert(t.catalog(spark, data_dir), cat.staged_run(staging, run), stamp)
    path = f"{root}/catalog/run_id={run}"
    new.write.mode("overwrite").parquet(path)
    return spark.read.schema(CATALOG).parquet(path)


def publish_staged_run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Publish the newest staged run (gate not consulted) and return the appended price snapshot."""
    staging = t.staging(spark, data_dir)
    run = params.latest_staged_run(staging)
    stamp = params.started_at(t.runs(spark, data_dir), run)
    store = open_store(spark, data_dir, "publish_staged_run", work_dir)
    new = cat.catalog_upsert(store.seed.catalog, cat.staged_run(staging, run), stamp)
    attempt = store.start_attempt(run)
    snapshot = attempt.write(cat.price_snapshot(attempt.write(new, "catalog")), "history")
    attempt.complete(store.categories_before(run))
    return snapshot


def history_append(spark: SparkSession, data_dir: str, run_id: int | None = None,
                   work_dir: str | None = None) -> DataFrame:
    """Append the catalog's price snapshot under ``run_id`` and return the whole history.

    The default run is the newest published run that has no snapshot in the
    history yet. Appending the same run again replaces its snapshot.
    """
    store = open_store(spark, data_dir, "history_append", work_dir)
    run = missing_history_run(spark, data_dir) if run_id is None else run_id
    attempt = store.start_attempt(run)
    attempt.write(cat.price_snapshot(store.seed.catalog), "history")
    attempt.complete(store.categories_before(run))
    return store.history()


def missing_history_run(spark: SparkSession, data_dir: str) -> int:
    """The newest published run without a history snapshot."""
    published = t.runs(spark, data_dir).where(F.col("published_at").isNotNull()).select("run_id")
    have = t.price_history(spark, data_dir).select(F.col("snapshot_run_id").alias("run_id")).distinct()
    row = published.join(have, "run_id", "left_anti").agg(F.max("run_id")).first()
    if row is None or row[0] is None:
        raise ValueError("every published run already has a history snapshot")
    return int(row[0])


def staging_append(spark: SparkSession, data_dir: str, run_id: int | None = None, batches: int = 2,
                   work_dir: str | None = None) -> DataFrame:
    """Append one run's staging rows to its folder in several batches and read them back."""
    run = _run(spark, data_dir, run_id)
    analysis_rows = cy.CrawlAnalysis.of(
        t.page_captures(spark, data_dir).where(F.col("run_id") == F.lit(run))
    ).staging(t.categories(spark, data_dir))
    root = work_dir or storage.new_work_dir(spark, "staging_append")
    path = f"{root}/staging/run_id={run}"
    # Split by a stable hash of the row key, so every row lands in exactly one batch.
    part = F.pmod(F.xxhash64("run_id", "idx"), F.lit(batches))
    rows = storage.stored(analysis_rows, "staging_append_rows")
    for b in range(batches):
        rows.where(part == b).write.mode("append").parquet(path)
    return spark.read.schema(STAGING).parquet(path)


def staging_reset(spark: SparkSession, data_dir: str, run_id: int | None = None,
                  work_dir: str | None = None) -> DataFrame:
    """Empty one run's staging, and read all staging back.

    The run gets a new, empty staging folder, which replaces what was staged for it
    before. The sightings of other runs are neither moved nor copied.
    """
    store = open_store(spark, data_dir, "staging_reset", work_dir)
    store.seed.staging = t.staging(spark, data_dir)
    run = params.latest_staged_run(store.seed.staging) if run_id is None else run_id
    attempt = store.start_attempt(run)
    attempt.write(cy.empty(spark, STAGING), "staging")
    attempt.complete(store.categories_before(run))
    return store.all_staging()


def publish_backlog(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Publish every staged run in order, whatever the gate says, and return the price snapshots this adds.

    The final catalog is written as a new snapshot. Each run's price snapshot goes to a folder of its own
    and replaces an earlier one of that run.
    """
    catalog, staging, runs = t.catalog(spark, data_dir), t.staging(spark, data_dir), t.runs(spark, data_dir)
    root = work_dir or storage.new_work_dir(spark, "publish_backlog")
    backlog.backlog_catalog(catalog, staging, runs).write.mode("overwrite").parquet(f"{root}/catalog")
    added = backlog.backlog_snapshots(catalog, staging, runs)
    added.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_run_id").parquet(f"{root}/history")
    return spark.read.schema(PRICE_HISTORY).parquet(f"{root}/history")


def catch_up_after_stall(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bring a stalled tracker up to date, and return its whole price history.

    First the history is repaired, then the staged runs are published, then every captured run is applied as the
    daily cycle does, starting from what that left. Runs that were published or staged before are not applied
    again, nor are runs that started before the newest of them. A finished step is not repeated when the job is
    started again in the same ``work_dir``.
    """
    root = work_dir or storage.new_work_dir(spark, "catch_up_after_stall")
    runs, staging = t.runs(spark, data_dir), t.staging(spark, data_dir)

    def once(name: str, table: DataFrame, schema) -> DataFrame:
        path = f"{root}/{name}"
        if not storage.is_complete(spark, path):
            table.write.mode("overwrite").parquet(path)
        return spark.read.schema(schema).parquet(path)

    repaired = once("repaired_history", repaired_history(
        t.price_history(spark, data_dir), t.history_archive(spark, data_dir), t.catalog(spark, data_dir), runs).drop("restored"), PRICE_HISTORY)
    added = once("backlog_history", backlog.backlog_snapshots(t.catalog(spark, data_dir), staging, runs), PRICE_HISTORY)
    catalog = once("backlog_catalog", backlog.backlog_catalog(t.catalog(spark, data_dir), staging, runs), CATALOG)

    staged = backlog.staged_runs(staging, runs)
    history = repaired.join(staged.select(F.col("run_id").alias("snapshot_run_id")), "snapshot_run_id", "left_anti").unionByName(added)
    applied = runs.where(F.col("published_at").isNotNull()).select("run_id", "started_at").unionByName(staged.select("run_id", "started_at"))
    newest = applied.agg(F.max("started_at")).scalar()
    left = runs.join(applied, "run_id", "left_anti").where(newest.isNull() | (F.col("started_at") >= newest))
    store = cy.StateStore(spark, f"{root}/state", cy.Seed(t.categories(spark, data_dir), catalog, history))
    cy.replay_all(store, left, t.page_captures(spark, data_dir))
    return store.history()


def category_refresh_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how many runs pass between successful crawls."""
    r = Replay(t.categories(spark, data_dir), t.runs(spark, data_dir), t.page_captures(spark, data_dir))
    return r.refresh_lag()
