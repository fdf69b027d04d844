"""The daily cycle: reset, ingest, gate, upsert, snapshot, over run-keyed state.

State lives in ordinary Parquet folders under one root. Every attempt at a run
writes to folders of its own::

    staging/run_id=R/attempt=N      the run's sightings
    catalog/run_id=R/attempt=N      catalog snapshot after R (only when R published)
    history/snapshot_run_id=R/attempt=N   price snapshot appended by R
    events/run_id=R/attempt=N       progress and error events of R
    categories/run_id=R/attempt=N   category work state after run R (written last)

The category folder, written last, completes an attempt. Readers see only the
newest completed attempt of each run, so an attempt that fails or stops half way
changes nothing they see, also when the run had been completed before. Folders
of replaced attempts stay, for readers that still use them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.operators import catalog as cat
from shelftrack.operators import categories as cs
from shelftrack.operators import crawl_log as cl
from shelftrack.plans.crawl import CrawlAnalysis
from shelftrack.plans.events import run_events
from shelftrack.schemas import CATALOG, CATEGORIES, PRICE_HISTORY, RUN_EVENTS, STAGING
from shelftrack.sources import storage


class StopRequested(RuntimeError):
    """Raised when a cycle is asked to stop after a given step (for recovery drills)."""


@dataclass
class Seed:
    """The state before the first run a store applies."""

    categories: DataFrame
    catalog: DataFrame
    history: DataFrame
    staging: DataFrame | None = None  # only read by jobs over the sightings of many runs


RUN_COLUMN = {"history": "snapshot_run_id"}  # the other tables use run_id
TABLES = {
    "staging": STAGING, "catalog": CATALOG, "history": PRICE_HISTORY, "events": RUN_EVENTS, "categories": CATEGORIES,
}


class StateStore:
    def __init__(self, spark: SparkSession, root: str, seed: Seed):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    def _run_path(self, table: str, run_id: int) -> str:
        return f"{self.root}/{table}/{RUN_COLUMN.get(table, 'run_id')}={run_id}"

    def path(self, table: str, run_id: int, attempt: int) -> str:
        return f"{self._run_path(table, run_id)}/attempt={attempt}"

    def _attempts(self, table: str, run_id: int) -> list[int]:
        return storage.partition_values(self.spark, self._run_path(table, run_id), "attempt")

    def _is_complete(self, table: str, run_id: int, attempt: int) -> bool:
        return storage.is_complete(self.spark, self.path(table, run_id, attempt))

    def completed_attempts(self) -> dict[int, int]:
        """The newest completed attempt of each completed run, by run id."""
        newest = {}
        for run_id in storage.partition_values(self.spark, f"{self.root}/categories", "run_id"):
            done = [n for n in self._attempts("categories", run_id) if self._is_complete("categories", run_id, n)]
            if done:
                newest[run_id] = done[-1]
        return newest

    def completed_runs(self) -> list[int]:
        return list(self.completed_attempts())

    def start_attempt(self, run_id: int) -> Attempt:
        """A new attempt at a run, numbered after all earlier ones, failed ones included."""
        used = [n for table in TABLES for n in self._attempts(table, run_id)]
        return Attempt(self, run_id, max(used, default=0) + 1)

    def read(self, table: str, attempts: dict[int, int]) -> DataFrame:
        """Rows of one table written by the given attempts (run id to attempt number)."""
        schema = TABLES[table]
        reader = self.spark.read.schema(schema)
        if table in RUN_COLUMN:  # its run id is kept in the folder name only
            reader = reader.option("basePath", f"{self.root}/{table}")
        paths = [self.path(table, run_id, n) for run_id, n in attempts.items()]
        return reader.parquet(*paths).select(*schema.fieldNames())

    def _completed(self, table: str, run_id: int) -> DataFrame:
        return self.read(table, {run_id: self.completed_attempts()[run_id]})

    def categories_before(self, run_id: int) -> DataFrame:
        done = [r for r in self.completed_runs() if r < run_id]
        return self._completed("categories", done[-1]) if done else self.seed.categories

    def categories_after(self, run_id: int) -> DataFrame:
        return self._completed("categories", run_id)

    def catalog_before(self, run_id: int) -> DataFrame:
        for run, attempt in reversed(self.completed_attempts().items()):
            if run < run_id and self._is_complete("catalog", run, attempt):
                return self.read("catalog", {run: attempt})
        return self.seed.catalog

    def current_catalog(self) -> DataFrame:
        done = self.completed_runs()
        return self.catalog_before(done[-1] + 1) if done else self.seed.catalog

    def staging(self, run_id: int) -> DataFrame:
        return self._completed("staging", run_id)

    def _over_seed(self, table: str, seed: DataFrame) -> DataFrame:
        """All rows of a table: what completed runs wrote, and the seed's rows of every other run."""
        run_column, columns = RUN_COLUMN.get(table, "run_id"), TABLES[table].fieldNames()
        written = {r: n for r, n in self.completed_attempts().items() if self._is_complete(table, r, n)}
        if not written:
            return seed.select(*columns)
        kept = seed.select(*columns).where(~F.col(run_column).isin(list(written)))
        return kept.unionByName(self.read(table, written))

    def all_staging(self) -> DataFrame:
        """The sightings of all runs; a run that was written here, even empty, replaces the seed's."""
        return self._over_seed("staging", self.seed.staging)

    def history(self) -> DataFrame:
        """The seed's price history and the snapshots of completed runs, which replace the seed's."""
        return self._over_seed("history", self.seed.history)

    def events(self, run_id: int) -> DataFrame:
        return self._completed("events", run_id)


@dataclass
class Attempt:
    """One attempt at a run; readers of the store see its tables once it is completed."""

    store: StateStore
    run_id: int
    number: int

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Write one table of the attempt and return it as written."""
        df.write.parquet(self.store.path(table, self.run_id, self.number))
        return self.store.read(table, {self.run_id: self.number})

    def complete(self, categories: DataFrame) -> None:
        """Write the category state after the run, which makes this the run's valid attempt."""
        self.write(categories, "categories")


def run_start(runs: DataFrame, run_id: int) -> datetime:
    row = runs.where(F.col("run_id") == run_id).select("started_at").first()
    if row is None:
        raise ValueError(f"run {run_id} is not in the runs table")
    return row[0]


@dataclass
class IngestResult:
    run_id: int
    started_at: datetime
    reset: DataFrame  # categories after the stale reset
    pending: DataFrame
    analysis: CrawlAnalysis
    ends: DataFrame  # one row per pending category
    staging: DataFrame
    categories_after: DataFrame


def ingest_listings(
    categories: DataFrame,
    captures: DataFrame,
    run_id: int,
    started_at: datetime,
    stale_after: timedelta = cs.DEFAULT_STALE_AFTER,
) -> IngestResult:
    """Turn one run's captures of all pending categories into sightings and statuses.

    Only captures of ``run_id`` for categories pending after the stale reset
    count; they are selected before parsing, so other pages are never parsed.
    """
    reset = cs.reset_stale_categories(categories, started_at, stale_after)
    pending = cs.pending_categories(reset)
    pending_keys = pending.select("category_idx")
    run_captures = captures.where(F.col("run_id") == F.lit(run_id)).join(pending_keys, "category_idx", "left_semi")
    analysis = CrawlAnalysis.of(run_captures)
    in_run = pending.select(F.lit(run_id).cast("long").alias("run_id"), "category_idx")
    ends = storage.stored(analysis.ends(in_run), "crawl_ends")  # small, and used by every table written below
    staging = analysis.staging(categories)
    categories_after = cs.set_category_status(reset, cl.category_outcomes(ends), started_at)
    return IngestResult(run_id, started_at, reset, pending, analysis, ends, staging, categories_after)


def daily_cycle(
    store: StateStore,
    runs: DataFrame,
    captures: DataFrame,
    run_id: int,
    stale_after: timedelta = cs.DEFAULT_STALE_AFTER,
    stop_after: str | None = None,
    started_at: datetime | None = None,
) -> bool:
    """Apply one run to the store; returns whether the catalog was published.

    Order: stale reset, staging of the run, new category state, gate; when the gate opens, a new catalog snapshot and then a price
    snapshot tagged with the run; events; the category state last, which
    marks the run completed. ``stop_after`` (``"staging"``, ``"catalog"`` or
    ``"history"``) stops the run after that step, as a crash would.
    ``started_at`` saves a lookup in ``runs`` when the caller knows it.
    """
    if started_at is None:
        started_at = run_start(runs, run_id)
    ing = ingest_listings(store.categories_before(run_id), captures, run_id, started_at, stale_after)
    attempt = store.start_attempt(run_id)
    staged = attempt.write(ing.staging, "staging")
    if stop_after == "staging":
        raise StopRequested("staging")
    categories_after = storage.stored(ing.categories_after, "category_state")
    gate = cs.publish_gate(categories_after).first()["gate"]
    if gate:
        upserted = cat.catalog_upsert(store.catalog_before(run_id), staged, started_at)
        catalog = attempt.write(upserted, "catalog")
        if stop_after == "catalog":
            raise StopRequested("catalog")
        attempt.write(cat.price_snapshot(catalog), "history")
        if stop_after == "history":
            raise StopRequested("history")
    attempt.write(run_events(ing, run_id, gate), "events")
    attempt.complete(categories_after)
    return bool(gate)


def applicable_runs(runs: DataFrame, captures: DataFrame) -> tuple[list[tuple[int, datetime]], list[int]]:
    """Runs to apply in order, and runs rejected for starting before an applied one.

    Runs without captures are skipped. Only run ids and start times (one row
    per run) reach the driver.
    """
    captured = captures.select("run_id").distinct()
    rows = runs.join(captured, "run_id", "left_semi").select("run_id", "started_at").orderBy("run_id").collect()
    applied: list[tuple[int, datetime]] = []
    rejected: list[int] = []
    newest: datetime | None = None
    for r in rows:
        if newest is not None and r["started_at"] < newest:
            rejected.append(r["run_id"])
            continue
        applied.append((r["run_id"], r["started_at"]))
        newest = r["started_at"] if newest is None else max(newest, r["started_at"])
    return applied, rejected


def replay_all(store: StateStore, runs: DataFrame, captures: DataFrame, stale_after=cs.DEFAULT_STALE_AFTER) -> list[int]:
    """Apply every applicable run in order, skipping runs already completed."""
    applied, _ = applicable_runs(runs, captures)
    done = set(store.completed_runs())
    for run_id, started in applied:
        if run_id not in done:
            daily_cycle(store, runs, captures, run_id, stale_after, started_at=started)
    return [r for r, _ in applied]


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)
