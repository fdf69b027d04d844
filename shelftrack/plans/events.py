"""Progress and error events of one run, as rows instead of chat alerts.

Per pending category: ``category_started``, ``category_finished`` (status 2
or 3) and ``attempt_failed`` for each failed attempt the crawl loop reached.
Per run: ``crawl_finished``, and ``catalog_published`` plus
``history_appended`` when the gate opened. ``level`` is the alert level's
name: ``danger`` for failures, ``good`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.operators import crawl_log as cl
from shelftrack.schemas import DONE, ERROR, RUN_EVENTS


def _event(df: DataFrame, kind: str, level: str, category, page, attempt, payload) -> DataFrame:
    return df.select(
        F.col("run_id").cast("long").alias("run_id"),
        category.cast("long").alias("category_idx"),
        page.cast("int").alias("page"),
        attempt.cast("int").alias("attempt"),
        F.lit(kind).alias("kind"),
        F.lit(level).alias("level"),
        F.to_json(payload).alias("payload"),
    )


def run_events(ing, run_id: int, gate_open: bool) -> DataFrame:
    """All events of one ingested run (see :func:`shelftrack.plans.cycle.ingest_listings`)."""
    none = F.lit(None)
    ends = ing.ends
    started = _event(
        ends, "category_started", "good", F.col("category_idx"), none, none,
        F.struct(F.col("category_idx"), F.lit(run_id).alias("run_id")),
    )
    finished = _event(
        ends.where(F.col("status").isin(DONE, ERROR)), "category_finished", "good",
        F.col("category_idx"), none, none,
        F.struct("status", "accepted", "n_cards", "ended_at"),
    )
    failed_rows = cl.failed_attempts(ing.analysis.outcomes, ing.analysis.resolved, ends)
    failed = _event(
        failed_rows, "attempt_failed", "danger", F.col("category_idx"), F.col("page"), F.col("attempt"),
        F.struct("http_status", "error_name", "outcome", "fetched_at"),
    )
    spark = ends.sparkSession
    kinds = ["crawl_finished"] + (["catalog_published", "history_appended"] if gate_open else [])
    run_rows = spark.createDataFrame([(run_id, k) for k in kinds], "run_id long, kind string")
    milestones = run_rows.select(
        "run_id",
        F.lit(None).cast("long").alias("category_idx"),
        F.lit(None).cast("int").alias("page"),
        F.lit(None).cast("int").alias("attempt"),
        "kind",
        F.lit("good").alias("level"),
        F.to_json(F.struct(F.lit(gate_open).alias("gate"))).alias("payload"),
    )
    return started.unionByName(finished).unionByName(failed).unionByName(milestones).select(*RUN_EVENTS.fieldNames())
