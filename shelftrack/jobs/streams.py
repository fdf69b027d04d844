"""Streaming jobs: each reads a table of the data folder as a file stream.

Progress and sink tables live in a fresh folder under the session's shared
checkpoint folder (or ``work_dir``). The jobs run with ``availableNow``
triggers and return their sink table once the stream has consumed the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftrack.jobs.cycle import open_store
from shelftrack.operators.price_record import recorded_lows
from shelftrack.sources import storage
from shelftrack.sources import tables as t
from shelftrack.streaming import jobs as sj


def latest_price_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each item's latest recorded price, kept current as history snapshots stream in."""
    root = work_dir or storage.new_work_dir(spark, "latest_price_stream")
    return sj.run_latest_price_stream(spark, data_dir, root)


def failure_rate_windows(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fetch attempts and failures per hour of fetch time, from the capture stream."""
    root = work_dir or storage.new_work_dir(spark, "failure_rate_windows")
    return sj.run_failure_windows(spark, data_dir, root)


def capture_stream_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Staging rows of every accepted page, kept up to date as captures stream in."""
    root = work_dir or storage.new_work_dir(spark, "capture_stream_ingest")
    return sj.run_capture_stream_ingest(spark, data_dir, root, t.categories(spark, data_dir))


def cycle_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The daily cycle applied to each run as its row arrives; returns the final catalog."""
    root = work_dir or storage.new_work_dir(spark, "cycle_stream")
    store = open_store(spark, data_dir, "cycle_stream", f"{root}/state")
    return sj.run_cycle_stream(spark, data_dir, store, root)


def record_low_watch(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Items listed below every price recorded for them, from captures read as a stream."""
    root = work_dir or storage.new_work_dir(spark, "record_low_watch")
    lows = recorded_lows(t.catalog(spark, data_dir), t.price_history(spark, data_dir), t.history_archive(spark, data_dir))
    return sj.run_record_low_watch(spark, data_dir, root, storage.stored(lows, "recorded_lows"), max_files)
