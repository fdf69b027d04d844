"""Defaults that jobs derive from the data itself (small scalar reads)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.plans.cycle import run_start


def latest_staged_run(staging: DataFrame) -> int:
    """The largest run id in staging: the newest run whose sightings are staged."""
    value = staging.agg(F.max("run_id")).first()[0]
    if value is None:
        raise ValueError("staging is empty")
    return int(value)


def captured_runs(captures: DataFrame) -> list[int]:
    """Run ids that have captures, ascending."""
    return [r[0] for r in captures.select("run_id").distinct().orderBy("run_id").collect()]


def first_captured_run(captures: DataFrame) -> int:
    """The smallest run id with captures: the first run still to be processed."""
    value = captures.agg(F.min("run_id")).first()[0]
    if value is None:
        raise ValueError("no captures")
    return int(value)


def started_at(runs: DataFrame, run_id: int) -> datetime:
    return run_start(runs, run_id)
