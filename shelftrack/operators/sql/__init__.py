"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``NAME.sql`` file computes query ``NAME`` over the engine's tables,
registered as views under their table names. The test suite runs them with
DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
