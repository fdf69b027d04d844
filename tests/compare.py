"""Order-insensitive comparison of query results, with a tolerance for doubles."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["categories", "runs", "page_captures", "staging", "catalog_current", "price_history", "history_archive"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _missing(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT


def _norm(v):
    if _missing(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((v is None, f"{v:.3g}" if isinstance(v, float) else str(v)) for v in row)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: list[tuple], expected: list[tuple]) -> None:
    assert len(got) == len(expected), (len(got), len(expected))
    for i, (g, e) in enumerate(zip(got, expected)):
        assert len(g) == len(e) and all(same_value(x, y) for x, y in zip(g, e)), (i, g, e)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    data = [tuple(_norm(v) for v in r) for r in sdf.collect()]
    return cols, sorted(data, key=_key)


def duck_rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    data = []
    for rec in df[cols].astype(object).itertuples(index=False, name=None):
        data.append(tuple(_norm(None if (_missing(x) or (isinstance(x, float) and math.isnan(x))) else x)
                          for x in rec))
    return sorted(data, key=_key)
