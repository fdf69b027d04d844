"""Each query that has reference SQL equals the SQL's DuckDB result, at two scales."""

import pytest

from compare import assert_same_rows, duck_rows, duckdb_result, spark_rows
from shelftrack.jobs import crawl, cycle, io, items, prices, streams
from shelftrack.operators.sql import available, reference_sql

JOB_MODULES = [items, prices, crawl, cycle, streams, io]


def job(name):
    for m in JOB_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, name):
    data_dir = request.getfixturevalue(scale)
    result = job(name)(spark, data_dir)
    cols, got = spark_rows(result)
    expected = duck_rows(duckdb_result(data_dir, reference_sql(name)), cols)
    assert_same_rows(got, expected)
