"""Searches in made-up titles, and how much of the stored index a lookup has to read."""

import tempfile
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from shelftrack.operators.search import search, search_index, write_index
from shelftrack.schemas import CATALOG


def catalog(spark, titles):
    def row(i, title, run=1):
        return run, i, str(i), 7, 7, title, None, None, 0.0, 1.0, None, None, None, None, datetime(2024, 1, 1)

    return spark.createDataFrame([row(i, t) for i, t in enumerate(titles)] + [row(0, "Old name", 0)] * bool(titles), CATALOG)


def test_search(spark):
    index = search_index(catalog(spark, ["Red TEA, red cup", "red-tea 20g", "Green tea", "물 2L", "", None, "Café"])).cache()
    assert {(r.word, r.item_id): r.n_times for r in index.collect()} == {
        ("red", "0"): 2, ("tea", "0"): 1, ("cup", "0"): 1, ("red", "1"): 1, ("tea", "1"): 1, ("20g", "1"): 1,
        ("green", "2"): 1, ("tea", "2"): 1, ("물", "3"): 1, ("2l", "3"): 1, ("café", "6"): 1}
    assert [r.item_id for r in search(index, "TEA red!").collect()] == ["0", "1", "2"]
    assert [r.item_id for r in search(index, "tea tea green", 1).collect()] == ["2"]
    assert search(index, "?").count() == search(index, "old").count() == 0
    assert search_index(catalog(spark, [])).count() == 0


def test_lookup_reads_few_files(spark):
    path = tempfile.mkdtemp(prefix="shelftrack-index-") + "/index"
    rows = spark.range(40_000).selectExpr("concat('w', id % 997) AS word", "string(id) AS item_id", "1L AS n_times", "1D AS weight")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_index(rows, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = []
    for file in Path(path).glob("*.parquet"):
        held = pq.ParquetFile(file).metadata.row_group(0).column(0).statistics
        ranges.append((held.min, held.max))
    assert len(ranges) == 8 and all(sum(a <= w <= b for a, b in ranges) <= 2 for w in ("w0", "w5", "w500", "w996"))
