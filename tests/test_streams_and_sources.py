"""Streaming jobs equal their batch counterparts and survive restarts; capture sources round-trip."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from pages import EMPTY_PAGE, capture, captures_df, card_html, page_html
from shelftrack.jobs import crawl, cycle, prices, streams
from shelftrack.operators import history as h
from shelftrack.schemas import CATALOG, CATEGORIES, PAGE_CAPTURES, PRICE_HISTORY, RUNS
from shelftrack.sources import captures as cap
from shelftrack.sources import tables as t
from shelftrack.streaming.jobs import CycleSink


def _same(a, b):
    cols, got = spark_rows(a)
    _, expected = spark_rows(b.select(*cols))
    assert_same_rows(got, expected)


def test_capture_stream_equals_batch_and_restart_adds_nothing(spark, sf001, work_dir):
    first = streams.capture_stream_ingest(spark, sf001, work_dir=work_dir)
    batch = crawl.staging_rows(spark, sf001)
    _same(first, batch)
    again = streams.capture_stream_ingest(spark, sf001, work_dir=work_dir)
    _same(again, batch)
    assert again.groupBy("run_id", "idx").count().where(F.col("count") > 1).count() == 0


def test_latest_price_stream_equals_batch(spark, odd, work_dir):
    streamed = streams.latest_price_stream(spark, odd, work_dir=work_dir)
    _same(streamed, h.latest_prices(t.price_history(spark, odd)))
    _same(streams.latest_price_stream(spark, odd, work_dir=work_dir), streamed)


def test_failure_windows_count_each_attempt_once(spark, odd, work_dir):
    w = streams.failure_rate_windows(spark, odd, work_dir=work_dir)
    distinct = t.page_captures(spark, odd).dropDuplicates(["run_id", "category_idx", "page", "attempt"]).count()
    assert w.agg(F.sum("n_attempts")).first()[0] == distinct
    assert w.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0


def test_cycle_stream_equals_batch_replay(spark, sf0001, work_dir):
    streamed = streams.cycle_stream(spark, sf0001, work_dir=f"{work_dir}/s")
    batch_store = cycle.open_store(spark, sf0001, "t", f"{work_dir}/b")
    from shelftrack.plans import cycle as cy

    runs, captures = t.runs(spark, sf0001), t.page_captures(spark, sf0001)
    applied, _ = cy.applicable_runs(runs, captures)
    for r, _ in applied:
        cy.daily_cycle(batch_store, runs, captures, r)
    _same(streamed, batch_store.current_catalog())
    again = streams.cycle_stream(spark, sf0001, work_dir=f"{work_dir}/s")
    _same(again, streamed)


def test_cycle_stream_sees_captures_added_later_and_rejects_older_runs(spark, work_dir):
    data, start = f"{work_dir}/data", datetime(2024, 6, 10)
    tables = {"categories": (CATEGORIES, [(1, 100, "x", 0, None)]), "catalog_current": (CATALOG, []),
              "price_history": (PRICE_HISTORY, [])}
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{data}/{name}.parquet")

    def arrive(run_id, started_at):
        page = page_html([card_html("11", "a", "100")])
        captures_df(spark, [capture(run_id, 1, 1, 1, body=page), capture(run_id, 1, 2, 1, body=EMPTY_PAGE)]
                    ).write.mode("append").parquet(f"{data}/page_captures.parquet")
        spark.createDataFrame([(run_id, started_at, None)], RUNS).write.mode("append").parquet(f"{data}/runs.parquet")

    arrive(1, start)
    store = cycle.open_store(spark, data, "cycle_stream", f"{work_dir}/state")
    sink = CycleSink(store, data)
    sink.process(t.runs(spark, data), 0)
    assert store.completed_runs() == [1]
    arrive(2, start + timedelta(days=3))
    arrive(3, start + timedelta(days=1))
    sink.process(t.runs(spark, data).where("run_id > 1"), 1)
    assert store.completed_runs() == [1, 2] and sink.rejected == [3]
    assert {r.written_at for r in store.current_catalog().collect()} == {start + timedelta(days=3)}


def test_history_append_is_idempotent(spark, sf001, work_dir):
    once = cycle.history_append(spark, sf001, work_dir=work_dir).count()
    twice = cycle.history_append(spark, sf001, work_dir=work_dir).count()
    assert once == twice == t.price_history(spark, sf001).count() + t.catalog(spark, sf001).select(
        "item_id").distinct().count()


def test_capture_formats_round_trip(spark, odd, work_dir):
    src = t.page_captures(spark, odd)
    src.write.mode("overwrite").json(f"{work_dir}/json")
    scanned = cap.scan_page_captures(spark, f"{work_dir}/json", "json")
    assert scanned.rejected.count() == 0
    _same(scanned.captures, src)

    expected = src.where(F.col("html").isNotNull()).dropDuplicates(["run_id", "category_idx", "page", "attempt"])
    for r in expected.collect():
        d = f"{work_dir}/html/run_id={r.run_id}/category_idx={r.category_idx}/page={r.page}/attempt={r.attempt}"
        os.makedirs(d)
        with open(f"{d}/body.html", "w", encoding="utf-8") as f:
            f.write(r.html)
    html = cap.scan_page_captures(spark, f"{work_dir}/html", "html").captures
    _same(html.select("run_id", "category_idx", "page", "attempt", "html"),
          expected.select("run_id", "category_idx", "page", "attempt", "html"))


def test_bad_keys_go_to_quarantine(spark, work_dir):
    # Made-up lines: one well formed, one with a key that is not a number.
    lines = [
        '{"run_id": 1, "category_idx": 2, "page": 1, "attempt": 1, "url": "u", "http_status": 200}',
        '{"run_id": "x", "category_idx": 2, "page": 1, "attempt": 1, "url": "u"}',
    ]
    path = f"{work_dir}/bad.json"
    spark.sparkContext.parallelize(lines, 1).saveAsTextFile(path)
    scan = cap.scan_page_captures(spark, path, "json")
    assert scan.captures.count() == 1
    assert [r.reason for r in scan.rejected.collect()] == ["unparsable_row"]
    assert scan.captures.schema == PAGE_CAPTURES


def test_invalid_utf8_body_keeps_replacement_characters(spark, work_dir):
    d = f"{work_dir}/raw/run_id=1/category_idx=2/page=3/attempt=1"
    os.makedirs(d)
    with open(f"{d}/p.html", "wb") as f:
        f.write(b"<p>ok \xff\xfe</p>")
    got = cap.scan_page_captures(spark, f"{work_dir}/raw", "html").captures.collect()
    assert len(got) == 1 and (got[0].run_id, got[0].page) == (1, 3)
    assert "�" in got[0].html


def test_price_drop_alerts_match_extremes(spark, sf001):
    alerts = prices.price_drop_alerts(spark, sf001).collect()
    assert all(a.drop_ratio >= 0.1 and a.new_price < a.last_price for a in alerts)
