"""Crawl decisions, category state, the gate and the catalog cycle on small built inputs.

All categories, items and prices here are made up for the tests.
"""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pages import EMPTY_PAGE, capture, captures_df, card_html, page_html
from shelftrack.jobs import crawl as crawl_jobs
from shelftrack.jobs import cycle as jobs
from shelftrack.operators import catalog as cat
from shelftrack.operators import categories as cs
from shelftrack.operators import crawl_log as cl
from shelftrack.plans import cycle as cy
from shelftrack.plans.crawl import CrawlAnalysis, crawl_health_report
from shelftrack.schemas import CATALOG, CATEGORIES, PRICE_HISTORY, RUNS, STAGING, TABLE_SCHEMAS
from shelftrack.sources import storage

OK_PAGE = page_html([card_html("11", "a", "100"), card_html("12", "b", "200")])
NO_IMAGE_PAGE = page_html([card_html("13", "c", "300", image_kind="none"), card_html("14", "d", "1")])


def _analysis(spark, rows):
    return CrawlAnalysis.of(captures_df(spark, rows))


def test_retry_then_ok_then_empty(spark):
    a = _analysis(spark, [
        capture(1, 1, 1, 1, status=503, body="busy"),
        capture(1, 1, 1, 2, body=OK_PAGE),
        capture(1, 1, 1, 3, status=500, body="x"),
        capture(1, 1, 2, 1, body=EMPTY_PAGE),
    ])
    resolved = {(r.page, r.attempt, r.outcome) for r in a.resolved.collect()}
    assert resolved == {(1, 2, "ok"), (2, 1, "empty")}
    ends = a.ends().collect()
    assert [(e.accepted, e.status, e.end_outcome) for e in ends] == [(1, 2, "empty")]
    assert a.staging(spark.createDataFrame([], CATEGORIES)).count() == 2


def test_gap_and_missing_pages_leave_category_running(spark):
    a = _analysis(spark, [
        capture(1, 2, 1, 1, body=OK_PAGE),
        capture(1, 2, 2, 1, status=404, body="nf"),
        capture(1, 2, 3, 1, body=OK_PAGE),
        capture(1, 3, 1, 1, body=OK_PAGE),
        capture(1, 3, 3, 1, body=OK_PAGE),
    ])
    acc = sorted((r.category_idx, r.page) for r in a.accepted.collect())
    assert acc == [(2, 1), (3, 1)]
    assert {(e.category_idx, e.status, e.end_outcome) for e in a.ends().collect()} == {
        (2, 1, "unresolved"), (3, 1, "unresolved")}


def test_fatal_keeps_earlier_pages_and_no_image_retries(spark):
    a = _analysis(spark, [
        capture(1, 4, 1, 1, body=NO_IMAGE_PAGE),
        capture(1, 4, 1, 2, body=OK_PAGE),
        capture(1, 4, 2, 1, status=500, body="err"),
        capture(1, 4, 3, 1, body=OK_PAGE),
        capture(1, 5, 1, 1, body=EMPTY_PAGE),
    ])
    outcomes = {(r.category_idx, r.page, r.attempt): r.outcome for r in a.outcomes.collect()}
    assert outcomes[(4, 1, 1)] == "retry" and outcomes[(4, 2, 1)] == "fatal"
    ends = {e.category_idx: (e.accepted, e.status) for e in a.ends().collect()}
    assert ends == {4: (1, 3), 5: (0, 2)}
    health = {h.category_idx: h for h in crawl_health_report(a).collect()}
    assert health[4].n_retry == 1 and health[4].n_fatal == 1 and health[4].n_cards == 2


def _categories(spark, rows):
    return spark.createDataFrame(rows, CATEGORIES)


def test_reset_is_strict_and_skips_nulls(spark):
    as_of = datetime(2024, 2, 1)
    cats = _categories(spark, [
        (1, 10, "a", 2, as_of - timedelta(hours=24)),
        (2, 20, "b", 2, as_of - timedelta(hours=24, seconds=1)),
        (3, 30, "c", 2, None),
        (4, 40, "d", None, as_of - timedelta(days=3)),
    ])
    out = {r.category_idx: (r.status, r.updated_at) for r in cs.reset_stale_categories(cats, as_of).collect()}
    assert out[1][0] == 2 and out[2][0] == 0 and out[3] == (2, None) and out[4][0] == 0
    assert out[2][1] == as_of - timedelta(hours=24, seconds=1)


def test_publish_gate_cases(spark):
    def gate(statuses):
        df = _categories(spark, [(i, i, "n", s, None) for i, s in enumerate(statuses)])
        return cs.publish_gate(df).first().gate

    assert [gate(s) for s in ([2, 3], [], [None], [2, 1], [0])] == [True, True, True, False, False]


def _staging(spark, rows):
    full = [(run, idx, item, 1, 1, "t", None, None, 0.0, price, None, None, None, None) for run, idx, item, price in rows]
    return spark.createDataFrame(full, STAGING)


def test_latest_and_upsert_replace_whole_rows(spark):
    t0, t1 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    staging = _staging(spark, [(9, 1, "A", 100.0), (9, 2, "A", 90.0), (9, 3, "C", 30.0), (9, 4, None, 5.0),
                               (9, 3, "C", 30.0)])
    catalog = spark.createDataFrame([
        (1, 1, "A", 1, 1, "t", None, None, 0.0, 120.0, None, None, None, "reward", t0),
        (1, 2, "B", 1, 1, "t", None, None, 0.0, 50.0, None, None, None, None, t0),
    ], CATALOG)
    latest = cat.latest_per_item(staging, 9)
    assert sorted((r.item_id, r.price) for r in latest.collect()) == [("A", 90.0), ("C", 30.0)]
    new = {r.item_id: r for r in cat.catalog_upsert(catalog, latest, t1).collect()}
    assert new["A"].price == 90.0 and new["A"].reward_url is None and new["A"].written_at == t1
    assert new["B"].written_at == t0 and new["C"].written_at == t1
    snap = sorted((r.item_id, r.price, r.written_at) for r in cat.price_snapshot(cat.catalog_upsert(
        catalog, latest, t1)).collect())
    assert snap == [("A", 90.0, t1), ("B", 50.0, t0), ("C", 30.0, t1)]


def test_empty_staging_changes_nothing(spark):
    catalog = spark.createDataFrame([(1, 2, "B", 1, 1, "t", None, None, 0.0, 50.0, None, None, None, None,
                                      datetime(2024, 1, 1))], CATALOG)
    latest = cat.latest_per_item(spark.createDataFrame([], STAGING), 1)
    assert cat.catalog_upsert(catalog, latest, datetime(2024, 1, 3)).collect() == catalog.collect()


def test_cycle_replay_leaves_same_tables(spark, work_dir):
    started = datetime(2024, 6, 10)
    runs = spark.createDataFrame([(7, started, None)], RUNS)
    cats = _categories(spark, [(1, 100, "x", 0, None), (2, 200, "y", 2, started - timedelta(days=3))])
    captures = captures_df(spark, [
        capture(7, 1, 1, 1, body=OK_PAGE), capture(7, 1, 2, 1, body=EMPTY_PAGE),
        capture(7, 2, 1, 1, status=None, body=None), capture(7, 2, 1, 2, body=EMPTY_PAGE),
    ])
    seed = cy.Seed(cats, spark.createDataFrame([], CATALOG), spark.createDataFrame([], PRICE_HISTORY))
    store = cy.StateStore(spark, work_dir, seed)
    try:
        cy.daily_cycle(store, runs, captures, 7, stop_after="catalog")
    except cy.StopRequested:
        pass
    assert store.completed_runs() == []
    assert store.current_catalog().count() == 0
    assert cy.daily_cycle(store, runs, captures, 7)
    assert cy.daily_cycle(store, runs, captures, 7)
    catalog = store.current_catalog()
    assert sorted(r.item_id for r in catalog.collect()) == ["11", "12"]
    assert store.history().groupBy("snapshot_run_id").count().collect()[0]["count"] == 2
    assert store.staging(7).count() == 2
    events = [r.kind for r in store.events(7).collect()]
    assert events.count("attempt_failed") == 1 and "catalog_published" in events
    statuses = {r.category_idx: r.status for r in store.categories_after(7).collect()}
    assert statuses == {1: 2, 2: 2}
    assert store.categories_after(7).where(F.col("category_idx") == 2).first().updated_at is not None


def test_failed_rerun_keeps_the_published_catalog(spark, work_dir, monkeypatch):
    started = datetime(2024, 6, 10)
    runs = spark.createDataFrame([(7, started, None)], RUNS)
    captures = captures_df(spark, [capture(7, 1, 1, 1, body=OK_PAGE), capture(7, 1, 2, 1, body=EMPTY_PAGE)])
    seed = cy.Seed(_categories(spark, [(1, 100, "x", 0, None)]), cy.empty(spark, CATALOG), cy.empty(spark, PRICE_HISTORY))
    store = cy.StateStore(spark, work_dir, seed)
    assert cy.daily_cycle(store, runs, captures, 7)
    published = sorted(r.item_id for r in store.current_catalog().collect())
    assert published == ["11", "12"]

    upsert = cat.catalog_upsert
    with monkeypatch.context() as m:
        failing = F.raise_error(F.lit("disk full")).cast("string")
        m.setattr(cat, "catalog_upsert", lambda *args: upsert(*args).withColumn("item_id", failing))
        with pytest.raises(Exception, match="disk full"):
            cy.daily_cycle(store, runs, captures, 7)
    assert sorted(r.item_id for r in store.current_catalog().collect()) == published
    assert store.history().count() == 2

    assert cy.daily_cycle(store, runs, captures, 7)
    assert sorted(r.item_id for r in store.current_catalog().collect()) == published
    assert store.history().count() == 2


def test_one_pass_replay_equals_run_by_run(spark, sf0001):
    from compare import assert_same_rows, spark_rows

    stepwise = jobs.multi_run_replay_stepwise(spark, sf0001)
    one_pass = jobs.multi_run_replay(spark, sf0001)
    cols, got = spark_rows(one_pass)
    _, expected = spark_rows(stepwise.select(*cols))
    assert_same_rows(got, expected)
    assert one_pass.groupBy("item_id").count().where(F.col("count") > 1).count() == 0


def _tables(spark, path, **rows):
    """Write a small data folder."""
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{path}/{name}.parquet")


def test_staging_append_stores_every_sighting(spark, work_dir):
    page = page_html([card_html("11", "a", "100"), card_html(None, "no id", "1,200", "1,500", count="(1,000)")])
    captures = [capture(5, 2, 1, 1, body=page), capture(5, 2, 1, 1, body=page), capture(5, 2, 2, 1, body=page),
                capture(5, 3, 1, 1, status=403, body="no"), capture(5, 4, 2, 1, body=page), capture(6, 2, 1, 1, body=page)]
    _tables(spark, f"{work_dir}/data", page_captures=captures, categories=[(2, 77, "x", 2, None)])
    appended = jobs.staging_append(spark, f"{work_dir}/data", batches=3, work_dir=work_dir)
    image = "//img.example.com/x.jpg"
    assert sorted(tuple(r) for r in appended.collect()) == [
        row for page in (1, 2) for row in [
            (5, 2_000_000_000 + page * 1000, "11", 77, 77, "a", None, None, 0.0, 100.0, 4.5, 321, image, None),
            (5, 2_000_000_001 + page * 1000, None, 77, 77, "no id", None, None, 1500.0, 1200.0, 4.5, None, image, None),
        ]]


def test_staging_reset_empties_one_run_and_copies_no_other(spark, work_dir):
    rows = [(run, i, "A", 1, 1, "t", None, None, 0.0, 1.0, None, None, None, None) for run in (8, 9) for i in (1, 1, 2)]
    _tables(spark, f"{work_dir}/data", staging=rows)
    for _ in range(2):
        left = jobs.staging_reset(spark, f"{work_dir}/data", work_dir=f"{work_dir}/state")
        assert sorted(tuple(r) for r in left.collect()) == rows[:3]
    assert storage.partition_values(spark, f"{work_dir}/state/staging", "run_id") == [9]
    assert jobs.staging_reset(spark, f"{work_dir}/data", 8, work_dir=f"{work_dir}/state").count() == 0


def test_upsert_looks_for_the_newest_rows_once(spark):
    catalog, staged = spark.createDataFrame([], CATALOG), _staging(spark, [(9, 1, "A", 100.0)])
    plan = cat.catalog_upsert(catalog, staged, datetime(2024, 1, 1))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [row_number()") == 1


def test_late_captures(spark):
    start = datetime(2024, 6, 10)
    # Run 3 was registered late: it started between runs 1 and 2.
    runs = spark.createDataFrame([(1, start, None), (2, start + timedelta(days=2), None), (3, start + timedelta(days=1), None)], RUNS)
    at = {1: timedelta(days=1), 2: timedelta(hours=23), 3: timedelta(days=3, seconds=5, microseconds=7)}
    rows = [capture(1, 1, page, 1, body="x", fetched_at=start + after) for page, after in at.items()]
    rows += [rows[0], capture(2, 1, 1, 1, body="x", fetched_at=start + timedelta(days=90)), capture(3, 1, 1, 1, body="x", fetched_at=start + timedelta(days=2, seconds=1))]
    late = cl.late_captures(captures_df(spark, rows), runs)
    assert sorted((r.run_id, r.page, r.next_run_id, r.late_seconds) for r in late.collect()) == [
        (1, 1, 3, 0), (1, 3, 3, 2 * 86400 + 5), (3, 1, 2, 1)]


def test_run_summary_and_preview(spark, work_dir):
    page = page_html([card_html("11", "a", "100"), card_html(None, "b", "200"), card_html("11", "a", "100")])
    captures = [capture(5, 1, 1, 1, body=page, url="u1"), capture(5, 1, 1, 1, body=page, url="u1"), capture(5, 1, 2, 1, body=EMPTY_PAGE, url="u2"),
                capture(5, 2, 1, 1, status=403, body=page, url="u0"), capture(6, 1, 2, 1, body=page, url="u3")]
    _tables(spark, f"{work_dir}/data", page_captures=captures, runs=[(5, datetime(2024, 6, 10), None)])
    summary = crawl_jobs.run_summary(spark, f"{work_dir}/data")
    assert sorted(tuple(r) for r in summary.collect()) == [
        (5, datetime(2024, 6, 10), 2, 3, 1, 3, 1, 1), (6, None, 1, 1, 0, 0, 0, 0)]
    preview = crawl_jobs.listing_preview(spark, f"{work_dir}/data")
    assert sorted((r.run_id, r.page, r.pos, r.title) for r in preview.collect()) == [(5, 1, 0, "a"), (5, 1, 1, "b"), (5, 1, 2, "a")]
