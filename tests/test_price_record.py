"""Gaps, repairs, charts and the publish backlog on small histories. All items and prices are made up for the tests."""

import json
from datetime import datetime, timedelta
from pathlib import Path

from shelftrack.jobs import cycle as cycle_jobs
from shelftrack.jobs import prices as jobs
from shelftrack.operators import price_record as rec
from shelftrack.schemas import TABLE_SCHEMAS

DAY0 = datetime(2024, 1, 1)


def day(n, hours=0.0):
    return DAY0 + timedelta(days=n, hours=hours)


# Runs 1 to 5; run 3 was never published.
RUNS = [(n, day(n), None if n == 3 else day(n, 1)) for n in range(1, 6)]


def _write(spark, path, **rows):
    for name in ("runs", "catalog_current", "price_history", "history_archive", "staging"):
        spark.createDataFrame(rows.get(name, []), TABLE_SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def _catalog(item, price, written_at, run=1, idx=1, base=0.0):
    return run, idx, item, 7, 7, f"title {item}", None, None, base, price, None, None, f"//{item}.jpg", None, written_at


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_gaps_and_repair(spark, work_dir):
    history = [
        ("A", 10.0, day(1), 1), ("A", 10.0, day(1), 1), ("A", 12.0, day(4), 5),  # lacks 2 and 4
        ("B", None, day(2), 2), ("B", None, day(2), 4),                          # lacks 5, but is in the catalog
        ("C", 3.0, day(2), 4), ("C", 3.0, day(2), 5),                            # was in the catalog since run 2
        ("D", 9.0, day(3), 3),                                                   # only held by a run never published
        ("E", 1.0, day(5), 5),
    ]
    data = _write(spark, f"{work_dir}/data", runs=RUNS, price_history=history[2:],
                  history_archive=history[:2] + [("A", 99.0, day(4), 5)], catalog_current=[_catalog("B", 8.0, day(5)), _catalog("F", 2.0, day(5))])
    assert _rows(jobs.price_history_gaps(spark, data)) == [("A", 2, 4, 2, True), ("B", 5, 5, 1, False)]

    repaired = jobs.price_history_repair(spark, data, work_dir=f"{work_dir}/out")
    kept = {(*row, False) for row in history}
    added = {("A", 10.0, day(1), 2, True), ("A", 12.0, day(4), 4, True), ("B", 8.0, day(5), 5, True),
             ("C", 3.0, day(2), 2, True), ("F", 2.0, day(5), 5, True)}
    assert _rows(repaired) == sorted(kept | added, key=str)

    none = spark.createDataFrame([], TABLE_SCHEMAS["price_history"])
    again = rec.repaired_history(repaired, none, spark.read.parquet(f"{data}/catalog_current.parquet"), spark.read.parquet(f"{data}/runs.parquet"))
    assert _rows(again.drop("restored")) == _rows(repaired.drop("restored")) and again.where("restored").isEmpty()


def test_nothing_published(spark, work_dir):
    data = _write(spark, f"{work_dir}/data", runs=[(1, day(1), None)], price_history=[("A", 1.0, day(1), 1)],
                  catalog_current=[_catalog("A", 1.0, day(1))])
    assert jobs.price_history_gaps(spark, data).count() == 0
    assert _rows(jobs.price_history_repair(spark, data)) == [("A", 1.0, day(1), 1, False)]
    assert cycle_jobs.publish_backlog(spark, data).count() == 0


def test_charts_are_written_as_json_lines(spark, work_dir):
    precise = day(2) + timedelta(microseconds=123456)
    data = _write(spark, f"{work_dir}/data", price_history=[("A", 5.0, precise, 9), ("A", 5.0, precise, 10), ("A", None, day(4), 11), ("Z", 1.0, day(1), 9)],
                  history_archive=[("A", 7.0, day(1), 2), ("A", 5.0, day(3), 3)],
                  catalog_current=[_catalog("A", 6.0, day(5), run=2), _catalog("A", 1.0, day(0), run=1, idx=9), _catalog("B", None, day(5))])
    got = {r.item_id: r for r in jobs.price_chart_export(spark, data, out_dir=f"{work_dir}/out").collect()}
    assert set(got) == {"A", "B"}
    assert [tuple(p) for p in got["A"].points] == [(day(1), 7.0), (precise, 5.0), (day(3), 5.0), (day(5), 6.0)]
    assert (got["A"].price, got["A"].lowest_price, got["A"].highest_price, got["A"].title) == (6.0, 5.0, 7.0, "title A")
    assert got["B"].points == [] and got["B"].lowest_price is None
    lines = [json.loads(line) for part in Path(f"{work_dir}/out/charts").glob("*.json") for line in part.read_text().splitlines()]
    assert sorted(line["item_id"] for line in lines) == ["A", "B"]


def test_backlog_publishes_runs_in_order(spark, work_dir):
    def staged(run, idx, item, price):
        return run, idx, item, 7, 7, "t", None, None, 0.0, price, None, None, None, None

    rows = [staged(1, 1, "A", 5.0), staged(1, 2, "A", 4.0), staged(1, 2, "A", 4.0), staged(1, 3, None, 1.0),
            staged(3, 1, "A", None), staged(3, 2, "C", 2.0), staged(77, 1, "X", 1.0)]
    data = _write(spark, f"{work_dir}/data", runs=RUNS, staging=rows, catalog_current=[_catalog("A", 9.0, day(0)), _catalog("B", 3.0, day(0))])
    want = [("A", 4.0, day(1), 1), ("A", None, day(3), 3), ("B", 3.0, day(0), 1), ("B", 3.0, day(0), 3), ("C", 2.0, day(3), 3)]
    for _ in range(2):  # run again, it leaves the same tables
        assert _rows(cycle_jobs.publish_backlog(spark, data, work_dir=f"{work_dir}/out")) == sorted(want, key=str)
        catalog = spark.read.parquet(f"{work_dir}/out/catalog")
        assert _rows(catalog.select("item_id", "price", "written_at")) == sorted([("A", None, day(3)), ("B", 3.0, day(0)), ("C", 2.0, day(3))], key=str)


def test_catch_up_after_a_stall(spark, work_dir):
    from pages import EMPTY_PAGE, capture, card_html, page_html

    def crawl(run, price):
        page = page_html([card_html("A", "a", price)])
        return [capture(run, 1, 1, 1, body=page, fetched_at=day(run, 1)), capture(run, 1, 2, 1, body=EMPTY_PAGE, fetched_at=day(run, 1))]

    # Run 1 was published but left no history, run 2 is staged, runs 3 and 5 are captured; 4 started before run 2.
    runs = [(1, day(1), day(1, 1)), (2, day(2), None), (3, day(3), None), (4, day(1), None), (5, day(5), None)]
    staged = [(2, 1, "A", 7, 7, "t", None, None, 0.0, 8.0, None, None, None, None)]
    data = _write(spark, f"{work_dir}/data", runs=runs, staging=staged, catalog_current=[_catalog("A", 9.0, day(1)), _catalog("B", 3.0, day(1))])
    for name, rows in {"categories": [(1, 7, "x", 0, None)], "page_captures": crawl(2, "1") + crawl(3, "7") + crawl(4, "1") + crawl(5, "6")}.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{data}/{name}.parquet")
    prices = {1: (9.0, day(1)), 2: (8.0, day(2)), 3: (7.0, day(3)), 5: (6.0, day(5))}
    want = [("A", *price, run) for run, price in prices.items()] + [("B", 3.0, day(1), run) for run in prices]
    for _ in range(2):
        assert _rows(cycle_jobs.catch_up_after_stall(spark, data, work_dir=f"{work_dir}/out")) == sorted(want, key=str)


def test_record_lows_in_any_order(spark, work_dir):
    from pages import capture, captures_df, card_html, page_html
    from shelftrack.jobs import streams
    from shelftrack.streaming.jobs import RecordLowWatch

    data = _write(spark, f"{work_dir}/data", price_history=[("A", 10.0, day(1), 1), ("A", 0.0, day(1), 2), ("B", 5.0, day(1), 1)],
                  history_archive=[("A", 9.0, day(0), 0)], catalog_current=[_catalog("C", 4.0, day(1))])

    def page(hour, *cards, status=200):
        return capture(1, 1, hour, 1, status=status, body=page_html([card_html(i, i, p) for i, p in cards]), fetched_at=day(9, hour))

    batches = [[page(3, ("A", "8"), ("B", "5"), ("C", "0"), ("D", "1"))], [page(4, ("A", "8.5")), page(2, ("A", "8")), page(2, ("A", "8"))],
               [page(5, ("A", "7"), ("C", "3"), ("C", "x")), page(6, ("B", "1"), status=503)]]
    for rows in batches:
        captures_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{data}/page_captures.parquet")
        found = streams.record_low_watch(spark, data, work_dir=f"{work_dir}/out")
    again = streams.record_low_watch(spark, data, work_dir=f"{work_dir}/out")
    want = [("A", 9.0, 7.0, day(9, 5)), ("C", 4.0, 3.0, day(9, 5))]
    assert _rows(found) == _rows(again) == want
    watch = RecordLowWatch(spark, f"{work_dir}/out/record_lows", found)
    assert _rows(watch.read("alerts").select("item_id", "price")) == [("A", 7.0), ("A", 8.0), ("C", 3.0)]
    assert _rows(watch.result()) == want
