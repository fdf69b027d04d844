"""Sketch-based reports stay within their stated error bounds against exact counts."""

from pyspark.sql import functions as F

from shelftrack.jobs import crawl, items
from shelftrack.sources import tables as t


def test_top_items_bounds(spark, odd):
    rows = t.staging(spark, odd).where(F.col("item_id").isNotNull())
    n, k = rows.count(), 20
    exact = {r.item_id: r["count"] for r in rows.groupBy("item_id").count().collect()}
    top = {r.item_id: r.est_count for r in items.approx_top_items(spark, odd, k).collect()}
    assert len(top) <= k
    assert all(i in top for i, c in exact.items() if c > n / k)
    assert all(abs(top[i] - exact[i]) <= 0.001 * n for i in top)
    assert all(exact[i] >= n / (10 * k) for i in top)


def test_distinct_items_bounds(spark, odd):
    rows = t.staging(spark, odd)
    exact = {r.run_id: r.n for r in rows.where(F.col("item_id").isNotNull()).groupBy("run_id")
             .agg(F.count_distinct("item_id").alias("n")).collect()}
    for r in items.approx_distinct_items_per_run(spark, odd).collect():
        assert abs(r.approx_items - exact.get(r.run_id, 0)) <= 0.05 * exact.get(r.run_id, 0) + 1


def test_quantiles_rank_bounds(spark, odd):
    cat = t.catalog(spark, odd).where(F.col("price").isNotNull())
    prices = {}
    for r in cat.select("category_code", "price").collect():
        prices.setdefault(r.category_code, []).append(r.price)
    for r in items.category_price_quantiles(spark, odd).collect():
        vals = sorted(prices[r.category_code])
        n = len(vals)
        assert r.n_priced == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rank - target) <= 0.01 * n + 1 for rank in ranks)


def test_sample_is_deterministic_and_near_fraction(spark, odd):
    a = crawl.capture_sample(spark, odd, fraction=0.5, seed=7)
    b = crawl.capture_sample(spark, odd, fraction=0.5, seed=7)
    assert sorted(map(tuple, a.drop("html").collect()), key=str) == sorted(map(tuple, b.drop("html").collect()), key=str)
    n = t.page_captures(spark, odd).distinct().count()
    got = a.count()
    assert abs(got - 0.5 * n) <= 4 * (n * 0.25) ** 0.5 + 1
    assert a.distinct().count() == got
