"""Jobs over staged sightings, the current catalog and the category table.

Unless given, the staged run ``run_id`` is the newest run in staging and
``as_of`` the start of the first run with captures (the next run to process).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftrack.jobs import params
from shelftrack.operators import catalog as cat
from shelftrack.operators import categories as cs
from shelftrack.operators import item_stats as st
from shelftrack.operators import listings
from shelftrack.operators import search
from shelftrack.operators import unit_prices
from shelftrack.sources import storage
from shelftrack.sources import tables as t


def _run(spark: SparkSession, data_dir: str, run_id: int | None) -> int:
    return params.latest_staged_run(t.staging(spark, data_dir)) if run_id is None else run_id


def _latest(spark: SparkSession, data_dir: str, run_id: int | None) -> DataFrame:
    return cat.latest_per_item(t.staging(spark, data_dir), _run(spark, data_dir, run_id))


def _as_of(spark: SparkSession, data_dir: str, as_of):
    if as_of is not None:
        return as_of
    run = params.first_captured_run(t.page_captures(spark, data_dir))
    return params.started_at(t.runs(spark, data_dir), run)


def max_idx_per_item(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    return cat.max_idx_per_item(t.staging(spark, data_dir), _run(spark, data_dir, run_id))


def latest_per_item(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    return _latest(spark, data_dir, run_id)


def latest_newest_first(spark: SparkSession, data_dir: str, run_id: int | None = None, k: int = 100) -> DataFrame:
    return cat.latest_newest_first(_latest(spark, data_dir, run_id), k)


def catalog_matches(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    return cat.catalog_matches(t.catalog(spark, data_dir), _latest(spark, data_dir, run_id))


def catalog_survivors(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    return cat.catalog_survivors(t.catalog(spark, data_dir), _latest(spark, data_dir, run_id))


def new_items(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    return cat.new_items(_latest(spark, data_dir, run_id), t.catalog(spark, data_dir))


def price_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.price_snapshot(t.catalog(spark, data_dir))


def catalog_diff(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    return cat.catalog_diff(t.catalog(spark, data_dir), _latest(spark, data_dir, run_id))


def review_count_changes(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    return cat.review_count_changes(t.catalog(spark, data_dir), _latest(spark, data_dir, run_id))


def unseen_items(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cat.unseen_items(t.catalog(spark, data_dir), t.staging(spark, data_dir), _as_of(spark, data_dir, as_of))


def pending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.pending_categories(t.categories(spark, data_dir))


def next_category(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return cs.next_category(t.categories(spark, data_dir), k)


def reset_stale_categories(spark: SparkSession, data_dir: str, as_of=None, stale_after=cs.DEFAULT_STALE_AFTER) -> DataFrame:
    return cs.reset_stale_categories(t.categories(spark, data_dir), _as_of(spark, data_dir, as_of), stale_after)


def publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.publish_gate(t.categories(spark, data_dir))


def gate_blockers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cs.gate_blockers(t.categories(spark, data_dir), _as_of(spark, data_dir, as_of))


def category_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.category_status_counts(t.categories(spark, data_dir))


def category_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.category_name_lookup(t.catalog(spark, data_dir), t.categories(spark, data_dir))


def item_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.item_first_last_seen(t.staging(spark, data_dir))


def cross_category_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.cross_category_items(t.staging(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.category_price_index(t.staging(spark, data_dir))


def new_items_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.new_items_per_run(t.staging(spark, data_dir), t.catalog(spark, data_dir))


def staging_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.staging_validation(t.staging(spark, data_dir))


def approx_distinct_items_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_distinct_items_per_run(t.staging(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return st.approx_top_items(t.staging(spark, data_dir), k)


def current_discount_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.current_discount_rate(t.catalog(spark, data_dir))


def top_discounts_per_category(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return st.top_discounts_per_category(t.catalog(spark, data_dir), k)


def category_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.category_price_quantiles(t.catalog(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.rating_distribution(t.catalog(spark, data_dir))


def listing_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.listing_rank_changes(t.staging(spark, data_dir))


def unit_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_prices.unit_price_comparison(t.catalog(spark, data_dir))


def catalog_search_index(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the word index behind a search box to ``path`` and return it as read from there."""
    path = path or f"{storage.new_work_dir(spark, 'search_index')}/index"
    search.write_index(search.search_index(t.catalog(spark, data_dir)), path)
    return spark.read.parquet(path)
