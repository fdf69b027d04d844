"""Jobs over captured listing pages: cards, crawl decisions and capture quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.operators import crawl_log as cl
from shelftrack.operators import extract as ex
from shelftrack.operators import listings
from shelftrack.operators.graph import product_groups as _product_groups
from shelftrack.plans.crawl import CrawlAnalysis, crawl_health_report as _health
from shelftrack.schemas import CAPTURE_KEY
from shelftrack.sources import storage
from shelftrack.sources import tables as t


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.extract_cards(t.page_captures(spark, data_dir))


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir)


def card_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.card_title(_cards(spark, data_dir))


def card_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.card_prices(_cards(spark, data_dir))


def card_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.card_identifiers(_cards(spark, data_dir))


def card_image(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.card_image(_cards(spark, data_dir))


def card_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.card_rating(_cards(spark, data_dir))


def card_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.card_records(_cards(spark, data_dir))


def card_parse_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.card_parse_anomalies(_cards(spark, data_dir))


def staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows of every accepted page of every captured run and category."""
    analysis = CrawlAnalysis.of(t.page_captures(spark, data_dir))
    return analysis.staging(t.categories(spark, data_dir))


def preview_url(captures: DataFrame) -> str | None:
    """URL of the first capture (by key) answered with 200 that shows a card."""
    row = ex.parse_pages(captures.where(F.col("http_status") == 200)).where(F.col("n_cards") > 0).orderBy(*CAPTURE_KEY).select("url").first()
    return None if row is None else row[0]


def listing_preview(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Parsed card records of every capture of one listing URL."""
    captures = t.page_captures(spark, data_dir)
    target = preview_url(captures) if url is None else url
    return ex.card_records(ex.extract_cards(captures.where(F.col("url") == F.lit(target))))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product_groups(_cards(spark, data_dir))


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    o = CrawlAnalysis.of_pages(t.page_captures(spark, data_dir)).outcomes
    return o.select(*CAPTURE_KEY, "http_status", "n_cards", "outcome")


def resolve_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    return CrawlAnalysis.of_pages(t.page_captures(spark, data_dir)).resolved.drop(ex.ROW)


def accepted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return CrawlAnalysis.of_pages(t.page_captures(spark, data_dir)).accepted.drop(ex.ROW)


def crawl_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _health(CrawlAnalysis.of_pages(t.page_captures(spark, data_dir)))


def failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.failure_breakdown(t.page_captures(spark, data_dir))


def late_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.late_captures(t.page_captures(spark, data_dir), t.runs(spark, data_dir))


def dedupe_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.dedupe_captures(t.page_captures(spark, data_dir))


def page_requests(spark: SparkSession, data_dir: str, base_url: str = "https://www.shop.example/np/categories/",
                  max_pages: int = 10) -> DataFrame:
    return cl.page_requests(t.categories(spark, data_dir), base_url, max_pages)


def capture_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    return cl.capture_sample(t.page_captures(spark, data_dir), fraction, seed)


def capture_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check captures, write rejects to a quarantine table and clean rows on; return the rejects."""
    captures = t.page_captures(spark, data_dir)
    checked = cl.capture_checks(captures, t.runs(spark, data_dir), t.categories(spark, data_dir))
    root = out_dir or storage.new_work_dir(spark, "capture_validation")
    checked.write.mode("overwrite").parquet(f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    cl.capture_rejects(checked).write.mode("overwrite").parquet(f"{root}/quarantine")
    cl.capture_passes(captures, checked).write.mode("overwrite").parquet(f"{root}/clean")
    return spark.read.parquet(f"{root}/quarantine")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per captured run: categories, attempts, accepted pages, sightings and items."""
    analysis = CrawlAnalysis.of(t.page_captures(spark, data_dir))
    s = analysis.summaries.groupBy("run_id").agg(
        F.count_distinct("category_idx").alias("n_categories"), F.count(F.lit(1)).alias("n_attempts")
    )
    acc = analysis.accepted.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_accepted_pages"))
    cards = analysis.accepted_cards().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_if(F.col("item_id").isNull()).cast("long").alias("n_null_items"),
    )
    runs = t.runs(spark, data_dir).select("run_id", "started_at")
    zero = F.lit(0).cast("long")
    return (
        s.join(runs, "run_id", "left")
        .join(acc, "run_id", "left")
        .join(cards, "run_id", "left")
        .select(
            "run_id",
            "started_at",
            "n_categories",
            "n_attempts",
            F.coalesce("n_accepted_pages", zero).alias("n_accepted_pages"),
            F.coalesce("n_sightings", zero).alias("n_sightings"),
            F.coalesce("n_items", zero).alias("n_items"),
            F.coalesce("n_null_items", zero).alias("n_null_items"),
        )
    )


def product_best_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest offer of each product in every captured run."""
    analysis = CrawlAnalysis.of(t.page_captures(spark, data_dir))
    return listings.product_best_offers(ex.card_records(analysis.accepted_cards()))


def cut_short_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawls recorded as done that lack many items of the crawl before."""
    analysis = CrawlAnalysis.of(t.page_captures(spark, data_dir))
    return listings.cut_short_crawls(analysis.ends(), analysis.accepted_cards(), t.runs(spark, data_dir))
