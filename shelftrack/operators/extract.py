"""Product cards from captured listing pages.

``parse_captures`` is the one Python step: an Arrow batch function that
replaces each capture's ``html`` with the raw cards found in it (one output
row per capture, even without cards, so an empty result page stays visible to
the crawl log). The page body never leaves that map stage. How many cards a page
has, and whether all have an image, is found out there too, so crawl decisions
need no cards at all. All conversions of card texts are native column expressions.

A capture table may hold copies of a capture. They are told apart by a row number
and dropped by a join with the numbers of the few that are too many, so that no
card is sorted or grouped.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import shelftrack
from shelftrack.functions.html_cards import scan_cards
from shelftrack.functions.text import finite_or_null, js_number, js_trim, whole_or_null
from shelftrack.schemas import CAPTURE_KEY, PAGE_CAPTURES, RAW_CARD, STAGING_COLUMNS
from shelftrack.sources.storage import stored

# Executors may not have this package installed: ship its code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[shelftrack.__name__])

ROW = "row"  # tells the copies of a capture apart
_PAGE_FIELDS = [f for f in PAGE_CAPTURES.fields if f.name != "html"] + [T.StructField(ROW, T.LongType())]
PARSED_PAGES = T.StructType(_PAGE_FIELDS + [T.StructField("n_cards", T.IntegerType()), T.StructField("all_images", T.BooleanType())])
PARSED_CAPTURES = T.StructType(PARSED_PAGES.fields + [T.StructField("cards", T.ArrayType(RAW_CARD))])

_ARROW_CARD = pa.struct(
    [
        pa.field(f.name, pa.list_(pa.string()) if isinstance(f.dataType, T.ArrayType) else pa.string())
        for f in RAW_CARD.fields
    ]
)
_ARROW_CARDS = pa.list_(_ARROW_CARD)
_KEEP = [f.name for f in _PAGE_FIELDS]
PAGES_AT_ONCE = 32  # whose cards a task holds as Python objects


def _scan_batches(with_cards: bool):
    names = (PARSED_CAPTURES if with_cards else PARSED_PAGES).fieldNames()

    def parsed(pages: pa.RecordBatch) -> pa.RecordBatch:
        found = [scan_cards(h.as_py()) for h in pages["html"]]
        columns = [pages[name] for name in _KEEP]
        columns.append(pa.array([len(cards) for cards in found], pa.int32()))
        columns.append(pa.array([all(card["image_srcs"] for card in cards) for cards in found], pa.bool_()))
        if with_cards:
            columns.append(pa.array(found, _ARROW_CARDS))
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches):
        # Spark fills a batch with thousands of pages; their cards take many times the room of the batch.
        for batch in batches:
            for start in range(0, len(batch), PAGES_AT_ONCE):
                yield parsed(batch.slice(start, PAGES_AT_ONCE))

    return run


def _numbered(captures: DataFrame) -> DataFrame:
    return captures.select(*PAGE_CAPTURES.fieldNames(), F.monotonically_increasing_id().alias(ROW))


def parse_captures(captures: DataFrame) -> DataFrame:
    """Replace ``html`` by the page's raw ``cards``, ``n_cards`` and ``all_images`` (every card has a direct image element).

    Select and filter the captures before calling this: the batch function is
    opaque to the optimizer, so nothing is pushed through it. ``row`` is only stable once the result is stored.
    """
    return _numbered(captures).mapInArrow(_scan_batches(True), PARSED_CAPTURES)


def parse_pages(captures: DataFrame) -> DataFrame:
    """As :func:`parse_captures` without the cards themselves, for decisions about pages."""
    return _numbered(captures).mapInArrow(_scan_batches(False), PARSED_PAGES)


PARSE_PARTITIONS = "spark.shelftrack.parsePartitions"


def spread(captures: DataFrame) -> DataFrame:
    """Deal captures out to as many tasks as the session setting ``spark.shelftrack.parsePartitions`` says.

    Unset, as for large tables, each split of the scan is parsed where it is read and no page body is shuffled.
    """
    partitions = captures.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return captures.repartition(int(partitions)) if partitions else captures


MOST_BROADCAST = 500_000  # rows of a few numbers each


def for_large_join(rows: DataFrame) -> DataFrame:
    """``rows`` to look up while passing through a much larger table once.

    Few enough rows go to every task. More are shuffled with the large table and hashed, which sorts neither.
    """
    return rows.hint("broadcast" if rows.count() <= MOST_BROADCAST else "shuffle_hash")


def without_copies(parsed: DataFrame) -> DataFrame:
    """One row per capture attempt of a stored parse.

    Rows with equal capture keys are exact copies in the capture table, so the key decides.
    """
    copied = parsed.groupBy(*CAPTURE_KEY).agg(F.count(F.lit(1)).alias("n"), F.min(ROW).alias("first")).where("n > 1")
    extra = parsed.select(*CAPTURE_KEY, ROW).join(copied, CAPTURE_KEY).where(F.col(ROW) != F.col("first")).select(ROW)
    return parsed.join(for_large_join(extra), ROW, "left_anti")


def explode_cards(parsed: DataFrame) -> DataFrame:
    """One row per card: the capture key, ``pos`` from 0 and the raw card fields."""
    return parsed.select(*CAPTURE_KEY, F.posexplode("cards").alias("pos", "card")).select(
        *CAPTURE_KEY, F.col("pos").cast("int").alias("pos"), "card.*"
    )


def extract_cards(captures: DataFrame) -> DataFrame:
    """Every card of every distinct capture with a page body, with its raw texts."""
    bodies = captures.where(F.col("html").isNotNull())
    return explode_cards(without_copies(stored(parse_captures(spread(bodies)), "parsed_captures")))


CARD_KEY = CAPTURE_KEY + ["pos"]


def card_title(cards: DataFrame) -> DataFrame:
    return cards.select(*CARD_KEY, title_expr().alias("title"))


def title_expr() -> Column:
    return js_trim(F.coalesce(F.col("title_text"), F.lit("")))


def price_expr(text: str) -> Column:
    return js_number(F.translate(js_trim(F.col(text)), ",", ""))


def card_prices(cards: DataFrame) -> DataFrame:
    return cards.select(
        *CARD_KEY, price_expr("base_price_text").alias("base_price"), price_expr("price_text").alias("price")
    )


def card_identifiers(cards: DataFrame) -> DataFrame:
    return cards.select(
        *CARD_KEY, F.col("href").alias("url"), "item_id", "product_id", "vendor_item_id"
    )


def image_url_expr() -> Column:
    return F.try_element_at(F.col("image_srcs"), F.lit(1))


def card_image(cards: DataFrame) -> DataFrame:
    return cards.select(
        *CARD_KEY, image_url_expr().alias("image_url"), (F.size("image_srcs") > 0).alias("has_image")
    )


def rating_expr() -> Column:
    return F.struct(
        js_number(F.col("stars_text")).alias("stars"),
        js_number(F.translate(F.col("total_text"), "()", "")).alias("total"),
    )


def card_rating(cards: DataFrame) -> DataFrame:
    return cards.select(*CARD_KEY, rating_expr().alias("r")).select(*CARD_KEY, "r.stars", "r.total")


def card_records(cards: DataFrame) -> DataFrame:
    """The nested product record of each card (NaN and infinities kept)."""
    return cards.select(
        *CARD_KEY,
        title_expr().alias("title"),
        price_expr("base_price_text").alias("base_price"),
        price_expr("price_text").alias("price"),
        F.col("href").alias("url"),
        F.struct("item_id", "product_id", "vendor_item_id").alias("ids"),
        image_url_expr().alias("image_url"),
        rating_expr().alias("rating"),
    )


# Sightings get a fixed row order: category, then page, then position.
IDX_CATEGORY = 1_000_000_000
IDX_PAGE = 1_000


def sighting_idx() -> Column:
    """``category_idx * 10^9 + page * 10^3 + pos``; fails where a page or position doesn't fit its digits."""
    page, pos = F.col("page").cast("long"), F.col("pos")
    fits = page.between(0, IDX_CATEGORY // IDX_PAGE - 1) & (pos < IDX_PAGE)
    idx = F.col("category_idx") * IDX_CATEGORY + page * IDX_PAGE + pos
    problem = F.concat_ws(" ", F.lit("no row order for category, page and position"), "category_idx", "page", "pos")
    return F.when(fits, idx).otherwise(F.raise_error(problem).cast("long"))


def staging_rows(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Flatten card records of accepted pages into staging rows.

    ``idx`` orders sightings within a run (see :func:`sighting_idx`); the category code (written twice) comes from the categories
    dimension, NULL when the category is unknown. Values that did not convert
    to finite numbers are stored as NULL.
    """
    codes = categories.select("category_idx", "category_code")
    r = records.join(codes, "category_idx", "left")
    return r.select(
        "run_id",
        sighting_idx().alias("idx"),
        F.col("ids.item_id").alias("item_id"),
        "category_code",
        F.col("category_code").alias("category"),
        "title",
        F.lit(None).cast("string").alias("main_content"),
        F.lit(None).cast("string").alias("sub_content"),
        finite_or_null(F.col("base_price")).alias("base_price"),
        finite_or_null(F.col("price")).alias("price"),
        finite_or_null(F.col("rating.stars")).alias("review_star"),
        whole_or_null(F.col("rating.total")).alias("review_count"),
        "image_url",
        F.lit(None).cast("string").alias("reward_url"),
    ).select(*STAGING_COLUMNS)


def _records_with_image_flag(cards: DataFrame) -> DataFrame:
    return cards.select(
        *CARD_KEY,
        title_expr().alias("title"),
        price_expr("base_price_text").alias("base_price"),
        price_expr("price_text").alias("price"),
        F.col("item_id"),
        image_url_expr().alias("image_url"),
        rating_expr().alias("rating"),
        (F.size("image_srcs") > 0).alias("has_image"),
    )


def card_parse_anomalies(cards: DataFrame) -> DataFrame:
    """One row per card and anomaly it shows, for monitoring page-layout changes."""
    inf = F.lit(float("inf"))

    def not_finite(c: Column) -> Column:
        return F.isnan(c) | (F.abs(c) == inf)

    total = F.col("rating.total")
    checks = {
        "no_item_id": F.col("item_id").isNull() | (F.col("item_id") == ""),
        "bad_price": not_finite(F.col("price")),
        "bad_base_price": not_finite(F.col("base_price")),
        "bad_stars": F.isnan(F.col("rating.stars")),
        "bad_review_count": not_finite(total) | (total != F.floor(total)),
        "no_image": ~F.col("has_image"),
        "no_image_src": F.col("has_image") & F.col("image_url").isNull(),
        "empty_title": F.col("title") == "",
    }
    anomalies = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]),
        lambda x: x.isNotNull(),
    )
    return _records_with_image_flag(cards).select(*CARD_KEY, F.explode(anomalies).alias("anomaly"))
