"""Declared schemas of every table the engine reads or writes.

Schemas are never inferred: every read goes through one of these
``StructType``s, so a file with a drifted type fails loudly instead of
silently changing a column's meaning.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Category work status values.
PENDING = 0
RUNNING = 1
DONE = 2
ERROR = 3

CATEGORIES = T.StructType(
    [
        T.StructField("category_idx", T.LongType()),
        T.StructField("category_code", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

CAPTURE_KEY = ["run_id", "category_idx", "page", "attempt"]

PAGE_CAPTURES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("category_idx", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error_name", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# Raw texts and attributes of one product card, as found in a page body.
RAW_CARD = T.StructType(
    [
        T.StructField("title_text", T.StringType()),
        T.StructField("base_price_text", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("href", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("vendor_item_id", T.StringType()),
        T.StructField("image_srcs", T.ArrayType(T.StringType())),
        T.StructField("stars_text", T.StringType()),
        T.StructField("total_text", T.StringType()),
    ]
)

CARD_IDS = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("vendor_item_id", T.StringType()),
    ]
)

CARD_RATING = T.StructType(
    [
        T.StructField("stars", T.DoubleType()),
        T.StructField("total", T.DoubleType()),
    ]
)

STAGING = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("idx", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("category_code", T.LongType()),
        T.StructField("category", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("main_content", T.StringType()),
        T.StructField("sub_content", T.StringType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("review_star", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("reward_url", T.StringType()),
    ]
)

CATALOG = T.StructType(
    STAGING.fields + [T.StructField("written_at", T.TimestampNTZType())]
)

PRICE_HISTORY = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("snapshot_run_id", T.LongType()),
    ]
)

RUN_EVENTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("category_idx", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

STAGING_COLUMNS = STAGING.fieldNames()
CATALOG_COLUMNS = CATALOG.fieldNames()

# One document of the price chart export.
PRICE_CHART = (
    "item_id string, category_code long, title string, image_url string, price double, lowest_price double, "
    "highest_price double, points array<struct<written_at: timestamp_ntz, price: double>>"
)

TABLE_SCHEMAS = {
    "categories": CATEGORIES,
    "runs": RUNS,
    "page_captures": PAGE_CAPTURES,
    "staging": STAGING,
    "catalog_current": CATALOG,
    "price_history": PRICE_HISTORY,
    "history_archive": PRICE_HISTORY,
}
