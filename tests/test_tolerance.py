"""Odd markup, numbers, times and captures give defined results instead of failures. All pages are made up."""

import os
import time
from datetime import datetime

from pyspark.sql import functions as F

from shelftrack.functions.html_cards import scan_cards
from shelftrack.functions.text import js_number, js_trim, wall_clock
from shelftrack.operators.history import next_price_forecast

CARD = '<a class="baby-product-link" data-item-id="7"><dl><dt class="image">{}</dt><div class="name">{}</div></dl></a>'


def test_stray_quote_keeps_the_image():
    (card,) = scan_cards(CARD.format('<img src="a.jpg" alt="TV 55" wide">', "TV"))
    assert card["image_srcs"] == ["a.jpg"] and card["item_id"] == "7"


def test_markup_inside_an_attribute_is_no_card():
    assert scan_cards("""<div data-tpl='<a class="baby-product-link">'></div>""") == []


def test_class_is_read_from_its_own_attribute():
    (card,) = scan_cards(CARD.format("", '<i title="x class=name y">A</i>'))
    assert card["name" if "name" in card else "title_text"] == "A"


def test_unclosed_quotes_take_time_in_proportion():
    start = time.perf_counter()
    scan_cards('<a href="' * 30_000)
    scan_cards("<a href='x' b=\"" * 30_001)
    assert time.perf_counter() - start < 2


def test_numbers_never_fail(spark):
    texts = ["0x" + "F" * 18, "0x10", "0b" + "1" * 70, "12\u0085", "1e400", "0o17"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.n for r in rows.orderBy("i").select(js_number(F.col("t")).alias("n")).collect()]
    assert got[:3] == [float(16**18 - 1), 16.0, float(2**70 - 1)] and got[3] != got[3] and got[5] == 15.0
    assert rows.select(js_trim(F.lit("a \u0085")).alias("x")).first().x == "a \u0085"


def test_times_do_not_shift_with_the_machines_zone(spark):
    before = os.environ.get("TZ")
    try:
        for zone in ("Asia/Seoul", "UTC"):
            os.environ["TZ"] = zone
            time.tzset()
            shown = spark.range(1).select(wall_clock(datetime(2024, 6, 10, 0, 1, 2, 3)).cast("string").alias("t")).first().t
            assert shown == "2024-06-10 00:01:02.000003"
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_forecast_follows_a_line(spark):
    rows = [("a", 10.0 + 2 * k, datetime(2024, 5, 1), 1000 + k) for k in range(8)] + [("b", 5.0, datetime(2024, 5, 1), 1003)]
    history = spark.createDataFrame(rows, "item_id string, price double, written_at timestamp_ntz, snapshot_run_id long")
    got = {r.item_id: r for r in next_price_forecast(history).collect()}
    assert abs(got["a"].forecast_price - 26) < 1e-9 and got["a"].n_points == 8 and got["b"].forecast_price == 5
