"""Card extraction: round trip from rendered pages and the odd cases of the page rules."""

import math
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pages import EMPTY_PAGE, capture, captures_df, card_html, page_html
from shelftrack.functions import html_cards
from shelftrack.functions.html_cards import scan_cards
from shelftrack.functions.text import js_number, js_trim
from shelftrack.operators import extract as ex


def test_fixture_card_values(spark):
    # A made-up card with entities, padding and separators.
    body = """<li><a class="baby-product-link" href="/products/70?itemId=7"
       data-item-id="7" data-product-id="70" data-vendor-item-id="700">
      <div class="image"><img src="//img.example.com/7.jpg"></div>
      <div class="name">
        사과 &amp; 배 1kg
      </div>
      <del class="base-price"> 15,000 </del>
      <strong class="price-value">12,900</strong>
      <em class="rating">4.5</em>
      <span class="rating-total-count">(321)</span></a></li>"""
    df = captures_df(spark, [capture(1, 1, 1, 1, body=body)])
    rec = ex.card_records(ex.extract_cards(df)).collect()
    assert len(rec) == 1
    r = rec[0]
    assert r.title == "사과 & 배 1kg"
    assert (r.base_price, r.price) == (15000.0, 12900.0)
    assert r.url == "/products/70?itemId=7"
    assert tuple(r.ids) == ("7", "70", "700")
    assert r.image_url == "//img.example.com/7.jpg"
    assert (r.rating.stars, r.rating.total) == (4.5, 321.0)


def test_round_trip_many_cards(spark):
    known = [
        ("1001", "Plain item", "1,000", "1,200", "4.0", "(12)"),
        ("1002", "   Padded\t title　 ", "2,500", None, "3.5", "(1,234)"),
        ("1003", "Emoji 🍎 & <b>", "99", "100", None, None),
        ("01004", "", "0x10", None, "5", "(7)"),
        (" 1005 ", "Double  space", "12원", None, "4.5", "(3)"),
    ]
    cards = [card_html(i, t, p, b, s, c) for i, t, p, b, s, c in known]
    df = captures_df(spark, [capture(1, 1, 1, 1, body=page_html(cards)), capture(1, 1, 1, 1, body=page_html(cards))])
    recs = ex.card_records(ex.extract_cards(df)).orderBy("pos").collect()
    assert [r.pos for r in recs] == [0, 1, 2, 3, 4]
    assert [r.ids.item_id for r in recs] == [k[0] for k in known]
    assert [r.title for r in recs] == ["Plain item", "Padded\t title", "Emoji 🍎 & <b>", "", "Double  space"]
    assert [r.price for r in recs][:4] == [1000.0, 2500.0, 99.0, 16.0]
    assert math.isnan(recs[4].price)
    assert [r.base_price for r in recs] == [1200.0, 0.0, 100.0, 0.0, 0.0]
    assert recs[0].rating.total == 12.0 and math.isnan(recs[1].rating.total)
    assert recs[2].rating.stars == 0.0 and recs[2].rating.total == 0.0


def test_decoys_and_token_matching():
    body = (
        '<a class="x baby-product-link" data-item-id="1"><b class="price-value">1,000</b>'
        '<b class="price-value">900</b><div class="image"><img src="a.jpg"></div></a>'
        '<a class="baby-product-link-2" data-item-id="2">ad</a>'
        '<!-- <a class="baby-product-link" data-item-id="3"></a> -->'
        '<script>"<a class=\\"baby-product-link\\">"</script>'
        '<style>.baby-product-link{}</style>'
        '<a class="baby-product-link" data-item-id><span class="image"><img></span>'
        '<div class="ratingx">9</div><div class="rating">4</div></a>'
    )
    cards = scan_cards(body)
    assert [c["item_id"] for c in cards] == ["1", ""]
    assert cards[0]["price_text"] == "1,000900"
    assert cards[0]["image_srcs"] == ["a.jpg"]
    assert cards[1]["image_srcs"] == [None]
    assert cards[1]["stars_text"] == "4"
    assert cards[1]["href"] is None


@pytest.mark.parametrize("comment", ["<!-->", "<!--->", "<!-- x --!>", "<!---->", "<!-- a > b -->", "<!-- <!-- -->", "</ x>", "</>", "<?x>"])
def test_cards_after_comments(comment):
    cards = scan_cards(card_html("1", "before", "1") + comment + card_html("2", "after", "2"))
    assert [c["item_id"] for c in cards] == ["1", "2"]


def test_text_elements_hold_no_cards():
    card = card_html("1", "t", "1")
    for tag in ("textarea", "title", "script", "style", "iframe", "noembed"):
        assert [c["item_id"] for c in scan_cards(f"<{tag}>{card}</{tag}>{card_html('2', 't', '1')}")] == ["2"]
    # Text of a title inside a card counts, with its entities decoded.
    titled = '<a class="baby-product-link"><b class="name">a <title>&lt;b class="name"&gt; &amp; c</title></b></a>'
    assert scan_cards(titled)[0]["title_text"] == 'a <b class="name"> & c'


def test_copies_are_dropped_without_sorting_cards(spark):
    page = page_html([card_html("1", "a", "1"), card_html("2", "b", "2")])
    rows = [capture(1, 1, 1, 1, body=page)] * 3 + [capture(1, 1, 2, 1, body=page), capture(1, 1, 3, 1, body=None)]
    cards = ex.extract_cards(captures_df(spark, rows).repartition(4))
    assert sorted((c.page, c.pos) for c in cards.collect()) == [(1, 0), (1, 1), (2, 0), (2, 1)]
    plan = cards._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "SortAggregate" not in plan


def test_places_that_would_share_an_idx_fail(spark):
    place = spark.createDataFrame([(3, 12, 999)], "category_idx long, page int, pos int")
    assert place.select(ex.sighting_idx()).first()[0] == 3_000_012_999
    with pytest.raises(Exception, match="no row order"):
        place.withColumn("pos", F.lit(1000)).select(ex.sighting_idx()).collect()


def test_only_cards_have_all_their_attributes_read(monkeypatch):
    """A page has many more elements than cards, and most of their attributes say nothing about a card."""
    read, every = [], html_cards._attributes
    monkeypatch.setattr(html_cards, "_attributes", lambda raw: read.append(raw) or every(raw))
    assert len(scan_cards(page_html([card_html("1", "a", "1"), card_html("2", "b", "2")]))) == 2
    assert len(read) == 2


@pytest.mark.parametrize("element,title", [
    ('<i title="x" class="name">A</i>', "A"),
    ('<i class="n&#97;me">A</i>', "A"),
    ('<i class="x" class="name">A</i>', ""),
    ('<I CLASS="name">A</I>B', "A"),
    ('<i class="name">A</I>B', "A"),
    ('<i class="name">A</i >B', "A"),
    ('<i class="name">A &lt; B < C &amp</i>', "A < B < C &"),
    ('<i class="name">A<b>B</i>C</b>', "AB"),
    ('<p class="name">A<p>B', "A"),
    ('<br class="name">A</br>', ""),
    ('<i class="name">A<b', "A"),
])
def test_class_and_end_of_an_element_however_written(element, title):
    # All markup here is made up for the test.
    (card,) = scan_cards(f'<div class="baby-product-link" data-item-id="1">{element}')
    assert card["title_text"] == title and card["item_id"] == "1"


def test_nested_image_does_not_count():
    cards = scan_cards(card_html("7", "t", "1", image_kind="nested") + card_html("8", "t", "1", image_kind="none"))
    assert [c["image_srcs"] for c in cards] == [[], []]


def test_no_cards_and_null_body(spark):
    df = captures_df(spark, [capture(1, 1, 1, 1, body=EMPTY_PAGE), capture(1, 1, 2, 1, status=None, body=None)])
    assert ex.extract_cards(df).count() == 0


@pytest.mark.parametrize(
    "text,expected",
    [("12,900", 12900.0), ("", 0.0), ("1e3", 1000.0), (".5", 0.5), ("0x10", 16.0), ("0b101", 5.0),
     ("0O17", 15.0), ("-Infinity", float("-inf")), ("  7  ", 7.0), ("1.", 1.0), ("+3", 3.0)],
)
def test_number_rules(spark, text, expected):
    v = spark.range(1).select(js_number(F.translate(js_trim(F.lit(text)), ",", "")).alias("v")).first().v
    assert v == expected


@pytest.mark.parametrize("text", ["12원", "1d", "inf", "-0x10", "1e", ".", "1,2.3.4", "0x"])
def test_number_rules_nan(spark, text):
    v = spark.range(1).select(js_number(F.lit(text)).alias("v")).first().v
    assert math.isnan(v)


def test_trim_rules(spark):
    s = "\n\t 　 ﻿ a  b  \x0b\x0c\r"
    assert spark.range(1).select(js_trim(F.lit(s)).alias("v")).first().v == "a  b"


def test_staging_rows_convert_and_order(spark):
    cats = spark.createDataFrame([(3, 300, "c", 0, None)], "category_idx long, category_code long, name string, "
                                 "status int, updated_at timestamp_ntz")
    cards = [card_html("1", "a", "1,000", count="(1,234)"), card_html(None, "b", "inf", stars="x")]
    df = captures_df(spark, [capture(5, 3, 2, 1, body=page_html(cards))])
    rows = ex.staging_rows(ex.card_records(ex.extract_cards(df)), cats).orderBy("idx").collect()
    assert [r.idx for r in rows] == [3_000_002_000, 3_000_002_001]
    assert rows[0].category_code == rows[0].category == 300
    assert rows[0].review_count is None and rows[0].price == 1000.0
    assert rows[1].item_id is None and rows[1].price is None and rows[1].review_star is None


def test_scanner_agrees_with_standard_parser_on_odd_pages(odd):
    import duckdb

    from reference_scanner import scan_cards as reference

    bodies = duckdb.sql(
        f"SELECT html FROM read_parquet('{odd}/page_captures.parquet') WHERE html IS NOT NULL"
    ).fetchall()
    assert bodies
    for (body,) in bodies:
        assert scan_cards(body) == reference(body)


def test_memory_of_a_parse_does_not_grow_with_the_batch():
    """Spark hands over thousands of pages at once; only a few at a time may become Python objects."""
    body = page_html([card_html(str(i), f"item {i}", "1,000") for i in range(20)])

    def most_held(n_pages: int) -> int:
        rows = [dict.fromkeys(ex._KEEP) | {"html": body, "page": n} for n in range(n_pages)]
        kinds = [(name, pa.string() if name == "html" else pa.int64()) for name in rows[0]]
        batch = pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
        del rows
        pages = []
        tracemalloc.start()
        for parsed in ex._scan_batches(True)([batch]):
            assert set(parsed["n_cards"].to_pylist()) == {20}
            pages += parsed["page"].to_pylist()
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert pages == list(range(n_pages))
        return most

    most_held(1)  # fills caches
    assert most_held(640) < 2 * most_held(64)
