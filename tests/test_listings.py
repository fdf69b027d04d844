"""Offers, broken-off crawls and refresh lags on small built captures. All shop values are made up for the tests."""

from datetime import datetime, timedelta

from pages import EMPTY_PAGE, capture, captures_df, card_html, page_html
from shelftrack.operators import extract as ex
from shelftrack.operators import listings
from shelftrack.plans.crawl import CrawlAnalysis
from shelftrack.schemas import RUNS

START = datetime(2024, 6, 10)


def _page(*cards):
    return page_html([card_html(item, f"t{item}", price, product_id=product) for item, price, product in cards])


def test_best_offers(spark):
    first = _page(("1", "100", "P"), ("2", "90", "P"), ("3", "90", "P"), ("4", "0", "P"), ("5", "5", ""), ("6", "x", "Q"))
    second = _page(("2", "95", "P"), ("7", "12", "R"))  # item 2 is listed again, dearer
    rows = [capture(1, 1, 1, 1, body=first), capture(1, 1, 1, 1, body=first), capture(1, 1, 2, 1, body=second), capture(1, 1, 3, 1, body=EMPTY_PAGE),
            capture(1, 2, 2, 1, body=_page(("9", "1", "P")))]  # never reached
    cards = CrawlAnalysis.of(captures_df(spark, rows)).accepted_cards()
    got = {r.product_id: r for r in listings.product_best_offers(ex.card_records(cards)).collect()}
    assert set(got) == {"P", "R"}
    p = got["P"]
    assert (p.n_offers, p.item_id, p.vendor_item_id, p.title, p.url, p.price, p.highest_price) == (3, "3", "300", "t3", "/products/3", 90.0, 100.0)


def test_cut_short_crawls(spark):
    def crawl(run, *items, status=200):
        page = _page(*[(i, "1", "P") for i in items]) if items else EMPTY_PAGE
        return [capture(run, 1, 1, 1, body=page), capture(run, 1, 2, 1, status=status, body=EMPTY_PAGE)]

    rows = crawl(1, "a", "b", "c") + crawl(2) + crawl(3, "a", "d") + crawl(4, "x", status=500) + crawl(5, "a") + crawl(6, "a")
    # Run 5 started before run 3; run 6 isn't in the runs table.
    runs = spark.createDataFrame([(n, START + timedelta(days=2.5 if n == 5 else n), None) for n in (1, 2, 3, 4, 5)], RUNS)
    analysis = CrawlAnalysis.of(captures_df(spark, rows))
    got = listings.cut_short_crawls(analysis.ends(), analysis.accepted_cards(), runs)
    assert sorted(tuple(r) for r in got.drop("lost_share").collect()) == [
        (1, 1, 2, 3, None, None, None), (2, 1, 1, 0, 1, 3, 3), (3, 1, 2, 2, 5, 1, 0), (5, 1, 2, 1, 1, 3, 2)]
    assert {r.run_id: r.lost_share for r in got.collect()} == {1: None, 2: 1.0, 3: 0.0, 5: 2 / 3}
