"""Pack sizes in made-up titles."""

from datetime import datetime

import pytest

from shelftrack.operators.unit_prices import unit_price_comparison
from shelftrack.schemas import CATALOG

SIZES = {
    "Rice 1.5 kg": ("g", 1500.0), "물 2L x 6": ("ml", 12000.0), "Oil 1,000ML×2개": ("ml", 2000.0), "Tea 20g*10": ("g", 200.0),
    "A12 g then 30 g": ("g", 30.0), "500gr, 40g": ("g", 40.0), "1.2.3g 7 g": ("g", 7.0), "쌀10kg": ("g", 10000.0), "5 g x 1.5": ("g", 5.0),
    "no size": None, "0 g": None, "3 kgx": None, "": None,
}


def test_sizes(spark):
    def row(i, title, code=7, price=100.0):
        return 1, i, str(i), code, code, title, None, None, 0.0, price, None, None, None, None, datetime(2024, 1, 1)

    rows = [row(i, title) for i, title in enumerate(SIZES)]
    rows += [row(90, "10 g", None, 50.0), row(91, "10 g", None, 40.0), row(92, "10 g", 7, None), row(93, "10 g", 7, 0.0)]
    got = {int(r.item_id): r for r in unit_price_comparison(spark.createDataFrame(rows, CATALOG)).collect()}
    want = {i: size for i, size in enumerate(SIZES.values()) if size} | {90: ("g", 10.0), 91: ("g", 10.0)}
    assert {i: (r.measure, r.amount) for i, r in got.items()} == want
    assert got[90].category_lowest == got[91].unit_price == 400.0
    assert got[0].category_lowest == pytest.approx(100.0 * 100 / 10000) and got[1].category_lowest == pytest.approx(100.0 * 100 / 12000)
