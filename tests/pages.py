"""Listing pages rendered from known card values, for round-trip tests.

All shop values here are made up for the tests.
"""

from __future__ import annotations

import html
from datetime import datetime

from shelftrack.schemas import PAGE_CAPTURES


def card_html(item_id: str | None, title: str, price: str, base: str | None = None, stars: str | None = "4.5",
              count: str | None = "(321)", image: str | None = "//img.example.com/x.jpg", image_kind: str = "direct",
              product_id: str | None = None) -> str:
    ids = ""
    if item_id is not None:
        ids += f' data-item-id="{html.escape(item_id)}"'
        ids += f' data-product-id="{html.escape(product_id if product_id is not None else item_id + "0")}"'
        ids += f' data-vendor-item-id="{html.escape(item_id)}00"'
    if image_kind == "direct":
        img = f'<div class="image"><img src="{image}"></div>' if image is not None else '<div class="image"><img></div>'
    elif image_kind == "nested":
        img = f'<div class="image"><span><img src="{image}"></span></div>'
    else:
        img = ""
    parts = [f'<li><a class="baby-product-link" href="/products/{item_id}"{ids}>', img,
             f'<div class="name">{html.escape(title)}</div>']
    if base is not None:
        parts.append(f'<del class="base-price">{base}</del>')
    parts.append(f'<strong class="price-value">{price}</strong>')
    if stars is not None:
        parts.append(f'<em class="rating">{stars}</em>')
    if count is not None:
        parts.append(f'<span class="rating-total-count">{count}</span>')
    parts.append("</a></li>")
    return "".join(parts)


def page_html(cards: list[str], extra: str = "") -> str:
    return ("<!DOCTYPE html><html><head><script>var x = '<a class=\"baby-product-link\">';</script></head><body>"
            "<!-- <a class=\"baby-product-link\" data-item-id=\"42\"></a> -->"
            f"<ul>{''.join(cards)}</ul>{extra}</body></html>")


EMPTY_PAGE = "<html><body><div class=\"no-result\"><p>no results</p></div></body></html>"


def capture(run_id, category_idx, page, attempt, status=200, body=None, fetched_at=None, url=None, error=None):
    return (run_id, category_idx, page, attempt, url or f"https://shop.example/{category_idx}?page={page}", status,
            error, body, fetched_at or datetime(2024, 6, 10, 0, 0, page * 10 + attempt))


def captures_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_CAPTURES)
