"""Card scanner built on the standard library HTML parser, kept as a reference.

The engine's own scanner tokenizes pages itself for speed; the tests check
that both find the same cards in every captured page.

Find product cards in one listing page body.

This is the only per-row Python in the engine. It runs inside an Arrow batch
function (see :func:`shelftrack.operators.extract.parse_captures`) and turns
one page body into a list of raw cards; every conversion of the raw texts is
done afterwards by native Spark expressions.

A card is any element whose class attribute holds the whole token
``baby-product-link``. Within a card the scanner collects the concatenated
descendant text of the elements carrying the class tokens of the fields
below, the card's own link and id attributes, and the ``src`` of each ``img``
that is a direct child of an element with class token ``image``. Comments and
the contents of ``script`` and ``style`` never yield cards (the standard
library parser treats them as opaque). Entities in text and attribute values
are decoded.

The standard library parser does no tree repair, so the scanner keeps its own
element stack: void elements are never opened, an end tag closes every element
opened after its match, and an end tag without a match is ignored. A few HTML
rules for unclosed elements are applied (a new ``li``, ``dt``/``dd``, ``p`` or
``a`` closes an earlier open one); other misnested markup may be read
differently from a browser.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

CARD_CLASS = "baby-product-link"
IMAGE_CLASS = "image"

# Class token of each text field inside a card, and the field it fills.
FIELD_CLASSES = {
    "name": "title_text",
    "base-price": "base_price_text",
    "price-value": "price_text",
    "rating": "stars_text",
    "rating-total-count": "total_text",
}
TEXT_FIELDS = tuple(FIELD_CLASSES.values())

# Card attributes copied unchanged, and the field each one fills.
CARD_ATTRIBUTES = {
    "href": "href",
    "data-item-id": "item_id",
    "data-product-id": "product_id",
    "data-vendor-item-id": "vendor_item_id",
}

# HTML void elements: they have no content and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Elements whose start closes an open p element.
_CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p plaintext pre "
    "section summary table ul xmp dd dt".split()
)
# Elements that bound the search for an open li, dt or dd (HTML "special" elements,
# except address, div and p).
_LIST_ITEM_BOUNDARY = frozenset(
    "applet area article aside base basefont bgsound blockquote body br button caption center col "
    "colgroup details dir dl embed fieldset figcaption figure footer form frame frameset h1 h2 h3 h4 "
    "h5 h6 head header hgroup hr html iframe img input keygen link listing main marquee menu meta "
    "nav noembed noframes noscript object ol param plaintext pre script section select source style "
    "summary table tbody td template textarea tfoot th thead title tr track ul wbr xmp".split()
)
_P_SCOPE_BOUNDARY = frozenset("applet button caption html marquee object table td template th".split())

_ASCII_WS = re.compile(r"[ \t\n\f\r]+")


def class_tokens(value: str | None) -> frozenset[str]:
    if not value:
        return frozenset()
    return frozenset(t for t in _ASCII_WS.split(value) if t)


class _Card:
    __slots__ = ("attrs", "buffers", "image_srcs")

    def __init__(self, attrs: dict[str, str | None]):
        self.attrs = attrs
        self.buffers: dict[str, list[list[str]]] = {f: [] for f in TEXT_FIELDS}
        self.image_srcs: list[str | None] = []

    def record(self) -> dict:
        out = {f: "".join("".join(b) for b in self.buffers[f]) for f in TEXT_FIELDS}
        for attr, field in CARD_ATTRIBUTES.items():
            out[field] = self.attrs.get(attr)
        out["image_srcs"] = list(self.image_srcs)
        return out


class _Element:
    __slots__ = ("tag", "classes", "card", "buffers")

    def __init__(self, tag: str, classes: frozenset[str]):
        self.tag = tag
        self.classes = classes
        self.card: _Card | None = None
        self.buffers: list[list[str]] = []


class CardScanner(HTMLParser):
    """Streaming scanner that collects the raw cards of one page body."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = []
        self.cards: list[_Card] = []
        self._active: list[list[str]] = []

    # -- element stack -------------------------------------------------
    def _refresh_active(self) -> None:
        self._active = [b for e in self.stack for b in e.buffers]

    def _pop_to(self, index: int) -> None:
        del self.stack[index:]
        self._refresh_active()

    def _close_nearest(self, tags: frozenset[str], boundary: frozenset[str]) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i].tag
            if tag in tags:
                self._pop_to(i)
                return
            if tag in boundary:
                return

    def _implicit_closes(self, tag: str) -> None:
        if tag in _CLOSES_P:
            self._close_nearest(frozenset({"p"}), _P_SCOPE_BOUNDARY)
        if tag == "li":
            self._close_nearest(frozenset({"li"}), _LIST_ITEM_BOUNDARY)
        elif tag in ("dt", "dd"):
            self._close_nearest(frozenset({"dt", "dd"}), _LIST_ITEM_BOUNDARY)
        elif tag == "a":
            self._close_nearest(frozenset({"a"}), frozenset())

    # -- parser callbacks ----------------------------------------------
    def handle_starttag(self, tag, attrs):
        first: dict[str, str | None] = {}
        for name, value in attrs:
            if name not in first:
                first[name] = "" if value is None else value
        if tag == "img":
            self._image(first)
        if tag in VOID_ELEMENTS:
            return
        self._implicit_closes(tag)
        el = _Element(tag, class_tokens(first.get("class")))
        open_cards = [e.card for e in self.stack if e.card is not None]
        for token, field in FIELD_CLASSES.items():
            if token in el.classes:
                for card in open_cards:
                    buf: list[str] = []
                    card.buffers[field].append(buf)
                    el.buffers.append(buf)
        if CARD_CLASS in el.classes:
            el.card = _Card(first)
            self.cards.append(el.card)
        self.stack.append(el)
        if el.buffers:
            self._active.extend(el.buffers)

    def handle_startendtag(self, tag, attrs):
        # A self-closing start tag on a non-void element still opens it in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return

    def handle_data(self, data):
        for buf in self._active:
            buf.append(data)

    def _image(self, attrs: dict[str, str | None]) -> None:
        if not self.stack or IMAGE_CLASS not in self.stack[-1].classes:
            return
        src = attrs.get("src")
        # The image element must lie inside the card, so the card is a
        # strict ancestor of the img's parent.
        for el in self.stack[:-1]:
            if el.card is not None:
                el.card.image_srcs.append(src)


def scan_cards(html: str | None) -> list[dict]:
    """Raw cards of one page body, in document order; no cards for NULL."""
    if html is None:
        return []
    scanner = CardScanner()
    scanner.feed(html)
    scanner.close()
    return [card.record() for card in scanner.cards]
