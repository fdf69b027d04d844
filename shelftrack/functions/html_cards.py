"""Find product cards in one listing page body.

This is the only per-row Python in the engine. It runs inside an Arrow batch
function (see :func:`shelftrack.operators.extract.parse_captures`) and turns
one page body into a list of raw cards; every conversion of the raw texts is
done afterwards by native Spark expressions. Page bodies are most of the data,
so the scanner tokenizes with a few compiled patterns, reads only the attributes
it needs and remembers no more than the tag name of an open element, unless its
class says that it is a card or holds a part of one.

A card is any element whose class attribute holds the whole token
``baby-product-link``. Within a card the scanner collects the concatenated
descendant text of the elements carrying the class tokens of the fields
below, the card's own link and id attributes, and the ``src`` of each ``img``
that is a direct child of an element with class token ``image``. Comments and
the contents of elements that hold only text, such as ``script``, ``style`` and ``textarea``,
never yield cards. Entities in text and attribute values are decoded.

The scanner does no HTML5 tree repair; it keeps its own element stack: void
elements are never opened, an end tag closes every element opened after its
match, and an end tag without a match is ignored. A few HTML
rules for unclosed elements are applied (a new ``li``, ``dt``/``dd``, ``p`` or
``a`` closes an earlier open one); other misnested markup may be read
differently from a browser.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from html import unescape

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

_P, _LI, _DT_DD, _A = frozenset({"p"}), frozenset({"li"}), frozenset({"dt", "dd"}), frozenset({"a"})

# By the tag that starts: which open elements it closes, and the elements beyond which none is closed.
_IMPLIED_CLOSES = {tag: [(_P, _P_SCOPE_BOUNDARY)] for tag in _CLOSES_P} | {"a": [(_A, frozenset())]}
_IMPLIED_CLOSES["li"].append((_LI, _LIST_ITEM_BOUNDARY))
_IMPLIED_CLOSES["dt"].append((_DT_DD, _LIST_ITEM_BOUNDARY))
_IMPLIED_CLOSES["dd"].append((_DT_DD, _LIST_ITEM_BOUNDARY))

_ASCII_WS = re.compile(r"[ \t\n\f\r]+")
_KNOWN_CLASSES = frozenset({CARD_CLASS, IMAGE_CLASS, *FIELD_CLASSES})
_NO_CLASSES: frozenset[str] = frozenset()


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
    """An open element with a known class; ``depth`` is its place among all open elements."""

    __slots__ = ("depth", "classes", "card", "buffers")

    def __init__(self, depth: int, classes: frozenset[str]):
        self.depth = depth
        self.classes = classes
        self.card: _Card | None = None
        self.buffers: list[list[str]] = []


_MARKUP = re.compile(
    r"""
      <!--(?:-?>|.*?(?:--!?>|\Z))                          # comment, also one closed at once
    | </(?![a-zA-Z])[^>]*>                                # an end tag without a name counts as a comment
    | <![^>]*>                                            # declaration
    | <\?[^>]*>                                           # processing instruction
    | </(?P<end>[a-zA-Z][^\s/>]*)[^>]*>                    # end tag
    | <(?P<start>[a-zA-Z][^\s/>]*+)                        # start tag, most often with its class first;
        (?:\s++class="(?P<classes>[^"&]*+)")?+
        (?P<attrs>(?:[\s/]++|[^\s/>][^\s/>=]*+             # attribute names,
        (?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|(?=>))|(?!\s*+=)))*+)>  # and after "=" a value, where quotes count
        (?:(?P<text>[^<]*+)</(?P=start)>)?+                # and the whole element, if it holds only text
    | <(?P<unended>/?[a-zA-Z]|[!?])                        # only a missing ">" keeps it from being one of the above
    """,
    re.S | re.X,
)
_ATTR = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*)))?""")
# Elements whose content is text only, and whether entities are decoded in it.
_RAW_TEXT = {"script": False, "style": False, "xmp": False, "iframe": False, "noembed": False, "noframes": False,
             "textarea": True, "title": True}


def _attributes(raw: str) -> dict[str, str]:
    """Attribute values by lower-cased name (first occurrence wins; no value gives '')."""
    out: dict[str, str] = {}
    for name, quoted, single_quoted, bare in _ATTR.findall(raw):
        out.setdefault(name.lower(), unescape(quoted or single_quoted or bare))
    return out


def _attribute(raw: str, wanted: str) -> str | None:
    """The value that :func:`_attributes` gives for one name; later attributes are not read."""
    for m in _ATTR.finditer(raw):
        if m[1].lower() == wanted:
            return unescape(m[2] or m[3] or m[4] or "")
    return None


def _known_classes(value: str | None, raw: str) -> frozenset[str]:
    """Known tokens of an element's class attribute, whose ``value`` is None unless it stood first."""
    if value is None:
        if "class" not in raw and "CLASS" not in raw.upper():
            return _NO_CLASSES
        value = _attribute(raw, "class") or ""
    return _KNOWN_CLASSES.intersection(_ASCII_WS.split(value))


class CardScanner:
    """Collects the raw cards of one page body in a single left-to-right scan."""

    def __init__(self) -> None:
        self.tags: list[str] = []  # of all open elements
        self.known: list[_Element] = []  # the open elements with a known class
        self.cards: list[_Card] = []
        self._active: list[list[str]] = []

    # -- open elements -------------------------------------------------
    def _pop_to(self, depth: int) -> None:
        del self.tags[depth:]
        if self.known and self.known[-1].depth >= depth:
            while self.known and self.known[-1].depth >= depth:
                self.known.pop()
            self._active = [b for e in self.known for b in e.buffers]

    def _close_nearest(self, tags: Collection[str], boundary: Collection[str]) -> None:
        for depth in range(len(self.tags) - 1, -1, -1):
            tag = self.tags[depth]
            if tag in tags:
                self._pop_to(depth)
                return
            if tag in boundary:
                return

    # -- tokens --------------------------------------------------------
    def start(self, tag: str, class_value: str | None, raw_attrs: str) -> None:
        if tag == "img":
            self._image(raw_attrs)
        if tag in VOID_ELEMENTS:
            return
        for closed, boundary in _IMPLIED_CLOSES.get(tag, ()):
            if not closed.isdisjoint(self.tags):
                self._close_nearest(closed, boundary)
        classes = _known_classes(class_value, raw_attrs)
        if classes:
            self._open_known(_Element(len(self.tags), classes), raw_attrs)
        self.tags.append(tag)

    def _open_known(self, el: _Element, raw_attrs: str) -> None:
        for field in [FIELD_CLASSES[token] for token in el.classes if token in FIELD_CLASSES]:
            for holder in self.known:
                if holder.card is not None:
                    buf: list[str] = []
                    holder.card.buffers[field].append(buf)
                    el.buffers.append(buf)
        if CARD_CLASS in el.classes:
            el.card = _Card(_attributes(raw_attrs))
            self.cards.append(el.card)
        self.known.append(el)
        self._active.extend(el.buffers)

    def end(self, tag: str) -> None:
        self._close_nearest((tag,), ())

    def text(self, data: str, decode: bool = True) -> None:
        if self._active and data:
            if decode and "&" in data:
                data = unescape(data)
            for buf in self._active:
                buf.append(data)

    def _image(self, raw_attrs: str) -> None:
        if not self.known:
            return
        parent = self.known[-1]
        if parent.depth != len(self.tags) - 1 or IMAGE_CLASS not in parent.classes:
            return
        # The image element must lie inside the card, so the card is a
        # strict ancestor of the img's parent.
        holders = [el.card for el in self.known[:-1] if el.card is not None]
        if holders:
            src = _attribute(raw_attrs, "src")
            for card in holders:
                card.image_srcs.append(src)

    def feed(self, doc: str) -> None:
        pos = 0
        while m := _MARKUP.search(doc, pos):
            if self._active:
                self.text(doc[pos:m.start()])
            pos = m.end()
            end, start, classes, attrs, text, unended = m.groups()
            if end:
                self.end(end.lower())
            elif start:
                tag = start.lower()
                self.start(tag, classes, attrs)
                if tag in _RAW_TEXT:
                    pos = m.end("attrs") + 1
                    close = re.compile(rf"</{tag}[\s/>]", re.I).search(doc, pos)
                    stop = close.start() if close else len(doc)
                    self.text(doc[pos:stop], decode=_RAW_TEXT[tag])
                    if close is None:
                        return
                    pos = doc.find(">", close.start())
                    pos = len(doc) if pos < 0 else pos + 1
                    self.end(tag)
                elif text is not None:
                    self.text(text)
                    self.end(tag)
            elif unended:
                return  # the rest of the page belongs to it
        self.text(doc[pos:])


def scan_cards(html: str | None) -> list[dict]:
    """Raw cards of one page body, in document order; no cards for NULL."""
    if html is None:
        return []
    scanner = CardScanner()
    scanner.feed(html)
    return [card.record() for card in scanner.cards]
