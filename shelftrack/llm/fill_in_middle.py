"""Fill-in-the-middle training texts: documents whose middle part stands last.

A document is cut into a prefix, a middle and a suffix at two random places
between its units (a run of Latin letters, or any other single character), and
the parts are written after marks in one of two orders::

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle
    plain the document as it is

The cuts are given as numbers of units but needed as numbers of code points. Each
slice of documents has an indexable skip list for that: every node of its lanes
carries how many units and how many code points it spans. A search goes along a
lane as long as the rank allows, then down to the next. The lanes are perfect,
one node over every ``FAN`` nodes below it, so all cuts of a slice go down together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelftrack.llm.arrays import TextSlice
from shelftrack.llm.text_columns import from_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
FAN = 16
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True

Lanes = list[tuple[np.ndarray, np.ndarray]]


def unit_starts(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which the units of a slice of texts begin, and which bytes begin a code point."""
    leads = (part.data & 0xC0) != 0x80
    letter = _IS_LETTER[part.data]
    begins = leads.copy()
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[part.offsets[:-1][np.diff(part.offsets) > 0]] = True
    return np.flatnonzero(begins), leads


def build_lanes(widths: np.ndarray) -> Lanes:
    """Lanes of the skip list from the top one down: the units and the code points that each node spans."""
    lanes = [(np.ones(len(widths), np.int64), widths)]
    while len(lanes[-1][0]) > FAN:
        heads = np.arange(0, len(lanes[-1][0]), FAN)
        lanes.append(tuple(np.add.reduceat(lane, heads) for lane in lanes[-1]))
    return lanes[::-1]


def code_points_before(lanes: Lanes, ranks: np.ndarray) -> np.ndarray:
    """How many code points the first ``rank`` units have, for each rank."""
    node, units, points = (np.zeros(len(ranks), np.int64) for _ in range(3))
    for unit_widths, point_widths in lanes:
        node *= FAN
        going = np.flatnonzero(units < ranks)
        while len(going):
            at = node[going]
            ahead = units[going] + unit_widths[at]
            fits = ahead <= ranks[going]
            going, at = going[fits], at[fits]
            units[going] = ahead[fits]
            points[going] += point_widths[at]
            node[going] += 1
            going = going[units[going] < ranks[going]]
    return points


def _numbers(key: str, seed: int) -> Column:
    """Four unsigned 32-bit numbers drawn for each key; NULL has numbers of its own."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("null"))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def _rearranged(text: str, form: str, prefix: int, middle: int) -> str:
    if form == PLAIN:
        return text
    parts = PREFIX + text[:prefix], SUFFIX + text[prefix + middle:]
    return "".join(parts if form == PSM else parts[::-1]) + MIDDLE + text[prefix: prefix + middle]


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Add ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``; column ``text`` is left out.

    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of those in form ``spm``. What
    is drawn for a document depends only on its key and ``seed``, so repeated rows are treated alike.
    Documents without text, and those that hold a mark themselves, stay plain; NULL gives an empty output.
    """
    fields = [T.StructField("n", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
              T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())]

    def start():
        def compute(part: TextSlice, batch: pa.RecordBatch):
            drawn = batch.column(2).flatten().to_numpy().reshape(-1, 4)
            starts, leads = unit_starts(part)
            before = np.searchsorted(starts, part.offsets)
            first, n = before[:-1], np.diff(before)
            cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1) + first[:, None]
            lanes = build_lanes(np.add.reduceat(leads.astype(np.int64), starts) if len(starts) else starts)
            row, low, high = (code_points_before(lanes, ranks) for ranks in (first, cuts[:, 0], cuts[:, 1]))
            texts = [part.text(i).decode("utf-8", "replace") for i in range(len(part))]
            plain = np.array([not t or PREFIX in t or SUFFIX in t or MIDDLE in t for t in texts]) | (drawn[:, 2] % 100 >= percent)
            forms = np.where(plain, PLAIN, np.where(drawn[:, 3] % 100 < suffix_first_percent, SPM, PSM)).tolist()
            outputs = list(map(_rearranged, texts, forms, (low - row).tolist(), (high - low).tolist()))
            return [pa.array(n, pa.int64()), pa.array(forms, pa.string()), pa.array(low - row, pa.int64(), mask=plain),
                    pa.array(high - low, pa.int64(), mask=plain), pa.array(outputs, pa.string())]

        return compute

    return from_texts(documents, text, fields, start, {"drawn": _numbers(key, seed)})


def restore(output: str, form: str) -> Column:
    """The document that a rearranged text was made from."""
    whole = F.col(output)
    front, middle = F.substring_index(whole, MIDDLE, 1), F.substring_index(whole, MIDDLE, -1)
    prefix = F.when(F.col(form) == PSM, F.substring_index(front, SUFFIX, 1)).otherwise(F.substring_index(front, PREFIX, -1))
    suffix = F.when(F.col(form) == PSM, F.substring_index(front, SUFFIX, -1)).otherwise(F.substring_index(front, PREFIX, 1))
    return F.when(F.col(form) == PLAIN, whole).otherwise(
        F.concat(F.replace(prefix, F.lit(PREFIX), F.lit("")), middle, F.replace(suffix, F.lit(SUFFIX), F.lit(""))))
