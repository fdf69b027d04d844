"""Work on many texts at once as one array of UTF-8 bytes.

Spark hands batches of rows to ``mapInArrow``. The helpers here view the text
column of such a batch as a single byte array with row offsets, cut it into
slices of bounded size, and fingerprint any spans of it (words, pre-tokens,
fixed-length windows) without a Python loop over the spans.

A fingerprint is the 64-bit sum of ``code(byte) * BASE**position``, shifted back to the
span's start and mixed, so equal spans have equal fingerprints wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
SLICE_ROWS = 1_000
BASE = 6364136223846793005
_INVERSE = pow(BASE, -1, 2**64)
_CODES = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + SLICE_BYTES // 8)
        for k, factor in enumerate((BASE, _INVERSE)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order and low bits look random (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running fingerprint sums of a byte array, with a leading zero."""
    power = _power_tables(len(data) + 1)[0]
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * power[: len(data)], out=out[1:])
    return out


def fingerprints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprint of each span ``[start, end)`` of the array that ``sums`` was made from."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


@dataclass
class TextSlice:
    """Consecutive rows of a batch: ``data`` holds their bytes, row i's text is ``data[offsets[i]:offsets[i+1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]: self.offsets[i + 1]].tobytes()


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Slices of about ``limit`` bytes (one row at least, ``SLICE_ROWS`` at most) over a string column; NULL counts as empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = column.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        end = min(end, row + SLICE_ROWS)
        yield TextSlice(row, raw[bounds[row]: bounds[end]], bounds[row: end + 1] - bounds[row])
        row = end


def sliced(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, TextSlice]]:
    """Cut record batches into slices of bounded text size, so that long texts never pile up in a worker."""
    for batch in batches:
        for part in text_slices(batch.column(column)):
            yield batch.slice(part.first_row, len(part)), part


def rows_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Row index of each byte position, given row offsets."""
    return np.searchsorted(offsets, positions, side="right") - 1


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


@dataclass
class Words:
    """Words (runs of bytes other than space and the ASCII controls 9 to 13) of a slice, in order."""

    starts: np.ndarray
    ends: np.ndarray
    per_row: np.ndarray  # words of row i: per_row[i] to per_row[i+1]
    codes: np.ndarray  # fingerprint of each word, A-Z lower-cased


def words_of(part: TextSlice) -> Words:
    inside = np.zeros(len(part.data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[part.data]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # A word that runs over a row's end is two words.
    cuts = part.offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(part.data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return Words(starts, ends, np.searchsorted(starts, part.offsets, side="left"),
                 fingerprints(prefix_sums(_LOWER[part.data]), starts, ends))


def shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every run of ``size`` neighbouring words (one less per word over the first)."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + codes[k: k + n]
    return mix(out)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of ``width`` neighbours, in a constant number of passes."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start, start+1, ...`` of many runs, one after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def unused_names(columns: Iterable[str], *names: str) -> list[str]:
    """The names, each with as many underscores in front as it takes to differ from every column (Spark ignores case)."""
    taken = {c.lower() for c in columns}
    longest = max((len(c) for c in taken if c.startswith("_")), default=0)
    return [name if name not in taken else "_" * longest + "_" + name for name in names]
