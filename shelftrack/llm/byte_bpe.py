"""Byte-level BPE encoding and decoding of whole texts.

Encoding splits a text into pre-tokens by the vocabulary's pattern and turns
each into ids by merge rank. Texts over ``CHUNK_CHARS`` are cut into chunks that
overlap, and the chunks are pre-tokenised in parallel by different tasks. No
pre-token runs from a character that is not white space into one that is, so
neighbouring chunks resynchronise at the first such place after the nominal cut;
there they are stitched: each chunk keeps its pre-tokens from its own such
place to the next chunk's. A text with a stretch longer than the overlap
without such a place is pre-tokenised whole instead.

Within a batch the pattern is applied to all texts at once as boundary rules on
arrays of character classes, and each distinct pre-token is encoded once.
Decoding concatenates the raw bytes of the ids.

Ids travel as binary: little-endian unsigned 32-bit integers. A NULL text is
encoded as an empty one. Control strings in a text are ordinary text.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelftrack.llm.arrays import TextSlice, fingerprints, prefix_sums, ragged, sliced

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 4_096
REMEMBERED = 600_000
LONG_PRETOKEN = 256  # bytes
LETTER, NUMBER, SPACE, OTHER = range(4)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id from a rank file (base64 token and rank per line), read on the driver; tasks get them from there."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def default_rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            first, last = ord(run.group()[0]), ord(run.group()[-1])
            table[first: last + 1] = np.where(table[first: last + 1] == OTHER, kind, table[first: last + 1])
    return table


def pretoken_starts(part: TextSlice) -> np.ndarray:
    """Byte positions at which the pattern's matches begin, over all texts of a slice."""
    if not len(part.data):
        return np.zeros(0, np.int64)
    lead = np.flatnonzero((part.data & 0xC0) != 0x80)
    points = np.frombuffer(part.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = _classes()[points]
    n = len(kind)
    opens = np.zeros(n + 1, bool)  # first character of a text
    opens[np.searchsorted(lead, part.offsets)] = True
    opens[n] = True
    same_text = ~opens[1:n]
    begins = opens[:n].copy()
    blank = (points[:-1] == 32) & same_text
    begins[1:] |= (kind[1:] != kind[:-1]) & ~(blank & (kind[1:] != SPACE))
    # The last of several white-space characters before a word stands apart from the others.
    begins[:-1] |= (kind[:-1] == SPACE) & (kind[1:] != SPACE) & same_text
    quotes = np.flatnonzero((points[:-1] == 39) & begins[:-1] & (kind[1:] == LETTER) & same_text)
    if len(quotes):
        after = points[quotes + 1]
        short = np.isin(after, [ord(c) for c in "stmd"])
        second = np.where(quotes + 2 < n, points[np.minimum(quotes + 2, n - 1)], 0)
        second = np.where(opens[np.minimum(quotes + 2, n)], 0, second)
        long = ((after == ord("r")) | (after == ord("v"))) & (second == ord("e")) | (after == ord("l")) & (second == ord("l"))
        found = short | long
        ends = quotes[found] + np.where(short[found], 2, 3)
        begins[quotes[found] + 1] = False
        begins[ends[ends < n]] = True
    return lead[begins]


class Encoder:
    """Ids of many texts at once by merge rank.

    Pre-tokens met before are looked up by fingerprint among up to ``REMEMBERED`` earlier ones.
    """

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self._piece = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                        special_tokens={})._encode_single_piece
        self._forget()

    def _forget(self) -> None:
        self._marks = np.zeros(1, np.uint64)  # sorted; the smallest is a stopper that stands for no pre-token
        self._begin = np.zeros(1, np.int64)
        self._size = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, marks: np.ndarray, pieces: list[bytes], at: np.ndarray) -> None:
        found = list(map(self._piece, pieces))
        size = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))
        begin = len(self._ids) + np.cumsum(size) - size
        self._ids = np.concatenate([self._ids, ids])
        self._marks = np.insert(self._marks, at, marks)
        self._begin = np.insert(self._begin, at, begin)
        self._size = np.insert(self._size, at, size)

    def encode(self, part: TextSlice, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens of a slice, and per text where its ids begin (one entry more than texts)."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(part) + 1, np.int64)
        if len(self._marks) > REMEMBERED:
            self._forget()
        ends = np.append(starts[1:], len(part.data))
        marks = fingerprints(prefix_sums(part.data), starts, ends)
        for i in np.flatnonzero(ends - starts > LONG_PRETOKEN).tolist():
            # Sums of very regular long words can be equal; digests aren't.
            digest = blake2b(part.data[starts[i]: ends[i]].tobytes(), digest_size=8).digest()
            marks[i] = int.from_bytes(digest, "little")
        order = np.argsort(marks)
        ranked = marks[order]
        first = np.append(True, ranked[1:] != ranked[:-1])
        distinct, samples = ranked[first], order[first]
        at = np.searchsorted(self._marks, distinct, side="right")
        new = self._marks[at - 1] != distinct
        if new.any():
            raw = part.data.tobytes()
            cuts = zip(starts[samples[new]].tolist(), ends[samples[new]].tolist())
            self._learn(distinct[new], [raw[a:b] for a, b in cuts], at[new])
            at = np.searchsorted(self._marks, distinct, side="right")
        which = np.empty(len(starts), np.int64)
        which[order] = (at - 1)[np.cumsum(first) - 1]
        lengths = self._size[which]
        ids = self._ids[ragged(self._begin[which], lengths)]
        before = np.append(0, np.cumsum(lengths))
        return ids, before[np.searchsorted(starts, part.offsets, side="left")]


@lru_cache(maxsize=2)
def _encoder(shared) -> Encoder:
    return Encoder(shared.value)


def encode_slice(part: TextSlice, encoder: Encoder) -> list[np.ndarray]:
    """Ids of every text of a slice."""
    ids, bounds = encoder.encode(part, pretoken_starts(part))
    return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _encode_column(df: DataFrame, column: str, ranks) -> DataFrame:
    """Replace string ``column`` by the binary ids of its texts."""
    names = df.columns
    place = names.index(column)

    def run(batches):
        encoder = _encoder(ranks)
        for rows, part in sliced(batches, place):
            ids = pa.array([x.tobytes() for x in encode_slice(part, encoder)], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns[:place], ids, *rows.columns[place + 1:]], names)

    return df.mapInArrow(run, T.StructType([T.StructField(f.name, T.BinaryType() if f.name == column else f.dataType)
                                            for f in df.schema]))


# A pre-token always begins at the blank after such a character.
_RESYNC = r"[\p{L}\p{N}\p{P}][ \n]"


def _chunks(long_texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``row, key, chunk, text`` pieces of long texts, cut where neighbouring chunks resynchronise.

    A text with a chunk that has no such place in its overlap comes whole, as one piece.
    """
    last = F.floor((F.length("text") - 1) / chunk).cast("int")
    parts = (long_texts.select("row", "key", "text", last.alias("end"), F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
             .select("row", "key", "chunk", (F.col("chunk") == F.col("end")).alias("last"),
                     F.substring("text", F.col("chunk") * chunk + 1, F.lit(chunk + overlap)).alias("piece")))
    head = F.when(F.col("chunk") == 0, 0).otherwise(F.regexp_instr(F.substring("piece", 1, overlap), F.lit(_RESYNC)))
    tail = F.regexp_instr(F.substring("piece", chunk + 1, overlap), F.lit(_RESYNC))
    parts = parts.withColumns({"head": head, "tail": tail})
    lost = (F.col("head") == 0) & (F.col("chunk") > 0) | (F.col("tail") == 0) & ~F.col("last")
    stuck = parts.where(lost).select("row").distinct()
    end = F.when(F.col("last"), F.length("piece")).otherwise(chunk + F.col("tail"))
    cut = parts.select("row", "key", "chunk", F.substring("piece", F.col("head") + 1, end - F.col("head")).alias("text"))
    whole = long_texts.join(stuck, "row", "left_semi").select("row", "key", F.lit(0).alias("chunk"), "text")
    return cut.join(stuck, "row", "left_anti").unionByName(whole)


def encode(texts: DataFrame, key: str, text: str, ranks: dict[bytes, int],
           chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``key, ids``: the BPE ids of each row's text, as binary; other columns are dropped.

    Repeated and NULL keys are allowed: every input row gives one output row.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary has a fixed size
    rows = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    short = rows.where(F.length("text") <= chunk).withColumnRenamed("text", "ids")
    long = rows.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id())
    spread = _chunks(long, chunk, overlap).withColumnRenamed("text", "ids").repartition("row", "chunk")
    joined = (_encode_column(spread, "ids", shared).groupBy("row", "key")
              .agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
              .select("key", F.aggregate("parts", F.lit(b""), lambda done, x: F.concat(done, x["ids"])).alias("ids")))
    return _encode_column(short, "ids", shared).unionByName(joined).withColumnRenamed("key", key)


def decode(encoded: DataFrame, ids: str, ranks: dict[bytes, int], output: str = "decoded") -> DataFrame:
    """Add ``output``: the raw bytes of the ids in binary column ``ids``, concatenated. NULL gives NULL."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    names = encoded.columns

    def run(batches):
        table = shared.value
        for rows, _ in sliced(batches, names.index(ids)):
            out = [None if x is None else b"".join(map(table.__getitem__, np.frombuffer(x, "<u4").tolist()))
                   for x in rows.column(names.index(ids)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(out, pa.binary())], [*names, output])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(output, T.BinaryType())]))
