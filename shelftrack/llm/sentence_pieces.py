"""SentencePiece encoding and decoding of whole texts with a BPE model.

BPE gives every prefix of a text one encoding, so every prefix has one last
token. For a text those are found from left to right: an automaton reports
the pieces that end at a place, and the last token there is the one that BPE
would not merge or regroup with the last token of the prefix before it. From the end
of the text, the last tokens then give the ids backwards. Time grows with the
length of the text, however long its words are.

No piece holds a letter next to another character, but for space marks before it,
so no token runs from one word into the next, and each distinct word is encoded
once per worker.

Characters outside the vocabulary become the tokens of their bytes. Control
strings such as ``</s>`` in a text are ordinary text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelftrack.llm.text_columns import from_texts

SPACE_MARK = "▁"
REMEMBERED = 500_000
LONGEST_REMEMBERED = 100
_LETTER, _OTHER = r"[^\W\d_²³¹]", r"[\d_²³¹]"
_WORD = re.compile(rf"{SPACE_MARK}*+(?:{_LETTER}++|(?:[^{SPACE_MARK}\w]++|{_OTHER}++)++)|{SPACE_MARK}+")


def default_model_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str) -> bytes:
    """The model file, read on the driver; tasks get it from there."""
    with open(path, "rb") as file:
        return file.read()


def _merge(text: str, order: dict[str, int]) -> tuple[str, ...]:
    """The two parts whose merge gives ``text`` as one token, or nothing if BPE leaves more than one."""
    parts = list(text)
    while len(parts) > 1:
        pairs = [order.get(a + b, len(order)) for a, b in zip(parts, parts[1:])]
        first = pairs.index(min(pairs))
        if pairs[first] == len(order):
            return ()
        if len(parts) == 2:
            return tuple(parts)
        parts[first: first + 2] = [parts[first] + parts[first + 1]]
    return ()


class Vocabulary:
    """The pieces that BPE can produce: ids, order of merging, and the two parts each was merged from."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        if pieces.normalize("x  ﬁ ") != "▁x▁▁ﬁ▁":
            raise ValueError("only models that keep texts as they are, with a space put before them, are supported")
        every = range(pieces.piece_size())
        self.byte_ids = {int(pieces.id_to_piece(i)[1:-1], 16): i for i in every if pieces.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no tokens for single bytes")
        ids = {pieces.id_to_piece(i): i for i in every
               if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))}
        if not all(map(_WORD.fullmatch, ids)):
            raise ValueError("a piece of the model runs from one word into the next")
        scores = sorted({pieces.get_score(i) for i in ids.values()}, reverse=True)
        place = {score: n for n, score in enumerate(scores)}
        order = {piece: place[pieces.get_score(i)] for piece, i in ids.items()}
        self.ids: dict[str, int] = {}
        self.order = [-1] * len(every)  # single characters are there from the start
        self.parts: list[tuple[int, int] | None] = [None] * len(every)
        for piece in sorted(ids, key=len):
            merged = _merge(piece, order)
            if len(piece) == 1 or merged:
                i = self.ids[piece] = ids[piece]
                if merged:
                    self.order[i] = order[piece]
                    self.parts[i] = ids[merged[0]], ids[merged[1]]
        self.pairs = {}  # two tokens to the order at which they would merge
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    self.pairs[left, right] = self.order[i]


class _Neighbours(dict):
    """Whether BPE keeps two neighbouring tokens as they are; a dictionary of the pairs tested so far."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._v = vocabulary

    def __missing__(self, pair: tuple[int, int]) -> bool:
        """Undo the merges of both tokens from the last to the first.

        Whenever the tokens that then touch could have merged with each other before the merge undone last,
        BPE would have done that instead. Of equal merges, the one further left comes first.
        """
        order, parts, pairs = self._v.order, self._v.parts, self._v.pairs
        left, right = pair
        before, apart = len(order), True
        while apart:
            if pairs.get((left, right), before) < before:
                apart = False
            elif order[left] > order[right]:
                before, left = order[left], parts[left][1]
            elif parts[right] is not None:
                before, right = order[right] + 1, parts[right][0]
            else:
                break
        if len(self) > REMEMBERED:
            self.clear()
        self[pair] = apart
        return apart


class Encoder(dict):
    """Ids of texts by the last token of each of their prefixes; a dictionary of the words met so far."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._byte_ids = vocabulary.byte_ids
        self._apart = _Neighbours(vocabulary)
        self._length = [0] * len(vocabulary.order)
        self._endings = ahocorasick.Automaton()
        for piece, i in vocabulary.ids.items():
            self._length[i] = len(piece)
            self._endings.add_word(piece, (i, len(piece) - 1))
        self._endings.make_automaton()

    def __missing__(self, word: str) -> bytes:
        last = [0] * (len(word) + 1)  # 0: a character outside the vocabulary, which nothing merges with
        length, apart = self._length, self._apart
        for end, (token, reach) in self._endings.iter(word):
            if not last[end + 1]:
                before = last[end - reach]
                if not before or apart[before, token]:
                    last[end + 1] = token
        found, at = [], len(word)
        while at:
            if last[at]:
                found.append(last[at])
                at -= length[last[at]]
            else:
                at -= 1
                found.extend(self._byte_ids[b] for b in reversed(word[at].encode("utf-8")))
        ids = array("i", reversed(found)).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers in the machine's byte order."""
        if not text:
            return b""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, _WORD.findall(SPACE_MARK + text.replace(" ", SPACE_MARK))))


@lru_cache(maxsize=2)
def _encoder(shared) -> Encoder:
    return Encoder(shared.value)


def encode(texts: DataFrame, text: str, model: bytes, ids: str = "ids") -> DataFrame:
    """Add ``ids``, an array of token ids without begin and end marks; column ``text`` is left out.

    A NULL or empty text gives an empty array. An existing column ``ids`` is replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast(Vocabulary(model))  # a vocabulary has a fixed size

    def start():
        encoder = _encoder(shared)

        def compute(part, _):
            found = [encoder.encode(part.text(i).decode("utf-8", "replace")) for i in range(len(part))]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
            values = pa.array(np.frombuffer(b"".join(found), np.int32))
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)]

        return compute

    return from_texts(texts, text, [T.StructField(ids, T.ArrayType(T.IntegerType()))], start)


@lru_cache(maxsize=2)
def _decoder(shared) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=shared.value)


def decode(encoded: DataFrame, ids: str, model: bytes, output: str = "decoded") -> DataFrame:
    """Add ``output``, the text that the token ids in array column ``ids`` stand for. NULL gives NULL."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    names = [c for c in encoded.columns if c != output]
    rows = encoded.select(*names)

    def run(batches):
        pieces = _decoder(shared)
        for batch in batches:
            for first in range(0, len(batch), 100):
                part = batch.slice(first, 100)
                lists = part.column(names.index(ids))
                # Lists cut from one NumPy array: Arrow's own conversion takes longer than decoding.
                ends, values = lists.offsets.to_numpy().tolist(), lists.values.to_numpy(zero_copy_only=False)
                texts = [pieces.decode(values[a:b].tolist()) if given else None
                         for a, b, given in zip(ends, ends[1:], lists.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*names, output])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(output, T.StringType())]))
