"""Ids equal those of tiktoken for odd and long texts, and decode to the same bytes."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from shelftrack.llm.arrays import text_slices
from shelftrack.llm.byte_bpe import PATTERN, Encoder, decode, encode, encode_slice

PARTS = ["'s", "'t", "'re", "'ve", "'ll", "'d", "'m", "'", "'S", "s", "r", "e", "l", " ", "  ", "\n", "\t", " ",
         "\u0085", "　", "1", "²", "é", "中", "\U0001f642", "́", "abc", "!", "...", "\x1c", "\x00"]


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_batches_equal_tiktoken(ranks, expected):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(5000)]
    encoder = Encoder(ranks)
    for part in text_slices(pa.array(texts), 10_000):
        for text, ids in zip(texts[part.first_row:], encode_slice(part, encoder)):
            assert ids.tolist() == expected(text), repr(text)


def test_regular_long_words_are_told_apart(ranks, expected):
    # Two words whose sums are equal for every base.
    bits = [n.bit_count() % 2 for n in range(4096)]
    texts = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]
    encoder = Encoder(ranks)
    for part in text_slices(pa.array(texts)):
        assert [ids.tolist() for ids in encode_slice(part, encoder)] == [expected(t) for t in texts]


def test_chunks_are_stitched(spark, ranks, expected):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(400))) for _ in range(60)]
    texts += ["x" * 500, " " * 300, "a b " * 100, "", None, "same text " * 30, "same text " * 30]
    rows = spark.createDataFrame([(None if i == 3 else i // 2, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string")
    got = decode(encode(rows, "doc_id", "text", ranks, chunk=64, overlap=16), "ids", ranks).collect()
    assert rows.count() == len(got)
    have = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in got)
    want = sorted((str(None if i == 3 else i // 2), expected(t or ""), (t or "").encode()) for i, t in enumerate(texts))
    assert have == want


def test_no_rows(spark, ranks):
    assert encode(spark.createDataFrame([], "k long, t string"), "k", "t", ranks).count() == 0
