"""Ids equal those of the sentencepiece library, and decode to the same text."""

import random

import numpy as np
import pytest
import sentencepiece

from shelftrack.llm.sentence_pieces import Encoder, Vocabulary, decode, default_model_file, encode, read_model

ODD = ["", " ", "  a  b ", "▁a▁", "a▁ b", "\x00", "<s> </s> <0x41>", "①\U0001f642 é é", "a\r\n\tb", "x²_y__z.²", "中文、かな",
       "हिन्दी", "1234 5,678.90", "the " * 500, "z" * 3000, " " * 300]


@pytest.fixture(scope="module")
def model():
    return read_model(default_model_file())


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_ids_equal_the_library(model, library):
    vocabulary = Vocabulary(model)
    encoder = Encoder(vocabulary)
    rng = random.Random(3)
    pieces = list(vocabulary.ids)
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(50)))
                   for letters in ("aaabbeeent rsi  \n", "etaoinshr", "a ▁\t<>s/0x中é\U0001f642́\x00²_.") for _ in range(4000)]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(8000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text), repr(text)


def test_tables(spark, model, library):
    texts = ODD + [None, "same", "same"]
    rows = spark.createDataFrame([(i // 2, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, others string")
    got = decode(encode(rows, "text", model), "ids", model)
    assert got.columns == ["doc_id", "others", "ids", "decoded"]
    want = [(i // 2, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in enumerate(texts)]
    assert sorted((r.doc_id, list(r.ids), r.decoded) for r in got.collect()) == sorted(want)


def test_no_rows_and_missing_ids(spark, model):
    assert encode(spark.createDataFrame([], "text string"), "text", model).count() == 0
    assert decode(spark.createDataFrame([(None,)], "ids array<int>"), "ids", model).first().decoded is None


def test_decode_many_rows_with_missing_and_empty_ids(spark, model, library):
    ids = [None if i % 7 == 3 else library.encode(f"row {i} é\U0001f642") * (i % 5) for i in range(350)]
    rows = spark.createDataFrame(list(enumerate(ids)), "n int, ids array<int>").coalesce(1)
    want = [None if x is None else library.decode(x) for x in ids]
    assert [r.decoded for r in decode(rows, "ids", model).orderBy("n").collect()] == want
