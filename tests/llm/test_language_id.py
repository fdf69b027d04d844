"""The kernel equals its definition, and held-out documents are recognised."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelftrack.llm.arrays import text_slices
from shelftrack.llm.jobs import identify_languages
from shelftrack.llm.language_id import fit, identify, presence


def test_presence_keeps_texts_apart():
    texts = ["Hello", "", "hello", None, "lo he", "a"]
    (part,) = text_slices(pa.array(texts))
    held = presence(part)
    alone = [presence(next(text_slices(pa.array([t or ""]))))[0] for t in texts]
    assert (held == np.array(alone)).all()
    assert (held[0] == held[2]).all() and held[0].sum() == 9 and held[1].sum() == held[5].sum() == 0


def test_odd_texts(spark):
    model = fit(["the cat and the dog", "der Hund und die Katze"] * 3, ["en", "de"] * 3, landmarks=4)
    rows = [(1, "the dog", "x"), (2, "die Katze", None), (3, None, "x"), (4, "12 !", "x"), (5, "", "x"), (None, "the dog", "x")]
    got = {r.doc_id: r for r in identify(spark.createDataFrame(rows, "doc_id long, text string, score string"), "text", model).collect()}
    assert {k: r.lang_pred for k, r in got.items()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", None: "en"}
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = identify(spark.createDataFrame(rows, "doc_id long, text string, score string"), "text", fit([], []))
    assert {r.lang_pred for r in empty.collect()} == {"und"}


def test_held_out_accuracy(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    rows = identify_languages(spark, data).where("held_out and lang_pred != 'und'").join(truth, "doc_id").where("lang is not null")
    right, n = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count(F.lit(1))).first()
    assert n > 3000 and right > 0.98
