"""The pipeline drops what it should, keeps clean documents and packs the rest."""

import random

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path, ranks):
    rng = random.Random(12)
    vocabulary = {"en": "the of and river house stone garden winter window letter".split(),
                  "de": "der und das Haus Fluss Stein Garten Winter Fenster Brief".split()}

    def new(lang, n):
        return " ".join(rng.choice(vocabulary[lang]) + rng.choice("aeiou") + rng.choice("bdfg") for _ in range(n))

    rows = [(i, new(lang, 120), lang, None, 0) for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(50, None, "en", "s", None), (51, "12 34", "en", "s", 5), (52, rows[3][1] + " more", None, "s", 5)]
    rows += [(60, new("en", 90) + " write to someone@example.org", None, "s", 5)]  # an invented address
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
    left = {r.doc_id: r for r in docs.collect()}
    assert sorted(left) == [*range(40), 60]
    assert left[60].text.endswith("write to [email]") and left[60].lang == "en" and left[60].n_chars == len(left[60].text)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(left)
    tokens, ids = {rank: token for token, rank in ranks.items()}, dict.fromkeys(left, b"")
    for r in sorted(packed, key=lambda r: r.start):
        ids[r.doc_id] += r.ids
    texts = {i: b"".join(tokens[n] for n in np.frombuffer(x, "<u4")[:-1].tolist()).decode() for i, x in ids.items()}  # the last id ends the document
    assert texts == {i: r.text for i, r in left.items()}


def test_texts_without_labels_stay(spark, tmp_path):
    rows = [(i, f"some plain words number {i}", None, None, 1, "own") for i in range(20)] + [(30, None, None, None, None, None), (31, "1 2", None, None, 3, None)]
    docs = spark.createDataFrame(rows, SCHEMA + ", predicted string")
    left = corpus_pipeline.recognise_language(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.lang, r.predicted) for r in left.collect()) == [(i, None, "own") for i in range(20)]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_near_copies_with_repeated_ids(spark, tmp_path):
    rng = random.Random(4)

    def new():
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(80))

    copied, clean, twice, lone = new(), new(), new(), new()
    rows = [(1, copied), (2, copied + " more"), (2, clean), (3, twice), (3, twice), (None, copied), (None, lone), (4, None), (4, "")]
    docs = spark.createDataFrame([(i, text, "en", "s", 0, n) for n, (i, text) in enumerate(rows)], SCHEMA + ", row long")
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    found = [(r.doc_id, r.text) for r in left.collect()]
    wanted = [(1, copied), (2, clean), (3, twice), (None, lone), (4, None), (4, "")]
    assert sorted(found, key=str) == sorted(wanted, key=str)
