"""Groups equal those of a brute-force comparison of all pairs, also for split families and odd rows."""

import random
import re

import pytest

from shelftrack.llm import near_documents
from shelftrack.llm.near_documents import likely_among, near_document_groups


def shingle_set(text):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {k: shingle_set(t) for k, t in rows}
    group = {k: k for k in sets}

    def find(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {k: (len(s), find(k)) for k, s in sets.items()}


def invented(rng, n):
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(n):
        text = rng.choices(vocabulary, k=rng.choice([1, 3, 5, 9, 40, 80]))
        for _ in range(rng.choice([1, 1, 1, 4])):
            copy = list(text)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            cut = rng.randrange(8) if len(copy) > 20 else 0
            rows.append(" ".join(copy[cut:]).upper() if rng.random() < 0.2 else "  ".join(copy[cut:]))
    return rows


@pytest.mark.parametrize("block", [1_000_000, 150])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_documents, "BLOCK", block)
    rng = random.Random(block)
    texts = invented(rng, 150) + ["", None, " \n", "one", "ONE", "é ü", "x" * 5000]
    chain = rng.choices([f"c{i}" for i in range(900)], k=120)  # neighbours link, the ends don't
    texts += [" ".join(chain[4 * k: 4 * k + 60]) for k in range(12)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    got = near_document_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows) and len(got) == len(rows)


def test_null_keys_and_no_rows(spark):
    rows = [(None, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f")]
    got = near_document_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == ["(1, 2, 1)", "(2, 2, 1)", "(None, 2, None)"]
    assert near_document_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefilter_keeps_every_wanted_key_and_few_others(spark):
    rows = spark.range(-20_000, 20_000).toDF("key")
    wanted = rows.where("key % 7 = 0")
    left = likely_among(rows, wanted)
    assert wanted.join(left, "key", "left_anti").isEmpty()
    assert wanted.count() <= left.count() < 1.01 * wanted.count()
    assert likely_among(rows, wanted.limit(0)).isEmpty()
