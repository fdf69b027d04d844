"""Bytes left equal those of a brute-force search for repeated strings; merged runs come out sorted."""

import random
from collections import Counter

from shelftrack.llm import repeated_passages
from shelftrack.llm.repeated_passages import front_code, merge_runs, remove_repeated_passages


def brute_force(texts, length=200):
    count = Counter(t[i: i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i: i + length]] > 1:
                gone[i: i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        yield bytes(c for c, g in zip(t, gone) if not g), len(t), sum(gone), spans


def test_merged_runs_are_sorted():
    rng = random.Random(3)
    for count in (1, 2, 3, 7, 8):
        runs = [sorted(bytes(rng.choices(b"ab\0", k=rng.randrange(9))) for _ in range(rng.randrange(1, 40))) for _ in range(count)]
        coded = [(h.tolist(), rest) for h, rest in map(front_code, runs)]
        used, got = [0] * count, []
        for run, shared in merge_runs(coded):
            s = runs[run][used[run]]
            used[run] += 1
            same = next((i for i, (x, y) in enumerate(zip(s, got[-1])) if x != y), min(len(s), len(got[-1]))) if got else 0
            assert shared == same
            got.append(s)
        assert got == sorted(s for r in runs for s in r)


def test_equal_to_brute_force(spark):
    rng = random.Random(6)

    def new(n):
        return "".join(rng.choices("abcdeé ", k=n))

    passages = [new(n) for n in (199, 200, 201, 260, 700)]
    texts = []
    for _ in range(60):
        texts.append("".join(rng.choice([new(rng.randrange(300)), rng.choice(passages), rng.choice(passages)[rng.randrange(90):]]) for _ in range(rng.randrange(6))))
    base = new(2500)
    for _ in range(12):  # near copies
        copy = list(base)
        for _ in range(6):
            copy[rng.randrange(len(copy))] = "x"
        texts.append("".join(copy))
    texts += ["", None, "z" * 199, "y" * 201, "w" * 1000, new(300) * 2, texts[0], texts[1], "short", "short"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_passages(rows).collect()}
    want = dict(enumerate(brute_force([(t or "").encode() for t in texts])))
    assert got == want


def test_one_line_in_most_texts(spark, monkeypatch):
    """Texts that share a line, some with its surroundings, are dealt over all ranges and still equal the brute-force search."""
    monkeypatch.setattr(repeated_passages, "COMMON", 20)
    rng = random.Random(9)

    def new(n):
        return "".join(rng.choices("abcdefgh ", k=n))

    line, passage, around = new(130), new(450), [new(90) for _ in range(40)]
    texts = [new(250) + line + new(250) for _ in range(300)]
    texts += [new(rng.randrange(150)) + rng.choice(around) + line + rng.choice(around) + new(150) for _ in range(60)]
    texts += [new(rng.randrange(150)) + passage[rng.randrange(40):] + new(150) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    shares, sort = [], repeated_passages._sorted_runs

    def watched(*args):
        runs = sort(*args)
        counts = {}
        for r in runs.select("place", "sizes").collect():
            counts[r.place] = counts.get(r.place, 0) + len(r.sizes)
        shares.append(max(counts.values()) / sum(counts.values()))
        return runs

    monkeypatch.setattr(repeated_passages, "_sorted_runs", watched)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_passages(rows).collect()}
    assert got == dict(enumerate(brute_force([t.encode() for t in texts])))
    assert shares[0] < 0.4  # of all suffixes in the largest of eight ranges


def test_other_columns_stay(spark):
    rows = spark.createDataFrame([("z" * 300, 1, 2, 3, 4)], "text string, own int, same int, _spans int, SPANS int")
    assert remove_repeated_passages(rows).drop("kept").collect() == [("z" * 300, 1, 2, 3, 4, 300, 300, 1)]


def test_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "text string")).count() == 0


def test_only_texts_with_repeated_passages_are_joined(spark, monkeypatch):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh ", k=400)) for _ in range(300)]
    texts += [texts[k][100:350] for k in range(5)] + [None, ""]
    rows = spark.createDataFrame([(i, t, -i) for i, t in enumerate(texts)], "doc_id long, text string, part int")
    divide, parts = repeated_passages.divided, []

    def watched(*args):
        parts.extend(divide(*args))
        return parts

    monkeypatch.setattr(repeated_passages, "divided", watched)
    got = remove_repeated_passages(rows).collect()
    joined, others = ([r.doc_id for r in part.collect()] for part in parts)
    assert set(joined) >= {*range(5), *range(300, 305)} and len(joined) < 20
    assert sorted(joined + others) == list(range(len(texts)))
    assert all(r.part == -r.doc_id for r in got)
    assert {r.doc_id: bytes(r.kept) for r in got} == {i: kept for i, (kept, *_) in enumerate(brute_force([(t or "").encode() for t in texts]))}
