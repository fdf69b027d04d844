"""Compact windows equal their definition; planted passages are found and other documents left alone."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelftrack.llm.arrays import text_slices
from shelftrack.llm.near_passages import compact_windows, near_passages, verify, windows_of


def test_compact_windows():
    rng = np.random.default_rng(2)
    for n in (0, 3, 4, 60):
        codes = rng.permutation(1000)[:n].astype(np.uint64)
        want = set()
        for i in range(n):
            for j in range(i + 3, n):
                want.add((i + int(codes[i:j + 1].argmin()), i, j))
        got = {(p, i, j) for p, a, b in zip(*(x.tolist() for x in compact_windows(codes, 4)))
               for i in range(a, p + 1) for j in range(max(p, i + 3), b + 1)}
        assert got == want


def test_one_change_at_any_place():
    rng = np.random.default_rng(5)

    def codes(words):
        return np.array([hash(tuple(words[i:i + 5])) for i in range(len(words) - 4)]).astype(np.uint64)

    for n in range(55, 81, 5):
        for place in range(n):
            for put in ([-1], [-1, -2, -3], []):  # one word replaced, replaced by three, or left out
                passage, before, after, ahead, behind = (rng.integers(0, 10**9, k).tolist() for k in (n, 30, 40, 50, 20))
                changed = passage[:place] + put + passage[place + 1:]
                one, other = codes(before + passage + after), codes(ahead + changed + behind)
                for x, y, start in ((one, other, 30), (other, one, 50)):
                    [(a, b, c, d, share)] = verify(x, y, [(0, len(x) - 1, 0, len(y) - 1)])
                    assert start <= a and min(b - a, d - c) >= 46 and share >= 0.75
                    assert b - a >= n - 4 - 5


def test_planted_passages(spark):
    rng = random.Random(11)

    def new(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    rows, want = [], set()
    for k in range(20):
        passage = new(rng.choice([55, 80, 200]))
        changed = list(passage)
        if k % 2 and len(passage) > 60:
            changed[len(passage) // 2] = "changed"
        rows += [(2 * k, " ".join(new(rng.randrange(150)) + passage + new(30))), (2 * k + 1, " ".join(new(40) + changed + new(rng.randrange(150))))]
        want |= {(2 * k, 2 * k + 1), (2 * k + 1, 2 * k)}
    rows += [(100 + k, " ".join(new(200))) for k in range(30)]
    rows += [(200, " ".join(new(49))), (201, None), (202, ""), (None, rows[0][1])]
    rows += [(300, rows[45][1]), (301, rows[45][1])]
    want |= {(300, 105), (301, 105)}
    got = near_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = {(r.doc_id, r.other_id) for r in got}
    assert pairs <= want and len(pairs) >= len(want) - 4
    texts = dict(rows)
    for r in got:
        if r.similarity == 1:
            assert texts[r.doc_id].split()[r.start_word:r.end_word] == texts[r.other_id].split()[r.other_start:r.other_end]


def test_no_documents(spark):
    assert near_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_chains_of_versions(spark):
    """Every version is a little different from the one before; no link between neighbours may be lost."""
    rng = random.Random(3)
    rows, wanted = [], []
    for versions, size, changes in ((12, 200, 3), (40, 100, 2), (40, 60, 1), (200, 60, 1)):
        passage = [f"w{rng.randrange(9000)}" for _ in range(size)]
        chain = []
        for _ in range(versions):
            for at in rng.sample(range(size), changes):
                passage[at] = f"w{rng.randrange(9000)}"
            around = [[f"w{rng.randrange(9000)}" for _ in range(rng.randrange(20, 80))] for _ in "ab"]
            chain.append((len(rows), {tuple(passage[i:i + 5]) for i in range(size - 4)}))
            rows.append((len(rows), " ".join(around[0] + passage + around[1])))
        wanted.append([(i, j) for i, x in chain for j, y in chain if i < j and len(x & y) >= 0.8 * len(x | y)])
    found = near_passages(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "other_id").distinct().collect()
    group = list(range(len(rows)))
    for a, b in found:
        old, new = group[a], group[b]
        group = [new if g == old else g for g in group]
    matched = {r.doc_id for r in found}
    for pairs in wanted:
        assert sum(group[i] == group[j] for i, j in pairs) >= 0.95 * len(pairs)
        assert {i for pair in pairs for i in pair} <= matched


def test_all_pairs_of_texts_with_a_common_passage(spark):
    """Every two texts are linked through the same third one, each with words of the passage."""
    rng = random.Random(7)
    passage, *others = [" ".join(f"w{rng.randrange(9000)}" for _ in range(60)) for _ in range(41)]
    rows = [(n, f"{other} {passage}" if n % 2 else f"{passage} {other}") for n, other in enumerate(others)]
    found = near_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    [hub] = {r.doc_id for r in found} - {r.doc_id for r in found if len({o.other_id for o in found if o.doc_id == r.doc_id}) < 39}
    assert {(r.doc_id, r.other_id) for r in found} == {pair for n in range(40) if n != hub for pair in ((n, hub), (hub, n))}
    for r in found:
        words = rows[r.doc_id][1].split()[r.start_word:r.end_word]
        assert words == rows[r.other_id][1].split()[r.other_start:r.other_end]
        assert len(words) >= 50 and " ".join(words) in passage


def test_a_repeated_shingle_has_one_window():
    texts = pa.array(["one two " * 3000, "word " * 3000, "one two " * 20])
    [part] = text_slices(texts)
    same, turn, *_ = windows_of(part)
    assert len(same) == len(set(zip(same.tolist(), turn.tolist()))) == 2 * 3


@pytest.mark.parametrize("block", [3, 1000])
def test_texts_that_share_a_short_line_and_two_passages(spark, monkeypatch, block):
    """A line of 30 words is no passage, but texts with it that share more are linked, whichever comes first."""
    monkeypatch.setattr("shelftrack.llm.near_passages.BLOCK", block)
    rng = random.Random(9)

    def new(n):
        return " ".join(f"w{rng.randrange(9000)}" for _ in range(n))

    line = new(30)
    rows = [(n, f"{new(60)} {line} {new(60)}") for n in range(20)]
    for k in range(6):
        around = new(25), new(25)
        rows += [(100 + 2 * k + i, f"{new(40)} {around[0]} {line} {around[1]} {new(40)}") for i in range(2)]
    found = near_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(100 + 2 * k + i, 101 + 2 * k - i) for k in range(6) for i in range(2)}
