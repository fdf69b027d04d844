"""Counts equal a plain Python version; documents unlike their language are rejected."""

import random
import re
from collections import Counter

from shelftrack.llm.quality_rules import judge

SCHEMA = "doc_id long, text string, lang string, n_words string"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            n < 50 or 100 * len(covered) > 50 * n)


def test_counts_equal_plain_version(spark):
    rng = random.Random(8)
    parts = ["a", "b", "the", "é", "#", "x*", "<b>", " ", "\n", "\t", " \n ", " a b c ", "\x0b", " ", "\U0001f642"]
    texts = ["".join(f"{w} " if rng.random() < 0.7 else w for w in rng.choices(parts, k=rng.randrange(150))) for _ in range(300)]
    texts += ["", None, "one", "a a a a", "a b", " ", "\n\n", "same\nsame\n"]
    rows = [(i, t, rng.choice(["en", None]), "x") for i, t in enumerate(texts)] + [(None, "a", "en", "x")]
    got = judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r[1:7]) == plain(texts[r.doc_id] if r.doc_id is not None else "a"), r
        assert not (r.base_failed and r.kept)


def test_documents_unlike_their_language_are_rejected(spark):
    rng = random.Random(9)
    words = ["the", "of", "and", "to", "that", "is"] * 4 + [f"{a}{b}" for a in ("house", "river", "stone") for b in "abcdefghijklmn"]
    rows = [(i, " ".join(rng.choices(words, k=150)), "en", "x") for i in range(60)]
    rows += [(100, " ".join(str(rng.randrange(10**6)) for _ in range(150)), "en", "x")]
    got = {r.doc_id: r.kept for r in judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.pop(100) is False and all(got.values())


def test_no_documents(spark):
    assert judge(spark.createDataFrame([], SCHEMA)).count() == 0
