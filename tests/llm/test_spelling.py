"""Near words, forms and roots against a comparison of all words with each other."""

import random
import re
from collections import Counter

from shelftrack.llm.spelling import spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts):
    words = Counter(w.encode().lower().decode() for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    words = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    found = {}
    for w, n in words.items():
        others = [o for o in words if near(w, o)]
        best = min(others, key=lambda o: (-words[o], o), default=None)
        found[w] = (best if best and words[best] >= 5 * n else None, n, len(others))
    rows = set()
    for w, (form, n, n_near) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        rows.add((w, form, root, n, n_near, words.get(form)))
    return rows


def test_equals_all_pairs(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abeñ", k=rng.randrange(5, 9))) for _ in range(150)]
    words += ["aaaaaa", "aaaaaaa", "straße", "strase", "Éclair", "éclair", "chain", "chainx", "chainxy", "chainxyz", "z" * 60, "z" * 61, "y" * 30_000, "y" * 30_001]
    times = {"chainxyz": 5, "chainxy": 26, "chainx": 140}
    texts = [" ".join([w] * times.get(w, rng.choice([4, 5, 5, 6, 30, 31, 200]) if len(w) < 100 else 5)) for w in words]
    texts += [None, "", "x", "CHAINX, chainx; Chainx\nchainx", texts[0], texts[0]]
    rows = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = [tuple(r) for r in spelling_variants(rows).collect()]
    want = expected(texts)
    assert len(got) == len(want) and set(got) == want
    assert ("chainxyz", "chainxy", "chainx", 5, 1, 26) in want


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
