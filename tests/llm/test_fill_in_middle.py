"""Cuts, forms and restored texts against a plain version that lists all units."""

import hashlib
import random
import re

import numpy as np

from shelftrack.llm.fill_in_middle import build_lanes, code_points_before, fill_in_middle, restore

TEXTS = ["", None, "a", "word", "é", "two words", "日本 text, mixed\U0001f642!", "x <P> y", "<S>", "a<M", "<P", "<", "M>b", "\n\n", "same", "same",
         "long text é " * 20_000, "q" * 300_000, "." * 5000]


def expected(key, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'null' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i: i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return key, n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return key, n, form, len(prefix), len(middle), output


def test_equals_the_plain_version(spark):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices("ab <>PSM.é中\n", k=rng.randrange(60))) for _ in range(600)]
    rows = [(None if i == 5 else i, t, "kept", "replaced") for i, t in enumerate(texts)]
    got = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, others string, form string"))
    assert got.columns == ["doc_id", "others", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = {r.doc_id: r for r in got.withColumn("restored", restore("output", "form")).collect()}
    assert len(got) == len(rows)
    forms = set()
    for key, text, *_ in rows:
        r = got[key]
        assert (r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(key, text)
        assert r.restored == (text or "")
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_every_rank_is_reached():
    widths = np.random.default_rng(1).integers(1, 9, 5000)
    want = np.append(0, np.cumsum(widths))
    assert (code_points_before(build_lanes(widths), np.arange(5001)) == want).all()


def test_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
