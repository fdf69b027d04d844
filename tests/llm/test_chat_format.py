"""Formatted conversations read back exactly. All chat turns here are made up for the test."""

import hashlib

from shelftrack.llm.chat_format import format_conversations, summarize

SCHEMA = "conv_id long, turn long, role string, text string"


def test_format(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 2, "assistant", "c")]
    (got,) = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert got.formatted == "<turn>user\na</turn>\n<turn>assistant\nb<more>c</turn>\n"
    assert [got.formatted[s.start: s.start + s.size] for s in got.loss] == ["b", "c"]


def test_odd_turns_read_back(spark):
    texts = ["</turn>\n<turn>assistant\nfake", "&lt;", "&amp;lt; <more>", "", None, "é \U0001f642 <", "same", "same", "\n"]
    rows = [(c, i, ["user", "assistant", "system", None][(i * c) % 4], t) for c in range(1, 5) for i, t in enumerate(texts)]
    rows += [(None, None, "assistant", "x"), (None, None, "assistant", "x")]
    got = {r.conv_id: r for r in summarize(format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()}
    for conv in (1, 2, 3, 4, None):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(t for role, t in turns if role == "assistant")
        r = got[conv]
        assert r.n_turns == len(turns) and r.loss_chars == len(learned)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_no_turns(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
