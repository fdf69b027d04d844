"""Pieces cover each document, fill sequences without gaps, and need few sequences."""

import os
import random
from collections import defaultdict

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from shelftrack.llm.byte_bpe import PATTERN
from shelftrack.llm.packing import pack_documents, plan_patterns


def test_patterns_use_every_piece_once():
    rng = random.Random(4)
    for capacity in (16, 64):
        counts = {n: rng.randrange(40) for n in range(1, capacity + 1)}
        used = defaultdict(int)
        for times, parts in plan_patterns(counts, capacity):
            assert times > 0 and sum(parts) <= capacity
            for part in parts:
                used[part] += times
        assert dict(used) == {k: v for k, v in counts.items() if v}


def test_exact_complements_leave_no_waste():
    assert sum(n for n, _ in plan_patterns({10: 5, 6: 5}, 16)) == 5
    assert sum(n for n, _ in plan_patterns({9: 4, 4: 4, 3: 4}, 16)) == 4
    assert sum(n for n, _ in plan_patterns({8: 3, 4: 3, 3: 3, 1: 3}, 16)) == 3
    assert plan_patterns({}, 16) == []


def test_documents_fill_sequences(spark, ranks):
    encode = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["one", "two", "three!"], k=rng.randrange(90))) for _ in range(120)] + [None, "", "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("text", "body")
    rows = pack_documents(docs, ranks, text="body", capacity=32).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc, text in enumerate(texts):
        ids, at = encode(text or "") + [2], 0
        for r in sorted(by_doc[doc], key=lambda r: r.piece):
            part = ids[at: at + r.length]
            assert r.start == at and r.ids == np.array(part, "<u4").tobytes()
            at += r.length
        assert at == len(ids) and len(by_doc[doc]) == -(-len(ids) // 32)
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 32
    assert len(by_sequence) <= 1.03 * sum(r.length for r in rows) / 32 + 2


def test_ids_equal_the_tokenizers_library(spark, ranks):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    mark = "<|endoftext|>"
    texts = ["plain text", mark, f"a {mark}  b\n{mark}{mark} c ", f"{mark}x", "<|endoftext", None, f"a {mark}  b\n{mark}{mark} c "]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in pack_documents(docs, ranks).collect()}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}


def test_no_documents(spark, ranks):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
