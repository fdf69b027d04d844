"""Remove every byte that belongs to a long passage found elsewhere too.

A passage is any string of ``LENGTH`` bytes; it is repeated if the same string also
starts at another place of any text. Sorting all suffixes of all texts would
find them side by side, but most texts share nothing, so only some suffixes are
sorted:

1. Every passage has an anchor, the smallest-hashed 40-byte string within it.
   Equal passages have equal anchors at equal places. Anchors that occur once
   in the whole corpus are dropped, and with them most text.
2. Suffixes starting at the remaining anchors are sorted. Each task sorts its own
   and writes them front-coded: the length of the prefix shared with the
   suffix before, and the rest. Runs are exchanged by value range and merged by
   loser trees that keep, for every waiting suffix, the length of the prefix it
   shares with the last winner, so a known prefix is never compared again.
3. In sorted order, suffixes that share the part of a passage after its anchor
   are neighbours. Those that also have equal bytes before the anchor hold
   the same passage.

An anchor that very many texts share, such as one in a licence line, would bring all of them into one range. Its
passages are divided by where the anchor stands in them. Those of one part have most of their bytes in common,
not only the anchor, and are sent to the range which these bytes name.

Texts that are copies of each other are treated as one text and repeated as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelftrack.llm.arrays import _CODES, BASE, fingerprints, mix, prefix_sums, sliced, sliding_minimum, unused_names
from shelftrack.llm.near_documents import divided, likely_among
from shelftrack.sources.storage import new_work_dir, stored

LENGTH = 200
ANCHOR = 40
RUN_SUFFIXES = 20_000
COMMON = 4_000  # an anchor of more texts than this is common
PART = 41  # neighbouring places of a common anchor that are sorted together; four parts cover all 161


def anchored_windows(part) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring passages with one anchor: row, first start, last start, anchor position, anchor hash.

    Positions count from the slice's first byte.
    """
    size = len(part.data)
    if size < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    sums = prefix_sums(part.data)
    at = np.arange(size - ANCHOR + 1)
    hashes = fingerprints(sums, at, at + ANCHOR)
    # Ties in the upper bits go to the earlier position, which is a property of the passage too.
    bits = np.uint64(max(20, int(size).bit_length()))
    lowest = sliding_minimum((hashes >> bits << bits) | at.astype(np.uint64), LENGTH - ANCHOR + 1)
    anchor = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    lengths = np.diff(part.offsets)
    row = np.repeat(np.arange(len(part)), lengths)[: len(anchor)]
    valid = np.arange(len(anchor)) + LENGTH <= part.offsets[row + 1]
    begins = np.flatnonzero(valid & np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | ~valid[:-1]))
    ends = np.flatnonzero(valid & np.append((anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | ~valid[1:], True))
    return row[begins], begins, ends, anchor[begins], hashes[anchor[begins]]


def shared_length(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree in their first ``known`` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """For each sorted string the prefix length shared with the one before it, and the rest."""
    shared = np.zeros(len(strings), np.int64)
    for i in range(1, len(strings)):
        shared[i] = shared_length(strings[i - 1], strings[i], 0)
    return shared, [s[h:] for s, h in zip(strings, shared.tolist())]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int]]:
    """Merge front-coded sorted runs: the run each next string comes from, and the prefix it shares with the one before."""
    count = len(runs)
    heads, places = [b""] * count, [-1] * count

    def advance(run: int) -> int:
        """Decode the run's next string; returns the prefix shared with its last one, or -1 at the end."""
        places[run] += 1
        shared, rests = runs[run]
        if places[run] == len(rests):
            return -1
        h = shared[places[run]]
        heads[run] = heads[run][:h] + rests[places[run]]
        return h

    losers: list[tuple[int, int]] = [(-1, -1)] * count

    def play(run: int, h: int, other: int, g: int) -> tuple[int, int, int, int]:
        """Winner and loser of two strings that share ``h`` and ``g`` bytes with the last string put out."""
        if h != g or h < 0:
            return (run, h, other, g) if h >= g else (other, g, run, h)
        known = shared_length(heads[run], heads[other], h)
        first = heads[run][known:known + 1] <= heads[other][known:known + 1]
        return (run, h, other, known) if first else (other, g, run, known)

    def build(node: int) -> tuple[int, int]:
        if node >= count:
            return node - count, advance(node - count)
        run, h, other, g = play(*build(2 * node), *build(2 * node + 1))
        losers[node] = other, g
        return run, h

    run, h = build(1) if count > 1 else (0, advance(0))
    while h >= 0:
        yield run, h
        leaf, h = run, advance(run)
        node = (leaf + count) // 2
        while node:
            run, h, other, g = play(run, h, *losers[node])
            losers[node] = other, g
            node //= 2


def repeated_starts(shared: np.ndarray, before: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeated passages among sorted suffixes, as (suffix, how far before its anchor the passage starts).

    ``before`` holds the bytes left of each anchor, nearest first; a suffix stands for passages that start
    ``least`` to ``most`` bytes before its anchor.
    """
    found, distance = [], []
    left, power = np.zeros(len(shared), np.uint64), 1
    for back in range(LENGTH - ANCHOR + 1):
        if back:
            left += _CODES[before[:, back - 1]] * np.uint64(power)
            power = power * BASE % 2**64
        own = np.flatnonzero((least <= back) & (back <= most))
        group = np.cumsum(shared < LENGTH - back).astype(np.uint64)[own]
        code = mix(mix(left[own]) + group)
        order = np.argsort(code)
        equal = code[order][1:] == code[order][:-1]
        again = np.append(equal, False) | np.append(False, equal) if len(own) else np.zeros(0, bool)
        found.append(own[order[again]])
        distance.append(np.full(len(found[-1]), back))
    return np.concatenate(found), np.concatenate(distance)


_RUN = "place int, shared binary, sizes binary, rests binary, before binary, owners binary, spots binary"


def _listed(lists: pa.ListArray, row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is in the list of its row."""
    of_row = mix(np.repeat(np.arange(len(lists), dtype=np.uint64), np.diff(lists.offsets.to_numpy())))
    return np.isin(mix(row.astype(np.uint64)) ^ hashes, of_row ^ lists.flatten().to_numpy().view(np.uint64))


def _sorted_runs(texts: DataFrame, cuts: list[int], ranges: int) -> DataFrame:
    """Front-coded runs of the suffixes at repeated anchors of ``same, text, anchors, common``, one row per run and value range (of ``ranges``)."""
    limits = np.array([c.to_bytes(7, "big") for c in cuts], "S7")

    def flush(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        rows.sort(key=lambda r: r[0])
        places = np.searchsorted(limits, np.array([r[0][:7] for r in rows], "S7"), side="right")
        named = np.array([r[1] for r in rows])
        places = np.where(named < 0, places, named)
        order = np.argsort(places, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(places[order])) + 1):
            own = [rows[i] for i in some.tolist()]
            shared, rests = front_code([r[0] for r in own])
            columns = [shared.astype(np.uint8), np.fromiter(map(len, rests), np.uint8, len(own)), b"".join(rests), b"".join(r[2] for r in own),
                       b"".join(r[3] for r in own), np.array([r[4:] for r in own], np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([places[some[0]]], pa.int32()), *(pa.array([x if isinstance(x, bytes) else x.tobytes()], pa.binary()) for x in columns)],
                ["place", "shared", "sizes", "rests", "before", "owners", "spots"])

    def run(batches):
        rows: list[tuple] = []
        for some, part in sliced(batches, 1):
            owners, raw = some.column(0).to_pylist(), part.data.tobytes()
            row, first, last, anchor, hashes = anchored_windows(part)

            def add(which: np.ndarray, starts: np.ndarray, ends: np.ndarray, places: np.ndarray) -> None:
                found = (row[which], starts[which], ends[which], anchor[which], places[which])
                for r, a, b, p, place in zip(*(x.tolist() for x in found)):
                    rows.append((raw[p: b + LENGTH], place, raw[a:p][::-1].ljust(LENGTH - ANCHOR, b"\0"), owners[r],
                                 p - b, p - a, p - int(part.offsets[r])))

            common = _listed(some.column(3), row, hashes)
            add(_listed(some.column(2), row, hashes) & ~common, first, last, np.full(len(row), -1))
            if common.any():
                sums = prefix_sums(part.data)
                for least in range(0, LENGTH - ANCHOR + 1, PART):
                    most = min(least + PART - 1, LENGTH - ANCHOR)
                    a, b = np.maximum(first, anchor - most), np.minimum(last, anchor - least)
                    which = common & (a <= b)
                    # All passages of this part hold the bytes from the last possible start to the first possible end.
                    shared = np.zeros(len(row), np.uint64)
                    shared[which] = fingerprints(sums, anchor[which] - least, anchor[which] - most + LENGTH)
                    add(which, a, b, (shared % np.uint64(ranges)).astype(np.int64))
            if len(rows) >= RUN_SUFFIXES:
                yield from flush(rows)
                rows = []
        if rows:
            yield from flush(rows)

    return texts.select("same", "text", "anchors", "common").mapInArrow(run, _RUN)


def _merge_range(table: pa.Table) -> pa.Table:
    """Merge all runs of one value range and report the repeated passages as ranges of their starts."""
    runs, before, owners, spots, begin = [], [], [], [], [0]
    for r in table.to_pylist():
        ends = np.cumsum(np.frombuffer(r["sizes"], np.uint8).astype(np.int64)).tolist()
        runs.append((list(r["shared"]), [r["rests"][a:b] for a, b in zip([0, *ends[:-1]], ends)]))
        before.append(np.frombuffer(r["before"], np.uint8).reshape(-1, LENGTH - ANCHOR))
        owners.append(np.frombuffer(r["owners"], "V16"))
        spots.append(np.frombuffer(r["spots"], np.int64).reshape(-1, 3))
        begin.append(begin[-1] + len(ends))
    used, order, shared = begin[:-1], [], []
    for run, h in merge_runs(runs):
        order.append(used[run])
        used[run] += 1
        shared.append(h)
    least, most, anchor = np.concatenate(spots)[order].T
    suffix, back = repeated_starts(np.array(shared), np.concatenate(before)[order], least, most)
    start, owner = anchor[suffix] - back, np.array(order)[suffix]
    sorting = np.lexsort((start, owner))
    start, owner = start[sorting], owner[sorting]
    first = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(owner) != 0))) if len(start) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(start)) - 1 if len(first) else first
    names = np.concatenate(owners)[owner[first]] if len(first) else []
    return pa.table({"same": pa.array([x.tobytes() for x in names], pa.binary()),
                     "first": pa.array(start[first], pa.int64()), "last": pa.array(start[last], pa.int64())})


def _anchors(texts: DataFrame) -> DataFrame:
    """``doc, rest, anchor, head, twice``: the anchors of every text, for some the first bytes there, and whether it has two such.

    ``doc`` and ``rest`` are the first two groups of seven bytes of the text's MD5 digest.
    """
    def run(batches):
        for _, part in sliced(batches, 0):
            row, _, _, anchor, hashes = anchored_windows(part)
            digests = [hashlib.md5(part.text(i)).digest() for i in range(len(part))]
            docs, rests = (np.array([int.from_bytes(d[k: k + 7], "big") for d in digests], np.int64) for k in (0, 7))
            order = np.lexsort((hashes, row))
            row, anchor, hashes = row[order], anchor[order], hashes[order]
            new = np.append(True, (np.diff(row) != 0) | (hashes[1:] != hashes[:-1])) if len(row) else np.zeros(0, bool)
            first = np.flatnonzero(new)
            head = np.zeros(len(first), np.int64)
            for k in range(7):
                head = head << 8 | part.data[anchor[first] + k]
            # One in 64 is plenty to divide the values into ranges. Drawn per text, so that frequent anchors count in full.
            sampled = pa.array(head, mask=mix(hashes[first] ^ docs[row[first]].view(np.uint64)) % np.uint64(64) != 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[row[first]]), pa.array(rests[row[first]]), pa.array(hashes[first].view(np.int64)), sampled,
                 pa.array(np.diff(np.append(first, len(row))) > 1)], ["doc", "rest", "anchor", "head", "twice"])

    return texts.mapInArrow(run, "doc long, rest long, anchor long, head long, twice boolean")


def repeated_spans(documents: DataFrame, text: str) -> DataFrame:
    """``same, spans``: for each text with repeated passages its MD5 digest and ranges (first, last) of their starts in bytes."""
    spark = documents.sparkSession
    root = new_work_dir(spark, "repeated_passages")
    texts = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text")).where(F.octet_length("text") >= LENGTH)
    _anchors(texts).write.parquet(f"{root}/anchors")
    anchors = spark.read.parquet(f"{root}/anchors")
    repeated = (anchors.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b"), F.max("twice").alias("twice"), F.count(F.lit(1)).alias("n"))
                .where("a != b or twice").select("anchor", (F.col("n") > COMMON).alias("common")))
    anchors.join(repeated, "anchor").select("doc", "rest", "anchor", "head", "common").write.parquet(f"{root}/repeated")
    kept = spark.read.parquet(f"{root}/repeated")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = kept.where("not common").agg(F.percentile_approx("head", [k / ranges for k in range(1, ranges)] or [0.5], 10_000)).first()[0]
    hexed = F.md5("text")
    # Texts are grouped and joined by the same two numbers, so that they are shuffled once, and most without a repeated anchor never.
    own = [F.conv(F.substring(hexed, k, 14), 16, 10).cast("long").alias(name) for k, name in ((1, "doc"), (15, "rest"))]
    one = likely_among(texts.select(*own, "text"), kept, "doc").groupBy("doc", "rest").agg(F.any_value("text").alias("text")).withColumn("same", F.unhex(hexed))
    wanted = kept.groupBy("doc", "rest").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("common"), F.col("anchor"))).alias("common"))
    runs = _sorted_runs(one.join(wanted, ["doc", "rest"]), sorted(set(cuts or [])), ranges)
    found = runs.groupBy("place").applyInArrow(_merge_range, "same binary, first long, last long")
    copied = (texts.groupBy(F.unhex(hexed).alias("same"), F.octet_length("text").alias("size")).agg(F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("same", F.lit(0).cast("long").alias("first"), (F.col("size") - LENGTH).cast("long").alias("last")))
    return found.unionByName(copied).groupBy("same").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def remove_repeated_passages(documents: DataFrame, text: str = "text", output: str = "kept") -> DataFrame:
    """Add ``output`` (binary: the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` to every row.

    NULL counts as empty. Existing columns of these names are replaced. Removing bytes may cut a character in two.
    """
    added = [output, "n_bytes", "n_removed", "n_spans"]
    rows = documents.drop(*(c for c in added if c != text))
    names = rows.columns
    place = names.index(text)
    own, same, found = unused_names(names, "own", "same", "spans")
    spans = stored(repeated_spans(documents, text), "repeated_spans").withColumnsRenamed({"same": same, "spans": found})
    named = rows.withColumn(own, F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))))
    # Texts that keep all their bytes are not shuffled.
    cut, whole = divided(named, spans.select(F.col(same).alias(own)), own)
    joined = (cut.join(spans, F.col(own) == F.col(same), "left").select(*names, found)
              .union(whole.select(*names, F.lit(None).cast(spans.schema[found].dataType).alias(found))))

    def run(batches):
        for some, part in sliced(batches, place):
            kept, removed, pieces = [], [], []
            for i, ranges in enumerate(some.column(len(names)).to_pylist()):
                value, out, end, gone, n = part.text(i), [], 0, 0, 0
                for a, b in sorted((r["first"], r["last"] + LENGTH) for r in ranges or ()):
                    if a > end or not n:
                        out.append(value[end:a])
                        gone, n = gone + b - a, n + 1
                        end = b
                    elif b > end:
                        gone, end = gone + b - end, b
                kept.append(b"".join(out) + value[end:])
                removed.append(gone)
                pieces.append(n)
            yield pa.RecordBatch.from_arrays(
                [*some.columns[:-1], pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (np.diff(part.offsets), removed, pieces))],
                [*names, *added])

    numbers = [T.StructField(n, T.LongType()) for n in added[1:]]
    return joined.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(output, T.BinaryType()), *numbers]))
