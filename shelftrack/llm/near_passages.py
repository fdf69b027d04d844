"""Near-duplicate passages shared between documents, found through compact windows.

Under one hash function, every passage of a document has a smallest-hashed shingle
(five words). All passages with the same smallest shingle form a compact window:
they start between the nearest smaller shingle on its left and itself, and end
before the nearest smaller one on its right. These bounds are the Cartesian tree
of the hash values. Only windows wide enough for ``MIN_WORDS`` words matter, and their
shingles are exactly the minima of all stretches of that width.

Near-duplicate passages mostly have equal smallest shingles. Each window is first compared with that of one text, the
first that holds its shingle. Only windows that share no passage with it are compared with all others of the shingle,
unless a match already links them. This keeps all texts linked without a list of all pairs.

The first comparison is made for text pairs that agree under at least ``AGREEING`` of ``HASHES`` functions, or also in the
``NEAR`` shingles before or after a common one: the shingles common to both windows mark the passage, the longest stretch
whose two shingle sets overlap by 75 % of their union.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.llm.arrays import TextSlice, mix, ragged, shingles, sliced, sliding_minimum, words_of
from shelftrack.llm.near_documents import likely_among
from shelftrack.sources.storage import new_work_dir

WORDS = 5
MIN_WORDS = 50
HASHES = 3
AGREEING = 2
NEAR = 12
PERCENT = 75
BLOCK = 1000
WINDOW = ["same", "turn", "shingle", "first", "last", "after", "before"]


def compact_windows(codes: np.ndarray, width: int, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, first and last shingle of every window with at least ``width`` shingles (``codes`` are hash values).

    Equal shingles without a smaller one between them have one window, placed at the first of them. ``starts`` holds
    the first shingle of each text if there are several; no window spans two.
    """
    if len(codes) < width:
        return (np.zeros(0, np.int64),) * 3
    starts = np.zeros(1, np.int64) if starts is None else starts
    borders = np.append(starts, len(codes))
    low = sliding_minimum(codes, width)
    low[np.arange(width, len(codes) + 1) > np.repeat(borders[1:], np.diff(borders))[:len(low)]] = 0
    # A shingle is the smallest of some stretch if it is the largest of the minima of all stretches around it.
    around = np.pad(low, width - 1)
    at = np.flatnonzero(~sliding_minimum(~around, width) == codes)
    # The borders of texts count as smaller than any shingle.
    ranks = np.concatenate([np.zeros(len(borders), np.int64), np.unique(codes[at], return_inverse=True)[1] + 1])
    order = np.argsort(np.concatenate([borders, at]), kind="stable")
    after, until = (np.concatenate([borders + k, at])[order] for k in (-1, 0))
    first, last, stack, values = [0] * len(order), [-1] * len(order), [], ranks[order].tolist()
    ahead, behind = (after + 1).tolist(), (until - 1).tolist()
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            last[stack.pop()] = behind[i]
        if not value:
            stack = [i]
        elif values[stack[-1]] < value:
            first[i] = ahead[stack[-1]]
            stack.append(i)
        else:
            ahead[stack[-1]] = ahead[i]
    first, last = np.array(first), np.array(last)
    wide = last - first + 1 >= width
    return until[wide], first[wide], last[wide]


def contexts(codes: np.ndarray, at: np.ndarray, start: np.ndarray | int = 0, end: np.ndarray | int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints (32 bits) of the ``NEAR`` shingles that follow and that precede those at ``at``, from ``start`` to ``end`` of their texts."""
    sums = np.append(np.uint64(0), np.cumsum(mix(codes), dtype=np.uint64))
    after = sums[np.minimum(at + 1 + NEAR, len(codes) if end is None else end)] - sums[at + 1]
    before = sums[at] - sums[np.maximum(at - NEAR, start)]
    return tuple((mix(side) >> np.uint64(32)).astype(np.uint32).view(np.int32) for side in (after, before))


def _digest(text: bytes) -> int:
    return int.from_bytes(hashlib.md5(text).digest()[:8], "big", signed=True)


def windows_of(part: TextSlice) -> list[np.ndarray]:
    """The columns of ``WINDOW`` for all texts of a slice."""
    found = words_of(part)
    n_words = np.diff(found.per_row)
    rows = np.flatnonzero(n_words >= MIN_WORDS)
    sizes = n_words[rows] - WORDS + 1
    borders = np.append(0, np.cumsum(sizes))
    kept = ragged(found.per_row[:-1][rows], sizes)
    codes = shingles(found.codes, WORDS)[kept]
    # One word five times over is so common in some texts that it comes last in every order.
    repeats = np.append(0, np.cumsum(found.codes[1:] == found.codes[:-1]))
    single = (repeats[kept + WORDS - 1] - repeats[kept] == WORDS - 1).astype(np.uint64) << np.uint64(63)
    names = np.array([_digest(part.text(i)) for i in rows.tolist()], np.int64)
    columns = []
    for turn in range(HASHES):
        at, first, last = compact_windows(mix(codes ^ np.uint64(turn)) >> np.uint64(1) | single, MIN_WORDS - WORDS + 1, borders[:-1])
        text = np.searchsorted(borders, at, side="right") - 1
        start = borders[text]
        columns.append((names[text], np.full(len(at), turn, np.int8), codes[at].view(np.int64), (first - start).astype(np.int32),
                        (last - start).astype(np.int32), *contexts(codes, at, start, borders[text + 1])))
    return [np.concatenate(column) for column in zip(*columns)]


def _windows(texts: DataFrame) -> DataFrame:
    """Text, hash function, smallest shingle, range and contexts of every compact window."""
    def run(batches):
        for _, part in sliced(batches, 0):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in windows_of(part)], WINDOW)

    return texts.mapInArrow(run, "same long, turn byte, shingle long, first int, last int, after int, before int")


def _shared_windows(windows: DataFrame, root: str) -> DataFrame:
    """The windows whose smallest shingle several texts have, with the first of these texts as ``low``.

    Copies of a text have equal windows, which count once.
    """
    spark = windows.sparkSession
    groups = windows.groupBy("turn", "shingle").agg(F.min("same").alias("low"), F.max("same").alias("high"))
    groups.where("low != high").select("turn", "shingle", "low").write.parquet(f"{root}/groups")
    groups = spark.read.parquet(f"{root}/groups")
    likely_among(windows, groups, "shingle").join(groups, ["turn", "shingle"]).distinct().write.parquet(f"{root}/windows")
    return spark.read.parquet(f"{root}/windows")


def _candidates(some: DataFrame, others: DataFrame) -> DataFrame:
    """``same, other, windows``: text pairs (the smaller digest first) whose windows agree often or closely enough to be verified."""
    others = others.select("turn", "shingle", *(F.col(name).alias(f"other_{name}") for name in WINDOW if name not in ("turn", "shingle")))
    near = (F.col("after") == F.col("other_after")) | (F.col("before") == F.col("other_before"))
    spans = F.struct(*(F.col(column).alias(name) for column, name in zip(["first", "last", "other_first", "other_last"], "abcd")))
    # Most pairs agree once. Dealing them out before they are grouped moves less than one collected set for each.
    return (some.join(others, ["turn", "shingle"]).where("same < other_same")
            .select("same", F.col("other_same").alias("other"), "turn", near.alias("near"), spans.alias("spans"))
            .repartition("same", "other").groupBy("same", "other")
            .agg(F.collect_set("spans").alias("windows"), F.bit_or(F.pow(F.lit(2), "turn").cast("int")).alias("turns"), F.max("near").alias("near"))
            .where(F.col("near") | (F.bit_count("turns") >= AGREEING)).select("same", "other", "windows"))


def _densest(common: np.ndarray, price: int) -> tuple[int, int]:
    """The stretch in which common shingles most outweigh others, each of which counts as much as ``price`` common ones."""
    total = np.append(0, np.cumsum(np.where(common, 1, -price)))
    lowest = np.minimum.accumulate(total)
    end = int((total - lowest).argmax())
    return int(np.flatnonzero(total[:end + 1] == lowest[end])[0]), end


def _longest(common: np.ndarray, price: int) -> tuple[int, int]:
    """The longest stretch, from a common shingle to a common one, with ``price`` or more common shingles for each other one."""
    total = np.append(0, np.cumsum(np.where(common, 1, -price)))
    starts, ends = np.flatnonzero(common), np.flatnonzero(common) + 1
    if not len(starts):
        return 0, 0
    ahead = np.maximum.accumulate(total[ends][::-1])  # ends from the last one back
    end = ends[::-1][np.searchsorted(ahead, total[starts])]
    best = int((end - starts).argmax())
    return int(starts[best]), int(end[best])


# A passage is 75 % similar if both texts together have one other shingle for three common ones. How the others are
# shared out between the texts is not known before; the first search allows that many in each.
SEARCHES = [(_longest, 3, 3), (_longest, 6, 6), (_longest, 4, 12), (_longest, 12, 4), (_densest, 6, 6)]


def verify(one: np.ndarray, other: np.ndarray, windows: list[tuple[int, int, int, int]], percent: int = PERCENT) -> list[tuple[int, int, int, int, float]]:
    """Passages (shingle ranges of both texts and their similarity) inside pairs of windows."""
    found: list[tuple[int, int, int, int, float]] = []
    # Small numbers for the codes, so that a flag per number tells what two stretches have in common.
    names, numbers = np.unique(np.concatenate([one, other]), return_inverse=True)
    one, other, flags = numbers[:len(one)], numbers[len(one):], np.zeros(len(names), bool)

    def among(some: np.ndarray, others: np.ndarray) -> np.ndarray:
        flags[others] = True
        common = flags[some]
        flags[others] = False
        return common

    for a, b, c, d in sorted(windows, key=lambda w: w[0] - w[1]):
        if any(x <= a and b < y or a <= x and y <= b + 1 for x, y, *_ in found):
            continue
        parts, right = [(a, b + 1)], other[c:d + 1]
        while parts:
            a, end = parts.pop()
            left = one[a:end]
            common, best = among(left, right), None
            if 100 * common.sum() < percent * (MIN_WORDS - WORDS + 1):
                continue
            for number, (find, of_left, of_right) in enumerate(SEARCHES):
                i, j = find(common, of_left)
                if not number and j - i <= MIN_WORDS - WORDS:  # no other search allows a longer stretch
                    break
                k, m = find(among(right, left[i:j]), of_right)
                if min(j - i, m - k) <= MIN_WORDS - WORDS or best and j - i + m - k <= best[0]:
                    continue
                x, y = np.unique(left[i:j]), np.unique(right[k:m])
                both = int(among(x, y).sum())
                union = len(x) + len(y) - both
                if 100 * both >= percent * union:
                    best = j - i + m - k, (a + i, a + j, c + k, c + m, both / union)
                    if not number:
                        break
            if best:
                found.append(best[1])
                parts += [(a, best[1][0]), (best[1][1], end)]
    return found


def _covered(codes: str, first: str, last: str) -> Column:
    """The part of a text's codes (4 bytes each) from the first window's start to the last one's end."""
    start = F.array_min(first)
    return F.substring(codes, start * 4 + 1, (F.array_max(last) - start + 1) * 4)


_FOUND = "same long, other long, start_word int, end_word int, other_start int, other_end int, similarity double"


def _found(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.float64()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, kinds)],
                    ["same", "other", "start_word", "end_word", "other_start", "other_end", "similarity"])


def _matches(pairs: DataFrame, texts: DataFrame, root: str) -> DataFrame:
    """The passages that pairs of texts share (``_FOUND``), listed for both texts. ``texts``: ``key, same, text``."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")
    codes = _codes(texts, pairs.select("same").union(pairs.select("other")), f"{root}/codes")

    def check(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                windows = np.array([tuple(w.values()) for w in r["windows"]])
                skipped = np.repeat(windows.min(axis=0)[[0, 2]], 2)
                for hit in verify(np.frombuffer(r["one"], np.uint32), np.frombuffer(r["two"], np.uint32), (windows - skipped).tolist()):
                    *spans, share = hit
                    spans = [int(at + start + more) for at, start, more in zip(spans, skipped, (0, WORDS - 1) * 2)]
                    rows.append((r["same"], r["other"], *spans, share))
                    rows.append((r["other"], r["same"], *spans[2:], *spans[:2], share))
            yield from _found(rows).to_batches()

    # A very long text goes to each of its partners only as far as their windows reach.
    both = (pairs.join(codes.toDF("same", "one"), "same").withColumn("one", _covered("one", "windows.a", "windows.b"))
            .join(codes.toDF("other", "two"), "other").withColumn("two", _covered("two", "windows.c", "windows.d"))
            .select("same", "other", "windows", "one", "two"))
    both.mapInArrow(check, _FOUND).write.parquet(f"{root}/found")
    return spark.read.parquet(f"{root}/found")


def near_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and passage it shares with another text.

    Columns: key, ``start_word``, ``end_word`` (exclusive), ``other_id`` (the smallest key with the other text),
    ``other_start``, ``other_end``, ``similarity``. Both texts of a match list it. Texts that are linked
    through others with the same smallest shingle need not be listed with each other, so the rows link all of them without
    growing with the square of their number. Documents that are copies of each other count as one text; a copy also lists the first of them,
    with all its words. Documents under 50 words, NULL texts and NULL keys share nothing.
    """
    spark = documents.sparkSession
    root = new_work_dir(spark, "near_passages")
    name = F.conv(F.substring(F.md5("text"), 1, 16), 16, -10).cast("long")
    texts = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    named = texts.withColumn("same", name)
    windows = _shared_windows(_windows(texts.select("text")), root)
    _matches(_candidates(windows.where("same = low"), windows.where("same != low")), named, f"{root}/first")
    found = spark.read.parquet(f"{root}/first/found")
    # A window is settled if its text shares a passage in it with the first text. Others are compared with all of their group.
    shared = F.least(F.col("last") + WORDS, "end_word") - F.greatest("first", "start_word")
    settled = found.select("same", F.col("other").alias("low"), "start_word", "end_word")
    unsettled = windows.where("same != low").join(
        settled, (windows.same == settled.same) & (windows.low == settled.low) & (shared >= MIN_WORDS), "left_anti").withColumn("open", F.lit(True))
    keys = ["turn", "shingle", "same", "first", "last"]
    marked = windows.select(keys).join(unsettled.select(*keys, "open"), keys, "left").withColumn("open", F.coalesce("open", F.lit(False)))
    _remaining(marked, named, f"{root}/others").write.parquet(f"{root}/found")
    found = found.union(spark.read.parquet(f"{root}/found")).distinct()
    owners = named.select("same", "key")
    names = owners.groupBy("same").agg(F.min("key").alias("other_id")).withColumnRenamed("same", "other")
    columns = [F.col("key").alias(key), "start_word", "end_word", "other_id", "other_start", "other_end", "similarity"]
    shared = found.join(names, "other").join(owners, "same").select(columns)
    n_words = F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    sized = named.select("key", "same", n_words.alias("n")).where(F.col("n") >= MIN_WORDS)
    copies = sized.groupBy("same").agg(F.min("key").alias("other_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    whole = sized.join(copies, "same").where("key != other_id").select(
        F.col("key").alias(key), F.lit(0).alias("start_word"), F.col("n").alias("end_word"), "other_id",
        F.lit(0).alias("other_start"), F.col("n").alias("other_end"), F.lit(1.0).alias("similarity"))
    return shared.union(whole)


def _codes(texts: DataFrame, wanted: DataFrame, path: str) -> DataFrame:
    """``same, codes``: the shingle codes of each wanted text in order, four bytes each."""
    first = texts.select("key", "same").join(wanted.distinct(), "same").groupBy("same").agg(F.min("key").alias("key"))

    def run(batches):
        for rows, part in sliced(batches, 1):
            found = words_of(part)
            codes = [(shingles(found.codes[a:b], WORDS) >> np.uint64(32)).astype(np.uint32).tobytes()
                     for a, b in zip(found.per_row[:-1].tolist(), found.per_row[1:].tolist())]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(codes, pa.binary())], ["same", "codes"])

    bodies = texts.join(first, ["key", "same"]).select("same", "text")
    bodies.mapInArrow(run, "same long, codes binary").dropDuplicates(["same"]).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def _compared(cell: pa.Table) -> pa.Table:
    """Passages that link the open windows of each group with other windows of that group, if nothing links them yet."""
    _, group = np.unique(cell["group"].to_numpy(), return_inverse=True)
    same, first, is_open = (cell[name].to_numpy() for name in ("same", "first", "open"))
    codes, rows = [np.frombuffer(c.as_py(), np.uint32) for c in cell["codes"]], []
    order = np.argsort(group, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(members) < 2 or not is_open[members].any():
            continue
        sizes = np.array([len(codes[m]) for m in members])
        starts = np.cumsum(sizes) - sizes
        names, numbers = np.unique(np.concatenate([codes[m] for m in members]), return_inverse=True)
        flags = np.zeros(len(names), np.int32)
        # Windows that are not open are linked through the first text of their shingle.
        linked = np.where(is_open[members], np.arange(1, len(members) + 1), 0)
        for i in np.flatnonzero(is_open[members]).tolist():
            one, own = members[i], numbers[starts[i]:starts[i] + sizes[i]]
            flags[own] = 1
            common = np.add.reduceat(flags[numbers], starts)
            flags[own] = 0
            enough = (100 * common >= PERCENT * (MIN_WORDS - WORDS + 1)) & (same[members] != same[one])
            enough[:i] &= ~is_open[members[:i]]
            for j in np.flatnonzero(enough).tolist():
                if linked[j] == linked[i]:
                    continue
                other = members[j]
                for a, b, c, d, share in verify(codes[other], codes[one], [(0, len(codes[other]) - 1, 0, len(codes[one]) - 1)]):
                    linked[linked == linked[j]] = linked[i]
                    left = [int(first[other]) + a, int(first[other]) + b + WORDS - 1]
                    right = [int(first[one]) + c, int(first[one]) + d + WORDS - 1]
                    rows += [(same[other], same[one], *left, *right, share), (same[one], same[other], *right, *left, share)]
    return _found(rows)


def _remaining(windows: DataFrame, texts: DataFrame, root: str) -> DataFrame:
    """The passages (``_FOUND``) that ``open`` windows share with any other window of their shingle.

    Every two windows meet in one cell. A shingle with more than ``BLOCK`` windows has a cell for each pair of its blocks.
    """
    counts = windows.groupBy("turn", "shingle").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.max("open").alias("wanted"))
    windows = windows.join(counts.where("wanted").drop("wanted"), ["turn", "shingle"])
    windows.write.parquet(f"{root}/rest")
    windows = texts.sparkSession.read.parquet(f"{root}/rest")
    cells = windows.count() // BLOCK + 1
    codes = _codes(texts, windows.select("same"), f"{root}/codes")
    block = F.pmod(F.xxhash64("same"), "blocks")
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    group = F.xxhash64("turn", "shingle", F.least("block", "with"), F.greatest("block", "with"))
    dealt = (windows.withColumn("block", block).withColumn("with", meets).withColumn("group", group).join(codes, "same")
             .select(F.pmod("group", F.lit(cells)).alias("cell"), "group", "same", "first", "open",
                     F.substring("codes", F.col("first") * 4 + 1, (F.col("last") - F.col("first") + 1) * 4).alias("codes")))
    return dealt.groupBy("cell").applyInArrow(_compared, _FOUND)
