"""Exact similarity join of documents on their word n-grams.

A document is the set of its distinct five-word shingles. Two documents link when
the sets' intersection is at least 75 % of their union; linked documents form
groups.

1. Each set is reduced to ``HASHES`` minimum hashes. Documents with equal sets are
   one from here on, stood for by the smallest key.
2. Bands of the minimum hashes bring likely partners together: each document is
   compared with one member of its band's bucket, by minimum hashes alone, and
   those that may be similar form families. A pair at the threshold shares no
   band with a chance of about one in 10**7.
3. Within a family the sets themselves are joined through a prefix tree. Sets
   are stored in a global order, rarest shingle first, so near copies share
   long paths. A query walks down the tree and carries its overlap with the
   shared path along; it leaves a subtree as soon as the shingles remaining
   on either side can't reach the threshold, and skips subtrees whose documents
   are already in its own group.

A family with more than ``BLOCK`` shingles is split into blocks that each hold its
first member. Documents that this leaves outside the first member's group are then
joined with every block, so no link between two groups is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.llm.arrays import mix, shingles, sliced, text_slices, unused_names, words_of
from shelftrack.operators.components import connected_components
from shelftrack.sources.storage import new_work_dir

HASHES = 40
BAND = 2
BLOCK = 1_000_000
FILTER_BITS = 1 << 27  # 16 MB at most, whatever the input
WORDS = 5


def shingle_sets(part, words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle codes per text; a text with fewer words is one shingle, without words none."""
    found = words_of(part)
    sets = []
    for a, b in zip(found.per_row[:-1].tolist(), found.per_row[1:].tolist()):
        codes = found.codes[a:b]
        sets.append(np.unique(shingles(codes, min(words, len(codes)))) if b > a else codes)
    return sets


def minimum_hashes(sets: list[np.ndarray], count: int = HASHES) -> np.ndarray:
    """``count`` minimum hashes per set (sets x hashes, 32 bits each); sets must not be empty."""
    joined, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    turns = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    lows = np.stack([np.minimum.reduceat(joined * turn, starts) for turn in turns], axis=1)
    return (mix(lows) >> np.uint64(32)).astype(np.uint32)


def sketch(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``key, n_shingles, same, hashes``: set size, a digest of the set and its minimum hashes (NULL for an empty set)."""
    def run(batches):
        for rows, part in sliced(batches, 1):
            sets = shingle_sets(part)
            full = [s for s in sets if len(s)]
            lows = iter(minimum_hashes(full)) if full else iter(())
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([next(lows).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["key", "n_shingles", "same", "hashes"])

    return documents.select(F.col(key).cast("long").alias("key"), text).mapInArrow(
        run, "key long, n_shingles long, same binary, hashes binary")


def _may_link(one: str, other: str, least: float = 0.4):
    """Whether two binary columns of minimum hashes agree in at least ``least`` of them."""
    @F.pandas_udf("boolean")
    def agree(a, b):
        x, y = (np.frombuffer(b"".join(s), np.uint32).reshape(len(s), -1) for s in (a, b))
        return pd.Series((x == y).mean(axis=1) >= least)

    return agree(one, other)


def families(sketches: DataFrame) -> DataFrame:
    """``key, family`` of documents that may link with another one."""
    width = 4 * BAND
    bands = sketches.select("key", "hashes", F.explode(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1))).alias("band")).select(
        "key", F.xxhash64("band", F.substring("hashes", F.col("band") * width + 1, F.lit(width))).alias("bucket"))
    hubs = bands.groupBy("bucket").agg(F.min_by("key", F.xxhash64("key", "bucket")).alias("hub"), F.count(F.lit(1)).alias("n"))
    pairs = (bands.join(hubs.where("n > 1"), "bucket").where("key != hub")
             .select(F.greatest("key", "hub").alias("src"), F.least("key", "hub").alias("dst")).distinct())
    lows = sketches.select("key", "hashes")
    near = (pairs.join(lows.toDF("src", "one"), "src").join(lows.toDF("dst", "other"), "dst")
            .where(_may_link("one", "other")).select("src", "dst"))
    return connected_components(near).select(F.col("node").alias("key"), F.col("component").alias("family"))


@dataclass
class Node:
    """A stretch of shingles shared by all sets below it."""

    path: np.ndarray
    depth: int  # shingles above this node
    longest: int = 0  # sizes of the sets below
    shortest: int = 1 << 60
    ends: list[int] = field(default_factory=list)  # sets that end here
    children: dict[int, Node] = field(default_factory=dict)
    below: list[int] = field(default_factory=list)  # all sets at or below this node


class PrefixTree:
    """Integer sets in a common order, merged where they begin alike."""

    def __init__(self) -> None:
        self.root = Node(np.zeros(0, np.int64), 0)

    def add(self, name: int, items: np.ndarray) -> None:
        node, at = self.root, 0
        while True:
            node.longest, node.shortest = max(node.longest, len(items)), min(node.shortest, len(items))
            node.below.append(name)
            if at == len(items):
                node.ends.append(name)
                return
            child = node.children.get(int(items[at]))
            if child is None:
                node.children[int(items[at])] = Node(items[at:], at, len(items), len(items), [name], {}, [name])
                return
            size = min(len(child.path), len(items) - at)
            differ = np.flatnonzero(child.path[:size] != items[at: at + size])
            size = int(differ[0]) if len(differ) else size
            if size < len(child.path):  # split the stretch where the new set leaves it
                upper = Node(child.path[:size], at, child.longest, child.shortest, [], {int(child.path[size]): child}, list(child.below))
                child.path, child.depth = child.path[size:], at + size
                node.children[int(items[at])] = upper
                child = upper
            node, at = child, at + size

    def links(self, items: np.ndarray, same_group, percent: int) -> Iterator[int]:
        """Sets whose overlap with ``items`` reaches ``percent`` of the union, except those where ``same_group`` holds.

        ``same_group`` may change while the caller takes the results; what it then covers is skipped. Sets
        that were in one group must stay in one.
        """
        size = len(items)
        stack = [(self.root, 0)]
        while stack:
            node, shared = stack.pop()
            if all(map(same_group, node.below)):
                del node.below[1:]  # one stands for its group from here on
                continue
            if len(node.path):
                at = np.searchsorted(items, node.path)
                shared += int((items[np.minimum(at, size - 1)] == node.path).sum())
            depth = node.depth + len(node.path)
            # In the common order only larger items follow on this path.
            rest = size - int(np.searchsorted(items, node.path[-1], side="right")) if len(node.path) else size
            most = shared + min(rest, node.longest - depth)
            least_union = max(size, node.shortest, size + depth - shared)
            if 100 * most < percent * least_union:
                continue
            if 100 * shared >= percent * (size + depth - shared):
                yield from (name for name in node.ends if not same_group(name))
            stack += [(child, shared) for child in node.children.values()]


def link_block(groups: np.ndarray, sets: list[np.ndarray], percent: int = 75) -> np.ndarray:
    """The smallest group that each set is linked to, given the groups known so far."""
    codes, counts = np.unique(np.concatenate(sets), return_counts=True)
    rank = np.empty(len(codes), np.int64)
    rank[np.lexsort((codes, counts))] = np.arange(len(codes))
    _, first, known = np.unique(groups, return_index=True, return_inverse=True)
    parent = first[known].tolist()

    def group(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    tree = PrefixTree()
    for i in sorted(range(len(sets)), key=lambda i: len(sets[i])):
        items = np.sort(rank[np.searchsorted(codes, sets[i])])
        for j in tree.links(items, lambda j, i=i: group(j) == group(i), percent):
            low, high = sorted((group(i), group(j)), key=groups.__getitem__)
            parent[high] = low
        tree.add(i, items)
    return groups[[group(i) for i in range(len(sets))]]


def _linked(members: DataFrame, by: list[str], percent: int) -> DataFrame:
    """``family, key, group, linked, main`` within each part of ``members`` (``family, key, group, text``) that ``by`` names.

    ``linked`` is the smallest group reachable in the part, ``main`` whether that is the group of the family's first member.
    """
    def run(table: pa.Table) -> pa.Table:
        keys, at = np.unique(table["key"].to_numpy(), return_index=True)  # a member may be in a part twice
        sets = [s for chunk in table["text"].chunks for part in text_slices(chunk) for s in shingle_sets(part)]
        groups = table["group"].to_numpy()[at]
        linked = link_block(groups, [sets[i] for i in at], percent)
        family = table["family"].to_numpy()[at]
        return pa.table({"family": family, "key": keys, "group": groups, "linked": linked,
                         "main": np.isin(linked, linked[keys == family])})

    return members.groupBy(*by).applyInArrow(run, "family long, key long, group long, linked long, main boolean")


def divided(rows: DataFrame, keys: DataFrame, key: str = "key") -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: all whose key is in ``keys``, with a few others, and the rest, which a join with ``keys`` can leave out.

    Keys are hashed to a broadcast bitmap of ``FILTER_BITS``.
    """
    part, bits = unused_names(rows.columns, "part", "bits")
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    bitmaps = keys.groupBy(F.bitmap_bucket_number(slot).alias(part)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias(bits))
    at = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring(bits, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))
    marked = rows.withColumn(part, F.bitmap_bucket_number(slot)).join(F.broadcast(bitmaps), part, "left")
    return marked.where(listed).select(rows.columns), marked.where(~listed).select(rows.columns)


def likely_among(rows: DataFrame, keys: DataFrame, key: str = "key") -> DataFrame:
    """``rows`` without most of those whose key is not in ``keys``, so that a join after it shuffles less."""
    return divided(rows, keys, key)[0]


def _groups(family: DataFrame, texts: DataFrame, percent: int, root: str) -> DataFrame:
    """``key, component_id`` of the members of all families (``key, family, n_shingles``)."""
    spark = family.sparkSession
    blocks = family.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    (family.join(blocks, "family").join(likely_among(texts, family), "key").dropDuplicates(["key"])
     .select("family", "blocks", "key", F.col("key").alias("group"), "text",
             F.pmod(F.xxhash64("key"), "blocks").cast("int").alias("block")).write.parquet(f"{root}/members"))
    members = spark.read.parquet(f"{root}/members")

    def into_all(rows: DataFrame, column: str, count: str) -> DataFrame:
        return rows.withColumn(column, F.explode(F.sequence(F.lit(0), F.col(count) - 1)))

    columns = ["family", "block", "key", "group", "text"]
    firsts = into_all(members.where("key = family and blocks > 1"), "block", "blocks")
    _linked(members.select(columns).union(firsts.select(columns)), ["family", "block"], percent).write.parquet(f"{root}/groups")
    # The first member has the smallest key, so its group is named after it in every block.
    groups = spark.read.parquet(f"{root}/groups").select("family", "key", F.col("linked").alias("group"), "main").dropDuplicates(["key"])
    outside = groups.join(blocks.where("blocks > 1"), "family").where("not main")
    if outside.isEmpty():
        return groups.select("key", F.col("group").alias("component_id"))

    slots = (outside.join(family.select("key", "n_shingles"), "key").groupBy("family")
             .agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("slots")))
    known = members.drop("group").join(groups.select("key", "group", "main"), "key").join(slots, "family")
    columns = ["family", "block", "slot", "key", "group", "text"]
    lone = into_all(known.where("not main").withColumn("slot", F.pmod(F.xxhash64("key", F.lit(1)), "slots").cast("int")), "block", "blocks")
    _linked(into_all(known, "slot", "slots").select(columns).union(lone.select(columns)), ["family", "block", "slot"], percent).where(
        "group != linked").select(F.col("group").alias("src"), F.col("linked").alias("dst")).distinct().write.parquet(f"{root}/links")
    merged = connected_components(spark.read.parquet(f"{root}/links"))
    return (groups.join(merged, F.col("group") == F.col("node"), "left")
            .select("key", F.coalesce("component", "group").alias("component_id")))


def near_document_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``key, n_shingles, component_id`` for every row; ``component_id`` is the smallest key reachable by links.

    Empty texts (NULL, no words) link with nothing. Rows with a NULL key get a NULL ``component_id`` and link with
    nothing; rows with equal keys are taken for copies of one document.
    """
    spark = documents.sparkSession
    root = new_work_dir(spark, "near_documents")
    sketch(documents, key, text).write.parquet(f"{root}/sketches")
    sketches = spark.read.parquet(f"{root}/sketches")
    (sketches.where("key is not null and same is not null").groupBy("same")
     .agg(F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("hashes").alias("hashes"))
     .write.parquet(f"{root}/firsts"))
    firsts = spark.read.parquet(f"{root}/firsts")
    families(firsts).join(firsts.select("key", "n_shingles"), "key").write.parquet(f"{root}/families")
    texts = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    groups = _groups(spark.read.parquet(f"{root}/families"), texts, percent, root)
    heads = firsts.join(groups, "key", "left").select("same", F.coalesce("component_id", "key").alias("component_id"))
    return (sketches.join(heads, "same", "left")
            .select(F.col("key").alias(key), "n_shingles",
                    F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id")))
