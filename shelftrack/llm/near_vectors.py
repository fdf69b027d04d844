"""Groups of near-duplicate embeddings, found through spherical caps.

Directions spread over the sphere act as filters: a vector belongs to the
``CAPS_PER_VECTOR`` filters whose directions are nearest to it. Near vectors share
some of them. The directions are a product code: one of ``n`` random
orthogonal directions for the first half of the dimensions, combined with one of
``n`` for the second half. ``2 n`` products per vector thus score ``n * n`` filters, and
the best directions of both halves give the best filters without trying the
others.

Vectors that meet in a filter are compared by cosine in double precision. A pair
that meets several times counts in its smallest common filter only. Equal
vectors are compared once and counted as often as they occur; filters with
more than ``BLOCK`` vectors are split into pairs of blocks. Only sums per vector
and each block's groups leave a task, never its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.operators.components import connected_components
from shelftrack.sources.storage import new_work_dir

CAPS_PER_VECTOR = 24
VECTORS_PER_CAP = 200
BLOCK = 2_000


def half_code(dimensions: int, count: int, seed: int) -> np.ndarray:
    """``count`` unit directions (as columns): random rotations of the axes, one after the other."""
    rng = np.random.default_rng(seed)
    turns = [np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0] for _ in range(-(-count // dimensions))]
    return np.concatenate(turns, axis=1)[:, :count]


def _best(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of each row's ``CAPS_PER_VECTOR`` highest scores, highest first."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :CAPS_PER_VECTOR]
    return order, np.take_along_axis(scores, order, axis=1)


def caps(vectors: np.ndarray, per_half: int) -> np.ndarray:
    """Sorted numbers of the ``CAPS_PER_VECTOR`` filters nearest to each unit vector (all, if there are fewer)."""
    size = vectors.shape[1]
    if size < 2:
        return np.zeros((len(vectors), 1), np.int64)
    cut = size // 2
    first, one = _best(vectors[:, :cut] @ half_code(cut, per_half, 1))
    second, other = _best(vectors[:, cut:] @ half_code(size - cut, per_half, 2))
    # The i-th best direction with the j-th best has i * j - 1 filters above it.
    places = range(first.shape[1])
    i, j = np.array([(i, j) for i in places for j in places if (i + 1) * (j + 1) <= CAPS_PER_VECTOR]).T
    best, _ = _best(one[:, i] + other[:, j])
    return np.sort(np.take_along_axis(first[:, i] * per_half + second[:, j], best, axis=1), axis=1)


def directions_per_half(size: int, count: int, least: float) -> int:
    """How many directions per half suit ``count`` vectors, but so few that near ones still share filters.

    In few dimensions many filters lie closer together than near vectors do. So the number is lowered until
    at most one in 1000 random pairs with a cosine of exactly ``least`` has no filter in common.
    """
    per_half = max(8, math.ceil(math.sqrt(count * CAPS_PER_VECTOR / VECTORS_PER_CAP))) if size > 3 else 1
    rng = np.random.default_rng(3)
    one, away = _unit(rng.standard_normal((4000, size))), rng.standard_normal((4000, size))
    while per_half**2 > CAPS_PER_VECTOR:
        across = _unit(away - (away * one).sum(axis=1, keepdims=True) * one)
        other = least * one + math.sqrt(max(0, 1 - least**2)) * across
        both = np.sort(np.concatenate([caps(one, per_half), caps(other, per_half)], axis=1), axis=1)
        if (both[:, 1:] == both[:, :-1]).any(axis=1).mean() >= 0.999:
            return per_half
        per_half = per_half * 4 // 5
    return 1


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Links within one filter's block, as linked vectors per vector and the smallest vector of its group here."""
    ids, copies = table["first"].to_numpy(), table["copies"].to_numpy()
    side, one, other = (table[c].to_numpy() for c in ("side", "one", "other"))
    here, filters = table["cap"][0].as_py(), [np.frombuffer(x, np.int64) for x in table["caps"].to_pylist()]
    vectors = _unit(np.stack([np.frombuffer(x, np.float64) for x in table["vector"].to_pylist()]))
    near = np.triu(vectors @ vectors.T >= least, 1)
    if one[0] != other[0]:
        near &= side[:, None] != side[None, :]
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in zip(*(x.tolist() for x in np.nonzero(near))):
        if np.intersect1d(filters[i], filters[j], assume_unique=True)[0] == here:
            links[i] += copies[j]
            links[j] += copies[i]
            a, b = sorted((find(i), find(j)), key=ids.__getitem__)
            root[b] = a
    linked = np.flatnonzero(links)
    return pa.table({"src": ids[linked], "dst": np.array([ids[find(i)] for i in linked], np.int64), "links": links[linked]})


def near_vector_groups(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """One row per vector: key, ``n_links``, ``component_id`` (smallest key reachable by links) and ``kept``.

    Vectors that are NULL, zero or hold a NULL or non-finite number link with nothing, nor do vectors of different
    length with each other. Keys should be unique; a row with a NULL key gets no ``component_id`` and is not kept.
    """
    spark = embeddings.sparkSession
    root = new_work_dir(spark, "near_vectors")
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    good = (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = embeddings.select(F.col(key).cast("long").alias("key"), F.when(F.coalesce(good, F.lit(False)), values).alias("vector"))
    usable = rows.where("vector is not null and key is not null")
    distinct = usable.groupBy("vector").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct.write.parquet(f"{root}/distinct")
    distinct = spark.read.parquet(f"{root}/distinct")
    per_half = {size: directions_per_half(size, n, least) for size, n in distinct.groupBy(F.size("vector")).count().collect()}

    def decode(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sizes = part.column(0).value_lengths().to_numpy()
                for size in np.unique(sizes).tolist():
                    own = part.filter(pa.array(sizes == size))
                    vectors = own.column(0).flatten().to_numpy().reshape(-1, size)
                    found = caps(_unit(vectors), per_half[size])
                    yield pa.RecordBatch.from_arrays(
                        [own.column(1), own.column(2), pa.array([size] * len(own), pa.int32()), pa.array([v.tobytes() for v in vectors], pa.binary()),
                         pa.array([c.tobytes() for c in found], pa.binary()), pa.array([c.tolist() for c in found], pa.list_(pa.int64()))],
                        ["first", "copies", "size", "vector", "caps", "cap"])

    held = distinct.mapInArrow(decode, "first long, copies long, size int, vector binary, caps binary, cap array<long>").withColumn("cap", F.explode("cap"))
    held.write.parquet(f"{root}/caps")
    held = spark.read.parquet(f"{root}/caps")
    blocks = held.groupBy("size", "cap").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("size", "cap", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = (held.join(blocks, ["size", "cap"]).withColumn("side", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"one": F.least("side", "with"), "other": F.greatest("side", "with")}))
    (placed.groupBy("size", "cap", "one", "other").applyInArrow(lambda table: _compare(table, least), "src long, dst long, links long")
     .write.parquet(f"{root}/links"))
    links = spark.read.parquet(f"{root}/links")
    counts = links.groupBy("src").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("src", "dst"))
    known = (distinct.join(counts, F.col("first") == F.col("src"), "left").join(groups, F.col("first") == F.col("node"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    found = rows.join(known, "vector", "left").withColumn("component_id", F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")))
    return found.select(F.col("key").alias(key), F.when(F.col("key").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                        "component_id", F.coalesce(F.col("key") == F.col("component_id"), F.lit(False)).alias("kept"))
