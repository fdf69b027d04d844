"""Links, counts and groups equal those of all cosines."""

import numpy as np
import pytest

from shelftrack.llm import near_vectors
from shelftrack.llm.near_vectors import caps, directions_per_half, near_vector_groups


@pytest.mark.parametrize("block", [2000, 9])
def test_equal_to_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(block)
    base = rng.standard_normal((150, 32))
    near = base[rng.integers(0, 40, 200)] + rng.standard_normal((200, 32)) * rng.choice([0.05, 0.2, 0.4], (200, 1))
    vectors = [*base, *near, *base[:10], base[0] * 3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0], [1e-200] * 32, [1e200] * 32]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.minimum(group, np.where(linked, group[None, :], len(unit)).min(axis=1))
    want = linked.sum(axis=1)
    have = np.array([got[i].n_links for i in range(len(unit))])
    assert (have <= want).all() and have.sum() >= 0.99 * want.sum()
    assert np.mean([got[i].component_id == group[i] for i in range(len(unit))]) > 0.99
    assert [got[1000 + i].n_links for i in range(9)] == [0] * 7 + [1, 1] and got[1008].component_id == 1007
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values()) and len(got) == len(rows)


@pytest.mark.parametrize("size", [2, 4, 8, 64])
@pytest.mark.parametrize("count", [5_000, 3_000_000])
def test_near_vectors_share_filters_in_large_tables(size, count):
    rng = np.random.default_rng(size)
    one, away = rng.standard_normal((2, 3000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    away -= (away * one).sum(axis=1, keepdims=True) * one
    other = 0.95 * one + np.sqrt(1 - 0.95**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    per_half = directions_per_half(size, count, 0.95)
    shared = [len(np.intersect1d(a, b)) > 0 for a, b in zip(caps(one, per_half), caps(other, per_half))]
    assert np.mean(shared) > 0.997
    assert size < 64 or per_half**2 > count / 20  # still enough filters to keep each small


def test_no_vectors(spark):
    assert near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
