"""The graph of a shard finds the neighbours of every vector, however tightly the vectors cluster."""

from __future__ import annotations

import numpy as np
import pytest

from vaultspark.llm.vector_search import SmallWorld


@pytest.mark.parametrize("spread", [0.2, 0.001])
@pytest.mark.parametrize("cluster", [1, 20, 45, 100])
def test_vectors_of_tight_clusters_are_found(cluster, spread):
    gen = np.random.default_rng(cluster)
    centres = gen.normal(size=(3000 // cluster, 32))
    vectors = np.repeat(centres, cluster, 0) + spread * gen.normal(size=(len(centres) * cluster, 32))
    vectors = vectors[gen.permutation(len(vectors))]
    queries = vectors[::5]
    found = SmallWorld(vectors).search(queries)
    distances = ((queries[:, None] - vectors) ** 2).sum(2)
    farthest = np.sort(distances, 1)[:, 10:11]
    hits = ((np.take_along_axis(distances, found, 1) <= farthest) & (found >= 0)).sum(1)
    assert hits.mean() >= 0.95 * 11 and hits.min() > 1


@pytest.mark.parametrize("n", [1, 2, 21, 22, 60])
def test_small_shards_are_searched_whole(n):
    vectors = np.random.default_rng(n).normal(size=(n, 8))
    assert (np.sort(SmallWorld(vectors).search(vectors[:3]), 1) == np.arange(n)).all()
