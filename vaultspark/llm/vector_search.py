"""Nearest neighbours of many query vectors by small-world graphs.

The vectors are dealt to shards of bounded size.  Each shard builds a
hierarchical navigable small-world graph: every vector is on the lowest
layer, and a layer is one array of neighbour numbers.  Each higher layer holds
a random sixteenth of the one below, and besides one vector for every part of
it that those cannot reach, such as a tight cluster whose vectors link only to
one another; so a search from the top can reach every vector.  Queries pass through every shard
in blocks: from the top layer down, a beam of the nearest vectors found so
far is expanded until no neighbour improves it.  The shards' answers are
merged, with distances computed in double precision on the given vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultspark.llm.vectors import matrix, usable

#: Distinct vectors in a shard, about.
SHARD_SIZE = 6000
#: Neighbours chosen for each vector; with those that choose it, up to twice as many are kept.
LINKS = 20
#: Width of the beam on the lowest layer, and on those above it.
BEAM, UPPER_BEAM = 160, 24
#: Queries that one step of the search handles together.
QUERY_BLOCK = 128


class SmallWorld:
    """The graph of one shard: for each layer, its vectors and a row of neighbours for each (-1: none)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        self.norms = (self.vectors**2).sum(1)
        rng, members = np.random.default_rng(5), np.arange(len(vectors))
        self.layers = []
        while True:
            neighbours = np.full((len(vectors), 2 * LINKS), -1, np.int32)
            if len(members) > 1:
                neighbours[members] = self._linked(members)
            self.layers.append(neighbours)
            if len(members) <= LINKS + 1:  # all are linked with all
                break
            members = self._above(neighbours, members, members[rng.random(len(members)) < 1 / 16])
        self.entry = int(members[0])

    @staticmethod
    def _above(neighbours: np.ndarray, members: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """The next layer's vectors: those chosen, and one for every part of this layer that no earlier one reaches."""
        reached, chosen = np.zeros(len(neighbours), bool), chosen.tolist()

        def spread(new: np.ndarray) -> None:
            while len(new):
                reached[new] = True
                new = np.unique(neighbours[new])
                new = new[(new >= 0) & ~reached[new]]

        spread(np.array(chosen, np.int64))
        for vector in members.tolist():
            if not reached[vector]:
                chosen.append(vector)
                spread(np.array([vector]))
        return np.sort(chosen)

    def _linked(self, members: np.ndarray) -> np.ndarray:
        x, norms, n = self.vectors[members], self.norms[members], len(members)
        near = min(2 * LINKS, n - 1)
        candidates, distances = np.zeros((n, near), np.int64), np.zeros((n, near), np.float32)
        for a in range(0, n, 512):
            d = norms[a : a + 512, None] + norms - 2 * x[a : a + 512] @ x.T
            d[np.arange(len(d)), np.arange(a, a + len(d))] = np.inf
            some = np.argpartition(d, near - 1, 1)[:, :near]
            some = np.take_along_axis(some, np.argsort(np.take_along_axis(d, some, 1), 1), 1)
            candidates[a : a + 512], distances[a : a + 512] = some, np.take_along_axis(d, some, 1)
        # a candidate nearer to one already chosen than to the vector itself adds no new direction and comes last
        shadowed = np.zeros((n, near), bool)
        for a in range(0, n, 256):
            c = x[candidates[a : a + 256]]
            own = norms[candidates[a : a + 256]]
            between = own[:, :, None] + own[:, None, :] - 2 * c @ c.transpose(0, 2, 1)
            for j in range(1, near):
                shadowed[a : a + 256, j] = ((between[:, j, :j] < distances[a : a + 256, j, None]) & ~shadowed[a : a + 256, :j]).any(1)
        order = np.argsort(shadowed, 1, kind="stable")[:, :LINKS]
        start = np.repeat(np.arange(n), order.shape[1])
        end, length = np.take_along_axis(candidates, order, 1).ravel(), np.take_along_axis(distances, order, 1).ravel()
        links = np.unique(np.concatenate([start * n + end, end * n + start]), return_index=True)
        start, end, length = links[0] // n, links[0] % n, np.concatenate([length, length])[links[1]]
        order = np.lexsort((length, start))
        start, end = start[order], end[order]
        place = np.arange(len(start)) - np.searchsorted(start, start)
        out = np.full((n, 2 * LINKS), -1, np.int32)
        out[start[place < 2 * LINKS], place[place < 2 * LINKS]] = members[end[place < 2 * LINKS]]
        return out

    def search(self, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """For each query, the numbers of the nearest vectors found, nearest first (-1 where fewer were found)."""
        queries = queries.astype(np.float32)
        found = np.full((len(queries), 1), self.entry)
        for neighbours in reversed(self.layers[1:]):
            found = self._expand(queries, neighbours, found, UPPER_BEAM)
        return self._expand(queries, self.layers[0], found, min(beam, len(self.vectors)))

    def _expand(self, queries: np.ndarray, neighbours: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
        rows, step = np.arange(len(queries))[:, None], 4

        def distance(ids: np.ndarray) -> np.ndarray:
            d = self.norms[ids] - 2 * (self.vectors[ids] @ queries[:, :, None])[:, :, 0]
            return np.where(ids < 0, np.inf, d)

        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, -1] = True
        found, length = start, distance(start)
        seen[rows, found] = True
        opened = found < 0
        while True:
            next_ones = np.argsort(np.where(opened, np.inf, length), 1, kind="stable")[:, :step]
            ids = np.where(np.take_along_axis(opened, next_ones, 1), -1, np.take_along_axis(found, next_ones, 1))
            if (ids < 0).all():
                return found
            np.put_along_axis(opened, next_ones, True, 1)
            new = np.where(ids[:, :, None] < 0, -1, neighbours[ids]).reshape(len(queries), -1)
            new = np.sort(np.where(seen[rows, new], -1, new), 1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            seen[rows, new] = True
            found, length = np.concatenate([found, new], 1), np.concatenate([length, distance(new)], 1)
            opened = np.concatenate([opened, new < 0], 1)
            best = np.argsort(length, 1, kind="stable")[:, :beam]
            found, length, opened = (np.take_along_axis(x, best, 1) for x in (found, length, opened))


def nearest(vectors: DataFrame, is_query, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, <id>, score)``: the ``k`` nearest other rows found for each row where ``is_query`` holds.

    ``score`` is the Euclidean distance; ties go to the smaller id.  Rows
    that repeat an id and its vector count once; a query is never its own
    neighbour.  Equal vectors are one vector of the graph, with their
    smallest ids, so any number of copies costs one place.  Vectors that are
    null, zero or not finite take no part, and vectors of different lengths
    are never neighbours.
    """
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks"))
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull()).withColumn("width", F.size("vector"))
    copies = Window.partitionBy("width", "vector").orderBy("id")
    kept = rows.select("width", "vector", "id").distinct().withColumn("place", F.row_number().over(copies)).where(F.col("place") <= k + 1)
    distinct = kept.groupBy("width", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    shards = max(1, -(-distinct.count() // SHARD_SIZE))
    index = distinct.select("width", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(None).cast("bigint").alias("query"), "vector", "ids")
    asked = rows.where("asks").select("width", F.col("id").alias("query"), "vector").distinct()
    asked = asked.select("width", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "query", "vector", F.lit(None).cast("array<bigint>").alias("ids"))
    names = ["query_id", id_column, "score"]

    def answers(graph: SmallWorld, exact: np.ndarray, ids: list[list[int]], batch: pa.RecordBatch) -> pa.RecordBatch:
        queries, own, out = matrix(batch.column(3)), batch.column(2).to_pylist(), []
        for number, (query, found) in enumerate(zip(own, graph.search(queries))):
            found = found[found >= 0]
            scores = np.sqrt(((exact[found] - queries[number]) ** 2).sum(1))
            first = np.flatnonzero(scores <= np.sort(scores)[: k + 1][-1])  # one may be the query's own vector
            near = sorted((s, i) for s, f in zip(scores[first].tolist(), found[first]) for i in ids[f] if i != query)[:k]
            out += [(query, i, s) for s, i in near]
        columns = zip(*out) if out else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, graph, exact, ids = None, [], None, None, []
        for batch in batches:
            keys = np.array([batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).is_valid().to_numpy(zero_copy_only=False)]).T
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if tuple(keys[a, :2]) != shard:
                    shard, held, graph = tuple(keys[a, :2]), [], None
                if not keys[a, 2]:
                    held.append(batch.slice(a, b - a))
                elif held:
                    if graph is None:
                        table = pa.Table.from_batches(held)
                        exact, ids = matrix(table.column(3)), table.column(4).to_pylist()
                        graph = SmallWorld(exact)
                    for c in range(a, b, QUERY_BLOCK):
                        yield answers(graph, exact, ids, batch.slice(c, min(QUERY_BLOCK, b - c)))

    dealt = index.unionByName(asked).repartition("width", "shard").sortWithinPartitions("width", "shard", F.col("query").asc_nulls_first(), "ids")
    found = dealt.mapInArrow(search, f"query_id bigint, `{id_column}` bigint, score double").distinct()
    best = Window.partitionBy("query_id").orderBy("score", id_column)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), id_column, "score")
