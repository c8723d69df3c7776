"""Near-duplicate vectors by spherical-cap filters.

A filter is a random direction; a vector passes it when it lies in the cap
around it.  Directions form product codes: the vector is turned and cut
into two halves, and each pair of a code word for either half is a
direction, so all filters that a vector passes are listed from two short
tables of scores.  Vectors that share a filter are compared exactly.  Caps
shrink as the table grows, which keeps the vectors in a cap few; there are
then more of them, so that two vectors just similar enough still share as
many.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.llm.batches import whole_groups
from vaultspark.llm.components import components
from vaultspark.llm.vectors import matrix, usable

#: Vectors that pass a filter on average, and filters that two vectors just similar enough share on average.
VECTORS_EACH, SHARED_FILTERS = 100, 28
#: Product codes, each turned its own way: a pair that is badly placed for one is not for the others.
CODES = 8
#: Vectors of a filter compared in one piece; fuller filters are compared part against part.
PART_SIZE = 2048


def angle_shares(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Angles from 0 to pi, and the share of random directions in ``width`` dimensions within each angle of a given one."""
    angle = np.linspace(0, np.pi, 1 << 16)
    density = np.sin(angle) ** (width - 2)
    within = np.cumsum(density) - density / 2
    return angle, within / within[-1]


def cap(share: float, width: int, least: float) -> tuple[float, float]:
    """The cosine at the edge of a cap that holds ``share`` of all directions, and the chance that it holds both of two vectors of cosine ``least``."""
    angle, within = angle_shares(width)
    edge = float(np.cos(np.interp(share, within, angle)))
    # seen from the middle of the two vectors, the cap's centre may lie so far to their sides
    half, inner = np.arccos(least) / 2, angle[1:-1]
    reach = (np.cos(inner) * np.cos(half) - edge) / (np.sin(inner) * np.sin(half))
    sideways, beside = angle_shares(width - 1)
    both = np.where(reach > 0, 1 - 2 * np.interp(np.arccos(np.clip(reach, 0, 1)), sideways, beside), 0)
    return edge, float(np.diff(within)[:-1] @ both)


class ProductCodes:
    """Filter directions for ``n`` vectors of ``width`` components, of which those of cosine ``least`` are to meet."""

    def __init__(self, n: int, width: int, least: float):
        edge, both = cap(min(0.02, VECTORS_EACH / max(n, 1)), max(width, 3), min(max(least, 0.0), 0.999))
        self.least = edge * np.sqrt(2)
        self.words = max(2, int(np.ceil(np.sqrt(SHARED_FILTERS / CODES / both))))
        self.half = max(1, width // 2)
        rng = np.random.default_rng(width)
        self.codes = []
        for _ in range(CODES):
            turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
            halves = [rng.normal(size=(self.words, w)) for w in (self.half, width - self.half)]
            self.codes.append((turn, *[c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12) for c in halves]))

    def passed(self, unit: np.ndarray) -> list[np.ndarray]:
        """For each unit vector, the sorted numbers of all filters that it passes, the nearest of each code included."""
        out: list[list[np.ndarray]] = [[] for _ in unit]
        for k, (turn, first, second) in enumerate(self.codes):
            turned = unit @ turn
            for found, a, b in zip(out, turned[:, : self.half] @ first.T, turned[:, self.half :] @ second.T):
                least = min(self.least, a.max() + b.max())
                some, other = np.flatnonzero(a + b.max() >= least), np.flatnonzero(a.max() + b >= least)
                i, j = np.nonzero(a[some, None] + b[other] >= least)
                found.append((k * self.words + some[i]) * self.words + other[j])
        return [np.concatenate(found) for found in out]


def links_in_filter(unit: np.ndarray, earlier: list[np.ndarray], weight: np.ndarray, part: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a filter, the copies linked to it that share no earlier filter with it, and its group.

    ``earlier`` lists the filters of lower number that each vector passes.
    If there are two parts, only links between them count.
    """
    counted, group = np.zeros(len(unit), np.int64), np.arange(len(unit))

    def linked(a: int) -> np.ndarray:
        found = unit[a : a + 512] @ unit.T >= least
        found[np.arange(len(found)), np.arange(a, a + len(found))] = False
        if part.any() and not part.all():
            found &= part[a : a + 512, None] != part
        return found

    pairs = [np.stack(np.nonzero(linked(a))) + [[a], [0]] for a in range(0, len(unit), 512)]
    i, j = np.concatenate(pairs, 1)
    if not len(i):
        return counted, group
    some = np.unique(i)
    names, column, seen = np.unique(np.concatenate([earlier[k] for k in some]), return_inverse=True, return_counts=True)
    owner = np.repeat(some, [len(earlier[k]) for k in some])
    column = np.where(seen > 1, np.cumsum(seen > 1) - 1, -1)[column]
    shared = np.zeros((len(unit), max(1, int((seen > 1).sum()))), np.float32)
    shared[owner[column >= 0], column[column >= 0]] = 1
    for a in range(0, len(unit), 512):
        counted[a : a + 512] = (linked(a) & (shared[a : a + 512] @ shared.T == 0)) @ weight
    while len(i):
        before = group.copy()
        np.minimum.at(group, i, group[j])
        group = group[group]
        if (before == group).all():
            break
    return counted, group


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(<id>, n_links, component_id, kept)`` for every row, linked where the cosine is at least ``least``.

    Equal vectors are compared once and count as often as they occur.  Rows
    whose vector is null, zero or not finite are linked with nothing and
    kept.  ``component_id`` is the smallest id reachable by links.  Only
    vectors of one length are compared.  The cosine of a pair that shares no
    cap is never computed; that happens to about one in ten thousand of the
    pairs just at ``least``, whatever the size of the table.
    """
    rows = vectors.select(F.col(id_column), F.when(usable(F.col(vector_column)), F.col(vector_column)).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = rows.where("node is not null").groupBy("node", "vector").agg(F.count(F.lit(1)).alias("weight")).withColumn("width", F.size("vector")).checkpoint()
    sizes = {r["width"]: r["count"] for r in distinct.groupBy("width").count().collect()}
    names = ["width", "filter", "node", "weight", "vector", "earlier"]

    def filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = {}
        for batch in batches:
            for group in whole_groups([batch], ["width"]):
                width = group.column("width")[0].as_py()
                code = codes.setdefault(width, ProductCodes(sizes[width], width, least))
                for a in range(0, len(group), 512):
                    part = group.slice(a, 512).combine_chunks()
                    x = matrix(part.column("vector"))
                    passed = code.passed(x / np.linalg.norm(x, axis=1, keepdims=True))
                    taken = part.take(pa.array(np.repeat(np.arange(len(x)), [len(p) for p in passed])))
                    lists = pa.array([p[:k].tobytes() for p in passed for k in range(len(p))], pa.binary())
                    columns = [taken.column("width"), pa.array(np.concatenate(passed)), taken.column("node"), taken.column("weight"), taken.column("vector"), lists]
                    yield from pa.table(columns, names).to_batches()

    kind = distinct.schema["vector"].dataType.simpleString()
    hits = distinct.mapInArrow(filters, f"width int, filter bigint, node bigint, weight bigint, vector {kind}, earlier binary")
    parts = distinct.mapInArrow(filters, f"width int, filter bigint, node bigint, weight bigint, vector {kind}, earlier binary").groupBy("width", "filter").count()
    parts = parts.where("count > 1").select("width", "filter", F.ceil(F.col("count") / PART_SIZE).cast("int").alias("parts"))
    hits = hits.join(parts, ["width", "filter"]).withColumn("part", F.pmod("node", "parts").cast("int"))
    hits = hits.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    hits = hits.select(*names, "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["width", "filter", "low", "high"]):
            x = matrix(group.column("vector"))
            node, part = group.column("node").to_numpy(), group.column("part").to_numpy()
            earlier = [np.frombuffer(p, np.int64) for p in group.column("earlier").to_pylist()]
            unit = x / np.linalg.norm(x, axis=1, keepdims=True)
            counted, first = links_in_filter(unit, earlier, group.column("weight").to_numpy(), part != part[0], least)
            some = (counted > 0) | (first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[first[some]]), pa.array(counted[some])], ["a", "b", "links"])

    keys = ["width", "filter", "low", "high"]
    links = hits.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a bigint, b bigint, links bigint").checkpoint()
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = components(links).withColumnRenamed("component", "group")
    known = rows.drop("vector").join(distinct.select("node", "weight"), "node", "left").join(counts, "node", "left").join(groups, "node", "left")
    known = known.withColumn("group", F.coalesce("group", "node")).checkpoint()
    smallest = known.where("group is not null").groupBy("group").agg(F.min(id_column).alias("component_id"))
    component = F.coalesce("component_id", F.col(id_column))
    return known.join(smallest, "group", "left").select(
        id_column,
        (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
        component.cast("bigint").alias("component_id"),
        F.col(id_column).eqNullSafe(component).alias("kept"),
    )
