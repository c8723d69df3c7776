"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents with equal n-gram sets are one *set*.  Each set emits band
signatures (hashes of several minimum hashes), enough of them that two sets
at the threshold share none with a probability below one in a thousand
million.  Sets sharing a signature form blocks (connected groups of
candidates), so links lie inside blocks.  Inside a block, a T-occurrence
search over inverted lists finds the exact partners of a set: short lists
are merged and counted, the longest ones are only probed for the
candidates left (DivideSkip).  Only the groups of linked documents are
asked for, so pairs that are already connected are not listed: a block of
copies costs one search, not one per pair.

Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.llm.batches import as_long, whole_groups
from vaultspark.llm.components import components
from vaultspark.llm.words import mix, shingles, text_slices, words

#: Signatures collected in a task before they are sorted and handed on.
FLUSH_SIGNATURES = 1 << 21
#: Shingles one task holds of a block; a larger block is searched in parts, every part against every other.
BLOCK_SHINGLES = 4_000_000

#: Lists of more sets than this are put aside at first, as far as the required overlap allows.
LONG_LIST = 16
#: Looking a candidate up in a list costs as much as merging this many of its entries.
PROBE_COST = 16
#: Chance that two sets just similar enough share no signature.
MISSED_LINKS = 1e-9

_SALT = np.uint64(0xC2B2AE3D27D4EB4F)


def band_shape(percent: int) -> tuple[int, int]:
    """``(bands, minimum hashes in each)`` for sets whose similarity is at least ``percent`` per cent."""
    alike = min(percent, 99.9) / 100
    each = max(1, min(8, round(math.log(0.3) / math.log(alike))))
    return math.ceil(math.log(MISSED_LINKS) / math.log(1 - alike**each)), each


def set_key(own: np.ndarray) -> np.uint64:
    """The identity of a set of shingles."""
    return mix(np.array([mix(own).sum(dtype=np.uint64) + np.uint64(len(own))], np.uint64))[0]


def set_signatures(own: np.ndarray, bands: int, each: int) -> np.ndarray:
    """One signature for each band of a set of shingles."""
    rng = np.random.default_rng(3)
    flips, factors = rng.integers(0, 1 << 32, (2, bands * each), dtype=np.uint32)
    own = (own >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.min([((own[i : i + 2048] ^ flips) * (factors | np.uint32(1))).min(0) for i in range(0, len(own), 2048)], 0)
    powers = np.array([pow(int(_SALT), i + 1, 1 << 64) for i in range(each)], np.uint64)
    return mix((least.reshape(bands, each).astype(np.uint64) * powers).sum(1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))


class InvertedLists:
    """For each shingle of some sets, the sorted numbers of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        tokens, self.owners = tokens[order], owners[order]
        first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        self.tokens, self.starts = tokens[first], np.append(first, len(tokens))

    def _members(self, lists: np.ndarray) -> np.ndarray:
        """The members of several lists, one list after the other."""
        lengths = self.starts[lists + 1] - self.starts[lists]
        return self.owners[np.repeat(self.starts[lists] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]

    def partners(self, own: np.ndarray, percent: int, skip: np.ndarray) -> np.ndarray:
        """Numbers of the sets linked to ``own``, but for those marked in ``skip``.

        A partner shares at least ``need`` shingles.  With the ``many``
        longest lists put aside, it still occurs ``need - many`` times in the
        others, which are merged; the long lists are then probed by binary
        search for the candidates only, or merged as well if nearly all their
        members are candidates.
        """
        need = -(-percent * len(own) // 100)
        at = np.searchsorted(self.tokens, own)
        lengths = self.starts[at + 1] - self.starts[at]
        order = np.argsort(lengths, kind="stable")
        many = min(need - 1, int((lengths > LONG_LIST).sum()))
        short, long = at[order[: len(at) - many]], at[order[len(at) - many :]]
        found, counts = np.unique(self._members(short), return_counts=True)
        chosen = (counts >= need - many) & ~skip[found]
        found, counts = found[chosen], counts[chosen]
        if len(found) * PROBE_COST * len(long) < self.starts[long + 1].sum() - self.starts[long].sum():
            for k in long if len(found) else ():
                held = self.owners[self.starts[k] : self.starts[k + 1]]
                counts += held[np.minimum(np.searchsorted(held, found), len(held) - 1)] == found
        elif len(found):
            counts = counts + np.bincount(self._members(long), minlength=len(self.sizes))[found]
        return found[(100 + percent) * counts >= percent * (self.sizes[found] + len(own))]


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its group of linked sets, following links through other sets.

    First, every set that nothing has been linked to yet is searched for.
    Any link still missing then joins two groups, so searching for the
    members of all groups but the largest finds it; sets of the searcher's
    own group are skipped.
    """
    group = np.arange(len(sets))
    if len(sets) == 1:
        return group
    lists, searched = InvertedLists(sets), np.zeros(len(sets), bool)

    def search(i: int) -> None:
        searched[i] = True
        for other in np.unique(group[lists.partners(sets[i], percent, group == group[i])]):
            a, b = sorted((group[i], other))
            group[group == b] = a

    alone = np.ones(len(sets), bool)
    for i in range(len(sets)):
        if alone[i]:
            search(i)
            alone[group == group[i]] = False
    largest = np.bincount(group).argmax()
    for i in np.flatnonzero((group != largest) & ~searched):
        search(i)
    return group


def _sets(batch: pa.RecordBatch, column: str, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for row, data, offsets in text_slices(batch.column(column)):
        yield row, shingles(words(data, offsets), size)


def document_sets(docs: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """``(id, n_shingles, set_key)`` for each document; ``set_key`` is null without words."""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in _sets(batch, text_column, size):
                part = batch.slice(row, len(sets))
                sizes = pa.array([len(s) for s in sets], pa.int64())
                keys = pa.array([int(set_key(s).astype(np.int64)) if len(s) else None for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(id_column), sizes, keys], [id_column, "n_shingles", "set_key"])

    chosen = docs.select(*dict.fromkeys([id_column, text_column]))
    schema = chosen.select(id_column).withColumns({"n_shingles": F.lit(0).cast("bigint"), "set_key": F.lit(None).cast("bigint")}).schema
    for field in schema:
        field.nullable = True
    return chosen.mapInArrow(convert, schema)


def set_texts(docs: DataFrame, text_column: str, size: int) -> DataFrame:
    """``(set_key, text)``: one text for each set; tasks drop copies before texts are dealt out."""
    texts = document_sets(docs, text_column, text_column, size).where("set_key is not null")
    return texts.groupBy("set_key").agg(F.first(text_column).alias(text_column))


def sets_by_key(group: pa.Table, text_column: str, size: int) -> dict[np.uint64, np.ndarray]:
    """The sets of all texts of a group, whatever number of chunks holds them."""
    return {set_key(own): own for batch in group.to_batches() for _, found in _sets(batch, text_column, size) for own in found}


def candidate_links(docs: DataFrame, text_column: str, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between set keys that connect all sets sharing a signature, each to the smallest key.

    Each task sorts the signatures of many documents and hands on one set
    per signature, so a signature that a third of all documents share
    arrives once per task.  Signatures travel packed, a block of bytes for
    each part of the shuffle.
    """
    parts = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bands, each = band_shape(percent)

    def stars(signature: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(as_long(key))
        order = order[np.argsort(signature[order], kind="stable")]
        signature, key = signature[order], key[order]
        first = np.append(True, signature[1:] != signature[:-1])
        centre = key[np.flatnonzero(first)][np.cumsum(first) - 1]
        pairs = np.unique(np.stack([centre, key], 1)[centre != key], axis=0)
        return first, np.stack([signature, key], 1)[first], pairs

    def packed(signatures: list[np.ndarray], keys: list[np.uint64]) -> pa.RecordBatch:
        key = np.repeat(np.array(keys, np.uint64), [len(s) for s in signatures])
        _, rows, pairs = stars(np.concatenate(signatures), key)
        own = mix(pairs[:, 0] * _SALT + pairs[:, 1])  # a signature that only this pair has carries its link
        rows = np.concatenate([rows, np.stack([own, pairs[:, 0]], 1), np.stack([own, pairs[:, 1]], 1)])
        part = (rows[:, 0] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        rows = rows[order]
        some = np.flatnonzero(cuts[1:] > cuts[:-1])
        return pa.RecordBatch.from_arrays([pa.array(some), pa.array([rows[cuts[i] : cuts[i + 1]].tobytes() for i in some], pa.binary())], ["part", "rows"])

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[np.uint64, np.ndarray] = {}
        total = 0
        for batch in batches:
            for _, sets in _sets(batch, text_column, size):
                for own in sets:
                    if len(own) and (key := set_key(own)) not in held:
                        held[key] = set_signatures(own, bands, each)
                        total += len(held[key])
                if total >= FLUSH_SIGNATURES:
                    yield packed([*held.values()], [*held])
                    held, total = {}, 0
        if held:
            yield packed([*held.values()], [*held])

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["part"]):
            rows = np.concatenate([np.frombuffer(b, np.uint64) for b in group.column("rows").to_pylist()]).reshape(-1, 2)
            pairs = as_long(stars(rows[:, 0], rows[:, 1])[2])
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    signatures = docs.select(text_column).mapInArrow(emit, "part bigint, rows binary")
    return signatures.repartition("part").sortWithinPartitions("part").mapInArrow(gather, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents are linked when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``percent`` per cent.
    Documents without words (null or blank texts) are linked with nothing
    and keep their own id.  Rows that repeat an id count as documents of
    their own; a null id never names a group that has another id.  Columns
    other than the two named are ignored.
    """
    sets = document_sets(docs, id_column, text_column, shingle_words)
    blocks = components(candidate_links(docs, text_column, shingle_words, percent)).withColumnsRenamed({"node": "set_key", "component": "block"})
    sized = sets.select("set_key", "n_shingles").where("set_key is not null").distinct().join(blocks, "set_key")
    parts = sized.groupBy("block").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    blocks = blocks.join(parts, "block").select("set_key", "block", "parts").checkpoint()

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["block", "low", "high"]):
            held = sets_by_key(group, text_column, shingle_words)
            keys = as_long(np.array([*held], np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(keys[linked_groups([*held.values()], percent)])], ["a", "b"])

    mine = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    texts = set_texts(docs, text_column, shingle_words).join(blocks, "set_key")
    texts = texts.withColumn("_mine", mine).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    texts = texts.select("block", F.least("_mine", "_other").alias("low"), F.greatest("_mine", "_other").alias("high"), text_column)
    keys = ["block", "low", "high"]
    links = texts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a bigint, b bigint").checkpoint()
    if blocks.where("parts > 1").isEmpty():
        groups = links.select(F.col("a").alias("set_key"), F.col("b").alias("group"))
    else:
        groups = components(links).select(F.col("node").alias("set_key"), F.col("component").alias("group"))

    known = sets.join(groups, "set_key", "left").withColumn("group", F.coalesce("group", "set_key")).checkpoint()
    smallest = known.where("group is not null").groupBy("group").agg(F.min(id_column).alias("component_id"))
    return known.join(smallest, "group", "left").select(
        id_column, "n_shingles", F.coalesce("component_id", F.col(id_column)).alias("component_id")
    )
