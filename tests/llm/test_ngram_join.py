"""The n-gram join against comparing all pairs."""

import random

import numpy as np
import pyarrow as pa

from vaultspark.llm.ngram_join import BLOCK_SHINGLES, band_shape, linked_groups, near_duplicates, set_signatures
from vaultspark.llm import ngram_join

BLANKS = " \t\n\v\f\r"


def _set(text, size):
    for blank in BLANKS:
        text = (text or "").replace(blank, " ")
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in text.split(" ") if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _groups(rows, size, percent):
    """Smallest id of each row's group, by comparing all pairs."""
    sets, group = [_set(t, size) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), ids[g]) for r, s, g in zip(rows, sets, group)), key=str)


def _corpus(seed, size):
    """Made-up texts: edited copies of a few originals, a shared passage, odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["Ab", "été", "c", "dd", "E", "ff", "g,", " h"]) + str(rng.randrange(60))
    passage = [word() for _ in range(30)]
    rows, n = [], 0
    for _ in range(12):
        base = [word() for _ in range(rng.choice([2, 5, 12, 40, 150]))]
        for _ in range(rng.choice([1, 2, 6])):
            own = list(base)
            for _ in range(rng.randrange(0, 3)):
                own[rng.randrange(len(own))] = word()
            rows.append((n, rng.choice(BLANKS).join(own + passage * rng.randrange(2))))
            n += 1
    return rows + [(n, None), (n + 1, ""), (n + 2, " \n "), (3, rows[5][1]), (None, rows[5][1].upper()), (None, "alone here"), (n + 3, "One"), (n + 4, "one")]


def _result(df):
    return sorted((tuple(r) for r in df.select("doc_id", "n_shingles", "component_id").collect()), key=str)


def test_same_groups_as_comparing_all_pairs(spark):
    for seed, size, percent in ((1, 3, 90), (2, 5, 80), (3, 1, 70)):
        rows = _corpus(seed, size)
        docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id bigint, text string, set_key int, block string").repartition(3)
        assert _result(near_duplicates(docs, shingle_words=size, percent=percent)) == _groups(rows, size, percent)


def test_blocks_searched_in_parts_give_the_same_groups(spark, monkeypatch):
    rows = _corpus(4, 3)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 100)
    assert BLOCK_SHINGLES > 100
    assert _result(near_duplicates(docs, shingle_words=3, percent=90)) == _groups(rows, 3, 90)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_linked_sets_always_share_a_signature():
    rng = np.random.default_rng(5)
    for percent in (70, 80, 90, 100):
        shape = band_shape(percent)
        for _ in range(300):
            size = int(rng.integers(1, 400))
            both = rng.integers(1, 2**63, size, dtype=np.uint64)
            spare = (100 * size // percent - size) if percent < 100 else 0
            left = int(rng.integers(0, spare + 1))
            own = [np.sort(np.append(both, rng.integers(1, 2**63, n, dtype=np.uint64))) for n in (left, spare - left)]
            assert np.intersect1d(*(set_signatures(s, *shape) for s in own)).size


def test_long_lists_are_probed_for_the_same_links():
    rng = np.random.default_rng(6)
    base = rng.integers(1, 2**63, 60, dtype=np.uint64)
    sets = [np.unique(np.append(np.delete(base, rng.integers(0, 60, rng.integers(0, 5))), rng.integers(1, 2**63, rng.integers(0, 5), dtype=np.uint64))) for _ in range(200)]
    lists, nobody = ngram_join.InvertedLists(sets), np.zeros(len(sets), bool)
    for own in sets[:40]:
        alike = [i for i, s in enumerate(sets) if 190 * len(np.intersect1d(own, s)) >= 90 * (len(own) + len(s))]
        assert lists.partners(own, 90, nobody).tolist() == alike
    assert len(linked_groups(sets, 90)) == len(sets)


def test_copies_are_searched_once_and_no_chunk_is_left_out(spark):
    docs = spark.createDataFrame([(i, "one text that many rows share") for i in range(50)] + [(50, "another text"), (51, None)], "doc_id bigint, text string")
    assert sorted(r.text for r in ngram_join.set_texts(docs.repartition(4), "text", 3).collect()) == ["another text", "one text that many rows share"]
    group = pa.table({"text": pa.chunked_array([["first chunk"], ["second chunk", "third"]])})
    assert len(ngram_join.sets_by_key(group, "text", 3)) == 3
