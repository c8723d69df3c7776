"""The corpus operators on small made-up rows, odd ones included, against brute force, round trips or held-out labels."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vaultspark.llm import chat, mixing, packing, repeated_bytes, repeated_text, vector_dedup, vector_search

rng = random.Random(1)
WORDS = ["river", "été", "stone", "walked", "quiet", "Garden", "über", "light", "years", "and", "the", "of"]


def _sentence(n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)).capitalize() + "."


def _docs(spark, rows, schema="doc_id bigint, text string, source string, score string"):
    return spark.createDataFrame(rows, schema).repartition(3)


ODD = [(None, None, None, "a"), (7, "", "s", "b"), (7, " \n\t", None, None), (8, "One", "s", "c"), (8, "One", "s", "c")]


@pytest.mark.parametrize("sorted_bytes, many", [(2_000_000, 3333), (3000, 3)])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, sorted_bytes, many):
    """Also with suffix arrays so small, and anchors so soon split, that both happen to these few texts."""
    monkeypatch.setattr(repeated_bytes, "SORTED_BYTES", sorted_bytes)
    monkeypatch.setattr(repeated_bytes, "MANY_WINDOWS", many)
    passage = "".join(_sentence(9) for _ in range(12))
    texts = [_sentence(30) + passage + _sentence(5), passage[50:700], _sentence(80), passage[:399], "ab" * 500, "é" * 900, None, ""] + [_sentence(90)] * 2
    texts += [_sentence(rng.randrange(20)) + passage[rng.randrange(60) : rng.randrange(450, 700)] + _sentence(9) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[2])]
    raw = [(t or "").encode() for _, t in rows]
    starts = Counter(t[i : i + 400] for t in raw for i in range(len(t) - 399))
    expected = []
    for (i, _), t in zip(rows, raw):
        gone = {b for a in range(len(t) - 399) if starts[t[a : a + 400]] > 1 for b in range(a, a + 400)}
        expected.append((str(i), len(t), bytes(b for k, b in enumerate(t) if k not in gone)))
    got = repeated_bytes.without_repeated_bytes(_docs(spark, rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in got) == sorted(expected)
    assert all(r.n_bytes - sum(s.end - s.start for s in r.removed) == len(r.kept) for r in got)


def test_repeated_text_keeps_the_first_occurrence(spark):
    line, own = _sentence(12), [_sentence(9) for _ in range(3)]
    rows = [(3, f"{own[0]}\n{line}\n{own[1]}", "s", "x"), (1, "".join(c.upper() if c.isascii() else c for c in line) + f"\n{own[2]}", "s", "x"), (5, line, "s", "x"), *ODD]
    got = {(r.doc_id, r.score): r for r in repeated_text.without_repeated_text(_docs(spark, rows)).collect()}
    assert got[1, "x"].text == rows[1][1] and got[3, "x"].text == f"{own[0]}\n{own[1]}" and got[5, "x"].text == ""
    start = len(f"{own[0]}\n".encode())
    assert [tuple(s) for s in got[3, "x"].removed] == [(start, start + len(f"{line}\n".encode()))]
    assert got[None, "a"].text is None and got[8, "c"].text == "One" and not got[8, "c"].removed


def test_repeated_text_without_blanks_is_cut(spark):
    line, own = "河边的石头在安静的花园里闪着光，孩子们慢慢地走过那座旧桥。", "今天的风很大，所以我们决定留在家里读一本关于星星的书。"
    rows = [(1, line, "s", "x"), (2, f"{own}{line}", "s", "x"), (3, f"{line}\n短句。", "s", "x"), (4, "短句。", "s", "x")]
    got = {r.doc_id: r.text for r in repeated_text.without_repeated_text(_docs(spark, rows)).collect()}
    assert got == {1: line, 2: own, 3: "短句。", 4: "短句。"}


def test_one_row_stays_of_each_group_whatever_its_id(spark):
    text, other = _sentence(60), _sentence(60)
    rows = [(1, text, "s", "x"), (1, text, "s", "x"), (2, text, "s", "x"), (2, other, "s", "x"), (None, text, "s", "x"), (None, None, "s", "x"), (None, None, "s", "x")]
    got = corpus_pipeline.keep_one_of_each_group(spark, _docs(spark, rows), "").collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted([(1, text), (2, other), (None, None), (None, None)], key=str)


def test_packing_is_an_exact_round_trip(spark):
    rows = [(i, " ".join(_sentence(8) for _ in range(rng.choice([1, 5, 40, 90]))), "s", "x") for i in range(60)] + ODD
    got = packing.pack_documents(_docs(spark, rows), lengths=(64, 128, 256)).collect()
    texts, sequences = defaultdict(dict), defaultdict(list)
    for r in got:
        texts[r.doc_id].setdefault(r.piece, r.piece_text)
        if r.n_words:
            sequences[r.sequence_id].append(r)
    assert all("".join(texts[i][k] for k in sorted(texts[i])) == t for i, t, *_ in rows[:7] + rows[9:60])
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.position):
            assert r.position == at
            at += r.n_words
        assert pieces[0].sequence_length == min(c for c in (64, 128, 256) if c >= at)
    assert sum(r.n_words for r in got) == sum(len(t.split()) for _, t, *_ in rows if t)


def test_mixing_meets_the_targets(spark):
    rows = [(i, _sentence(rng.randrange(1, 30)), rng.choice(["a", "b", "b", "b", "c", None]), "x") for i in range(900)] + ODD
    mixed = mixing.mix_sources(_docs(spark, rows), weights=(3, 1, 2), total_share=1.5)
    first, again = ([tuple(r) for r in mixed.orderBy("doc.doc_id", "doc.text", "doc.score").collect()] for _ in range(2))
    assert first == again and len(first) == len(rows)
    taken, size, target = Counter(), Counter(), {}
    for doc, n, _, aim, copies, words in first:
        assert copies in (0, 1, 2) and words == copies * n
        taken[doc.source] += words
        size[doc.source] += n
        target[doc.source] = aim
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 30 and target[s] <= 2 * size[s] + 1e-6 for s in size if s != "s")


def test_a_source_without_words_keeps_its_weight(spark):
    rows = [(1, None, "a", "x"), (2, "", "a", "x"), (3, _sentence(40), "b", "x"), (4, _sentence(40), "c", "x")]
    mixed = mixing.mix_sources(_docs(spark, rows), weights=(3, 1, 2), total_share=0.75)
    assert {r.doc.source: round(r.target, 6) for r in mixed.collect()} == {"a": 0, "b": 20, "c": 40}


@pytest.mark.parametrize("sizes, weights, expected", [((3, 1), (3, 1), [4.5, 1.5]), ((4, 4, 4), (1,), [6, 6, 6])])
def test_sources_that_fill_up_together_share_by_weight(spark, sizes, weights, expected):
    frame = spark.createDataFrame([*zip("abc", sizes)], "source string, source_size bigint")
    assert [r.target for r in mixing.source_targets(frame, weights, 1.5, 2).orderBy("source").collect()] == expected


def test_chat_repair_is_legal_and_keeps_every_text(spark):
    turns = [(c, t, rng.choice(["user", "assistant", "system", "tool", None]), _sentence(3)) for c in range(40) for t in range(rng.randrange(1, 9))]
    turns += [(None, None, None, None), (1, 0, "user", "again"), (1, 0, "user", "again")]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    whole = defaultdict(list)
    for r in chat.format_conversations(frame).orderBy("stretch", "piece").collect():
        whole[r.conv_id].append(r.rendered)
    for conversation, pieces in whole.items():
        text = "".join(pieces)
        roles = [p.split("\n")[0] for p in text.split("<|im_start|>")[1:]]
        after = roles[1:] if roles[0] == "system" else roles
        assert after == ["user", "assistant"] * (len(after) // 2) and after and text.endswith("<|im_end|>\n")
        assert all((t or "") in text for c, _, _, t in turns if c == conversation)


def test_stretches_join_to_the_cheapest_repair(spark, monkeypatch):
    turns = [(1, t, rng.choice(["user", "assistant", "system"]), str(t)) for t in range(60)]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    whole = chat.format_conversations(frame)
    price = {"keep": 0, "insert": chat.INSERT, "merge": chat.MERGE, "relabel": chat.RELABEL, "merge relabel": chat.MERGE + chat.RELABEL}
    cost = lambda df: sum(price[r.action] for r in df.collect())
    expected = cost(whole)
    monkeypatch.setattr(chat, "STRETCH", 7)
    assert cost(chat.format_conversations(frame)) == expected


def test_stretches_are_short_without_ids_and_turn_numbers(spark, monkeypatch):
    monkeypatch.setattr(chat, "STRETCH", 7)
    turns = [(None, None, "user", f"made-up turn {i % 20}") for i in range(60)] + [(5, 1, "user", "made up for the test")] * 30
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    rows = [r for r in chat.format_conversations(frame).collect() if r.action != "insert"]
    assert Counter(Counter((r.conv_id, r.stretch) for r in rows).values()) == {7: 12, 4: 1, 2: 1}
    assert len(rows) == 90 and sum("made-up turn 3" in r.rendered for r in rows) == 3


def _vectors():
    gen = np.random.default_rng(2)
    centres = gen.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + gen.normal(size=16) * (0.05 if i % 3 else 1)).tolist()) for i in range(600)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    return rows + [(600 + i, rows[1][1]) for i in range(15)] + [(700 + i, v) for i, v in enumerate(odd)]


def test_vector_operators_against_brute_force(spark):
    rows = _vectors()
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id bigint, embedding array<double>, node int").repartition(3)
    ids, x = np.array([i for i, _ in rows[:615]]), np.array([v for _, v in rows[:615]])
    found = defaultdict(list)
    for r in vector_search.nearest(frame, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = total = 0
    for q in np.flatnonzero(ids % 10 == 0):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        true = sorted((d, i) for d, i in zip(distance, ids) if i != ids[q])[:5]
        hits, total = hits + len({i for _, i in true} & {i for i, _ in found[ids[q]]}), total + 5
        assert all(abs(s - distance[list(ids).index(i)]) < 1e-12 for i, s in found[ids[q]])
    assert hits >= 0.9 * total and max(found) < 700
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(frame).collect()}
    assert len(got) == len(rows) and all(got[i].n_links <= n for i, n in zip(ids, links))
    assert sum(got[i].n_links for i in ids) >= 0.99 * links.sum()
    assert all(got[i].kept and got[i].n_links == 0 for i in range(700, 705))


@pytest.mark.parametrize("n", [2_000, 100_000, 6_000_000])
def test_vectors_just_similar_enough_share_a_filter_at_any_table_size(n):
    gen = np.random.default_rng(5)
    one, side = gen.normal(size=(2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side -= (side * one).sum(1, keepdims=True) * one
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = gen.uniform(0.95, 0.96, (3000, 1))
    codes = vector_dedup.ProductCodes(n, 64, 0.95)
    pairs = zip(codes.passed(one), codes.passed(cosine * one + np.sqrt(1 - cosine**2) * side))
    assert sum(not len(np.intersect1d(a, b)) for a, b in pairs) <= 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    for result in (
        repeated_bytes.without_repeated_bytes(docs), repeated_text.without_repeated_text(docs), packing.pack_documents(docs),
        mixing.mix_sources(docs, weights=(1,), total_share=1.0), chat.format_conversations(turns),
        vector_search.nearest(vectors, F.lit(True)), vector_dedup.near_duplicate_vectors(vectors),
    ):
        assert result.collect() == []
