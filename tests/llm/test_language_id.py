"""Language identification on made-up sentences: held-out accuracy, odd rows, and the laws of the code."""

import random

import numpy as np
import pytest

from vaultspark.llm import language_id

WORDS = {
    "en": "the and of to in is that for was with his they this have from one had word but not what all were when your can said there".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec être à où été".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o este sí porque".split(),
    "it": "di che è e la il un a per in una mi sono ho non ma lo ha le si ti i con cosa se io come da ci no questo".split(),
    "nl": "de en van ik te dat die in een hij het niet zijn is was op aan met als voor had er maar om hem dan zou of wat".split(),
    "pt": "de a o que e do da em um para é com não uma os no se na por mais as dos como mas foi ao ele das tem à seu".split(),
    "ru": "и в не на я быть он с что а по это она этот к но они мы весь который из у то за свой ваш год от так".split(),
}


def _text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n)).capitalize() + "."


@pytest.mark.parametrize("n_languages", [2, 4, 8])
def test_held_out_accuracy(spark, n_languages):
    rng = random.Random(n_languages)
    names = list(WORDS)[:n_languages]
    rows = [(i, _text(rng, lang, 12), lang) for i in range(400) for lang in [names[min(int(rng.expovariate(0.7)), n_languages - 1)]]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(4)
    model = language_id.fit_languages(docs.where("doc_id % 3 <> 1"))
    got = language_id.with_language(docs.where("doc_id % 3 = 1"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.96 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang, 10), lang, "x") for i, lang in enumerate(["en", "fr"] * 20)]
    odd = [(None, None, "en", "x"), (90, "", "en", "x"), (91, "12 + 3 = ?! 🙂", "fr", "x"), (92, "é", None, "x"), (93, _text(rng, "fr", 200_000), None, None), (93, "the of", None, "x"), (93, "the of", None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, Score string").repartition(3)
    got = language_id.with_language(docs, language_id.fit_languages(docs))
    assert got.columns == ["doc_id", "text", "lang", "Score", "lang_pred", "_score", "ambiguous"]
    found = {(r.doc_id, (r.text or "")[:6]): r for r in got.collect()}
    assert got.count() == len(rows) + len(odd)
    assert all((r.lang_pred, r._score, r.ambiguous) == ("und", 0, True) for k, r in found.items() if k[0] in (None, 90, 91))
    assert found[92, "é"].lang_pred == "fr" and found[93, "the of"].lang_pred == "en"
    assert [r.lang_pred for k, r in found.items() if len(r.text or "") > 10_000] == ["fr"]


def test_without_languages(spark):
    schema = "doc_id bigint, text string, lang string"
    empty, alone = spark.createDataFrame([], schema), spark.createDataFrame([(1, "A text.", "en"), (2, "Other.", None)], schema)
    assert language_id.with_language(empty, language_id.fit_languages(empty)).collect() == []
    assert [r.lang_pred for r in language_id.with_language(alone, language_id.fit_languages(empty)).collect()] == ["und"] * 2
    assert [(r.lang_pred, r.score) for r in language_id.with_language(alone, language_id.fit_languages(alone)).collect()] == [("en", 1.0)] * 2


@pytest.mark.parametrize("n", [2, 3, 6, 7, 40, 200])
def test_codewords_keep_apart(n):
    code = language_id.codewords(n)
    assert code.shape[0] == n and (np.abs(code) == 1).all() and (np.abs(code.sum(0)) < n).all()
    apart = (code.shape[1] - code @ code.T) / 2 + 1000 * np.eye(n)
    assert apart.min() >= (1 if n == 2 else 2 if n == 3 else 4)
