"""Naming the language of a text with error-correcting output codes.

Every language gets a codeword of several bits, far from all others.  One
binary classifier for each bit tells, from the three-byte runs around a
text's letters, whether the text speaks for the languages with that bit set
or for the others.  The language whose codeword fits best wins, so a few
wrong bits are corrected; each bit counts as much as its classifier has
proved right on that language.  A text nearly as close to a second codeword
is flagged.

Both passes of learning sum small tables over all tasks, so every labelled
text is used and the driver holds a few numbers per language and run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from vaultspark.llm.batches import summed_arrays, unused_name
from vaultspark.llm.words import text_slices

#: Places that the three-byte runs are hashed to.
PLACES = 1 << 16
#: Count added to each run in each language.
SMOOTHING = 0.5
#: Up to so many languages, the code has every way to part them in two; beyond, random ones.
EXHAUSTIVE = 6
#: Lead over the second language below which a prediction is ambiguous.
LEAST_LEAD = 0.2
UNKNOWN = "und"

#: Letters in lower case, other ASCII characters as blanks; bytes of longer characters stay.
_CLASS = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages; no column is constant."""
    if n <= EXHAUSTIVE:
        columns = range(1, 1 << max(0, n - 1))
        return np.array([[1 if bits >> i & 1 else -1 for bits in columns] for i in range(n)], float).reshape(n, len(columns))
    rng, best, widest = np.random.default_rng(19), None, -1
    width = 10 * int(np.ceil(np.log2(n)))
    for _ in range(50):
        code = rng.permuted(np.where(np.arange(n)[:, None] % 2, 1.0, -1.0) * np.ones(width), axis=0)
        nearest = int(((width - code @ code.T) / 2 + width * np.eye(n)).min())
        if nearest > widest:
            best, widest = code, nearest
    return best


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, place)`` of the three bytes around every letter; outside a text there are blanks."""
    here = _CLASS[data]
    before, after = np.roll(here, 1), np.roll(here, -1)
    inner = offsets[:-1][np.diff(offsets) > 0]
    before[inner] = 32
    after[np.append(inner[1:], len(data))[: len(inner)] - 1] = 32
    at = np.flatnonzero(here != 32)
    place = (before[at] << 16 | here[at] << 8 | after[at]) * np.uint32(2654435769) >> np.uint32(16)
    return np.searchsorted(offsets, at, "right") - 1, place


@dataclass
class LanguageModel:
    """``bits[place, bit]`` is a run's evidence for a bit, ``trust[language, bit]`` what a bit counts for a language."""

    languages: list[str]
    code: np.ndarray
    bits: np.ndarray
    trust: np.ndarray

    def evidence(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and bit, how strongly the text speaks for the bit (below zero: against it); longer texts speak louder."""
        text, place = runs(data, offsets)
        n = len(offsets) - 1
        sums = np.stack([np.bincount(text, column[place], n) for column in self.bits.T], 1) if self.bits.size else np.zeros((n, 0))
        return sums / np.sqrt(np.maximum(1, np.bincount(text, minlength=n)))[:, None]

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, what each language is worth; adds up to one."""
        if not self.languages:
            return np.zeros((len(offsets) - 1, 0))
        loss = np.logaddexp(0, -self.evidence(data, offsets)[:, None, :] * self.code[None])
        distance = (loss * self.trust).sum(2)
        worth = np.exp(distance.min(1, keepdims=True) - distance)
        return worth / worth.sum(1, keepdims=True)


def fit_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language; without any, the model knows none."""
    known = docs.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()).select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    code = codewords(len(languages))
    model = LanguageModel(languages, code, np.zeros((PLACES, code.shape[1])), np.full(code.shape, 1 / max(1, code.shape[1])))
    if len(languages) < 2:
        return model
    number = {language: i for i, language in enumerate(languages)}

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            language = np.array([number[v] for v in batch.column(1).to_pylist()], np.int64)
            for row, data, offsets in text_slices(batch.column(0)):
                yield language[row : row + len(offsets) - 1], data, offsets

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(len(languages) * PLACES)
        for language, data, offsets in slices(batches):
            text, place = runs(data, offsets)
            total += np.bincount(language[text] * PLACES + place, minlength=len(total))
        return total.reshape(len(languages), PLACES)

    counts = summed_arrays(known, count, len(languages)) + SMOOTHING
    shares = counts / counts.sum(1, keepdims=True)
    for bit, column in enumerate(code.T):
        model.bits[:, bit] = np.log(shares[column > 0].mean(0)) - np.log(shares[column < 0].mean(0))

    def check(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((len(languages), code.shape[1] + 1))
        for language, data, offsets in slices(batches):
            right = model.evidence(data, offsets) * code[language] > 0
            np.add.at(total, language, np.concatenate([right, np.ones((len(right), 1))], 1))
        return total

    checked = summed_arrays(known, check, len(languages))
    right = (checked[:, :-1] + 1) / (checked[:, -1:] + 2)
    model.trust = right / right.sum(1, keepdims=True)
    return model


def with_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` as last columns, one row for each row.

    Texts that are null or have no letter, and all texts if the model knows
    no language, are ``und`` with score 0, and ambiguous.  The new columns
    get underscores before their names where ``docs`` has these.
    """
    names = [unused_name(docs.columns, n) for n in ("lang_pred", "score", "ambiguous")]
    lettered, columns = unused_name(docs.columns, "lettered"), [*docs.columns, *names]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sound = batch.column(lettered).to_numpy(zero_copy_only=False).astype(bool)
            for row, data, offsets in text_slices(batch.column(text_column)):
                n = len(offsets) - 1
                known = sound[row : row + n] & (len(model.languages) > 0)
                shares = np.concatenate([model.shares(data, offsets), np.zeros((n, 2))], 1)
                best = shares.argmax(1)
                ranked = -np.partition(-shares, 1, axis=1)
                language = [model.languages[i] if k else UNKNOWN for i, k in zip(best.tolist(), known.tolist())]
                score = np.where(known, ranked[:, 0], 0.0)
                found = [pa.array(language, pa.string()), pa.array(score), pa.array(~known | (ranked[:, 0] - ranked[:, 1] < LEAST_LEAD))]
                yield pa.RecordBatch.from_arrays([*batch.slice(row, n).columns[:-1], *found], columns)

    marked = docs.withColumn(lettered, F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)))
    fields = [StructField(n, t) for n, t in zip(names, (StringType(), DoubleType(), BooleanType()))]
    return marked.mapInArrow(predict, StructType([*docs.schema.fields, *fields]))
