"""A quality classifier over document statistics.

Each document is described by shares and averages of its characters, words
and lines.  Random Fourier features turn a ridge regression on them into
an approximate Gaussian-kernel regression: every task sums its part of the
normal equations, so all labelled documents are used and one small system
is solved.  Isotonic regression then maps the raw scores to the share of
good documents seen at that score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vaultspark.llm.batches import summed_arrays, unused_name
from vaultspark.llm.words import text_slices, words

FEATURES = 384
RIDGE = 1e-3
#: Steps of the raw score at which the share of good documents is measured.
CALIBRATION_STEPS = 2048

_UPPER, _DIGIT, _SYMBOL, _STOP, _LINE = (np.zeros(256, bool) for _ in range(5))
_UPPER[65:91] = True
_DIGIT[48:58] = True
_SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()!?"]] = True
_STOP[[ord(c) for c in ".,;:!?"]] = True
_LINE[10] = True


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text; texts without words get zeros throughout."""
    found, bounds = words(data, offsets), offsets

    def share_of_bytes(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    n_texts = len(offsets) - 1
    per_text = lambda values: np.bincount(found.text, values, n_texts)
    size, n_words = np.maximum(1, np.diff(bounds)), np.bincount(found.text, minlength=n_texts)
    many = np.maximum(1, n_words)
    length = found.end - found.start
    same_text = np.append(False, found.text[1:] == found.text[:-1])
    repeated = same_text & (found.hash == np.roll(found.hash, 1))
    last = data[found.end - 1]
    order = np.lexsort((found.hash, found.text))
    new = np.append(True, (found.hash[order][1:] != found.hash[order][:-1]) | (found.text[order][1:] != found.text[order][:-1]))[: len(order)]
    distinct = np.bincount(found.text[order][new], minlength=n_texts)
    shouted = _UPPER[data[found.start]] & _UPPER[data[np.minimum(found.start + 1, found.end - 1)]] & (length > 1)
    rows = np.stack(
        [
            np.log1p(n_words),
            per_text(length) / many / 10,
            np.sqrt(per_text(length.astype(float) ** 2) / many) / 10,
            share_of_bytes(_UPPER) / size,
            share_of_bytes(_DIGIT) / size,
            np.sqrt(share_of_bytes(_SYMBOL) / size),
            share_of_bytes(_STOP) / many,
            np.log1p(share_of_bytes(_LINE)),
            np.log1p(n_words / (1 + share_of_bytes(_LINE))),
            np.sqrt(per_text(repeated) / many),
            np.sqrt(per_text(shouted) / many),
            np.sqrt(per_text(_SYMBOL[last]) / many),
            per_text(length == 1) / many,
            np.log1p(distinct) / np.log1p(many),
        ],
        1,
    )
    return np.where(n_words[:, None] > 0, rows, 0.0)


@dataclass
class QualityModel:
    """Everything needed to score a text; a few thousand numbers."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = (statistics - self.centre) / self.scale
        kernel = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([kernel, np.ones((len(x), 1))], 1)

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.shares)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence to ``values``, each weighted by its count (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, count in zip(values, counts):
        pools.append([value, count, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            pools.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.concatenate([np.full(int(n), value) for value, _, n in pools])


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Fit on every document that has a label (0 or 1); without any, all texts score 0.5.

    Labels without an id or value are left out; repeated ones are averaged.
    """
    names = ["key", "statistics"]

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                found = document_statistics(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(found)), pa.array([r.tobytes() for r in found], pa.binary())], names)

    key = F.col(id_column).cast("string")
    labelled = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).groupBy(key.alias("key"))
    labelled = labelled.agg(F.avg(F.col(label_column).cast("double")).alias("label"))
    described = docs.select(key.alias("key"), text_column).mapInArrow(describe, "key string, statistics binary")
    rows = described.join(labelled, "key").select("statistics", "label").checkpoint()

    def arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            if batch.num_rows:
                yield np.frombuffer(b"".join(batch.column(0).to_pylist())).reshape(batch.num_rows, -1), batch.column(1).to_numpy()

    width = document_statistics(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((3, width))
        for x, _ in arrays(batches):
            total += [x.sum(0), (x**2).sum(0), np.full(width, len(x))]
        return total

    first, second, count = summed_arrays(rows, moments, 3)
    if not count[0]:
        nothing = np.zeros(width)
        return QualityModel(nothing, nothing + 1, np.zeros((width, 1)), np.zeros(1), np.zeros(2), np.zeros(1), np.full(1, 0.5))
    centre = first / count
    scale = np.sqrt(np.maximum(second / count - centre**2, 0)) + 1e-3
    rng = np.random.default_rng(11)
    model = QualityModel(
        centre, scale, rng.normal(size=(width, FEATURES)) / np.sqrt(width), rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1)
    )

    def equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for x, y in arrays(batches):
            z = model.features(x)
            total += z.T @ np.concatenate([z, y[:, None]], 1)
        return total

    system = summed_arrays(rows, equations, FEATURES + 1)
    penalty = np.diag(np.append(np.full(FEATURES, RIDGE * count[0] / FEATURES + 1e-2), 1e-9))
    model.weights = np.linalg.solve(system[:, :-1] + penalty, system[:, -1])

    def calibration(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((2, CALIBRATION_STEPS))
        for x, y in arrays(batches):
            step = np.clip((model.raw(x) + 0.5) / 2 * CALIBRATION_STEPS, 0, CALIBRATION_STEPS - 1).astype(int)
            total += [np.bincount(step, minlength=CALIBRATION_STEPS), np.bincount(step, y, CALIBRATION_STEPS)]
        return total

    counts, good = summed_arrays(rows, calibration, 2)
    seen = np.flatnonzero(counts)
    model.steps, model.shares = (seen + 0.5) / CALIBRATION_STEPS * 2 - 0.5, isotonic(good[seen] / counts[seen], counts[seen])
    return model


def with_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with each whole text's score between 0 and 1 as a last column; null and empty texts get one, too.

    Rows are kept as they are, repeated ones included.  If ``docs`` has a
    column named ``score_column``, the new one gets underscores before its name.
    """
    name = unused_name(docs.columns, score_column)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(text_column)):
                part = batch.slice(row, len(offsets) - 1)
                scores = model.score(document_statistics(data, offsets))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
