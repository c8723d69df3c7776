"""A toxicity classifier trained by weak supervision.

Many *voters* each look for one sign of toxicity: a word of the lexicon or
a pattern of the whole text.  A generative label model, fitted to the
votes of all documents, estimates how often each voter fires on toxic and
on other documents, discounts voters that fire together beyond what
toxicity explains, and gives every document a probability.  A linear
classifier over words learns from those probabilities and scores texts.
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
from vaultspark.llm.words import ALPHANUMERIC, Words, text_slices, words

#: Hash slots of words that statistics and weights are kept for.
SLOTS = 1 << 18
#: Common English insults, which always vote.
INSULTS = (
    "clown creep disgusting dumb dumbass filth fool freak garbage hate idiot idiotic idiots imbecile jerk "
    "liar loser losers lowlife moron morons pathetic pig retard scum scumbag stupid trash ugly vermin worthless"
).split()
#: Most learnt lexicon words that vote.
LEXICON_SIZE = 200
#: Least share of the toxic documents that hold a lexicon word.
LEXICON_SHARE = 0.01
#: Labelled documents that the word statistics and the classifier are fitted on, at most.
TRAINING_DOCUMENTS = 15_000
EM_ROUNDS = 12

_SHOUT = np.zeros(256, bool)
_SHOUT[[ord("!")]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True


def _text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words without punctuation, and the distinct slots of each text as ``(text, slot)``."""
    found = words(data, offsets, ALPHANUMERIC)
    pairs = np.unique(found.text.astype(np.int64) * SLOTS + (found.hash % np.uint64(SLOTS)).astype(np.int64))
    return found, pairs // SLOTS, pairs % SLOTS


def word_slots(listed: list[str]) -> np.ndarray:
    """The slots of some words, each once."""
    data = np.frombuffer(" ".join(listed).encode(), np.uint8)
    return np.unique(_text_words(data, np.array([0, len(data)]))[2])


def patterns(data: np.ndarray, offsets: np.ndarray, found: Words) -> np.ndarray:
    """Votes of the pattern voters: exclamations after a tenth of the words, mostly capitals, one word over and over."""
    n = len(offsets) - 1
    many = np.maximum(1, np.bincount(found.text, minlength=n))
    sums = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])[offsets])
    repeated = np.append(False, (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1]))[: len(found.hash)]
    return np.stack([sums(_SHOUT) > 0.1 * many, sums(_CAPITAL) > 0.5 * np.maximum(1, np.diff(offsets)), np.bincount(found.text, repeated, n) > 0.2 * many], 1)


@dataclass
class LabelModel:
    """How often each voter fires on toxic and on other documents, and how much its vote counts on its own."""

    prior: float
    fires: np.ndarray
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        for_each = np.where(votes[:, None, :], np.log(self.fires), np.log1p(-self.fires))
        evidence = (for_each * self.weight).sum(2)
        return 1 / (1 + np.exp(np.clip(evidence[:, 0] - evidence[:, 1] + np.log(1 - self.prior) - np.log(self.prior), -500, 500)))


def fit_label_model(votes: DataFrame, voters: int, prior: float, fires: np.ndarray) -> LabelModel:
    """Expectation maximisation over all rows of ``votes``: ``(votes binary, n)``, one byte per voter.

    ``prior`` and ``fires`` (others, toxic) are first estimates; they count as
    much as the votes themselves, since voters that rarely meet in a document
    cannot tell by themselves which class they speak for.  Each round sums
    the posteriors of all rows in their tasks.  Correlations are those that
    the first round leaves among toxic documents; a voter that always fires
    with another counts half.
    """
    start = prior, fires
    model = LabelModel(prior, fires, np.ones(voters))
    for turn in range(EM_ROUNDS):

        def expected(batches: Iterator[pa.RecordBatch], model: LabelModel = model) -> np.ndarray:
            total = np.zeros((2 * voters + 2, voters + 1))
            for batch in batches:
                if batch.num_rows:
                    v = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, voters)
                    n, p = batch.column(1).to_numpy(), model.posterior(v.astype(bool))
                    one = np.concatenate([v, np.ones((len(v), 1))], 1)
                    total += np.concatenate([(one * (n * q)[:, None]).T @ one for q in (1 - p, p)])
            return total

        together = summed_arrays(votes, expected, 2 * voters + 2).reshape(2, voters + 1, voters + 1)
        counts, sizes = together[:, :-1, -1], together[:, -1, -1]
        rates = np.clip(((counts + 0.01) / (sizes[:, None] + 1) + start[1]) / 2, 1e-7, 1 - 1e-7)
        alone = counts[1] / (sizes[1] + 1)
        covariance = together[1, :-1, :-1] / (sizes[1] + 1) - np.outer(alone, alone)
        spread = np.sqrt(alone * (1 - alone)) + 1e-6
        linked = np.clip(covariance / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(linked, 1)
        model = LabelModel(float(np.clip((sizes[1] / max(1, sizes.sum()) + start[0]) / 2, 1e-4, 0.9999)), rates, model.weight if turn else 1 / (linked * (linked > 0.5)).sum(1))
    return model


@dataclass
class ToxicityModel:
    """A weight for every word slot, and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        _, text, slot = _text_words(data, offsets)
        total = np.bincount(text, self.weights[slot], len(offsets) - 1) + self.intercept
        return 1 / (1 + np.exp(np.clip(-total, -500, 500)))


def fit_linear(text: np.ndarray, slot: np.ndarray, target: np.ndarray, lexicon: np.ndarray) -> ToxicityModel:
    """Logistic regression on soft targets over the lexicon and all words that tell the classes apart, by Newton's method."""
    n, toxic = len(target), max(target.sum(), 1e-9)
    seen, seen_toxic = np.bincount(slot, minlength=SLOTS), np.bincount(slot, target[text], SLOTS)
    usual = seen * toxic / n
    apart = np.where(seen >= 3, (seen_toxic - usual) / np.sqrt(usual * (1 - toxic / n) + 0.5), 0)
    chosen = np.argsort(-np.abs(apart))[:512]
    chosen = np.union1d(chosen[np.abs(apart[chosen]) > 4], lexicon)
    place = np.full(SLOTS, -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen) + 1))
    x[:, -1] = 1
    held = place[slot] >= 0
    x[text[held], place[slot[held]]] = 1
    w, penalty = np.zeros(x.shape[1]), np.append(np.full(len(chosen), 0.05), 1e-6)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), x.T @ (target - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    weights = np.zeros(SLOTS)
    weights[chosen] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit voters, label model and classifier; without any labelled document, all texts score 0.5.

    The lexicon holds common insults and what the labels teach: words that
    toxic documents hold far more often than others.  At most ``TRAINING_DOCUMENTS`` labelled documents
    are read for it and for the classifier, chosen by a hash of their id;
    the label model covers all documents.
    """
    key = F.col(id_column).cast("string")
    labelled = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).groupBy(key.alias("key"))
    labelled = labelled.agg((F.avg(F.col(label_column).cast("double")) >= 0.5).cast("double").alias("label"))
    count = labelled.count()
    share = int(min(1.0, TRAINING_DOCUMENTS / max(1, count)) * (1 << 30))
    sample = labelled.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) <= share)

    def slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(0)):
                found, text, slot = _text_words(data, offsets)
                cuts = np.searchsorted(text, np.arange(len(offsets)))
                held = [slot[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                votes = [v.tobytes() for v in patterns(data, offsets, found).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()), pa.array(votes, pa.binary()), batch.column(1).slice(row, len(held))], ["slots", "patterns", "label"])

    training = docs.select(key.alias("key"), F.col(text_column).alias("text")).join(sample, "key").select("text", "label")
    rows = training.mapInArrow(slots, "slots binary, patterns binary, label double").toArrow()
    if not rows.num_rows:
        return ToxicityModel(np.zeros(SLOTS), 0.0)
    first = {}
    for i, words_held in enumerate(rows.column("slots").to_pylist()):
        first.setdefault(words_held, i)
    rows = rows.take(pa.array(first.values()))  # copies of a document would make its every word look telling
    held = [np.frombuffer(b, np.int32) for b in first]
    text, slot = np.repeat(np.arange(len(held)), [len(h) for h in held]), np.concatenate(held)
    label = rows.column("label").to_numpy()
    n, toxic = len(label), label.sum()
    seen, seen_toxic = np.bincount(slot, minlength=SLOTS), np.bincount(slot, label[text], SLOTS)
    apart = (seen_toxic - seen * toxic / n) / np.sqrt(seen * toxic / n + 0.5)
    lexicon = np.argsort(-apart, kind="stable")[:LEXICON_SIZE]
    lexicon = lexicon[(apart[lexicon] > 3) & (seen_toxic[lexicon] > np.maximum(0.5 * seen[lexicon], LEXICON_SHARE * toxic))]
    lexicon = np.concatenate([listed := word_slots(INSULTS), lexicon[~np.isin(lexicon, listed)]])
    place = np.full(SLOTS, -1)
    place[lexicon] = np.arange(len(lexicon))

    def cast(n_texts: int, text: np.ndarray, slot: np.ndarray, pattern: np.ndarray) -> np.ndarray:
        votes = np.zeros((n_texts, len(lexicon)), bool)
        fired = place[slot] >= 0
        votes[text[fired], place[slot[fired]]] = True
        return np.concatenate([votes, pattern], 1)

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                found, text, slot = _text_words(data, offsets)
                votes, counts = np.unique(cast(len(offsets) - 1, text, slot, patterns(data, offsets, found)), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in votes], pa.binary()), pa.array(counts)], ["votes", "n"])

    own = cast(n, text, slot, np.stack([np.frombuffer(b, np.uint8) for b in rows.column("patterns").to_pylist()]).astype(bool))
    start = np.stack([(own[label == c].sum(0) + 0.01) / ((label == c).sum() + 1) for c in (0, 1)])
    start[1, : len(listed)] = np.maximum(start[1, : len(listed)], 1 / len(listed))
    votes = docs.select(text_column).mapInArrow(vote, "votes binary, n bigint").groupBy("votes").agg(F.sum("n").alias("n")).checkpoint()
    model = fit_label_model(votes, own.shape[1], float(np.clip(toxic / n, 1e-3, 0.999)), np.clip(start, 1e-7, 1 - 1e-7))
    return fit_linear(text, slot, model.posterior(own), lexicon)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with each whole text's toxicity between 0 and 1 as a last column; null and empty texts get one, too.

    Rows are kept as they are, repeated ones included.  If ``docs`` has a
    column named ``score_column``, the new one gets underscores before its name.
    """
    name = unused_name(docs.columns, score_column)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(text_column)):
                part = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(data, offsets))], [*part.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
