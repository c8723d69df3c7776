"""Removing lines and sentences that already occurred elsewhere in the corpus.

A *unit* is a sentence of a line; a sentence of few words is taken together
with the one after it.  Units are compared by a digest of their words,
without case or punctuation.  Text written without blanks is one long word
to this module, so length in bytes counts as well as words.  For every digest the earliest occurrence, by
document id and place, is kept and the others are cut out of their texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from vaultspark.llm.batches import as_long, unused_name
from vaultspark.llm.words import ALPHANUMERIC, _powers, mix, text_slices, words

#: Units of fewer words are common by chance and stay, unless they have this many bytes (15 Chinese characters).
LEAST_WORDS, LEAST_BYTES = 5, 45
#: Ends of sentences beyond ASCII, all of three bytes.
WIDE_ENDS = "。！？｡।"

_SENTENCE, _LINE = np.zeros(256, bool), np.zeros(256, bool)
_SENTENCE[[ord(c) for c in ".!?\n"]] = True
_LINE[10] = True


def _plain_ends(data: np.ndarray) -> np.ndarray:
    """``data`` with full stops in place of the bytes of ``WIDE_ENDS``."""
    plain = data
    for one, two, three in (mark.encode() for mark in WIDE_ENDS):
        at = np.flatnonzero(data[:-2] == one)
        at = at[(data[at + 1] == two) & (data[at + 2] == three)]
        if len(at):
            plain = data.copy() if plain is data else plain
            plain[at[:, None] + np.arange(3)] = ord(".")
    return plain


def text_units(data: np.ndarray, offsets: np.ndarray, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """``(text, start, end, digest, second digest)`` of all units of at least ``least_words`` words or ``LEAST_BYTES`` bytes.

    A unit reaches from its first word to the next unit, or to the end of
    its text, so cutting it out also takes the punctuation after it.
    """
    found = words(data := _plain_ends(data), offsets, ALPHANUMERIC)
    n = len(found.start)
    if not n:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    new_text = np.append(found.text[1:] != found.text[:-1], True)
    following = np.append(found.start[1:], len(data))

    def between(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        return (sums[following] > sums[found.end]) | new_text

    ends = np.flatnonzero(between(_SENTENCE))
    before = np.append(0, ends[:-1] + 1)
    long = (ends + 1 - before >= least_words) | (found.end[ends] - found.start[before] >= LEAST_BYTES)
    ends = ends[long | between(_LINE)[ends]]
    first = np.append(0, ends[:-1] + 1)
    start, text = found.start[first], found.text[first]
    end = np.where(np.append(text[1:] == text[:-1], False), np.append(start[1:], 0), offsets[text + 1])
    forth, back = _powers(n)
    digests = []
    for values in (found.hash, mix(found.hash + np.uint64(1))):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * forth[:n])])
        digests.append(mix((sums[ends + 1] - sums[first]) * back[first]))
    kept = (ends + 1 - first >= least_words) | (found.end[ends] - found.start[first] >= LEAST_BYTES)
    return text[kept], start[kept], end[kept], digests[0][kept], digests[1][kept]


def without_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated units cut from the texts, and a last column ``removed``.

    ``removed`` lists what was cut, as ``(start, end)`` byte offsets into the
    original UTF-8 text.  All rows stay, also when nothing is left of their
    text; null texts stay null.  Null ids rank last.  Rows alike in id and
    text count as one document and are treated alike.  If ``docs`` has a
    column ``removed``, the new one gets underscores before its name.
    """
    row_key = F.xxhash64(F.col(id_column), F.col(text_column))
    names = ["id", "row_key", "start", "end", "digest", "digest2"]

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(2)):
                text, start, end, one, two = text_units(data, offsets, least_words)
                owner = pa.array(text + row)
                start, end = start - offsets[text], end - offsets[text]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner), *map(pa.array, (start, end, as_long(one), as_long(two)))], names)

    schema = StructType([StructField("id", docs.schema[id_column].dataType), *(StructField(n, LongType()) for n in names[1:])])
    units = docs.select(F.col(id_column).alias("id"), row_key.alias("row_key"), text_column).mapInArrow(split, schema)
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key", "start")
    seen = units.groupBy("digest", "digest2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = seen.where("first <> last").select("digest", "digest2", "first")
    later = units.join(repeated, ["digest", "digest2"]).where(place != F.col("first")).select("row_key", "start", "end").distinct()
    spans = later.groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    key, cut = unused_name(docs.columns, "row_key"), unused_name(docs.columns, "removed")
    joined = docs.withColumn(key, row_key).join(spans.select(F.col("row_key").alias(key), F.col("spans").alias(cut)), key, "left")
    joined = joined.select(*[F.col(f"`{c}`") for c in docs.columns], F.coalesce(F.col(cut), F.array().cast("array<struct<start:bigint,end:bigint>>")).alias(cut))
    at = docs.columns.index(text_column)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for i, spans in enumerate(batch.column(len(batch.schema) - 1).to_pylist()):
                if spans:
                    raw, kept, last = texts[i].encode(), [], 0
                    for span in spans:
                        kept.append(raw[last : span["start"]])
                        last = span["end"]
                    texts[i] = b"".join([*kept, raw[last:]]).decode()
            columns = batch.columns
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    return joined.mapInArrow(remove, StructType([*docs.schema.fields, StructField(cut, ArrayType(span))]))
