"""Packing documents into training sequences of several permitted lengths.

Best fit, longest piece first: each piece goes into the open sequence that
it fills best.  If it fits none, a new one is opened at the length that
costs least per word it can expect to hold; in the end every sequence is
cut down to the shortest permitted length for its contents.  Each task
packs the documents it reads, a window at a time, so nothing is shuffled
and memory does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from vaultspark.llm.words import text_slices, words

#: Permitted sequence lengths, in words.
LENGTHS = (512, 1024, 2048, 4096)
#: Text bytes that are packed together.
WINDOW_BYTES = 24 << 20


def sequence_cost(length: int) -> float:
    """What a sequence costs in training: a fixed part, one per word, and one for every pair of words."""
    return 64 + length + length * length / 16384


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pieces of ``sizes`` words (none above the longest length): sequence number, offset in it, and its length."""
    lengths = tuple(sorted(lengths))
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    filled: list[int] = []
    with_room: dict[int, list[tuple[int, int]]] = {}
    rooms = 0  # bit r is set when some open sequence has room for exactly r more words
    left = int(sizes.sum())
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            k = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in lengths if c >= size), key=lambda c: sequence_cost(c) / min(c, left))
            k = len(filled)
            filled.append(0)
        sequence[i], offset[i] = k, filled[k]
        filled[k] += size
        left -= size
        if room > size:
            with_room.setdefault(room - size, []).append(k)
            rooms |= 1 << (room - size)
    return sequence, offset, np.array(lengths)[np.searchsorted(lengths, np.array(filled, np.int64))]


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """One row per piece of a document, in sequences of ``lengths`` words.

    Columns: the id, ``piece`` (from 0), ``n_words``, ``sequence_id``,
    ``sequence_length``, ``position`` (words before the piece in its
    sequence) and ``piece_text``.  A document longer than the longest length
    is cut into pieces; put together in order they are the whole text.
    Documents without words have one piece of no words and no sequence.
    Repeated rows are packed as often as they occur.
    """
    longest = max(lengths)
    names = [id_column, "piece", "n_words", "sequence_id", "sequence_length", "position", "piece_text"]

    def pieces(column: pa.Array, ids: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, list[bytes]]]:
        for row, data, offsets in text_slices(column):
            found = words(data, offsets)
            first = np.append(found.first_of_text(), len(found.start))
            counts = np.diff(first)
            parts = np.maximum(1, -(-counts // longest))
            owner = np.repeat(np.arange(len(counts)), parts)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
            size = np.minimum(longest, counts[owner] - number * longest)
            start = np.where(number > 0, np.append(found.start, 0)[np.minimum(first[owner] + number * longest, len(found.start))], offsets[owner])
            end = np.where(np.append(owner[1:] == owner[:-1], False), np.append(start[1:], 0), offsets[owner + 1])
            yield ids.take(pa.array(owner + row)), number, size, [data[a:b].tobytes() for a, b in zip(start, end)]

    def packed(held: list, base: int) -> tuple[pa.RecordBatch, int]:
        ids, number, size = pa.chunked_array([h[0] for h in held]).combine_chunks(), *(np.concatenate([h[k] for h in held]) for k in (1, 2))
        some = size > 0
        sequence, position, length = (np.zeros(len(size), np.int64) for _ in range(3))
        sequence[some], position[some], sizes = pack(size[some], lengths)
        length[some] = sizes[sequence[some]]
        texts = pa.array([t for h in held for t in h[3]], pa.binary()).cast(pa.string())
        columns = [ids, pa.array(number.astype(np.int32)), pa.array(size), pa.array(sequence + base, mask=~some), pa.array(length.astype(np.int32), mask=~some), pa.array(position.astype(np.int32), mask=~some), texts]
        return pa.RecordBatch.from_arrays(columns, names), base + len(sizes)

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, held, total = TaskContext.get().partitionId() << 36, [], 0
        for batch in batches:
            for found in pieces(batch.column(1), batch.column(0)):
                held.append(found)
                total += sum(map(len, found[3]))
                if total >= WINDOW_BYTES:
                    out, base = packed(held, base)
                    yield out
                    held, total = [], 0
        if held:
            yield packed(held, base)[0]

    kinds = [IntegerType(), LongType(), LongType(), IntegerType(), IntegerType(), StringType()]
    schema = StructType([StructField(id_column, docs.schema[id_column].dataType), *(StructField(n, k) for n, k in zip(names[1:], kinds))])
    return docs.select(id_column, text_column).mapInArrow(convert, schema)
