"""Removing every byte that lies in a long string occurring elsewhere in the corpus.

Exact, for strings of ``LENGTH`` bytes.  One suffix array cannot hold a
corpus, so the corpus is dealt into many small ones that keep equal strings
together.  Every string of that length contains an *anchor*: the run of half
its length whose hash is the least in it.  Equal strings have equal anchors
at the same place, so only anchors that occur twice matter, each with the
*window* of bytes in which strings can contain it.

Windows that are equal throughout are repeated throughout, and one of them
stands for all.  The different windows of an anchor go to one task, which
builds their suffix array by induced sorting; suffixes that share ``LENGTH``
bytes with a neighbour there are strings that occur twice.  Strings are
judged on the texts as given, and never reach across documents.

An anchor of many windows is split.  A string that holds it reaches at least
half of its other bytes to one side, so windows that agree in those bytes on
the left, and windows that agree in them on the right, are compared apart,
and split again as long as they are too many for one suffix array.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from vaultspark.llm.batches import as_long, whole_groups
from vaultspark.llm.suffix_array import common_prefixes, suffix_array
from vaultspark.llm.words import mix, prefix_sums, span_hashes, text_slices

LENGTH = 400
HALF = LENGTH // 2
#: Bytes of windows in one suffix array; the arrays it needs are about sixty times as large.
SORTED_BYTES = 2_000_000
#: Different windows of an anchor, as many as one suffix array holds, beyond which they are dealt by the bytes beside it.
MANY_WINDOWS = SORTED_BYTES // (LENGTH + HALF)

_VALUES = np.random.default_rng(13).integers(1, 2**63, 256, dtype=np.uint64)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - width + reach], values[width - reach :]) if width > reach else values


def anchor_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(text, start, anchor, end, anchor hash, window hash)`` of the window around each anchor; places count from the text's start."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    sums, start = prefix_sums(data, _VALUES), np.arange(len(data) - HALF + 1)
    hashes = span_hashes(sums, start, start + HALF) | np.uint64(1)
    least = _sliding(hashes, LENGTH - HALF + 1, np.minimum)
    room = np.repeat(offsets[1:], np.diff(offsets))[: len(least)] - np.arange(len(least))
    least[room < LENGTH] = 0
    padded = np.zeros(len(least) + 2 * (LENGTH - HALF), np.uint64)
    padded[LENGTH - HALF : LENGTH - HALF + len(least)] = least
    at = np.flatnonzero(_sliding(padded, LENGTH - HALF + 1, np.maximum) == hashes)
    text = np.searchsorted(offsets, at, "right") - 1
    start, end = np.maximum(at - HALF, offsets[text]), np.minimum(at + LENGTH, offsets[text + 1])
    window = mix(span_hashes(sums, start, end) + (at - start).astype(np.uint64))
    return text, start - offsets[text], at - offsets[text], end - offsets[text], hashes[at], window


def repeated_in_windows(windows: list[bytes], text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(window, first, last)``: where in each window its first and last string of ``LENGTH`` bytes stand that occur at another place too.

    Windows may overlap in their text, so each string is told by its text and place.
    """
    data, size = np.frombuffer(b"".join(windows), np.uint8), np.array([len(w) for w in windows])
    edge = np.cumsum(size) - size
    order = suffix_array(data, LENGTH)
    same = common_prefixes(data, order)[order] >= LENGTH
    string = np.cumsum(~same)
    tied = same | np.append(same[1:], False)
    at, string = order[tied].astype(np.int64), string[tied]
    window = np.searchsorted(edge, at, "right") - 1
    inside = at - edge[window] + LENGTH <= size[window]
    at, string, window = at[inside], string[inside], window[inside]
    if not len(at):
        return at, at, at
    offset = at - edge[window]
    place = (np.unique(text, return_inverse=True)[1][window] << 44) + start[window] + offset
    heads = np.flatnonzero(np.append(True, string[1:] != string[:-1]))
    several = np.minimum.reduceat(place, heads) != np.maximum.reduceat(place, heads)
    twice = np.repeat(several, np.diff(np.append(heads, len(at))))
    window, offset = window[twice], offset[twice]
    by_window = np.lexsort((offset, window))
    window, offset = window[by_window], offset[by_window]
    edges = window[1:] != window[:-1]
    return window[np.append(True, edges)[: len(window)]], offset[np.append(True, edges)[: len(window)]], offset[np.append(edges, True)[: len(window)]]


def beside(window: bytes, start: int, end: int, reach: int) -> Iterator[tuple[int, int, bytes]]:
    """The part of a window between two places, longer by ``reach`` bytes to the left, then to the right, where there are so many."""
    if start >= reach:
        yield start - reach, end, window[start - reach : end]
    if end + reach <= len(window):
        yield start, end + reach, window[start : end + reach]


def repeated_strings(windows: list[bytes], text: np.ndarray, start: np.ndarray, lead: np.ndarray, most_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(window, first, end)``: the run of repeated strings around the anchor (at ``lead``) of each window that has any.

    Windows of several anchors may come together.  Suffix arrays hold up to
    ``most_bytes`` of windows.
    """
    first, end = np.full(len(windows), 1 << 20), np.zeros(len(windows), np.int64)
    waiting = [(np.arange(len(windows)), lead, lead + HALF)]
    while waiting:
        chosen, left, right = waiting.pop()
        own, length = [windows[i] for i in chosen.tolist()], int(right[0] - left[0])
        if length == LENGTH:
            alike: dict[bytes, list[int]] = defaultdict(list)
            for i, (w, a, b) in enumerate(zip(own, left.tolist(), right.tolist())):
                alike[w[a:b]].append(i)
            place = list(zip(text[chosen].tolist(), (start[chosen] + left).tolist()))
            twice = np.array([i for same in alike.values() if len({place[i] for i in same}) > 1 for i in same], np.int64)
            np.minimum.at(first, chosen[twice], left[twice])
            np.maximum.at(end, chosen[twice], right[twice])
        elif sum(map(len, own)) <= most_bytes:
            window, low, high = repeated_in_windows(own, text[chosen], start[chosen])
            np.minimum.at(first, chosen[window], low)
            np.maximum.at(end, chosen[window], high + LENGTH)
        else:
            groups: dict[tuple[int, bytes], list[tuple[int, int, int]]] = defaultdict(list)
            for i, w, a, b in zip(chosen.tolist(), own, left.tolist(), right.tolist()):
                for new_a, new_b, part in beside(w, a, b, (LENGTH - length + 1) // 2):
                    groups[new_a - a, part].append((i, new_a, new_b))
            together: list[tuple[int, int, int]] = []  # small groups share a suffix array
            for rows in sorted((g for g in groups.values() if len(g) > 1), key=len):
                if together and (len(together) + len(rows)) * (LENGTH + HALF) > most_bytes:
                    waiting.append(tuple(np.array(c) for c in zip(*together)))
                    together = []
                together += rows
            if together:
                waiting.append(tuple(np.array(c) for c in zip(*together)))
    found = np.flatnonzero(end)
    return found, first[found], end[found]


def without_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id>, n_bytes, removed, kept)`` for every row of ``docs``.

    ``removed`` lists the maximal removed runs as ``(start, end)`` byte
    offsets, ``kept`` is what is left of the UTF-8 text, as bytes, since a
    run may begin inside a character.  Null texts count as empty.  Repeated
    rows are documents of their own, so their long texts are removed.
    """
    parts = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(F.col(id_column), F.col(text_column)).alias("row_key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = batch.column(0).to_numpy().view(np.uint64), []
            for row, data, offsets in text_slices(batch.column(1)):
                text, start, at, end, anchor, window = anchor_windows(data, offsets)
                rows.append(np.stack([anchor, window, keys[text + row], (start << 20 | at - start << 10 | end - start).astype(np.uint64)], 1))
            rows = np.concatenate(rows) if rows else np.zeros((0, 4), np.uint64)
            part = (rows[:, 0] >> np.uint64(8)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            cuts, rows = np.searchsorted(part[order], np.arange(parts + 1).astype(np.uint64)), rows[order]
            some = np.flatnonzero(cuts[1:] > cuts[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([rows[cuts[i] : cuts[i + 1]].tobytes() for i in some], pa.binary())], ["part", "rows"])

    def twice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["part"]):
            rows = np.concatenate([np.frombuffer(b, np.uint64) for b in group.column("rows").to_pylist()]).reshape(-1, 4)
            rows = rows[np.lexsort(rows.T[::-1])]
            new_anchor = np.append(True, rows[1:, 0] != rows[:-1, 0])
            new_window = new_anchor | np.append(True, rows[1:, 1] != rows[:-1, 1])
            anchor, window = np.cumsum(new_anchor) - 1, np.cumsum(new_window) - 1
            repeated = np.bincount(window)[window] > 1
            windows = np.bincount(anchor[new_window])[anchor] if len(rows) else anchor
            compared = new_window & (windows > 1)
            for chosen, whole in ((repeated, True), (compared, False)):
                start, lead, size = ((rows[chosen, 3] >> np.uint64(shift)).astype(np.int64) for shift in (20, 10, 0))
                columns = [as_long(rows[chosen, 2].copy()), start, start + (size & 1023), lead & 1023, as_long(rows[chosen, 0].copy()), windows[chosen] > MANY_WINDOWS]
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in columns), pa.array(np.full(len(start), whole))], ["row_key", "start", "end", "lead", "anchor", "many", "repeated"])

    found = texts.select("row_key", "text").mapInArrow(find, "part bigint, rows binary").repartition("part").sortWithinPartitions("part")
    found = found.mapInArrow(twice, "row_key bigint, start bigint, end bigint, lead bigint, anchor bigint, many boolean, repeated boolean")
    wanted = found.where(~F.col("repeated")).groupBy("row_key").agg(F.collect_list(F.struct("start", "end", "lead", "anchor", "many")).alias("windows"))

    def cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                raw, rows = batch.column(2)[i].as_py().encode(), []
                for w in batch.column(3)[i].as_py():
                    start, lead, window = w["start"], w["lead"], raw[w["start"] : w["end"]]
                    if not w["many"]:
                        rows.append((start, lead, w["anchor"], window))
                        continue
                    for left, _, part in beside(window, lead, lead + HALF, HALF // 2):
                        key = blake2b(part, digest_size=8, salt=bytes([left < lead])).digest()
                        rows.append((start, lead, int.from_bytes(key, "little", signed=True), window))
                start, lead, anchor, window = zip(*rows)
                columns = [pa.repeat(batch.column(1)[i], len(rows)), *(pa.array(c, pa.int64()) for c in (start, lead, anchor)), pa.array(window, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["row_key", "start", "lead", "anchor", "window"])

    def compared(table: pa.Table) -> pa.RecordBatch:
        text, start, lead = (table.column(c).to_numpy() for c in ("row_key", "start", "lead"))
        window, first, end = repeated_strings(table.column("window").to_pylist(), text, start, lead, SORTED_BYTES)
        columns = [text[window], start[window] + first, start[window] + end]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row_key", "start", "end"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        most = SORTED_BYTES * 4 // (LENGTH + HALF) // 5  # and up to a quarter more with the last rows read
        for batch in batches:
            for start in range(0, batch.num_rows, most // 4):
                held.append(batch.slice(start, most // 4))
                if sum(b.num_rows for b in held) >= most:
                    table = pa.Table.from_batches(held)
                    anchor = table.column("anchor").to_numpy()
                    whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may have more rows to come
                    if whole:
                        yield compared(table.slice(0, whole))
                        held = table.slice(whole).combine_chunks().to_batches()
        if held:
            yield compared(pa.Table.from_batches(held))

    # with the id, though it is not needed here, the texts are dealt as for the last join, and Spark deals them once
    windows = texts.join(wanted, "row_key").select("id", "row_key", "text", "windows").mapInArrow(cut_out, "row_key bigint, start bigint, lead bigint, anchor bigint, window binary")
    spans = windows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "row_key bigint, start bigint, end bigint")
    spans = spans.union(found.where("repeated").select("row_key", "start", "end"))
    spans = spans.distinct().groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [t.encode() for t in batch.column(1).to_pylist()]
            removed, kept = [], []
            for text, spans in zip(raw, batch.column(2).to_pylist()):
                runs: list[dict] = []
                for span in spans or ():
                    if runs and span["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(dict(span))
                edges = [0, *(e for r in runs for e in (r["start"], r["end"])), len(text)]
                removed.append(runs)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t) for t in raw], pa.int64()), pa.array(removed, run), pa.array(kept, pa.binary())], [id_column, "n_bytes", "removed", "kept"])

    run = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    fields = [StructField(id_column, docs.schema[id_column].dataType), StructField("n_bytes", LongType()), StructField("removed", ArrayType(span)), StructField("kept", BinaryType())]
    return texts.join(spans, "row_key", "left").select("id", "text", "spans").mapInArrow(remove, StructType(fields))
