"""Array code for the words of many texts at once.

A batch of texts is one byte buffer with offsets (Arrow's own layout), so
words are found, lower-cased and hashed for thousands of texts per call
instead of one Python string at a time.  Word separators are the ASCII
blanks (space, tab, line feed, vertical tab, form feed, carriage return);
they never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled per call; the arrays a call needs are about fifty times as large.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
#: ASCII letters, digits and every byte of a longer character: what is left of a word without its punctuation.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: One random value per (lower-cased) byte.
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@dataclass
class Words:
    """Words of a run of texts: where each starts and ends in ``data``, the text it belongs to, and its hash."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def first_of_text(self) -> np.ndarray:
        """Index of each text's first word, and one past the last text's last word."""
        return np.searchsorted(self.text, np.arange(len(self.text_start)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of runs of texts of about ``limit`` bytes; a longer text comes alone, whole.

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(SLICE_BYTES, 1 << int(n).bit_length())
    if size not in _POWERS:
        forth, back = np.full(size + 1, _BASE, np.uint64), np.full(size + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        forth[0] = back[0] = 1
        made = np.multiply.accumulate(forth), np.multiply.accumulate(back)
        if size > SLICE_BYTES:
            return made
        _POWERS[size] = made
    return _POWERS[size]


def prefix_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the polynomial hash of any span; ``values`` maps bytes."""
    forth, _ = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * forth[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span stands."""
    _, back = _powers(len(sums) - 1)
    return mix((sums[end] - sums[start]) * back[start])


def words(data: np.ndarray, offsets: np.ndarray, solid_bytes: np.ndarray = ~_BLANK) -> Words:
    """All words (runs of ``solid_bytes``) of the texts in ``data``, hashed in lower case (A-Z only)."""
    solid = solid_bytes[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(offsets[:-1], start, "right") - 1
    return Words(data, offsets[:-1], start, end, text, span_hashes(prefix_sums(data, _BYTE_VALUE), start, end))


def shingles(found: Words, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    h, n = found.hash, len(found.hash)
    cuts = np.append(found.first_of_text(), n)
    factors = [np.uint64(pow(_BASE, 2 * i + 3, 1 << 64)) for i in range(size)]
    rolled = np.zeros(max(0, n - size + 1), np.uint64)
    for i, factor in enumerate(factors):
        rolled += h[i : i + len(rolled)] * factor
    rolled = mix(rolled)
    out = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b - a >= size:
            own = np.sort(rolled[a : b - size + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            whole = sum((h[a + i : a + i + 1] * factors[i] for i in range(b - a)), np.full(1, b - a, np.uint64))
            out.append(mix(whole))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
