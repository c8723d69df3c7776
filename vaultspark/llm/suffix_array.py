"""Suffix arrays of byte strings by induced sorting, and their common prefixes.

Induced sorting places each suffix by its first byte and the place of the
suffix one byte shorter.  Written as a loop over bytes it is slow in Python,
so here each step handles all suffixes of one first byte together: they can
only place suffixes in the same or a later bucket, never in an earlier one.
"""

from __future__ import annotations

import numpy as np

_NONE = np.zeros(0, np.int32)


def _smaller_than_next(data: np.ndarray) -> np.ndarray:
    """True where a suffix sorts before the one that starts a byte later; the end of the data sorts first."""
    n = len(data)
    differs = np.append(data[1:] != data[:-1], True)
    smaller = np.append(data[:-1] < data[1:], False)
    last = np.where(differs, np.arange(n, dtype=np.int32), np.int32(n - 1))[::-1]
    return smaller[np.minimum.accumulate(last)[::-1]]


def _deal(data: np.ndarray, suffixes: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append the suffixes, in their order, to the buckets of their first bytes."""
    if len(suffixes):
        first = data[suffixes]
        suffixes = suffixes[np.argsort(first, kind="stable")]
        sizes = np.bincount(first, minlength=256)
        ends = np.cumsum(sizes)
        for byte in np.flatnonzero(sizes).tolist():
            buckets[byte].append(suffixes[ends[byte] - sizes[byte] : ends[byte]])


def _induce(data: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    large: list[list[np.ndarray]] = [[] for _ in range(256)]
    small: list[list[np.ndarray]] = [[] for _ in range(256)]
    seeded: list[list[np.ndarray]] = [[] for _ in range(256)]

    def before(suffixes: np.ndarray, kind: bool) -> np.ndarray:
        previous = suffixes[suffixes > 0] - 1
        return previous[smaller[previous] == kind]

    _deal(data, seeds, seeded)
    _deal(data, np.array([len(data) - 1], np.int32), large)
    for byte in range(256):
        for suffixes in large[byte]:  # grows while it is read, as runs of one byte place suffixes in their own bucket
            _deal(data, before(suffixes, False), large)
        for suffixes in seeded[byte]:
            _deal(data, before(suffixes, False), large)
    order = []
    for byte in range(255, -1, -1):
        for suffixes in small[byte]:
            _deal(data, before(suffixes, True), small)
        rest = np.concatenate([_NONE, *large[byte]])[::-1]
        _deal(data, before(rest, True), small)
        order += [*small[byte], rest]
    return np.concatenate(order)[::-1]


def _same_as_previous(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """True where the piece of ``data`` equals the piece before it in the list."""
    same = np.append(False, length[1:] == length[:-1])
    left, at = np.flatnonzero(same), 0
    while len(left):
        differ = data[start[left] + at] != data[start[left - 1] + at]
        same[left[differ]] = False
        at += 1
        left = left[~differ & (length[left] > at)]
    return same


def _sort_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of numbers, by at least their first ``depth`` numbers.

    The order by one number gives the order by two, that by two the order by
    four, and so on; only suffixes still tied are sorted again.
    """
    n, reach = len(names), 1
    order = np.argsort(names, kind="stable")
    sorted_names = names[order]
    heads = np.append(True, sorted_names[1:] != sorted_names[:-1])
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(1, n + 1), 0))
    tied = np.flatnonzero(~heads | ~np.append(heads[1:], True))
    while len(tied) and reach < depth:
        suffixes = order[tied]
        keys = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + reach, n)]
        again = np.argsort(keys)
        suffixes, keys = suffixes[again], keys[again]
        order[tied] = suffixes
        heads = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = np.maximum.accumulate(np.where(heads, tied + 1, 0))
        tied = tied[~heads | ~np.append(heads[1:], True)]
        reach *= 2
    return order


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data`` (bytes), ordered by at least their first ``depth`` bytes."""
    if not len(data):
        return _NONE
    smaller = _smaller_than_next(data)
    leftmost = np.append(False, smaller[1:] & ~smaller[:-1])
    seeds = np.flatnonzero(leftmost).astype(np.int32)
    if len(seeds) > 1:
        # one pass orders the pieces between leftmost smaller suffixes; their ranks spell a shorter string to sort
        length = np.append(np.diff(seeds) + 1, len(data) - seeds[-1] + 1)
        place = np.zeros(len(data), np.int32)
        place[seeds] = np.arange(len(seeds))
        pieces = _induce(data, smaller, seeds)
        pieces = place[pieces[leftmost[pieces]]]
        names = np.zeros(len(seeds), np.int64)
        last = length == length[-1]
        last[:-1] = False
        sizes = np.where(last, 0, length)  # the last piece ends with the data and equals no other
        names[pieces] = np.cumsum(~_same_as_previous(data, seeds[pieces], sizes[pieces]))
        seeds = seeds[_sort_names(names, depth // 2 + 1)]
    return _induce(data, smaller, seeds)


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, by its start, how many bytes it shares with the suffix before it in ``order``.

    Where a suffix and its neighbour both continue the pair one byte to the
    left, they share one byte less than that pair; only the others are compared.
    """
    n = len(data)
    neighbour = np.full(n, -1, np.int64)
    neighbour[order[1:]] = order[:-1]
    follows = np.append(False, (neighbour[1:] == neighbour[:-1] + 1) & (neighbour[:-1] >= 0))
    at = np.flatnonzero(follows)
    follows[at] = data[at - 1] == data[neighbour[at - 1]]
    shared = np.zeros(n, np.int64)
    left = np.flatnonzero(~follows & (neighbour >= 0))
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    eights = sum(padded[k : n + k] << np.uint64(8 * k) for k in range(8))  # the eight bytes from each place on, the first one lowest
    while len(left):
        a, b = left + shared[left], neighbour[left] + shared[left]
        differ = eights[a] ^ eights[b]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, (np.frexp(lowest.astype(np.float64))[1] - 1) // 8)
        room = n - np.maximum(a, b)
        shared[left] += np.minimum(equal, room)
        left = left[(equal == 8) & (room > 8)]
    compared = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return shared[compared] - (np.arange(n) - compared)
