"""Suffix arrays and common prefixes against sorting the suffixes themselves."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vaultspark.llm import repeated_bytes
from vaultspark.llm.suffix_array import common_prefixes, suffix_array


def _shared(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _check(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth=len(text) + 1)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert order.tolist() == expected
    if text:
        shared = common_prefixes(data, order)[order]
        assert shared[1:].tolist() == [_shared(text[a:], text[b:]) for a, b in zip(expected, expected[1:])]


@pytest.mark.parametrize("text", [b"", b"a", b"aaaaaaaaaaaa", b"banana", b"mississippi", b"abababababab", b"zyxwv", b"abcde", bytes(range(256)) * 2, b"\0\0a\0\0", b"the same words again, " * 20])
def test_known_strings(text):
    _check(text)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.binary(max_size=80), st.text("ab", max_size=120).map(str.encode), st.text("abc", max_size=12).map(lambda t: t.encode() * 7)))
def test_any_string(text):
    _check(text)


def test_a_bounded_depth_orders_that_many_bytes():
    text = bytes(np.random.default_rng(3).integers(97, 99, 300, dtype=np.uint8)) * 5
    order = suffix_array(np.frombuffer(text, np.uint8), depth=40)
    heads = [text[i : i + 40] for i in order]
    assert heads == sorted(heads) and sorted(order.tolist()) == list(range(len(text)))


def test_split_anchors_find_what_counting_finds():
    """Windows of a passage shared by many made-up texts, in suffix arrays too small for them."""
    rng = random.Random(3)
    noise = lambda n: bytes(rng.randrange(256) for _ in range(n))
    passage = noise(900)
    texts = [noise(rng.randrange(300)) + passage[rng.randrange(200) : rng.randrange(640, 900)] + noise(rng.randrange(300)) for _ in range(40)]
    offsets = np.cumsum([0, *map(len, texts)])
    text, start, at, end, anchor, _ = repeated_bytes.anchor_windows(np.frombuffer(b"".join(texts), np.uint8), offsets)
    places = defaultdict(set)
    for i, own in enumerate(texts):
        for a in range(len(own) - 399):
            places[own[a : a + 400]].add((i, a))
    expected = {(i, b) for same in places.values() if len(same) > 1 for i, a in same for b in range(a, a + 400)}
    for most_bytes in (5000, 1 << 30):
        found = set()
        for one in np.unique(anchor):
            k = np.flatnonzero(anchor == one)
            windows = [texts[text[i]][start[i] : end[i]] for i in k]
            for i, low, high in zip(*repeated_bytes.repeated_strings(windows, text[k], start[k], (at - start)[k], most_bytes)):
                found |= {(text[k[i]], start[k[i]] + b) for b in range(low, high)}
        assert found == expected
