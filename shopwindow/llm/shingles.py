"""Hashed word n-grams of many texts at once."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(11)
_BYTE = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def powers(count: int, factor: np.uint64 = _STEP) -> np.ndarray:
    """1, ``factor``, its square and so on, modulo 2**64."""
    steps = np.full(count, factor)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, and the number of the text that holds it.

    Words are runs of bytes other than ASCII white space; texts end words.
    """
    inside = ~_BLANK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = starts[:-1][np.diff(starts) > 0]
    begins[firsts] = inside[firsts]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(at[0], len(data)) - np.repeat(at, np.diff(np.append(at, len(data))))
    values = _BYTE[data[at[0]:]] * powers(int(place.max()) + 1)[place] * inside[at[0]:]
    return mixed(np.add.reduceat(values, at - at[0])), np.searchsorted(starts, at, "right") - 1


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, as hashes sorted by text and value, and their texts.

    A text with fewer than ``words`` words has its whole sequence as one n-gram.
    """
    hashes, text = word_hashes(data, starts)
    if not len(hashes):
        return hashes, text
    count = np.bincount(text, minlength=len(starts) - 1)
    last = np.cumsum(count)[text] - np.arange(len(text))  # words from here to the end of the text
    grams = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        rest = hashes[i:] * (last[:max(0, len(hashes) - i)] > i)
        grams *= _STEP
        grams[:len(rest)] += rest
    whole = np.cumsum(count) - count
    keep = last >= words
    keep[whole[(count > 0) & (count < words)]] = True
    grams, text = mixed(grams[keep]), text[keep]
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], text[new]
