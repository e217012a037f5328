"""Words of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from shopwindow.llm.shingles import mixed

_LENGTH = np.uint64(0x9E3779B97F4A7C15)
_PART = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_places(data: np.ndarray, starts: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends: runs of bytes that ``blank``, a table of 256, doesn't mark.

    ``starts`` gives the starts of the texts and the end of the last; texts end words.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(blank[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = starts[inside[starts] & inside[starts + 1]]  # two texts meet inside a run
    begins[cuts] = ends[cuts] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of every word, taken eight at a time.

    Words of up to eight bytes and one size never share a hash, as each step can be undone.
    """
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    size = end - begin
    hashes = mixed(size.astype(np.uint64) * _LENGTH)
    left, at = np.arange(len(size)), 0
    while len(left):
        part = eights[begin[left] + at] & _PART[np.minimum(size[left] - at, 8)]
        hashes[left] = mixed((hashes[left] ^ part) * _LENGTH)
        at += 8
        left = left[size[left] > at]
    return hashes
