"""Hashed word shingles of whole texts, computed on their UTF-8 bytes.

Words are runs of bytes other than space and the control characters tab to carriage return, with
A-Z lower-cased.  A text's set holds the distinct runs of five words; a text of fewer words gives
one shingle of all its words, and a text without words gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from riskpanel.llm.arrow import SECTION_BYTES, row_slices, utf8_buffer

WORDS = 5

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
for _upper in range(65, 91):
    _BYTE[_upper] = _BYTE[_upper + 32]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_IS_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the byte multiplier and of its inverse, grown to the longest section seen."""

    up = _powers(_BASE, 1)
    down = up

    @classmethod
    def to(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            cls.up = _powers(_BASE, count)
            cls.down = _powers(pow(_BASE, -1, 2**64), count)
        return cls.up[:count], cls.down


def _section_words(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word; ``begins`` holds positions where a new text begins."""
    inside = ~_IS_SPACE[data]
    fresh = np.ones(len(data), bool)
    fresh[1:] = ~inside[:-1]
    fresh[begins[begins < len(data)]] = True
    starts = np.flatnonzero(inside & fresh)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    up, down = _Powers.to(len(data))
    total = np.add.reduceat(_BYTE[data] * up, starts)
    return mix(total * down[starts]), starts


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and the index of each text's first word."""
    if len(data) <= SECTION_BYTES:
        hashes, starts = _section_words(data, offsets[:-1])
        return hashes, np.searchsorted(starts, offsets)
    parts, at = [], 0  # one long text: cut at white space
    while at < len(data):
        stop = min(at + SECTION_BYTES, len(data))
        while stop < len(data) and not _IS_SPACE[data[stop]]:
            ahead = np.flatnonzero(_IS_SPACE[data[stop:stop + SECTION_BYTES]])
            stop = stop + int(ahead[0]) if len(ahead) else min(stop + SECTION_BYTES, len(data))
        parts.append(_section_words(data[at:stop], np.zeros(1, np.int64))[0])
        at = stop
    hashes = np.concatenate(parts)
    return hashes, np.array([0, len(hashes)])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = utf8_buffer(texts)
    for a, b in row_slices(offsets):
        words, first = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        rolled = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
        for j in range(WORDS):
            rolled = rolled * _STEP + words[j:len(words) - WORDS + 1 + j] if len(rolled) else rolled
        rolled = mix(rolled)
        for start, stop in zip(first[:-1].tolist(), first[1:].tolist()):
            if stop - start >= WORDS:
                own = np.sort(rolled[start:stop - WORDS + 1])
                fresh = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=fresh[1:])
                yield own[fresh]
            elif stop > start:
                value = stop - start
                for w in words[start:stop].tolist():
                    value = (value * int(_STEP) + w) % 2**64
                yield mix(np.array([value], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
