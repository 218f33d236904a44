"""Stable 64-bit hashes of words and of word shingles, for many texts at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SHINGLE_WORDS = 5
_RANDOM = np.random.default_rng(20_011)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE_VALUES = _RANDOM.integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)
#: ASCII capitals count as small letters.
LOWER = np.array([code + 32 if 0x41 <= code <= 0x5A else code for code in range(256)], np.uint8)
BLANK = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class HashedWords:
    """Word hashes of several texts in a row; text ``n`` has those from ``edges[n]`` to ``edges[n + 1]``.

    ``starts`` and ``ends`` are the words' byte positions in their own text.
    """

    hashes: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def of(self, text: int) -> np.ndarray:
        return self.hashes[self.edges[text] : self.edges[text + 1]]


def hash_words(texts: list[str]) -> HashedWords:
    """Hash the words between ASCII white space, with A-Z taken as a-z."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
    blank = BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    first_bytes = 1 + np.cumsum([0, *(len(item) + 1 for item in encoded)])
    edges = np.searchsorted(starts, first_bytes)
    if not len(starts):
        return HashedWords(np.zeros(0, np.uint64), edges, starts, ends)
    begun = np.zeros(len(data), np.int64)
    begun[starts] = starts
    place = np.arange(len(data)) - np.maximum.accumulate(begun)
    values = BYTE_VALUES[LOWER[data]] * PLACE_VALUES[place % len(PLACE_VALUES)]
    values += place.astype(np.uint64) // np.uint64(len(PLACE_VALUES))
    values[blank] = 0
    hashes = mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))
    shift = np.repeat(first_bytes[:-1], np.diff(edges))
    return HashedWords(hashes, edges, starts - shift, ends - shift)


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for every run of ``size`` words; a shorter text is one run, an empty one has none."""
    size = min(size, len(words))
    count = len(words) - size + 1 if size else 0
    total = np.full(count, size, np.uint64)
    for offset in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + count]
    return mix(total)


def joined_shingles(parts: np.ndarray, part_size: int, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words, made from the ``shingles`` of ``part_size`` words that cover it."""
    count = max(0, len(parts) - size + part_size)
    total = np.full(count, size, np.uint64)
    for offset in [*range(0, size - part_size, part_size), size - part_size]:
        total = total * np.uint64(0x9E3779B97F4A7C15) + parts[offset : offset + count]
    return mix(total)


def shared_share(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets without repeats."""
    if not len(left) or not len(right):
        return 0, len(left) + len(right)
    at = np.searchsorted(right, left)
    both = int((right[np.minimum(at, len(right) - 1)] == left).sum())
    return both, len(left) + len(right) - both
