"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once with NumPy.

Words are runs of characters other than space, tab, newline, vertical tab, form
feed and carriage return; A to Z count as a to z. A text with fewer words than
a shingle has its whole word sequence as its only shingle; a text without words
has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BLOCK = 1 << 20  # bytes of text hashed at once; a longer text is a block of its own
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TURNS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def scatter_bits(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of every value (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return scatter_bits((folded + np.uint64(1)) * _BASE)


@lru_cache(maxsize=1)
def _separators() -> np.ndarray:
    blank = np.zeros(256, bool)
    blank[[9, 10, 11, 12, 13, 32]] = True
    return blank


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in a run of bytes, and the position of its first byte."""
    blank = _separators()[data]
    edge = np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    lengths = ends - starts
    # Each byte is weighted by its place in the word, so equal words hash alike wherever they stand.
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    weighted = scatter_bits(_byte_values()[data] + place.astype(np.uint64) * _TURNS[0])
    weighted[blank] = 0
    return scatter_bits(np.add.reduceat(weighted, starts) + lengths.astype(np.uint64)), starts


def shingle_sets(texts: list[str | None], words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield, block by block, (first text, sorted distinct hashes of all its texts, where each text's hashes start).

    The last array has one entry more than the block has texts.
    """
    first, run, size = 0, [], 0
    for n, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if run and size + len(data) > BLOCK:
            yield first, *_block_sets(run, words)
            first, run, size = n, [], 0
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, *_block_sets(run, words)


def _block_sets(run: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, starts = _word_hashes(np.frombuffer(b"\n".join(run), np.uint8))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(data) + 1 for data in run)]))
    counts = np.diff(bounds)
    # Shingle i covers words i to i + words - 1. A short text has one, of all its words.
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        rolled[: len(hashes) - k] = scatter_bits(rolled[: len(hashes) - k] * _TURNS[1] + hashes[k:])
    for text in np.flatnonzero((counts > 0) & (counts < words)):
        value = np.zeros(1, np.uint64)
        for word in hashes[bounds[text]:bounds[text + 1]]:
            value = scatter_bits(value * _TURNS[2] + word)
        rolled[bounds[text]] = value[0]
    shingles = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(run)), shingles)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    values = rolled[bounds[owner] + offset]
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[fresh], owner[fresh]
    return values, np.searchsorted(owner, np.arange(len(run) + 1))
