"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Arrow hands a task its text column as one block of bytes with offsets.  These
helpers find and hash all words of such a block without a Python object per
word.  Words are runs of anything but ASCII white space; every text counts in
full, and a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, so that the working arrays stay small.  A
#: longer text is one block of its own.
BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit values: a one-to-one function that spreads close inputs."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """The first n values of a fixed pseudo-random 64-bit sequence."""
    return mixed((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of texts of about block_bytes."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words begin (one more entry than texts)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    place[~inside] = 0
    factors = random_words(int(place.max()) + 1, 1) | np.uint64(1)
    sums = np.add.reduceat(np.where(inside, data.astype(np.uint64) + np.uint64(1), np.uint64(0)) * factors[place], starts)
    return mixed(sums), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words, and where each text's runs begin.

    A text with fewer words has one run of all of them; one without words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    edges = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(edges[-1]) - np.repeat(edges[:-1], runs) + np.repeat(bounds[:-1], runs)
    last = np.repeat(bounds[1:], runs)
    factors = random_words(size, 2) | np.uint64(1)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    sums = np.zeros(len(at), np.uint64)
    for k in range(size):
        sums += np.where(at + k < last, padded[at + k], np.uint64(k + 1)) * factors[k]
    return mixed(sums), edges
