"""Words and hashes of many texts at once, computed on their UTF-8 bytes.

Tasks receive texts as Arrow arrays. Rather than making a Python string per
word, a slice of texts is treated as one array of bytes: word borders and word
hashes are then a few array operations, so a text costs the same per byte
whether it is one word or a whole book. Slices hold about ``SLICE_BYTES``
bytes (or one longer text), which bounds a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

#: The separators of words: space and the control characters tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, for positions below n."""
    global _powers
    if n <= SLICE_BYTES * 2 and len(_powers[0]) >= n:
        return _powers
    both = []
    for base in (_BASE, _INVERSE):
        steps = np.full(max(n, SLICE_BYTES if n <= SLICE_BYTES else n), base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    if n <= SLICE_BYTES * 2:
        _powers = both[0], both[1]
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for slices of a text column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """Words of a slice: byte borders, hashes, and each segment's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> Words:
    """Words between separator bytes in each segment, hashed with A-Z lower-cased.

    ``offsets`` has the borders of the segments (texts or lines); no word
    crosses one. Equal words have equal hashes in every slice and process.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~separators[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < n)]
    begin[borders] = inside[borders]
    end[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    power, inverse = _powers_to(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[LOWER[data]] * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each segment's runs of ``size`` words, and each segment's range of them.

    A segment with fewer words gives one hash of its whole sequence, one
    without words gives none.
    """
    h, bounds = found.hashes, found.bounds
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    runs = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for k in range(size):
        runs = runs * _BASE + h[k:k + len(runs)]
    runs = np.concatenate([mix(runs), np.zeros(len(h) - len(runs), np.uint64)])
    valid = np.ones(len(h), bool)
    for k in range(1, size):  # the last size - 1 words of a segment begin no run
        at = bounds[1:] - k
        valid[at[at >= bounds[:-1]]] = False
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = counts[short] > k
            whole[more] = whole[more] * _BASE + h[bounds[short[more]] + k]
        runs[bounds[short]] = mix(whole + counts[short].astype(np.uint64))
        valid[bounds[short]] = True
    made = np.concatenate([[0], np.cumsum(valid)])
    return runs[valid], made[bounds]
