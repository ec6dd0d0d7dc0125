"""Word shingles of whole texts as 64-bit hashes, computed over Arrow string columns.

Words are runs of bytes other than ASCII white space; A-Z count as a-z.  All work is
vectorised over the bytes of a column slice, and slices are cut by bytes, so memory is
bounded by ``SLICE_BYTES`` or by one text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(SPACES)] = 0
    return values


_VALUES = _byte_values()
_IS_SPACE = np.isin(np.arange(256), SPACES)


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) of consecutive rows holding about SLICE_BYTES."""
    column = texts.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word; returns the hashes and, per text, where its words begin (plus the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _IS_SPACE[data]
    before = np.empty_like(space)
    before[0] = True
    before[1:] = space[:-1]
    edges = offsets[:-1]
    before[edges[edges < len(data)]] = True
    begins = ~space & before
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    within = np.arange(len(data)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    longest = int(within[~space].max()) + 1
    powers = np.cumprod(np.full(longest, _BASE | np.uint64(1)))
    hashed = np.add.reduceat(_VALUES[data] * powers[np.clip(within, 0, longest - 1)], starts)
    return mix(hashed), np.searchsorted(starts, offsets)


def joined(words: np.ndarray, begins: np.ndarray, width: int) -> np.ndarray:
    """One hash for the ``width`` consecutive words from each begin."""
    out = mix(np.full(len(begins), width, np.uint64))
    for step in range(width):
        out = mix(out ^ words[begins + step]) + _BASE
    return out


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield (first row, sorted distinct shingle hashes of each text) slice by slice.

    A text of fewer than ``width`` words, but not none, has its whole word sequence as its
    one shingle; null and blank texts have an empty set.
    """
    for first, data, offsets in slices(texts):
        words, bounds = word_hashes(data, offsets)
        full = joined(words, np.arange(max(0, len(words) - width + 1)), width)
        sets = []
        for begin, end in zip(bounds[:-1], bounds[1:]):
            if end - begin >= width:
                sets.append(np.unique(full[begin:end - width + 1]))
            elif end > begin:
                sets.append(joined(words, np.array([begin]), int(end - begin)))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield first, sets
