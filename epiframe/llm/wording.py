"""Words and word shingles of whole texts as 64-bit hashes, one Arrow batch at a time.

A word is a run of bytes other than space and the control bytes 9 to 13. Letters
A-Z count as a-z. Texts are UTF-8, so working on bytes equals working on characters.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SPACES = (9, 10, 11, 12, 13, 32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@lru_cache(2)
def _byte_codes(fold: bool) -> np.ndarray:
    """A random-looking odd 64-bit code per byte; if folded, upper-case letters share the lower-case code."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
    if fold:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(1)
def _space_table() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(_SPACES)] = True
    return table


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base**0 .. base**(count-1)`` modulo 2**64."""
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column in a row, and where each text starts (NULL is empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    count = len(column)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + count + 1]
    if data is None or not count:
        return np.zeros(0, np.uint8), np.zeros(count + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def word_places(data: np.ndarray, starts: np.ndarray, kinds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word in order, and per text the index of its first word (one more at the end).

    With ``kinds``, a number for each byte value, words also end between bytes of kinds 1 and 2.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    solid = ~_space_table()[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = starts[:-1][np.diff(starts) > 0]
    begins[edges] = solid[edges]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    ends[edges[1:] - 1] = solid[edges[1:] - 1]
    if kinds is not None:
        own = kinds[data]
        turns = (own[1:] ^ own[:-1]) == 3
        begins[1:] |= turns
        ends[:-1] |= turns
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, starts)


def hashes_of(data: np.ndarray, first: np.ndarray, end: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hashes of parts of the data; if folded, A-Z count as a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes(fold)[data] * powers(_BASE, len(data)), out=sums[1:])
    return mixed((sums[end] - sums[first]) * powers(_BASE_INVERSE, len(data) + 1)[first] + (end - first).astype(np.uint64))


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words, or NULL, has none.
    """
    data, starts = text_bytes(column)
    first, last, index = word_places(data, starts)
    hashes = hashes_of(data, first, last)
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        runs[: len(hashes) - k] = runs[: len(hashes) - k] * _BASE + hashes[k:]
    runs = mixed(runs)
    sets = []
    for begin, end in zip(index[:-1].tolist(), index[1:].tolist()):
        if end - begin >= words:
            own = np.sort(runs[begin : end - words + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif end > begin:
            short = np.uint64(end - begin)
            for value in hashes[begin:end]:
                short = np.uint64((int(short) * int(_BASE) + int(value)) % 2**64)
            sets.append(mixed(np.array([short], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
