"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word's hash is a polynomial over its bytes. Sums of all bytes so far give the
hashes of all words of a block of texts without a step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

#: Bytes that end a word: ASCII white space, or every ASCII sign but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value for each byte; capital ASCII letters have those of the small ones.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTES[65:91] = _BYTES[97:123]
_LOWER = np.arange(256)
_LOWER[65:91] += 32


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base):
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(length, base)]), dtype=np.uint64)

    return of(_BASE), of(_INVERSE)


def text_blocks(texts: pa.Array,
                size: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an array of texts into blocks of about `size` bytes of text, whole texts each.

    Yields first row, row after the last, the bytes and the offset of each text in
    them (one more offset than rows). Nulls count as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                ends: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word in order, the number of words of each text, and a code of the
    last three bytes of each word."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64), np.empty(0, np.int64)
    inside = ~ends[data]
    new = np.zeros(len(data) + 1, bool)  # a text starts here
    new[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    start = np.flatnonzero(inside & (~before | new[:-1]))
    stop = np.flatnonzero(inside & (~after | new[1:]))
    power, inverse = _powers(1 << int(len(data)).bit_length())
    sums = np.cumsum(_BYTES[data] * power[:len(data)], dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], sums])
    hashes = mix((sums[stop + 1] - sums[start]) * inverse[start])
    counts = np.diff(np.searchsorted(start, offsets))
    ending = np.zeros(len(start), np.int64)
    for back in range(3):
        at = stop - back
        ending = (ending << 8) | np.where(at >= start, _LOWER[data[np.maximum(at, 0)]], 0)
    return hashes, counts, ending
