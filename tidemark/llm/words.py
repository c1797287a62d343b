"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts stay UTF-8 bytes in Arrow's own buffers. A word's hash is a polynomial in
its bytes, read off running sums, so no word ever becomes a Python string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
KEPT_POWERS = (1 << 21) + 1

BYTES = np.arange(256, dtype=np.uint8)
ASCII_LOWER = np.where((BYTES >= ord("A")) & (BYTES <= ord("Z")), BYTES + 32, BYTES).astype(np.uint8)
WHITE_SPACE = (BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D))


class Words(NamedTuple):
    hashes: np.ndarray  # of each word
    starts: np.ndarray  # its first byte
    stops: np.ndarray  # the byte after its last
    firsts: np.ndarray  # for each text, the place of its first word; then the number of words


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def byte_slices(texts: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of at most ``limit`` bytes together, or one longer text: place of the first, bytes, bounds.

    A null text is empty.
    """
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, "right")) - 1)
        yield i, data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
        i = j


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64."""
    if n > KEPT_POWERS:  # long tables would stay in a worker's memory
        return _power_table(n)
    up, down = _kept_powers()
    return up[:n], down[:n]


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(n, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@cache
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _power_table(KEPT_POWERS)


def split_words(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = WHITE_SPACE,
                fold: np.ndarray = ASCII_LOWER) -> Words:
    """The words of the texts that ``bounds`` cuts from ``data``.

    ``separator`` tells of each byte whether it parts words; ``fold`` replaces
    each byte before hashing.
    """
    n = len(data)
    inside = ~separator[data]
    after, before = np.ones(n + 1, bool), np.ones(n + 1, bool)
    after[1:n] = ~inside[:-1]
    before[:n - 1] = ~inside[1:]
    after[bounds] = True
    before[bounds[bounds > 0] - 1] = True
    starts, stops = np.flatnonzero(inside & after[:n]), np.flatnonzero(inside & before[:n]) + 1
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[fold][data] * up[:n], out=sums[1:])
    return Words(mix((sums[stops] - sums[starts]) * down[starts]), starts, stops, np.searchsorted(starts, bounds))


def distinct_shingles(words: Words, size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A shorter text has its whole sequence as one; a text without words has none.
    """
    factors = mix(np.arange(1000, 1000 + size, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(words.hashes) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs += words.hashes[k:k + n] * factors[k]
    runs = mix(runs)
    for first, last in zip(words.firsts[:-1], words.firsts[1:]):
        if last - first >= size:
            yield np.unique(runs[first:last - size + 1])
        else:
            own = words.hashes[first:last]
            yield mix((own * factors[:len(own)]).sum(keepdims=True) + np.uint64(len(own))) if len(own) else own
