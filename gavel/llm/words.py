"""Words of whole Arrow columns as 64-bit hashes, computed without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Hashes depend only on a word's bytes, so equal words have equal hashes on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_GRAM = np.uint64(0xD1342543DE82EF95)
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)]))
                for b in (self.base, self.inverse)
            )
        return self.up, self.down


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_GRAM)


class Words(NamedTuple):
    """The words of some texts: word i of text t has index bounds[t] + i."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of each text; a null text has none. fold_case treats A-Z as a-z."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_BLANK[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    for marks, edge in ((first, offsets[:-1][filled]), (last, offsets[1:][filled] - 1)):
        marks[edge] = inside[edge]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _byte_powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTES)[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def running_total(hashes: np.ndarray) -> np.ndarray:
    """Prefix sums from which gram_hash takes the hash of any run of words in constant time."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _word_powers(len(hashes) + 1)[0][: len(hashes)], out=total[1:])
    return total


def gram_hash(total: np.ndarray, start: np.ndarray, length) -> np.ndarray:
    """Hashes of the runs of ``length`` words at ``start``, as 64-bit integers."""
    return mix((total[start + length] - total[start]) * _word_powers(len(total))[1][start] + np.uint64(1))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes of text (a longer text is a range of its own), so
    that the arrays made from a range stay small whatever the batch holds."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + size, "right")))
        yield i, j
        i = j
