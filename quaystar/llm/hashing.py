"""Words, lines and word shingles of whole Arrow text columns as 64-bit hashes.

Python-level loops over words are far too slow for large corpora, so the functions here
work on the UTF-8 bytes of many texts at once. A word's hash is a polynomial in its
bytes, read off one running sum over the buffer; a shingle's hash mixes those of its
words. Words are runs of bytes other than space and U+0009 to U+000D, with A-Z in lower
case. Two different words or shingles share a hash with a chance of about 2**-58.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; the working arrays take about 40 times as much memory.
SLICE_BYTES = 2 << 20
#: The same for tasks that hold much else, or whose idle workers would keep that memory
#: while later steps need it.
SMALL_SLICE_BYTES = 1 << 19
SHINGLE_WORDS = 5

_random = np.random.Generator(np.random.PCG64(20))
_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_PLACES = _random.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
NEWLINE = 10

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Slice:
    """Consecutive texts of a batch: rows ``first`` to ``last`` (exclusive), their bytes
    and the offsets of the texts in them."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``size`` bytes, whole texts each. Null
    texts count as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield Slice(first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of the bytes between each start and end, A-Z in lower case."""
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each item the index of its first word (one
    more entry at the end). Items are the spans between ``offsets``."""
    return placed_words(data, offsets)[:2]


def placed_words(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``words``, and the first byte of each word and the byte after it. ``blank``
    marks the byte values that separate words."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(blank[data], out=inside[1:-1])
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each item, ascending, and the bounds of the items in them.

    An item with fewer than ``size`` words has its whole sequence as its one shingle; one
    without words has none.
    """
    count = np.diff(bounds)
    out = np.maximum(count - size + 1, np.minimum(count, 1))
    to = np.concatenate([[0], np.cumsum(out)])
    item = np.repeat(np.arange(len(count)), out)
    at = np.arange(to[-1]) - to[item] + bounds[item]
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.full(len(hashes), size, np.uint64) * _PLACES[-1]
    for k in range(size):
        total += padded[k : k + len(hashes)] * _PLACES[k]
    total = total[at]
    short = np.flatnonzero((count > 0) & (count < size))
    width, start = count[short], bounds[:-1][short]
    total[to[:-1][short]] = width.astype(np.uint64) * _PLACES[-1] + sum(np.where(width > k, padded[start + k] * _PLACES[k], np.uint64(0)) for k in range(size))
    total = mix(total)
    for a, b in zip(to[:-1][out > 1], to[1:][out > 1], strict=True):
        total[a:b].sort()
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (item[1:] != item[:-1])
    return total[new], np.concatenate([[0], np.cumsum(np.bincount(item[new], minlength=len(count)))])


def digests(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each item's set of tokens: equal sets have equal digests. Zero stands
    for an empty set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(tokens ^ _PLACES[0]), dtype=np.uint64)])
    total = sums[bounds[1:]] - sums[bounds[:-1]]
    return np.where(np.diff(bounds) > 0, mix(total) | np.uint64(1), np.uint64(0)).view(np.int64)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class HashRows:
    """Numbers 64-bit hashes in the order in which they are added: a hash table in two
    arrays, looked up for many hashes at once."""

    def __init__(self, size: int = 1 << 12):
        self._keys, self._rows = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        self.count = 0

    def __len__(self) -> int:
        return self.count

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 where it is unknown."""
        hashes, mask = np.maximum(hashes, np.uint64(1)), np.uint64(len(self._keys) - 1)
        slots = (hashes & mask).astype(np.int64)
        at = self._keys[slots]
        out = np.where(at == hashes, self._rows[slots], np.int32(-1))
        todo = np.flatnonzero((at != hashes) & (at != 0))
        while len(todo):
            slots[todo] = slots[todo] + 1 & int(mask)
            at = self._keys[slots[todo]]
            hit = at == hashes[todo]
            out[todo[hit]] = self._rows[slots[todo[hit]]]
            todo = todo[~hit & (at != 0)]
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Number hashes that are distinct and unknown so far."""
        hashes = np.maximum(hashes, np.uint64(1))
        rows = np.arange(self.count, self.count + len(hashes), dtype=np.int32)
        self.count += len(hashes)
        if 2 * self.count > len(self._keys):
            old = self._keys != 0
            hashes, rows = np.concatenate([self._keys[old], hashes]), np.concatenate([self._rows[old], rows])
            size = 1 << int(4 * self.count).bit_length()
            self._keys, self._rows = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        mask = len(self._keys) - 1
        slots, todo = (hashes & np.uint64(mask)).astype(np.int64), np.arange(len(hashes))
        while len(todo):
            free = todo[self._keys[slots[todo]] == 0]
            self._keys[slots[free]] = hashes[free]  # the last of several for one slot gets it
            in_place = self._keys[slots[todo]] == hashes[todo]
            self._rows[slots[todo[in_place]]] = rows[todo[in_place]]
            todo = todo[~in_place]
            slots[todo] = slots[todo] + 1 & mask
