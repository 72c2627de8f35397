"""Token ids of whole texts, put together from those of their distinct pieces.

Tokenizers that first split a text into pieces and then encode each piece by itself
give a piece the same ids wherever it stands. Natural text repeats its pieces, so each
task encodes a piece once and gathers the ids of its texts with numpy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Sequence
from itertools import chain

import numpy as np

from quaystar.llm.hashing import ranges

#: Where byte-level tokenizers cut a text into pieces that they encode one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces, and characters in them, that a task remembers before it starts afresh; only
#: speed depends on it. They take about 50 MB.
MEMORY_PIECES, MEMORY_CHARACTERS = 200_000, 10_000_000
_WIDE_SPACE = re.compile(r" (?:\s|$)")
_CUT = re.compile(r"(?= \S)")

EncodePieces = Callable[[list], tuple[np.ndarray, np.ndarray]]


def segments(text: str) -> list[str | tuple[str]]:
    """The text cut before each space that a visible character follows.

    Byte-level tokenizers never join characters across such a place, so segments can be
    encoded one by one, and remembered. A string stands for a segment that begins with a
    space, without it; a tuple holds a segment as it is.
    """
    if _WIDE_SPACE.search(text):
        return [(part,) for part in _CUT.split(text)]
    parts = text.split(" ")
    parts[0] = (parts[0],)
    return parts


def segment_text(segment: str | tuple[str]) -> str:
    return segment[0] if isinstance(segment, tuple) else f" {segment}"


class _Places(dict):
    """Piece to row; a new piece gets the next row."""

    def __missing__(self, piece: Hashable) -> int:
        self[piece] = place = len(self)
        return place


class PieceEncoder:
    """Encodes texts given as lists of pieces. ``encode`` returns the ids of many pieces,
    one after the other, and the number of ids of each."""

    def __init__(self, encode: EncodePieces, memory_pieces: int = MEMORY_PIECES):
        self._encode, self._memory_pieces = encode, memory_pieces
        self._forget()

    def _forget(self) -> None:
        self._places, self._characters = _Places(), 0
        self._ids = np.zeros(0, np.int32)
        self._starts = self._lengths = np.zeros(0, np.int64)

    def __call__(self, texts: Sequence[list]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the bounds of each text in them."""
        if len(self._places) > self._memory_pieces or self._characters > MEMORY_CHARACTERS:
            self._forget()
        known = len(self._starts)
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        rows = np.fromiter(map(self._places.__getitem__, chain.from_iterable(texts)), np.int64, counts.sum())
        if len(self._places) > known:
            new = list(self._places)[known:]
            ids, lengths = self._encode(new)
            self._characters += sum(len(x[0]) if isinstance(x, tuple) else len(x) for x in new)
            starts = len(self._ids) + np.cumsum(lengths) - lengths
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
            self._starts, self._lengths = np.concatenate([self._starts, starts]), np.concatenate([self._lengths, lengths])
        lengths = self._lengths[rows]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self._ids[ranges(self._starts[rows], lengths)], ends[np.concatenate([[0], np.cumsum(counts)])]
