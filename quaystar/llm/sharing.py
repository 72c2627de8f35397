"""Which tokens of which items also occur in another item.

In set-similarity joins a token that only one item holds can't join anything, and in
natural text that is most word shingles. Finding the others needs a shuffle of all
tokens. It moves packed arrays, one row for each range of token values and batch, which
costs a small part of what a row for each token would.

A token that repeats inside a batch is known to be shared there and then: the batch
sends it once to the token's range, for other batches to learn, and its own items to
random ranges. So a token that a third of all items hold weighs no more in its range
than the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Tokens that a task gathers before it packs them, and that a range gets on average.
#: Either takes about 130 bytes of memory for each, and idle workers keep much of it.
BATCH_TOKENS = 400_000
RANGE_TOKENS = 400_000

PACKED = "slot int, tokens binary, items binary"

Sets = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def _distinct_pairs(tokens: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (token, item) pairs in token order, and whether more than one item has
    the token."""
    order = np.argsort(tokens, kind="stable")
    tokens, items = tokens[order], items[order]
    same = np.zeros(len(tokens) + 1, bool)
    same[1:-1] = tokens[1:] == tokens[:-1]
    again = same[1:] | same[:-1]
    some = np.flatnonzero(again)
    some = some[np.lexsort((items[some], tokens[some]))]
    t, i = tokens[some], items[some]
    new = np.ones(len(t), bool)
    new[1:] = (t[1:] != t[:-1]) | (i[1:] != i[:-1])
    t, i = t[new], i[new]
    more = np.zeros(len(t) + 1, bool)
    more[1:-1] = t[1:] == t[:-1]
    alone = ~again
    return np.concatenate([tokens[alone], t]), np.concatenate([items[alone], i]), np.concatenate([np.zeros(alone.sum(), bool), more[1:] | more[:-1]])


def _pack(tokens: np.ndarray, items: np.ndarray, slots: int, seed: int) -> pa.RecordBatch:
    tokens, items, known = _distinct_pairs(tokens, items)
    t, i = tokens[known], items[known]
    first = np.ones(len(t), bool)
    first[1:] = t[1:] != t[:-1]
    width = 2**64 // slots + 1
    spread = np.random.Generator(np.random.PCG64(seed)).integers(0, slots, len(t))
    parts = [(tokens[~known], items[~known], (tokens[~known] // np.uint64(width)).astype(np.int64)), (t[first], np.zeros(first.sum(), np.int64), (t[first] // np.uint64(width)).astype(np.int64)), (t, i, -1 - spread)]
    tokens, items, slot = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((items, slot))  # equal items side by side take little space
    tokens, items, slot = tokens[order], items[order], slot[order]
    at = np.flatnonzero(np.diff(slot, prepend=slot[0] - 1)) if len(slot) else np.zeros(0, int)
    cuts = (np.append(at, len(slot)) * 8).astype(np.int32)
    packed = [pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(x.tobytes())]) for x in (tokens, items)]
    return pa.RecordBatch.from_arrays([pa.array(slot[at].astype(np.int32)), *packed], ["slot", "tokens", "items"])


def _packed(batches: Iterator[pa.RecordBatch], sets: Sets, slots: int) -> Iterator[pa.RecordBatch]:
    """All tokens of ``batches``, packed ``BATCH_TOKENS`` at a time however long a text is."""
    tokens, items = np.empty(BATCH_TOKENS, np.uint64), np.empty(BATCH_TOKENS, np.int64)
    size = turn = 0
    for batch in batches:
        for keys, found, bounds in sets(batch):
            owners, at = np.repeat(keys, np.diff(bounds)), 0
            while at < len(found):
                n = min(len(found) - at, BATCH_TOKENS - size)
                tokens[size : size + n], items[size : size + n] = found[at : at + n], owners[at : at + n]
                size, at = size + n, at + n
                if size == BATCH_TOKENS:
                    yield _pack(tokens, items, slots, turn)
                    size, turn = 0, turn + 1
    if size:
        yield _pack(tokens[:size], items[:size], slots, turn)


def _shared_in_slot(key: tuple, rows: pa.Table) -> pa.Table:
    join = lambda name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
    tokens, items = join("tokens", np.uint64), join("items", np.int64)
    if key[0].as_py() >= 0:
        # Item 0 says that a batch found the token shared; its items travel elsewhere.
        tokens, items, shared = _distinct_pairs(tokens, items)
        keep = shared & (items != 0)
        tokens, items = tokens[keep], items[keep]
    return pa.table({"item": items, "token": tokens.view(np.int64)})


def shared_tokens(rows: DataFrame, sets: Sets, n_tokens: int) -> DataFrame:
    """All (item, token) pairs whose token occurs in two or more different items, some of
    them more than once.

    ``sets`` turns an Arrow batch of ``rows`` into (item keys, tokens, bounds): item k has
    tokens[bounds[k]:bounds[k + 1]]. Keys are 64-bit and not 0; items with equal keys are
    one item. ``n_tokens``, about the number of all tokens, sets how finely the work is
    dealt out; it does not affect the result.
    """
    slots = max(16, n_tokens // RANGE_TOKENS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(batches, sets, slots)

    return rows.mapInArrow(pack, PACKED).groupBy("slot").applyInArrow(_shared_in_slot, "item long, token long")
