"""Byte-level BPE: whole texts to token ids and back, by a public rank file.

A text is split into pieces by the tokenizer's pattern. The distinct pieces of a batch
are encoded together: sorted by length into padded matrices of byte ids, every row
merges its leftmost pair of the lowest rank in each round, until no row has a pair that
the vocabulary knows. Pairs are looked up in a hash table held in two arrays. Very long
pieces, which hardly occur, take their next pair from a heap instead.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm import hashing
from quaystar.llm.pieces import SPLIT_PATTERN, PieceEncoder, segment_text, segments
from quaystar.llm.tables import table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Cells of one padded matrix. A row longer than this has a matrix of its own.
MATRIX_CELLS = 1 << 20
#: Pieces of more bytes are merged through a heap: a matrix moves the whole row each time.
LONG_PIECE = 2048
NO_RANK = np.iinfo(np.int32).max


class ByteBpe:
    """A byte-level BPE vocabulary, built from the text of a rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self._split = regex.compile(pattern).findall
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        pairs = [(ranks[token[:k]], ranks[token[k:]], rank) for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        self._build_table(np.array(pairs, np.int64).reshape(-1, 3))
        self._rank_of: dict[bytes, int] | None = None
        self._encode_pieces = PieceEncoder(self._encode_distinct)
        self._encode_segments = PieceEncoder(self._split_segments)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def _build_table(self, pairs: np.ndarray) -> None:
        """Open addressing: a pair lies in the first free slot from its own on."""
        bits = max(4, int(len(pairs)).bit_length() + 2)
        self._shift = np.uint64(64 - bits)
        keys, ranks = pairs[:, 0] << 32 | pairs[:, 1], pairs[:, 2]
        self._keys, self._ranks = np.full(2**bits + len(pairs) + 1, -1), np.full(2**bits + len(pairs) + 1, NO_RANK, np.int32)
        slots, todo = self._slot(keys), np.arange(len(keys))
        self._probes = 0
        while len(todo):
            free = todo[self._keys[slots[todo]] == -1]
            self._keys[slots[free]] = keys[free]  # of several for one slot, the last stays
            self._ranks[slots[todo]] = np.where(self._keys[slots[todo]] == keys[todo], ranks[todo], self._ranks[slots[todo]])
            todo = todo[self._keys[slots[todo]] != keys[todo]]
            slots[todo] += 1
            self._probes += 1
        won = self._keys[slots] == keys
        assert won.all()
        self._ranks[slots] = ranks

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        out = np.full(keys.shape, NO_RANK, np.int32)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        keys, slots = keys.ravel()[todo], slots.ravel()[todo]
        flat = out.ravel()
        for _ in range(self._probes):
            at = self._keys[slots]
            hit = at == keys
            flat[todo[hit]] = self._ranks[slots[hit]]
            on = ~hit & (at != -1)
            if not on.any():
                break
            todo, keys, slots = todo[on], keys[on], slots[on] + 1
        return flat.reshape(out.shape)

    def _merge(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the rows of a matrix of byte ids, padded with -1; and their counts."""
        done, rows = np.full_like(ids, -1), np.arange(len(ids))
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), int)
            lowest = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            over = lowest == NO_RANK
            if over.any():  # finished rows leave the matrix
                done[rows[over], : ids.shape[1]] = ids[over]
                rows, ids, ranks, best, lowest = (x[~over] for x in (rows, ids, ranks, best, lowest))
                if not len(rows):
                    break
                width = int((ids >= 0).sum(axis=1).max())
                ids, ranks = ids[:, :width], ranks[:, : width - 1]
            at = np.arange(len(rows))
            # The pair becomes one token, and all that follows moves one place to the left.
            ids = np.where(np.arange(ids.shape[1] - 1) > best[:, None], ids[:, 1:], ids[:, :-1])
            ids[at, best] = lowest
            ranks = np.where(np.arange(ranks.shape[1] - 1) > best[:, None], ranks[:, 1:], ranks[:, :-1])
            if ranks.shape[1]:
                before = np.maximum(best - 1, 0)
                fresh = self._pair_ranks(ids[at, before], ids[at, before + 1])
                ranks[at, before] = np.where(best > 0, fresh, ranks[at, before])
                after = np.minimum(best, ranks.shape[1] - 1)
                fresh = self._pair_ranks(ids[at, after], ids[at, after + 1])
                ranks[at, after] = np.where(best == after, fresh, ranks[at, after])
        return done[done >= 0], (done >= 0).sum(axis=1)

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """As ``_merge``, for one long row: the places of pairs wait in a heap, by rank and
        then from the left. A place whose pair has changed since is passed over."""
        ranks = self._pair_ranks(ids[:-1], ids[1:]).tolist()
        ids, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(rank, k) for k, rank in enumerate(ranks) if rank != NO_RANK]
        heapify(waiting)
        ranks.append(NO_RANK)
        token = lambda k: self._bytes[self._starts[k] : self._starts[k] + self._lengths[k]].tobytes()
        if self._rank_of is None:
            self._rank_of = {token(k): k for k in range(len(self._starts)) if self._lengths[k]}

        def renew(k: int) -> None:
            ranks[k] = self._rank_of.get(token(ids[k]) + token(ids[after[k]]), NO_RANK) if after[k] < len(ids) else NO_RANK
            if ranks[k] != NO_RANK:
                heappush(waiting, (ranks[k], k))

        while waiting:
            rank, k = heappop(waiting)
            if ranks[k] != rank:
                continue
            gone = after[k]
            ids[k], after[k], ranks[gone] = rank, after[gone], NO_RANK
            if after[k] < len(ids):
                before[after[k]] = k
            renew(k)
            if before[k] >= 0:
                renew(before[k])
        out, k = [], 0
        while k < len(ids):
            out.append(ids[k])
            k = after[k]
        return np.array(out, np.int32)

    def _encode_distinct(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        starts = np.cumsum(lengths) - lengths
        data = self._byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        order = np.argsort(lengths, kind="stable")
        parts, counts, first = [], np.zeros(len(raw), np.int64), 0
        while first < len(order):
            width = int(lengths[order[first]])
            last = first + int(np.searchsorted(lengths[order[first:]], width + max(1, width // 8), "right"))
            last = min(last, first + max(1, MATRIX_CELLS // (width + max(1, width // 8))))
            rows = order[first:last]
            if width > LONG_PIECE:
                parts.append(self._merge_long(data[starts[rows[0]] : starts[rows[0]] + width]))
                counts[rows[0]], first = len(parts[-1]), first + 1
                continue
            matrix = np.full((len(rows), int(lengths[rows].max())), -1, np.int32)
            matrix[np.arange(matrix.shape[1]) < lengths[rows][:, None]] = data[hashing.ranges(starts[rows], lengths[rows])]
            ids, counts[rows] = self._merge(matrix)
            parts.append(ids)
            first = last
        by_length = counts[order]
        at = np.empty(len(order), np.int64)
        at[order] = np.cumsum(by_length) - by_length
        return np.concatenate(parts)[hashing.ranges(at, counts)], counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, and the bounds of each text in them."""
        return self._encode_segments([segments(text) for text in texts])

    def _split_segments(self, found: list[str | tuple[str]]) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = self._encode_pieces([self._split(segment_text(s)) for s in found])
        return ids, np.diff(bounds)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that token ids stand for."""
        return self._bytes[hashing.ranges(self._starts[ids], self._lengths[ids])]


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


Batches = Iterator[pa.RecordBatch]


def _encoded(bpe: ByteBpe, batches: Batches) -> Batches:
    """(id, text) to (id, ids)."""
    for batch in batches:
        for s in hashing.slices(batch.column("text")):
            ids, bounds = bpe.encode([x or "" for x in batch.column("text")[s.first : s.last].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("id")[s.first : s.last], pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))], ["id", "ids"])


def _decoded(bpe: ByteBpe, batches: Batches) -> Batches:
    """(id, ids) to (id, ids, text)."""
    for batch in batches:
        texts = [bpe.decode(_ids(x)).tobytes().decode("utf-8", "replace") for x in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])


def _digested(batches: Batches) -> Batches:
    """(id, ids, text) to the number of ids, and digests of ids and text."""
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for batch in batches:
        ids = [_ids(x) for x in batch.column("ids")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(x) for x in ids], pa.int64()), pa.array([sha(x.astype("<u4")) for x in ids], pa.string()), pa.array([sha(x.as_py().encode()) for x in batch.column("text")], pa.string())],
            ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def _run(rows: DataFrame, rank_path: str, id_col: str, work: Callable[[ByteBpe, Batches], Batches], schema: str) -> DataFrame:
    """``work`` on the batches of ``rows``, in one Python step."""
    with open(rank_path, "rb") as f:
        ranks = rows.sparkSession.sparkContext.broadcast(f.read())
    return rows.mapInArrow(lambda batches: work(_vocabulary(ranks.value), batches), schema).withColumnRenamed("id", id_col)


def encode_texts(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text: (id column, ``ids`` array of int).

    A null text has no ids, like an empty one. Each row is encoded for itself, so
    repeated ids and texts stay; other columns don't matter.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return _run(rows, rank_path, id_col, _encoded, "id long, ids array<int>")


def decode_texts(encoded: DataFrame, rank_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The texts that token ids stand for: (id column, ids column, ``text``).

    Null ids give an empty text. Where ids end inside a character, U+FFFD stands for it.
    """
    rows = encoded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return _run(rows, rank_path, id_col, _decoded, "id long, ids array<int>, text string").withColumnRenamed("ids", ids_col)


def _ids(row: pa.ListScalar) -> np.ndarray:
    return row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)


def digest_texts(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every whole text, decodes the ids again, and returns a digest of both:
    the number of ids, the SHA-256 of the ids as little-endian unsigned 32-bit integers,
    and the SHA-256 of the decoded text."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return _run(rows, rank_path, id_col, lambda bpe, batches: _digested(_decoded(bpe, _encoded(bpe, batches))), "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents encoded and decoded with the public multilingual vocabulary."""
    return digest_texts(table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
