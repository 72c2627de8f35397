"""Which tokens of two tokenizers stand for the same stretches of text.

Both tokenizers encode a text, and the places where tokens of both end cut it into groups.
In most groups one token meets one other with the same bytes. An array from each id of the
first vocabulary to the id of the second with the same bytes finds these at once, and they
are counted in vectors as long as the vocabulary. Only pairs of the other groups are shuffled
to be counted, once for each batch of texts and pair.

A batch looks up the corpus-wide counts of its pairs through the same rows that brought its
own: each row of (batch, pair) learns its pair's total and goes back to its batch.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.llm import hashing
from quaystar.llm.pieces import SPLIT_PATTERN, PieceEncoder
from quaystar.llm.tables import stored, table

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text that are aligned at once, and whose pairs are counted together.
SLICE_BYTES, BATCH_BYTES = 1 << 20, 4 << 20
#: Words that a task remembers, each with the ids of both tokenizers.
MEMORY_WORDS = 500_000
#: Larger groups are counted by their distinct ids before they are paired.
LARGE_GROUP = 4096

_WORD_END = re.compile(r"(?<=[^ ]) (?=\S)")

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = f"batch long, id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, same array<int>, pair array<int>, times array<int>, pairs array<long>, docs array<int>, own_pairs array<long>, own_docs array<int>"


class Vocabulary:
    """The bytes of each token, and its id as text with what may follow it in a list."""

    def __init__(self, tokens: list[bytes], after: tuple[bytes, bytes]):
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.texts = [str(k).encode() + end for end in after for k in range(len(tokens))]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return self.bytes[hashing.ranges(self.starts[ids], self.lengths[ids])]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists one after the other, and their lengths."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, lengths.sum()), lengths


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves, and the others as
    the letters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _piece_bytes(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Aligner:
    """Aligns texts encoded by a byte-level tokenizer (A) and a piece tokenizer (B)."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        # One thread a task: Spark runs as many tasks as there are cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self._byte = Tokenizer.from_str(byte_file.decode())
        self._byte.encode_special_tokens = True
        self._piece = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        letters = _byte_of_letter()
        a = [b""] * self._byte.get_vocab_size()
        for token, k in self._byte.get_vocab().items():
            a[k] = bytes(letters[c] for c in token)
        pieces = [self._piece.id_to_piece(k) for k in range(self._piece.get_piece_size())]
        b = [_piece_bytes(piece) for piece in pieces]
        # Without a piece that goes on after a space, words are encoded one by one.
        self._cuts = not any(re.search("[^▁]▁", piece) for piece in pieces)
        self._both = PieceEncoder(self._encode_words, MEMORY_WORDS)
        self._byte_pieces, self._split = PieceEncoder(self._encode_pieces), regex.compile(SPLIT_PATTERN).findall
        self.a, self.b = Vocabulary(a, (b",", b"|")), Vocabulary(b, (b",", b";"))
        lists = self.a.texts + self.b.texts
        self._list_lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        self._list_starts = np.cumsum(self._list_lengths) - self._list_lengths
        self._list_bytes = np.frombuffer(b"".join(lists), np.uint8)
        ids = {token: k for k, token in reversed(list(enumerate(b)))}
        #: For each A id the B id with the same bytes, or -1.
        self.same = np.array([ids.get(token, -1) for token in a])

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flat([x.ids for x in self._byte.encode_batch_fast(pieces, add_special_tokens=False)])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A's ids of each word and the space before it, then B's, which puts this space
        there itself. B's are numbered after all of A's."""
        a, bounds = self._byte_pieces([self._split(f" {w}") for w in words])
        b, n_b = _flat(self._piece.encode(words, num_threads=1))
        n_a, word = np.diff(bounds), np.arange(len(words))
        order = np.argsort(np.concatenate([np.repeat(word, n_a), np.repeat(word, n_b)]), kind="stable")
        return np.concatenate([a, b + len(self.same)])[order], n_a + n_b

    def _words(self, text: str) -> list[str]:
        """The text cut at single spaces, without these. Neither tokenizer joins characters
        across such a place."""
        if not text:
            return []
        return _WORD_END.split(text) if self._cuts else [text]

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers, and the text that each belongs to."""
        ids, bounds = self._both([self._words(t) for t in texts])
        ids, text = ids.astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(bounds))
        is_a = ids < len(self.same)
        return ids[is_a], text[is_a], ids[~is_a] - len(self.same), text[~is_a]

    def align(self, texts: list[str]) -> dict[str, np.ndarray]:
        """The counts of each text, and flat arrays: ``same`` and ``same_text`` for groups of
        one token each with the same bytes; ``pair``, ``pair_text`` and ``times`` for the
        distinct pairs of other groups; ``sha256`` of the groups as text."""
        a, a_text, b, b_text = self._encode(texts)
        raw = [f" {t}".encode() if t else b"" for t in texts]
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        size = lambda vocabulary, ids, text: np.bincount(text, vocabulary.lengths[ids], len(texts)).astype(np.int64)
        whole = (size(self.a, a, a_text) == length) & (size(self.b, b, b_text) == length)
        for _ in range(2):  # texts whose bytes a tokenizer changes have no tokens
            a, a_text, b, b_text = a[whole[a_text]], a_text[whole[a_text]], b[whole[b_text]], b_text[whole[b_text]]
            ends = np.cumsum(np.where(whole, length, 0))
            data = np.frombuffer(b"".join(r for r, ok in zip(raw, whole, strict=True) if ok), np.uint8)
            changed = np.flatnonzero((self.a.decode(a) != data) | (self.b.decode(b) != data))
            if not len(changed):
                break
            whole[np.searchsorted(ends, changed, "right")] = False

        a_end, b_end = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        at = np.searchsorted(b_end, a_end)
        a_last = np.flatnonzero(b_end[at] == a_end) if len(b) else np.zeros(0, np.int64)
        b_last = at[a_last]
        n_a, n_b = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        a_first, b_first, text = a_last - n_a + 1, b_last - n_b + 1, a_text[a_last]
        same = (n_a == 1) & (n_b == 1) & (self.same[a[a_last]] == b[b_last])
        count = lambda where, weights=None: np.bincount(where, weights, len(texts)).astype(np.int64)
        out = {"n_a": count(a_text), "n_b": count(b_text), "n_groups": count(text), "n_links": count(text, n_a * n_b), "same": a[a_last[same]], "same_text": text[same]}

        some = np.flatnonzero(~same & (n_a * n_b <= LARGE_GROUP))
        left, group = hashing.ranges(a_first[some], n_a[some]), np.repeat(some, n_a[some])
        pairs = self.pair(np.repeat(a[left], n_b[group]), b[hashing.ranges(b_first[group], n_b[group])])
        places, times = [np.repeat(text[group], n_b[group]) * self.pair(len(self.same), 0) + pairs], [np.ones(len(pairs), np.int64)]
        for g in np.flatnonzero(~same & (n_a * n_b > LARGE_GROUP)):
            (x, m), (y, n) = (np.unique(ids[first : first + k], return_counts=True) for ids, first, k in ((a, a_first[g], n_a[g]), (b, b_first[g], n_b[g])))
            places.append(text[g] * self.pair(len(self.same), 0) + self.pair(x[:, None], y).ravel())
            times.append((m[:, None] * n).ravel())
        places, inverse = np.unique(np.concatenate(places), return_inverse=True)
        out["times"] = np.bincount(inverse, np.concatenate(times), len(places)).astype(np.int64)
        out["pair_text"], out["pair"] = np.divmod(places, self.pair(len(self.same), 0))

        # A's ids of a group stand before B's; the last of each has a mark of its own.
        ids = np.empty(len(a) + len(b), np.int64)
        a_group, b_group = np.repeat(np.arange(len(text)), n_a), np.repeat(np.arange(len(text)), n_b)
        a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_mark[a_last], b_mark[b_last] = len(self.a.lengths), len(self.b.lengths)
        ids[np.arange(len(a)) + b_first[a_group]] = a + a_mark
        ids[np.arange(len(b)) + a_last[b_group] + 1] = b + b_mark + len(self.a.texts)
        lengths = self._list_lengths[ids]
        lists = memoryview(self._list_bytes[hashing.ranges(self._list_starts[ids], lengths)])
        bounds = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(out["n_a"] + out["n_b"])])].tolist()
        out["sha256"] = [hashlib.sha256(lists[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(bounds, bounds[1:])]
        return out

    def pair(self, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
        """One number for two ids."""
        return a * len(self.b.lengths) + b


@lru_cache(maxsize=1)
def _aligner(byte_file: bytes, piece_file: bytes) -> Aligner:
    return Aligner(byte_file, piece_file)


def _lists(values: np.ndarray, owner: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    """Values as lists of their owners 0 to n, whose values lie together."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), pa.array(values, kind))


def _batch(aligner: Aligner, number: int, ids: list[pa.Array], parts: list[dict[str, np.ndarray]]) -> pa.Table:
    """A row for each text, and one with the pairs of all and how many texts hold them."""
    sizes = [len(x["n_a"]) for x in parts]
    n, shift = sum(sizes), np.cumsum(sizes) - sizes
    flat = lambda name: np.concatenate([x[name] for x in parts])
    owner = lambda name: np.concatenate([x[name] + k for x, k in zip(parts, shift, strict=True)])
    same, same_text, pair, pair_text = flat("same"), owner("same_text"), flat("pair"), owner("pair_text")

    vocabulary = len(aligner.same)
    held = np.unique(same_text * vocabulary + same)
    own = np.bincount(held % vocabulary, minlength=vocabulary)
    own_ids = np.flatnonzero(own)
    pairs, place = np.unique(pair, return_inverse=True)
    # A text that also holds the pair in a group of its own is counted there.
    a, b = np.divmod(pair, len(aligner.b.lengths))
    known = np.flatnonzero(aligner.same[a] == b)
    new = np.ones(len(pair))
    new[known[np.isin(pair_text[known] * vocabulary + a[known], held)]] = 0
    docs = np.bincount(place, new, len(pairs)).astype(np.int64)

    schema = {"batch": pa.int64(), "id": pa.int64(), **dict.fromkeys(COUNTS, pa.int64()), "groups_sha256": pa.string(), **dict.fromkeys(("same", "pair", "times"), pa.list_(pa.int32())), "pairs": pa.list_(pa.int64()), "docs": pa.list_(pa.int32()), "own_pairs": pa.list_(pa.int64()), "own_docs": pa.list_(pa.int32())}
    texts = {"id": pa.concat_arrays(ids), **{c: pa.array(flat(c)) for c in COUNTS}, "groups_sha256": pa.array([d for x in parts for d in x["sha256"]], pa.string()), "same": _lists(same, same_text, n, pa.int32()), "pair": _lists(place, pair_text, n, pa.int32()), "times": _lists(flat("times"), pair_text, n, pa.int32())}
    summary = {"pairs": pairs, "docs": docs, "own_pairs": aligner.pair(own_ids, aligner.same[own_ids]), "own_docs": own[own_ids]}
    summary = {k: pa.array([v], schema[k]) for k, v in summary.items()}
    fill = lambda columns, rows: pa.table([pa.array([number] * rows) if k == "batch" else columns.get(k, pa.nulls(rows, t)) for k, t in schema.items()], schema=pa.schema(schema))
    return pa.concat_tables([fill(texts, n), fill(summary, 1)])


def _align(docs: DataFrame, files: list[str], id_col: str, text_col: str) -> tuple[DataFrame, tuple]:
    contents = []
    for path in files:
        with open(path, "rb") as f:
            contents.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(contents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        number, ids, parts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for s in hashing.slices(batch.column("text"), SLICE_BYTES):
                ids.append(batch.column("id")[s.first : s.last])
                parts.append(aligner.align([t or "" for t in batch.column("text")[s.first : s.last].to_pylist()]))
                size += len(s.data)
                if size >= BATCH_BYTES:
                    yield from _batch(aligner, number, ids, parts).to_batches()
                    number, ids, parts, size = number + 1, [], [], 0
        if parts:
            yield from _batch(aligner, number, ids, parts).to_batches()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, ALIGNED)
    return stored(rows, "aligned-texts"), shared


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a piece tokenizer (B) align in each
    text, and how usual that is.

    Returns (id column, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best``,
    ``count_sum``, ``groups_sha256``). All tokens of a group are linked. A link's count is the
    number of texts that hold its pair of ids linked; ``count_sum`` adds these up, ``n_best``
    says how many links have the greatest count of their A id. Null and empty texts, and those
    that a tokenizer changes, have no tokens. Rows with one id are separate texts.
    """
    aligned, files = _align(docs, [byte_path, piece_path], id_col, text_col)
    listed = lambda pairs, n: F.posexplode(F.arrays_zip(F.col(pairs).alias("pair"), F.col(n).alias("n"))).alias("k", "x")
    held = aligned.where("pairs IS NOT NULL")
    rows = held.select("batch", listed("pairs", "docs")).select("batch", "k", "x.pair", "x.n")
    own = held.select(listed("own_pairs", "own_docs")).groupBy("x.pair").agg(F.sum("x.n").alias("n"))
    # A pair has at most one row for each batch.
    rows = rows.unionByName(own, allowMissingColumns=True).withColumn("total", F.sum("n").over(Window.partitionBy("pair")))

    with_vocabulary = _aligner(*files.value)
    size_b, same = len(with_vocabulary.b.lengths), with_vocabulary.same
    # No more rows than the vocabulary has ids.
    best, own_total = np.zeros(len(same), np.int64), np.zeros(len(same), np.int64)
    a = F.floor(F.col("pair") / size_b).alias("a")
    for r in rows.groupBy(a).agg(F.max("total").alias("best"), F.max(F.when(F.col("batch").isNull(), F.col("total"))).alias("own")).collect():
        best[r.a], own_total[r.a] = r.best, r.own or 0
    counts = docs.sparkSession.sparkContext.broadcast((best, own_total))

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        best, own = counts.value
        is_text = texts.column("pairs").is_null()
        pairs = texts.filter(texts.column("pairs").is_valid()).column("pairs").combine_chunks().flatten().to_numpy()
        texts = texts.filter(is_text).combine_chunks()
        total = np.zeros(len(pairs), np.int64)
        total[totals.column("k").to_numpy()] = totals.column("total").to_numpy()
        top = total == best[pairs // size_b]

        def per_text(name: str) -> tuple[np.ndarray, np.ndarray]:
            lists = texts.column(name).combine_chunks()
            return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())

        (ids, text), (pair, owner), (times, _) = map(per_text, ("same", "pair", "times"))
        add = lambda where, values: np.bincount(where, values, texts.num_rows)
        n_best = add(text, own[ids] == best[ids]) + add(owner, top[pair] * times)
        count_sum = add(text, own[ids]) + add(owner, total[pair] * times)
        return pa.table([texts.column("id"), *(texts.column(c) for c in COUNTS), pa.array(n_best.astype(np.int64)), pa.array(count_sum.astype(np.int64)), texts.column("groups_sha256")], names=["id", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    schema = f"id long, {', '.join(f'{c} long' for c in [*COUNTS, 'n_best', 'count_sum'])}, groups_sha256 string"
    texts = aligned.select("batch", "id", *COUNTS, "groups_sha256", "same", "pair", "times", "pairs")
    totals = rows.where("batch IS NOT NULL").select("batch", "k", "total")
    return texts.groupBy("batch").cogroup(totals.groupBy("batch")).applyInArrow(score, schema).withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two public tokenizers align in all documents."""
    return align_tokenizers(table(spark, source_dir, "documents"), *(os.path.join(os.environ["TOKENIZER_DIR"], x) for x in (BYTE_TOKENIZER, PIECE_TOKENIZER)))
