"""Log probabilities of texts under a hashed maximum-entropy language model.

The model predicts each token from the two before it. Its softmax is factored into
classes within classes, of 16 members each: a Huffman tree by token frequency, so that a
token takes two or three decisions on average however many tokens there are. The scores
of a decision add up weights of three features, each hashed together with the class: the
token before, the pair of tokens before (n-grams), and the token before the last (a skip).

The weights grow with the corpus. Tokens are dealt out by the token before them, about
a million to a part, and each part learns weights of its own by gradient updates on its
training tokens, then scores all its tokens. What follows a very frequent token goes to
several parts. No weights leave their part; a text's score is the sum from all parts.

Counts of tokens cover the whole corpus. Those of frequent tokens, a million at most, go
to all tasks and have a place in the tree. The others share one place and have their
smoothed frequency among themselves; they meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm import hashing
from quaystar.llm.tables import in_fold, stored, table

BRANCHES = 16
#: Tokens that a part gets on average, and hashed features that it has weights for.
PART_TOKENS, WEIGHT_BITS = 1_000_000, 14
BATCH_TOKENS = 1 << 12
STEP, CAUTION = 0.7, 30.0
SMOOTHING = 0.1
#: Tokens that make up at least this share of all have their counts sent to all tasks.
FREQUENT_SHARE = 1e-6
#: An event packs a token, the two before it and whether to learn from it into 64 bits.
#: Numbers from RARE on stand for groups of rare tokens.
ID_BITS, RARE = 20, 1_000_000
_ID = np.uint64((1 << ID_BITS) - 1)
#: Tokens and texts that a task packs at once.
PACK_TOKENS, PACK_TEXTS = 1_000_000, 1 << 16
END = hashing.mix(np.array([3], np.uint64))[0]
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def tokens_of(s: hashing.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and one end after them; and the texts' bounds."""
    words, bounds = hashing.words(s.data, s.offsets)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token occurs in the texts: (token, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(x) for x in _merged(held)], ["token", "n"])
        for batch in batches:
            for s in hashing.slices(batch.column("text")):
                held.append(np.unique(tokens_of(s)[0].view(np.int64), return_counts=True))
                size += len(held[-1][0])
                if size > 2_000_000:
                    yield pack()
                    held, size = [], 0
        if held:
            yield pack()

    return docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    tokens, n = (np.concatenate(x) for x in zip(*counts, strict=True))
    order = np.argsort(tokens)
    first = np.flatnonzero(np.diff(tokens[order], prepend=tokens[order[0]] - 1))
    return tokens[order][first], np.add.reduceat(n[order], first)


class Vocabulary:
    """The frequent tokens, numbered by falling count, as leaves of a tree of classes. The
    leaf after them, ``other``, stands for all other tokens."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, total: int):
        self.rows = hashing.HashRows()
        self.rows.add(tokens)
        self.counts, self.other = counts, len(counts)
        # Empty leaves fill up the tree, so that every class has all its members.
        leaves = self.other + 1 + -self.other % (BRANCHES - 1)
        leaves = max(leaves, BRANCHES)
        weights = np.full(leaves, SMOOTHING)
        weights[: self.other] += counts
        weights[self.other] += total - counts.sum()
        classes = (leaves - 1) // (BRANCHES - 1)
        self.parent, self.branch = np.full(leaves + classes, -1, np.int32), np.zeros(leaves + classes, np.int8)
        self.start = np.zeros((classes, BRANCHES), np.float32)
        open_ = list(zip(weights.tolist(), range(leaves), strict=True))
        heapify(open_)
        for k in range(classes):
            found = [heappop(open_) for _ in range(BRANCHES)]
            share, members = np.array([x for x, _ in found]), [m for _, m in found]
            self.parent[members], self.branch[members] = k, np.arange(BRANCHES)
            self.start[k] = np.log(share / share.sum())
            heappush(open_, (share.sum(), leaves + k))
        self._leaves = leaves

    def decisions(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The choices that lead to each token: its index, the class, and the member taken."""
        at, here, found = np.arange(len(tokens)), tokens, []
        while len(at):
            classes = self.parent[here]
            found.append((at, classes, self.branch[here]))
            here = classes + self._leaves
            on = self.parent[here] >= 0
            at, here = at[on], here[on]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class Part:
    """Weights for the tokens of one part."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._weights = np.zeros((1 << WEIGHT_BITS, BRANCHES), np.float32)

    def logs(self, events: np.ndarray, learn: bool = False) -> np.ndarray:
        """Natural log probability of each event's token; then learns from them."""
        at, classes, members = self._vocabulary.decisions((events & _ID).astype(np.int64))
        last, before = events >> np.uint64(ID_BITS) & _ID, events >> np.uint64(2 * ID_BITS) & _ID
        contexts = hashing.mix(np.stack([last * _PLACES[0], last * _PLACES[1] + before * _PLACES[2], before * _PLACES[3] + np.uint64(1)])).astype(np.uint32)
        own = classes.astype(np.uint32) * np.uint32(0x85EBCA6B)
        rows = [((context.take(at) + own) * np.uint32(0x9E3779B1) >> np.uint32(32 - WEIGHT_BITS)).astype(np.int64) for context in contexts]
        # Gradients add up to zero over a class, so scores stay small enough for exp.
        scores = self._vocabulary.start.take(classes, axis=0)
        for row in rows:
            scores += self._weights.take(row, axis=0)
        each = np.arange(len(at)) * BRANCHES + members
        taken = scores.ravel()[each]
        np.exp(scores, out=scores)
        total = scores @ np.ones(BRANCHES, np.float32)
        if learn:
            scores *= (-1 / total)[:, None]
            scores.ravel()[each] += 1
            self._learn(rows, scores)
        return np.bincount(at, taken - np.log(total), len(events))

    def _learn(self, rows: list[np.ndarray], slopes: np.ndarray) -> None:
        """Move the weights of each feature along its mean gradient, less for rare ones."""
        # As complex numbers, two weights are added at once.
        weights, pairs = self._weights.view(np.complex64).ravel(), np.arange(BRANCHES // 2)
        for row in rows:
            rate = (STEP / (np.bincount(row, minlength=len(self._weights)) + CAUTION)).astype(np.float32)
            steps = slopes * rate.take(row)[:, None]
            np.add.at(weights, (row[:, None] * len(pairs) + pairs).ravel(), steps.view(np.complex64).ravel())


def _parts_of(vocabulary: Vocabulary, last: np.ndarray, turn: np.ndarray, parts: int) -> np.ndarray:
    """The part of each token: by the token before it, and by turns if that is frequent."""
    ways = np.ones(1 << ID_BITS, np.int64)
    ways[: vocabulary.other] += vocabulary.counts // (PART_TOKENS // 8)
    turn = (turn % ways[last.astype(np.int64)]).astype(np.uint64)
    return (hashing.mix(last * _PLACES[0] + turn * _PLACES[1]) % np.uint64(parts)).astype(np.int32)


def _events(vocabulary: Vocabulary, s: hashing.Slice, ids: np.ndarray, learns: np.ndarray, parts: int) -> tuple[tuple, tuple]:
    """For each token its part, event and text; for each text its tokens, those that are
    frequent, the sum of their log10 counts, and its rare tokens with their number."""
    tokens, bounds = tokens_of(s)
    n = np.diff(bounds)
    text = np.repeat(np.arange(len(n)), n)
    at = vocabulary.rows.find(tokens)
    rare = at < 0
    number = np.where(rare, RARE + (tokens % np.uint64((1 << ID_BITS) - RARE)).astype(np.int64), at).astype(np.uint64)
    # Each text follows the end of another.
    end = number[bounds[1] - 1]
    last = np.concatenate([[end], number[:-1]])
    last[bounds[:-1]] = end
    before = np.concatenate([[end], last[:-1]])
    before[bounds[:-1]] = end
    events = np.where(rare, vocabulary.other, at).astype(np.uint64) | last << np.uint64(ID_BITS) | before << np.uint64(2 * ID_BITS) | learns[text].astype(np.uint64) << np.uint64(3 * ID_BITS)
    turn = np.arange(len(tokens)) - bounds[:-1][text] + (hashing.mix(ids.view(np.uint64)) >> np.uint64(33)).astype(np.int64)[text]
    logs = np.where(rare, 0.0, np.log10(np.append(vocabulary.counts, 0) + SMOOTHING)[at])
    n_rare = np.add.reduceat(rare.astype(np.int64), bounds[:-1])
    return (_parts_of(vocabulary, last, turn, parts), events, text), (n, n - n_rare, np.add.reduceat(logs, bounds[:-1]), n_rare, tokens[rare].view(np.int64))


PACKED = "part int, pack long, texts binary, events binary, head binary"
SCORED = "row long, id long, n_tokens long, known long, base double, model double, rare array<long>"


def _pack(pack: int, parts: int, held: list[tuple[pa.Array, tuple, tuple]]) -> pa.RecordBatch:
    """One row for each part with tokens of these texts, and one with what is known of the
    texts themselves."""
    first = np.cumsum([0, *(len(ids) for ids, _, _ in held)])
    part, events, text = (np.concatenate(x) for x in zip(*((p, e, t + k) for (_, (p, e, t), _), k in zip(held, first, strict=False)), strict=True))
    order = np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")
    part, events, text = part[order], events[order], text[order].astype(np.uint16)
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    binary = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] + [None], pa.binary())
    n, known, base, n_rare, rare = (np.concatenate(x) for x in zip(*(texts for _, _, texts in held), strict=True))
    rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32)), pa.array(rare))
    row = (pack << 16) + np.arange(len(n))
    ids = pa.concat_arrays([ids for ids, _, _ in held])
    head = pa.RecordBatch.from_arrays([pa.array(row), ids, *map(pa.array, (n, known, base)), rare], ["row", "id", "n_tokens", "known", "base", "rare"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, head.schema) as out:
        out.write_batch(head)
    heads = pa.array([None] * (len(cuts) - 1) + [sink.getvalue().to_pybytes()], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(np.append(part[cuts[:-1]], -1 - pack % parts).astype(np.int32)), pa.array(np.full(len(cuts), pack)), binary(text), binary(events), heads], ["part", "pack", "texts", "events", "head"])


def _score_part(vocabulary: Vocabulary, rows: pa.Table) -> pa.Table:
    """Learns from the part's training tokens, then scores all: for each pack the texts
    and the sums of their log10 probabilities."""
    if rows.column("head").null_count == 0:
        return pa.table({"pack": rows.column("pack"), "texts": rows.column("texts"), "logs": rows.column("events"), "head": rows.column("head")})
    rows = rows.sort_by("pack")
    part, packs = Part(vocabulary), [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("events")]
    events = np.concatenate(packs)
    learned = events[events >> np.uint64(3 * ID_BITS) == 1]
    for a in range(0, len(learned), BATCH_TOKENS):
        part.logs(learned[a : a + BATCH_TOKENS], learn=True)
    logs = np.concatenate([part.logs(events[a : a + BATCH_TOKENS]) for a in range(0, len(events), BATCH_TOKENS)]) / np.log(10)
    texts, sums, done = [], [], 0
    for own in rows.column("texts"):
        own = np.frombuffer(own.as_buffer(), np.uint16)
        first = np.flatnonzero(np.diff(own.astype(np.int32), prepend=-1))
        texts.append(own[first].tobytes())
        sums.append(np.add.reduceat(logs[done : done + len(own)], first).astype(np.float32).tobytes())
        done += len(own)
    return pa.table({"pack": rows.column("pack"), "texts": pa.array(texts, pa.binary()), "logs": pa.array(sums, pa.binary()), "head": pa.nulls(len(texts), pa.binary())})


def _sum_pack(rows: pa.Table) -> pa.Table:
    """The texts of one pack with their scores from all parts."""
    with pa.ipc.open_stream(next(x for x in rows.column("head") if x.is_valid).as_buffer()) as stream:
        head = stream.read_all()
    rows = rows.filter(rows.column("head").is_null())
    texts, logs = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in rows.column(name)]) for name, kind in (("texts", np.uint16), ("logs", np.float32)))
    return head.append_column("model", pa.array(np.bincount(texts, logs, len(head)))).select(["row", "id", "n_tokens", "known", "base", "model", "rare"])


def score_texts(docs: DataFrame, learns_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every whole text by a model of those rows where ``learns_from`` holds.

    Returns (id column, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``,
    ``score``): the text's tokens, those of them seen in training, all tokens in training,
    and log10 probabilities of the text by smoothed token frequencies and by the model.
    Tokens are words, A-Z in lower case, and one end for each text; a null text has only
    that. Rows with one id are scored one by one; equal texts with different ids can
    differ slightly in ``score``, as what follows a very frequent token is dealt out by
    id too. Other columns don't matter.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(learns_from, F.lit(False)).alias("learns"))
    counts = stored(count_tokens(rows.where("learns").select("text")), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.where(F.col("n") >= max(1.0, total * FREQUENT_SHARE)).toArrow()
    tokens, n = top.column("token").to_numpy(), top.column("n").to_numpy()
    order = np.lexsort((tokens, -n))
    words = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokens[order].view(np.uint64), n[order], total))
    parts = max(1, round(total / PART_TOKENS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, texts, pack = [], 0, 0, TaskContext.get().partitionId() << 24
        for batch in (batch.slice(k, PACK_TEXTS) for batch in batches for k in range(0, batch.num_rows, PACK_TEXTS)):
            ids, learns = batch.column("id").fill_null(0).to_numpy(), batch.column("learns").to_numpy(zero_copy_only=False)
            for s in hashing.slices(batch.column("text")):
                if held and (size >= PACK_TOKENS or texts + s.last - s.first > PACK_TEXTS):
                    yield _pack(pack, parts, held)
                    held, size, texts, pack = [], 0, 0, pack + 1
                held.append((batch.column("id")[s.first : s.last], *_events(words.value, s, ids[s.first : s.last], learns[s.first : s.last], parts)))
                size, texts = size + len(held[-1][1][0]), texts + s.last - s.first
        if held:
            yield _pack(pack, parts, held)

    scored = rows.mapInArrow(run, PACKED).groupBy("part").applyInArrow(lambda part: _score_part(words.value, part), "pack long, texts binary, logs binary, head binary")
    texts = stored(scored.groupBy("pack").applyInArrow(_sum_pack, SCORED), "text-scores")
    rare = texts.select("row", F.explode("rare").alias("token")).join(counts, "token", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("logs"), F.count("n").alias("seen"))
    all_mass = float(np.log10(total + SMOOTHING * (distinct + 1)))
    other_mass = float(np.log10(total - int(n.sum()) + SMOOTHING * (distinct - len(n) + 1)))
    logs = F.coalesce("logs", F.lit(0.0))
    return texts.withColumn("others", F.size("rare")).drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * all_mass).alias("base_score"),
        (F.col("model") + logs - F.col("others") * other_mass).alias("score"),
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of all documents, learned from nine tenths of them."""
    held_out = in_fold("doc_id", 10, 0)
    out = score_texts(table(spark, source_dir, "documents"), ~held_out)
    return out.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
