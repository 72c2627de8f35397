"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors.

A shard's tree splits its vectors at the median of their widest dimension, down to small
leaves, and keeps the tight bounding box of each node. The largest inner product that a box
allows bounds all vectors in it. Queries go down the tree in small groups of similar ones,
best bound first, and leave a node if their kth result so far is better than its bound. The
results pass from shard to shard, so later shards start with a high kth score.

Shards are dealt into lots. A task holds the trees of one lot, and all queries stream past
them in blocks, so a query is copied once for each lot. Lots are few: as large as a task can
hold, or small enough to keep all cores busy where that costs few copies.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.llm.tables import table

K = 20
#: Components are multiplied by this and rounded down.
SCALE = 64
#: Vector components in a shard, in a block of queries, and at most in a lot of shards.
SHARD_SIZE, BLOCK_SIZE, LOT_SIZE = 1 << 18, 1 << 17, 1 << 26
#: Below the greatest size of a lot, queries are copied up to this many times the table.
COPIES = 4
LEAF_VECTORS, GROUP_QUERIES = 512, 128
#: Sums of products up to here are exact in 64-bit floating point.
EXACT = 2.0**53
FOUND = "query_id long, vec_id long, score long"


@dataclass
class Node:
    """A box around vectors: those of its two parts, or its own in a leaf."""

    low: np.ndarray
    high: np.ndarray
    parts: tuple[Node, ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None


def median_split(vectors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows in two halves, by the dimension in which they are spread widest."""
    own = vectors[rows]
    widest = int((own.max(axis=0).astype(float) - own.min(axis=0)).argmax())
    order = rows[np.argpartition(own[:, widest], len(rows) // 2)]
    return order[: len(rows) // 2], order[len(rows) // 2 :]


def kd_tree(ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """The KD-tree over ``vectors``, or over some of its rows."""
    rows = np.arange(len(ids)) if rows is None else rows
    if len(rows) <= LEAF_VECTORS:
        own = vectors[rows]
        return Node(own.min(axis=0).astype(float), own.max(axis=0).astype(float), ids=ids[rows], vectors=own)
    parts = tuple(kd_tree(ids, vectors, half) for half in median_split(vectors, rows))
    return Node(np.minimum(parts[0].low, parts[1].low), np.maximum(parts[0].high, parts[1].high), parts)


def similar_groups(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers of small groups of vectors that lie close together."""
    todo, groups = [np.arange(len(vectors))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= GROUP_QUERIES:
            groups.append(rows)
        else:
            todo += median_split(vectors, rows)
    return groups


class Best:
    """The k best candidates so far of each query in a block: highest score first, then
    smallest id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.found = np.full((len(ids), k), -1), np.full((len(ids), k), -np.inf)

        self.groups = similar_groups(vectors)
        self.up, self.down = np.maximum(vectors, 0), np.minimum(vectors, 0)

    def search(self, tree: Node) -> None:
        if np.abs(self.vectors).sum(axis=1).max() * max(np.abs(tree.low).max(), np.abs(tree.high).max()) >= EXACT:
            raise ValueError("components are too large for exact scores")
        for rows in self.groups:
            self._descend(tree, rows)

    def _descend(self, tree: Node, rows: np.ndarray) -> None:
        """Best-first through the tree; ``count`` settles ties in the queue."""
        count = itertools.count()
        queue = [(0.0, next(count), tree, rows, np.full(len(rows), np.inf))]
        while queue:
            _, _, node, rows, bounds = heapq.heappop(queue)
            rows = rows[bounds >= self.found[1][rows, -1]]
            if not len(rows):
                continue
            if not node.parts:
                self._visit(node, rows)
            for part in node.parts:
                bounds = self.up[rows] @ part.high + self.down[rows] @ part.low
                heapq.heappush(queue, (-bounds.max(), next(count), part, rows, bounds))

    def _visit(self, leaf: Node, rows: np.ndarray) -> None:
        scores = self.vectors[rows] @ leaf.vectors.astype(float).T
        ids, best = self.found
        last, last_id = best[rows, -1][:, None], ids[rows, -1][:, None]
        better = (scores > last) | (scores == last) & ((leaf.ids < last_id) | np.isneginf(last))
        q, c = np.nonzero(better & (leaf.ids != self.ids[rows][:, None]))
        if not len(q):
            return
        touched = np.unique(q)
        place = np.searchsorted(touched, q)
        at = rows[touched]
        who = np.concatenate([np.repeat(np.arange(len(at)), self.k), place])
        all_ids, all_scores = np.concatenate([ids[at].ravel(), leaf.ids[c]]), np.concatenate([best[at].ravel(), scores[q, c]])
        order = np.lexsort((all_ids, -all_scores, who))
        starts = np.searchsorted(who[order], np.arange(len(at)))
        keep = order[starts[:, None] + np.arange(self.k)]
        ids[at], best[at] = all_ids[keep], all_scores[keep]

    def rows(self) -> pa.RecordBatch:
        ids, best = self.found
        real = np.isfinite(best)
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(self.ids, real.sum(axis=1))), pa.array(ids[real]), pa.array(best[real].astype(np.int64))], ["query_id", "vec_id", "score"])


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vector components: (width, type, ids, vectors), components in
    the smallest little-endian type that holds them all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch.column("v").value_lengths().to_numpy()
            for w in np.unique(width):  # only vectors of one length can be compared
                alike = batch.filter(pa.array(width == w))
                for a in range(0, len(alike), max(1, size // int(w))):
                    own = alike.slice(a, max(1, size // int(w)))
                    flat = own.column("v").flatten().to_numpy()
                    kind = next((t for t in ("<i1", "<i2", "<i4") if np.iinfo(t).min <= flat.min() and flat.max() <= np.iinfo(t).max), "<f8")
                    yield pa.RecordBatch.from_pydict({"width": pa.array([int(w)], pa.int32()), "type": [kind], "ids": [own.column("id").to_numpy().tobytes()], "vectors": [flat.astype(kind).tobytes()]})

    return rows.mapInArrow(run, "width int, type string, ids binary, vectors binary")


def top_k(vectors: DataFrame, queries: F.Column, k: int = K, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``queries`` holds:
    (query_id, rank, vec_id, score), ties to the smaller id.

    Components become floor(``scale`` * component). Vectors that are null, empty, or hold
    a null or non-finite component take no part, nor do rows without an id; only vectors
    of one length meet. A query never finds rows with its own id. With fewer than ``k``
    others it finds all. Raises an error if scores could exceed 2**53.
    """
    x = F.transform(vector_col, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    whole = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), x.alias("v"), queries.alias("asks"), F.col(vector_col)).where(F.col("id").isNotNull() & (F.size(vector_col) > 0) & whole).select("id", "v", "asks")
    spark = vectors.sparkSession
    size, ask_size = rows.agg(F.coalesce(F.sum(F.size("v")), F.lit(0)), F.coalesce(F.sum(F.when(F.col("asks"), F.size("v"))), F.lit(0))).first()
    busy = min(spark.sparkContext.defaultParallelism, COPIES * size // max(ask_size, 1), size // SHARD_SIZE)
    lots = max(size // LOT_SIZE, busy) + 1
    shards = _packed(rows.select("id", "v"), SHARD_SIZE).withColumn("lot", F.pmod(F.xxhash64("ids"), F.lit(lots).cast("long")))
    asked = _packed(rows.where("asks").select("id", "v").repartition(ask_size // BLOCK_SIZE + 1), BLOCK_SIZE)
    asked = asked.withColumn("lot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lots - 1).cast("long"))))
    met = shards.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot, trees = None, {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["lot"] != lot:
                lot, trees = row["lot"], {}
            ids = np.frombuffer(row["ids"], "<i8")
            held = np.frombuffer(row["vectors"], row["type"]).reshape(len(ids), -1)
            if not row["asks"]:
                trees.setdefault(row["width"], []).append(kd_tree(ids, held))
                continue
            best = Best(ids, held.astype(float), k)
            for tree in trees.get(row["width"], []):
                best.search(tree)
            yield best.rows()

    # The shards of a lot come before the queries.
    found = met.repartition(lots, "lot").sortWithinPartitions("lot", "asks").mapInArrow(run, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding, among all."""
    return top_k(table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
