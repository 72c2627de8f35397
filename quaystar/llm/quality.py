"""Text quality by pairwise ranking (Bradley-Terry).

Labelled texts give preference pairs: one marked good against one marked bad. The model
learns a weight for each feature of a text so that the good one of a pair scores higher,
by the logistic loss on the difference of their features. The texts to keep are those
above a quantile of the scores: as large a share as the labels mark good.

All labelled texts take part. They are dealt out to lots, in which the pairs are made; each
step of the fit adds up what the lots' pairs say, so only sums reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystar.llm import hashing
from quaystar.llm.tables import in_fold, stored, table

#: Labelled texts in a lot, on average, and texts of the rarer mark in it, at least; if there
#: are too few of these, they are in several lots.
LOT_TEXTS = 20_000
LOT_RARER = 100
#: Opponents of each text of the smaller side; the larger side's texts take part in turn.
OPPONENTS = 8
ROUNDS = 30
PENALTY = 1e-3
#: The score of a text at the quantile.
CUT = 0.7

_CLASSES = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "mark": b".,;:'\"()-?",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "beyond": range(128, 256),
}
_LINES = np.zeros(256, bool)
_LINES[hashing.NEWLINE] = True


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of features for each text: shares of kinds of characters, lengths, and how
    much of its words, word shingles and lines are repetitions."""
    size = np.diff(offsets)
    columns = [np.log1p(size)]
    for members in _CLASSES.values():
        kind = np.zeros(256, bool)
        kind[list(members)] = True
        sums = np.concatenate([[0], np.cumsum(kind[data])])[offsets]
        columns.append(np.diff(sums) / np.maximum(size, 1))
    words, bounds = hashing.words(data, offsets)
    n = np.diff(bounds)
    again = np.zeros(len(words) + 1)
    np.cumsum(words[1:] == words[:-1], out=again[2:] if len(words) else again[:0])
    columns += [np.log1p(n), size / np.maximum(n, 1) / 10, (again[bounds[1:]] - again[np.minimum(bounds[:-1] + 1, bounds[1:])]) / np.maximum(n, 1)]
    for length in (1, hashing.SHINGLE_WORDS):
        columns.append(np.diff(hashing.shingles(words, bounds, length)[1]) / np.maximum(n - length + 1, 1))
    lines, at, _, _ = hashing.placed_words(data, offsets, _LINES)
    columns += [np.diff(hashing.shingles(lines, at, 1)[1]) / np.maximum(np.diff(at), 1), np.log1p(np.diff(at))]
    out = np.stack(columns, axis=1).astype(np.float64)
    return np.concatenate([out, out**2], axis=1)


@dataclass
class QualityModel:
    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def rank(self, rows: np.ndarray) -> np.ndarray:
        """Bradley-Terry strengths: the higher of two is the better text, with the
        probability that the logistic function gives for their difference."""
        return self.scaled(rows) @ self.weights

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.middle) / self.spread, -8, 8)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; ``CUT`` at the quantile."""
        return 1 / (1 + np.exp(-np.clip(self.rank(rows) - self.cut, -30, 30)) * (1 - CUT) / CUT)


def _dealt_out(marked: DataFrame) -> DataFrame:
    """The rows of (id, good) with their ``lot``; ``again`` tells further copies of a row."""
    n = {r.good: r["count"] for r in marked.groupBy((F.col("good") == 1).alias("good")).count().collect()}
    lots = math.ceil(sum(n.values()) / LOT_TEXTS) or 1
    rarer = min(n, key=n.get, default=True)
    copies = min(lots, math.ceil(LOT_RARER * lots / n[rarer])) if len(n) == 2 else 1
    times = F.when((F.col("good") == 1) == F.lit(rarer), copies).otherwise(1)
    rows = marked.select("id", "good", F.explode(F.sequence(F.lit(0), times - 1)).alias("copy"))
    return rows.select("id", "good", F.pmod(F.xxhash64("id", F.lit("lot")) + F.col("copy"), F.lit(lots)).alias("lot"), (F.col("copy") > 0).alias("again"))


def _pack_lot(key: tuple, rows: pa.Table) -> pa.Table:
    x = np.stack(rows.column("x").to_numpy())
    good, again = rows.column("good").to_numpy() == 1, rows.column("again").to_numpy()
    order = np.lexsort((*x.T, again, good))  # rows arrive in any order
    return pa.table({"lot": [key[0]], "good": [good[order].tobytes()], "again": [again[order].tobytes()], "x": [x[order].tobytes()]})


def _from_lots(lots: DataFrame, find: Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(lot, found): what ``find`` makes of each lot's number, features, marks and copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot, good, again, x in zip(*(batch.column(c).to_pylist() for c in ("lot", "good", "again", "x")), strict=True):
                good = np.frombuffer(good, bool)
                found = find(lot, np.frombuffer(x, np.float64).reshape(len(good), -1), good, np.frombuffer(again, bool))
                yield pa.RecordBatch.from_arrays([pa.array([lot]), pa.array([found])], ["lot", "found"])

    return lots.mapInArrow(run, "lot long, found array<double>")


def _total(lots: DataFrame, find: Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``find`` over all lots, always added in the same order."""
    found = _from_lots(lots, find).toArrow().sort_by("lot").column("found")
    return np.sum([np.asarray(x) for x in found.to_pylist()], axis=0)


def _pairs(lot: int, x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """How far the good text of each pair is ahead of the bad one, by feature. Every text of
    a lot with both kinds is in a pair."""
    random = np.random.Generator(np.random.PCG64(4 + lot))
    yes, no = random.permutation(np.flatnonzero(good)), random.permutation(np.flatnonzero(~good))
    if not len(yes) or not len(no):
        return x[:0]
    pairs = max(len(yes), len(no), OPPONENTS * min(len(yes), len(no)))
    return x[np.resize(yes, pairs)] - x[random.permutation(np.resize(no, pairs))]


def exact_quantile(values: DataFrame, share: float) -> float:
    """The quantile of the column ``value`` over all rows, between the two nearest values.

    Counts of narrow bins tell in which bins these are; only there values are sorted."""
    place = F.floor(F.col("value") * 1000)
    bins = values.groupBy(place.alias("bin")).count().toArrow().sort_by("bin")
    ends = np.cumsum(bins.column("count").to_numpy())
    rank = share * (ends[-1] - 1)
    ranks = np.array([math.floor(rank), math.ceil(rank)])
    at = np.searchsorted(ends, ranks, "right")
    near = values.where(place.isin(bins.column("bin").to_numpy()[at].tolist())).groupBy("value").count().toArrow().sort_by("value")
    # No value lies between the two bins, so ranks count on from the first one's start.
    start = ends[at[0]] - bins.column("count")[int(at[0])].as_py()
    low, high = near.column("value").to_numpy()[np.searchsorted(np.cumsum(near.column("count").to_numpy()), ranks - start, "right")]
    return float(low + (high - low) * (rank - ranks[0]))


def fit_ranking(lots: DataFrame, width: int) -> QualityModel:
    """Fit on lots of labelled texts with ``width`` features. With labels of one kind only
    there is nothing to rank, and every text is as good as that label says."""
    model = QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    if lots.isEmpty():
        return model
    n, n_good, *sums = _total(lots, lambda lot, x, good, again: np.concatenate([[(~again).sum(), (good & ~again).sum()], x[~again].sum(axis=0)]))
    model.middle = np.array(sums) / n
    model.spread = np.maximum(np.sqrt(_total(lots, lambda lot, x, good, again: ((x[~again] - model.middle) ** 2).sum(axis=0)) / n), 1e-9)
    if n_good in (0, n):
        model.cut = 0.0 if n_good else 5.0
        return model

    def slope_and_bend(lot: int, x: np.ndarray, good: np.ndarray, again: np.ndarray) -> np.ndarray:
        ahead = _pairs(lot, model.scaled(x), good)
        lost = 1 / (1 + np.exp(np.clip(ahead @ model.weights, -30, 30)))
        return np.concatenate([[len(ahead)], ahead.T @ lost, ((ahead * (lost * (1 - lost))[:, None]).T @ ahead).ravel()])

    for _ in range(ROUNDS):  # Newton's method
        found = _total(lots, slope_and_bend)
        slope = found[1 : width + 1] / found[0] - PENALTY * model.weights
        bend = found[width + 1 :].reshape(width, width) / found[0] + PENALTY * np.eye(width)
        step = np.linalg.solve(bend, slope)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break
    ranks = _from_lots(lots, lambda lot, x, good, again: model.rank(x[~again])).select(F.explode("found").alias("value"))
    model.cut = exact_quantile(ranks, 1 - n_good / n)
    return model


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for s in hashing.slices(batch.column("text"), hashing.SMALL_SLICE_BYTES):
            yield batch.slice(s.first, s.last - s.first), features(s.data, s.offsets)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """A model of the marks 1 and 0 in ``label_col``, fit on all labelled texts. Labels that
    are null or have no text are left out."""
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where("good is not null and id is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _with_features(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(found), pa.list_(pa.float64()))], ["id", "x"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    # Features are much smaller than texts, so they are found before rows move.
    found = texts.mapInArrow(run, T.StructType([texts.schema["id"], T.StructField("x", T.ArrayType(T.DoubleType()))]))
    lots = found.join(_dealt_out(marked), "id").groupBy("lot").applyInArrow(_pack_lot, "lot long, good binary, again binary, x binary")
    return fit_ranking(stored(lots, "labelled-texts"), features(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The quality of every whole text: (id column, ``score`` from 0 to 1, ``predicted``,
    1 from ``CUT`` on). A null text scores like an empty one. Repeated rows stay; other
    columns don't matter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _with_features(batches):
            score = shared.value.score(found)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score), pa.array((score >= CUT).astype(np.int32))], ["id", "score", "predicted"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, score double, predicted int").withColumnRenamed("id", id_col)


def keep_good_texts(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``CUT`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [shared.value.score(features(s.data, s.offsets)) >= CUT for s in hashing.slices(batch.column(place), hashing.SMALL_SLICE_BYTES)]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of all documents, learned from three quarters of the labels."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    out = score_quality(docs, train_quality_model(docs, labels.where(~in_fold("doc_id", 4, 2))))
    return out.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", "predicted")
