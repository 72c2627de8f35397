"""Training files of token ids: encoded documents in id order, in a compact byte code.

Ids are first replaced by their rank in the corpus, most frequent first, so most take
one byte. A rank is stored in its 1 to 4 significant bytes; a separate control byte
holds the sizes of four ranks. Both streams are decoded without loops: the control bytes
select rows of a table that says which bytes of each 32-bit number are present.

Files are Parquet tables with a row for each document, in ascending order of its id:

    id         long     the document
    part       int      range of ids that the row belongs to; ranges are in order too
    start      long     ids before this document in its part
    n          long     ids of the document, with the end id
    control    binary   sizes of the ranks, four to a byte, the last byte filled up
    data       binary   the ranks' bytes, least significant first

``parts`` beside them has the ids before each part, ``ranks`` the id of each rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.llm import hashing
from quaystar.llm.tables import table
from quaystar.session import run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Words that a task remembers before it starts afresh; only speed depends on it.
MEMORY_WORDS = 3_000_000
#: For each control byte, which bytes of its four 32-bit numbers are present.
_PRESENT = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]
CODED = "id long, n long, control binary, data binary"


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])


def _bytes_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8)


def pack(numbers: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes of several lists of unsigned 32-bit numbers."""
    counts = np.diff(bounds)
    padded = -(-counts // 4) * 4
    ends = np.concatenate([[0], np.cumsum(padded)])
    all_ = np.zeros(ends[-1], "<u4")
    all_[hashing.ranges(ends[:-1], counts)] = numbers
    sizes = (all_ > 0xFF).astype(np.uint8) + (all_ > 0xFFFF) + (all_ > 0xFFFFFF)
    control = (sizes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = all_.view(np.uint8).reshape(-1, 4)[_PRESENT[control].reshape(-1, 4)]
    at = np.concatenate([[0], np.cumsum(sizes + np.int64(1))])
    return _binary(control, ends // 4), _binary(data, at[ends])


def unpack(counts: np.ndarray, control: pa.Array, data: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of several lists, and the bounds of the lists in them."""
    present = _PRESENT[_bytes_of(control)].reshape(-1, 4)
    numbers = np.zeros(present.shape, np.uint8)
    numbers[present] = _bytes_of(data)
    padded = -(-counts // 4) * 4
    return numbers.view("<u4").ravel()[hashing.ranges(np.cumsum(padded) - padded, counts)], np.concatenate([[0], np.cumsum(counts)])


class WordEncoder:
    """Token ids of whole texts by a tokenizer that drops white space before it looks for
    tokens, and lower-cases: each distinct word is then encoded once, by itself."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self._known = hashing.HashRows()
        self._ids, self._starts, self._lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        ids = [x.ids for x in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.int32, lengths.sum())])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts between ``offsets``, and the bounds of each text in them."""
        if len(self._known) > MEMORY_WORDS:
            self._forget()
        hashes, bounds, starts, ends = hashing.placed_words(data, offsets)
        rows = self._known.find(hashes)
        unknown = np.flatnonzero(rows < 0)
        if len(unknown):
            new, first = np.unique(hashes[unknown], return_index=True)
            raw, first = data.tobytes(), unknown[first]
            self._known.add(new)
            self._learn([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
            rows[unknown] = self._known.find(hashes[unknown])
        lengths = self._lengths[rows]
        return self._ids[hashing.ranges(self._starts[rows], lengths)], np.concatenate([[0], np.cumsum(lengths)])[bounds]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _encode(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition.value)
        for batch in batches:
            for s in hashing.slices(batch.column("text")):
                ids, bounds = encode(s.data, s.offsets)
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays([batch.column("id")[s.first : s.last], pa.array(np.diff(bounds)), *pack(ids, bounds)], ["id", "n", "control", "data"])

    return docs.mapInArrow(run, CODED)


def _frequencies(coded: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            new = np.bincount(unpack(batch.column("n").to_numpy(), batch.column("control"), batch.column("data"))[0], minlength=len(total))
            new[: len(total)] += total
            total = new
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["token", "n"])

    return coded.select("n", "control", "data").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, close it with ``end_id``, and write the ids to the new
    folder ``path``. A null text has only the end id. Rows with one id stay separate,
    rows without an id come first; other columns are not stored."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    _encode(docs, tokenizer_path, end_id).write.parquet(f"{path}/encoded")
    coded = spark.read.schema(CODED).parquet(f"{path}/encoded")

    # One row for each id of the vocabulary at most.
    by_rank = [row.token for row in _frequencies(coded).orderBy(F.desc("n"), "token").collect()]
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    spark.createDataFrame(list(enumerate(by_rank)), "rank long, token long").write.parquet(f"{path}/ranks")
    shared = spark.sparkContext.broadcast(ranks)

    def by_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            n = batch.column("n").to_numpy()
            ids, bounds = unpack(n, batch.column("control"), batch.column("data"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.full(len(n), part, np.int32)), pa.array(start + bounds[:-1]), batch.column("n"), *pack(shared.value[ids], bounds)], ["id", "part", "start", "n", "control", "data"])
            start += int(bounds[-1])

    ordered = coded.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(by_frequency, "id long, part int, start long, n long, control binary, data binary").write.parquet(f"{path}/ids")
    # A row for each part, so one window over all of them is small.
    parts = spark.read.parquet(f"{path}/ids").groupBy("part").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts.select("part", F.coalesce(before, F.lit(0)).alias("before")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, make=None, schema: str = "ids array<long>") -> DataFrame:
    """The documents of a folder of token files: (id, start, n_tokens, ids), where
    ``start`` counts the ids of all documents before it. ``make`` may replace the ids:
    it gets those of many documents and their bounds, and returns columns of ``schema``."""
    ranks = np.array([row.token for row in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], np.uint32)
    shared = spark.sparkContext.broadcast(ranks)
    make = make or (lambda ids, bounds: [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int64)))])
    names = ["id", "part", "start", "n", *(x.split()[0] for x in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, bounds = unpack(batch.column("n").to_numpy(), batch.column("control"), batch.column("data"))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *make(shared.value[numbers], bounds)], names)

    rows = spark.read.parquet(f"{path}/ids").select("id", "part", "start", "n", "control", "data")
    rows = rows.mapInArrow(run, f"id long, part int, start long, n long, {schema}").join(spark.read.parquet(f"{path}/parts"), "part")
    return rows.select("id", (F.col("before") + F.col("start")).alias("start"), F.col("n").alias("n_tokens"), *names[4:])


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token files of all documents, written and read back: per document where its ids
    start, how many it has, and their CRC-32 as little-endian unsigned 32-bit integers."""
    path = run_dir(spark, "token-files")
    write_token_files(table(spark, source_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))

    def crc(ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        return [pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64())]

    return read_token_files(spark, path, crc, "ids_crc32 long").withColumnRenamed("id", "doc_id")
