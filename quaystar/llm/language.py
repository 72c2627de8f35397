"""Language of a text, word first: known words by their frequency in each language,
unknown ones by shorter and shorter character n-grams.

Each word of a text votes with its log probability in every language. A word seen in
training has one by its frequency. For another word the longest n-grams of which any was
seen in training vote: four characters, then three, two and one. N-grams at the start or
end of a word count apart from those inside. Words are runs of ASCII letters and non-ASCII
characters, A-Z in lower case.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm import hashing
from quaystar.llm.tables import at_most, in_fold, table

#: Texts of each language that the model is fit on, at most.
TRAINING_ROWS = 3_000
#: Occurrences that make a word known.
KNOWN_FROM = 3
LONGEST = 4
SMOOTHING = 0.1
UNDETERMINED = "und"
_SEPARATES = np.ones(256, bool)
_SEPARATES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LETTER = regex.compile(r"\p{L}")
_AT_START, _AT_END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _ngrams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words' n-grams of characters, and the word that each belongs to."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    a, b = np.searchsorted(first, starts), np.searchsorted(first, ends)
    count = np.maximum(b - a - n + 1, 0)
    word = np.repeat(np.arange(len(starts)), count)
    at = hashing.ranges(a, count)
    after = np.append(first, len(data))[at + n]
    found = hashing.spans(data, first[at], after)
    found ^= np.where(first[at] == starts[word], _AT_START, np.uint64(0)) ^ np.where(after == ends[word], _AT_END, np.uint64(0))
    return found, word


class LanguageModel:
    """Log probabilities of words and n-grams in each language. ``levels`` has, for words
    and then for n-grams of each length, their hashes and counts by language."""

    def __init__(self, languages: list[str], levels: list[tuple[np.ndarray, np.ndarray]]):
        self.languages = languages
        self._levels = []
        for hashes, counts in levels:
            known = hashing.HashRows()
            known.add(hashes)
            self._levels.append((known, np.log((counts + SMOOTHING) / (counts.sum(axis=0) + SMOOTHING * (len(counts) + 1))).astype(np.float32)))

    def _vote(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        rows = self._levels[0][0].find(hashes)
        votes = np.zeros((len(hashes), len(self.languages)), np.float32)
        votes[rows >= 0] = self._levels[0][1][rows[rows >= 0]]
        unknown = np.flatnonzero(rows < 0)
        for n in range(LONGEST, 0, -1):
            if not len(unknown):
                break
            known, logs = self._levels[n]
            grams, word = _ngrams(data, starts[unknown], ends[unknown], n)
            rows = known.find(grams)
            word, rows = word[rows >= 0], rows[rows >= 0]
            found = np.bincount(word, minlength=len(unknown))
            for k in range(len(self.languages)):
                votes[unknown, k] = np.bincount(word, logs[rows, k], len(unknown)) / np.maximum(found, 1)
            unknown = unknown[found == 0]
        return votes

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text the index of its language, and that language's probability."""
        hashes, bounds, starts, ends = hashing.placed_words(data, offsets, _SEPARATES)
        sums = np.zeros((len(hashes) + 1, len(self.languages)))
        np.cumsum(self._vote(data, hashes, starts, ends), axis=0, dtype=np.float64, out=sums[1:])
        total = sums[bounds[1:]] - sums[bounds[:-1]]
        shares = np.exp(total - total.max(axis=1, keepdims=True))
        best = total.argmax(axis=1)
        return best, 1 / shares.sum(axis=1)


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """A model of the languages in ``lang_col``, fit on at most about ``rows`` texts of
    each. Rows without a language or a text are left out; without any row there is no
    model."""
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = at_most(sample.where("text is not null"), rows, "id", "lang").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in set(batch.column("lang").to_pylist()):
                for s in hashing.slices(batch.filter(pa.compute.equal(batch.column("lang"), lang)).column("text")):
                    hashes, _, starts, ends = hashing.placed_words(s.data, s.offsets, _SEPARATES)
                    for level in range(LONGEST + 1):
                        got = hashes if level == 0 else _ngrams(s.data, starts, ends, level)[0]
                        got, n = np.unique(got, return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(got), pa.string()), pa.array(np.full(len(got), level, np.int32)), pa.array(got.view(np.int64)), pa.array(n)], ["lang", "level", "hash", "n"])

    counts = sample.mapInArrow(count, "lang string, level int, hash long, n long").groupBy("level", "hash", "lang").agg(F.sum("n").alias("n"))
    known = counts.groupBy("level", "hash").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"), F.sum("n").alias("n"))
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    if not languages:
        return None
    columns = [F.coalesce(F.col("by_lang")[lang], F.lit(0)).alias(f"n{k}") for k, lang in enumerate(languages)]
    got = known.where(F.col("n") >= KNOWN_FROM).select("level", "hash", *columns).toArrow()
    level, hashes = got.column("level").to_numpy(), got.column("hash").to_numpy().view(np.uint64)
    table_ = np.stack([got.column(f"n{k}").to_numpy() for k in range(len(languages))], axis=1)
    return LanguageModel(languages, [(hashes[level == k], table_[level == k]) for k in range(LONGEST + 1)])


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: (id column, ``lang_pred``, ``score``).

    ``score`` is the language's probability among those of the model. A null text and one
    without a letter get ``und`` and 0, as does every text if there is no model. Repeated
    rows stay; other columns don't matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(shared.value)
        for batch in batches:
            for s in hashing.slices(batch.column("text")):
                texts = batch.column("text")[s.first : s.last]
                letters = np.concatenate([[0], np.cumsum(~_SEPARATES[s.data] & (s.data < 128))])[s.offsets]
                sure = letters[1:] > letters[:-1]
                for k in np.flatnonzero(~sure & (np.diff(s.offsets) > 0)).tolist():
                    sure[k] = bool(_LETTER.search(texts[k].as_py()))
                best, score = model.predict(s.data, s.offsets) if model else (np.zeros(len(texts), int), np.zeros(len(texts)))
                names = pa.array(model.languages if model else [UNDETERMINED]).take(pa.array(best))
                sure &= model is not None
                yield pa.RecordBatch.from_arrays([batch.column("id")[s.first : s.last], pa.compute.if_else(pa.array(sure), names, UNDETERMINED), pa.array(np.where(sure, score, 0.0))], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of all documents, learned from four fifths of those that name one."""
    docs = table(spark, source_dir, "documents")
    model = train_language_model(docs.where(~in_fold("doc_id", 5, 0)))
    out = identify_languages(docs, model)
    return out.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
