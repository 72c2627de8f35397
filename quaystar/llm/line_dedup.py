"""Removes lines that repeat, exactly or nearly, across and inside documents.

Lines are compared as sets of word shingles by their Jaccard similarity; of two that
reach the threshold the later goes. The join is exact:

1. Lines with equal sets are one line with several places.
2. Two similar lines share some of the first tokens of each, in any one order. A first
   pass by an arbitrary order, over all lines, leaves those that share enough.
3. The tokens of these are ordered by rarity. Lines that share a token of their rare
   prefixes are compared if their lengths and the token's positions still allow the
   similarity, first with the most copied line of the token, then, if that doesn't
   settle it, with the earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quaystar.llm import hashing
from quaystar.llm.sharing import shared_tokens
from quaystar.llm.tables import stored, table

SIMILARITY_PERCENT = 80
#: The filter for lines that the first pass leaves has 32 to 64 bits for each, so that it
#: lets through few others. It stops growing at 256 MB, from where on it lets through more.
BITS_PER_LINE, LEAST_BITS, MOST_BITS = 32, 1 << 20, 1 << 31


def _lines(s: hashing.Slice, shingle_words: int) -> tuple[np.ndarray, ...]:
    """For each line with a word its text's index, its number in the text, its digest, and
    the bounds of its tokens; and the tokens."""
    ends = np.flatnonzero(s.data == hashing.NEWLINE) + 1
    offsets = np.union1d(s.offsets, ends)
    words, bounds = hashing.words(s.data, offsets)
    text = np.searchsorted(s.offsets, offsets[:-1], "right") - 1
    # A text's first line starts with the text; texts before it may be empty.
    number = np.arange(len(text)) - np.searchsorted(text, text)
    tokens, at = hashing.shingles(words, bounds, shingle_words)
    digest = hashing.digests(tokens, at)
    keep = np.diff(bounds) > 0
    size = np.diff(at)[keep]
    return text[keep], number[keep], digest[keep], np.concatenate([[0], np.cumsum(size)]), tokens[hashing.ranges(at[:-1][keep], size)]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _need(n: np.ndarray, percent: int) -> np.ndarray:
    """Tokens that a set of ``n`` shares with any set similar to it, at least."""
    return -(-n * percent // 100)


def _in_common(n):
    """How many tokens the first pass looks for in lines of ``n``.

    Of two similar sets, the k smallest common tokens are among the first n - need + k of
    either. With k by the smaller set, that holds for both.
    """
    return n // 20 + 1


def _by_text(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per text the number of its lines; and numbers, digests and set sizes of those to
    compare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in hashing.slices(batch.column("text"), hashing.SMALL_SLICE_BYTES):
                text, number, digest, at, _ = _lines(s, shingle_words)
                per_text = np.searchsorted(text, np.arange(s.last - s.first + 1))
                breaks = np.concatenate([[0], np.cumsum(s.data == hashing.NEWLINE)])[s.offsets]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[s.first : s.last] for c in ("id", "version")), pa.array(np.diff(breaks) + 1), *(_lists(x, per_text) for x in (number.astype(np.int32), digest, np.diff(at)))],
                    ["id", "version", "n_lines", "line", "digest", "n"],
                )

    return docs.mapInArrow(run, "id long, version long, n_lines long, line array<int>, digest array<long>, n array<long>")


def _first_tokens(percent: int, shingle_words: int):
    def sets(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for s in hashing.slices(batch.column("text"), hashing.SMALL_SLICE_BYTES):
            _, _, digest, at, tokens = _lines(s, shingle_words)
            n = np.diff(at)
            first = n - _need(n, percent) + _in_common(n)
            yield digest, tokens[hashing.ranges(at[:-1], first)], np.concatenate([[0], np.cumsum(first)])

    return sets


def _filter_of(digests: DataFrame) -> np.ndarray:
    """Bits that are set for each of the digests, and for few others."""
    size = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_LINE * digests.count()).bit_length()))
    # Spark's bitmaps count from 1.
    bit = digests.select((F.col("digest").bitwiseAND(F.lit(size - 1)) + 1).alias("bit"))
    found = bit.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    width = 1 << 15
    bits = np.zeros(size // 8, np.uint8)
    for row in found.toLocalIterator():
        start = (row.bucket - 1) * width // 8
        bits[start : start + len(row.bits)] = np.frombuffer(bytes(row.bits), np.uint8)
    return bits


def _line_sets(docs: DataFrame, bits: np.ndarray, shingle_words: int) -> DataFrame:
    """Digest and tokens of the lines that the filter lets through."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in hashing.slices(batch.column("text"), hashing.SMALL_SLICE_BYTES):
                _, _, digest, at, tokens = _lines(s, shingle_words)
                bit = digest & (8 * len(shared.value) - 1)
                kept = np.flatnonzero(shared.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                kept = kept[np.unique(digest[kept], return_index=True)[1]]
                n = np.diff(at)[kept]
                yield pa.RecordBatch.from_arrays([pa.array(digest[kept]), _lists(tokens[hashing.ranges(at[:-1][kept], n)].view(np.int64), np.concatenate([[0], np.cumsum(n)]))], ["digest", "tokens"])

    return docs.select("text").mapInArrow(run, "digest long, tokens array<long>")


def _to_compare(later: DataFrame, earlier: DataFrame, percent: int) -> DataFrame:
    """Lines of ``later`` and earlier ones that share a token of both prefixes and may be
    similar: (digest, n, other_digest, other_n)."""
    other = earlier.select("token", *(F.col(c).alias(f"other_{c}") for c in ("digest", "n", "place", "held", "at")))
    least = F.ceil((F.col("n") + F.col("other_n")) * percent / (100 + percent))
    length = 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")
    # At best all tokens up to this one are in both, but for those that one line alone
    # holds, and all after it. Edits of one line that differ too much to be similar mostly
    # have such tokens, so that they are not compared with one another.
    position = F.least("held", "other_held") + F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place")) >= least
    return later.join(other, "token").where((F.col("other_at") < F.col("at")) & length & position).select("digest", "n", "other_digest", "other_n").distinct()


def _pairs(later: DataFrame, earlier: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Digests of ``later`` that are similar to an earlier line with which they share a
    token of both prefixes."""
    pairs = _to_compare(later, earlier, percent)
    a, b = sets.select("digest", "tokens"), sets.select(F.col("digest").alias("other_digest"), F.col("tokens").alias("other_tokens"))
    common = F.size(F.array_intersect("tokens", "other_tokens"))
    return pairs.join(a, "digest").join(b, "other_digest").where(100 * common >= percent * (F.col("n") + F.col("other_n") - common)).select("digest").distinct()


def _near_copies(sets: DataFrame, percent: int) -> DataFrame:
    """Digests of the lines in (digest, tokens, at, copies) that an earlier one is similar to."""
    tokens = sets.select("digest", F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    held = tokens.join(common, "token").groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("lines", "token"))).alias("open"))
    held = held.join(sets.select("digest", "n", "at", "copies"), "digest").where(100 * F.size("open") >= percent * F.col("n"))
    # Tokens of one line only come first and match nothing; the rest follow by rarity.
    alone = F.col("n") - F.size("open")
    prefix = held.select("digest", "n", "at", "copies", alone.alias("alone"), F.posexplode("open").alias("k", "x")).select("digest", "n", "at", "copies", (F.col("alone") + F.col("k") + 1).alias("place"), (F.col("k") + 1).alias("held"), F.col("x")["token"].alias("token"))
    prefix = stored(prefix.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1), "line-prefixes")

    most = prefix.groupBy("token").agg(F.max_by(F.struct("digest", "n", "place", "held", "at"), F.struct("copies", "digest")).alias("x")).select("token", "x.*")
    settled = stored(_pairs(prefix, most, sets, percent), "settled-lines")
    return settled.unionByName(_pairs(prefix.join(settled, "digest", "left_anti"), prefix, sets, percent))


def repeated_lines(docs: DataFrame, percent: int = SIMILARITY_PERCENT, shingle_words: int = hashing.SHINGLE_WORDS) -> DataFrame:
    """For each row of (id, version, text) the number of its lines and those to remove:
    (id, version, n_lines, lines), by number from 0 on; null if there are none."""
    texts = stored(_by_text(docs, shingle_words), "lines")
    lines = texts.select("id", "version", F.explode(F.arrays_zip("line", "digest", "n")).alias("x")).select("id", "version", "x.*")
    at = F.struct("id", "version", "line")
    firsts = stored(lines.groupBy("digest").agg(F.min("n").alias("n"), F.min(at).alias("at"), F.count(F.lit(1)).alias("copies")), "distinct-lines")

    total = firsts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] * (100 - percent) // 100
    shared = shared_tokens(docs.select("text"), _first_tokens(percent, shingle_words), total).groupBy(F.col("item").alias("digest")).agg(F.count(F.lit(1)).alias("common"))
    enough = F.floor(F.ceil(F.col("n") * percent / 100) / 20) + 1
    candidates = stored(shared.join(firsts, "digest").where(F.col("common") >= enough), "similar-lines").drop("common")
    sets = _line_sets(docs, _filter_of(candidates), shingle_words).join(candidates, "digest")
    sets = stored(sets.dropDuplicates(["digest"]), "line-sets")
    near = _near_copies(sets, percent).withColumn("near", F.lit(True))

    gone = firsts.join(near, "digest", "left").where("near or copies > 1").select("digest", F.col("at").alias("first_at"), "near")
    gone = lines.join(gone, "digest").where(F.col("near").isNotNull() | (at != F.col("first_at")))
    gone = gone.groupBy(_key()).agg(F.array_sort(F.collect_set("line")).alias("lines"))
    return texts.withColumn("key", _key()).join(gone, "key", "left").select("id", "version", "n_lines", "lines")


def _key() -> Column:
    """Id and version in a form in which null equals null."""
    return F.struct(F.coalesce("id", F.lit(0)), F.col("id").isNull(), F.coalesce("version", F.lit(0))).alias("key")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, by order of id and line.

    Returns (id column, text column, ``n_lines`` before, ``n_removed``, ``others``), where
    ``others`` is a struct of all other columns of ``docs``. Lines end at U+000A; a line
    without words stays, and one of fewer than five goes if an earlier line has the same
    words in the same order. A null text stays null and has no lines. Rows with the same
    id and text count as one text, and keep the same lines; rows without an id come first.
    """
    others = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"), others.alias("others"))
    gone = repeated_lines(rows.select("id", "version", "text"), percent)
    gone = gone.where("lines is not null").select(_key(), "lines").dropDuplicates(["key"])
    rows = rows.withColumn("key", _key()).join(gone, "key", "left").select("id", "text", "others", "lines")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("lines").to_pylist(), strict=True):
                counts.append(0 if text is None else text.count("\n") + 1)
                removed.append(len(gone or ()))
                if gone:
                    gone = set(gone)
                    text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), batch.column("others")], ["id", "text", "n_lines", "n_removed", "others"])

    schema = StructType([StructField("id", LongType()), StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_removed", LongType()), rows.schema["others"]])
    return rows.mapInArrow(cut, schema).withColumnsRenamed({"id": id_col, "text": text_col})


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The texts of all documents without the lines that repeat an earlier one of any
    document; with how many lines each had, and how many went."""
    return dedup_lines(table(spark, source_dir, "documents").select("doc_id", "text")).drop("others")
