"""Which documents hold passages of benchmark items, by winnowing.

A passage is a window of ten consecutive words of an item; an item with fewer words is
one window. Comparing all windows of a large corpus would move far too much, so
documents and items are first compared by fingerprints: of every six consecutive
five-word hashes the smallest is kept. Wherever ten words in a row are the same, so is
the smallest of their hashes; every shared window shares a fingerprint. Only documents
with a hit are then compared word by word, and their hits extended to whole windows.

All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm.tables import stored, table
from quaystar.operators.load import BROADCAST_KEYS_LIMIT, estimated_bytes

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: Runs of anything but digits, letters and characters beyond ASCII.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str | Column) -> Column:
    """The words of a text as written; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def _folded(text: str) -> Column:
    """The text in lower case, for fingerprints. This is faster than to replace A-Z and
    makes more words equal; the word by word comparison settles it. What a capital sigma
    becomes would depend on the next word, so it goes first."""
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def _fingerprints(words: str) -> Column:
    """The smallest hash of each window of k-grams, for texts of at least a window."""
    k, width = GRAM_WORDS, WINDOW_WORDS - GRAM_WORDS + 1
    place = lambda n: F.sequence(F.lit(0), n)
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    grams = lambda h: F.transform(place(F.size(h) - k), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(k)]))
    least = lambda g: F.transform(place(F.size(g) - width), lambda i: F.least(*[F.get(g, i + j) for j in range(width)]))
    through = lambda value, f: F.get(F.transform(F.array(value), f), F.lit(0))
    kept = through(through(hashes, grams), lambda g: F.array_distinct(least(g)))
    return F.when(F.size(words) >= WINDOW_WORDS, kept)


def _windows(rows: DataFrame, size: Column) -> DataFrame:
    """Replaces ``words`` by a row for each window of ``size`` words: its first place, its
    size and its text."""
    rows = rows.withColumn("size", size).where("size > 0 and size(words) >= size")
    rows = rows.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    return rows.withColumn("window", F.concat_ws(" ", F.slice("words", F.col("at"), F.col("size")))).drop("words")


def _marked(docs: DataFrame, items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row for each document with ``counted`` true and its number of words, and rows
    with ``marked`` true for those that share a fingerprint with an item."""
    marks = items.select(words_of(_folded(text_col)).alias("words")).select(F.explode(_fingerprints("words")).alias("mark")).distinct()
    words = docs.select(F.col(id_col).alias("doc"), words_of(_folded(text_col)).alias("words"))
    rows = words.select("doc", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(_fingerprints("words")).alias("at", "mark"))
    rows = rows.join(marks.withColumn("marked", F.lit(True)), "mark", "left")
    rows = rows.select("doc", "n_words", (F.coalesce("at", F.lit(0)) == 0).alias("counted"), F.coalesce("marked", F.lit(False)).alias("marked"))
    return stored(rows.where("counted or marked"), "marked-documents")


def _passages(docs: DataFrame, items: DataFrame, marked: DataFrame, id_col: str, text_col: str, item_col: str) -> DataFrame:
    exact = lambda text: words_of(F.translate(text, _UPPER, _LOWER))
    item_words = items.select(F.col(item_col).cast("string").alias("item"), exact(text_col).alias("words"))
    short_sizes = [row.n for row in item_words.select(F.size("words").alias("n")).where(f"n between 1 and {WINDOW_WORDS - 1}").distinct().collect()]
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    hit = marked.where("marked").select("doc")
    if short_sizes:
        # Too short for fingerprints: documents with the item's longest word are compared.
        longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w), w.alias("word"))))["word"]
        rare = item_words.where(F.size("words").between(1, WINDOW_WORDS - 1)).select(longest.alias("word")).distinct()
        seen = texts.select("doc", F.explode(F.array_distinct(exact("text"))).alias("word"))
        hit = hit.unionByName(seen.join(rare, "word").select("doc"))

    # The ids of the few hits are stored for themselves, so that their size is known: texts
    # are filtered where they are read, and only beyond that size shuffled to be joined.
    hit = stored(hit.distinct(), "documents-with-hits")
    hit = F.broadcast(hit) if estimated_bytes(hit) <= BROADCAST_KEYS_LIMIT else hit
    found = texts.join(hit, "doc", "left_semi").select("doc", exact("text").alias("words"))
    sizes = F.explode(F.array(*map(F.lit, [WINDOW_WORDS, *short_sizes])))
    windows = _windows(item_words, F.least(F.size("words"), F.lit(WINDOW_WORDS))).select("item", "size", "window").distinct()
    return _windows(found, sizes).join(windows, ["size", "window"]).select(F.col("doc").alias(id_col), "at", "size", "item").distinct()


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Where documents hold windows of items: distinct (id column, ``at``, ``size``,
    ``item``), with the place of the first word from 1 on, the number of words and the
    item's id as text.

    Words are those of the whole text with A-Z in lower case. Null and empty texts hold
    nothing and are held by none. Rows with one id count as one document.
    """
    return _passages(docs, items, _marked(docs, items, id_col, text_col), id_col, text_col, item_col)


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """How much of each document lies in passages of items: (id column, ``n_words``,
    ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated``).

    ``items_sha256`` is that of the items' ids, sorted as text and joined by commas; a
    document without hits has that of the empty text. Other columns don't matter.
    """
    marked = _marked(docs, items, id_col, text_col)
    passages = stored(_passages(docs, items, marked, id_col, text_col, item_col), "passages")
    places = passages.select(id_col, "at", "size").distinct().select(id_col, F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("place"))
    hit = places.distinct().groupBy(id_col).agg(F.count(F.lit(1)).alias("n_hit"))
    held = passages.select(id_col, "item").distinct().groupBy(id_col).agg(F.array_sort(F.collect_list("item")).alias("items"))
    rows = marked.where("counted").select(F.col("doc").alias(id_col), "n_words").join(hit.join(held, id_col), id_col, "left")
    items_ = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.select(id_col, "n_words", n_hit.alias("n_hit"), F.size(items_).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", items_).cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark."""
    return contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
