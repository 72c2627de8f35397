"""Prepares a corpus for training: from raw documents to token ids.

Each stage is a function of (spark, docs, folder): ``docs`` is what the stage before kept,
``folder`` holds the other tables as Parquet. All stages but the last return the columns
of ``documents``. ``run`` writes what each returns and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm import byte_bpe, contamination, line_dedup, near_duplicates, quality
from quaystar.llm.tables import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that a classifier, learned from ``labels``, rejects."""
    return quality.keep_good_texts(docs, quality.train_quality_model(docs, table(spark, folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that repeat an earlier one, and documents of which only white space is left."""
    rows = line_dedup.dedup_lines(docs)
    rows = rows.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x09-\x0D\x20]"))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*(new.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents with passages of ``benchmark``."""
    marked = contamination.find_passages(docs, table(spark, folder, "benchmark")).select("doc_id")
    return docs.join(marked, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return byte_bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
