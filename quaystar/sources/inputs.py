"""Scans of saved feed responses and of stored bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar import specs


RESPONSE_TABLES = ("timetable_responses", "line_responses", "stop_responses")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema (no inference).

    Saved responses are few rows of large text that is expensive to parse; when the
    scan yields fewer splits than the cluster has cores, the rows are spread over the
    cores first. With many files (the usual case at scale) the scan is left alone.
    """
    df = spark.read.schema(specs.SOURCES[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    if name in RESPONSE_TABLES:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the default parallelism if the input has fewer
    partitions than that; otherwise return the input unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_payload_files(spark: SparkSession, path: str, start_id: int = 0) -> DataFrame:
    """Saved responses kept as one JSON file each (the landing folder of a poller).

    Each file becomes one row shaped like the saved-responses tables: the file path,
    its modification time as ``fetched_at``, and the whole text as ``body``.
    ``response_id`` is derived from the path so that it is stable across reruns.
    """
    df = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
    return df.select(
        (F.lit(start_id) + F.abs(F.xxhash64("source_path"))).alias("response_id"),
        "fetched_at",
        F.lit(None).cast("int").alias("http_status"),
        "source_path",
        "body",
    )
