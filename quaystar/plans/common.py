"""Helpers shared by the registered jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaystar.session import run_dir
from quaystar.sources.inputs import read_source
from quaystar.sources.warehouse import Warehouse

BRONZE_TABLES = ("raw_calls", "raw_lines", "raw_stops")


def seeded_warehouse(spark: SparkSession, source_dir: str, label: str, root: str | None = None) -> Warehouse:
    """Tables whose bronze starts as the stored tables in ``source_dir``: those standing
    under ``root``, or a fresh folder with empty silver and gold."""
    seeds = {t: read_source(spark, source_dir, t) for t in BRONZE_TABLES}
    return Warehouse(spark, root or run_dir(spark, label), seeds)


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows, written once to the shared working folder and read back."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
