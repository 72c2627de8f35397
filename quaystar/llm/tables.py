"""Reading source tables and cutting lineage with written ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.session import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared working folder and read back, so that a lost
    executor costs a reread instead of the work up to here."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(id_col: str, folds: int, fold: int) -> F.Column:
    """Whether the CRC-32 of the id, as text, has the remainder ``fold``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def at_most(df: DataFrame, rows: int, id_col: str, per: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` at most (for each value of ``per``), chosen by a hash
    of the id, so that the choice is the same on each run."""
    share = (F.xxhash64(F.col(id_col), F.lit("sample")).bitwiseAND(F.lit(2**53 - 1))) / float(2**53)
    if per is None:
        return df.where(share < rows / max(1, df.count()))
    kept = F.lit(False)
    for value, n in df.where(F.col(per).isNotNull()).groupBy(per).count().collect():
        kept = kept | ((F.col(per) == value) & (share < rows / n))
    return df.where(kept)
