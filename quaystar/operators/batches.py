"""Batches are the rows sharing one response timestamp (one poll)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_batches(df: DataFrame, ts: str = "ResponseTimestamp", nulls_first: bool = False) -> DataFrame:
    """One row per distinct timestamp (NULL is one value) with its row count and its
    dense rank, newest first.

    Rows are counted with a partial aggregation first; only the per-poll counts, one
    row per poll, meet in the single-partition window.
    """
    counts = df.groupBy(ts).agg(F.count(F.lit(1)).alias("n_rows"))
    order = F.col(ts).desc_nulls_first() if nulls_first else F.col(ts).desc_nulls_last()
    return counts.withColumn("batch_rank", F.dense_rank().over(Window.orderBy(order)).cast("int"))


def newest_timestamp(df: DataFrame, ts: str = "ResponseTimestamp"):
    """Greatest non-NULL timestamp, as a Python value (one scalar to the driver)."""
    return df.agg(F.max(ts)).first()[0]


def latest_batch(df: DataFrame, ts: str = "ResponseTimestamp", nulls_first: bool = False) -> DataFrame:
    """Every row of the newest batch of the whole table (top 1 with ties).

    The newest value is fetched as a scalar and applied as a literal, so the filter
    is pushed into the Parquet scan and no data row is shuffled. With
    ``nulls_first`` a NULL timestamp outranks every value, as under a ``DESC`` sort
    that places NULLs first.
    """
    if nulls_first and df.where(F.col(ts).isNull()).limit(1).count():
        return df.where(F.col(ts).isNull())
    newest = newest_timestamp(df, ts)
    if newest is None:
        return df.where(F.lit(False))
    return df.where(F.col(ts) == typed_literal(newest, dict(df.dtypes)[ts]))


def typed_literal(value, sql_type: str):
    """A literal of the column's own type; timestamps go through their text form so a
    wall-clock value is never shifted by the session or Python time zone."""
    return F.lit(str(value)).cast(sql_type) if "timestamp" in sql_type else F.lit(value).cast(sql_type)
