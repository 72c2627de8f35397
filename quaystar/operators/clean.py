"""Filters, de-duplication and first or last row per key, as DataFrame -> DataFrame steps.

De-duplication and keep-last are written as aggregations (``min``/``max_by`` of a
struct) rather than windows: Spark aggregates them partially on the map side, so a key
holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_flag(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose flag is true; false and NULL both go."""
    return df.where(F.col(column) == F.lit(True))


def is_complete(df: DataFrame, columns: list[str]) -> Column:
    """True when none of ``columns`` is NULL (or NaN for floating columns)."""
    types = dict(df.dtypes)
    conds = []
    for c in columns:
        cond = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
        conds.append(cond)
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a missing value (NULL or NaN) in any of ``columns`` (default all)."""
    return df.where(is_complete(df, columns or df.columns))


def distinct_rows(df: DataFrame, order: str | None = None) -> DataFrame:
    """Remove exact duplicates (NULL equals NULL).

    With ``order``, rows equal in every other column collapse to one that keeps the
    smallest ``order`` value - the position of its first occurrence.
    """
    if order is None:
        return df.distinct()
    others = [c for c in df.columns if c != order]
    return df.groupBy(*others).agg(F.min(order).alias(order)).select(*df.columns)


def first_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the smallest ``order`` for each key value (NULL keys group together)."""
    order = [c for c in order if c not in key]
    rest = [c for c in df.columns if c not in key and c not in order]
    if not order + rest:
        return df.select(*key).distinct()
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_w")
    out = df.groupBy(*key).agg(packed)
    return out.select(*key, *[F.col(f"_w.{c}").alias(c) for c in order + rest]).select(*df.columns)


def last_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` for each key value."""
    order = [c for c in order if c not in key]
    rest = [c for c in df.columns if c not in key and c not in order]
    if not order + rest:
        return df.select(*key).distinct()
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_w")
    out = df.groupBy(*key).agg(packed)
    return out.select(*key, *[F.col(f"_w.{c}").alias(c) for c in order + rest]).select(*df.columns)
