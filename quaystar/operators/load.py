"""Load semantics on DataFrames: insert-if-new, upsert, stable ids, dimension matching.

These are pure functions from the batch and the current target to the rows to write;
:class:`quaystar.sources.Warehouse` stages, checks and commits them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystar.operators.clean import first_per_key, last_per_key
from quaystar.sources.warehouse import check_unique

# Dimension key sets whose estimated size is at most this many bytes are broadcast;
# larger ones are joined by shuffle (with adaptive skew handling), so a broadcast
# never grows with the data.
BROADCAST_KEYS_LIMIT = 64 * 1024 * 1024


def complete_key(key: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])


def insert_ignore(
    target: DataFrame,
    batch: DataFrame,
    key: list[str],
    order: list[str],
    prune_on: str | None = None,
) -> DataFrame:
    """Rows of ``batch`` to append: a row is skipped if an earlier batch row (by
    ``order``) or a target row has the same key. A key containing NULL never
    conflicts, so such rows are always appended, as under a SQL unique constraint.

    ``prune_on`` names a key column whose batch range bounds the target rows that can
    conflict; the range is applied as literals and reaches the Parquet scan.
    """
    complete = complete_key(key)
    winners = first_per_key(batch.where(complete), key, order)
    existing = target.select(*key).where(complete_key(key))
    if prune_on is not None:
        existing = within_range_of(existing, batch.where(complete), prune_on)
    new = winners.join(existing, on=key, how="left_anti")
    return new.unionByName(batch.where(~complete))


def within_range_of(target: DataFrame, batch: DataFrame, col: str) -> DataFrame:
    """Target rows whose ``col`` lies in the batch's [min, max] of ``col``.

    Only valid when ``col`` is part of the key being matched: a target row outside
    the range cannot equal any batch key. The bounds are fetched as two scalars and
    applied as literals, so they reach the Parquet scan. An empty target is left
    alone (no job)."""
    if estimated_bytes(target) == 0:
        return target
    lo, hi = batch.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return target.where(F.lit(False))
    t = dict(target.dtypes)[col]
    return target.where(F.col(col).between(F.lit(str(lo)).cast(t), F.lit(str(hi)).cast(t)))


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: list[str],
    on_duplicate: str = "error",
    order: list[str] | None = None,
) -> DataFrame:
    """Next state of a type-1 table: new keys are inserted and existing keys get every
    non-key column of the batch row, NULLs included. Keys absent from the batch stay.

    A key repeated in the batch raises by default; ``on_duplicate="last"`` keeps the
    row with the greatest ``order``.
    """
    if on_duplicate == "error":
        dup = check_unique(batch, key).limit(1).count()
        if dup:
            raise ValueError(f"upsert batch repeats a key of {key}")
    elif on_duplicate == "last":
        if not order:
            raise ValueError("on_duplicate='last' needs an order")
        batch = last_per_key(batch, key, order)
    else:
        raise ValueError(on_duplicate)
    cols = target.columns
    kept = target.join(batch.select(*key), on=key, how="left_anti")
    return kept.select(*cols).unionByName(batch.select(*cols))


def assign_ids(
    df: DataFrame,
    order: list[str],
    bucket: list[Column],
    start: int = 0,
    id_col: str = "id",
) -> DataFrame:
    """Dense ids ``start+1 ..`` following ``order``, without a single-partition sort.

    ``bucket`` is a coarse prefix of the order (for example the response, or the id
    divided by a width). Rows are counted per bucket; the running offsets of the
    buckets - one row per bucket - are computed in one small window and joined back
    (broadcast by adaptive execution when small); rows are then numbered inside
    their own bucket only. Ids are deterministic for given data and never depend on
    partitioning.
    """
    b = df.withColumn("_bucket", F.struct(*bucket))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # Buckets differ in their offset, and numbers are quickly sorted.
    inside = Window.partitionBy("_off", "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    out = b.join(offsets, on="_bucket").withColumn(
        id_col, (F.lit(start) + F.col("_off") + F.row_number().over(inside)).cast("bigint")
    )
    return out.drop("_bucket", "_off")


def id_bucket(col: str, width: int = 1 << 20) -> Column:
    """Bucket of an integer order column for :func:`assign_ids`."""
    return F.floor(F.col(col) / F.lit(width))


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a DataFrame (file sizes for stored tables,
    propagated through the plan); computing it runs no job."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def dimension_keys(dim: DataFrame, key: str, limit: int = BROADCAST_KEYS_LIMIT) -> DataFrame:
    """Distinct keys of a dimension, marked for broadcast only if their estimated
    size is within ``limit`` bytes (checked, not assumed). Larger key sets are left to
    a shuffle join, which adaptive execution may still turn into a broadcast from
    the measured size."""
    keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
    return F.broadcast(keys) if estimated_bytes(keys) <= limit else keys


def match_dimensions(fact: DataFrame, dims: list[tuple[DataFrame, str]], limit: int = BROADCAST_KEYS_LIMIT) -> DataFrame:
    """Keep fact rows whose key is found in each dimension (semi-joins: the dimension
    keys are unique, so an inner join followed by projecting the fact columns is the
    same and costs more)."""
    out = fact
    for dim, key in dims:
        out = out.join(dimension_keys(dim, key, limit), on=key, how="left_semi")
    return out


def orphans(fact: DataFrame, dims: list[tuple[DataFrame, str, str]], limit: int = BROADCAST_KEYS_LIMIT) -> DataFrame:
    """Fact rows missing from at least one dimension, with a ``_missing_<name>`` flag
    per dimension. ``dims`` is a list of (dimension, key column, name)."""
    out = fact
    flags = []
    for dim, key, name in dims:
        keys = dimension_keys(dim, key, limit).withColumn(f"_found_{name}", F.lit(True))
        out = out.join(keys, on=key, how="left")
        flags.append(F.col(f"_found_{name}").isNull())
    out = out.where(reduce(lambda a, b: a | b, flags))
    for _, _, name in dims:
        out = out.withColumn(f"_missing_{name}", F.col(f"_found_{name}").isNull()).drop(f"_found_{name}")
    return out
