"""Ordered scans (previous row, running total) that never sort a whole group in one task.

A window partitioned by a key sorts every row of that key in one task, so a key
holding a large share of the data becomes one huge task. Here the order is cut into
buckets (a coarse, monotone function of the order such as an id range or an hour):
rows are ordered only inside (key, bucket), and what crosses a bucket boundary - the
last row of the previous bucket, or the total of all earlier buckets - comes from
per-bucket summaries, one row per bucket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(
    df: DataFrame, partition: list[str], order: list[str], bucket: Column, values: list[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``<prefix><v>`` for each value column: its value on the previous row by
    ``order`` within ``partition`` (NULL for the first row). ``order`` must be a
    total order within a partition and ``bucket`` monotone in it."""
    d = df.withColumn("_bkt", bucket)
    keys = [*partition, "_bkt"]
    w = Window.partitionBy(*keys).orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w))
    for v in values:
        d = d.withColumn(f"_in_{v}", F.lag(v).over(w))
    last = d.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    carry = last.select(*keys, F.lag("_last").over(Window.partitionBy(*partition).orderBy("_bkt")).alias("_carry"))
    carry = carry.select(*[F.col(k).alias(f"_c_{k}") for k in keys], "_carry")
    j = d.join(carry, reduce(lambda a, b: a & b, [d[k].eqNullSafe(carry[f"_c_{k}"]) for k in keys]), "left")
    for v in values:
        j = j.withColumn(f"{prefix}{v}", F.when(F.col("_rn") == 1, F.col(f"_carry.{v}")).otherwise(F.col(f"_in_{v}")))
    return j.drop("_bkt", "_rn", "_carry", *[f"_in_{v}" for v in values], *[f"_c_{k}" for k in keys])


def running_total(df: DataFrame, partition: list[str], order: list[str], bucket: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows up to and including this one by
    ``order`` within ``partition``."""
    d = df.withColumn("_bkt", bucket)
    keys = [*partition, "_bkt"]
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_inside", F.sum(value).over(w))
    totals = d.groupBy(*keys).agg(F.sum(value).alias("_tot"))
    before = Window.partitionBy(*partition).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    j = d.join(offs, reduce(lambda a, b: a & b, [d[k].eqNullSafe(offs[f"_o_{k}"]) for k in keys]), "left")
    return j.withColumn(out, F.col("_off") + F.col("_inside")).drop("_bkt", "_inside", "_off", *[f"_o_{k}" for k in keys])
