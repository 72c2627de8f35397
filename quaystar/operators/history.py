"""Versions of rows over time, and joins with the version of a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(snapshots: DataFrame, key: list[str], attributes: list[str], at: str) -> DataFrame:
    """Runs of equal rows over time: (key, ``valid_from``, ``valid_to``, attributes).

    ``snapshots`` has one row for each key and moment ``at`` at which it was seen. Rows
    that follow each other with equal attributes (NULL equals NULL) are one version; a
    return to earlier values starts a new one, an absence doesn't. ``valid_from`` is the
    moment of a version's first row, ``valid_to`` that of the key's next version, NULL for
    the last.
    """
    order = Window.partitionBy(*key).orderBy(at)
    values = F.struct(*attributes)
    changed = F.lag(at).over(order).isNull() | ~values.eqNullSafe(F.lag(values).over(order))
    first = snapshots.withColumn("_changed", changed).where("_changed")
    return first.select(*key, F.col(at).alias("valid_from"), F.lead(at).over(order).alias("valid_to"), *attributes)


def join_as_of(rows: DataFrame, history: DataFrame, key: str, at: str) -> DataFrame:
    """Adds to each row the version of its key that was valid at the moment ``at``:
    ``valid_from`` and the attributes, all NULL before the first version.

    A key's versions travel as one array, so each row meets one row whatever the number of
    versions, and a key with most of the rows can be split like in any join. A key must not
    have more versions than fit into a row.
    """
    columns = [c for c in history.columns if c not in (key, "valid_to")]
    known = history.groupBy(key).agg(F.collect_list(F.struct("valid_from", *[c for c in columns if c != "valid_from"])).alias("_versions"))
    valid = F.array_max(F.filter("_versions", lambda v: v["valid_from"] <= F.col(at)))
    out = rows.join(known, key, "left").withColumn("_valid", valid)
    return out.select(*[rows[c] if c != key else F.col(c) for c in rows.columns], *[F.col(f"_valid.{c}").alias(c) for c in columns])
