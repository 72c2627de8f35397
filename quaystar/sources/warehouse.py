"""A folder of stored tables with check-then-commit writes.

Plain Parquet has no keys, no NOT NULL and no transactions, and a plan cannot
overwrite the path it reads. Each table is therefore a folder of *loads*::

    <root>/<table>/data-<unique>/part-*.parquet      rows of one load
    <root>/<table>/_commits/<number>.<...>.<unique>  an empty file: the load is committed

An *append* table is the union of its loads (plus an optional seed dataset, such as
an existing bronze table); a *snapshot* table is its newest load. Rows are written in
place and checked (required columns, key uniqueness, references); the marker file is
created last. Readers only open loads that have a marker, so a load that failed or
stopped half-way is never seen, and nothing is renamed (on object stores a rename is
a copy that readers can see half done).

A table may name a table of *corrections*: ids of rows to leave out, and rows that take
their place. One commit there changes several tables at once, and no load is rewritten.

A marker also keeps two facts about its load, committed with it in one step:

* ``batch`` - who made the load, for example one micro-batch of one stream. A second
  write of the same batch is a retry and adds nothing; other writers never clash.
* ``through`` - the last load of the source table that went into it. The next run of
  the job continues after it, wherever an earlier run stopped.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar import specs

_MARKER = re.compile(r"^(\d+)\.through-(\d*)\.batch-([0-9a-f]*)\.([0-9a-f]{32})$")


class Load(NamedTuple):
    number: int
    path: str
    through: int | None
    batch: str


def _digest(batch: str | None) -> str:
    return hashlib.sha256(batch.encode()).hexdigest()[:32] if batch else ""


class ConstraintViolation(Exception):
    """Raised when a staged load breaks a declared constraint; nothing is committed."""

    def __init__(self, table: str, problems: dict[str, int]):
        self.table = table
        self.problems = problems
        super().__init__(f"{table}: {problems}")


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    seeds: dict[str, DataFrame] | None = None

    # ------------------------------------------------------------------ file system

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def commits(self, name: str) -> list[Load]:
        """Committed loads of a table, oldest first."""
        table = self._path(name)
        fs, p = self._fs(f"{table}/_commits")
        if not fs.exists(p):
            return []
        found = [_MARKER.match(st.getPath().getName()) for st in fs.listStatus(p)]
        return sorted(
            Load(int(m[1]), f"{table}/data-{m[4]}", int(m[2]) if m[2] else None, m[3]) for m in found if m
        )

    def loads(self, name: str) -> list[tuple[int, str]]:
        """Number and folder of each committed load, oldest first."""
        return [(c.number, c.path) for c in self.commits(name)]

    def covered(self, name: str) -> int | None:
        """The last source load that the table's loads cover; None before the first."""
        return max((c.through for c in self.commits(name) if c.through is not None), default=None)

    def batch_rows(self, name: str, batch: str | None) -> DataFrame | None:
        """The rows that ``batch`` has committed, or None if it has not."""
        done = [c.path for c in self.commits(name) if batch and c.batch == _digest(batch)]
        return self._scan(name, done[:1]) if done else None

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(specs.TABLES[name].schema).parquet(*paths)

    def last_load(self, name: str) -> int:
        ls = self.loads(name)
        return ls[-1][0] if ls else 0

    # ------------------------------------------------------------------ reads

    def read(self, name: str, after: int | None = None) -> DataFrame:
        """The table's rows, or only those of loads numbered above ``after`` (an append
        table's newer rows, seed excluded): older loads are not listed to the scan."""
        spec = specs.TABLES[name]
        loads = [p for n, p in self.loads(name) if after is None or n > after]
        seed = (self.seeds or {}).get(name) if after is None else None
        if spec.mode == "snapshot":
            if loads:
                return self.spark.read.schema(spec.schema).parquet(loads[-1])
            if seed is not None:
                return seed.select(*spec.schema.names)
            return empty_frame(self.spark, spec.schema)
        parts: list[DataFrame] = []
        if seed is not None:
            parts.append(seed.select(*spec.schema.names))
        if loads:
            parts.append(self.spark.read.schema(spec.schema).parquet(*loads))
        if not parts:
            return empty_frame(self.spark, spec.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return self._corrected(spec, out, replace=after is None)

    def corrections(self, name: str) -> DataFrame | None:
        """The table's corrections, or None if it has none."""
        table = specs.TABLES[name].corrected_by
        return self.read(table).where(F.col("corrects") == name) if table and self.loads(table) else None

    def replacements(self, name: str) -> DataFrame | None:
        """The rows that take the place of corrected ones, or None."""
        fixes = self.corrections(name)
        return None if fixes is None else fixes.where("NOT removed").select(*[F.col(f.name).cast(f.dataType) for f in specs.TABLES[name].schema])

    def _corrected(self, spec: specs.TableSpec, rows: DataFrame, replace: bool) -> DataFrame:
        """The rows without corrected ones; with ``replace``, also what takes their place
        (a reader of new loads has seen those rows before)."""
        fixes = self.corrections(spec.name)
        if fixes is None:
            return rows
        rows = rows.join(fixes.select(F.col("id").cast(spec.schema["id"].dataType)), "id", "left_anti").select(*spec.schema.names)
        return rows.unionByName(self.replacements(spec.name)) if replace else rows

    def newest_max(self, name: str, col: str):
        """Greatest value of a column that only grows from load to load (an id or a
        sequence): read from the newest committed load alone, or from the seed when
        the table has no load yet - never from the whole history. Rows added by a
        correction count too."""
        spec = specs.TABLES[name]
        added = self.replacements(name)
        added = added.agg(F.max(col)).first()[0] if added is not None else None
        loads = [p for _, p in self.loads(name)]
        for path in reversed(loads):
            v = self.spark.read.schema(spec.schema).parquet(path).agg(F.max(col)).first()[0]
            if v is not None:
                return v if added is None else max(v, added)
        seed = (self.seeds or {}).get(name)
        v = seed.agg(F.max(col)).first()[0] if seed is not None else None
        return max((x for x in (v, added) if x is not None), default=None)

    def ensure(self, name: str) -> None:
        """Create the table, empty and typed, if it does not exist yet."""
        fs, p = self._fs(self._path(name))
        if not fs.exists(p):
            fs.mkdirs(p)

    # ------------------------------------------------------------------ writes

    def write(
        self,
        name: str,
        df: DataFrame,
        batch: str | None = None,
        through: int | None = None,
        check: bool = True,
        unique_key: bool | None = None,
    ) -> DataFrame:
        """Write, check and commit ``df`` as the next load; see the module's notes on
        ``batch`` and ``through``.

        Returns the committed rows read back from storage, so callers continue from
        written data rather than from the lineage that produced it.
        """
        done = self.batch_rows(name, batch)
        if done is not None:
            return done
        spec = specs.TABLES[name]
        self.ensure(name)
        unique = uuid.uuid4().hex
        data = f"{self._path(name)}/data-{unique}"
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema])
        if spec.sort_by:
            out = out.sortWithinPartitions(*spec.sort_by)
        out.write.mode("errorifexists").parquet(data)
        written = self._scan(name, [data])
        if check:
            problems = self.violations(spec, written, bool(spec.key) if unique_key is None else unique_key)
            if problems:
                # The folder that this call has just made; no reader knows it.
                fs, p = self._fs(data)
                fs.delete(p, True)
                raise ConstraintViolation(name, problems)
        number = self.last_load(name) + 1
        marker = f"{number:08d}.through-{'' if through is None else through}.batch-{_digest(batch)}.{unique}"
        fs, p = self._fs(f"{self._path(name)}/_commits/{marker}")
        fs.create(p, False).close()
        return written

    # ------------------------------------------------------------------ checks

    def violations(self, spec: specs.TableSpec, df: DataFrame, unique_key: bool) -> dict[str, int]:
        """Counts of rows breaking NOT NULL, key uniqueness and references.

        One pass over the staged rows counts missing values and orphans; key uniqueness
        needs a grouping by the key.
        """
        problems: dict[str, int] = {}
        counts = [F.count_if(_missing(df, c)).alias(f"null:{c}") for c in spec.required]
        if unique_key and spec.key:
            # One shuffle by key; stops at the first repeated key.
            if check_unique(df, list(spec.key)).limit(1).count():
                problems["duplicate_key"] = 1
        for i, (col, ref_table, ref_col) in enumerate(spec.references):
            keys = self.read(ref_table).select(F.col(ref_col).alias(col)).distinct().withColumn(f"_found{i}", F.lit(True))
            df = df.join(keys, on=col, how="left")
            counts.append(F.count_if(F.col(f"_found{i}").isNull() & F.col(col).isNotNull()).alias(f"orphan:{col}"))
        if counts:
            problems.update({k: v for k, v in df.agg(*counts).first().asDict().items() if v})
        return problems


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """A typed empty table the optimizer knows is empty (size 0): joins against it
    are removed and it is never mistaken for a large input."""
    return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).limit(0)


def _missing(df: DataFrame, c: str):
    miss = F.col(c).isNull()
    if dict(df.dtypes)[c] in ("double", "float"):
        miss = miss | F.isnan(F.col(c))
    return miss


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: for each column the number of NULL (or NaN) values. One pass."""
    types = dict(df.dtypes)
    aggs = []
    for c in columns:
        miss = F.col(c).isNull()
        if types[c] in ("double", "float"):
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count_if(miss).alias(c))
    return df.agg(*aggs)


def check_unique(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by more than one row, with their count."""
    return df.groupBy(*key).count().where(F.col("count") > 1)
