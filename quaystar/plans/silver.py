"""Bronze -> silver: promote polls of calls, lines and stops.

A poll is the set of rows sharing one ``ResponseTimestamp``. Two promotion modes:

* ``latest``  - only the newest poll of the whole bronze table (NULL never wins);
* ``pending`` - every bronze row not yet promoted, whatever its poll: rows of late polls
  and of polls that arrived in parts are promoted too.

Promoting several polls in order is computed in one set-based pass that gives the same
result as promoting them one after the other: for calls the earliest (poll, bronze id)
row of each call key wins; for lines and stops the latest poll's row wins the upsert.
Per-row work is a partial aggregation keyed by the call, line or stop, so no key is
ever gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar import specs
from quaystar.functions.keys import prefix_colour
from quaystar.operators.batches import latest_batch
from quaystar.operators.clean import distinct_rows, drop_incomplete, filter_flag, first_per_key, last_per_key
from quaystar.operators.load import assign_ids, estimated_bytes, id_bucket, upsert, within_range_of
from quaystar.plans.common import seeded_warehouse, written
from quaystar.sources.warehouse import Warehouse

TS = "ResponseTimestamp"
#: Up to this many bytes of hashes of repeated call keys are sent to all tasks.
REPEATED_KEYS_LIMIT = 8 * 1024 * 1024


# ---------------------------------------------------------------- calls


def qualifying_calls(bronze: DataFrame) -> DataFrame:
    """Checked-out calls with every column but ``Via`` present."""
    return drop_incomplete(filter_flag(bronze, "IsCheckOut"), specs.CALL_REQUIRED)


def repeated_keys(batch: DataFrame, held: DataFrame) -> DataFrame:
    """Hashes (``_key``) of the call keys in ``batch`` that it or ``held`` holds again."""
    key = F.xxhash64(*specs.CALL_KEY).alias("_key")
    keys = batch.select(key, F.lit(True).alias("_new")).unionByName(held.select(key, F.lit(False).alias("_new")))
    return keys.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"), F.max("_new").alias("_new")).where("_n > 1 AND _new").select("_key")


def new_silver_calls(batch: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze rows of one or more polls that silver lacks: equal rows collapse to their
    smallest id, incomplete rows go, and the first row of each call key by (poll, bronze
    id) is kept unless silver holds the key.

    Bronze takes a call key once, so nearly all rows have one of their own. The hashes of
    the keys show which; only the other rows are grouped and compared by the whole key."""
    qualifying = qualifying_calls(batch)
    # Departure time is part of the call key: only silver rows in the batch's range
    # can conflict, and that range reaches the scan of the (large) silver table.
    held = within_range_of(silver.select(*specs.CALL_KEY), qualifying, "ExpectedDepartureTime")
    repeated = written(repeated_keys(qualifying, held), "repeated-keys")
    few = estimated_bytes(repeated) <= REPEATED_KEYS_LIMIT

    def by_hash(rows: DataFrame, how: str) -> DataFrame:
        return rows.withColumn("_key", F.xxhash64(*specs.CALL_KEY)).join(F.broadcast(repeated), "_key", how).drop("_key")

    again, there = (by_hash(qualifying, "left_semi"), by_hash(held, "left_semi")) if few else (qualifying, held)
    # Written before numbering, which reads the rows twice: their grouping is costly.
    first = written(first_per_key(again, specs.CALL_KEY, [TS, "id"]).join(there, on=specs.CALL_KEY, how="left_anti"), "new-calls")
    return first.unionByName(by_hash(qualifying, "left_anti")) if few else first


def with_silver_ids(rows: DataFrame, start: int) -> DataFrame:
    """New silver calls, with ids after ``start`` in (poll, bronze id) order."""
    rows = rows.withColumnRenamed("id", "_bronze_id")
    out = assign_ids(rows, [TS, "_bronze_id"], bucket=[F.col(TS), id_bucket("_bronze_id")], start=start)
    return out.select(*specs.CALLS.names)


def silver_calls_latest(bronze: DataFrame) -> DataFrame:
    """Silver calls of the newest poll, into an empty silver table."""
    return with_silver_ids(new_silver_calls(latest_batch(bronze, TS), bronze.limit(0)), 0)


def silver_calls_all(bronze: DataFrame) -> DataFrame:
    """Silver calls after promoting every poll in order, from an empty silver table."""
    return with_silver_ids(new_silver_calls(bronze.where(F.col(TS).isNotNull()), bronze.limit(0)), 0)


# ---------------------------------------------------------------- lines


def line_candidates(batch: DataFrame) -> DataFrame:
    """Lines of one or more polls ready to upsert: collapsed, complete, colours prefixed.

    Keeps ``ingest_seq`` so the upsert can pick the last row of a repeated line.
    """
    rows = distinct_rows(batch, order="ingest_seq")
    rows = drop_incomplete(rows, specs.LINE_REQUIRED)
    return rows.withColumns({"RouteColor": prefix_colour("RouteColor"), "RouteTextColor": prefix_colour("RouteTextColor")})


def promote_lines(batch: DataFrame, silver: DataFrame) -> DataFrame:
    """Next silver lines state: upsert by ``LineRef``, last (poll, ingest_seq) wins."""
    return upsert(silver, line_candidates(batch), ["LineRef"], on_duplicate="last", order=[TS, "ingest_seq"])


def lines_state(raw_lines: DataFrame) -> DataFrame:
    """Silver (and line dimension) state after every poll of bronze lines, in order."""
    empty = raw_lines.select(*specs.LINE_FIELDS).limit(0)
    return promote_lines(raw_lines.where(F.col(TS).isNotNull()), empty)


# ---------------------------------------------------------------- stops


def stop_candidates(batch: DataFrame) -> DataFrame:
    """Per stop code and poll, the last record after equal records collapse; only
    complete records remain (so an incomplete last record removes the stop)."""
    rows = distinct_rows(batch, order="ingest_seq")
    rows = last_per_key(rows, ["StopCode", TS], ["ingest_seq"])
    return drop_incomplete(rows, specs.STOP_FIELDS)


def promote_stops(batch: DataFrame, silver: DataFrame) -> DataFrame:
    """Next silver stops state: upsert by ``StopCode``, latest poll wins."""
    return upsert(silver, stop_candidates(batch), ["StopCode"], on_duplicate="last", order=[TS, "ingest_seq"])


def stops_state(raw_stops: DataFrame) -> DataFrame:
    """Silver stops state after every bronze snapshot, in order."""
    empty = raw_stops.select(*specs.STOP_FIELDS).limit(0)
    return promote_stops(raw_stops.where(F.col(TS).isNotNull()), empty)


def stations_of(silver_stops: DataFrame) -> DataFrame:
    return silver_stops.select(*specs.STATION_FIELDS)


# ---------------------------------------------------------------- jobs on a table folder


def to_promote(wh: Warehouse, bronze: str, target: str, mode: str, key: str | None = None) -> tuple[DataFrame | None, int | None]:
    """Bronze rows to promote (None: nothing new) and, in pending mode, the last bronze
    load that they cover.

    Pending mode takes the bronze loads after those that ``target`` covers. With ``key``,
    it takes all bronze rows of the keys found there: a late or partial poll can then
    never replace newer values, as each key's state is derived from its whole history.
    """
    if mode == "latest":
        return latest_batch(wh.read(bronze), TS), None
    if mode != "pending":
        raise ValueError(mode)
    last, covered = wh.last_load(bronze), wh.covered(target)
    if covered is not None and covered >= last:
        return None, last
    rows = wh.read(bronze, after=covered)
    if key and covered is not None:
        rows = wh.read(bronze).join(rows.select(key).distinct(), key, "left_semi")
    return rows.where(F.col(TS).isNotNull()), last


def run_calls(wh: Warehouse, mode: str = "pending") -> DataFrame:
    """Promote calls into ``silver_calls``. Returns the silver rows this run appended."""
    batch, last = to_promote(wh, "raw_calls", "silver_calls", mode)
    if batch is None:
        return wh.read("silver_calls").limit(0)
    new = new_silver_calls(batch, wh.read("silver_calls"))
    return wh.write("silver_calls", with_silver_ids(new, wh.newest_max("silver_calls", "id") or 0), through=last)


def run_lines(wh: Warehouse, mode: str = "pending") -> tuple[DataFrame, DataFrame]:
    """Promote lines to silver, then upsert the promoted lines into the line dimension.
    Returns (silver lines, line dimension) as committed."""
    batch, last = to_promote(wh, "raw_lines", "dim_lines", mode, "LineRef")
    if batch is None:
        return wh.read("silver_lines"), wh.read("dim_lines")
    candidates = line_candidates(batch)
    silver = wh.write("silver_lines", upsert(wh.read("silver_lines"), candidates, ["LineRef"], "last", [TS, "ingest_seq"]))
    changed = silver.join(candidates.select("LineRef").distinct(), on="LineRef", how="left_semi")
    # The dimension is written last and names the bronze loads covered: a run that
    # stops before it is simply done again.
    return silver, wh.write("dim_lines", upsert(wh.read("dim_lines"), changed, ["LineRef"], "last", [TS]), through=last)


def run_stops(wh: Warehouse, mode: str = "pending") -> tuple[DataFrame, DataFrame]:
    """Promote stops to silver, then upsert the promoted stops into the station
    dimension. Returns (silver stops, station dimension) as committed."""
    batch, last = to_promote(wh, "raw_stops", "dim_stations", mode, "StopCode")
    if batch is None:
        return wh.read("silver_stops"), wh.read("dim_stations")
    candidates = stop_candidates(batch)
    silver = wh.write("silver_stops", upsert(wh.read("silver_stops"), candidates, ["StopCode"], "last", [TS, "ingest_seq"]))
    changed = stations_of(silver.join(candidates.select("StopCode").distinct(), on="StopCode", how="left_semi"))
    return silver, wh.write("dim_stations", upsert(wh.read("dim_stations"), changed, ["StopCode"], "last", [TS]), through=last)


# ---------------------------------------------------------------- registered jobs


def timetable_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promote the newest bronze poll of calls to an empty silver table."""
    return run_calls(seeded_warehouse(spark, source_dir, "calls-silver"), mode="latest")


def timetable_silver_pending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promote every bronze poll of calls to silver in poll order."""
    return run_calls(seeded_warehouse(spark, source_dir, "calls-silver-pending"), mode="pending")


def lines_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promote the newest bronze poll of lines to an empty silver table."""
    return run_lines(seeded_warehouse(spark, source_dir, "lines-silver"), mode="latest")[0]


def stops_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promote the newest bronze stop snapshot to an empty silver table."""
    return run_stops(seeded_warehouse(spark, source_dir, "stops-silver"), mode="latest")[0]


def lines_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line dimension after promoting every bronze poll of lines in order."""
    return run_lines(seeded_warehouse(spark, source_dir, "lines-replay"), mode="pending")[1]


def stops_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station dimension after promoting every bronze stop snapshot in order."""
    return run_stops(seeded_warehouse(spark, source_dir, "stops-replay"), mode="pending")[1]


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain-SQL statements of what the jobs above return, over tables registered under
# their own names; the tests compare each job with its statement.

_CALL_KEY_SQL = ", ".join(specs.CALL_KEY)
_CALL_COLS_SQL = ", ".join(specs.CALL_FIELDS)
_CALL_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in specs.CALL_REQUIRED)

LATEST_CALLS_BATCH_SQL = """
SELECT * FROM raw_calls
WHERE ResponseTimestamp = (SELECT max(ResponseTimestamp) FROM raw_calls)
"""

LATEST_BATCH_NULLS_FIRST_SQL = """
SELECT * FROM raw_calls
WHERE CASE WHEN EXISTS (SELECT 1 FROM raw_calls WHERE ResponseTimestamp IS NULL)
           THEN ResponseTimestamp IS NULL
           ELSE ResponseTimestamp = (SELECT max(ResponseTimestamp) FROM raw_calls) END
"""

SILVER_CALLS_LATEST_SQL = f"""
WITH q AS (
  SELECT * FROM raw_calls
  WHERE ResponseTimestamp = (SELECT max(ResponseTimestamp) FROM raw_calls)
    AND IsCheckOut AND {_CALL_COMPLETE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY {_CALL_KEY_SQL} ORDER BY id) AS rn FROM q)
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS id, {_CALL_COLS_SQL}
FROM r WHERE rn = 1
"""

SILVER_CALLS_PENDING_SQL = f"""
WITH q AS (
  SELECT * FROM raw_calls
  WHERE ResponseTimestamp IS NOT NULL AND IsCheckOut AND {_CALL_COMPLETE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY {_CALL_KEY_SQL} ORDER BY ResponseTimestamp, id) AS rn FROM q)
SELECT CAST(row_number() OVER (ORDER BY ResponseTimestamp, id) AS BIGINT) AS id, {_CALL_COLS_SQL}
FROM r WHERE rn = 1
"""

_LINE_COLS_SQL = ", ".join(specs.LINE_FIELDS)
_LINE_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in specs.LINE_REQUIRED)


def _lines_sql(batch_filter: str) -> str:
    return f"""
WITH c AS (
  SELECT {_LINE_COLS_SQL}, min(ingest_seq) AS ingest_seq FROM raw_lines
  WHERE {batch_filter} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY LineRef ORDER BY ResponseTimestamp DESC, ingest_seq DESC) AS rn
      FROM c WHERE {_LINE_COMPLETE_SQL})
SELECT LineRef, LineName, RouteType, '#' || RouteColor AS RouteColor, '#' || RouteTextColor AS RouteTextColor,
       LineHidden, ResponseTimestamp
FROM r WHERE rn = 1
"""


SILVER_LINES_LATEST_SQL = _lines_sql("ResponseTimestamp = (SELECT max(ResponseTimestamp) FROM raw_lines)")
LINES_REPLAY_SQL = _lines_sql("ResponseTimestamp IS NOT NULL")

STOP_COLS_SQL = ", ".join(specs.STOP_FIELDS)
STOP_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in specs.STOP_FIELDS) + " AND NOT isnan(Longitude) AND NOT isnan(Latitude)"
_STATION_COLS_SQL = ", ".join(specs.STATION_FIELDS)


def _stops_sql(batch_filter: str) -> str:
    return f"""
WITH c AS (
  SELECT {STOP_COLS_SQL}, min(ingest_seq) AS ingest_seq FROM raw_stops
  WHERE {batch_filter} GROUP BY ALL),
l AS (SELECT *, row_number() OVER (PARTITION BY StopCode, ResponseTimestamp ORDER BY ingest_seq DESC) AS rn FROM c),
k AS (SELECT * FROM l WHERE rn = 1 AND {STOP_COMPLETE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY StopCode ORDER BY ResponseTimestamp DESC) AS rn2 FROM k)
SELECT {{cols}} FROM r WHERE rn2 = 1
"""


SILVER_STOPS_LATEST_SQL = _stops_sql("ResponseTimestamp = (SELECT max(ResponseTimestamp) FROM raw_stops)").format(cols=STOP_COLS_SQL)
STOPS_REPLAY_SQL = _stops_sql("ResponseTimestamp IS NOT NULL").format(cols=_STATION_COLS_SQL)
