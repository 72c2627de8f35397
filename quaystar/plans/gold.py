"""Silver -> gold: the line, station and direction dimensions and the fact table.

The fact grain is one *revision of a prediction*: predicted times are part of the call
key, so a call predicted again with new times is a new silver row and a new fact row.
A fact row is kept only if its stop and line are known to the dimensions; the
direction key is derived from the same calls, so it always is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar import specs
from quaystar.functions.keys import direction_id
from quaystar.operators.batches import latest_batch
from quaystar.operators.clean import last_per_key
from quaystar.operators.load import match_dimensions, orphans, upsert
from quaystar.plans import bronze as bronze_plans
from quaystar.plans.common import seeded_warehouse
from quaystar.plans.silver import (
    LINES_REPLAY_SQL,
    SILVER_CALLS_LATEST_SQL,
    SILVER_CALLS_PENDING_SQL,
    STOPS_REPLAY_SQL,
    lines_state,
    run_calls,
    run_lines,
    run_stops,
    silver_calls_all,
    silver_calls_latest,
    stations_of,
    stops_state,
)
from quaystar.sources.inputs import read_source
from quaystar.sources.warehouse import Warehouse

TS = "ResponseTimestamp"
RESPONSE_TABLES = {"timetable": "timetable_responses", "lines": "line_responses", "stops": "stop_responses"}
# Column of the run report -> table whose rows it counts.
REPORTED_TABLES = {
    "bronze_calls": "raw_calls",
    "silver_calls": "silver_calls",
    "lines": "dim_lines",
    "stations": "dim_stations",
    "directions": "dim_directions",
    "facts": "fact_calls",
}
DIRECTION_ATTRS = ["DirectionRef", "DestinationName", "DestinationShortName", "Via", TS]


def directions_of(silver_calls: DataFrame) -> DataFrame:
    """One direction row per direction id: the attributes of the call with the
    newest poll with the greatest silver id (so two ``Via`` values never abort the load).

    A poll names few directions in many calls, so these are reduced first, without a sort."""
    named = silver_calls.groupBy("LineRef", *DIRECTION_ATTRS).agg(F.max("id").alias("_silver_id"))
    rows = named.select(direction_id().alias("id"), *DIRECTION_ATTRS, "_silver_id")
    return last_per_key(rows, ["id"], [TS, "_silver_id"]).select(*specs.DIRECTIONS.names)


def fact_candidates(silver_calls: DataFrame) -> DataFrame:
    """Silver calls projected to the fact: text id, hashed direction."""
    return silver_calls.select(
        F.col("id").cast("string").alias("id"),
        "StopCode",
        "LineRef",
        direction_id().alias("DirectionRef"),
        "ExpectedDepartureTime",
        "ExpectedArrivalTime",
    )


def fact_of(silver_calls: DataFrame, stations: DataFrame, lines: DataFrame) -> DataFrame:
    """Fact rows for calls whose stop and line are in the dimensions."""
    return match_dimensions(fact_candidates(silver_calls), [(stations, "StopCode"), (lines, "LineRef")])


def orphan_calls(silver_calls: DataFrame, stations: DataFrame, lines: DataFrame) -> DataFrame:
    """Silver calls left out of the fact, with which dimension misses them."""
    o = orphans(silver_calls.select("id", "StopCode", "LineRef"), [(stations, "StopCode", "station"), (lines, "LineRef", "line")])
    missing = (
        F.when(F.col("_missing_station") & F.col("_missing_line"), F.lit("station_and_line"))
        .when(F.col("_missing_station"), F.lit("station"))
        .otherwise(F.lit("line"))
    )
    return o.select("id", "StopCode", "LineRef", missing.alias("missing"))


@dataclass
class Star:
    """Silver and gold frames of one build."""

    silver_calls: DataFrame
    lines: DataFrame
    stations: DataFrame
    directions: DataFrame
    fact: DataFrame


def star_from_bronze(raw_calls: DataFrame, raw_lines: DataFrame, raw_stops: DataFrame, calls_mode: str = "pending") -> Star:
    """The star schema computed from bronze without writing: every poll promoted in
    order (``pending``) or only the newest poll of calls (``latest``).

    The silver calls feed both the directions and the fact, so they are checkpointed
    once to the shared folder instead of being recomputed.
    """
    silver = silver_calls_all(raw_calls) if calls_mode == "pending" else silver_calls_latest(raw_calls)
    silver = silver.checkpoint(eager=True)
    lines = lines_state(raw_lines).select(*specs.LINE_FIELDS)
    stations = stations_of(stops_state(raw_stops))
    directions = directions_of(silver)
    return Star(silver, lines, stations, directions, fact_of(silver, stations, lines))


def star_from_source(spark: SparkSession, source_dir: str, calls_mode: str = "pending") -> Star:
    from quaystar.session import work_dir

    work_dir(spark)  # checkpoints go to the shared folder
    return star_from_bronze(
        read_source(spark, source_dir, "raw_calls"),
        read_source(spark, source_dir, "raw_lines"),
        read_source(spark, source_dir, "raw_stops"),
        calls_mode,
    )


# ---------------------------------------------------------------- jobs on a table folder


# Each gold table names the silver loads that it covers, in the same step that commits its
# rows. The jobs therefore start from stored silver, may run alone or after a stop, and
# bring in every silver row that gold lacks exactly once.


def uncovered_silver(wh: Warehouse, target: str) -> tuple[DataFrame | None, int]:
    """Stored silver calls that ``target`` does not cover yet (None: it covers all), and
    the last silver load."""
    last, covered = wh.last_load("silver_calls"), wh.covered(target)
    if covered is not None and covered >= last:
        return None, last
    return wh.read("silver_calls", after=covered), last


def add_directions(wh: Warehouse, silver_calls: DataFrame, through: int | None = None) -> DataFrame:
    """Upsert the directions of silver calls; a newer poll's values stay."""
    held = wh.read("dim_directions").withColumn("_new", F.lit(0))
    rows = held.unionByName(directions_of(silver_calls).withColumn("_new", F.lit(1)))
    return wh.write("dim_directions", last_per_key(rows, ["id"], [TS, "_new"]), through=through)


def run_directions(wh: Warehouse) -> DataFrame:
    """Upsert the directions of new silver calls into the direction dimension; values of
    a newer poll are kept when an older one arrives late.

    Ids that arrive with several attribute sets (a strict upsert would refuse them)
    are reported in ``direction_conflicts``."""
    from quaystar.plans.quality import direction_conflicts_of

    new, last = uncovered_silver(wh, "direction_conflicts")
    if new is not None:
        wh.write("direction_conflicts", direction_conflicts_of(new), through=last, check=False)
    new, last = uncovered_silver(wh, "dim_directions")
    if new is None:
        return wh.read("dim_directions")
    return add_directions(wh, new, through=last)


def run_fact(wh: Warehouse) -> DataFrame:
    """Append the new silver calls to the fact and return the rows added. Stations, lines
    and directions must be loaded first; the write re-checks every reference. Calls
    whose stop or line is unknown are reported in ``orphan_calls``."""
    stations, lines = wh.read("dim_stations"), wh.read("dim_lines")
    new, last = uncovered_silver(wh, "orphan_calls")
    if new is not None:
        wh.write("orphan_calls", orphan_calls(new, stations, lines), through=last, check=False)
    new, last = uncovered_silver(wh, "fact_calls")
    if new is None:
        return wh.read("fact_calls").limit(0)
    # Silver ids are unique and each silver load is taken once, so no key can repeat.
    return wh.write("fact_calls", fact_of(new, stations, lines), through=last, unique_key=False)


def refresh_star(wh: Warehouse, calls_mode: str = "pending") -> DataFrame:
    """Promote pending polls through silver and gold: lines, then stops, then calls,
    directions before the fact. Returns the whole fact table."""
    run_lines(wh, "pending")
    run_stops(wh, "pending")
    run_calls(wh, calls_mode)
    run_directions(wh)
    run_fact(wh)
    return wh.read("fact_calls")


def refresh_tables(wh: Warehouse, responses: dict[str, DataFrame]) -> DataFrame:
    """One run of the whole chain on standing tables: load the saved responses (by feed:
    ``lines``, ``stops``, ``timetable``) that no earlier run has loaded, then bring silver
    and gold up to date. Without new responses no table changes. Returns the fact."""
    for feed in ("lines", "stops", "timetable"):
        bronze_plans.load_new_responses(wh, feed, responses[feed])
    return refresh_star(wh)


# ---------------------------------------------------------------- registered jobs


def lines_to_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line dimension loaded from the newest rows of silver lines (whole history)."""
    wh = seeded_warehouse(spark, source_dir, "lines-dimension")
    silver = lines_state(wh.read("raw_lines")).select(*specs.LINE_FIELDS)
    newest = latest_batch(silver, TS)
    return wh.write("dim_lines", upsert(wh.read("dim_lines"), newest, ["LineRef"]))


def stops_to_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station dimension loaded from the newest rows of silver stops (whole history)."""
    wh = seeded_warehouse(spark, source_dir, "stops-dimension")
    silver = stops_state(wh.read("raw_stops"))
    newest = stations_of(latest_batch(silver, TS))
    return wh.write("dim_stations", upsert(wh.read("dim_stations"), newest, ["StopCode"]))


def directions_to_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direction dimension loaded from the silver calls of the newest poll."""
    wh = seeded_warehouse(spark, source_dir, "directions-dimension")
    run_calls(wh, "latest")
    return run_directions(wh)


def directions_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direction dimension after loading every silver poll in order."""
    wh = seeded_warehouse(spark, source_dir, "directions-replay")
    run_calls(wh, "pending")
    return run_directions(wh)


def calls_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of the newest silver calls, after the three dimension loads."""
    wh = seeded_warehouse(spark, source_dir, "calls-fact")
    return refresh_star(wh, calls_mode="latest")


def fact_full_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact table built from every promoted bronze poll."""
    wh = seeded_warehouse(spark, source_dir, "fact-history")
    return refresh_star(wh, calls_mode="pending")


def star_schema_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole chain: new saved responses into bronze, then every pending poll through
    silver and gold. Returns the fact table."""
    wh = seeded_warehouse(spark, source_dir, "star-refresh")
    bronze_plans.load_feed(wh, "lines", read_source(spark, source_dir, "line_responses"))
    bronze_plans.load_feed(wh, "stops", read_source(spark, source_dir, "stop_responses"))
    bronze_plans.load_feed(wh, "timetable", read_source(spark, source_dir, "timetable_responses"))
    return refresh_star(wh, calls_mode="pending")


def standing_table_runs(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Runs the whole chain once per UTC half-day of saved responses on the same standing
    tables (under ``root``, or a new folder), and reports the size of each table after
    each run: shows how the tables grow as responses arrive."""
    wh = seeded_warehouse(spark, source_dir, "standing-tables", root)
    feeds = {f: read_source(spark, source_dir, t) for f, t in RESPONSE_TABLES.items()}
    half_day = F.floor(F.unix_timestamp("fetched_at") / 43200)
    arrived = reduce(DataFrame.unionByName, [df.select(half_day.alias("half_day")) for df in feeds.values()])
    report = []
    refresh_star(wh)  # silver and gold of what bronze holds already
    # One row per half-day comes to the driver; each is one run of the job.
    for run, (period, n) in enumerate(arrived.groupBy("half_day").count().orderBy("half_day").collect(), 1):
        refresh_tables(wh, {f: df.where(half_day == period) for f, df in feeds.items()})
        report.append((run, n, *(wh.read(t).count() for t in REPORTED_TABLES.values())))
    columns = ", ".join(f"{c} bigint" for c in ("n_responses", *REPORTED_TABLES))
    return spark.createDataFrame(report, f"run_no int, {columns}")


def fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest silver calls left out of the fact because the stop or line is unknown."""
    star = star_from_source(spark, source_dir, calls_mode="latest")
    return orphan_calls(star.silver_calls, star.stations, star.lines)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DIRECTION_ID_SQL = "md5(LineRef || '-' || DirectionRef || '-' || DestinationName)"


def _directions_sql(silver_sql: str) -> str:
    return f"""
WITH s AS ({silver_sql}),
r AS (SELECT {_DIRECTION_ID_SQL} AS did, *, row_number() OVER (PARTITION BY {_DIRECTION_ID_SQL} ORDER BY id DESC) AS rn FROM s)
SELECT did AS id, DirectionRef, DestinationName, DestinationShortName, Via, ResponseTimestamp FROM r WHERE rn = 1
"""


def _fact_sql(silver_sql: str) -> str:
    return f"""
WITH s AS ({silver_sql}), st AS ({STOPS_REPLAY_SQL}), li AS ({LINES_REPLAY_SQL})
SELECT CAST(id AS VARCHAR) AS id, StopCode, LineRef, {_DIRECTION_ID_SQL} AS DirectionRef,
       ExpectedDepartureTime, ExpectedArrivalTime
FROM s
WHERE StopCode IN (SELECT StopCode FROM st) AND LineRef IN (SELECT LineRef FROM li)
"""


DIRECTIONS_LATEST_SQL = _directions_sql(SILVER_CALLS_LATEST_SQL)
DIRECTIONS_REPLAY_SQL = _directions_sql(SILVER_CALLS_PENDING_SQL)
FACT_LATEST_SQL = _fact_sql(SILVER_CALLS_LATEST_SQL)
FACT_FULL_HISTORY_SQL = _fact_sql(SILVER_CALLS_PENDING_SQL)
LINES_DIMENSION_SQL = f"WITH l AS ({LINES_REPLAY_SQL}) SELECT * FROM l WHERE ResponseTimestamp = (SELECT max(ResponseTimestamp) FROM l)"
STATIONS_DIMENSION_SQL = f"WITH l AS ({STOPS_REPLAY_SQL}) SELECT * FROM l WHERE ResponseTimestamp = (SELECT max(ResponseTimestamp) FROM l)"
FACT_ORPHANS_SQL = f"""
WITH s AS ({SILVER_CALLS_LATEST_SQL}), st AS ({STOPS_REPLAY_SQL}), li AS ({LINES_REPLAY_SQL}),
f AS (SELECT id, StopCode, LineRef,
        StopCode NOT IN (SELECT StopCode FROM st) AS ms, LineRef NOT IN (SELECT LineRef FROM li) AS ml FROM s)
SELECT id, StopCode, LineRef,
       CASE WHEN ms AND ml THEN 'station_and_line' WHEN ms THEN 'station' ELSE 'line' END AS missing
FROM f WHERE ms OR ml
"""


def with_new_bronze(sql: str) -> str:
    """A statement over bronze tables extended by the rows the saved responses add."""
    from quaystar.plans.bronze import LINES_TO_BRONZE_SQL, STOPS_TO_BRONZE_SQL, TIMETABLE_TO_BRONZE_SQL

    over_new = re.sub(r"\braw_calls\b", "all_calls", re.sub(r"\braw_lines\b", "all_lines", re.sub(r"\braw_stops\b", "all_stops", sql)))
    return f"""
WITH all_calls AS (SELECT * FROM raw_calls UNION ALL SELECT * FROM ({TIMETABLE_TO_BRONZE_SQL})),
all_lines AS (SELECT * FROM raw_lines UNION ALL SELECT * FROM ({LINES_TO_BRONZE_SQL})),
all_stops AS (SELECT * FROM raw_stops UNION ALL SELECT * FROM ({STOPS_TO_BRONZE_SQL}))
SELECT * FROM ({over_new})
"""


STAR_SCHEMA_REFRESH_SQL = with_new_bronze(FACT_FULL_HISTORY_SQL)
