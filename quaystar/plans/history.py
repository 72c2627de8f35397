"""What stations were like at earlier times, which the station dimension overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar import specs
from quaystar.operators.history import join_as_of, versions
from quaystar.operators.load import match_dimensions
from quaystar.plans.common import seeded_warehouse
from quaystar.plans.gold import FACT_FULL_HISTORY_SQL, star_from_source
from quaystar.plans.silver import SILVER_CALLS_PENDING_SQL, STOP_COLS_SQL, STOP_COMPLETE_SQL, stop_candidates, to_promote
from quaystar.sources.inputs import read_source
from quaystar.sources.warehouse import Warehouse

TS = "ResponseTimestamp"


def station_versions(raw_stops: DataFrame) -> DataFrame:
    """Every version of each station, from the stop records of all snapshots. A snapshot in
    which a station's last record is incomplete counts as one without the station."""
    known = stop_candidates(raw_stops.where(F.col(TS).isNotNull()))
    return versions(known, ["StopCode"], specs.STATION_ATTRIBUTES, TS).select(*specs.STATION_VERSIONS.names)


def run_station_versions(wh: Warehouse) -> DataFrame:
    """Brings the stored versions up to date with new stop records, and returns them.

    Stations with new records are rebuilt from all of theirs, so a snapshot that arrives
    late splits or moves the versions of its time; the others stay as they are.
    """
    rows, last = to_promote(wh, "raw_stops", "station_versions", "pending", "StopCode")
    held = wh.read("station_versions")
    if rows is None:
        return held
    kept = held.join(rows.select("StopCode").distinct(), "StopCode", "left_anti").select(*held.columns)
    return wh.write("station_versions", kept.unionByName(station_versions(rows)), through=last)


def station_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each station with its period of validity."""
    return run_station_versions(seeded_warehouse(spark, source_dir, "station-versions"))


def fact_with_station_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact row with its station as it was when the prediction was made."""
    star = star_from_source(spark, source_dir)
    calls = match_dimensions(star.silver_calls, [(star.stations, "StopCode"), (star.lines, "LineRef")])
    calls = calls.select(F.col("id").cast("string").alias("id"), "StopCode", F.col(TS).alias("predicted_at"))
    return join_as_of(calls, station_versions(read_source(spark, source_dir, "raw_stops")), "StopCode", "predicted_at")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ATTRIBUTES_SQL = ", ".join(specs.STATION_ATTRIBUTES)

STATION_HISTORY_SQL = f"""
WITH c AS (SELECT {STOP_COLS_SQL}, min(ingest_seq) AS ingest_seq FROM raw_stops WHERE ResponseTimestamp IS NOT NULL GROUP BY ALL),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY StopCode, ResponseTimestamp ORDER BY ingest_seq DESC) = 1),
k AS (SELECT *, row({_ATTRIBUTES_SQL}) AS v FROM l WHERE {STOP_COMPLETE_SQL}),
n AS (SELECT *, lag(v) OVER (PARTITION BY StopCode ORDER BY ResponseTimestamp) IS DISTINCT FROM v AS changed FROM k)
SELECT StopCode, ResponseTimestamp AS valid_from, lead(ResponseTimestamp) OVER (PARTITION BY StopCode ORDER BY ResponseTimestamp) AS valid_to, {_ATTRIBUTES_SQL}
FROM n WHERE changed
"""

FACT_WITH_STATION_VERSIONS_SQL = f"""
SELECT f.id, f.StopCode, s.ResponseTimestamp AS predicted_at, h.valid_from, {", ".join(f"h.{c}" for c in specs.STATION_ATTRIBUTES)}
FROM ({FACT_FULL_HISTORY_SQL}) f JOIN ({SILVER_CALLS_PENDING_SQL}) s ON f.id = CAST(s.id AS VARCHAR)
LEFT JOIN ({STATION_HISTORY_SQL}) h
  ON h.StopCode = f.StopCode AND h.valid_from <= s.ResponseTimestamp AND (h.valid_to > s.ResponseTimestamp OR h.valid_to IS NULL)
"""
