"""Gold tables kept up to date without building them anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.operators.load import match_dimensions, within_range_of
from quaystar.plans.analytics import CALLS_PER_LINE_HOUR_SQL
from quaystar.plans.bronze import load_new_responses
from quaystar.plans.common import seeded_warehouse
from quaystar.plans.gold import RESPONSE_TABLES, fact_of, refresh_star, with_new_bronze
from quaystar.plans.silver import line_candidates, stop_candidates
from quaystar.sources.inputs import read_source
from quaystar.sources.warehouse import Warehouse

TS = "ResponseTimestamp"
HOUR = ["LineRef", "dep_date", "dep_hour"]


def add_late_facts(wh: Warehouse) -> DataFrame:
    """Adds to the fact the calls that it left out because their stop or line was not yet
    known, and now is. Returns the rows added.

    The calls left out stay listed in ``orphan_calls``; what the fact holds by now tells
    which of them are done, so a run that stops half-way or is repeated adds none twice.
    """
    stations, lines = wh.read("dim_stations"), wh.read("dim_lines")
    known = match_dimensions(wh.read("orphan_calls"), [(stations, "StopCode"), (lines, "LineRef")]).select("id").distinct()
    late = fact_of(wh.read("silver_calls").join(known, "id", "left_semi"), stations, lines)
    held = within_range_of(wh.read("fact_calls"), late, "ExpectedDepartureTime")
    new = late.join(held.select("id"), "id", "left_anti")
    return wh.write("fact_calls", new, unique_key=False)


def known_since(raw_stops: DataFrame, raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(station, ``stop_known``) and (line, ``line_known``): the first poll that let the
    station and line loads take them up."""
    stops, lines = (rows.where(F.col(TS).isNotNull()) for rows in (raw_stops, raw_lines))
    return (
        stop_candidates(stops).groupBy("StopCode").agg(F.min(TS).alias("stop_known")),
        line_candidates(lines).groupBy("LineRef").agg(F.min(TS).alias("line_known")),
    )


def update_line_hours(wh: Warehouse) -> DataFrame:
    """Brings the stored hourly counts up to date with the fact rows added since the last
    update, and returns them: (line, date, hour, ``n_predictions``, ``n_stops``, ``n_new``).

    Stored are the predictions of each line, hour and stop, so that a stop counted before is
    not counted again. The stored table names the fact load that it covers, in the same step
    that commits its rows: no fact row counts twice.
    """
    last = wh.last_load("fact_calls")
    added = wh.read("fact_calls", after=wh.covered("line_hour_stops") or 0).where("ExpectedDepartureTime IS NOT NULL")
    added = added.select("LineRef", F.to_date("ExpectedDepartureTime").alias("dep_date"), F.hour("ExpectedDepartureTime").alias("dep_hour"), "StopCode", F.lit(1).alias("n_predictions"), F.lit(1).alias("n_new"))
    held = wh.read("line_hour_stops").withColumn("n_new", F.lit(0))
    rows = held.unionByName(added).groupBy(*HOUR, "StopCode").agg(F.sum("n_predictions").alias("n_predictions"), F.sum("n_new").alias("n_new"))
    # The key is what the rows are grouped by.
    stored = wh.write("line_hour_stops", rows, through=last, unique_key=False)
    return stored.groupBy(*HOUR).agg(F.sum("n_predictions").alias("n_predictions"), F.count("StopCode").alias("n_stops"), F.sum("n_new").alias("n_new"))


def line_hour_counts_incremental(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Hourly counts per line, first over the stored history, then brought up to date with
    what the saved responses add (on the tables under ``root``, or a new folder)."""
    wh = seeded_warehouse(spark, source_dir, "line-hours", root)
    refresh_star(wh)
    update_line_hours(wh)
    for feed in ("lines", "stops", "timetable"):
        load_new_responses(wh, feed, read_source(spark, source_dir, RESPONSE_TABLES[feed]))
    refresh_star(wh)
    add_late_facts(wh)
    return update_line_hours(wh)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LINE_HOUR_COUNTS_INCREMENTAL_SQL = f"""
SELECT n.*, n.n_predictions - coalesce(o.n_predictions, 0) AS n_new
FROM ({with_new_bronze(CALLS_PER_LINE_HOUR_SQL)}) n LEFT JOIN ({CALLS_PER_LINE_HOUR_SQL}) o USING (LineRef, dep_date, dep_hour)
"""
