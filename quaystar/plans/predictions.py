"""How predictions change and end, per vehicle journey, from the saved responses.

Only the feed's own ``ResponseTimestamp`` orders the polls, so responses that were stored
late or twice change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar import specs
from quaystar.functions.timestamps import exact_seconds_between
from quaystar.operators.clean import drop_incomplete, filter_flag, last_per_key
from quaystar.operators.load import match_dimensions
from quaystar.plans.bronze import CALL_UNNEST_COLUMNS, UNNEST_CALLS_SQL, call_records
from quaystar.plans.silver import LINES_REPLAY_SQL, STOPS_REPLAY_SQL, lines_state, stops_state
from quaystar.sources.inputs import read_source

TS = "ResponseTimestamp"


def fact_revisions_per_call(spark: SparkSession, source_dir: str) -> DataFrame:
    """Polls and distinct predictions of each journey's call at a stop, among calls that
    the fact would hold: shows how much the fact grows per call."""
    calls = call_records(read_source(spark, source_dir, "timetable_responses"))
    calls = drop_incomplete(filter_flag(calls, "IsCheckOut"), [c for c in CALL_UNNEST_COLUMNS if c != "Via"])
    stations = stops_state(read_source(spark, source_dir, "raw_stops"))
    lines = lines_state(read_source(spark, source_dir, "raw_lines"))
    held = match_dimensions(calls, [(stations, "StopCode"), (lines, "LineRef")])
    return held.groupBy("journey_ref", "StopCode").agg(
        F.count_distinct(TS).alias("n_polls"), F.count_distinct(F.struct(*specs.CALL_KEY)).alias("n_revisions")
    )


def prediction_accuracy_by_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of predicted arrivals against the final prediction, per line and by how far
    ahead (in steps of five minutes) they were made."""
    needed = ["journey_ref", "StopCode", "LineRef", "ExpectedArrivalTime", TS]
    calls = call_records(read_source(spark, source_dir, "timetable_responses")).dropna(subset=needed)
    calls = last_per_key(calls.select(*needed, "response_id", "call_pos"), ["journey_ref", "StopCode", TS], ["response_id", "call_pos"])
    final = calls.groupBy("journey_ref", "StopCode").agg(
        F.max(TS).alias("final_ts"), F.max_by("ExpectedArrivalTime", TS).alias("final_arrival")
    )
    earlier = calls.join(final, ["journey_ref", "StopCode"]).where(F.col(TS) < F.col("final_ts"))
    error = exact_seconds_between("ExpectedArrivalTime", "final_arrival")
    lead = F.floor(exact_seconds_between(TS, "ExpectedArrivalTime") / 300) * 5
    return earlier.groupBy("LineRef", lead.cast("int").alias("lead_min")).agg(
        F.count(F.lit(1)).alias("n_predictions"), F.avg(error).alias("mean_error_s"), F.avg(F.abs(error)).alias("mean_abs_error_s")
    )


def vanished_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys that leave the feed although calls still lay ahead at the next poll, a sign
    of cancelled trips."""
    calls = call_records(read_source(spark, source_dir, "timetable_responses"))
    due = F.coalesce("ExpectedArrivalTime", "ExpectedDepartureTime").alias("due")
    polls = calls.where(F.col("journey_ref").isNotNull() & F.col("StopCode").isNotNull() & F.col(TS).isNotNull())
    # One row per poll: the window orders polls, not calls.
    following = polls.select(F.col(TS).alias("last_seen")).distinct().withColumn("next_snapshot", F.lead("last_seen").over(Window.orderBy("last_seen")))
    last = polls.groupBy("journey_ref").agg(F.max(TS).alias("last_seen")).join(following, "last_seen")
    lost = polls.select("journey_ref", "StopCode", F.col(TS).alias("last_seen"), due).join(last, ["journey_ref", "last_seen"])
    return lost.where("due > next_snapshot").groupBy("journey_ref", "last_seen", "next_snapshot").agg(
        F.count_distinct("StopCode").alias("n_lost")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in CALL_UNNEST_COLUMNS if c != "Via")

FACT_REVISIONS_SQL = f"""
SELECT journey_ref, StopCode, count(DISTINCT ResponseTimestamp) AS n_polls,
       count(DISTINCT ({", ".join(specs.CALL_KEY)})) AS n_revisions
FROM ({UNNEST_CALLS_SQL})
WHERE IsCheckOut AND {_COMPLETE_SQL}
  AND StopCode IN (SELECT StopCode FROM ({STOPS_REPLAY_SQL})) AND LineRef IN (SELECT LineRef FROM ({LINES_REPLAY_SQL}))
GROUP BY ALL
"""

PREDICTION_ACCURACY_SQL = f"""
WITH c AS (
  SELECT * FROM ({UNNEST_CALLS_SQL})
  WHERE journey_ref IS NOT NULL AND StopCode IS NOT NULL AND LineRef IS NOT NULL
    AND ExpectedArrivalTime IS NOT NULL AND ResponseTimestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY journey_ref, StopCode, ResponseTimestamp ORDER BY response_id DESC, call_pos DESC) = 1),
p AS (
  SELECT *, first_value(ExpectedArrivalTime) OVER w AS final_arrival, row_number() OVER w AS rn
  FROM c WINDOW w AS (PARTITION BY journey_ref, StopCode ORDER BY ResponseTimestamp DESC))
SELECT LineRef, CAST(floor((epoch(ExpectedArrivalTime) - epoch(ResponseTimestamp)) / 300) * 5 AS INT) AS lead_min,
       count(*) AS n_predictions, avg(epoch(final_arrival) - epoch(ExpectedArrivalTime)) AS mean_error_s,
       avg(abs(epoch(final_arrival) - epoch(ExpectedArrivalTime))) AS mean_abs_error_s
FROM p WHERE rn > 1 GROUP BY ALL
"""

VANISHED_JOURNEYS_SQL = f"""
WITH c AS (
  SELECT * FROM ({UNNEST_CALLS_SQL})
  WHERE journey_ref IS NOT NULL AND StopCode IS NOT NULL AND ResponseTimestamp IS NOT NULL),
l AS (SELECT *, max(ResponseTimestamp) OVER (PARTITION BY journey_ref) AS last_seen FROM c),
n AS (SELECT *, (SELECT min(s.ResponseTimestamp) FROM c s WHERE s.ResponseTimestamp > l.last_seen) AS next_snapshot FROM l)
SELECT journey_ref, last_seen, next_snapshot, count(DISTINCT StopCode) AS n_lost
FROM n WHERE ResponseTimestamp = last_seen AND coalesce(ExpectedArrivalTime, ExpectedDepartureTime) > next_snapshot
GROUP BY ALL
"""
