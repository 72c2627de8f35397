"""What vehicle journeys show about the network: the patterns of stops they follow, the
waits between connecting lines, and where each vehicle was at every minute.

All start from ``timetable.journey_calls``: a journey's calls in order, with the times last
predicted, which never fall along the journey.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.functions.timestamps import exact_seconds_between, seconds_between
from quaystar.plans.common import written
from quaystar.plans.silver import STOPS_REPLAY_SQL
from quaystar.plans.timetable import JOURNEY_CALLS_SQL, source_calls

DIRECTION = ["LineRef", "DirectionRef"]


def with_line_of_journey(calls: DataFrame) -> DataFrame:
    """The calls with the line and direction of their journey's last call, and ``n_stops``,
    the number of its calls. A journey has one call for each stop, so its window is small."""
    journey = Window.partitionBy("trip_id")
    last = F.max_by(F.struct(*DIRECTION), "stop_sequence").over(journey)
    rows = calls.withColumns({"_last": last, "n_stops": F.count(F.lit(1)).over(journey)})
    return rows.withColumns({c: F.col("_last")[c] for c in DIRECTION}).drop("_last")


# ---------------------------------------------------------------- stop patterns


def stop_patterns(calls: DataFrame) -> DataFrame:
    """The distinct stop sequences of each line direction: (``LineRef``, ``DirectionRef``,
    ``pattern_no``, ``stops``, ``n_journeys``, ``is_part``).

    Patterns are numbered from the most used on; ties go to the longer one, then to the one
    whose stops come first in byte order. ``is_part`` marks patterns that occur without gaps
    in a longer one of their line direction. Journeys are counted before patterns meet, and
    patterns are looked up among the runs of stops of the others by equality, so the
    patterns of a line are never compared pair by pair. Journeys without a direction have a
    direction of their own.
    """
    journeys = calls.groupBy("trip_id").agg(
        F.max_by(F.struct(*DIRECTION), "stop_sequence").alias("_last"), F.transform(F.sort_array(F.collect_list(F.struct("stop_sequence", "stop_id"))), lambda c: c["stop_id"]).alias("stops")
    )
    patterns = journeys.groupBy(*[F.col("_last")[c].alias(c) for c in DIRECTION], "stops").agg(F.count(F.lit(1)).alias("n_journeys"))
    patterns = written(patterns, "stop-patterns")
    # Every run of two or more stops that is shorter than its pattern.
    size = F.size("stops")
    runs = patterns.select(*DIRECTION, "stops", F.explode(F.sequence(F.lit(1), size - 1)).alias("first"))
    runs = runs.select(*DIRECTION, "stops", "first", F.explode(F.sequence(F.lit(2), F.greatest(F.lit(2), size - F.col("first") + 1))).alias("n")).where(F.col("n") < size)
    runs = runs.select(*[F.col(c).alias(f"_{c}") for c in DIRECTION], F.slice("stops", F.col("first"), F.col("n")).alias("_run")).distinct()
    same = F.col("stops") == F.col("_run")
    for c in DIRECTION:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    order = Window.partitionBy(*DIRECTION).orderBy(F.desc("n_journeys"), F.desc(F.size("stops")), "stops")
    return patterns.join(runs, same, "left").select(*DIRECTION, F.row_number().over(order).alias("pattern_no"), "stops", "n_journeys", F.col("_run").isNotNull().alias("is_part"))


def route_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stop sequences that each line direction's journeys follow, one row per stop, to
    draw route maps and to spot detours and short turns."""
    rows = stop_patterns(source_calls(spark, source_dir)[0])
    rows = rows.select(*DIRECTION, "pattern_no", F.posexplode("stops").alias("_pos", "StopCode"), "n_journeys", "is_part")
    return rows.select(*DIRECTION, "pattern_no", (F.col("_pos") + 1).alias("stop_sequence"), "StopCode", "n_journeys", "is_part")


# ---------------------------------------------------------------- connections


def next_at_stop(asked: DataFrame, departures: DataFrame, key: list[str], period: Column) -> DataFrame:
    """``asked`` with ``next``: the first moment in ``departures`` of the same ``key`` that
    is not before the row's own ``moment``; NULL if there is none.

    ``period`` cuts ``moment`` into stretches that are searched by tasks of their own. What
    a stretch has no answer for comes from the first departure of the stretches after it, of
    which there is one row each. No key is therefore sorted whole in one task.
    """
    rows = asked.withColumn("_departure", F.lit(None).cast("timestamp_ntz"))
    rows = rows.unionByName(departures.select(*key, "moment", F.col("moment").alias("_departure")).distinct(), allowMissingColumns=True)
    rows = rows.withColumn("_period", period)
    within = Window.partitionBy(*key, "_period").orderBy("moment").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    later = Window.partitionBy(*key).orderBy("_period").rowsBetween(1, Window.unboundedFollowing)
    firsts = rows.groupBy(*key, "_period").agg(F.min("_departure").alias("_first")).select(*key, "_period", F.min("_first").over(later).alias("_later"))
    found = rows.withColumn("_next", F.min("_departure").over(within)).where("_departure IS NULL").join(firsts, [*key, "_period"])
    return found.select(*asked.columns, F.coalesce("_next", "_later").alias("next"))


def waits_between_lines(calls: DataFrame) -> DataFrame:
    """How long riders who change at a stop wait for the next vehicle of each other line:
    (``stop``, ``from_line``, ``to_line``, ``n_arrivals``, ``n_connected``,
    ``median_wait_s``).

    ``calls`` are those of ``with_line_of_journey`` with their ``stop``, the place where
    riders change. They leave a journey at any call but its first, and board at any but its
    last. Equal arrivals are counted first, then each meets the other lines of its stop,
    not their departures.
    """
    arrivals = calls.where("stop_sequence > 1").groupBy("stop", F.col("LineRef").alias("from_line"), F.col("arrival").alias("moment")).agg(F.count(F.lit(1)).alias("n"))
    departures = written(calls.where("stop_sequence < n_stops").select("stop", F.col("LineRef").alias("to_line"), F.col("departure").alias("moment")).distinct(), "departures")
    asked = arrivals.join(departures.select("stop", "to_line").distinct(), "stop").where("from_line != to_line")
    met = next_at_stop(asked, departures, ["stop", "to_line"], F.date_trunc("hour", "moment"))
    wait = seconds_between("moment", "next")
    return met.groupBy("stop", "from_line", "to_line").agg(
        F.sum("n").alias("n_arrivals"), F.coalesce(F.sum(F.when(F.col("next").isNotNull(), F.col("n"))), F.lit(0).cast("long")).alias("n_connected"), F.percentile(wait, F.lit(0.5), F.col("n")).alias("median_wait_s")
    )


def connection_waits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Waits of riders changing from one line to another, to time connections. Quays of one
    logical stop are one place."""
    calls, _, stations = source_calls(spark, source_dir)
    quays = stations.select(F.col("StopCode").alias("stop_id"), F.col("LogicalStopCode").alias("stop"))
    return waits_between_lines(with_line_of_journey(calls).join(quays, "stop_id")).withColumnRenamed("stop", "LogicalStopCode")


# ---------------------------------------------------------------- positions


def next_full_minute(moment: str) -> Column:
    """The moment itself if it has no seconds, else the minute after it."""
    second = F.extract(F.lit("SECOND"), F.col(moment))
    return F.when(second == 0, F.col(moment)).otherwise(F.col(moment) + F.make_dt_interval(secs=F.lit(60) - second))


def positions_by_minute(calls: DataFrame, stations: DataFrame) -> DataFrame:
    """Where each vehicle was at every full minute from its first arrival to its last
    departure: (``trip_id``, ``minute``, ``LineRef``, ``next_stop``, ``Longitude``,
    ``Latitude``).

    From arrival to departure it is at the stop; between stops both coordinates change
    evenly over time. As times never fall along a journey, each minute belongs to the last
    call that was reached by then, so every call brings its own minutes.
    """
    place = stations.select(F.col("StopCode").alias("stop_id"), F.struct("Longitude", "Latitude").alias("here"))
    ahead = Window.partitionBy("trip_id").orderBy("stop_sequence")
    rows = with_line_of_journey(calls).join(place, "stop_id")
    rows = rows.select("trip_id", "LineRef", "stop_id", "here", "arrival", "departure", *[F.lead(c).over(ahead).alias(f"next_{c}") for c in ("stop_id", "here", "arrival")])
    start, end = next_full_minute("arrival"), F.coalesce("next_arrival", "departure")
    minutes = F.sequence(start, end, F.expr("INTERVAL 1 MINUTE"))
    rows = rows.where(start <= end).withColumn("minute", F.explode(minutes)).where("next_arrival IS NULL OR minute < next_arrival")
    driving = F.col("minute") > F.col("departure")
    share = exact_seconds_between("departure", "minute") / exact_seconds_between("departure", "next_arrival")
    between = lambda c: F.when(driving, F.col("here")[c] + (F.col("next_here")[c] - F.col("here")[c]) * share).otherwise(F.col("here")[c])
    return rows.select("trip_id", "minute", "LineRef", F.when(driving, F.col("next_stop_id")).otherwise(F.col("stop_id")).alias("next_stop"), *[between(c).alias(c) for c in ("Longitude", "Latitude")])


def vehicle_positions_by_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vehicle's estimated position at every minute, to replay the traffic on a map."""
    calls, _, stations = source_calls(spark, source_dir)
    return positions_by_minute(calls, stations).withColumnRenamed("trip_id", "journey_ref")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LINED_CALLS_SQL = f"""
SELECT * REPLACE (last_value(LineRef) OVER w AS LineRef, last_value(DirectionRef) OVER w AS DirectionRef), count(*) OVER w AS n_stops
FROM ({JOURNEY_CALLS_SQL})
WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

ROUTE_PATTERNS_SQL = f"""
WITH j AS (SELECT LineRef, DirectionRef, list(stop_id ORDER BY stop_sequence) AS stops FROM ({_LINED_CALLS_SQL}) GROUP BY trip_id, LineRef, DirectionRef),
p AS (SELECT LineRef, DirectionRef, stops, count(*) AS n_journeys FROM j GROUP BY ALL),
n AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY LineRef, DirectionRef ORDER BY n_journeys DESC, len(stops) DESC, stops) AS INT) AS pattern_no,
         EXISTS (SELECT 1 FROM p q WHERE q.LineRef = p.LineRef AND q.DirectionRef IS NOT DISTINCT FROM p.DirectionRef AND len(q.stops) > len(p.stops)
                 AND contains('|' || array_to_string(q.stops, '|') || '|', '|' || array_to_string(p.stops, '|') || '|')) AS is_part
  FROM p)
SELECT LineRef, DirectionRef, pattern_no, CAST(i AS INT) AS stop_sequence, stops[i] AS StopCode, n_journeys, is_part
FROM n, LATERAL (SELECT unnest(range(1, len(stops) + 1)) AS i)
"""

CONNECTION_WAITS_SQL = f"""
WITH c AS (SELECT c.*, s.LogicalStopCode AS stop FROM ({_LINED_CALLS_SQL}) c JOIN ({STOPS_REPLAY_SQL}) s ON s.StopCode = c.stop_id),
d AS (SELECT stop, LineRef AS to_line, departure FROM c WHERE stop_sequence < n_stops),
a AS (SELECT trip_id, stop_id, stop, LineRef AS from_line, arrival FROM c WHERE stop_sequence > 1),
w AS (
  SELECT trip_id, stop_id, stop, from_line, to_line, date_diff('second', arrival, min(departure) FILTER (departure >= arrival)) AS wait_s
  FROM a JOIN d USING (stop) WHERE from_line != to_line GROUP BY trip_id, stop_id, stop, from_line, to_line, arrival)
SELECT stop AS LogicalStopCode, from_line, to_line, count(*) AS n_arrivals, count(wait_s) AS n_connected, median(wait_s) AS median_wait_s
FROM w GROUP BY ALL
"""

VEHICLE_POSITIONS_SQL = f"""
WITH c AS (SELECT c.*, s.Longitude AS x, s.Latitude AS y FROM ({_LINED_CALLS_SQL}) c JOIN ({STOPS_REPLAY_SQL}) s ON s.StopCode = c.stop_id),
m AS (
  SELECT trip_id, unnest(generate_series(date_trunc('minute', min(arrival)), max(departure), INTERVAL 1 MINUTE)) AS minute, min(arrival) AS start
  FROM c GROUP BY trip_id),
p AS (
  SELECT m.trip_id, minute, arg_max(c, stop_sequence) FILTER (arrival <= minute) AS a, arg_min(c, stop_sequence) FILTER (arrival > minute) AS b
  FROM m JOIN c USING (trip_id) WHERE minute >= start GROUP BY ALL),
s AS (SELECT *, minute > a.departure AS driving, epoch(minute - a.departure) / epoch(b.arrival - a.departure) AS share FROM p)
SELECT trip_id AS journey_ref, minute, a.LineRef AS LineRef, CASE WHEN driving THEN b.stop_id ELSE a.stop_id END AS next_stop,
       CASE WHEN driving THEN a.x + (b.x - a.x) * share ELSE a.x END AS Longitude, CASE WHEN driving THEN a.y + (b.y - a.y) * share ELSE a.y END AS Latitude
FROM s
"""
