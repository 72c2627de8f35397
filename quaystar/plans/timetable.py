"""The timetable that vehicles kept, from the predictions of saved responses.

The last prediction of a journey's call at a stop says best when the vehicle was there.
All analyses here start from these calls; ``write_gtfs`` stores them, with the stops and
lines that they name, in the format that journey planners read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.functions.geo import EARTH_RADIUS_M, great_circle_m
from quaystar.functions.timestamps import seconds_between
from quaystar.operators.clean import last_per_key
from quaystar.operators.load import match_dimensions
from quaystar.operators.nested import FeedSpec, unnest
from quaystar.operators.ordered import running_total
from quaystar.plans.bronze import classify_responses, unnest_calls_sql
from quaystar.plans.common import written
from quaystar.plans.feeds import TIMETABLE
from quaystar.plans.network import busiest_stop, line_stop_links
from quaystar.plans.silver import LINES_REPLAY_SQL, STOPS_REPLAY_SQL, lines_state, stations_of, stops_state
from quaystar.session import run_dir
from quaystar.sources.inputs import read_source

TS = "ResponseTimestamp"
AGENCY = {"agency_id": "1", "agency_name": "City transit", "agency_url": "https://transit.example.org", "agency_timezone": "Europe/Paris"}
#: GTFS route types of the feed's names.
ROUTE_TYPES = {"tram": 0, "bus": 3, "coach": 3}


def _with_service_date(feed: FeedSpec) -> FeedSpec:
    """The feed with each journey's day of operation, which the loads don't need."""
    date = ("service_date", "FramedVehicleJourneyRef.DataFrameRef", "string")
    return replace(feed, levels=tuple(replace(x, carry=(*x.carry, date)) if x.name == "EstimatedVehicleJourney" else x for x in feed.levels))


def journey_calls(responses: DataFrame, lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Each journey's calls at known stops, in order, with the times last predicted.

    Returns ``trip_id``, ``stop_sequence`` (from 1), ``stop_id``, ``LineRef``,
    ``DirectionRef``, ``service_date``, ``arrival`` and ``departure``. A missing arrival
    takes the departure and the other way round; times never fall along a journey: a
    lower one becomes the greatest before it. Journeys of lines that are not in ``lines``,
    without a service date or with a single call are left out.
    """
    spec = _with_service_date(TIMETABLE)
    rows = unnest(classify_responses(responses, spec), spec, keep=["response_id"])
    rows = rows.select(
        F.col("journey_ref").alias("trip_id"),
        "StopCode",
        TS,
        "response_id",
        "call_pos",
        "LineRef",
        "DirectionRef",
        F.col("service_date").try_cast("date").alias("service_date"),
        F.coalesce("ExpectedArrivalTime", "ExpectedDepartureTime").alias("arrival"),
        F.coalesce("ExpectedDepartureTime", "ExpectedArrivalTime").alias("departure"),
    ).dropna(subset=["trip_id", TS, "service_date", "arrival"])
    rows = match_dimensions(rows, [(stations, "StopCode"), (lines, "LineRef")])
    # Predictions of one call are reduced before the shuffle. What is left of a journey
    # is one row for each of its stops, so a window over journeys stays small.
    order = [TS, "response_id", "call_pos"]
    last = last_per_key(rows, ["trip_id", "StopCode"], order)
    journey = Window.partitionBy("trip_id").orderBy(*order)
    before = journey.rowsBetween(Window.unboundedPreceding, -1)
    calls = last.select(
        "trip_id",
        F.row_number().over(journey).alias("stop_sequence"),
        F.col("StopCode").alias("stop_id"),
        "LineRef",
        "DirectionRef",
        "service_date",
        F.greatest(F.max("arrival").over(journey), F.max("departure").over(before)).alias("arrival"),
        F.greatest(F.max("arrival").over(journey), F.max("departure").over(journey)).alias("departure"),
        F.count(F.lit(1)).over(Window.partitionBy("trip_id")).alias("_calls"),
    )
    return calls.where("_calls > 1").drop("_calls")


def source_calls(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(journey calls, lines, stations) of a folder of tables."""
    lines = lines_state(read_source(spark, source_dir, "raw_lines"))
    stations = stations_of(stops_state(read_source(spark, source_dir, "raw_stops")))
    return journey_calls(read_source(spark, source_dir, "timetable_responses"), lines, stations), lines, stations


# ---------------------------------------------------------------- GTFS


def gtfs_time(moment: str, service_date: str) -> Column:
    """HH:MM:SS since the service date's midnight; 25:10:00 is ten past one the next day.
    Before midnight the text starts with a minus sign."""
    s = seconds_between(F.col(service_date).cast("timestamp_ntz"), moment)
    size = F.abs(s)
    text = F.format_string("%02d:%02d:%02d", F.floor(size / 3600), F.floor(size / 60) % 60, size % 60)
    return F.when(s < 0, F.concat(F.lit("-"), text)).otherwise(text)


def gtfs_tables(calls: DataFrame, lines: DataFrame, stations: DataFrame) -> dict[str, DataFrame]:
    """The six tables of a GTFS feed by name, from ``journey_calls`` and the dimensions.

    All come from the same calls, so each stop time has its trip, stop and route, each trip
    its service day. Every service date is a service of its own.
    """
    spark = calls.sparkSession
    trips = last_per_key(calls.select("trip_id", "LineRef", "DirectionRef", "service_date", "stop_sequence"), ["trip_id"], ["stop_sequence"])
    service = F.date_format("service_date", "yyyyMMdd")
    colour = lambda c: F.regexp_extract(F.upper(c), "^#([0-9A-F]{6})$", 1)
    kind = F.coalesce(*[F.when(F.lower("RouteType") == k, v) for k, v in ROUTE_TYPES.items()], F.lit(3))
    return {
        "agency": spark.createDataFrame([tuple(AGENCY.values())], list(AGENCY)),
        "stops": stations.select(F.col("StopCode").alias("stop_id"), F.col("LogicalStopCode").alias("stop_code"), F.col("StopName").alias("stop_name"), F.col("Latitude").alias("stop_lat"), F.col("Longitude").alias("stop_lon")),
        "routes": lines.select(F.col("LineRef").alias("route_id"), F.lit(AGENCY["agency_id"]).alias("agency_id"), F.col("LineRef").alias("route_short_name"), F.col("LineName").alias("route_long_name"), kind.alias("route_type"), colour("RouteColor").alias("route_color"), colour("RouteTextColor").alias("route_text_color")),
        "trips": trips.select(F.col("LineRef").alias("route_id"), service.alias("service_id"), "trip_id", F.when(F.col("DirectionRef").isin("0", "1"), F.col("DirectionRef")).alias("direction_id")),
        "calendar_dates": trips.select(service.alias("service_id"), service.alias("date"), F.lit(1).alias("exception_type")).distinct(),
        "stop_times": calls.select("trip_id", gtfs_time("arrival", "service_date").alias("arrival_time"), gtfs_time("departure", "service_date").alias("departure_time"), "stop_id", "stop_sequence"),
    }


def write_gtfs(calls: DataFrame, lines: DataFrame, stations: DataFrame, folder: str) -> None:
    """Writes a GTFS feed to a new folder: ``<table>.txt`` for each table, as a folder of
    CSV parts with a header each, which any number of tasks can write.

    The calls are computed once, so all files describe the same journeys. ``stop_times``
    is written last: with its ``_SUCCESS`` file the feed is whole.
    """
    for name, rows in gtfs_tables(written(calls, "journey-calls"), lines, stations).items():
        rows.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{folder.rstrip('/')}/{name}.txt")


def read_gtfs(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """One table of a feed that ``write_gtfs`` wrote; ``schema`` lists its columns."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(f"{folder.rstrip('/')}/{name}.txt")


def gtfs_export(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Writes the journeys of the saved responses as a GTFS feed (to ``folder``, or a new
    one in the shared working folder) and returns its stop times."""
    folder = folder or run_dir(spark, "gtfs")
    write_gtfs(*source_calls(spark, source_dir), folder)
    times = read_gtfs(spark, folder, "stop_times", "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int")
    return times.select("trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time")


# ---------------------------------------------------------------- fleet


def most_at_once(spans: DataFrame, key: str, start: str = "start", end: str = "end") -> DataFrame:
    """The most spans of a key that overlap at one moment: (key, ``n_spans``, ``peak``,
    ``peak_at``, the earliest such moment). A span holds both its ends.

    Spans become +1 at their start and -1 after their end, summed for each moment; the
    running total of these sums is the number that overlap. A moment counts before the
    spans that end in it are taken off. The total is taken by hours, so that a key with
    most of the spans is not summed in one task.
    """
    step = lambda moment, begun, ended: spans.select(key, F.col(moment).alias("moment"), F.lit(begun).alias("begun"), F.lit(ended).alias("ended"))
    moments = step(start, 1, 0).unionByName(step(end, 0, 1)).groupBy(key, "moment").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    moments = moments.withColumn("_net", F.col("begun") - F.col("ended"))
    moments = running_total(moments, [key], ["moment"], F.date_trunc("hour", "moment"), "_net", "after")
    now = F.col("after") + F.col("ended")
    return moments.groupBy(key).agg(F.sum("begun").alias("n_spans"), F.max(now).alias("peak"), F.min_by("moment", F.struct(-now, F.col("moment"))).alias("peak_at"))


def peak_vehicles_by_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most vehicles that each line had on the road at once, and when first."""
    calls = source_calls(spark, source_dir)[0]
    journeys = calls.groupBy("trip_id").agg(F.max_by("LineRef", "stop_sequence").alias("LineRef"), F.min("arrival").alias("start"), F.max("departure").alias("end"))
    return most_at_once(journeys, "LineRef").select("LineRef", F.col("n_spans").alias("n_journeys"), F.col("peak").alias("peak_vehicles"), "peak_at")


# ---------------------------------------------------------------- running times


def running_times(calls: DataFrame, links: DataFrame, stations: DataFrame) -> DataFrame:
    """Typical running time and speed between consecutive stops of each line direction,
    for the pairs of stops in ``links``."""
    pair = ["LineRef", "DirectionRef", "from_stop", "to_stop"]
    ahead = Window.partitionBy("trip_id").orderBy("stop_sequence")
    runs = calls.select("LineRef", "DirectionRef", F.col("stop_id").alias("from_stop"), F.lead("stop_id").over(ahead).alias("to_stop"), seconds_between("departure", F.lead("arrival").over(ahead)).alias("run_s"))
    # The exact median keeps a count of each running time, of which there are few.
    runs = runs.where("to_stop IS NOT NULL").groupBy(*pair).agg(F.count("run_s").alias("n_journeys"), F.median("run_s").alias("median_run_s"))
    place = lambda end: stations.select(F.col("StopCode").alias(f"{end}_stop"), F.col("Longitude").alias(f"{end}_lon"), F.col("Latitude").alias(f"{end}_lat"))
    runs = runs.join(links.select(*pair), pair, "left_semi").join(place("from"), "from_stop").join(place("to"), "to_stop")
    runs = runs.withColumn("distance_m", great_circle_m(*(F.col(c) for c in ("from_lon", "from_lat", "to_lon", "to_lat"))))
    return runs.select(*pair, "n_journeys", "median_run_s", "distance_m", F.try_divide(F.col("distance_m") * 3.6, "median_run_s").alias("speed_kmh"))


def link_running_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running time and speed between consecutive stops, to find slow stretches."""
    calls, _, stations = source_calls(spark, source_dir)
    return running_times(calls, line_stop_links(spark, source_dir), stations)


# ---------------------------------------------------------------- journey planning


def arrivals_from(calls: DataFrame, start: str, moment: dt.datetime) -> DataFrame:
    """When a rider who is at stop ``start`` at ``moment`` can be at each stop at the
    earliest: (``stop``, ``arrival``), stops out of reach left out.

    ``calls`` has ``trip_id``, ``stop_sequence``, ``stop``, ``arrival`` and ``departure``,
    with times that never fall along a trip. Each round boards, at the stops reached
    earlier than before, the trips that leave from then on, and rides them to their later
    stops. It ends when no stop is reached earlier, after as many rounds as the best
    connections have vehicles, and one more. A round touches only trips that can now be
    boarded at an earlier call than before.
    """
    spark = calls.sparkSession
    now = F.lit(str(moment)).cast("timestamp_ntz")
    calls = written(calls.where(F.col("departure") >= now), "coming-calls")
    best = written(spark.range(1).select(F.lit(start).alias("stop"), now.alias("arrival")), "reached")
    boarded = spark.createDataFrame([], "trip_id string, boarded int")
    reached = best
    while not reached.isEmpty():
        at = reached.select("stop", F.col("arrival").alias("there"))
        first = calls.join(at, "stop").where("departure >= there").groupBy("trip_id").agg(F.min("stop_sequence").alias("first"))
        first = first.join(boarded, "trip_id", "left").where("boarded IS NULL OR first < boarded").select("trip_id", "first", "boarded")
        first = written(first, "boarded")
        # Calls behind the earlier place of boarding have been ridden to before.
        rides = calls.join(first, "trip_id").where("stop_sequence > first AND (boarded IS NULL OR stop_sequence <= boarded)")
        found = rides.groupBy("stop").agg(F.min("arrival").alias("arrival"))
        old = best.select("stop", F.col("arrival").alias("before"))
        reached = written(found.join(old, "stop", "left").where("before IS NULL OR arrival < before").select("stop", "arrival"), "reached")
        best = written(best.unionByName(reached).groupBy("stop").agg(F.min("arrival").alias("arrival")), "reached")
        boarded = written(boarded.unionByName(first.select("trip_id", F.col("first").alias("boarded"))).groupBy("trip_id").agg(F.min("boarded").alias("boarded")), "boarded")
    return best


def earliest_arrivals(spark: SparkSession, source_dir: str, moment: dt.datetime = dt.datetime(2026, 11, 1, 12)) -> DataFrame:
    """How soon a rider who leaves the busiest stop at ``moment`` can be at each other stop,
    with any number of changes. Quays of one logical stop are one place. Without stored
    calls, or if the busiest stop isn't a known station, no stop is reached."""
    calls, _, stations = source_calls(spark, source_dir)
    quays = stations.select(F.col("StopCode").alias("stop_id"), F.col("LogicalStopCode").alias("stop"))
    start = quays.where(F.col("stop_id") == F.lit(busiest_stop(read_source(spark, source_dir, "raw_calls")))).first()
    if start is None:
        return spark.createDataFrame([], "LogicalStopCode string, arrival timestamp_ntz, travel_s bigint")
    best = arrivals_from(calls.join(quays, "stop_id").select("trip_id", "stop_sequence", "stop", "arrival", "departure"), start.stop, moment)
    return best.select(F.col("stop").alias("LogicalStopCode"), "arrival", seconds_between(F.lit(str(moment)).cast("timestamp_ntz"), "arrival").alias("travel_s"))


# ---------------------------------------------------------------- changes on foot

#: Points on the sphere lie in cubes with edges of the greatest distance and this share more.
CUBE_MARGIN = 1.001


def stations_within(stations: DataFrame, metres: float) -> DataFrame:
    """Ordered pairs of different stations at most ``metres`` apart: (``from_stop``,
    ``to_stop``, ``distance_m``).

    Each station lies in a cube of a grid through the whole globe, and meets only those
    in its own and the 26 cubes around it. As the straight line between two points is never
    longer than the way over the ground, no pair is missed, near the poles and the 180th
    meridian neither. Stations off the map have no pairs.
    """
    lon, lat = F.radians("Longitude"), F.radians("Latitude")
    edge = metres * CUBE_MARGIN
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cells = stations.where("Longitude BETWEEN -180 AND 180 AND Latitude BETWEEN -90 AND 90")
    cells = cells.select("StopCode", "Longitude", "Latitude", *[F.floor(v * EARTH_RADIUS_M / edge).alias(k) for k, v in axes.items()])
    around = cells.toDF("from_stop", "from_lon", "from_lat", "x", "y", "z")
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    pairs = around.join(cells, list(axes)).where("from_stop != StopCode")
    distance = great_circle_m(F.col("from_lon"), F.col("from_lat"), F.col("Longitude"), F.col("Latitude"))
    return pairs.select("from_stop", F.col("StopCode").alias("to_stop"), distance.alias("distance_m")).where(F.col("distance_m") <= metres)


def walking_transfers(spark: SparkSession, source_dir: str, metres: float = 400) -> DataFrame:
    """Stops within walking distance of each other, for changes on foot."""
    return stations_within(stops_state(read_source(spark, source_dir, "raw_stops")), metres)


# ---------------------------------------------------------------- reference SQL (DuckDB)

JOURNEY_CALLS_SQL = f"""
WITH u AS ({unnest_calls_sql("json_extract_string(j, '$.FramedVehicleJourneyRef.DataFrameRef') AS service_date")}),
k AS (
  SELECT * REPLACE (TRY_CAST(service_date AS DATE) AS service_date),
         coalesce(ExpectedArrivalTime, ExpectedDepartureTime) AS a, coalesce(ExpectedDepartureTime, ExpectedArrivalTime) AS d
  FROM u
  WHERE journey_ref IS NOT NULL AND ResponseTimestamp IS NOT NULL AND TRY_CAST(service_date AS DATE) IS NOT NULL
    AND coalesce(ExpectedArrivalTime, ExpectedDepartureTime) IS NOT NULL
    AND StopCode IN (SELECT StopCode FROM ({STOPS_REPLAY_SQL})) AND LineRef IN (SELECT LineRef FROM ({LINES_REPLAY_SQL}))
  QUALIFY row_number() OVER (PARTITION BY journey_ref, StopCode ORDER BY ResponseTimestamp DESC, response_id DESC, call_pos DESC) = 1)
SELECT journey_ref AS trip_id, CAST(row_number() OVER w AS INT) AS stop_sequence, StopCode AS stop_id, LineRef, DirectionRef, service_date,
       greatest(max(a) OVER w, max(d) OVER (PARTITION BY journey_ref ORDER BY ResponseTimestamp, response_id, call_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS arrival,
       greatest(max(a) OVER w, max(d) OVER w) AS departure
FROM k
WINDOW w AS (PARTITION BY journey_ref ORDER BY ResponseTimestamp, response_id, call_pos)
QUALIFY count(*) OVER (PARTITION BY journey_ref) > 1
"""

GTFS_STOP_TIMES_SQL = f"""
SELECT trip_id, stop_sequence, stop_id, printf('%02d:%02d:%02d', a // 3600, a // 60 % 60, a % 60) AS arrival_time,
       printf('%02d:%02d:%02d', d // 3600, d // 60 % 60, d % 60) AS departure_time
FROM (SELECT *, date_diff('second', service_date::TIMESTAMP, arrival) AS a, date_diff('second', service_date::TIMESTAMP, departure) AS d
      FROM ({JOURNEY_CALLS_SQL}))
"""

PEAK_VEHICLES_SQL = f"""
WITH j AS (
  SELECT trip_id, arg_max(LineRef, stop_sequence) AS LineRef, min(arrival) AS s, max(departure) AS e
  FROM ({JOURNEY_CALLS_SQL}) GROUP BY ALL),
m AS (SELECT a.LineRef, a.s AS moment, count(*) AS n FROM (SELECT DISTINCT LineRef, s FROM j) a
      JOIN j b ON a.LineRef = b.LineRef AND b.s <= a.s AND b.e >= a.s GROUP BY ALL)
SELECT LineRef, (SELECT count(*) FROM j WHERE j.LineRef = m.LineRef) AS n_journeys, max(n) AS peak_vehicles,
       min(moment) FILTER (n = (SELECT max(n) FROM m x WHERE x.LineRef = m.LineRef)) AS peak_at
FROM m GROUP BY LineRef
"""


def _distance_sql(a: str, b: str) -> str:
    """Great-circle distance in metres between the positions of two aliases."""
    half = f"pow(sin((radians({b}.Latitude) - radians({a}.Latitude)) / 2), 2) + cos(radians({a}.Latitude)) * cos(radians({b}.Latitude)) * pow(sin((radians({b}.Longitude) - radians({a}.Longitude)) / 2), 2)"
    return f"2 * {EARTH_RADIUS_M} * asin(least(1, sqrt({half})))"


LINK_RUNNING_TIMES_SQL = f"""
WITH s AS ({STOPS_REPLAY_SQL}),
r AS (SELECT LineRef, DirectionRef, stop_id AS from_stop, lead(stop_id) OVER w AS to_stop,
             date_diff('second', departure, lead(arrival) OVER w) AS run_s
      FROM ({JOURNEY_CALLS_SQL}) WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence)),
u AS ({unnest_calls_sql()}),
l AS (SELECT DISTINCT a.LineRef, a.DirectionRef, a.StopCode AS from_stop, b.StopCode AS to_stop
      FROM u a JOIN u b ON a.response_id = b.response_id AND a.journey_pos = b.journey_pos AND a.call_pos + 1 = b.call_pos),
m AS (SELECT LineRef, DirectionRef, from_stop, to_stop, count(run_s) AS n_journeys, median(run_s) AS median_run_s
      FROM r JOIN l USING (LineRef, DirectionRef, from_stop, to_stop) GROUP BY ALL)
SELECT m.*, {_distance_sql("a", "b")} AS distance_m, CASE WHEN median_run_s != 0 THEN {_distance_sql("a", "b")} * 3.6 / median_run_s END AS speed_kmh
FROM m JOIN s a ON a.StopCode = from_stop JOIN s b ON b.StopCode = to_stop
"""

WALKING_TRANSFERS_SQL = f"""
WITH s AS (SELECT * FROM ({STOPS_REPLAY_SQL}) WHERE Longitude BETWEEN -180 AND 180 AND Latitude BETWEEN -90 AND 90)
SELECT a.StopCode AS from_stop, b.StopCode AS to_stop, {_distance_sql("a", "b")} AS distance_m
FROM s a JOIN s b ON a.StopCode != b.StopCode WHERE {_distance_sql("a", "b")} <= 400
"""
