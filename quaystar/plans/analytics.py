"""Analyses over the star schema, silver calls and the stop dimension.

Functions named ``*_of`` take the tables they read as DataFrames (in production, the
written gold and silver tables); the registered jobs build those tables from bronze
first. Counting per stop uses partial aggregation, which keeps the hub quay (about a
tenth of all calls) from concentrating in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.functions.geo import great_circle_m
from quaystar.functions.text import normal_name
from quaystar.functions.timestamps import seconds_between
from quaystar.operators.batches import latest_batch
from quaystar.operators.ordered import previous_in_order
from quaystar.plans.gold import DIRECTIONS_REPLAY_SQL, FACT_FULL_HISTORY_SQL, fact_candidates, star_from_source
from quaystar.plans.silver import (
    LINES_REPLAY_SQL,
    SILVER_CALLS_PENDING_SQL,
    STOPS_REPLAY_SQL,
    silver_calls_all,
    stations_of,
    stops_state,
)
from quaystar.sources.inputs import read_source

TS = "ResponseTimestamp"


# ---------------------------------------------------------------- fact table


def star_view_of(fact: DataFrame, stations: DataFrame, lines: DataFrame, directions: DataFrame) -> DataFrame:
    """Fact rows with their station, line and direction attributes (dimension keys
    are unique, so each fact row matches exactly once)."""
    st = stations.select("StopCode", "StopName", "LogicalStopCode", "Longitude", "Latitude")
    li = lines.select("LineRef", "LineName", "RouteType", "LineHidden")
    di = directions.select(
        F.col("id").alias("DirectionRef"), F.col("DirectionRef").alias("direction_ref"), "DestinationName", "Via"
    )
    j = fact.join(st, "StopCode").join(li, "LineRef").join(di, "DirectionRef")
    return j.select(
        "id",
        "StopCode",
        "StopName",
        "LogicalStopCode",
        "Longitude",
        "Latitude",
        "LineRef",
        "LineName",
        "RouteType",
        "LineHidden",
        "direction_ref",
        "DestinationName",
        "Via",
        "ExpectedDepartureTime",
        "ExpectedArrivalTime",
    )


def fact_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full-history fact table denormalised with its dimensions, for analysts."""
    s = star_from_source(spark, source_dir)
    # Joining the attributes leaves out the same calls as the fact does.
    return star_view_of(fact_candidates(s.silver_calls), s.stations, s.lines, s.directions)


def calls_per_line_hour_of(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(
            "LineRef",
            F.to_date("ExpectedDepartureTime").alias("dep_date"),
            F.hour("ExpectedDepartureTime").cast("int").alias("dep_hour"),
        )
        .agg(F.count(F.lit(1)).alias("n_predictions"), F.count_distinct("StopCode").alias("n_stops"))
        .where(F.col("dep_date").isNotNull())
    )


def calls_per_line_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted departures per line, service date and hour."""
    return calls_per_line_hour_of(star_from_source(spark, source_dir).fact)


def busiest_stops_of(fact: DataFrame, stations: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` stations by fact rows. Counts are aggregated first (one row per stop),
    so the ranking window sees only the per-stop totals."""
    counts = fact.groupBy("StopCode").agg(F.count(F.lit(1)).alias("n_predictions"))
    top = counts.orderBy(F.col("n_predictions").desc(), F.col("StopCode").asc()).limit(k)
    w = Window.orderBy(F.col("n_predictions").desc(), F.col("StopCode").asc())
    top = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return top.join(stations.select("StopCode", "StopName"), "StopCode", "left").select(
        "rank", "StopCode", "StopName", "n_predictions"
    )


def busiest_stops_topk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 stations with the most predictions in the full-history fact table."""
    s = star_from_source(spark, source_dir)
    return busiest_stops_of(s.fact, s.stations)


def unused_stations_of(fact: DataFrame, stations: DataFrame) -> DataFrame:
    used = fact.select("StopCode").distinct()
    return stations.join(used, "StopCode", "left_anti").select("StopCode", "StopName", "IsFlexhopStop")


def unused_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations of the dimension that no fact row references."""
    s = star_from_source(spark, source_dir)
    return unused_stations_of(s.fact, s.stations)


def line_stop_counts_of(fact: DataFrame) -> DataFrame:
    return fact.groupBy("LineRef").agg(
        F.count_distinct("StopCode").alias("n_stops"),
        F.count_distinct("DirectionRef").alias("n_directions"),
        F.count(F.lit(1)).alias("n_predictions"),
    )


def line_stop_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct stations, directions and predictions per line."""
    return line_stop_counts_of(star_from_source(spark, source_dir).fact)


def approx_stops_per_line_of(fact: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimate of distinct stations per line by theta sketches: one of at most
    2^``log_entries`` hashes per line merges across partitions, so memory does not grow
    with the data. Up to that number, counts are exact; beyond, the standard error is
    below 1 %."""
    return fact.groupBy("LineRef").agg(F.theta_sketch_estimate(F.theta_sketch_agg("StopCode", log_entries)).cast("bigint").alias("approx_stops"))


def approx_distinct_stops_per_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct stations per line, within a stated relative error."""
    return approx_stops_per_line_of(star_from_source(spark, source_dir).fact)


# ---------------------------------------------------------------- silver calls


def _pending_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_calls_all(read_source(spark, source_dir, "raw_calls"))


def dwell_of(silver: DataFrame) -> DataFrame:
    return silver.withColumn("dwell_s", seconds_between("ExpectedArrivalTime", "ExpectedDepartureTime"))


def stop_dwell_stats_of(silver: DataFrame) -> DataFrame:
    d = dwell_of(silver)
    return d.groupBy("StopCode").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.avg("dwell_s").alias("avg_dwell_s"),
        F.max("dwell_s").cast("bigint").alias("max_dwell_s"),
        F.avg((F.col("dwell_s") == 0).cast("double")).alias("zero_share"),
    )


def stop_dwell_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted dwell (departure minus arrival) per stop over all silver calls."""
    return stop_dwell_stats_of(_pending_silver(spark, source_dir))


def approx_dwell_quantiles_of(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of dwell per stop from mergeable quantile sketches
    (rank error about 1/accuracy); the call count is exact."""
    d = dwell_of(silver)
    q = F.percentile_approx("dwell_s", [0.5, 0.9], accuracy)
    return d.groupBy("StopCode").agg(F.count(F.lit(1)).alias("n_calls"), q.alias("_q")).select(
        "StopCode", "n_calls", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def approx_dwell_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile dwell per stop, within a rank error."""
    return approx_dwell_quantiles_of(_pending_silver(spark, source_dir))


def realtime_share_of(silver: DataFrame) -> DataFrame:
    return silver.groupBy("LineRef").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("IsRealTime")).alias("n_realtime"),
    ).withColumn("share", F.col("n_realtime") / F.col("n_calls"))


def realtime_share_by_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of real-time predictions per line over all silver calls."""
    return realtime_share_of(_pending_silver(spark, source_dir))


def short_turn_share_of(silver: DataFrame) -> DataFrame:
    """How each line direction's calls split across destinations."""
    per_dest = silver.groupBy("LineRef", "DirectionRef", "DestinationName").agg(F.count(F.lit(1)).alias("n"))
    # Main destination: most calls, ties to the smallest name (one row per destination).
    ranked = per_dest.withColumn(
        "_r", F.row_number().over(Window.partitionBy("LineRef", "DirectionRef").orderBy(F.col("n").desc(), F.col("DestinationName").asc()))
    )
    agg = ranked.groupBy("LineRef", "DirectionRef").agg(
        F.sum("n").alias("n_calls"),
        F.count(F.lit(1)).alias("n_destinations"),
        F.max(F.when(F.col("_r") == 1, F.col("DestinationName"))).alias("main_destination"),
        F.max(F.when(F.col("_r") == 1, F.col("n"))).alias("_main_n"),
    )
    return agg.select(
        "LineRef",
        "DirectionRef",
        F.col("n_calls").cast("bigint").alias("n_calls"),
        "n_destinations",
        "main_destination",
        (F.col("_main_n") / F.col("n_calls")).alias("main_share"),
    )


def short_turn_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per line and direction, the split of predictions across destinations."""
    return short_turn_share_of(_pending_silver(spark, source_dir))


# ---------------------------------------------------------------- stations


def _stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations_of(stops_state(read_source(spark, source_dir, "raw_stops")))


def station_centroids_of(stations: DataFrame) -> DataFrame:
    return stations.groupBy("LogicalStopCode").agg(
        F.count(F.lit(1)).alias("n_quays"),
        F.avg("Longitude").alias("lon"),
        F.avg("Latitude").alias("lat"),
        F.min("StopName").alias("name"),
    )


def station_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logical stations: quay count, mean position and name."""
    return station_centroids_of(_stations(spark, source_dir))


def position_outliers_of(stations: DataFrame, max_m: float = 300.0) -> DataFrame:
    centres = station_centroids_of(stations).where(F.col("n_quays") >= 2)
    j = stations.join(centres.select("LogicalStopCode", "lon", "lat"), "LogicalStopCode")
    d = j.withColumn("distance_m", great_circle_m(F.col("Longitude"), F.col("Latitude"), F.col("lon"), F.col("lat")))
    return d.where(F.col("distance_m") > max_m).select("StopCode", "LogicalStopCode", "distance_m")


def stop_position_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quays lying more than 300 m from the centre of their logical stop."""
    return position_outliers_of(_stations(spark, source_dir))


def stale_stations_of(stations: DataFrame, raw_stops: DataFrame) -> DataFrame:
    newest = latest_batch(raw_stops, TS).select("StopCode").where(F.col("StopCode").isNotNull()).distinct()
    return stations.join(newest, "StopCode", "left_anti").select("StopCode", F.col(TS).alias("last_seen"))


def stale_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations kept in the dimension that the newest stop snapshot no longer lists."""
    raw = read_source(spark, source_dir, "raw_stops")
    return stale_stations_of(stations_of(stops_state(raw)), raw)


def stop_moves_of(raw_stops: DataFrame, min_m: float = 10.0) -> DataFrame:
    rows = raw_stops.where(F.col(TS).isNotNull() & F.col("Longitude").isNotNull() & F.col("Latitude").isNotNull())
    rows = rows.where(~F.isnan("Longitude") & ~F.isnan("Latitude"))
    last = rows.groupBy("StopPointRef", TS).agg(F.max_by(F.struct("StopCode", "Longitude", "Latitude"), F.col("ingest_seq")).alias("r"))
    last = last.select("StopPointRef", TS, "r.*")
    seq = previous_in_order(last, ["StopPointRef"], [TS], F.to_date(TS), [TS, "Longitude", "Latitude"])
    seq = seq.where(F.col(f"prev_{TS}").isNotNull())
    d = seq.withColumn("distance_m", great_circle_m(F.col("prev_Longitude"), F.col("prev_Latitude"), F.col("Longitude"), F.col("Latitude")))
    return d.where(F.col("distance_m") > min_m).select(
        "StopPointRef", "StopCode", F.col(f"prev_{TS}").alias("from_ts"), F.col(TS).alias("to_ts"), "distance_m"
    )


def stop_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop records whose position moved more than ten metres between snapshots."""
    return stop_moves_of(read_source(spark, source_dir, "raw_stops"))


# ---------------------------------------------------------------- names and lines


def name_variants_of(raw_calls: DataFrame) -> DataFrame:
    """Stop codes whose names come in several spellings. Names are first reduced to
    distinct (stop, name) pairs with counts, so the normalising UDF runs once per
    distinct spelling, not once per row."""
    pairs = (
        raw_calls.where(F.col("StopPointName").isNotNull())
        .groupBy("StopCode", "StopPointName")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_normal", normal_name(F.col("StopPointName")))
    )
    out = pairs.groupBy("StopCode").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.count_distinct("_normal").alias("n_normal"),
        F.sum("_n").cast("bigint").alias("n_rows"),
    )
    return out.where(F.col("n_spellings") >= 2)


def stop_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop codes whose names differ only in case, outer blanks or composition."""
    return name_variants_of(read_source(spark, source_dir, "raw_calls"))


_COLOUR_COLUMNS = ["RouteColor", "RouteTextColor"]


def colour_issues_of(lines: DataFrame) -> DataFrame:
    parts = []
    for c in _COLOUR_COLUMNS:
        v = F.col(c)
        issue = (
            F.when(v.isNull(), F.lit("missing"))
            .when(v.rlike("^#[0-9A-F]{6}$"), F.lit(None))
            .when(v.rlike("^#[0-9A-Fa-f]{6}$"), F.lit("lower_case"))
            .otherwise(F.lit("malformed"))
        )
        parts.append(lines.select("LineRef", F.lit(c).alias("column_name"), v.alias("value"), issue.alias("issue")))
    out = parts[0].unionByName(parts[1])
    return out.where(F.col("issue").isNotNull())


def line_colour_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line colours that are missing or not a proper '#RRGGBB' code."""
    from quaystar.plans.silver import lines_state

    return colour_issues_of(lines_state(read_source(spark, source_dir, "raw_lines")))


_LINE_ATTRS = ["LineName", "RouteType", "RouteColor", "RouteTextColor", "LineHidden"]


def line_change_log_of(raw_lines: DataFrame) -> DataFrame:
    rows = raw_lines.where(F.col(TS).isNotNull())
    seq = previous_in_order(rows, ["LineRef"], [TS, "ingest_seq"], F.to_date(TS), ["ingest_seq", *_LINE_ATTRS])
    first = F.col("prev_ingest_seq").isNull()
    diffs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in _LINE_ATTRS])
    changed = F.when(first, F.array(F.lit("new"))).otherwise(F.filter(diffs, lambda x: x.isNotNull()))
    out = seq.select("LineRef", TS, "ingest_seq", changed.alias("changed"))
    return out.where(F.size("changed") > 0)


def line_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each change of a line's attributes across the bronze line history."""
    return line_change_log_of(read_source(spark, source_dir, "raw_lines"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain-SQL statements of the analyses above; the star tables are spelled out from
# bronze with the silver and gold statements.

_FACT = f"({FACT_FULL_HISTORY_SQL})"
_STATIONS = f"({STOPS_REPLAY_SQL})"
_LINES = f"({LINES_REPLAY_SQL})"
_SILVER = f"({SILVER_CALLS_PENDING_SQL})"


def _haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return (
        f"2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"
    )


FACT_STAR_VIEW_SQL = f"""
SELECT f.id, f.StopCode, s.StopName, s.LogicalStopCode, s.Longitude, s.Latitude,
       f.LineRef, l.LineName, l.RouteType, l.LineHidden,
       d.DirectionRef AS direction_ref, d.DestinationName, d.Via,
       f.ExpectedDepartureTime, f.ExpectedArrivalTime
FROM {_FACT} f JOIN {_STATIONS} s ON f.StopCode = s.StopCode
JOIN {_LINES} l ON f.LineRef = l.LineRef
JOIN ({DIRECTIONS_REPLAY_SQL}) d ON f.DirectionRef = d.id
"""

CALLS_PER_LINE_HOUR_SQL = f"""
SELECT LineRef, CAST(ExpectedDepartureTime AS DATE) AS dep_date, CAST(hour(ExpectedDepartureTime) AS INTEGER) AS dep_hour,
       count(*) AS n_predictions, count(DISTINCT StopCode) AS n_stops
FROM {_FACT} f GROUP BY 1, 2, 3
"""

BUSIEST_STOPS_TOPK_SQL = f"""
WITH c AS (SELECT StopCode, count(*) AS n_predictions FROM {_FACT} f GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n_predictions DESC, StopCode ASC) AS INTEGER) AS rank FROM c)
SELECT r.rank, r.StopCode, s.StopName, r.n_predictions
FROM r LEFT JOIN {_STATIONS} s ON r.StopCode = s.StopCode WHERE r.rank <= 20
"""

UNUSED_STATIONS_SQL = f"""
SELECT StopCode, StopName, IsFlexhopStop FROM {_STATIONS} s
WHERE StopCode NOT IN (SELECT StopCode FROM {_FACT} f)
"""

LINE_STOP_COUNTS_SQL = f"""
SELECT LineRef, count(DISTINCT StopCode) AS n_stops, count(DISTINCT DirectionRef) AS n_directions, count(*) AS n_predictions
FROM {_FACT} f GROUP BY 1
"""

_DWELL = "(epoch_us(ExpectedDepartureTime) - epoch_us(ExpectedArrivalTime)) // 1000000"

STOP_DWELL_STATS_SQL = f"""
WITH d AS (SELECT StopCode, {_DWELL} AS dwell FROM {_SILVER} s)
SELECT StopCode, count(*) AS n_calls, avg(dwell) AS avg_dwell_s, max(dwell) AS max_dwell_s,
       avg(CASE WHEN dwell = 0 THEN 1.0 ELSE 0.0 END) AS zero_share
FROM d GROUP BY 1
"""

REALTIME_SHARE_BY_LINE_SQL = f"""
SELECT LineRef, count(*) AS n_calls, count(*) FILTER (WHERE IsRealTime) AS n_realtime,
       (count(*) FILTER (WHERE IsRealTime)) / count(*) AS share
FROM {_SILVER} s GROUP BY 1
"""

SHORT_TURN_SHARE_SQL = f"""
WITH d AS (SELECT LineRef, DirectionRef, DestinationName, count(*) AS n FROM {_SILVER} s GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY LineRef, DirectionRef ORDER BY n DESC, DestinationName ASC) AS rn FROM d)
SELECT LineRef, DirectionRef, CAST(sum(n) AS BIGINT) AS n_calls, count(*) AS n_destinations,
       max(DestinationName) FILTER (WHERE rn = 1) AS main_destination,
       max(n) FILTER (WHERE rn = 1) / sum(n) AS main_share
FROM r GROUP BY 1, 2
"""

STATION_CENTROIDS_SQL = f"""
SELECT LogicalStopCode, count(*) AS n_quays, avg(Longitude) AS lon, avg(Latitude) AS lat, min(StopName) AS name
FROM {_STATIONS} s GROUP BY 1
"""

STOP_POSITION_OUTLIERS_SQL = f"""
WITH s AS {_STATIONS},
c AS (SELECT LogicalStopCode, avg(Longitude) AS lon, avg(Latitude) AS lat FROM s GROUP BY 1 HAVING count(*) >= 2),
d AS (SELECT s.StopCode, s.LogicalStopCode, {_haversine_sql("s.Longitude", "s.Latitude", "c.lon", "c.lat")} AS distance_m
      FROM s JOIN c ON s.LogicalStopCode = c.LogicalStopCode)
SELECT * FROM d WHERE distance_m > 300
"""

STALE_STATIONS_SQL = f"""
SELECT StopCode, ResponseTimestamp AS last_seen FROM {_STATIONS} s
WHERE StopCode NOT IN (SELECT StopCode FROM raw_stops
                       WHERE StopCode IS NOT NULL AND ResponseTimestamp = (SELECT max(ResponseTimestamp) FROM raw_stops))
"""

STOP_MOVES_SQL = f"""
WITH r AS (SELECT * FROM raw_stops WHERE ResponseTimestamp IS NOT NULL AND Longitude IS NOT NULL AND Latitude IS NOT NULL
           AND NOT isnan(Longitude) AND NOT isnan(Latitude)),
l AS (SELECT StopPointRef, ResponseTimestamp, arg_max(StopCode, ingest_seq) AS StopCode,
             arg_max(Longitude, ingest_seq) AS lon, arg_max(Latitude, ingest_seq) AS lat FROM r GROUP BY 1, 2),
p AS (SELECT StopPointRef, StopCode, lag(ResponseTimestamp) OVER w AS from_ts, ResponseTimestamp AS to_ts,
             lag(lon) OVER w AS lon0, lag(lat) OVER w AS lat0, lon, lat
      FROM l WINDOW w AS (PARTITION BY StopPointRef ORDER BY ResponseTimestamp)),
d AS (SELECT StopPointRef, StopCode, from_ts, to_ts, {_haversine_sql("lon0", "lat0", "lon", "lat")} AS distance_m
      FROM p WHERE from_ts IS NOT NULL)
SELECT * FROM d WHERE distance_m > 10
"""

LINE_COLOUR_ISSUES_SQL = f"""
WITH l AS {_LINES},
v AS (SELECT LineRef, 'RouteColor' AS column_name, RouteColor AS value FROM l
      UNION ALL SELECT LineRef, 'RouteTextColor', RouteTextColor FROM l),
i AS (SELECT *, CASE WHEN value IS NULL THEN 'missing'
                     WHEN regexp_full_match(value, '#[0-9A-F]{{6}}') THEN NULL
                     WHEN regexp_full_match(value, '#[0-9A-Fa-f]{{6}}') THEN 'lower_case'
                     ELSE 'malformed' END AS issue FROM v)
SELECT * FROM i WHERE issue IS NOT NULL
"""

LINE_CHANGE_LOG_SQL = """
WITH r AS (SELECT *, row_number() OVER w AS rn,
             lag(LineName) OVER w AS p1, lag(RouteType) OVER w AS p2, lag(RouteColor) OVER w AS p3,
             lag(RouteTextColor) OVER w AS p4, lag(LineHidden) OVER w AS p5
           FROM raw_lines WHERE ResponseTimestamp IS NOT NULL
           WINDOW w AS (PARTITION BY LineRef ORDER BY ResponseTimestamp, ingest_seq)),
c AS (SELECT LineRef, ResponseTimestamp, ingest_seq,
        CASE WHEN rn = 1 THEN ['new'] ELSE list_filter([
          CASE WHEN LineName IS DISTINCT FROM p1 THEN 'LineName' END,
          CASE WHEN RouteType IS DISTINCT FROM p2 THEN 'RouteType' END,
          CASE WHEN RouteColor IS DISTINCT FROM p3 THEN 'RouteColor' END,
          CASE WHEN RouteTextColor IS DISTINCT FROM p4 THEN 'RouteTextColor' END,
          CASE WHEN LineHidden IS DISTINCT FROM p5 THEN 'LineHidden' END], lambda x: x IS NOT NULL) END AS changed
      FROM r)
SELECT * FROM c WHERE len(changed) > 0
"""
