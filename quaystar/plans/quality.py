"""Feed-quality and load-audit reports over bronze, silver and the saved responses.

All are aggregations keyed by fine-grained values (a poll, a call key, a direction id)
with map-side partial aggregation; ordered scans over polls or responses run one
small window per day bucket plus a prefix over the (few) day totals, so no ordered
pass ever needs the whole table in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar import specs
from quaystar.functions.keys import direction_id
from quaystar.functions.timestamps import exact_seconds_between, instant, seconds_between
from quaystar.operators.batches import latest_batch, rank_batches
from quaystar.operators.clean import distinct_rows, is_complete
from quaystar.operators.load import estimated_bytes
from quaystar.operators.ordered import previous_in_order
from quaystar.plans.bronze import classify_responses, parsed
from quaystar.plans.feeds import TIMETABLE
from quaystar.plans.silver import (
    LINES_REPLAY_SQL,
    SILVER_CALLS_LATEST_SQL,
    SILVER_CALLS_PENDING_SQL,
    STOPS_REPLAY_SQL,
    silver_calls_latest,
)
from quaystar.sources.inputs import read_source
from quaystar.sources.warehouse import check_not_null

TS = "ResponseTimestamp"


# ---------------------------------------------------------------- batches


def bronze_batches_of(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        rank_batches(df, TS).select(F.lit(name).alias("table_name"), F.col(TS).alias("response_ts"), "batch_rank", "n_rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def bronze_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Polls held in each bronze table, newest-first dense rank and row counts."""
    return bronze_batches_of({t: read_source(spark, source_dir, t) for t in ("raw_calls", "raw_lines", "raw_stops")})


def latest_calls_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bronze call of the newest poll (the input of the silver promotion)."""
    return latest_batch(read_source(spark, source_dir, "raw_calls"), TS)


def latest_batch_nulls_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest bronze call batch when a NULL timestamp outranks every value."""
    return latest_batch(read_source(spark, source_dir, "raw_calls"), TS, nulls_first=True)


# ---------------------------------------------------------------- completeness


REQUIRED_BY_TABLE = {
    "raw_calls": specs.CALL_REQUIRED,
    "raw_lines": specs.LINE_REQUIRED,
    "raw_stops": specs.STOP_FIELDS,
}


def required_nulls_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and required column, rows with NULL (or NaN) there. One pass each."""
    parts = []
    for name, df in tables.items():
        cols = REQUIRED_BY_TABLE[name]
        counts = check_not_null(df, cols)
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count")) for c in cols])
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), stacked.alias("s")).select("table_name", "s.*"))
    return reduce(DataFrame.unionByName, parts)


def required_column_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values in each column the silver tables require, per bronze table."""
    return required_nulls_of({t: read_source(spark, source_dir, t) for t in REQUIRED_BY_TABLE})


def null_profile_of(raw_calls: DataFrame) -> DataFrame:
    watched = {
        "null_stop_name": "StopPointName",
        "null_short_name": "DestinationShortName",
        "null_arrival": "ExpectedArrivalTime",
        "null_departure": "ExpectedDepartureTime",
        "null_checkout": "IsCheckOut",
        "null_line": "LineRef",
        "null_direction": "DirectionRef",
    }
    return (
        raw_calls.where(F.col(TS).isNotNull())
        .groupBy(F.col(TS).alias("response_ts"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(F.col(c).isNull()).alias(out) for out, c in watched.items()],
        )
    )


def null_profile_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per bronze poll of calls, to watch feed quality over time."""
    return null_profile_of(read_source(spark, source_dir, "raw_calls"))


# ---------------------------------------------------------------- keys


#: Stored bytes of calls whose keys one task groups.
KEYS_PART_BYTES = 16 * 1024 * 1024


def duplicate_keys_of(raw_calls: DataFrame) -> DataFrame:
    """Keys that repeat, with their rows counted. Almost every row has a key of its own, so
    counting before the shuffle would only hold all keys of a task in memory. The rows are
    dealt out by key first, into as many parts as the table's size asks for."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in specs.CALL_KEY])
    parts = max(raw_calls.sparkSession.sparkContext.defaultParallelism, estimated_bytes(raw_calls) // KEYS_PART_BYTES + 1)
    return (
        raw_calls.where(complete)
        .select("id", *specs.CALL_KEY)
        .repartition(parts, *specs.CALL_KEY)
        .groupBy(*specs.CALL_KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("first_id"))
        .where(F.col("n_rows") > 1)
    )


def duplicate_call_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete call keys that bronze holds more than once."""
    return duplicate_keys_of(read_source(spark, source_dir, "raw_calls"))


def direction_collisions_of(raw_calls: DataFrame) -> DataFrame:
    triple = ["LineRef", "DirectionRef", "DestinationName"]
    t = raw_calls.where(F.col("LineRef").isNotNull() & F.col("DirectionRef").isNotNull() & F.col("DestinationName").isNotNull())
    t = t.select(*triple).distinct()
    label = F.concat_ws("-", *triple)
    return (
        t.select(direction_id().alias("id"), label.alias("label"))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.count(F.lit(1)).alias("n_triples"))
        .where(F.col("n_triples") > 1)
    )


def direction_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direction ids shared by different (line, direction, destination) triples."""
    return direction_collisions_of(read_source(spark, source_dir, "raw_calls"))


def direction_conflicts_of(silver_calls: DataFrame) -> DataFrame:
    attrs = ["DirectionRef", "DestinationName", "DestinationShortName", "Via", TS]
    named = silver_calls.select("LineRef", *attrs).distinct()
    variants = named.select(direction_id().alias("id"), *attrs).distinct()
    return (
        variants.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            (F.count_distinct("Via") + F.max(F.col("Via").isNull().cast("int"))).cast("bigint").alias("n_vias"),
        )
        .where(F.col("n_variants") > 1)
    )


def direction_upsert_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direction ids with several attribute tuples in the newest silver batch."""
    return direction_conflicts_of(silver_calls_latest(read_source(spark, source_dir, "raw_calls")))


def keep_last_losses_of(raw_stops: DataFrame) -> DataFrame:
    batch = distinct_rows(latest_batch(raw_stops, TS), order="ingest_seq")
    full = is_complete(batch, specs.STOP_FIELDS)
    per_stop = batch.groupBy("StopCode").agg(
        F.max("ingest_seq").alias("dropped_seq"),
        F.max_by(full, F.col("ingest_seq")).alias("_last_complete"),
        F.max(F.when(full, F.col("ingest_seq"))).alias("complete_seq"),
    )
    return per_stop.where(~F.col("_last_complete") & F.col("complete_seq").isNotNull()).select(
        "StopCode", "dropped_seq", "complete_seq"
    )


def stop_keep_last_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops dropped from the newest silver snapshot because their last record is
    incomplete while an earlier one is complete."""
    return keep_last_losses_of(read_source(spark, source_dir, "raw_stops"))


def silver_rejects_of(raw_calls: DataFrame) -> DataFrame:
    """Why each call of the newest bronze poll did not reach silver (first reason).

    The first row of each group of copies, and the first kept row of each call key,
    are found by aggregation (combined map-side, so a group holding a large share of
    the rows is reduced in every task) and matched back by the unique id.
    """
    batch = latest_batch(raw_calls, TS)
    others = [c for c in specs.CALLS.names if c != "id"]
    checked = F.col("IsCheckOut") == F.lit(True)
    complete = is_complete(batch, specs.CALL_REQUIRED)
    first_copy = batch.groupBy(*others).agg(F.min("id").alias("id")).select("id", F.lit(True).alias("_first_copy"))
    b = batch.join(first_copy, on="id", how="left")
    kept = b.where(checked & F.col("_first_copy").isNotNull() & complete)
    first_key = kept.groupBy(*specs.CALL_KEY).agg(F.min("id").alias("id")).select("id", F.lit(True).alias("_first_key"))
    b = b.join(first_key, on="id", how="left")
    reason = (
        F.when(~checked | F.col("IsCheckOut").isNull(), F.lit("not_checked_out"))
        .when(F.col("_first_copy").isNull(), F.lit("duplicate_row"))
        .when(~complete, F.lit("incomplete"))
        .when(F.col("_first_key").isNull(), F.lit("duplicate_key"))
    )
    return b.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


def timetable_silver_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reason each newest-poll bronze call was left out of silver."""
    return silver_rejects_of(read_source(spark, source_dir, "raw_calls"))


# ---------------------------------------------------------------- polls and responses


def running_max_before(df: DataFrame, value: str, order: list[str], day: Column) -> DataFrame:
    """Add ``newest_before``: the greatest ``value`` over rows strictly before each row
    in ``order``. ``day`` must be a coarse prefix of the order (a day or an hour);
    rows are ordered only within their bucket, and earlier buckets contribute one
    maximum each."""
    d = df.withColumn("_day", day)
    per_day = d.groupBy("_day").agg(F.max(value).alias("_day_max"))
    prior = per_day.select(
        "_day", F.max("_day_max").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior")
    )
    within = Window.partitionBy("_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_within", F.max(value).over(within)).join(prior, on="_day", how="left")
    return d.withColumn("newest_before", F.greatest("_prior", "_within")).drop("_day", "_within", "_prior")


def late_responses_of(responses: DataFrame) -> DataFrame:
    p = parsed(classify_responses(responses, TIMETABLE)).select("response_id", "fetched_at", "response_ts")
    r = running_max_before(p, "response_ts", ["fetched_at", "response_id"], F.date_trunc("hour", "fetched_at"))
    return r.where(F.col("response_ts") < F.col("newest_before")).select(
        "response_id", "response_ts", "newest_before", seconds_between("response_ts", "newest_before").alias("lag_seconds")
    )


def late_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved timetable responses stored after one with a newer feed timestamp."""
    return late_responses_of(read_source(spark, source_dir, "timetable_responses"))


def poll_gaps_of(raw_calls: DataFrame, threshold_s: int = 1800) -> DataFrame:
    polls = raw_calls.where(F.col(TS).isNotNull()).select(TS).distinct()
    g = previous_in_order(polls, [], [TS], F.to_date(TS), [TS]).select(F.col(f"prev_{TS}").alias("prev_ts"), F.col(TS).alias("next_ts"))
    g = g.where(F.col("prev_ts").isNotNull()).withColumn("gap_seconds", seconds_between("prev_ts", "next_ts"))
    return g.where(F.col("gap_seconds") > threshold_s)


def poll_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps over 30 minutes between consecutive bronze polls of calls (feed outages),
    over distinct poll timestamps ordered inside day buckets."""
    return poll_gaps_of(read_source(spark, source_dir, "raw_calls"))


def response_latency_of(responses: DataFrame) -> DataFrame:
    c = parsed(classify_responses(responses, TIMETABLE))
    text = F.variant_get(F.col("_v"), TIMETABLE.response_ts, "string")
    out = c.select("response_id", "fetched_at", instant(text).alias("response_instant"))
    out = out.where(F.col("response_instant").isNotNull())
    return out.select("response_id", "response_instant", exact_seconds_between("response_instant", "fetched_at").alias("latency_s"))


def response_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds between the feed's own response time (offset honoured) and storage."""
    return response_latency_of(read_source(spark, source_dir, "timetable_responses"))


def duplicate_responses_of(feeds: dict[str, DataFrame]) -> DataFrame:
    """Responses whose body repeats an earlier body of the same feed.

    Bodies count as equal if their SHA-256 digests and lengths are; the bodies themselves
    are not moved."""
    parts = []
    for feed, responses in feeds.items():
        r = responses.where(F.col("body").isNotNull()).select(
            F.lit(feed).alias("feed"), "response_id", "fetched_at", F.struct(F.sha2("body", 256), F.octet_length("body")).alias("_digest")
        )
        first = r.groupBy("_digest").agg(F.min(F.struct("fetched_at", "response_id"))["response_id"].alias("first_response_id"))
        parts.append(r.join(first, "_digest").where("response_id != first_response_id").select("feed", "response_id", "first_response_id"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored responses repeating an earlier stored body of the same feed."""
    names = {"timetable": "timetable_responses", "lines": "line_responses", "stops": "stop_responses"}
    return duplicate_responses_of({f: read_source(spark, source_dir, t) for f, t in names.items()})




# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain-SQL statements of the reports above over tables registered under their names.

_KEY_SQL = ", ".join(specs.CALL_KEY)
_KEY_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in specs.CALL_KEY)
_LABEL_SQL = "LineRef || '-' || DirectionRef || '-' || DestinationName"

BRONZE_BATCHES_SQL = """
WITH t AS (
  SELECT 'raw_calls' AS table_name, ResponseTimestamp AS response_ts, count(*) AS n_rows FROM raw_calls GROUP BY 2
  UNION ALL SELECT 'raw_lines', ResponseTimestamp, count(*) FROM raw_lines GROUP BY 2
  UNION ALL SELECT 'raw_stops', ResponseTimestamp, count(*) FROM raw_stops GROUP BY 2)
SELECT table_name, response_ts,
       CAST(dense_rank() OVER (PARTITION BY table_name ORDER BY response_ts DESC NULLS LAST) AS INTEGER) AS batch_rank,
       n_rows
FROM t
"""


def _null_count_sql(table: str, column: str, double: bool) -> str:
    cond = f"{column} IS NULL" + (f" OR isnan({column})" if double else "")
    return f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER (WHERE {cond}) AS null_count FROM {table}"


REQUIRED_COLUMN_NULLS_SQL = "\nUNION ALL\n".join(
    _null_count_sql(t, c, c in ("Longitude", "Latitude")) for t, cols in REQUIRED_BY_TABLE.items() for c in cols
)

NULL_PROFILE_BY_BATCH_SQL = """
SELECT ResponseTimestamp AS response_ts, count(*) AS n_rows,
  count(*) FILTER (WHERE StopPointName IS NULL) AS null_stop_name,
  count(*) FILTER (WHERE DestinationShortName IS NULL) AS null_short_name,
  count(*) FILTER (WHERE ExpectedArrivalTime IS NULL) AS null_arrival,
  count(*) FILTER (WHERE ExpectedDepartureTime IS NULL) AS null_departure,
  count(*) FILTER (WHERE IsCheckOut IS NULL) AS null_checkout,
  count(*) FILTER (WHERE LineRef IS NULL) AS null_line,
  count(*) FILTER (WHERE DirectionRef IS NULL) AS null_direction
FROM raw_calls WHERE ResponseTimestamp IS NOT NULL GROUP BY 1
"""

DUPLICATE_CALL_KEYS_SQL = f"""
SELECT {_KEY_SQL}, count(*) AS n_rows, min(id) AS first_id
FROM raw_calls WHERE {_KEY_COMPLETE_SQL}
GROUP BY {_KEY_SQL} HAVING count(*) > 1
"""

DIRECTION_KEY_COLLISIONS_SQL = f"""
WITH t AS (SELECT DISTINCT LineRef, DirectionRef, DestinationName FROM raw_calls
           WHERE LineRef IS NOT NULL AND DirectionRef IS NOT NULL AND DestinationName IS NOT NULL)
SELECT md5({_LABEL_SQL}) AS id, min({_LABEL_SQL}) AS label, count(*) AS n_triples
FROM t GROUP BY 1 HAVING count(*) > 1
"""

DIRECTION_UPSERT_CONFLICTS_SQL = f"""
WITH s AS ({SILVER_CALLS_LATEST_SQL}),
v AS (SELECT DISTINCT md5({_LABEL_SQL}) AS id, DirectionRef, DestinationName, DestinationShortName, Via, ResponseTimestamp FROM s)
SELECT id, count(*) AS n_variants,
       CAST(count(DISTINCT Via) + max(CASE WHEN Via IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_vias
FROM v GROUP BY id HAVING count(*) > 1
"""

_STOP_COLS = ", ".join(specs.STOP_FIELDS)
_STOP_FULL = " AND ".join(f"{c} IS NOT NULL" for c in specs.STOP_FIELDS) + " AND NOT isnan(Longitude) AND NOT isnan(Latitude)"

STOP_KEEP_LAST_LOSSES_SQL = f"""
WITH c AS (SELECT {_STOP_COLS}, min(ingest_seq) AS ingest_seq FROM raw_stops
           WHERE ResponseTimestamp = (SELECT max(ResponseTimestamp) FROM raw_stops) GROUP BY ALL),
f AS (SELECT *, coalesce({_STOP_FULL}, false) AS is_full FROM c),
l AS (SELECT StopCode, max(ingest_seq) AS dropped_seq, arg_max(is_full, ingest_seq) AS last_full,
             max(ingest_seq) FILTER (WHERE is_full) AS complete_seq FROM f GROUP BY StopCode)
SELECT StopCode, dropped_seq, complete_seq FROM l WHERE NOT last_full AND complete_seq IS NOT NULL
"""

_ALL_BUT_ID = ", ".join(c for c in specs.CALLS.names if c != "id")
_CALL_FULL = " AND ".join(f"{c} IS NOT NULL" for c in specs.CALL_REQUIRED)

TIMETABLE_SILVER_REJECTS_SQL = f"""
WITH b AS (SELECT * FROM raw_calls WHERE ResponseTimestamp = (SELECT max(ResponseTimestamp) FROM raw_calls)),
r AS (SELECT *, row_number() OVER (PARTITION BY {_ALL_BUT_ID} ORDER BY id) AS dup_rn,
             coalesce({_CALL_FULL}, false) AS is_full FROM b),
k AS (SELECT id, row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY id) AS key_rn
      FROM r WHERE IsCheckOut AND dup_rn = 1 AND is_full),
x AS (SELECT r.id, CASE WHEN IsCheckOut IS NOT TRUE THEN 'not_checked_out'
                        WHEN dup_rn > 1 THEN 'duplicate_row'
                        WHEN NOT is_full THEN 'incomplete'
                        WHEN key_rn > 1 THEN 'duplicate_key' END AS reason
      FROM r LEFT JOIN k ON r.id = k.id)
SELECT id, reason FROM x WHERE reason IS NOT NULL
"""

POLL_GAPS_SQL = """
WITH p AS (SELECT DISTINCT ResponseTimestamp AS ts FROM raw_calls WHERE ResponseTimestamp IS NOT NULL),
g AS (SELECT lag(ts) OVER (ORDER BY ts) AS prev_ts, ts AS next_ts FROM p)
SELECT prev_ts, next_ts, (epoch_us(next_ts) - epoch_us(prev_ts)) // 1000000 AS gap_seconds
FROM g WHERE prev_ts IS NOT NULL AND (epoch_us(next_ts) - epoch_us(prev_ts)) // 1000000 > 1800
"""


# ---------------------------------------------------------------- monitoring


def quarantine_report_of(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rejected saved responses per feed, reason and storage day."""
    from quaystar.plans.feeds import FEEDS

    parts = []
    for feed, responses in feeds.items():
        c = classify_responses(responses, FEEDS[feed])
        parts.append(
            c.where(F.col("status") == "rejected").select(
                F.lit(feed).alias("feed"), "reason", F.to_date("fetched_at").alias("fetched_date"), "fetched_at", "source_path"
            )
        )
    rej = reduce(DataFrame.unionByName, parts)
    return rej.groupBy("feed", "reason", "fetched_date").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min("source_path").alias("example_path"),
    )


def quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected saved responses per feed, reason and day, to follow outages."""
    names = {"timetable": "timetable_responses", "lines": "line_responses", "stops": "stop_responses"}
    return quarantine_report_of({f: read_source(spark, source_dir, t) for f, t in names.items()})


def dimension_coverage_of(silver_calls: DataFrame, stations: DataFrame, lines: DataFrame) -> DataFrame:
    """Per poll date, silver calls and how many miss a station or a line in the
    dimensions - the share of predictions the fact table cannot hold."""
    from quaystar.operators.load import dimension_keys

    st = dimension_keys(stations, "StopCode").withColumn("_st", F.lit(True))
    li = dimension_keys(lines, "LineRef").withColumn("_li", F.lit(True))
    j = silver_calls.select(F.to_date(TS).alias("poll_date"), "StopCode", "LineRef").join(st, "StopCode", "left").join(li, "LineRef", "left")
    return j.groupBy("poll_date").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("_st").isNull()).alias("n_unknown_station"),
        F.count_if(F.col("_li").isNull()).alias("n_unknown_line"),
        F.count_if(F.col("_st").isNotNull() & F.col("_li").isNotNull()).alias("n_in_fact"),
    )


def dimension_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily share of promoted calls whose stop and line are known to the dimensions."""
    from quaystar.plans.silver import lines_state, silver_calls_all, stations_of, stops_state

    return dimension_coverage_of(
        silver_calls_all(read_source(spark, source_dir, "raw_calls")),
        stations_of(stops_state(read_source(spark, source_dir, "raw_stops"))),
        lines_state(read_source(spark, source_dir, "raw_lines")),
    )


DIMENSION_COVERAGE_SQL = f"""
WITH s AS ({SILVER_CALLS_PENDING_SQL}), st AS ({STOPS_REPLAY_SQL}), li AS ({LINES_REPLAY_SQL})
SELECT CAST(ResponseTimestamp AS DATE) AS poll_date, count(*) AS n_calls,
       count(*) FILTER (WHERE StopCode NOT IN (SELECT StopCode FROM st)) AS n_unknown_station,
       count(*) FILTER (WHERE LineRef NOT IN (SELECT LineRef FROM li)) AS n_unknown_line,
       count(*) FILTER (WHERE StopCode IN (SELECT StopCode FROM st) AND LineRef IN (SELECT LineRef FROM li)) AS n_in_fact
FROM s GROUP BY 1
"""
