"""Saved feed responses -> bronze tables.

Each response is classified (parsed or rejected with a reason), parsed responses are
unnested to one row per record, and candidates are appended to the bronze table
unless an earlier candidate or a stored row has the same key (insert-if-new). New ids
continue after the stored ones in arrival order: (fetched_at, response_id, positions).
Rejected responses go to a quarantine table instead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar import specs
from quaystar.operators.load import assign_ids, insert_ignore
from quaystar.operators.nested import FeedSpec, classify, unknown_field_occurrences, unnest
from quaystar.plans.feeds import FEEDS, LINES, STOPS, TIMETABLE
from quaystar.plans.common import seeded_warehouse, written
from quaystar.sources.inputs import read_source
from quaystar.sources.warehouse import Warehouse

RESPONSE_ORDER = ["fetched_at", "response_id"]


# ---------------------------------------------------------------- classification


def classify_responses(responses: DataFrame, feed: FeedSpec) -> DataFrame:
    return classify(responses, feed)


def payload_report(responses: DataFrame, feed: FeedSpec) -> DataFrame:
    """One row per saved response: status, reason, element counts, response time."""
    c = classify(responses, feed)
    return c.select("response_id", "status", "reason", *[n for n, _ in feed.counts], "response_ts")


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "rejected").select("response_id", "source_path", "fetched_at", "reason")


def parsed(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "parsed")


# ---------------------------------------------------------------- unnesting

CALL_UNNEST_COLUMNS = [
    "response_id",
    "journey_pos",
    "call_pos",
    "journey_ref",
    "LineRef",
    "DirectionRef",
    "StopCode",
    "StopPointName",
    "DestinationName",
    "DestinationShortName",
    "Via",
    "ExpectedDepartureTime",
    "ExpectedArrivalTime",
    "IsRealTime",
    "IsCheckOut",
    "ResponseTimestamp",
]


def call_records(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per predicted call of every parsed timetable response."""
    keep = keep or ["response_id"]
    rows = unnest(classify(responses, TIMETABLE), TIMETABLE, keep=keep)
    return rows.select(*keep, *[c for c in CALL_UNNEST_COLUMNS if c not in keep])


def line_records(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep or ["response_id"]
    rows = unnest(classify(responses, LINES), LINES, keep=keep)
    return rows.select(*keep, "pos", *specs.LINE_FIELDS)


def stop_records(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep or ["response_id"]
    rows = unnest(classify(responses, STOPS), STOPS, keep=keep)
    return rows.select(*keep, "pos", *specs.STOP_FIELDS)


def unknown_fields(feeds: dict[str, DataFrame]) -> DataFrame:
    """Keys the loads do not read, per feed and path: responses holding the path and
    total occurrences. ``feeds`` maps a feed name to its saved responses."""
    parts = []
    for name, responses in feeds.items():
        spec = FEEDS[name]
        occ = unknown_field_occurrences(parsed(classify(responses, spec)), spec, keep=["response_id"])
        parts.append(occ.withColumn("feed", F.lit(name)))
    occ = parts[0]
    for p in parts[1:]:
        occ = occ.unionByName(p)
    return occ.groupBy("feed", "field_path").agg(
        F.count_distinct("response_id").alias("responses"), F.count(F.lit(1)).alias("occurrences")
    )


# ---------------------------------------------------------------- loads (pure)


def _new_rows(
    spec: FeedSpec,
    responses: DataFrame,
    target: DataFrame,
    key: list[str],
    id_col: str,
    schema,
    prune_on: str | None,
    cache: bool,
    start: int | None = None,
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Rows to append (ids continuing after the target's), rejects, cached frames.

    With ``cache`` the parsed responses and the candidates are kept (memory, then
    disk) for the few passes of one load, so each body is parsed once; the caller
    releases them after the write.
    """
    c = classify(responses, spec).drop("body")
    if cache:
        c = c.persist(StorageLevel.MEMORY_AND_DISK)
    order = [*RESPONSE_ORDER, *([spec.parent_pos] if spec.parent_pos else []), spec.record_pos]
    cand = unnest(c, spec, keep=RESPONSE_ORDER)
    if cache:
        cand = cand.persist(StorageLevel.MEMORY_AND_DISK)
    new = insert_ignore(target, cand, key, order, prune_on=prune_on)
    if cache:  # numbering reads the rows twice
        new = written(new, "new-records")
    if start is None:
        start = target.agg(F.max(id_col)).first()[0] or 0
    # Buckets: a response, split every 4096 parent records, so one huge response
    # is numbered by several tasks.
    parent = spec.parent_pos or spec.record_pos
    bucket = [*[F.col(x) for x in RESPONSE_ORDER], F.floor(F.col(parent) / F.lit(4096))]
    rows = assign_ids(new, order, bucket=bucket, start=start, id_col=id_col)
    return rows.select(*schema.names), rejected(c), ([c, cand] if cache else [])


def new_calls(responses: DataFrame, target: DataFrame, cache: bool = False):
    """(rows to append to the bronze calls, rejected responses)."""
    rows, rejects, _ = _new_rows(TIMETABLE, responses, target, specs.CALL_KEY, "id", specs.CALLS, "ExpectedDepartureTime", cache)
    return rows, rejects


def new_lines(responses: DataFrame, target: DataFrame, cache: bool = False):
    """(line versions to append to the bronze lines, rejected responses)."""
    rows, rejects, _ = _new_rows(LINES, responses, target, specs.LINE_VERSION_KEY, "ingest_seq", specs.RAW_LINES, None, cache)
    return rows, rejects


def new_stops(responses: DataFrame, target: DataFrame, cache: bool = False):
    """(stop records to append to the bronze stops, rejected responses)."""
    rows, rejects, _ = _new_rows(STOPS, responses, target, specs.STOP_RECORD_KEY, "ingest_seq", specs.RAW_STOPS, "ResponseTimestamp", cache)
    return rows, rejects


_LOADERS = {
    "timetable": (TIMETABLE, specs.CALL_KEY, "id", specs.CALLS, "ExpectedDepartureTime", "raw_calls", "quarantine_timetable"),
    "lines": (LINES, specs.LINE_VERSION_KEY, "ingest_seq", specs.RAW_LINES, None, "raw_lines", "quarantine_lines"),
    "stops": (STOPS, specs.STOP_RECORD_KEY, "ingest_seq", specs.RAW_STOPS, "ResponseTimestamp", "raw_stops", "quarantine_stops"),
}


def load_feed(
    wh: Warehouse, feed: str, responses: DataFrame, batch: str | None = None, through: int | None = None
) -> DataFrame:
    """Append a feed's new records to its bronze table and quarantine the rejects.

    A ``batch`` that is already loaded (a retry) adds nothing. The quarantine is
    written first, so a batch found in the bronze table is complete.
    """
    spec, key, id_col, schema, prune_on, table, quarantine = _LOADERS[feed]
    done = wh.batch_rows(table, batch)
    if done is not None:
        return done
    start = wh.newest_max(table, id_col) or 0
    rows, rejects, cached = _new_rows(spec, responses, wh.read(table), key, id_col, schema, prune_on, cache=True, start=start)
    try:
        wh.write(quarantine, rejects, batch=batch, check=False)
        return wh.write(table, rows, batch=batch, through=through)
    finally:
        for df in cached:
            df.unpersist()


def load_new_responses(wh: Warehouse, feed: str, responses: DataFrame) -> None:
    """Load the saved responses that no earlier run on these tables has loaded.

    Their ids are listed in ``claimed_<feed>`` before the load, and the bronze load
    names the list that it covers. A run that finds a list without its load finishes
    that one first, so a stop at any point neither loses nor repeats responses.
    ``responses`` must still hold the responses of an unfinished list.
    """
    table, claims = _LOADERS[feed][5], f"claimed_{feed}"

    def finish() -> None:
        for number, path in wh.loads(claims):
            if number > (wh.covered(table) or 0):
                ids = wh.spark.read.schema(specs.CLAIMED).parquet(path)
                load_feed(wh, feed, responses.join(ids, "response_id", "left_semi"), batch=f"{claims}:{number}", through=number)

    finish()
    new = responses.select("response_id").join(wh.read(claims), "response_id", "left_anti")
    if not new.isEmpty():
        wh.write(claims, new, check=False)
        finish()


# ---------------------------------------------------------------- registered jobs


def parse_timetable_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every saved timetable response: parsed, or rejected with a reason."""
    return payload_report(read_source(spark, source_dir, "timetable_responses"), TIMETABLE)


def parse_line_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every saved lines-discovery response."""
    return payload_report(read_source(spark, source_dir, "line_responses"), LINES)


def parse_stop_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every saved stop-points response."""
    return payload_report(read_source(spark, source_dir, "stop_responses"), STOPS)


def unnest_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per predicted call of the parsed timetable responses, no de-duplication."""
    return call_records(read_source(spark, source_dir, "timetable_responses"))


def unnest_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per line record of the parsed lines responses."""
    return line_records(read_source(spark, source_dir, "line_responses"))


def unnest_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per stop record of the parsed stop-points responses."""
    return stop_records(read_source(spark, source_dir, "stop_responses"))


def payload_unknown_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields of parsed responses that the loads do not read, to watch schema drift."""
    return unknown_fields(
        {
            "timetable": read_source(spark, source_dir, "timetable_responses"),
            "lines": read_source(spark, source_dir, "line_responses"),
            "stops": read_source(spark, source_dir, "stop_responses"),
        }
    )


def timetable_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the new calls of the saved timetable responses to bronze; return them."""
    wh = seeded_warehouse(spark, source_dir, "timetable-bronze")
    return load_feed(wh, "timetable", read_source(spark, source_dir, "timetable_responses"))


def lines_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append new line versions of the saved lines responses to bronze; return them."""
    wh = seeded_warehouse(spark, source_dir, "lines-bronze")
    return load_feed(wh, "lines", read_source(spark, source_dir, "line_responses"))


def stops_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the saved stop snapshots to bronze, skipping held records; return them."""
    wh = seeded_warehouse(spark, source_dir, "stops-bronze")
    return load_feed(wh, "stops", read_source(spark, source_dir, "stop_responses"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain-SQL statements of the record-feed classification (JSON functions of DuckDB).


def _record_payloads_sql(table: str, root: str, records: str) -> str:
    shape_ok = (
        f"coalesce(json_type(body, '$.{root}') = 'OBJECT', false) "
        f"AND coalesce(json_type(body, '$.{root}.{records}'), 'NULL') IN ('ARRAY', 'NULL')"
    )
    ts = f"json_extract_string(body, '$.{root}.ResponseTimestamp')"
    return f"""
WITH c AS (
  SELECT response_id, body,
         CASE WHEN body IS NULL THEN 'null_body'
              WHEN NOT json_valid(body) THEN 'invalid_json'
              WHEN NOT ({shape_ok}) THEN 'wrong_shape' END AS reason
  FROM {table})
SELECT response_id,
       CASE WHEN reason IS NULL THEN 'parsed' ELSE 'rejected' END AS status,
       reason,
       CASE WHEN reason IS NULL THEN CAST(coalesce(json_array_length(body, '$.{root}.{records}'), 0) AS BIGINT) END AS n_records,
       CASE WHEN reason IS NULL THEN TRY_CAST(regexp_replace({ts}, '([+-][0-9]{{2}}:[0-9]{{2}}|Z)$', '') AS TIMESTAMP) END AS response_ts
FROM c
"""


PARSE_LINE_PAYLOADS_SQL = _record_payloads_sql("line_responses", "LinesDelivery", "AnnotatedLineRef")
PARSE_STOP_PAYLOADS_SQL = _record_payloads_sql("stop_responses", "StopPointsDelivery", "AnnotatedStopPointRef")

_ETD = "$.ServiceDelivery.EstimatedTimetableDelivery"
_FRAMES = f"{_ETD}[*].EstimatedJourneyVersionFrame"
_JOURNEYS = f"{_FRAMES}[*].EstimatedVehicleJourney"
_CALLS = f"{_JOURNEYS}[*].EstimatedCalls"


def _arrays_where_present(path: str) -> str:
    return f"len(list_filter(json_type(body, '{path}'), lambda t: t NOT IN ('ARRAY', 'NULL'))) = 0"


PARSE_TIMETABLE_PAYLOADS_SQL = f"""
WITH c AS (
  SELECT response_id, body,
    CASE WHEN body IS NULL THEN 'null_body'
         WHEN NOT json_valid(body) THEN 'invalid_json'
         WHEN NOT (coalesce(json_type(body, '$.ServiceDelivery') = 'OBJECT', false)
                   AND coalesce(json_type(body, '{_ETD}'), 'NULL') IN ('ARRAY', 'NULL')
                   AND {_arrays_where_present(_FRAMES)}
                   AND {_arrays_where_present(_JOURNEYS)}
                   AND {_arrays_where_present(_CALLS)}) THEN 'wrong_shape' END AS reason
  FROM timetable_responses)
SELECT response_id, CASE WHEN reason IS NULL THEN 'parsed' ELSE 'rejected' END AS status, reason,
  CASE WHEN reason IS NULL THEN CAST(coalesce(list_sum(json_array_length(body, '{_JOURNEYS}')), 0) AS BIGINT) END AS n_journeys,
  CASE WHEN reason IS NULL THEN CAST(coalesce(list_sum(json_array_length(body, '{_CALLS}')), 0) AS BIGINT) END AS n_calls,
  CASE WHEN reason IS NULL THEN TRY_CAST(regexp_replace(json_extract_string(body, '{_ETD}[0].ResponseTimestamp'),
       '([+-][0-9]{{2}}:[0-9]{{2}}|Z)$', '') AS TIMESTAMP) END AS response_ts
FROM c
"""


def _unnest_records_sql(table: str, classify_sql: str, root: str, records: str, fields: list[tuple[str, str, str]]) -> str:
    cols = ",\n       ".join(f"TRY_CAST(json_extract_string(rec, '$.{path}') AS {typ}) AS {name}" for name, path, typ in fields)
    return f"""
WITH p AS ({classify_sql}),
r AS (SELECT t.response_id, json_extract(t.body, '$.{root}.{records}[*]') AS recs,
             TRY_CAST(regexp_replace(json_extract_string(t.body, '$.{root}.ResponseTimestamp'), '([+-][0-9]{{2}}:[0-9]{{2}}|Z)$', '')
                      AS TIMESTAMP) AS ResponseTimestamp
      FROM {table} t JOIN p ON t.response_id = p.response_id WHERE p.status = 'parsed'),
e AS (SELECT response_id, ResponseTimestamp, generate_subscripts(recs, 1) - 1 AS pos, unnest(recs) AS rec FROM r)
SELECT response_id, CAST(pos AS INTEGER) AS pos,
       {cols},
       ResponseTimestamp
FROM e
"""


UNNEST_LINES_SQL = _unnest_records_sql(
    "line_responses",
    PARSE_LINE_PAYLOADS_SQL,
    "LinesDelivery",
    "AnnotatedLineRef",
    [
        ("LineRef", "LineRef", "VARCHAR"),
        ("LineName", "LineName", "VARCHAR"),
        ("RouteType", "Extension.RouteType", "VARCHAR"),
        ("RouteColor", "Extension.RouteColor", "VARCHAR"),
        ("RouteTextColor", "Extension.RouteTextColor", "VARCHAR"),
        ("LineHidden", "Extension.LineHidden", "BOOLEAN"),
    ],
)

UNNEST_STOPS_SQL = _unnest_records_sql(
    "stop_responses",
    PARSE_STOP_PAYLOADS_SQL,
    "StopPointsDelivery",
    "AnnotatedStopPointRef",
    [
        ("StopPointRef", "StopPointRef", "VARCHAR"),
        ("StopName", "StopName", "VARCHAR"),
        ("Longitude", "Location.Longitude", "DOUBLE"),
        ("Latitude", "Location.Latitude", "DOUBLE"),
        ("StopCode", "Extension.StopCode", "VARCHAR"),
        ("LogicalStopCode", "Extension.LogicalStopCode", "VARCHAR"),
        ("IsFlexhopStop", "Extension.IsFlexhopStop", "BOOLEAN"),
    ],
)


def _ts_sql(expr: str) -> str:
    return f"TRY_CAST(regexp_replace({expr}, '([+-][0-9]{{2}}:[0-9]{{2}}|Z)$', '') AS TIMESTAMP)"


def unnest_calls_sql(*more: str) -> str:
    """The calls of parsed responses; ``more`` adds columns of the journey ``j``."""
    return f"""
WITH p AS ({PARSE_TIMETABLE_PAYLOADS_SQL}),
r AS (SELECT t.response_id, json_extract(t.body, '{_ETD}[*]') AS ds
      FROM timetable_responses t JOIN p ON t.response_id = p.response_id WHERE p.status = 'parsed'),
d AS (SELECT response_id, generate_subscripts(ds, 1) AS di, unnest(ds) AS d FROM r),
f AS (SELECT response_id, di, json_extract_string(d, '$.ResponseTimestamp') AS rt,
             generate_subscripts(json_extract(d, '$.EstimatedJourneyVersionFrame[*]'), 1) AS fi,
             unnest(json_extract(d, '$.EstimatedJourneyVersionFrame[*]')) AS f FROM d),
j AS (SELECT response_id, di, fi, rt,
             generate_subscripts(json_extract(f, '$.EstimatedVehicleJourney[*]'), 1) AS ji,
             unnest(json_extract(f, '$.EstimatedVehicleJourney[*]')) AS j FROM f),
jp AS (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY di, fi, ji) - 1 AS journey_pos FROM j),
c AS (SELECT response_id, journey_pos, rt, j,
             generate_subscripts(json_extract(j, '$.EstimatedCalls[*]'), 1) - 1 AS call_pos,
             unnest(json_extract(j, '$.EstimatedCalls[*]')) AS c FROM jp)
SELECT response_id, CAST(journey_pos AS INTEGER) AS journey_pos, CAST(call_pos AS INTEGER) AS call_pos,
       json_extract_string(j, '$.FramedVehicleJourneyRef.DatedVehicleJourneyRef') AS journey_ref,
       json_extract_string(j, '$.LineRef') AS LineRef,
       json_extract_string(j, '$.DirectionRef') AS DirectionRef,
       json_extract_string(c, '$.StopPointRef') AS StopCode,
       json_extract_string(c, '$.StopPointName') AS StopPointName,
       json_extract_string(c, '$.DestinationName') AS DestinationName,
       json_extract_string(c, '$.DestinationShortName') AS DestinationShortName,
       json_extract_string(c, '$.Via') AS Via,
       {_ts_sql("json_extract_string(c, '$.ExpectedDepartureTime')")} AS ExpectedDepartureTime,
       {_ts_sql("json_extract_string(c, '$.ExpectedArrivalTime')")} AS ExpectedArrivalTime,
       TRY_CAST(json_extract_string(c, '$.Extension.IsRealTime') AS BOOLEAN) AS IsRealTime,
       TRY_CAST(json_extract_string(c, '$.Extension.IsCheckOut') AS BOOLEAN) AS IsCheckOut,
       {", ".join([_ts_sql("rt") + " AS ResponseTimestamp", *more])}
FROM c
"""


UNNEST_CALLS_SQL = unnest_calls_sql()


def _bronze_load_sql(unnest_sql: str, responses: str, target: str, key: list[str], columns: list[str],
                     positions: list[str], id_col: str) -> str:
    order = ", ".join(["t.fetched_at", "u.response_id", *[f"u.{p}" for p in positions]])
    complete = " AND ".join(f"{k} IS NOT NULL" for k in key)
    held = " AND ".join(f"h.{k} = k.{k}" for k in key)
    new_id = f"CAST((SELECT max({id_col}) FROM {target}) + row_number() OVER (ORDER BY arrival) AS BIGINT) AS {id_col}"
    # Bronze calls put the id first; lines and stops put the sequence last.
    select = [new_id, *columns] if id_col == "id" else [*columns, new_id]
    return f"""
WITH u AS ({unnest_sql}),
cand AS (SELECT u.*, row_number() OVER (ORDER BY {order}) AS arrival
         FROM u JOIN {responses} t ON u.response_id = t.response_id),
k AS (SELECT *, coalesce({complete}, false) AS complete_key,
             row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY arrival) AS rn FROM cand),
n AS (SELECT * FROM k
      WHERE NOT complete_key OR (rn = 1 AND NOT EXISTS (SELECT 1 FROM {target} h WHERE {held})))
SELECT {", ".join(select)}
FROM n
"""


TIMETABLE_TO_BRONZE_SQL = _bronze_load_sql(
    UNNEST_CALLS_SQL, "timetable_responses", "raw_calls", specs.CALL_KEY, specs.CALL_FIELDS, ["journey_pos", "call_pos"], "id"
)
LINES_TO_BRONZE_SQL = _bronze_load_sql(
    UNNEST_LINES_SQL, "line_responses", "raw_lines", specs.LINE_VERSION_KEY, specs.LINE_FIELDS, ["pos"], "ingest_seq"
)
STOPS_TO_BRONZE_SQL = _bronze_load_sql(
    UNNEST_STOPS_SQL, "stop_responses", "raw_stops", specs.STOP_RECORD_KEY, specs.STOP_FIELDS, ["pos"], "ingest_seq"
)
