"""Declarations of the stored tables and of the three feeds.

Schemas are explicit on both read and write: Parquet keeps no NOT NULL, so required
columns and keys are listed here and checked before every write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
B = T.BooleanType()
D = T.DoubleType()
L = T.LongType()


def struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# ---------------------------------------------------------------- saved responses

RESPONSES = struct(
    ("response_id", L),
    ("fetched_at", T.TimestampType()),
    ("http_status", T.IntegerType()),
    ("source_path", S),
    ("body", S),
)

# ---------------------------------------------------------------- calls (timetable)

CALL_COLUMNS = [
    ("StopCode", S),
    ("StopPointName", S),
    ("DestinationName", S),
    ("DestinationShortName", S),
    ("Via", S),
    ("ExpectedDepartureTime", TS),
    ("ExpectedArrivalTime", TS),
    ("IsRealTime", B),
    ("IsCheckOut", B),
    ("LineRef", S),
    ("DirectionRef", S),
    ("ResponseTimestamp", TS),
]
CALLS = struct(("id", L), *CALL_COLUMNS)
CALL_FIELDS = [n for n, _ in CALL_COLUMNS]

# The call key: every call column except id, Via and ResponseTimestamp.
CALL_KEY = [
    "StopCode",
    "StopPointName",
    "DestinationName",
    "DestinationShortName",
    "ExpectedDepartureTime",
    "ExpectedArrivalTime",
    "IsRealTime",
    "IsCheckOut",
    "LineRef",
    "DirectionRef",
]
CALL_REQUIRED = [c for c in CALL_FIELDS if c != "Via"]

# ---------------------------------------------------------------- lines

LINE_COLUMNS = [
    ("LineRef", S),
    ("LineName", S),
    ("RouteType", S),
    ("RouteColor", S),
    ("RouteTextColor", S),
    ("LineHidden", B),
    ("ResponseTimestamp", TS),
]
LINES = struct(*LINE_COLUMNS)
RAW_LINES = struct(*LINE_COLUMNS, ("ingest_seq", L))
LINE_FIELDS = [n for n, _ in LINE_COLUMNS]
# Bronze lines conflict on every column except the timestamp.
LINE_VERSION_KEY = [c for c in LINE_FIELDS if c != "ResponseTimestamp"]
LINE_REQUIRED = ["LineRef", "LineName", "RouteType", "LineHidden", "ResponseTimestamp"]

# ---------------------------------------------------------------- stops

STOP_COLUMNS = [
    ("StopPointRef", S),
    ("StopName", S),
    ("Longitude", D),
    ("Latitude", D),
    ("StopCode", S),
    ("LogicalStopCode", S),
    ("IsFlexhopStop", B),
    ("ResponseTimestamp", TS),
]
STOPS = struct(*STOP_COLUMNS)
RAW_STOPS = struct(*STOP_COLUMNS, ("ingest_seq", L))
STOP_FIELDS = [n for n, _ in STOP_COLUMNS]
# Bronze stops conflict on all eight columns, the timestamp included (full snapshots).
STOP_RECORD_KEY = list(STOP_FIELDS)

STATION_FIELDS = [
    "StopCode",
    "LogicalStopCode",
    "StopName",
    "StopPointRef",
    "Longitude",
    "Latitude",
    "IsFlexhopStop",
    "ResponseTimestamp",
]
STATIONS = T.StructType([STOPS[c] for c in STATION_FIELDS])

# ---------------------------------------------------------------- gold

DIRECTIONS = struct(
    ("id", S),
    ("DirectionRef", S),
    ("DestinationName", S),
    ("DestinationShortName", S),
    ("Via", S),
    ("ResponseTimestamp", TS),
)
DIRECTION_REQUIRED = ["id", "DirectionRef", "DestinationName", "DestinationShortName", "ResponseTimestamp"]

FACT = struct(
    ("id", S),
    ("StopCode", S),
    ("LineRef", S),
    ("DirectionRef", S),
    ("ExpectedDepartureTime", TS),
    ("ExpectedArrivalTime", TS),
)
FACT_REQUIRED = ["id", "StopCode", "LineRef", "DirectionRef", "ExpectedDepartureTime"]

QUARANTINE = struct(
    ("response_id", L),
    ("source_path", S),
    ("fetched_at", T.TimestampType()),
    ("reason", S),
)
# Saved responses that a load has taken on.
CLAIMED = struct(("response_id", L))
DIRECTION_CONFLICTS = struct(("id", S), ("n_variants", L), ("n_vias", L))
ORPHAN_CALLS = struct(("id", L), ("StopCode", S), ("LineRef", S), ("missing", S))
# A station's attributes, and from when until when they held.
STATION_ATTRIBUTES = [c for c in STATION_FIELDS if c not in ("StopCode", "ResponseTimestamp")]
STATION_VERSIONS = T.StructType([STOPS["StopCode"], T.StructField("valid_from", TS), T.StructField("valid_to", TS), *[STOPS[c] for c in STATION_ATTRIBUTES]])
LINE_HOUR_STOPS = struct(("LineRef", S), ("dep_date", T.DateType()), ("dep_hour", T.IntegerType()), ("StopCode", S), ("n_predictions", L), ("n_new", L))
COMING_CALLS = struct(
    ("ResponseTimestamp", TS), ("StopCode", S), ("journey_ref", S), ("LineRef", S), ("DestinationName", S), ("ExpectedDepartureTime", TS), ("IsRealTime", B), ("response_id", L), ("call_pos", T.IntegerType())
)
DEPARTURE_BOARD = struct(("StopCode", S), ("rank", T.IntegerType()), ("journey_ref", S), ("LineRef", S), ("DestinationName", S), ("ExpectedDepartureTime", TS), ("IsRealTime", B))
ARRIVAL_PREDICTIONS = struct(
    ("journey_ref", S), ("StopCode", S), ("ResponseTimestamp", TS), ("LineRef", S), ("ExpectedArrivalTime", TS), ("response_id", L), ("journey_pos", T.IntegerType()), ("call_pos", T.IntegerType())
)
PREDICTION_ERRORS = struct(
    ("journey_ref", S), ("StopCode", S), ("ResponseTimestamp", TS), ("LineRef", S), ("predicted_arrival", TS), ("outcome_arrival", TS), ("error_s", L), ("revision", L)
)
# What a withdrawal of responses changes in other tables: rows to leave out, and rows that
# take their place (``removed`` is false). Ids are text, as each table has its own kind.
CORRECTIONS = struct(("corrects", S), ("id", S), ("removed", B), *CALL_COLUMNS)
LINE_WINDOWS = struct(("window_start", TS), ("LineRef", S), ("n_calls", L), ("n_realtime", L))


@dataclass(frozen=True)
class TableSpec:
    """A stored table: schema, key, required columns, and how writes combine."""

    name: str
    schema: T.StructType
    mode: str  # "append": every load adds rows; "snapshot": each load is the whole table
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    references: tuple[tuple[str, str, str], ...] = field(default=())  # (column, table, column)
    # Rows of a load are sorted by these columns inside each file, so Parquet row-group
    # statistics let range filters on them skip most of the table.
    sort_by: tuple[str, ...] = ()
    # A snapshot table of corrections by ``id``, which readers of this table apply.
    corrected_by: str | None = None


TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in [
        TableSpec("raw_calls", CALLS, "append", ("id",), ("id",), sort_by=("ExpectedDepartureTime",), corrected_by="call_corrections"),
        TableSpec("raw_lines", RAW_LINES, "append", ("ingest_seq",), ("ingest_seq",)),
        TableSpec("raw_stops", RAW_STOPS, "append", ("ingest_seq",), ("ingest_seq",)),
        TableSpec("silver_calls", CALLS, "append", ("id",), tuple(["id", *CALL_REQUIRED]), sort_by=("ExpectedDepartureTime",), corrected_by="call_corrections"),
        TableSpec("silver_lines", LINES, "snapshot", ("LineRef",), tuple(LINE_REQUIRED)),
        TableSpec("silver_stops", STOPS, "snapshot", ("StopCode",), tuple(STOP_FIELDS)),
        TableSpec("dim_lines", LINES, "snapshot", ("LineRef",), tuple(LINE_REQUIRED)),
        TableSpec("dim_stations", STATIONS, "snapshot", ("StopCode",), tuple(STATION_FIELDS)),
        TableSpec("dim_directions", DIRECTIONS, "snapshot", ("id",), tuple(DIRECTION_REQUIRED)),
        TableSpec(
            "fact_calls",
            FACT,
            "append",
            ("id",),
            tuple(FACT_REQUIRED),
            (
                ("StopCode", "dim_stations", "StopCode"),
                ("LineRef", "dim_lines", "LineRef"),
                ("DirectionRef", "dim_directions", "id"),
            ),
            sort_by=("ExpectedDepartureTime",),
            corrected_by="call_corrections",
        ),
        TableSpec("quarantine_timetable", QUARANTINE, "append"),
        TableSpec("quarantine_lines", QUARANTINE, "append"),
        TableSpec("quarantine_stops", QUARANTINE, "append"),
        TableSpec("claimed_timetable", CLAIMED, "append"),
        TableSpec("claimed_lines", CLAIMED, "append"),
        TableSpec("claimed_stops", CLAIMED, "append"),
        TableSpec("call_corrections", CORRECTIONS, "snapshot", ("corrects", "id"), ("corrects", "id", "removed")),
        TableSpec("line_windows", LINE_WINDOWS, "snapshot", ("window_start", "LineRef")),
        TableSpec("direction_conflicts", DIRECTION_CONFLICTS, "append"),
        TableSpec("orphan_calls", ORPHAN_CALLS, "append"),
        TableSpec("station_versions", STATION_VERSIONS, "snapshot", ("StopCode", "valid_from"), ("StopCode", "valid_from")),
        TableSpec("line_hour_stops", LINE_HOUR_STOPS, "snapshot", ("LineRef", "dep_date", "dep_hour", "StopCode")),
        TableSpec("coming_calls", COMING_CALLS, "snapshot"),
        TableSpec("departure_board", DEPARTURE_BOARD, "snapshot", ("StopCode", "rank")),
        TableSpec("arrival_predictions", ARRIVAL_PREDICTIONS, "append", sort_by=("ResponseTimestamp",)),
        TableSpec("prediction_errors", PREDICTION_ERRORS, "append"),
    ]
}

# Saved-input tables, read from a source folder as ``<name>.parquet``.
SOURCES: dict[str, T.StructType] = {
    "raw_calls": CALLS,
    "raw_lines": RAW_LINES,
    "raw_stops": RAW_STOPS,
    "timetable_responses": RESPONSES,
    "line_responses": RESPONSES,
    "stop_responses": RESPONSES,
}
