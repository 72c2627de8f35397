"""Live views of the feed: departure boards, and how far predictions were off.

Each micro-batch of saved responses updates stored tables, all in set-based steps. A
micro-batch that is done again after a stop finds its own loads and adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar import specs
from quaystar.functions.timestamps import seconds_between
from quaystar.operators.batches import latest_batch
from quaystar.operators.clean import last_per_key
from quaystar.plans.bronze import UNNEST_CALLS_SQL, call_records
from quaystar.plans.common import written
from quaystar.session import run_dir
from quaystar.sources.warehouse import Warehouse
from quaystar.streaming.incremental import batch_name, stream_feed

TS = "ResponseTimestamp"
CALL = ["journey_ref", "StopCode"]
BOARD_ROWS = 3
#: A journey is predicted for less than this time, so older predictions of it don't change.
JOURNEY_SPAN = dt.timedelta(days=1)


# ---------------------------------------------------------------- departure board


def coming_calls(calls: DataFrame) -> DataFrame:
    """The departures that the newest poll still expects, one for each journey and stop.

    One more row, without a stop, keeps the poll's time: a poll in which nothing departs
    also outdates those before it."""
    newest = latest_batch(written(calls.select(*specs.COMING_CALLS.names), "calls"))
    coming = newest.where("journey_ref IS NOT NULL AND StopCode IS NOT NULL AND ExpectedDepartureTime >= ResponseTimestamp")
    poll = newest.limit(1).select(*[F.col(c) if c == TS else F.lit(None).alias(c) for c in newest.columns])
    return last_per_key(coming, CALL, ["response_id", "call_pos"]).unionByName(poll)


def next_departures(coming: DataFrame) -> DataFrame:
    """The first departures at each stop."""
    order = Window.partitionBy("StopCode").orderBy("ExpectedDepartureTime", "journey_ref")
    ranked = coming.where("StopCode IS NOT NULL").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= BOARD_ROWS).select(*specs.DEPARTURE_BOARD.names)


def board_handler(wh: Warehouse):
    """Micro-batch -> the newest poll's departures, and the board of each stop.

    All coming calls of the newest poll are kept, not only those on the boards: a poll can
    arrive in parts, and a later part can replace what an earlier one said.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch, batch_id)
        coming = wh.batch_rows("coming_calls", name)
        if coming is None:
            calls = call_records(batch).select(*specs.COMING_CALLS.names)
            coming = wh.write("coming_calls", coming_calls(wh.read("coming_calls").unionByName(calls)), batch=name)
        wh.write("departure_board", next_departures(coming), batch=name, unique_key=False)

    return handle


def stream_departure_board(wh: Warehouse, responses_path: str, checkpoint: str) -> DataFrame:
    """Brings the boards under ``wh`` up to date with the responses that arrived since the
    last run, and returns them. Older responses that arrive late change nothing."""
    stream_feed(wh, responses_path, "timetable", board_handler(wh), checkpoint).awaitTermination()
    return wh.read("departure_board")


def departure_board_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next departures at every stop, from the stream of timetable responses."""
    wh = Warehouse(spark, run_dir(spark, "departure-board"))
    return stream_departure_board(wh, f"{source_dir.rstrip('/')}/timetable_responses.parquet", f"{wh.root}/_checkpoints/board")


# ---------------------------------------------------------------- prediction errors


def arrival_predictions(calls: DataFrame) -> DataFrame:
    """One predicted arrival for each journey, stop and poll."""
    rows = calls.select(*specs.ARRIVAL_PREDICTIONS.names).dropna(subset=[*CALL, TS, "LineRef", "ExpectedArrivalTime"])
    return last_per_key(rows, [*CALL, TS], ["response_id", "journey_pos", "call_pos"])


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """How much later than predicted each call's last prediction says; the last prediction
    itself has no error. A call has few predictions, so its window is small."""
    call = Window.partitionBy(*CALL)
    rows = predictions.withColumns({"_last": F.max(TS).over(call), "outcome_arrival": F.max_by("ExpectedArrivalTime", TS).over(call)})
    return rows.where(F.col(TS) < F.col("_last")).select(
        *CALL, TS, "LineRef", F.col("ExpectedArrivalTime").alias("predicted_arrival"), "outcome_arrival", seconds_between("ExpectedArrivalTime", "outcome_arrival").alias("error_s")
    )


def error_handler(wh: Warehouse):
    """Micro-batch -> its predictions, and the errors of the calls that they concern.

    Errors are appended with the micro-batch's number; a reader takes the last of each
    (``current_errors``), so no stored table is ever rewritten."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch, batch_id)
        new = wh.write("arrival_predictions", arrival_predictions(call_records(batch)), batch=name, check=False)
        oldest = new.agg(F.min(TS)).first()[0]
        rows = wh.read("arrival_predictions")
        if oldest is not None:
            rows = rows.where(F.col(TS) >= F.lit(str(oldest - JOURNEY_SPAN)).cast("timestamp_ntz"))
        rows = rows.join(new.select(*CALL).distinct(), CALL, "left_semi")
        errors = prediction_errors(arrival_predictions(rows)).withColumn("revision", F.lit(batch_id))
        wh.write("prediction_errors", errors, batch=name, check=False)

    return handle


def current_errors(wh: Warehouse) -> DataFrame:
    """The error of each prediction by the outcomes known so far."""
    return last_per_key(wh.read("prediction_errors"), [*CALL, TS], ["revision"]).drop("revision")


def stream_prediction_errors(wh: Warehouse, responses_path: str, checkpoint: str) -> DataFrame:
    """Matches the predictions under ``wh`` with the responses that arrived since the last
    run, and returns all errors."""
    stream_feed(wh, responses_path, "timetable", error_handler(wh), checkpoint).awaitTermination()
    return current_errors(wh)


def live_prediction_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each predicted arrival with its later outcome, from the stream of responses."""
    wh = Warehouse(spark, run_dir(spark, "prediction-errors"))
    return stream_prediction_errors(wh, f"{source_dir.rstrip('/')}/timetable_responses.parquet", f"{wh.root}/_checkpoints/errors")


# ---------------------------------------------------------------- reference SQL (DuckDB)

DEPARTURE_BOARD_SQL = f"""
WITH u AS ({UNNEST_CALLS_SQL}),
n AS (
  SELECT * FROM u
  WHERE ResponseTimestamp = (SELECT max(ResponseTimestamp) FROM u) AND journey_ref IS NOT NULL AND StopCode IS NOT NULL
    AND ExpectedDepartureTime >= ResponseTimestamp
  QUALIFY row_number() OVER (PARTITION BY journey_ref, StopCode ORDER BY response_id DESC, call_pos DESC) = 1)
SELECT StopCode, CAST(row_number() OVER (PARTITION BY StopCode ORDER BY ExpectedDepartureTime, journey_ref) AS INT) AS rank,
       journey_ref, LineRef, DestinationName, ExpectedDepartureTime, IsRealTime
FROM n QUALIFY rank <= {BOARD_ROWS}
"""

PREDICTION_ERRORS_SQL = f"""
WITH p AS (
  SELECT * FROM ({UNNEST_CALLS_SQL})
  WHERE journey_ref IS NOT NULL AND StopCode IS NOT NULL AND LineRef IS NOT NULL
    AND ExpectedArrivalTime IS NOT NULL AND ResponseTimestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY journey_ref, StopCode, ResponseTimestamp ORDER BY response_id DESC, journey_pos DESC, call_pos DESC) = 1),
o AS (
  SELECT *, first_value(ExpectedArrivalTime) OVER w AS outcome, row_number() OVER w AS back
  FROM p WINDOW w AS (PARTITION BY journey_ref, StopCode ORDER BY ResponseTimestamp DESC))
SELECT journey_ref, StopCode, ResponseTimestamp, LineRef, ExpectedArrivalTime AS predicted_arrival, outcome AS outcome_arrival,
       date_diff('second', ExpectedArrivalTime, outcome) AS error_s
FROM o WHERE back > 1
"""
