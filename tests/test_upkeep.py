"""Stored versions, late facts and live views over several runs and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import ts
from compare import data_dir, duck, duck_rows, rows_of, spark_rows
from quaystar import specs
from quaystar.operators.history import join_as_of, versions
from quaystar.plans import gold, history, upkeep
from quaystar.sources.inputs import read_source
from quaystar.sources.warehouse import Warehouse
from quaystar.streaming import live


def test_versions_and_joins_with_them(spark):
    day = lambda d: dt.datetime(2025, 3, d)
    seen = [("a", day(1), "x"), ("a", day(2), "x"), ("a", day(4), None), ("a", day(5), None), ("a", day(6), "x"), ("b", day(3), "y")]
    found = versions(spark.createDataFrame(seen, "k string, at timestamp_ntz, v string"), ["k"], ["v"], "at")
    want = [("a", day(1), day(4), "x"), ("a", day(4), day(6), None), ("a", day(6), None, "x"), ("b", day(3), None, "y")]
    assert rows_of(map(tuple, found.collect())) == rows_of(want)
    asked = spark.createDataFrame([(1, "a", day(3)), (2, "a", day(4)), (3, "b", day(2)), (4, "c", day(9)), (5, None, day(9)), (6, "a", None)], "n int, k string, moment timestamp_ntz")
    got = {r.n: (r.valid_from, r.v) for r in join_as_of(asked, found, "k", "moment").collect()}
    assert got == {1: (day(1), "x"), 2: (day(4), None), **dict.fromkeys((3, 4, 5, 6), (None, None))}


def test_station_versions_with_late_snapshots(spark, scratch, data_root):
    """Snapshots loaded out of order, in three runs, give the versions of all at once."""
    stops = read_source(spark, data_dir("odd"), "raw_stops")
    parts = [stops.where(F.coalesce(F.dayofmonth("ResponseTimestamp") % 3, F.lit(0)) == k) for k in (1, 0, 2)]
    wh = Warehouse(spark, scratch)
    for part in parts:
        wh.write("raw_stops", part, check=False)
        history.run_station_versions(wh)
    assert spark_rows(history.run_station_versions(wh)) == spark_rows(history.station_versions(stops))


def test_late_facts_are_added_once(spark, scratch):
    """Made-up calls at a stop that becomes known after them."""
    call = lambda i, stop: (i, stop, "N", "Univ", "U", None, ts("2025-03-10 09:00:00"), ts("2025-03-10 09:00:00"), True, True, "L1", "0", ts("2025-03-10 08:00:00"))
    stop = lambda code, seq: ("P", "Marché", 7.5, 48.5, code, "10", False, ts("2025-03-10 07:00:00"), seq)
    wh = Warehouse(spark, scratch)
    wh.write("raw_calls", spark.createDataFrame([call(1, "10A"), call(2, "99T"), call(3, "98T")], specs.CALLS))
    wh.write("raw_lines", spark.createDataFrame([("L1", "Line", "bus", None, None, False, ts("2025-03-10 07:00:00"), 1)], specs.RAW_LINES))
    wh.write("raw_stops", spark.createDataFrame([stop("10A", 1)], specs.RAW_STOPS))
    gold.refresh_star(wh)
    counts = upkeep.update_line_hours(wh).first()
    assert (counts.n_predictions, counts.n_stops, counts.n_new) == (1, 1, 1)
    assert upkeep.add_late_facts(wh).count() == 0
    wh.write("raw_stops", spark.createDataFrame([stop("99T", 2)], specs.RAW_STOPS))
    gold.refresh_star(wh)
    assert [r.StopCode for r in upkeep.add_late_facts(wh).collect()] == ["99T"]
    assert upkeep.add_late_facts(wh).count() == 0
    assert sorted(r.StopCode for r in wh.read("fact_calls").collect()) == ["10A", "99T"]
    counts = upkeep.update_line_hours(wh).first()
    assert (counts.n_predictions, counts.n_stops, counts.n_new) == (2, 2, 1)
    assert upkeep.update_line_hours(wh).first().n_new == 0


@pytest.mark.parametrize("stream, sql", [(live.stream_departure_board, live.DEPARTURE_BOARD_SQL), (live.stream_prediction_errors, live.PREDICTION_ERRORS_SQL)])
def test_live_views_across_restarts(spark, scratch, data_root, stream, sql):
    """Responses arrive in four files, the newest first, with a restart in between."""
    src = data_dir("odd")
    responses = read_source(spark, src, "timetable_responses")
    folder, wh = os.path.join(scratch, "landing"), Warehouse(spark, os.path.join(scratch, "tables"))
    for k in (3, 1, 0, 2):
        responses.where(F.col("response_id") % 4 == k).coalesce(1).write.mode("append").parquet(folder)
        if k != 1:
            got = stream(wh, folder, os.path.join(scratch, "checkpoint"))
    assert spark_rows(got)[1] == duck_rows(duck(src), sql)[1]
