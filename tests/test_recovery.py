"""Jobs on standing tables: stops at any write, late and partial polls, several writers.
All feed documents are made up for the tests."""

import os
import shutil
import tempfile

import pytest

from builders import call, journey, lines_body, responses, stops_body, timetable_body
from compare import rows_of
from quaystar import specs
from quaystar.plans import bronze, gold, silver
from quaystar.sources.warehouse import Warehouse

FEEDS = ("lines", "stops", "timetable")
TABLES = ("raw_calls", "silver_calls", "silver_lines", "dim_lines", "silver_stops", "dim_stations", "dim_directions",
          "fact_calls", "orphan_calls", "direction_conflicts", "quarantine_timetable")


def at(minute):
    return f"2025-03-10T08:{minute:02d}:00+01:00"


def poll(minute, *stops, via=None):
    return timetable_body(at(minute), [journey("L1", "0", [call(s, via=via) for s in stops])])


def feeds(spark, timetable):
    return {
        "lines": responses(spark, [lines_body(at(0), [("L1", "Line", "AA0000")])]),
        "stops": responses(spark, [stops_body(at(0), [("P1", "Pont", 7.5, 48.5, "10A"), ("P2", "Gare", 7.6, 48.6, "11A")])]),
        "timetable": responses(spark, timetable),
    }


def contents(wh, tables=TABLES, without=()):
    return {t: rows_of([tuple(r) for r in wh.read(t).drop(*without).collect()]) for t in tables}


class CopyingWarehouse(Warehouse):
    """Copies all tables after each write: the state that a stop there would leave."""

    def write(self, *args, **kwargs):
        out = super().write(*args, **kwargs)
        self.copies = [*getattr(self, "copies", []), f"{self.root}-{len(getattr(self, 'copies', []))}"]
        shutil.copytree(self.root, self.copies[-1])
        return out


def test_a_run_stopped_after_any_write_is_caught_up(spark, scratch):
    inputs = feeds(spark, [poll(1, "10A", "99T"), "{bad", poll(2, "11A", via="Centre")])
    whole = CopyingWarehouse(spark, os.path.join(scratch, "tables"))
    gold.refresh_tables(whole, inputs)
    expected = contents(whole)
    assert len(expected["fact_calls"]) == 2 and len(expected["orphan_calls"]) == 1
    # The first six writes load lines and stops by the same steps as the calls after them.
    for stopped in whole.copies[6:-1]:
        wh = Warehouse(spark, stopped)
        gold.refresh_tables(wh, inputs)
        assert contents(wh) == expected, stopped


def test_a_run_without_new_responses_changes_no_table(spark, scratch):
    inputs = feeds(spark, [poll(1, "10A")])
    wh = Warehouse(spark, scratch)
    gold.refresh_tables(wh, inputs)
    loads = {t: wh.loads(t) for t in specs.TABLES}
    gold.refresh_tables(wh, inputs)
    assert {t: wh.loads(t) for t in specs.TABLES} == loads


def promote(wh):
    silver.run_lines(wh)
    silver.run_stops(wh)
    silver.run_calls(wh)
    gold.run_directions(wh)


@pytest.mark.parametrize("order", [(2, 1, 0), (1, 2, 0)])
def test_late_and_partial_polls_end_like_the_replay(spark, scratch, order):
    # Poll 1 comes in two responses; poll 5 is the newest. Any order of arrival is possible.
    calls = [poll(1, "10A", via="Old"), poll(1, "11A", via="Older"), poll(5, "12A", via="New")]
    lines = [lines_body(at(m), [(ref, name, "AA0000")]) for m, ref, name in ((1, "L1", "Old"), (1, "L2", "Two"), (5, "L1", "New"))]
    stops = [stops_body(at(m), [("P", name, 7.5, 48.5, code)]) for m, code, name in ((1, "10A", "Old"), (1, "11A", "Two"), (5, "10A", "New"))]
    wh = Warehouse(spark, scratch)
    for i in order:
        for feed, bodies in zip(FEEDS, (lines, stops, calls)):
            bronze.load_feed(wh, feed, responses(spark, [bodies[i]], start=i))
        promote(wh)
    replay = Warehouse(spark, tempfile.mkdtemp(prefix="quaystar-test-"), {t: wh.read(t) for t in ("raw_calls", "raw_lines", "raw_stops")})
    promote(replay)
    tables = ("silver_calls", "silver_lines", "dim_lines", "silver_stops", "dim_stations", "dim_directions")
    keep_id = ("dim_directions",)
    assert contents(wh, keep_id) == contents(replay, keep_id)
    assert contents(wh, tables, without=["id"]) == contents(replay, tables, without=["id"])
    assert wh.read("dim_lines").where("LineRef = 'L1'").first()["LineName"] == "New"
    assert wh.read("dim_directions").first()["Via"] == "New"


def test_a_body_must_be_one_json_document(spark):
    good = poll(1, "10A")
    repeated_key = good[:-1] + ', "Extra": 1, "Extra": 2}'
    bodies = [good, good + " garbage", good + good, good + "," + good, "", repeated_key, None]
    report = bronze.payload_report(responses(spark, bodies), bronze.TIMETABLE).orderBy("response_id").collect()
    assert [r["reason"] for r in report] == [None, *["invalid_json"] * 4, None, "null_body"]
    assert bronze.call_records(responses(spark, bodies)).count() == 2


def test_each_body_is_parsed_once(spark):
    plan = bronze.call_records(responses(spark, [poll(1, "10A")]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1, plan
