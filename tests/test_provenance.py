"""Withdrawn responses leave the tables as if they had never been loaded."""

import pytest
from pyspark.sql import functions as F

from builders import call, journey, lines_body, responses, stops_body, timetable_body
from compare import data_dir
from quaystar import specs
from quaystar.plans import provenance
from quaystar.plans.common import seeded_warehouse
from quaystar.plans.gold import RESPONSE_TABLES, refresh_tables
from quaystar.sources.inputs import read_source
from quaystar.sources.warehouse import Warehouse

LAYERS = ["raw_calls", "silver_calls", "fact_calls"]


def content(wh, table):
    rows = wh.read(table)
    return sorted(map(str, rows.drop("id").collect()))


def ids(wh):
    return {tuple(r)[1:]: r.id for r in wh.read("silver_calls").select("id", *specs.CALL_KEY).collect()}


def made_up_feeds(spark):
    """Two lines, three stops, and polls that share some of their calls."""
    at = lambda minute: f"2025-03-10T08:{minute:02d}:00+01:00"
    poll = lambda minute, *calls, stamp=True: timetable_body(at(minute) if stamp else None, [journey("A", "0", list(calls), "J")])
    a, b, c, d = (call("10A"), call("11A"), call("12A"), call("10A", dest="Port"))
    part = call("10A", arr=None)
    bodies = [poll(0, a, part), poll(1, a, b, c, part, part), poll(2, b, part), poll(3, d, stamp=False), poll(4, d)]
    return {
        "lines": responses(spark, [lines_body(at(0), [("A", "Line A", "00FF00")])]),
        "stops": responses(spark, [stops_body(at(0), [(f"S{k}", f"Stop {k}", 7.7, 48.5, f"{k}A") for k in (10, 11, 12)])]),
        "timetable": responses(spark, bodies),
    }


@pytest.mark.parametrize("faulty", [[1, 2], [4]])
def test_as_if_never_loaded(spark, scratch, faulty):
    feeds = made_up_feeds(spark)
    wh, never = Warehouse(spark, f"{scratch}/a"), Warehouse(spark, f"{scratch}/b")
    refresh_tables(wh, feeds)
    before = ids(wh)
    drop = F.col("response_id").isin(faulty)
    provenance.withdraw(wh, feeds["timetable"], feeds["timetable"].where(drop))
    refresh_tables(never, feeds | {"timetable": feeds["timetable"].where(~drop)})
    assert [content(wh, t) for t in LAYERS] == [content(never, t) for t in LAYERS]
    after = ids(wh)
    assert {k: v for k, v in after.items() if k in before} == {k: before[k] for k in after if k in before}
    assert len(set(after.values())) == len(after) and not {v for k, v in after.items() if k not in before} & set(before.values())
    # Neither a later run nor a second withdrawal changes anything.
    commits = len(wh.loads("call_corrections"))
    provenance.withdraw(wh, feeds["timetable"], feeds["timetable"].where(drop))
    refresh_tables(wh, feeds)
    assert len(wh.loads("call_corrections")) == commits and ids(wh) == after
    assert [content(wh, t) for t in LAYERS] == [content(never, t) for t in LAYERS]


def test_one_after_the_other(spark, scratch):
    feeds = made_up_feeds(spark)
    wh = Warehouse(spark, scratch)
    refresh_tables(wh, feeds)
    for k in (1, 2, 3):
        provenance.withdraw(wh, feeds["timetable"], feeds["timetable"].where(F.col("response_id") == k))
    assert {r.DestinationName for r in wh.read("raw_calls").collect()} == {"Port"}
    # The call comes again with a new response.
    again = responses(spark, [timetable_body("2025-03-10T08:09:00+01:00", [journey("A", "0", [call("11A")], "J")])], start=9)
    refresh_tables(wh, feeds | {"timetable": feeds["timetable"].unionByName(again)})
    assert wh.read("fact_calls").where("StopCode = '11A'").count() == 1


def test_stored_history_stays(spark, data_root, scratch):
    """Against a run without the withdrawn responses, over stored calls."""
    src = data_dir("sf0.001")
    feeds = {f: read_source(spark, src, t) for f, t in RESPONSE_TABLES.items()}
    never = seeded_warehouse(spark, src, "never", f"{scratch}/b")
    kept = F.expr("NOT (fetched_at >= TIMESTAMP '2026-11-01 12:00:00Z' AND fetched_at < TIMESTAMP '2026-11-01 18:00:00Z')")
    refresh_tables(never, feeds | {"timetable": feeds["timetable"].where(kept)})
    got = provenance.withdraw_responses(spark, src, root=f"{scratch}/a")
    assert 0 < feeds["timetable"].where(kept).count() < feeds["timetable"].count()
    assert sorted(map(str, got.drop("id").collect())) == content(never, "fact_calls")
    after = seeded_warehouse(spark, src, "after", f"{scratch}/a")
    assert content(after, "silver_calls") == content(never, "silver_calls")
    assert content(after, "raw_calls") == content(never, "raw_calls")
