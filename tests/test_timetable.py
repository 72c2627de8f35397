"""Route search, overlaps, distances and the stored feed against brute-force versions."""

import csv
import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from builders import call, journey, responses, timetable_body, ts
from compare import data_dir
from quaystar.functions.geo import great_circle_m
from quaystar.plans import timetable
from quaystar.session import run_dir
from quaystar.sources.inputs import read_source


@pytest.fixture
def network_tables(spark):
    """A made-up line and four stops."""
    lines = spark.createDataFrame([("A",)], "LineRef string")
    stations = spark.createDataFrame([("10A",), ("11A",), ("12A",), ("13A",)], "StopCode string")
    return lines, stations


def test_last_prediction_gives_the_times(spark, network_tables):
    at = lambda time: f"2025-03-10T{time}+01:00"
    stop = lambda code, arr, dep: call(code, arr=arr and at(arr), dep=dep and at(dep))
    bodies = [
        timetable_body(at("23:50:00"), [journey("A", "0", [stop("10A", None, "23:55:00"), stop("11A", "23:58:00", "23:58:00"), stop("12A", "23:59:00", None)], "J"), journey("A", "0", [stop("10A", "23:55:00", "23:55:00")], "single")]),
        # The first stop is past. The second is predicted to leave before it arrives.
        timetable_body(at("23:56:00"), [journey("A", "0", [stop("11A", "23:59:30", "23:59:00"), stop("12A", "23:57:00", None)], "J")]),
    ]
    calls = timetable.journey_calls(responses(spark, bodies), *network_tables)
    got = [(r.stop_sequence, r.stop_id, r.arrival.time().isoformat(), r.departure.time().isoformat()) for r in calls.orderBy("stop_sequence").collect()]
    assert got == [(1, "10A", "23:55:00", "23:55:00"), (2, "11A", "23:59:30", "23:59:30"), (3, "12A", "23:59:30", "23:59:30")]


def test_times_after_midnight(spark):
    rows = spark.createDataFrame([(ts("2025-03-11 01:02:03"), dt.date(2025, 3, 10)), (ts("2025-03-09 23:59:00"), dt.date(2025, 3, 10))], "t timestamp_ntz, d date")
    assert [r[0] for r in rows.select(timetable.gtfs_time("t", "d")).collect()] == ["25:02:03", "-00:01:00"]


def test_stored_feed_is_consistent(spark, data_root):
    folder = run_dir(spark, "test-gtfs")
    timetable.gtfs_export(spark, data_dir("sf0.001"), folder)

    def read(name):
        rows = []
        for part in glob.glob(os.path.join(folder.removeprefix("file:"), f"{name}.txt", "*.csv")):
            with open(part, newline="") as f:
                rows += csv.DictReader(f)
        return rows

    trips, times = read("trips"), read("stop_times")
    assert times and read("agency")
    assert {r["trip_id"] for r in times} == {r["trip_id"] for r in trips} and len({r["trip_id"] for r in trips}) == len(trips)
    assert {r["stop_id"] for r in times} <= {r["stop_id"] for r in read("stops")}
    assert {r["route_id"] for r in trips} <= {r["route_id"] for r in read("routes")}
    assert {r["service_id"] for r in trips} == {r["service_id"] for r in read("calendar_dates")}


def test_most_at_once(spark):
    rng, rows = random.Random(3), []
    for _ in range(400):
        start = dt.datetime(2025, 3, 10) + dt.timedelta(minutes=rng.randrange(3000))
        rows.append((rng.choice("ab"), start, start + dt.timedelta(minutes=rng.randrange(90))))
    got = timetable.most_at_once(spark.createDataFrame(rows, "line string, start timestamp_ntz, end timestamp_ntz"), "line").collect()
    assert len(got) == 2
    for line, n, peak, at in got:
        own = [r for r in rows if r[0] == line]
        overlap = {s: sum(a <= s <= b for _, a, b in own) for _, s, _ in own}
        assert (n, peak) == (len(own), max(overlap.values()))
        assert at == min(s for s, k in overlap.items() if k == peak)


def test_stations_within_reach_anywhere_on_earth(spark):
    rng = random.Random(5)
    spots = [(7.7, 48.6), (179.999, 10), (-179.999, 10), (20, 89.999), (-120, -90), (0, 0)]
    rows = [(f"s{k}", lon + rng.uniform(-0.004, 0.004), min(90.0, max(-90.0, lat + rng.uniform(-0.004, 0.004)))) for k in range(240) for lon, lat in [spots[k % len(spots)]]]
    rows = [(code, (lon + 180) % 360 - 180, lat) for code, lon, lat in rows]
    rows += [("twin", *rows[0][1:]), ("off", 200.0, 10.0), ("nowhere", None, 10.0)]
    df = spark.createDataFrame(rows, "StopCode string, Longitude double, Latitude double")
    got = {(r.from_stop, r.to_stop): r.distance_m for r in timetable.stations_within(df, 400).collect()}
    place = df.where("abs(Longitude) <= 180").toDF("b", "lon", "lat")
    every = df.where("abs(Longitude) <= 180").crossJoin(place).where("StopCode != b").select("StopCode", "b", great_circle_m(F.col("Longitude"), F.col("Latitude"), F.col("lon"), F.col("lat")).alias("m"))
    assert got == {(r.StopCode, r.b): r.m for r in every.where("m <= 400").collect()}
    assert got["s0", "twin"] == 0
