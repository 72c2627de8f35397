"""Stop patterns, next departures and positions on small made-up journeys."""

import random

from pyspark.sql import functions as F

from builders import ts
from quaystar.plans import journeys

CALLS = "trip_id string, stop_sequence int, stop_id string, LineRef string, DirectionRef string, arrival timestamp_ntz, departure timestamp_ntz"


def calls_of(spark, trips):
    """Made-up journeys: trip -> (line, direction, stops), a call every two minutes."""
    at = lambda k: ts(f"2025-03-10 08:{2 * k:02d}:00")
    return spark.createDataFrame([(t, k, s, line, way, at(k), at(k)) for t, (line, way, stops) in trips.items() for k, s in enumerate(stops, 1)], CALLS)


def test_patterns_within_others(spark):
    trips = {"1": ("A", "0", "abcd"), "2": ("A", "0", "abcd"), "3": ("A", "0", "bc"), "4": ("A", "0", "ac"), "5": ("A", None, "bc"), "6": ("B", "0", "bc"), "7": ("A", None, "abc")}
    got = journeys.stop_patterns(calls_of(spark, trips)).collect()
    assert {(r.LineRef, r.DirectionRef, r.pattern_no, "".join(r.stops), r.n_journeys, r.is_part) for r in got} == {
        ("A", "0", 1, "abcd", 2, False),
        ("A", "0", 2, "ac", 1, False),
        ("A", "0", 3, "bc", 1, True),
        ("A", None, 1, "abc", 1, False),
        ("A", None, 2, "bc", 1, True),
        ("B", "0", 1, "bc", 1, False),
    }


def test_next_departure_may_be_hours_later(spark):
    rng = random.Random(7)
    moment = lambda: ts(f"2025-03-{rng.randrange(10, 13)} {rng.randrange(24):02d}:{rng.randrange(60):02d}:00")
    asked = [(k, rng.choice("ab"), moment()) for k in range(200)]
    departures = [(rng.choice("ab"), moment()) for _ in range(25)] + [("c", moment())]
    got = journeys.next_at_stop(spark.createDataFrame(asked, "k int, stop string, moment timestamp_ntz"), spark.createDataFrame(departures, "stop string, moment timestamp_ntz"), ["stop"], F.date_trunc("hour", "moment")).collect()
    assert len(got) == len(asked)
    assert {r.k: r.next for r in got} == {k: min((m for s, m in departures if s == stop and m >= at), default=None) for k, stop, at in asked}


def test_positions_between_stops(spark):
    calls = spark.createDataFrame(
        [("t", 1, "a", "A", "0", ts("2025-03-10 08:00:30"), ts("2025-03-10 08:01:00")), ("t", 2, "b", "A", "0", ts("2025-03-10 08:05:00"), ts("2025-03-10 08:05:30")), ("t", 3, "c", "A", "0", ts("2025-03-10 08:05:30"), ts("2025-03-10 08:05:30"))], CALLS
    )
    stations = spark.createDataFrame([("a", 0.0, 10.0), ("b", 4.0, 6.0), ("c", 9.0, 9.0)], "StopCode string, Longitude double, Latitude double")
    got = journeys.positions_by_minute(calls, stations).orderBy("minute").collect()
    assert [(r.minute.minute, r.next_stop, r.Longitude, r.Latitude) for r in got] == [(1, "a", 0, 10), (2, "b", 1, 9), (3, "b", 2, 8), (4, "b", 3, 7), (5, "b", 4, 6)]
