"""Edge cases of the load semantics, on small made-up inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import call, empty, journey, lines_body, responses, stops_body, timetable_body, ts
from quaystar import specs
from quaystar.functions.keys import composite_label, direction_id, prefix_colour
from quaystar.functions.timestamps import wall_clock
from quaystar.operators import assign_ids, distinct_rows, drop_incomplete, insert_ignore, latest_batch, nested, upsert
from quaystar.plans import bronze, gold, silver
from quaystar.sources.warehouse import ConstraintViolation, Warehouse


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


def test_newest_batch_and_nulls_first(spark):
    df = spark.createDataFrame(
        [(1, ts("2025-03-10 08:00:00")), (2, ts("2025-03-10 08:01:00")), (3, ts("2025-03-10 08:01:00")), (4, None)],
        "id long, ResponseTimestamp timestamp_ntz",
    )
    assert rows(latest_batch(df), "id") == [(2,), (3,)]
    assert rows(latest_batch(df, nulls_first=True), "id") == [(4,)]
    assert rows(latest_batch(df.where("id < 4"), nulls_first=True), "id") == [(2,), (3,)]


def test_latest_batch_filter_reaches_the_scan(spark, data_root):
    raw = bronze.read_source(spark, f"{data_root}/sf0.001", "raw_calls")
    plan = latest_batch(raw)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ResponseTimestamp), EqualTo(ResponseTimestamp" in plan


def test_wall_clock_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Europe/Paris", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = spark.range(1).select(wall_clock(F.lit("2025-03-10T08:00:00+01:00")).alias("t")).first()["t"]
            assert got == dt.datetime(2025, 3, 10, 8, 0)
            got = spark.range(1).select(wall_clock(F.lit("2025-03-10T08:00:00.000+01:00")).alias("t")).first()["t"]
            assert got == dt.datetime(2025, 3, 10, 8, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_colour_prefix(spark):
    df = spark.createDataFrame([("FFF",), (None,)], "c string")
    got = {r["c"]: r["x"] for r in df.select("c", prefix_colour("c").alias("x")).collect()}
    assert got == {"FFF": "#FFF", None: None}
    got = {r["c"]: r["x"] for r in df.select("c", prefix_colour("c", null_text="None").alias("x")).collect()}
    assert got == {"FFF": "#FFF", None: "#None"}
    assert spark.range(1).select(prefix_colour(F.lit("#FFF")).alias("x")).first()["x"] == "##FFF"


def test_unescaped_label_collides(spark):
    df = spark.createDataFrame([("A-1", "0", "X"), ("A", "1", "0-X"), ("A", None, "X")], "LineRef string, DirectionRef string, DestinationName string")
    out = df.select(composite_label("LineRef", "DirectionRef", "DestinationName").alias("l"), direction_id().alias("id")).collect()
    assert out[0]["id"] == out[1]["id"] and out[0]["l"] == "A-1-0-X"
    assert out[2]["l"] is None and out[2]["id"] is None
    import hashlib

    assert out[0]["id"] == hashlib.md5("A-1-0-X".encode()).hexdigest()
    uni = spark.range(1).select(direction_id(F.lit("T1"), F.lit("0"), F.lit("Université")).alias("x")).first()["x"]
    assert uni == hashlib.md5("T1-0-Université".encode("utf-8")).hexdigest()


def test_insert_ignore_null_keys_and_first_wins(spark):
    schema = "k1 string, k2 string, via string, o long"
    target = spark.createDataFrame([("a", "x", None, 0)], schema)
    batch = spark.createDataFrame(
        [("a", "x", None, 1), ("b", "y", "v1", 2), ("b", "y", "v2", 3), ("c", None, None, 4), ("c", None, None, 5)], schema
    )
    out = insert_ignore(target, batch, ["k1", "k2"], ["o"])
    assert rows(out, "o") == [(2,), (4,), (5,)]
    assert rows(distinct_rows(batch.where("k1 = 'c'").drop("o")), "k1") == [("c",)]


def test_upsert_overwrites_and_refuses_repeats(spark):
    schema = "k string, v string, o long"
    target = spark.createDataFrame([("a", "old", 1), ("z", "kept", 1)], schema)
    batch = spark.createDataFrame([("a", None, 2), ("b", "new", 2)], schema)
    out = upsert(target, batch, ["k"])
    assert rows(out, "k", "v") == [("a", None), ("b", "new"), ("z", "kept")]
    twice = spark.createDataFrame([("a", "v1", 2), ("a", "v2", 3)], schema)
    with pytest.raises(ValueError):
        upsert(target, twice, ["k"])
    out = upsert(target, twice, ["k"], on_duplicate="last", order=["o"])
    assert rows(out, "k", "v") == [("a", "v2"), ("z", "kept")]


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("o"), (F.col("id") % 13).alias("g"))
    a = assign_ids(df.repartition(1), ["g", "o"], bucket=[F.col("g")], start=100)
    b = assign_ids(df.repartition(7), ["g", "o"], bucket=[F.col("g")], start=100)
    ra, rb = rows(a, "g", "o", "id"), rows(b, "g", "o", "id")
    assert ra == rb
    ids = sorted(r[2] for r in ra)
    assert ids == list(range(101, 5101))
    by_order = [r[2] for r in sorted(ra)]
    assert by_order == sorted(by_order)


def test_drop_incomplete_drops_nan(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.0), (3, None)], "i long, lat double")
    assert rows(drop_incomplete(df), "i") == [(2,)]


def _bronze_calls(spark, bodies):
    rs = responses(spark, bodies)
    rows_, rejects = bronze.new_calls(rs, empty(spark, specs.CALLS))
    return rows_, rejects


def test_payload_flattening_and_rejects(spark):
    good = timetable_body(
        "2025-03-10T08:00:00+01:00",
        [journey("A", 0, [call("10A"), call("11A", co=False, Platform="2")]), journey("B", 1, [])],
    )
    bodies = [good, "{bad", '{"error": "no"}', None, timetable_body("2025-03-10T08:01:00+01:00", [])]
    out, rejects = _bronze_calls(spark, bodies)
    got = out.orderBy("id").collect()
    assert [r["StopCode"] for r in got] == ["10A", "11A"]
    assert got[0]["DirectionRef"] == "0" and got[0]["Via"] is None
    assert got[0]["ExpectedArrivalTime"] == dt.datetime(2025, 3, 10, 8, 5)
    assert got[0]["ResponseTimestamp"] == dt.datetime(2025, 3, 10, 8, 0)
    assert [r["id"] for r in got] == [1, 2]
    assert rows(rejects, "response_id", "reason") == [(2, "invalid_json"), (3, "wrong_shape"), (4, "null_body")]


def test_shape_by_outline_equals_the_walk(spark, monkeypatch):
    # Documents made up for the test: complete ones, and some that lack or misuse an array.
    whole = timetable_body("2025-03-10T08:00:00+01:00", [journey("A", "0", [call("1A"), call("1B")]), journey("B", "0", [])])
    odd = [[journey("A", "0", None), journey("B", "0", [call("1A")])], [{"LineRef": "A"}], ["text", None], [journey("A", "0", {"a": 1})], None, "text"]
    docs = [whole, *[timetable_body("2025-03-10T08:00:00+01:00", x) for x in odd], '{"ServiceDelivery": []}', '{"ServiceDelivery": {}}', "{}", "null", "1", None, whole + "x"]
    report = lambda: rows(bronze.payload_report(responses(spark, docs), bronze.TIMETABLE), "response_id", "status", "reason", "n_journeys", "n_calls", "response_ts")
    found = report()
    with monkeypatch.context() as m:
        m.setattr(nested, "_outline", lambda root, levels: F.lit(None))
        assert report() == found
    # A complete document is not walked.
    monkeypatch.setattr(nested, "_shape", lambda root, v, spec: F.lit(None))
    assert report()[0] == found[0]


def test_object_in_place_of_array_is_wrong_shape(spark):
    import json

    body = json.dumps({"ServiceDelivery": {"EstimatedTimetableDelivery": [{
        "ResponseTimestamp": "2025-03-10T08:00:00+01:00",
        "EstimatedJourneyVersionFrame": {"EstimatedVehicleJourney": [journey("A", "0", [call("10A")])]}}]}})
    rep = bronze.payload_report(responses(spark, [body]), bronze.TIMETABLE).first()
    assert (rep["status"], rep["reason"]) == ("rejected", "wrong_shape")
    stops_obj = json.dumps({"StopPointsDelivery": {"ResponseTimestamp": "2025-03-10T08:00:00+01:00", "AnnotatedStopPointRef": {"StopPointRef": "x"}}})
    rep = bronze.payload_report(responses(spark, [stops_obj]), bronze.STOPS).first()
    assert rep["reason"] == "wrong_shape"


def test_calls_differing_only_in_via_keep_first(spark):
    body = timetable_body("2025-03-10T08:00:00+01:00", [journey("A", "0", [call("10A", via="Centre"), call("10A", via="Gare")])])
    out, _ = _bronze_calls(spark, [body])
    assert rows(out, "Via") == [("Centre",)]


def test_replayed_body_adds_only_null_key_calls(spark):
    body = timetable_body("2025-03-10T08:00:00+01:00", [journey("A", "0", [call("10A"), call("11A", name=None)])])
    first, _ = _bronze_calls(spark, [body])
    again, _ = bronze.new_calls(responses(spark, [body], start=10), first)
    assert rows(again, "StopCode", "StopPointName") == [("11A", None)]
    assert again.first()["id"] > first.agg(F.max("id")).first()[0]


def test_lines_and_stops_bronze_snapshots(spark):
    lines = [("A", "Gare - Univ", "CC0000"), ("B", "Navette", None)]
    l1 = lines_body("2025-03-10T08:00:00+01:00", lines)
    l2 = lines_body("2025-03-11T08:00:00+01:00", lines)
    out, _ = bronze.new_lines(responses(spark, [l1, l2]), empty(spark, specs.RAW_LINES))
    # the unchanged complete line keeps its first poll; the NULL-colour line is re-added
    assert rows(out, "LineRef", "ResponseTimestamp") == [
        ("A", dt.datetime(2025, 3, 10, 8)), ("B", dt.datetime(2025, 3, 10, 8)), ("B", dt.datetime(2025, 3, 11, 8))]
    stops = [("MAR_01", "Marché", 7.5, 48.5, "10A"), ("MAR_02", "Marché", 7.75, 48.25, "10A")]
    s1 = stops_body("2025-03-10T08:00:00+01:00", stops)
    s2 = stops_body("2025-03-11T08:00:00+01:00", stops)
    out, _ = bronze.new_stops(responses(spark, [s1, s2, s2]), empty(spark, specs.RAW_STOPS))
    assert out.count() == 4
    assert rows(out, "ingest_seq") == [(1,), (2,), (3,), (4,)]


def _raw_lines(spark, versions):
    data = [(ref, name, "bus", "AA00BB", "FFFFFF", False, ts(t), seq) for seq, (ref, name, t) in enumerate(versions, 1)]
    return spark.createDataFrame(data, specs.RAW_LINES)


def test_line_reverting_stays_at_latest_recorded_version(spark):
    raw = _raw_lines(spark, [("A", "X", "2025-03-10 08:00:00"), ("A", "Y", "2025-03-11 08:00:00"), ("Z", "Gone", "2025-03-10 08:00:00")])
    state = silver.lines_state(raw)
    assert rows(state, "LineRef", "LineName") == [("A", "Y"), ("Z", "Gone")]
    assert rows(state, "RouteColor") == [("#AA00BB",), ("#AA00BB",)]


def test_incomplete_last_stop_record_removes_stop(spark):
    t = ts("2025-03-10 08:00:00")
    data = [("P1", "Marché", 7.5, 48.5, "10A", "10", False, t, 1), ("P2", "Marché", 7.6, None, "10A", "10", False, t, 2),
            ("P3", "Pont", 7.7, 48.7, "11A", "11", False, t, 3)]
    raw = spark.createDataFrame(data, specs.RAW_STOPS)
    assert rows(silver.stop_candidates(raw), "StopCode") == [("11A",)]


def test_pending_promotes_every_poll_latest_only_the_newest(spark):
    def c(i, stop, t):
        return (i, stop, "N", "D", "S", None, ts("2025-03-10 09:00:00"), ts("2025-03-10 08:59:00"), True, True, "L1", "0", ts(t))

    raw = spark.createDataFrame([c(1, "10A", "2025-03-10 08:00:00"), c(2, "11A", "2025-03-10 08:01:00"),
                                 c(3, "10A", "2025-03-10 08:01:00")], specs.CALLS)
    assert rows(silver.silver_calls_latest(raw), "StopCode") == [("10A",), ("11A",)]
    pending = silver.silver_calls_all(raw)
    assert rows(pending, "id", "StopCode", "ResponseTimestamp") == [
        (1, "10A", dt.datetime(2025, 3, 10, 8, 0)), (2, "11A", dt.datetime(2025, 3, 10, 8, 1))]


def _warehouse(spark, scratch, calls, lines, stops):
    return Warehouse(spark, scratch, {"raw_calls": calls, "raw_lines": lines, "raw_stops": stops})


def test_fact_keeps_revisions_drops_orphans_and_checks_directions(spark, scratch):
    def c(i, stop, dep):
        return (i, stop, "N", "Univ", "U", None, ts(dep), ts(dep), True, True, "L1", "0", ts("2025-03-10 08:00:00"))

    calls = spark.createDataFrame([c(1, "10A", "2025-03-10 09:00:00"), c(2, "10A", "2025-03-10 09:01:00"),
                                   c(3, "99T", "2025-03-10 09:00:00")], specs.CALLS)
    lines = _raw_lines(spark, [("L1", "Line", "2025-03-10 07:00:00")])
    stops = spark.createDataFrame([("P1", "Marché", 7.5, 48.5, "10A", "10", False, ts("2025-03-10 07:00:00"), 1)], specs.RAW_STOPS)
    wh = _warehouse(spark, scratch, calls, lines, stops)
    fact = gold.refresh_star(wh)
    assert rows(fact, "id", "StopCode") == [("1", "10A"), ("2", "10A")]
    orphans = gold.orphan_calls(wh.read("silver_calls"), wh.read("dim_stations"), wh.read("dim_lines"))
    assert rows(orphans, "StopCode", "missing") == [("99T", "station")]
    # A fact row whose direction is unknown is refused and nothing is written.
    before = wh.read("fact_calls").count()
    bad = spark.createDataFrame([("9", "10A", "L1", "nope", ts("2025-03-10 09:00:00"), None)], specs.FACT)
    with pytest.raises(ConstraintViolation):
        wh.write("fact_calls", bad)
    assert wh.read("fact_calls").count() == before
    # A rerun with nothing new changes nothing.
    assert gold.refresh_star(wh).count() == before


def test_only_a_retry_of_the_same_batch_is_discarded(spark, scratch):
    wh = Warehouse(spark, scratch)
    a, b, c = (spark.createDataFrame([(i,)], specs.CLAIMED) for i in (1, 2, 3))
    wh.write("claimed_lines", a, check=False)
    wh.write("claimed_lines", b, batch="stream:0", check=False)
    assert rows(wh.write("claimed_lines", c, batch="stream:0", check=False), "response_id") == [(2,)]
    wh.write("claimed_lines", c, batch="other stream:0", check=False)
    assert rows(wh.read("claimed_lines"), "response_id") == [(1,), (2,), (3,)]


def test_half_written_load_is_invisible(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("claimed_lines", spark.createDataFrame([(1,)], specs.CLAIMED), check=False)
    spark.createDataFrame([(2,)], specs.CLAIMED).write.parquet(f"{scratch}/claimed_lines/data-{'0' * 32}")
    assert rows(wh.read("claimed_lines"), "response_id") == [(1,)]


def test_bucketed_scans_equal_plain_windows(spark):
    from pyspark.sql import Window

    from quaystar.operators.ordered import previous_in_order, running_total

    df = spark.range(0, 3000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7 % 2999).alias("o"), (F.col("id") % 5).alias("v")
    )
    df = df.union(spark.createDataFrame([(None, 5000, 1), (None, 5001, 2)], df.schema))
    w = Window.partitionBy("g").orderBy("o")
    expected = df.withColumn("pv", F.lag("v").over(w)).withColumn("rt", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    got = previous_in_order(df, ["g"], ["o"], F.floor(F.col("o") / 37), ["v"])
    got = running_total(got, ["g"], ["o"], F.floor(F.col("o") / 37), "v", "rt")
    assert rows(got, "g", "o", "prev_v", "rt") == rows(expected, "g", "o", "pv", "rt")


def test_pending_promotion_covers_each_load_once(spark, scratch):
    def c(i, stop, t):
        return (i, stop, "N", "D", "S", None, ts("2025-03-10 09:00:00"), ts("2025-03-10 08:59:00"), True, True, "L1", "0", ts(t))

    calls = spark.createDataFrame([c(1, "10A", "2025-03-10 08:00:00"), c(2, "11A", "2025-03-10 08:01:00")], specs.CALLS)
    wh = Warehouse(spark, scratch, {"raw_calls": calls})
    first = silver.run_calls(wh, "pending")
    assert first.count() == 2
    assert wh.covered("silver_calls") == 0
    assert silver.run_calls(wh, "pending").count() == 0
    assert wh.read("silver_calls").count() == 2
    # A new bronze load: the next run reads only that load and promotes its new poll.
    more = spark.createDataFrame([c(3, "12A", "2025-03-10 08:02:00"), c(4, "10A", "2025-03-10 08:02:00")], specs.CALLS)
    wh.write("raw_calls", more)
    third = silver.run_calls(wh, "pending")
    assert rows(third, "id", "StopCode") == [(3, "12A")]


def test_fact_load_reports_orphans_and_direction_conflicts(spark, scratch):
    def c(i, stop, via):
        return (i, stop, "N", "Univ", "U", via, ts("2025-03-10 09:00:00"), ts("2025-03-10 09:00:00"), True, True, "L1", "0", ts("2025-03-10 08:00:00"))

    calls = spark.createDataFrame([c(1, "10A", "Centre"), c(2, "99T", "Gare")], specs.CALLS)
    lines = _raw_lines(spark, [("L1", "Line", "2025-03-10 07:00:00")])
    stops = spark.createDataFrame([("P1", "Marché", 7.5, 48.5, "10A", "10", False, ts("2025-03-10 07:00:00"), 1)], specs.RAW_STOPS)
    wh = _warehouse(spark, scratch, calls, lines, stops)
    gold.refresh_star(wh)
    assert rows(wh.read("orphan_calls"), "StopCode", "missing") == [("99T", "station")]
    assert rows(wh.read("direction_conflicts"), "n_variants", "n_vias") == [(2, 2)]
    assert wh.read("dim_directions").first()["Via"] == "Gare"


def test_null_in_required_column_refuses_the_load(spark, scratch):
    wh = Warehouse(spark, scratch)
    ok = spark.createDataFrame([("L1", "Line", "bus", None, "#FFFFFF", False, ts("2025-03-10 08:00:00"))], specs.LINES)
    wh.write("dim_lines", ok)
    bad = spark.createDataFrame([("L2", None, "bus", None, "#FFFFFF", False, ts("2025-03-10 08:00:00"))], specs.LINES)
    with pytest.raises(ConstraintViolation) as err:
        wh.write("dim_lines", bad)
    assert err.value.problems == {"null:LineName": 1}
    twice = spark.createDataFrame([("L1", "A", "bus", None, None, False, ts("2025-03-10 08:00:00"))] * 2, specs.LINES)
    with pytest.raises(ConstraintViolation):
        wh.write("dim_lines", twice)
    assert rows(wh.read("dim_lines"), "LineRef", "LineName") == [("L1", "Line")]
    assert len(wh.loads("dim_lines")) == 1
