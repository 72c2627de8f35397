"""Jobs without a SQL statement, checked against direct Python re-computations over the
saved responses and bronze tables (json module, dicts and loops)."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from compare import rows_of
from quaystar.plans import bronze, quality

SF = "sf0.01"


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, SF)


def table(src, name, order=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    q = f"SELECT * FROM read_parquet('{src}/{name}.parquet')" + (f" ORDER BY {order}" if order else "")
    cur = con.execute(q)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def wall(text):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text[:19]) if len(text) >= 19 else None


LEVELS = {
    "timetable": ("ServiceDelivery", ["EstimatedTimetableDelivery", "EstimatedJourneyVersionFrame", "EstimatedVehicleJourney", "EstimatedCalls"]),
    "lines": ("LinesDelivery", ["AnnotatedLineRef"]),
    "stops": ("StopPointsDelivery", ["AnnotatedStopPointRef"]),
}


def classify(body, feed):
    if body is None:
        return "null_body", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "invalid_json", None
    root, levels = LEVELS[feed]
    if not isinstance(doc, dict) or not isinstance(doc.get(root), dict):
        return "wrong_shape", None
    nodes = [doc[root]]
    for lvl in levels:
        nxt = []
        for n in nodes:
            v = n.get(lvl) if isinstance(n, dict) else None
            if v is None:
                continue
            if not isinstance(v, list):
                return "wrong_shape", None
            nxt.extend(v)
        nodes = nxt
    return None, doc


def calls_of(doc):
    out = []
    jpos = 0
    for d in doc["ServiceDelivery"].get("EstimatedTimetableDelivery") or []:
        for f in (d.get("EstimatedJourneyVersionFrame") or []) if isinstance(d, dict) else []:
            for j in (f.get("EstimatedVehicleJourney") or []) if isinstance(f, dict) else []:
                for cpos, c in enumerate(j.get("EstimatedCalls") or []):
                    ext = c.get("Extension") or {}
                    dref = j.get("DirectionRef")
                    out.append({
                        "journey_pos": jpos, "call_pos": cpos,
                        "journey_ref": (j.get("FramedVehicleJourneyRef") or {}).get("DatedVehicleJourneyRef"),
                        "LineRef": j.get("LineRef"), "DirectionRef": None if dref is None else str(dref),
                        "StopCode": c.get("StopPointRef"), "StopPointName": c.get("StopPointName"),
                        "DestinationName": c.get("DestinationName"), "DestinationShortName": c.get("DestinationShortName"),
                        "Via": c.get("Via"), "ExpectedDepartureTime": wall(c.get("ExpectedDepartureTime")),
                        "ExpectedArrivalTime": wall(c.get("ExpectedArrivalTime")), "IsRealTime": ext.get("IsRealTime"),
                        "IsCheckOut": ext.get("IsCheckOut"), "ResponseTimestamp": wall(d.get("ResponseTimestamp")),
                    })
                jpos += 1
    return out


def test_parse_timetable_payloads(spark, src):
    expected = []
    for r in table(src, "timetable_responses"):
        reason, doc = classify(r["body"], "timetable")
        if reason:
            expected.append((r["response_id"], "rejected", reason, None, None, None))
            continue
        calls = calls_of(doc)
        n_j = sum(len(f.get("EstimatedVehicleJourney") or []) for d in doc["ServiceDelivery"].get("EstimatedTimetableDelivery") or []
                  for f in d.get("EstimatedJourneyVersionFrame") or [])
        first = (doc["ServiceDelivery"].get("EstimatedTimetableDelivery") or [{}])[0].get("ResponseTimestamp")
        expected.append((r["response_id"], "parsed", None, n_j, len(calls), wall(first)))
    got = bronze.parse_timetable_payloads(spark, src).collect()
    assert rows_of([tuple(x) for x in got]) == rows_of(expected)
    assert Counter(e[2] for e in expected)["wrong_shape"] >= 1


@pytest.mark.parametrize("feed,fn,table_name", [("lines", bronze.parse_line_payloads, "line_responses"), ("stops", bronze.parse_stop_payloads, "stop_responses")])
def test_parse_record_payloads(spark, src, feed, fn, table_name):
    root, (records,) = LEVELS[feed]
    expected = []
    for r in table(src, table_name):
        reason, doc = classify(r["body"], feed)
        if reason:
            expected.append((r["response_id"], "rejected", reason, None, None))
        else:
            expected.append((r["response_id"], "parsed", None, len(doc[root].get(records) or []), wall(doc[root].get("ResponseTimestamp"))))
    assert rows_of([tuple(x) for x in fn(spark, src).collect()]) == rows_of(expected)


def test_unnest_calls(spark, src):
    expected = []
    for r in table(src, "timetable_responses"):
        reason, doc = classify(r["body"], "timetable")
        if not reason:
            expected += [(r["response_id"], *c.values()) for c in calls_of(doc)]
    got = bronze.unnest_calls(spark, src)
    assert got.columns == ["response_id", *calls_of_columns()]
    assert rows_of([tuple(x) for x in got.collect()]) == rows_of(expected)


def calls_of_columns():
    return ["journey_pos", "call_pos", "journey_ref", "LineRef", "DirectionRef", "StopCode", "StopPointName", "DestinationName",
            "DestinationShortName", "Via", "ExpectedDepartureTime", "ExpectedArrivalTime", "IsRealTime", "IsCheckOut", "ResponseTimestamp"]


def test_unnest_lines_and_stops(spark, src):
    exp_l, exp_s = [], []
    for r in table(src, "line_responses"):
        reason, doc = classify(r["body"], "lines")
        if not reason:
            d = doc["LinesDelivery"]
            for pos, x in enumerate(d.get("AnnotatedLineRef") or []):
                e = x.get("Extension") or {}
                exp_l.append((r["response_id"], pos, x.get("LineRef"), x.get("LineName"), e.get("RouteType"), e.get("RouteColor"),
                              e.get("RouteTextColor"), e.get("LineHidden"), wall(d.get("ResponseTimestamp"))))
    for r in table(src, "stop_responses"):
        reason, doc = classify(r["body"], "stops")
        if not reason:
            d = doc["StopPointsDelivery"]
            for pos, x in enumerate(d.get("AnnotatedStopPointRef") or []):
                e, loc = x.get("Extension") or {}, x.get("Location") or {}
                exp_s.append((r["response_id"], pos, x.get("StopPointRef"), x.get("StopName"), loc.get("Longitude"), loc.get("Latitude"),
                              e.get("StopCode"), e.get("LogicalStopCode"), e.get("IsFlexhopStop"), wall(d.get("ResponseTimestamp"))))
    assert rows_of([tuple(x) for x in bronze.unnest_lines(spark, src).collect()]) == rows_of(exp_l)
    assert rows_of([tuple(x) for x in bronze.unnest_stops(spark, src).collect()]) == rows_of(exp_s)


KNOWN = {
    "timetable": {"ServiceDelivery": {"EstimatedTimetableDelivery": {"ResponseTimestamp": {}, "EstimatedJourneyVersionFrame": {
        "EstimatedVehicleJourney": {"LineRef": {}, "DirectionRef": {}, "EstimatedCalls": {
            "StopPointRef": {}, "StopPointName": {}, "DestinationName": {}, "DestinationShortName": {}, "Via": {},
            "ExpectedDepartureTime": {}, "ExpectedArrivalTime": {}, "Extension": {"IsRealTime": {}, "IsCheckOut": {}}}}}}}},
    "lines": {"LinesDelivery": {"ResponseTimestamp": {}, "AnnotatedLineRef": {"LineRef": {}, "LineName": {}, "Extension": {
        "RouteType": {}, "RouteColor": {}, "RouteTextColor": {}, "LineHidden": {}}}}},
    "stops": {"StopPointsDelivery": {"ResponseTimestamp": {}, "AnnotatedStopPointRef": {"StopPointRef": {}, "StopName": {},
        "Location": {"Longitude": {}, "Latitude": {}}, "Extension": {"StopCode": {}, "LogicalStopCode": {}, "IsFlexhopStop": {}}}}},
}


def unknown_paths(node, tree, prefix, out):
    if isinstance(node, list):
        for x in node:
            unknown_paths(x, tree, prefix, out)
        return
    if not isinstance(node, dict):
        return
    for k, v in node.items():
        if k not in tree:
            out.append(prefix + k)
        elif tree[k]:
            unknown_paths(v, tree[k], prefix + k + ".", out)


def test_payload_unknown_fields(spark, src):
    occ, resp = Counter(), defaultdict(set)
    for feed, t in [("timetable", "timetable_responses"), ("lines", "line_responses"), ("stops", "stop_responses")]:
        for r in table(src, t):
            reason, doc = classify(r["body"], feed)
            if reason:
                continue
            found = []
            unknown_paths(doc, KNOWN[feed], "", found)
            for p in found:
                occ[(feed, p)] += 1
                resp[(feed, p)].add(r["response_id"])
    expected = [(f, p, len(resp[(f, p)]), n) for (f, p), n in occ.items()]
    assert rows_of([tuple(x) for x in bronze.payload_unknown_fields(spark, src).collect()]) == rows_of(expected)


CALL_KEY = ["StopCode", "StopPointName", "DestinationName", "DestinationShortName", "ExpectedDepartureTime", "ExpectedArrivalTime",
            "IsRealTime", "IsCheckOut", "LineRef", "DirectionRef"]


def test_timetable_to_bronze(spark, src):
    target = table(src, "raw_calls")
    held = {tuple(r[k] for k in CALL_KEY) for r in target if all(r[k] is not None for k in CALL_KEY)}
    next_id = max(r["id"] for r in target)
    cands = []
    for r in table(src, "timetable_responses", order="fetched_at, response_id"):
        reason, doc = classify(r["body"], "timetable")
        if not reason:
            cands += calls_of(doc)
    expected = []
    for c in cands:
        key = tuple(c[k] for k in CALL_KEY)
        if all(v is not None for v in key):
            if key in held:
                continue
            held.add(key)
        next_id += 1
        expected.append((next_id, c["StopCode"], c["StopPointName"], c["DestinationName"], c["DestinationShortName"], c["Via"],
                         c["ExpectedDepartureTime"], c["ExpectedArrivalTime"], c["IsRealTime"], c["IsCheckOut"], c["LineRef"],
                         c["DirectionRef"], c["ResponseTimestamp"]))
    got = bronze.timetable_to_bronze(spark, src)
    assert rows_of([tuple(x) for x in got.collect()]) == rows_of(expected)


def test_lines_and_stops_to_bronze(spark, src):
    def load(feed, resp_table, raw_table, key_cols, record):
        target = table(src, raw_table)
        held = {tuple(r[k] for k in key_cols) for r in target if all(r[k] is not None for k in key_cols)}
        seq = max(r["ingest_seq"] for r in target)
        out = []
        for r in table(src, resp_table, order="fetched_at, response_id"):
            reason, doc = classify(r["body"], feed)
            if reason:
                continue
            for rec in record(doc):
                key = tuple(rec[k] for k in key_cols)
                if all(v is not None for v in key):
                    if key in held:
                        continue
                    held.add(key)
                seq += 1
                out.append((*rec.values(), seq))
        return out

    def lines(doc):
        d = doc["LinesDelivery"]
        for x in d.get("AnnotatedLineRef") or []:
            e = x.get("Extension") or {}
            yield {"LineRef": x.get("LineRef"), "LineName": x.get("LineName"), "RouteType": e.get("RouteType"),
                   "RouteColor": e.get("RouteColor"), "RouteTextColor": e.get("RouteTextColor"), "LineHidden": e.get("LineHidden"),
                   "ResponseTimestamp": wall(d.get("ResponseTimestamp"))}

    def stops(doc):
        d = doc["StopPointsDelivery"]
        for x in d.get("AnnotatedStopPointRef") or []:
            e, loc = x.get("Extension") or {}, x.get("Location") or {}
            yield {"StopPointRef": x.get("StopPointRef"), "StopName": x.get("StopName"), "Longitude": loc.get("Longitude"),
                   "Latitude": loc.get("Latitude"), "StopCode": e.get("StopCode"), "LogicalStopCode": e.get("LogicalStopCode"),
                   "IsFlexhopStop": e.get("IsFlexhopStop"), "ResponseTimestamp": wall(d.get("ResponseTimestamp"))}

    exp_lines = load("lines", "line_responses", "raw_lines", ["LineRef", "LineName", "RouteType", "RouteColor", "RouteTextColor", "LineHidden"], lines)
    exp_stops = load("stops", "stop_responses", "raw_stops", ["StopPointRef", "StopName", "Longitude", "Latitude", "StopCode",
                                                               "LogicalStopCode", "IsFlexhopStop", "ResponseTimestamp"], stops)
    assert rows_of([tuple(x) for x in bronze.lines_to_bronze(spark, src).collect()]) == rows_of(exp_lines)
    assert rows_of([tuple(x) for x in bronze.stops_to_bronze(spark, src).collect()]) == rows_of(exp_stops)


def parsed_calls(src):
    out = []
    for r in table(src, "timetable_responses"):
        reason, doc = classify(r["body"], "timetable")
        if not reason:
            out += [dict(c, response_id=r["response_id"]) for c in calls_of(doc)]
    return out


def test_response_reports(spark, src):
    resp = table(src, "timetable_responses", order="fetched_at, response_id")
    parsed = []
    for r in resp:
        reason, doc = classify(r["body"], "timetable")
        if not reason:
            text = (doc["ServiceDelivery"].get("EstimatedTimetableDelivery") or [{}])[0].get("ResponseTimestamp")
            parsed.append((r, text))
    late, newest = [], None
    for r, text in parsed:
        t = wall(text)
        if t is not None and newest is not None and t < newest:
            late.append((r["response_id"], t, newest, int((newest - t).total_seconds())))
        if t is not None and (newest is None or t > newest):
            newest = t
    assert rows_of([tuple(x) for x in quality.late_responses(spark, src).collect()]) == rows_of(late)
    lat = []
    for r, text in parsed:
        if text:
            inst = dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)
            lat.append((r["response_id"], inst, (r["fetched_at"].replace(tzinfo=None) - inst).total_seconds()))
    assert rows_of([tuple(x) for x in quality.response_latency(spark, src).collect()]) == rows_of(lat)
    dups = []
    for feed, t in [("timetable", "timetable_responses"), ("lines", "line_responses"), ("stops", "stop_responses")]:
        firsts = {}
        for r in table(src, t, order="fetched_at, response_id"):
            if r["body"] is None:
                continue
            if r["body"] in firsts:
                dups.append((feed, r["response_id"], firsts[r["body"]]))
            else:
                firsts[r["body"]] = r["response_id"]
    assert rows_of([tuple(x) for x in quality.duplicate_responses(spark, src).collect()]) == rows_of(dups)
    assert dups


def test_name_variants(spark, src):
    import unicodedata

    names = defaultdict(Counter)
    for r in table(src, "raw_calls"):
        if r["StopPointName"] is not None:
            names[r["StopCode"]][r["StopPointName"]] += 1
    expected = []
    for code, c in names.items():
        if len(c) >= 2:
            normal = {unicodedata.normalize("NFC", n).strip().casefold() for n in c}
            expected.append((code, len(c), len(normal), sum(c.values())))
    from quaystar.plans import analytics

    assert rows_of([tuple(x) for x in analytics.stop_name_variants(spark, src).collect()]) == rows_of(expected)
    assert any(e[2] < e[1] for e in expected)


def test_quarantine_report(spark, src):
    expected = Counter()
    for feed, t in [("timetable", "timetable_responses"), ("lines", "line_responses"), ("stops", "stop_responses")]:
        for r in table(src, t):
            reason, _ = classify(r["body"], feed)
            if reason:
                expected[(feed, reason, r["fetched_at"].astimezone(dt.timezone.utc).date())] += 1
    got = {(r["feed"], r["reason"], r["fetched_date"]): r["n_responses"] for r in quality.quarantine_report(spark, src).collect()}
    assert got == dict(expected)


def test_landing_folder_of_json_files(spark, scratch):
    from builders import call, journey, timetable_body
    from quaystar.sources.inputs import read_payload_files

    # Made-up responses written as files, as a poller would land them.
    bodies = [timetable_body("2025-03-10T08:00:00+01:00", [journey("A", "0", [call("10A"), call("11A")])]), "{bad"]
    for i, b in enumerate(bodies):
        with open(os.path.join(scratch, f"resp-{i}.json"), "w") as fh:
            fh.write(b)
    responses = read_payload_files(spark, scratch)
    report = {r["response_id"]: r["status"] for r in bronze.payload_report(responses, bronze.TIMETABLE).collect()}
    assert sorted(report.values()) == ["parsed", "rejected"]
    assert bronze.call_records(responses).count() == 2


def test_nest_then_unnest_round_trip(spark, data_root):
    """Bronze lines and stops nested back into feed documents with Spark, then
    unnested, give the same records."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from quaystar import specs
    from quaystar.sources.inputs import read_source

    src = os.path.join(data_root, "sf0.001")
    stops = read_source(spark, src, "raw_stops").where("ResponseTimestamp IS NOT NULL")
    rec = F.struct(
        "StopPointRef", "StopName", F.struct("Longitude", "Latitude").alias("Location"),
        F.struct("StopCode", "LogicalStopCode", "IsFlexhopStop").alias("Extension"),
    )
    docs = stops.groupBy("ResponseTimestamp").agg(F.sort_array(F.collect_list(F.struct("ingest_seq", rec.alias("r")))).alias("rs"))
    body = F.to_json(F.struct(F.struct(
        F.date_format("ResponseTimestamp", "yyyy-MM-dd'T'HH:mm:ss'+01:00'").alias("ResponseTimestamp"),
        F.transform("rs", lambda x: x["r"]).alias("AnnotatedStopPointRef"),
    ).alias("StopPointsDelivery")))
    responses = docs.select(
        F.row_number().over(Window.orderBy("ResponseTimestamp")).cast("bigint").alias("response_id"),
        F.current_timestamp().alias("fetched_at"), F.lit(200).alias("http_status"), F.lit("x").alias("source_path"), body.alias("body"),
    )
    back = bronze.stop_records(responses).select(*specs.STOP_FIELDS)
    original = stops.select(*specs.STOP_FIELDS)
    assert rows_of([tuple(r) for r in back.collect()]) == rows_of([tuple(r) for r in original.collect()])
