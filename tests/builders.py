"""Small made-up feed documents and rows for unit tests (invented values, not real
feed data)."""

from __future__ import annotations

import datetime as dt
import json

from quaystar import specs


def call(stop, name="Marché", dest="Université", short="Univ", via=None, dep="2025-03-10T08:05:30+01:00",
         arr="2025-03-10T08:05:00+01:00", rt=True, co=True, **extra):
    c = {"StopPointRef": stop, "StopPointName": name, "DestinationName": dest, "DestinationShortName": short,
         "ExpectedDepartureTime": dep, "ExpectedArrivalTime": arr, "Extension": {"IsRealTime": rt, "IsCheckOut": co}}
    if via is not None:
        c["Via"] = via
    c.update(extra)
    return c


def journey(line, direction, calls, ref=None):
    j = {"LineRef": line, "DirectionRef": direction, "EstimatedCalls": calls}
    if ref:
        j["FramedVehicleJourneyRef"] = {"DataFrameRef": "2025-03-10", "DatedVehicleJourneyRef": ref}
    return j


def timetable_body(ts, journeys):
    return json.dumps({"ServiceDelivery": {"EstimatedTimetableDelivery": [{
        "ResponseTimestamp": ts, "EstimatedJourneyVersionFrame": [{"EstimatedVehicleJourney": journeys}]}]}})


def lines_body(ts, lines):
    return json.dumps({"LinesDelivery": {"ResponseTimestamp": ts, "AnnotatedLineRef": [
        {"LineRef": ref, "LineName": name, "Extension": {"RouteType": "bus", "RouteColor": colour,
                                                          "RouteTextColor": "FFFFFF", "LineHidden": False}}
        for ref, name, colour in lines]}})


def stops_body(ts, stops):
    return json.dumps({"StopPointsDelivery": {"ResponseTimestamp": ts, "AnnotatedStopPointRef": [
        {"StopPointRef": ref, "StopName": name, "Location": {"Longitude": lon, "Latitude": lat},
         "Extension": {"StopCode": code, "LogicalStopCode": code[:-1], "IsFlexhopStop": False}}
        for ref, name, lon, lat, code in stops]}})


def responses(spark, bodies, start=1):
    """Saved responses, one per body, fetched a minute apart in the given order."""
    t0 = dt.datetime(2025, 3, 10, 7, 0, tzinfo=dt.timezone.utc)
    rows = [(start + i, t0 + dt.timedelta(minutes=i), 200, f"landing/resp-{start + i}.json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, specs.RESPONSES)


def ts(text):
    return dt.datetime.fromisoformat(text)


def empty(spark, schema):
    return spark.createDataFrame([], schema)
