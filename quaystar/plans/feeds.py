"""The three transit feeds, declared as data for the generic nested operators."""

from __future__ import annotations

from quaystar.operators.nested import FeedSpec, Level

TIMETABLE = FeedSpec(
    feed="timetable",
    root="ServiceDelivery",
    levels=(
        Level("EstimatedTimetableDelivery", (("ResponseTimestamp", "ResponseTimestamp", "string"),)),
        Level("EstimatedJourneyVersionFrame"),
        Level(
            "EstimatedVehicleJourney",
            (
                ("journey_ref", "FramedVehicleJourneyRef.DatedVehicleJourneyRef", "string"),
                ("LineRef", "LineRef", "string"),
                ("DirectionRef", "DirectionRef", "string"),
            ),
        ),
        Level("EstimatedCalls"),
    ),
    record_type=(
        "struct<StopPointRef: string, StopPointName: string, DestinationName: string, "
        "DestinationShortName: string, Via: string, ExpectedDepartureTime: string, "
        "ExpectedArrivalTime: string, Extension: struct<IsRealTime: boolean, IsCheckOut: boolean>>"
    ),
    record_columns=(
        ("StopCode", "StopPointRef"),
        ("StopPointName", "StopPointName"),
        ("DestinationName", "DestinationName"),
        ("DestinationShortName", "DestinationShortName"),
        ("Via", "Via"),
        ("ExpectedDepartureTime", "ExpectedDepartureTime"),
        ("ExpectedArrivalTime", "ExpectedArrivalTime"),
        ("IsRealTime", "Extension.IsRealTime"),
        ("IsCheckOut", "Extension.IsCheckOut"),
    ),
    response_ts="$['ServiceDelivery']['EstimatedTimetableDelivery'][0]['ResponseTimestamp']",
    counts=(("n_journeys", "EstimatedVehicleJourney"), ("n_calls", "EstimatedCalls")),
    parent_pos="journey_pos",
    record_pos="call_pos",
    timestamp_columns=("ResponseTimestamp", "ExpectedDepartureTime", "ExpectedArrivalTime"),
    known={
        "ServiceDelivery": {
            "EstimatedTimetableDelivery": {
                "ResponseTimestamp": {},
                "EstimatedJourneyVersionFrame": {
                    "EstimatedVehicleJourney": {
                        "LineRef": {},
                        "DirectionRef": {},
                        "EstimatedCalls": {
                            "StopPointRef": {},
                            "StopPointName": {},
                            "DestinationName": {},
                            "DestinationShortName": {},
                            "Via": {},
                            "ExpectedDepartureTime": {},
                            "ExpectedArrivalTime": {},
                            "Extension": {"IsRealTime": {}, "IsCheckOut": {}},
                        },
                    }
                },
            }
        }
    },
)

LINES = FeedSpec(
    feed="lines",
    root="LinesDelivery",
    root_carry=(("ResponseTimestamp", "ResponseTimestamp", "string"),),
    levels=(Level("AnnotatedLineRef"),),
    record_type=(
        "struct<LineRef: string, LineName: string, Extension: struct<RouteType: string, "
        "RouteColor: string, RouteTextColor: string, LineHidden: boolean>>"
    ),
    record_columns=(
        ("LineRef", "LineRef"),
        ("LineName", "LineName"),
        ("RouteType", "Extension.RouteType"),
        ("RouteColor", "Extension.RouteColor"),
        ("RouteTextColor", "Extension.RouteTextColor"),
        ("LineHidden", "Extension.LineHidden"),
    ),
    response_ts="$['LinesDelivery']['ResponseTimestamp']",
    counts=(("n_records", "AnnotatedLineRef"),),
    record_pos="pos",
    timestamp_columns=("ResponseTimestamp",),
    known={
        "LinesDelivery": {
            "ResponseTimestamp": {},
            "AnnotatedLineRef": {
                "LineRef": {},
                "LineName": {},
                "Extension": {"RouteType": {}, "RouteColor": {}, "RouteTextColor": {}, "LineHidden": {}},
            },
        }
    },
)

STOPS = FeedSpec(
    feed="stops",
    root="StopPointsDelivery",
    root_carry=(("ResponseTimestamp", "ResponseTimestamp", "string"),),
    levels=(Level("AnnotatedStopPointRef"),),
    record_type=(
        "struct<StopPointRef: string, StopName: string, Location: struct<Longitude: double, "
        "Latitude: double>, Extension: struct<StopCode: string, LogicalStopCode: string, "
        "IsFlexhopStop: boolean>>"
    ),
    record_columns=(
        ("StopPointRef", "StopPointRef"),
        ("StopName", "StopName"),
        ("Longitude", "Location.Longitude"),
        ("Latitude", "Location.Latitude"),
        ("StopCode", "Extension.StopCode"),
        ("LogicalStopCode", "Extension.LogicalStopCode"),
        ("IsFlexhopStop", "Extension.IsFlexhopStop"),
    ),
    response_ts="$['StopPointsDelivery']['ResponseTimestamp']",
    counts=(("n_records", "AnnotatedStopPointRef"),),
    record_pos="pos",
    timestamp_columns=("ResponseTimestamp",),
    known={
        "StopPointsDelivery": {
            "ResponseTimestamp": {},
            "AnnotatedStopPointRef": {
                "StopPointRef": {},
                "StopName": {},
                "Location": {"Longitude": {}, "Latitude": {}},
                "Extension": {"StopCode": {}, "LogicalStopCode": {}, "IsFlexhopStop": {}},
            },
        }
    },
)

FEEDS = {"timetable": TIMETABLE, "lines": LINES, "stops": STOPS}
