"""Dated Gold tables, flights, delivery curves and store checks on hand-worked rows, made up for the tests."""

import datetime as dt
import json

import pytest
from freightline.operators import  journeys, stars
from freightline.plans.refresh import Layout
AT = dt.datetime(2026, 5, 1, 12)


def line(file: str, no: int, shipment: str, carrier: str, planned: str, actual: str | None, at: dt.datetime = AT) -> tuple:
    return (file, at, no, shipment, carrier, "Oslo", "Lima", planned, actual, "1.00", "1", "Express", None)


def test_a_flight_over_midnight_is_one_flight(spark):
    midnight = 86400 * 20_000
    rows = [
        ("a", midnight - 1800, 0, None, 0.0, 0.0, None, "Landed"),
        ("a", midnight - 900, 0, "", 0.0, 1.0, 900.0, "In Flight"),
        ("a", midnight + 900, 0, "CALL", 0.0, 2.0, 3000.0, "Holding"),
        ("a", midnight + 3 * 86400, 0, "LATER", 0.0, 3.0, 100.0, "In Flight"),
        ("a", midnight + 3 * 86400 + 900, 0, None, 0.0, 3.0, None, "Landed"),
        ("a", midnight + 3 * 86400 + 1800, 0, None, 0.0, 3.0, None, "In Flight"),
        ("b", 0, 0, None, 0.0, 3.0, None, "In Flight"),
    ]
    history = spark.createDataFrame([(r[0], r[1], f"p{i}", *r[2:]) for i, r in enumerate(rows)], "icao24 string, snapshot_timestamp bigint, path string, state_index int, callsign string, latitude double, longitude double, altitude_ft double, flight_status string")
    one, two = sorted(journeys.aircraft_flights(history).collect(), key=lambda r: r.flight_no)
    degree = 6371 * 3.141592653589793 / 180
    assert (one.callsign, one.observations, one.max_altitude_ft, one.saw_takeoff, one.saw_landing) == ("CALL", 3, 3000.0, True, True)
    assert one.distance_km == pytest.approx(2 * degree) and (one.first_seen, one.last_seen) == (midnight - 900, midnight + 3 * 86400)
    assert (two.observations, two.distance_km, two.max_altitude_ft, two.saw_takeoff, two.saw_landing) == (1, 0.0, None, True, False)


def test_spellings_of_one_name_meet(spark):
    names = [("Málaga",), ("Ma\u0301laga",), ("MÁLAGA",), ("  Málaga \t",), ("New  York",), ("new york",), ("",), (None,), (None,)]
    agreed = stars.agreed_names(spark.createDataFrame(names, "city string"))
    assert {(r.spelling, r.name) for r in agreed.collect()} == {
        ("Málaga", "Málaga"), ("Ma\u0301laga", "Málaga"), ("MÁLAGA", "Málaga"), ("  Málaga \t", "Málaga"),
        ("New  York", "New York"), ("new york", "New York"), ("", ""), (None, None),
    }
    rows = stars.named_dimension(agreed).collect()
    assert len(rows) == 4 == len({r.key for r in rows}) and {r.name for r in rows} == {"", None, "Málaga", "New York"}
