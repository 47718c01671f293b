"""Golden rows: small made-up batches whose results are worked out by hand."""

import datetime as dt
import json

import pytest
from freightline.operators import flights as fl
from freightline.operators import gold
from freightline.operators import shipments as sh

# Made-up shipment lines covering each validation and enrichment rule.
SHIPMENT_LINES = [
    ("S01", "Alpha", "Oslo", "Lima", "2024-03-01", "2024-03-01", "499.99"),
    ("S02", "Alpha", "Oslo", "Lima", "2024-03-01", "2024-03-04", "500.00"),
    ("S02", "Alpha", "Oslo", "Lima", "2024-03-01", "2024-03-04", "500.00"),
    ("S03", "Alpha", "Oslo", "Pune", "2024-03-05", "2024-03-03", "1999.97"),
    ("S04", "Beta", "Oslo", "Pune", "2024-02-28", "2024-03-01", "2000.00"),
    ("S05", "Beta", "Oslo", "Pune", "2024-03-01", "2024-03-02", None),
    ("S06", "Beta", None, "Lima", "2024-03-01", "2024-03-01", "-10.00"),
    ("S07", "Gamma", "Kobe", "Lima", "2024-03-01", "2024-03-01", None),
    (None, "Alpha", "Oslo", "Lima", "2024-03-01", "2024-03-02", "100.00"),
    ("S09", None, "Oslo", "Lima", "2024-03-01", "2024-03-02", "100.00"),
    ("S10", "Beta", "Oslo", "Lima", None, "2024-03-02", "100.00"),
    ("S11", "Beta", "Oslo", "Lima", "2024-03-01", None, "100.00"),
]
LINE_SCHEMA = "shipment_id string, carrier string, origin string, destination string, planned_delivery string, actual_delivery string, cost_usd string"


@pytest.fixture(scope="module")
def silver(spark):
    lines = spark.createDataFrame(SHIPMENT_LINES, LINE_SCHEMA)
    return sh.silver_shipments(lines).cache()


def test_validation_keeps_eight_of_twelve(silver):
    assert silver.count() == 8
    assert silver.filter("is_delayed").count() == 4


def test_enrichment_per_row(silver):
    got = sorted((r.shipment_id, r.transit_days, r.is_delayed, r.delay_days, r.cost_category) for r in silver.collect())
    assert got == [
        ("S01", 0, False, 0, "Low"),
        ("S02", 3, True, 3, "Medium"),
        ("S02", 3, True, 3, "Medium"),
        ("S03", -2, False, 0, "Medium"),
        ("S04", 2, True, 2, "High"),
        ("S05", 1, True, 1, "High"),
        ("S06", 0, False, 0, "Low"),
        ("S07", 0, False, 0, "High"),
    ]


def test_otd_by_carrier_uses_row_count_denominator(silver):
    got = {r.carrier: tuple(r)[1:] for r in gold.otd_by_carrier(silver).collect()}
    assert got == {
        "Gamma": (1, 0, 100.0, 0.0, None, None),
        "Alpha": (4, 2, 50.0, 1.5, 3499.96, 874.99),
        "Beta": (3, 2, 33.33, 1.0, 1990.0, 663.33),
    }


def test_delay_by_route_ties_and_null_origin(silver):
    ranked = gold.routes_by_delay_rate(gold.delay_by_route(silver)).collect()
    assert [tuple(r)[1:] for r in ranked] == [
        ("Oslo", "Lima", 3, 66.67, 2.0, 500.0),
        ("Oslo", "Pune", 3, 66.67, 1.0, 1333.32),
        (None, "Lima", 1, 0.0, 0.0, -10.0),
        ("Kobe", "Lima", 1, 0.0, 0.0, None),
    ]
    assert [r.position for r in ranked] == [1, 2, 3, 4]


def test_overall_delay_rate_is_weighted(silver):
    r = gold.overall_delay_rate(gold.otd_by_carrier(silver)).first()
    assert (r.total_shipments, r.delayed_shipments, r.overall_delay_rate_pct) == (8, 4, 50.0)


def test_same_day_later_time_is_delayed_with_zero_days(spark):
    lines = spark.createDataFrame(
        [("T1", "Alpha", "A", "B", "2024-03-01", "2024-03-01 17:30:00", "10.00")], LINE_SCHEMA
    )
    r = sh.silver_shipments(lines).first()
    assert (r.is_delayed, r.transit_days, r.delay_days) == (True, 0, 0)
    assert r.actual_delivery == dt.datetime(2024, 3, 1, 17, 30)


def test_unknown_and_reordered_columns_pass_through(spark):
    rows = [("x1", "2024-03-02", "2024-03-01", "Alpha", "S1", "12.50")]
    lines = spark.createDataFrame(rows, "extra string, actual_delivery string, planned_delivery string, carrier string, shipment_id string, cost_usd string")
    out = sh.silver_shipments(lines)
    assert out.columns[:6] == ["extra", "actual_delivery", "planned_delivery", "carrier", "shipment_id", "cost_usd"]
    r = out.first()
    assert (r.extra, r.transit_days, r.is_delayed, r.cost_category) == ("x1", 1, True, "Low")


def test_typing_rejects_other_date_forms_and_costs(spark):
    lines = spark.createDataFrame(
        [
            ("A", "C", "o", "d", "01/03/2024", "2024-03-02", "N/A"),
            ("B", "C", "o", "d", "2024-02-30", "2024-03-02", "1,000.00"),
            ("C", "C", "o", "d", "2024-03-01", "2024-03-02", "12"),
        ],
        LINE_SCHEMA,
    )
    typed = {r.shipment_id: (r.planned_delivery, r.cost_usd) for r in sh.type_shipments(lines).collect()}
    assert typed["A"] == (None, None)
    assert typed["B"] == (None, None)
    assert typed["C"] == (dt.datetime(2024, 3, 1), 12.0)


# A made-up snapshot with one state per decoding rule.
SNAPSHOT = {
    "time": 1704190500,
    "states": [
        ["a00001", "AB123   ", "Norway", 1704190498, 1704190499, 10.5, 59.9, 10000.0, False, 250.0, 90.0, 1.5, None, 10100.0, "0042", False, 0],
        ["a00002", "", "Norway", None, 1704190499, 11, 60, None, False, 50, 0, 0, None, None, None, False, 0],
        ["a00003", "        ", "Norway", 1704190498, 1704190499, 10.5, 59.9, 500.0, False, 49.99, 180.0, -2.0, [1, 2], 520.0, "7000", False, 0],
        ["a00004", None, "Peru", 1704190498, 1704190499, -77.1, -12.0, 0, True, 5.0, 45.0, None, None, 0, None, False, 0],
        ["a00005", "CD5", "Peru", 1704190498, 1704190499, -77.1, -12.0, 100.0, False, 0, 45.0, 0, None, 110.0, None, False, 0],
        ["a00006", "\tCD6\n", "Peru", 1704190498, 1704190499, -77.1, -12.0, 200.0, None, 10.0, 45.0, 1.0, None, 210.0, None, False, 0],
        ["a00007", "EF7", "Kenya", 1704190498, 1704190499, 36.9, 0.0, 900.0, False, 90.0, 45.0, 1.0, None, 910.0, None, False, 0],
        ["a00008", "EF8", "Kenya", 1704190498, 1704190499, None, -1.3, 900.0, False, 90.0, 45.0, 1.0, None, 910.0, None, False, 0],
        [None, "EF9", "Kenya", 1704190498, 1704190499, 36.9, -1.3, 900.0, False, 90.0, 45.0, 1.0, None, 910.0, None, False, 0],
    ],
}
SNAPSHOT_PATH = "tracking/api/2024/01/02/10-15-00.json"


@pytest.fixture(scope="module")
def flights(spark):
    payload = json.dumps(SNAPSHOT, indent=2)
    return fl.silver_flights(spark.createDataFrame([(SNAPSHOT_PATH, payload)], "path string, payload string")).cache()


def test_flight_rows_and_rules(flights):
    got = sorted((r.icao24, r.callsign, r.velocity_kmh, r.altitude_ft, r.flight_status) for r in flights.collect())
    assert got == [
        ("a00001", "AB123", 900.0, 32808.4, "In Flight"),
        ("a00002", None, 180.0, None, "In Flight"),
        ("a00003", "", 179.96, 1640.42, "Holding"),
        ("a00004", None, 18.0, None, "Landed"),
        ("a00005", "CD5", None, 328.08, "In Flight"),
        ("a00006", "CD6", 36.0, 656.17, "Holding"),
    ]
    assert {(r.snapshot_utc, r.last_contact_utc) for r in flights.collect()} == {("2024-01-02 10:15:00", "2024-01-02 10:14:59")}


def test_flight_schema(flights):
    assert [f"{f.name}:{f.dataType.simpleString()}" for f in flights.schema.fields] == [
        "icao24:string", "callsign:string", "origin_country:string", "last_contact:bigint", "longitude:double",
        "latitude:double", "on_ground:boolean", "true_track:double", "vertical_rate:double", "geo_altitude:double",
        "squawk:string", "last_contact_utc:string", "snapshot_utc:string", "velocity_kmh:double", "altitude_ft:double",
        "flight_status:string",
    ]


def test_flight_summary(flights):
    got = {(r.origin_country, r.flight_status): tuple(r)[2:] for r in gold.flight_summary(flights).collect()}
    assert got == {
        ("Norway", "In Flight"): (2, 540.0, 16404.2),
        ("Norway", "Holding"): (1, 179.96, 1640.42),
        ("Peru", "Holding"): (1, 36.0, 656.17),
        ("Peru", "In Flight"): (1, None, 328.08),
        ("Peru", "Landed"): (1, 18.0, None),
    }


def test_quarantine_reasons(spark):
    payload = json.dumps(SNAPSHOT)
    df = spark.createDataFrame([(SNAPSHOT_PATH, payload), ("tracking/api/2024/01/02/10-30-00.json", payload[:50])], "path string, payload string")
    got = sorted((r.path[-13:], r.state_index, r.reason) for r in fl.flight_quarantine(df).collect())
    assert got == [
        ("10-15-00.json", 6, "missing_latitude"),
        ("10-15-00.json", 7, "missing_longitude"),
        ("10-15-00.json", 8, "missing_icao24"),
        ("10-30-00.json", None, "invalid_json"),
    ]


@pytest.mark.parametrize(
    "payload,rows,valid,ts",
    [
        ('{"time": 5, "states": []}', 0, True, 5),
        ('{"time": 5, "states": null}', 0, True, 5),
        ('{"time": 5}', 0, True, 5),
        ('{"states": [["a1", "X", "C", 1, 2, 3.0, 4.0]]}', 1, True, 0),
        ('{"time": null, "states": [["a1", "X", "C", 1, 2, 3.0, 4.0]]}', 1, True, 0),
        ('{"time": 5, "states": [["a1", "X", "C", 1, 2, "n/a", 4.0]]}', 0, True, 5),
        ('{"time": 5, "states": [["a1", "X"', 0, False, None),
        ("[1, 2]", 0, False, None),
        ('{"time": 5} trailing text', 0, False, None),
        ('{"time": 5}\n\n', 0, True, 5),
        ("", 0, False, None),
    ],
)
def test_envelope_edge_cases(spark, payload, rows, valid, ts):
    df = spark.createDataFrame([("p", payload)], "path string, payload string")
    env = fl.parse_envelopes(df).first()
    assert (env.valid_json, env.snapshot_timestamp) == (valid, ts)
    assert fl.silver_flights(df).count() == rows


def test_short_state_has_null_fields(spark):
    df = spark.createDataFrame([("p", '{"time": 5, "states": [["a1", "X", "C", 1, 2, 3.0, 4.0]]}')], "path string, payload string")
    r = fl.silver_flights(df).first()
    assert (r.latitude, r.longitude, r.on_ground, r.velocity_kmh, r.squawk, r.flight_status) == (4.0, 3.0, None, None, None, "In Flight")


def test_counts_without_explode(spark):
    df = spark.createDataFrame([("p", json.dumps(SNAPSHOT)), ("q", "{bad")], "path string, payload string")
    got = {r.path: (r.raw_states, r.kept_states) for r in fl.state_counts(fl.parse_envelopes(df)).collect()}
    assert got == {"p": (9, 6), "q": (None, None)}
