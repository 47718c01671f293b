"""Odd payloads, numbers and networks, on rows made up for these tests."""

from pyspark.sql import functions as F

from freightline.functions.common import epoch_to_utc_string
from freightline.functions.flights import nonzero_double, to_long
from freightline.operators.flights import decode_valid_states, explode_states, parse_envelopes
from freightline.operators.graphs import connected_components


def test_payload_must_be_one_object(spark):
    payloads = {
        '{"time": 5, "states": [["a"]]}' + " " * 400: (True, 5),
        '{"time": 5.0}': (True, 5),
        '{"states": 3, "time": 7}': (True, 7),
        "{}": (True, 0),
        '{"time": 1}{"time": 2}': (False, None),
        '{"time": 1},{"time": 2}': (False, None),
        '{"time": 5, "stat': (False, None),
        '[{"time": 1}]': (False, None),
        "null": (False, None),
        "": (False, None),
    }
    rows = parse_envelopes(spark.createDataFrame([(p,) for p in payloads], "payload string")).collect()
    assert {r.payload: (r.valid_json, r.snapshot_timestamp) for r in rows} == payloads


def test_only_json_numbers_are_numbers(spark):
    texts = ["1.5", "-2e3", "0", "NaN", "7d", "Infinity", "n/a", "5.0", "5.5", "9e18", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", nonzero_double(F.col("t")).alias("d"), to_long(F.col("t")).alias("n"))
    found = {r.t: (r.d, r.n) for r in rows.collect()}
    assert found == {
        "1.5": (1.5, None), "-2e3": (-2000.0, -2000), "0": (None, 0), "NaN": (None, None), "7d": (None, None), "Infinity": (None, None),
        "n/a": (None, None), "5.0": (5.0, 5), "5.5": (5.5, None), "9e18": (9e18, 9 * 10**18), None: (None, None),
    }


def test_epochs_outside_the_calendar_give_null(spark):
    rows = spark.createDataFrame([(0,), (9 * 10**18,), (-(10**15),)], "e long").select(epoch_to_utc_string(F.col("e")).alias("s"))
    assert [r.s for r in rows.collect()] == ["1970-01-01 00:00:00", None, None]


def test_a_long_chain_of_cities_is_one_component(spark):
    cities = [f"city{k:04d}" for k in range(1500)]
    nodes = spark.createDataFrame([(c,) for c in [*cities, "alone"]], "city string")
    edges = spark.createDataFrame([*zip(cities, cities[1:]), *zip(cities[1:], cities)], "a string, b string")
    sizes = {(r.component, r.component_size) for r in connected_components(nodes, edges).collect()}
    assert sizes == {("city0000", 1500), ("alone", 1)}


def test_only_valid_states_are_decoded(spark):
    states = '["a", " X1 ", "Chile", 1, 2, -70.5, -33.4], [null, "X2", "Chile", 1, 2, 1, 1], ["b", "X3", "Chile", 1, 2, 0, 1], ["c", "X4", "Chile", 1, 2, 1, "north"], ["d"]'
    payloads = spark.createDataFrame([(f'{{"time": 5, "states": [{states}]}}',)], "payload string")
    found = decode_valid_states(explode_states(parse_envelopes(payloads)))
    assert [(r.icao24, r.callsign, r.longitude, r.latitude, r.last_contact) for r in found.collect()] == [("a", "X1", -70.5, -33.4, 2)]
    with_zero = decode_valid_states(explode_states(parse_envelopes(payloads)), zero_as_null=False)
    assert {r.icao24 for r in with_zero.collect()} == {"a", "b"}
