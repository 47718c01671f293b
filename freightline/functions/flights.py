"""Decoding of aircraft state vectors into typed Silver columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightline.functions.common import epoch_to_utc_string, round2

# Envelope of one snapshot payload. ``time`` is read as text so that an odd token
# never marks a well-formed document as corrupt; states keep every field as text.
ENVELOPE_SCHEMA = "ARRAY<STRUCT<time: STRING, states: ARRAY<ARRAY<STRING>>, payload_ended: BOOLEAN>>"
# The same with each state as JSON text, for payloads where some state is not an array.
STATE_TEXTS_SCHEMA = "ARRAY<STRUCT<states: ARRAY<STRING>>>"

# A number as JSON writes it: no names such as NaN, no type suffixes.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"

# Positions in a state vector (index 3 is time_position, 12 the sensor list, 15 spi, 16 source).
STATE_POSITIONS = {
    "icao24": 0,
    "callsign": 1,
    "origin_country": 2,
    "time_position": 3,
    "last_contact": 4,
    "longitude": 5,
    "latitude": 6,
    "baro_altitude": 7,
    "on_ground": 8,
    "velocity": 9,
    "true_track": 10,
    "vertical_rate": 11,
    "geo_altitude": 13,
    "squawk": 14,
}

# Leading and trailing white space, including the ASCII separators Python counts as space.
EDGE_SPACE_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Unit conversions and the status threshold on raw velocity (m/s).
MS_TO_KMH = 3.6
M_TO_FT = 3.28084
HOLDING_BELOW_MS = 50.0

SILVER_FLIGHT_COLUMNS = [
    "icao24", "callsign", "origin_country", "last_contact", "longitude", "latitude",
    "on_ground", "true_track", "vertical_rate", "geo_altitude", "squawk",
    "last_contact_utc", "snapshot_utc", "velocity_kmh", "altitude_ft", "flight_status",
]


def field(state: Column, name: str) -> Column:
    """Text of a named position; NULL when the array is shorter."""
    return F.get(state, STATE_POSITIONS[name])


def clean_callsign(c: Column) -> Column:
    """NULL or '' becomes NULL; anything else loses its edge white space."""
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(c, EDGE_SPACE_PATTERN, "")
    )


def nonzero_double(c: Column, zero_as_null: bool = True) -> Column:
    """Number text as a double; non-numbers, and zero when ``zero_as_null``, give NULL."""
    d = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.nullif(d, F.lit(0.0)) if zero_as_null else d


def to_long(c: Column) -> Column:
    """Whole-number text as a bigint, also when written as 5.0; anything else gives NULL."""
    d = nonzero_double(c, zero_as_null=False)
    return F.coalesce(c.try_cast("bigint"), F.when(d == F.rint(d), d.try_cast("bigint")))


def to_flag(c: Column) -> Column:
    """'true' or 'false' as a boolean, anything else NULL."""
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def velocity_kmh(velocity_ms: Column) -> Column:
    return round2(velocity_ms * F.lit(MS_TO_KMH))


def altitude_ft(altitude_m: Column) -> Column:
    return round2(altitude_m * F.lit(M_TO_FT))


def flight_status(on_ground: Column, velocity_ms: Column, holding_below: float = HOLDING_BELOW_MS) -> Column:
    """'Landed' on the ground, else 'Holding' below the speed limit, else 'In Flight'."""
    return (
        F.when(on_ground == F.lit(True), F.lit("Landed"))
        .when(velocity_ms < F.lit(holding_below), F.lit("Holding"))
        .otherwise(F.lit("In Flight"))
    )


def decoded_state_columns(state: Column, snapshot_ts: Column, zero_as_null: bool = True) -> dict[str, Column]:
    """Typed Silver columns of one state vector, in Silver order, plus raw helpers.

    The returned mapping also holds ``_velocity`` and ``_baro_altitude`` (decoded but
    unconverted) for callers that need them; Silver drops them.
    """
    velocity = nonzero_double(field(state, "velocity"), zero_as_null)
    baro = nonzero_double(field(state, "baro_altitude"), zero_as_null)
    on_ground = to_flag(field(state, "on_ground"))
    last_contact = to_long(field(state, "last_contact"))
    return {
        "icao24": field(state, "icao24"),
        "callsign": clean_callsign(field(state, "callsign")),
        "origin_country": field(state, "origin_country"),
        "last_contact": last_contact,
        "longitude": nonzero_double(field(state, "longitude"), zero_as_null),
        "latitude": nonzero_double(field(state, "latitude"), zero_as_null),
        "on_ground": on_ground,
        "true_track": nonzero_double(field(state, "true_track"), zero_as_null),
        "vertical_rate": nonzero_double(field(state, "vertical_rate"), zero_as_null),
        "geo_altitude": nonzero_double(field(state, "geo_altitude"), zero_as_null),
        "squawk": field(state, "squawk"),
        "last_contact_utc": epoch_to_utc_string(last_contact),
        "snapshot_utc": epoch_to_utc_string(snapshot_ts),
        "velocity_kmh": velocity_kmh(velocity),
        "altitude_ft": altitude_ft(baro),
        "flight_status": flight_status(on_ground, velocity),
    }
