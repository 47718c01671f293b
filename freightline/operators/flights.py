"""Snapshot payloads to Silver flight rows.

A payload is parsed on the executors with ``from_json`` against the envelope
schema; states are exploded with their position and decoded by native
expressions, so no Python runs per row and nothing passes through the driver.
Parsing is row-local, so these steps add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.functions.common import array_length
from freightline.functions.flights import (
    ENVELOPE_SCHEMA,
    STATE_TEXTS_SCHEMA,
    SILVER_FLIGHT_COLUMNS,
    decoded_state_columns,
    field,
    nonzero_double,
    to_long,
)

HISTORY_FLIGHT_COLUMNS = ["path", "snapshot_timestamp", "state_index"] + SILVER_FLIGHT_COLUMNS


def parse_envelopes(snapshots: DataFrame) -> DataFrame:
    """Add ``valid_json``, ``snapshot_timestamp`` and ``states`` parsed from ``payload``.

    An invalid payload (not a JSON object, cut short, empty) has ``valid_json`` false
    and NULL time and states. A missing or null ``time`` is 0. A state that is not an
    array is NULL; the others keep their fields and places.
    """
    # Between an array's start and a known last element, a payload passes only as one object without text after it.
    enclosed = F.concat(F.lit("["), "payload", F.lit(',{"payload_ended":true}]'))
    parsed = snapshots.withColumn("_envelope", F.from_json(enclosed, ENVELOPE_SCHEMA))
    one = F.get("_envelope", 0)
    valid = F.coalesce((F.size("_envelope") == 2) & F.get("_envelope", 1)["payload_ended"], F.lit(False)) & one.isNotNull()
    # One odd state leaves the whole list NULL; only then is each state read by itself.
    each = F.transform(F.get(F.from_json(enclosed, STATE_TEXTS_SCHEMA), 0)["states"], lambda s: F.from_json(s, "ARRAY<STRING>"))
    return parsed.withColumns(
        {
            "valid_json": valid,
            "snapshot_timestamp": F.when(valid, F.coalesce(to_long(one["time"]), F.lit(0).cast("bigint"))),
            "states": F.when(valid, F.coalesce(one["states"], each)),
        }
    ).drop("_envelope")


def explode_states(parsed: DataFrame, outer: bool = False) -> DataFrame:
    """One row per state with its 0-based ``state_index``; empty or null states give no rows.

    The outer form plus a filter on the index is used on purpose: a plain explode
    lets the optimizer infer ``size(states) > 0`` and push it, and with it the JSON
    parse, below any repartition down to the scan, parsing every payload twice.
    """
    cols = [c for c in parsed.columns if c != "states"]
    exploded = parsed.select(*cols, F.posexplode_outer("states").alias("state_index", "state"))
    return exploded if outer else exploded.filter(F.col("state_index").isNotNull())


def state_is_positioned(state, zero_as_null: bool = True):
    """The Silver validation: an id and both coordinates present after decoding."""
    return (
        field(state, "icao24").isNotNull()
        & nonzero_double(field(state, "latitude"), zero_as_null).isNotNull()
        & nonzero_double(field(state, "longitude"), zero_as_null).isNotNull()
    )


def decode_states(states: DataFrame, zero_as_null: bool = True) -> DataFrame:
    """Decode the ``state`` array of each row into the typed Silver columns."""
    cols = decoded_state_columns(F.col("state"), F.col("snapshot_timestamp"), zero_as_null)
    return states.withColumns(cols)


def decode_valid_states(states: DataFrame, zero_as_null: bool = True) -> DataFrame:
    """The valid states, decoded. They are chosen first, which takes half the time of decoding all and choosing then."""
    return decode_states(states.filter(state_is_positioned(F.col("state"), zero_as_null)), zero_as_null)


def silver_flights(snapshots: DataFrame, zero_as_null: bool = True) -> DataFrame:
    """The 16 Silver flight columns of every kept state of the given snapshot landings."""
    rows = decode_valid_states(explode_states(parse_envelopes(snapshots)), zero_as_null)
    return rows.select(*SILVER_FLIGHT_COLUMNS)


def flight_history_rows(snapshots: DataFrame, zero_as_null: bool = True) -> DataFrame:
    """Silver flight rows with their ``path``, ``snapshot_timestamp`` and ``state_index``.

    Extra columns of the input (such as ``landed_at``) are kept after the history columns.
    """
    extras = [c for c in snapshots.columns if c not in ("path", "payload")]
    rows = decode_valid_states(explode_states(parse_envelopes(snapshots)), zero_as_null)
    return rows.select(*HISTORY_FLIGHT_COLUMNS, *[c for c in extras if c not in HISTORY_FLIGHT_COLUMNS])


def state_counts(parsed: DataFrame, zero_as_null: bool = True) -> DataFrame:
    """Add ``raw_states`` and ``kept_states`` per payload without exploding the states.

    Both are NULL for an invalid payload and 0 when states is missing, null or empty.
    """
    states = F.col("states")
    kept = array_length(F.filter(states, lambda s: state_is_positioned(s, zero_as_null)))
    return parsed.withColumns(
        {
            "raw_states": F.when(F.col("valid_json"), F.coalesce(array_length(states), F.lit(0))).cast("bigint"),
            "kept_states": F.when(F.col("valid_json"), F.coalesce(kept, F.lit(0))).cast("bigint"),
        }
    )


def flight_quarantine(snapshots: DataFrame, zero_as_null: bool = True) -> DataFrame:
    """Rejected states and unreadable payloads with the first failed check.

    Unreadable payloads keep their text in ``raw_state`` so nothing is lost.
    """
    parsed = parse_envelopes(snapshots)
    bad_payloads = parsed.filter(~F.col("valid_json")).select(
        "path",
        F.lit(None).cast("int").alias("state_index"),
        F.lit("invalid_json").alias("reason"),
        F.col("payload").alias("raw_state"),
    )
    states = explode_states(parsed.filter(F.col("valid_json")))
    s = F.col("state")
    reason = (
        F.when(field(s, "icao24").isNull(), F.lit("missing_icao24"))
        .when(nonzero_double(field(s, "latitude"), zero_as_null).isNull(), F.lit("missing_latitude"))
        .when(nonzero_double(field(s, "longitude"), zero_as_null).isNull(), F.lit("missing_longitude"))
    )
    bad_states = (
        states.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("path", F.col("state_index").cast("int"), "reason", F.to_json(s).alias("raw_state"))
    )
    return bad_payloads.unionByName(bad_states)
