"""Flights from take-off to landing, put together from single observations.

Observations are first joined into runs within each UTC day, then the few runs of an
aircraft are joined across days. So an aircraft that is seen very often is still spread
over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
FLIGHT_COLUMNS = ["icao24", "flight_no", "callsign", "first_seen", "last_seen", "observations", "distance_km", "max_altitude_ft", "saw_takeoff", "saw_landing"]


def great_circle_km(one: Column, other: Column) -> Column:
    """Distance between two points with latitude and longitude in degrees; NULL if one is NULL."""
    lat1, lat2 = F.radians(one["latitude"]), F.radians(other["latitude"])
    across = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(F.radians(other["longitude"] - one["longitude"]) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(across, F.lit(1.0))))


def aircraft_flights(history: DataFrame) -> DataFrame:
    """One row per flight, a longest run of an aircraft's successive observations that aren't 'Landed'.

    Observations without a snapshot time are left out; the others are ordered by time,
    path and place in the snapshot. A gap in time doesn't end a flight.
    """
    place, point = F.struct("snapshot_timestamp", "path", "state_index"), F.struct("latitude", "longitude")
    seen = history.where((F.col("snapshot_timestamp") > 0) & F.col("icao24").isNotNull()).select(
        "icao24", "snapshot_timestamp", "altitude_ft", "callsign",
        place.alias("place"), point.alias("point"), (F.col("flight_status") != "Landed").alias("up"),
        F.floor(F.col("snapshot_timestamp") / 86400).alias("day"),
    )
    in_day = Window.partitionBy("icao24", "day").orderBy("place")
    stepped = seen.withColumns({"changed": F.coalesce(F.lag("up").over(in_day) != F.col("up"), F.lit(True)), "km": great_circle_km(F.lag("point").over(in_day), F.col("point"))})
    numbered = stepped.withColumn("run", F.count_if("changed").over(in_day))
    runs = numbered.groupBy("icao24", "day", "run").agg(
        F.first("up").alias("up"),
        F.min("place").alias("place"),
        F.min("snapshot_timestamp").alias("first_seen"),
        F.max("snapshot_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"),
        F.coalesce(F.sum(F.when(~F.col("changed"), F.col("km"))), F.lit(0.0)).alias("km"),
        F.max("altitude_ft").alias("altitude"),
        F.min(F.when(F.col("callsign") != "", F.struct("place", "callsign"))).alias("named"),
        F.min_by("point", "place").alias("first_point"),
        F.max_by("point", "place").alias("last_point"),
    )
    in_life = Window.partitionBy("icao24").orderBy("place")
    before = F.lag("up").over(in_life)
    joined = runs.withColumns({
        "starts": F.col("up") & ~F.coalesce(before, F.lit(False)),
        "link": F.when(F.col("up") & before, great_circle_km(F.lag("last_point").over(in_life), F.col("first_point"))),
        "has_before": before.isNotNull(),
        "has_after": F.lead("up").over(in_life).isNotNull(),
    }).withColumn("flight_no", F.count_if("starts").over(in_life).cast("int"))
    return joined.where("up").groupBy("icao24", "flight_no").agg(
        F.min("named")["callsign"].alias("callsign"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("observations").alias("observations"),
        (F.sum("km") + F.coalesce(F.sum("link"), F.lit(0.0))).alias("distance_km"),
        F.max("altitude").alias("max_altitude_ft"),
        F.min_by("has_before", "place").alias("saw_takeoff"),
        F.max_by("has_after", "place").alias("saw_landing"),
    ).select(*FLIGHT_COLUMNS)
