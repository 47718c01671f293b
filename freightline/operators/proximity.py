"""Aircraft that are close to each other in a snapshot: a distance join over cells of space.

Positions are points in space, in km from the earth's centre. A straight line is never
longer than the way around, so close aircraft are close there too, also across the 180th
meridian and near the poles, where cells of latitude and longitude would fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.functions.common import round2
from freightline.operators.journeys import EARTH_RADIUS_KM, great_circle_km

#: Edge of a cell in search distances. With larger cells, fewer points belong to two of them, but each has more points.
CELL_EDGE = 4
CELL = ["cell_x", "cell_y", "cell_z"]


def close_pairs(history: DataFrame, max_km: float = 50, max_ft: float = 1000) -> DataFrame:
    """Pairs of airborne aircraft in one snapshot at most ``max_km`` and ``max_ft`` apart.

    One row per pair; of an aircraft that the snapshot repeats, the nearest rows count.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    seen = history.where(
        "flight_status != 'Landed' AND altitude_ft IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    ).select("path", "icao24", "snapshot_timestamp", "altitude_ft", F.struct("latitude", "longitude").alias("point"), *[
        (EARTH_RADIUS_KM * x).alias(c) for c, x in zip(CELL, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))
    ])
    reach = max_km + 0.001  # rounding must not lose a pair at the limit
    edge = CELL_EDGE * reach
    ones = seen.withColumns({c: F.floor(F.col(c) / edge) for c in CELL})
    others = seen.select("path", F.col("icao24").alias("icao24_b"), F.col("altitude_ft").alias("altitude_b"), F.col("point").alias("point_b"), *CELL)
    for c in CELL:  # at most two cells each way
        others = others.withColumn(c, F.explode(F.sequence(F.floor((F.col(c) - reach) / edge), F.floor((F.col(c) + reach) / edge))))
    pairs = ones.join(others, ["path", *CELL]).where("icao24 < icao24_b").select(
        "path", F.col("icao24").alias("icao24_a"), "icao24_b", "snapshot_timestamp",
        great_circle_km(F.col("point"), F.col("point_b")).alias("distance_km"), round2(F.abs(F.col("altitude_ft") - F.col("altitude_b"))).alias("altitude_gap_ft"),
    ).where((F.col("distance_km") <= max_km) & (F.col("altitude_gap_ft") <= max_ft))
    nearest = pairs.groupBy("path", "icao24_a", "icao24_b", "snapshot_timestamp").agg(F.min(F.struct("distance_km", "altitude_gap_ft")).alias("nearest"))
    return nearest.select("path", "icao24_a", "icao24_b", "snapshot_timestamp", "nearest.*")
