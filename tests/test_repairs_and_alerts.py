"""Repairs, overdue alerts, training rows, close aircraft and carrier comparisons on hand-worked rows, made up for the tests."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from freightline.operators import alerts, proximity, training
from freightline.sources.bronze import current_shipment_lines
FILE = "shipments/batch/2026/05/{:02d}/f.csv".format


def line(day: int, no: int, shipment: str | None, planned: str | None, actual: str | None, carrier: str | None = "Alpha", hour: int = 0, cities=("Oslo", "Lima"), path: str | None = None) -> tuple:
    at = dt.datetime(2026, 5, day, 12) + dt.timedelta(hours=hour)
    return (path or FILE(day), at, no, shipment, carrier, *cities, planned, actual, "1.00", "1", "Express", None)


def overdue(rows) -> set:
    return {(r.shipment_id, r.raised_on.day, r.cleared_on and r.cleared_on.day, r.carrier, r.planned_date.day) for r in rows.collect()}


ALERT_ROWS = [
    line(1, 1, "late", "2026-05-02", None), line(9, 1, "late", "2026-05-02", "2026-05-08"),
    line(1, 2, "moved", "2026-04-30", None), line(3, 1, "moved", "2026-05-06", None, "Beta"), line(9, 2, "open", "2026-05-12", None),
    # Landed after the file of day 3, so its line is the last one from day 1 on.
    line(1, 9, "again", "2026-04-29", None, hour=90, path="shipments/batch/2026/05/01/late.csv"), line(3, 2, "again", "2026-04-30", "2026-05-01"),
    line(6, 1, None, None, None), line(1, 3, "undated", "2026-04-01", None, path="shipments/manual.csv"), line(1, 4, "bad", "soon", None),
]
ALERTS = {("late", 3, 9, "Alpha", 2), ("moved", 1, 3, "Alpha", 30), ("moved", 9, None, "Beta", 6), ("again", 1, None, "Alpha", 29)}


def test_close_aircraft_match_all_pairs_also_at_poles_and_the_180th_meridian(spark):
    draw = random.Random(5)
    places = [(0.0, 0.0, 180), (90.0, 0.5, 180), (-90.0, 0.5, 180), (0.0, 0.5, 0.5)]
    rows = []
    for k in range(240):
        lat, spread, wide = places[k % 4]
        lat = max(-90.0, min(90.0, lat + draw.uniform(-1, 1) * (spread or 0.3)))
        lon = draw.uniform(-wide, wide) if spread else draw.choice([-1, 1]) * draw.uniform(179.7, 180)
        rows.append((f"p{k % 3}", 7, f"a{k % 200}", lat, lon, draw.choice([1000.0, 1999.995, 2000.004, None]), draw.choice(["In Flight", "In Flight", "Landed"])))
    history = spark.createDataFrame(rows, "path string, snapshot_timestamp bigint, icao24 string, latitude double, longitude double, altitude_ft double, flight_status string")
    flying = history.where("flight_status != 'Landed' AND altitude_ft IS NOT NULL")
    points = spark.createDataFrame(
        [(a.path, a.icao24, b.icao24, (a.latitude, a.longitude), (b.latitude, b.longitude), round(abs(a.altitude_ft - b.altitude_ft), 3))
         for a, b in itertools.product(flying.collect(), repeat=2) if a.path == b.path and a.icao24 < b.icao24],
        "path string, a string, b string, one struct<latitude: double, longitude: double>, two struct<latitude: double, longitude: double>, gap double",
    )
    near = points.withColumn("km", proximity.great_circle_km(F.col("one"), F.col("two"))).where("km <= 50 AND round(gap, 2) <= 1000")
    wanted = {(r.path, r.a, r.b): r.km for r in near.groupBy("path", "a", "b").agg(F.min("km").alias("km")).collect()}
    found = {(r.path, r.icao24_a, r.icao24_b): r.distance_km for r in proximity.close_pairs(history).collect()}
    assert len(wanted) > 40 and found == pytest.approx(wanted)
