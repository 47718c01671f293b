"""The Silver inputs every query derives from, as pure DataFrames over the Bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightline.operators import flights as fl
from freightline.operators import shipments as sh
from freightline.sources import bronze


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return bronze.read_table(spark, root, bronze.SNAPSHOTS)


def shipment_rows(spark: SparkSession, root: str) -> DataFrame:
    return bronze.read_table(spark, root, bronze.SHIPMENT_ROWS)


def bronze_files(spark: SparkSession, root: str) -> DataFrame:
    return bronze.read_table(spark, root, bronze.BRONZE_FILES)


def newest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return bronze.newest_snapshot(snapshots(spark, root))


def current_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return bronze.latest_snapshots(snapshots(spark, root))


def silver_flights(spark: SparkSession, root: str) -> DataFrame:
    """Silver flights of the newest snapshot."""
    return fl.silver_flights(newest_snapshot(spark, root))


def flight_history(spark: SparkSession, root: str) -> DataFrame:
    """Silver flight rows of every snapshot path in its latest landing."""
    return fl.flight_history_rows(current_snapshots(spark, root).select("path", "payload"))


def newest_batch_lines(spark: SparkSession, root: str) -> DataFrame:
    return bronze.newest_batch_lines(shipment_rows(spark, root))


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    return bronze.current_shipment_lines(shipment_rows(spark, root))


def silver_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Silver shipments of the newest day's batch."""
    return sh.silver_shipment_rows(newest_batch_lines(spark, root))


def shipment_history(spark: SparkSession, root: str) -> DataFrame:
    """Kept lines of every current shipment file, with lineage."""
    return sh.shipment_history_rows(current_lines(spark, root))


def shipment_versions(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The latest valid version of every shipment, restricted to ``columns`` when given."""
    cols = columns or sh.UPSERT_SHIPMENT_COLUMNS
    return sh.latest_versions(shipment_history(spark, root), cols).select("shipment_id", *[c for c in cols if c != "shipment_id"])
