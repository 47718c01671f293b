"""The refresh jobs: Bronze -> Silver -> Gold -> SQL views.

Each Silver and Gold table is overwritten atomically through the versioned table
store, and row counts are collected with ``observe`` while the table is written
rather than with extra passes over the data. Rerunning after a failure at any
point rewrites the same tables; readers only ever see committed versions.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freightline.functions.common import array_length
from freightline.operators import flights as fl
from freightline.operators import gold
from freightline.operators import shipments as sh
from freightline.session import lake_for
from freightline.sources import bronze
from freightline.sources.tables import current_version, overwrite_table, read_table_version

log = logging.getLogger(__name__)

GOLD_NAMESPACE = "logistics_gold"
GOLD_VIEWS = {
    "vw_on_time_delivery_by_carrier": "otd_by_carrier",
    "vw_delay_by_route": "delay_by_route",
    "vw_flight_summary": "flight_summary",
}


@dataclass
class Layout:
    """Table folders of one lake."""

    root: str

    def silver(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def bronze(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/_state/{name}"


def layout_for(spark: SparkSession, root: str) -> Layout:
    return Layout(lake_for(spark, root))


@dataclass
class Report:
    table: str
    rows: int
    counts: dict = field(default_factory=dict)
    columns: list = field(default_factory=list)


def refresh_silver_flights(snapshots: DataFrame, table_dir: str) -> Report:
    """Decode the newest snapshot into Silver flights and overwrite the table atomically.

    Raw, kept and rejected state counts and the payload's validity are observed
    while the table is written, so the payload is parsed once.
    """
    newest = bronze.newest_snapshot(snapshots).select("path", "payload")
    raw_obs, obs = Observation("raw_states"), Observation("silver_flights")
    parsed = fl.parse_envelopes(newest).observe(
        raw_obs,
        F.coalesce(F.sum(F.when(F.col("valid_json"), F.coalesce(array_length(F.col("states")), F.lit(0)))), F.lit(0)).alias("raw"),
        F.count_if(~F.col("valid_json")).alias("invalid"),
    )
    rows = fl.decode_valid_states(fl.explode_states(parsed)).select(*fl.SILVER_FLIGHT_COLUMNS)
    version = overwrite_table(rows.observe(obs, F.count(F.lit(1)).alias("rows")), table_dir)
    written = read_table_version(snapshots.sparkSession, table_dir)
    raw, kept = int(raw_obs.get["raw"]), int(obs.get["rows"])
    if raw_obs.get["invalid"]:
        log.warning("the newest snapshot is not valid JSON; Silver flights is empty")
    report = Report("flights", kept, {"raw_states": raw, "kept": kept, "rejected": raw - kept}, written.columns)
    log.info("silver flights %s: %s", version, report)
    return report


def refresh_silver_shipments(shipment_rows: DataFrame, table_dir: str) -> Report:
    """Type, validate and enrich the newest day's batch and overwrite Silver shipments."""
    raw_obs, obs = Observation("raw_shipments"), Observation("silver_shipments")
    lines = bronze.newest_batch_lines(shipment_rows).observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    known = [c for c in shipment_rows.columns if c not in sh.LINEAGE_COLUMNS]
    silver = sh.silver_shipments(lines.select(*known)).observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_delayed")).alias("delayed"),
        F.count_if(~F.col("is_delayed")).alias("on_time"),
    )
    overwrite_table(silver, table_dir)
    m = obs.get
    raw = int(raw_obs.get["rows"])
    report = Report("shipments", int(m["rows"]), {"raw": raw, "kept": int(m["rows"]), "delayed": int(m["delayed"]), "on_time": int(m["on_time"])})
    log.info("silver shipments: %s", report)
    return report


def refresh_gold(spark: SparkSession, layout: Layout) -> list[Report]:
    """Rebuild the three Gold tables from the current Silver tables."""
    flights = read_table_version(spark, layout.silver("flights"))
    shipments = read_table_version(spark, layout.silver("shipments"))
    tables = {
        "otd_by_carrier": gold.otd_by_carrier(shipments),
        "delay_by_route": gold.delay_by_route(shipments),
        "flight_summary": gold.flight_summary(flights),
    }
    reports = []
    for name, df in tables.items():
        obs = Observation(name)
        overwrite_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), layout.gold(name))
        reports.append(Report(name, int(obs.get["rows"])))
    return reports


def publish_views(spark: SparkSession, layout: Layout) -> list[Report]:
    """(Re)create the serving views over the current Gold versions."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {GOLD_NAMESPACE} LOCATION '{layout.root}/warehouse/{GOLD_NAMESPACE}'")
    reports = []
    for view, table in GOLD_VIEWS.items():
        version = current_version(spark, layout.gold(table))
        if version is None:
            raise FileNotFoundError(f"Gold table {table} has not been written")
        spark.sql(f"CREATE OR REPLACE VIEW {GOLD_NAMESPACE}.{view} AS SELECT * FROM parquet.`{version}`")
        reports.append(Report(view, spark.table(f"{GOLD_NAMESPACE}.{view}").count()))
    return reports


def bronze_to_views(spark: SparkSession, snapshots: DataFrame, shipment_rows: DataFrame, layout: Layout) -> list[tuple[str, Report]]:
    """One run from the newest Bronze landings through Silver and Gold to the views."""
    flights = refresh_silver_flights(snapshots, layout.silver("flights"))
    shipments = refresh_silver_shipments(shipment_rows, layout.silver("shipments"))
    golds = refresh_gold(spark, layout)
    publish_views(spark, layout)
    return [("silver", flights), ("silver", shipments)] + [("gold", r) for r in golds]
