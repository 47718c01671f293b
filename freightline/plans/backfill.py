"""Dated Gold tables: the three KPI tables as of every landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.functions.common import SHIPMENT_PATH_PATTERN, SNAPSHOT_PATH_PATTERN, path_date
from freightline.operators import flights as fl
from freightline.operators import gold
from freightline.operators import shipments as sh
from freightline.plans import inputs
from freightline.plans.refresh import Layout, layout_for
from freightline.sources.bronze import latest_landings
from freightline.sources.tables import path_exists


def _in_days(rows: DataFrame, path: str, pattern: str, from_day: str | None, to_day: str | None) -> DataFrame:
    """Rows whose path has a valid landing day in the range, with that day."""
    dated = rows.withColumn("landing_day", F.try_to_date(path_date(F.col(path), pattern), "yyyy-MM-dd"))
    return dated.where(F.col("landing_day").between(F.lit(from_day or "0001-01-01").cast("date"), F.lit(to_day or "9999-12-31").cast("date")))


def last_snapshot_of_each_day(snapshots: DataFrame) -> DataFrame:
    """Of rows with a landing_day, each day's path that sorts last, in its latest landing."""
    last = snapshots.groupBy("landing_day").agg(F.max(F.struct("path", "landed_at")).alias("last")).select("last.*")
    # One row for each day, so it is small however many snapshots there are.
    return snapshots.join(F.broadcast(last), ["path", "landed_at"], "left_semi")


def dated_gold(snapshots: DataFrame, shipment_rows: DataFrame) -> dict[str, DataFrame]:
    """The Gold tables by landing_day, each day from its own files alone."""
    lines = latest_landings(shipment_rows, ["source_file"])
    shipments = sh.silver_shipments(lines)
    flights = fl.flight_history_rows(last_snapshot_of_each_day(snapshots).select("path", "payload", "landing_day"))
    make = {"otd_by_carrier": (gold.otd_by_carrier, shipments), "delay_by_route": (gold.delay_by_route, shipments), "flight_summary": (gold.flight_summary, flights)}
    return {name: build(silver, ("landing_day", *gold.GOLD_KPIS[name][0])) for name, (build, silver) in make.items()}


def read_dated_gold(spark: SparkSession, layout: Layout, name: str, schema: object) -> DataFrame:
    """A dated Gold table without the rows that only mark a day as done."""
    return spark.read.schema(schema).parquet(layout.gold(f"daily/{name}")).where(F.col(gold.GOLD_KPIS[name][1]).isNotNull())


def rebuild_gold_days(snapshots: DataFrame, shipment_rows: DataFrame, layout: Layout, from_day: str | None = None, to_day: str | None = None) -> DataFrame:
    """Write the dated Gold tables for the days from ``from_day`` to ``to_day``, and return their rows as ``kpi_rows``.

    Only these days are replaced. Each of them also gets a row without values, so that a
    day whose rows are all gone is replaced too.
    """
    spark = snapshots.sparkSession
    snapshots = _in_days(snapshots, "path", SNAPSHOT_PATH_PATTERN, from_day, to_day)
    shipment_rows = _in_days(shipment_rows, "source_file", SHIPMENT_PATH_PATTERN, from_day, to_day)
    landed = snapshots.select("landing_day").union(shipment_rows.select("landing_day"))
    stored = {}
    for name, table in dated_gold(snapshots, shipment_rows).items():
        folder, days = layout.gold(f"daily/{name}"), landed
        if path_exists(spark, folder):
            before = spark.read.schema(table.schema).parquet(folder).select("landing_day")
            days = landed.union(before.where(F.col("landing_day").between(F.lit(from_day or "0001-01-01"), F.lit(to_day or "9999-12-31"))))
        marked = table.unionByName(days.distinct(), allowMissingColumns=True)
        marked.repartition("landing_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("landing_day").parquet(folder)
        stored[name] = read_dated_gold(spark, layout, name, table.schema)
    rows = gold.kpi_rows(stored, keep=("landing_day",))
    return rows.where(F.col("landing_day").between(F.lit(from_day or "0001-01-01"), F.lit(to_day or "9999-12-31")))


def backfill_gold_days(spark: SparkSession, root: str, from_day: str | None = None, to_day: str | None = None) -> DataFrame:
    """Rebuild the Gold tables as of every landing day, or of the days in a range, and return their KPIs."""
    return rebuild_gold_days(inputs.snapshots(spark, root), inputs.shipment_rows(spark, root), layout_for(spark, root), from_day, to_day)
