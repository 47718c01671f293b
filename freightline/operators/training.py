"""Training rows for delay models, with the records of carriers and lanes as they were known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightline.functions.common import shipment_path_date
from freightline.functions.shipments import is_delayed, parse_delivery

TRAINING_COLUMNS = ["shipment_id", "known_on", "carrier", "origin", "destination", "carrier_delivered", "carrier_delayed", "lane_delivered", "lane_delayed", "is_delayed"]


def _with_record(rows: DataFrame, outcomes: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add how many ``outcomes`` with the row's ``keys`` were known before ``known_on``, and the delayed ones.

    Both sides are reduced to one row per key and day first, so the running sums are over
    days, not shipments. A NULL key has no record.
    """
    whole = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    per_day = outcomes.where(whole).groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_delayed").alias("d"))
    asked = rows.where(whole).select(*keys, F.col("known_on").alias("day")).distinct().withColumns({"n": F.lit(0), "d": F.lit(0)})
    days = per_day.unionByName(asked).groupBy(*keys, "day").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    record = days.select(*keys, F.col("day").alias("known_on"), F.sum("n").over(before).alias(f"{name}_delivered"), F.sum("d").over(before).alias(f"{name}_delayed"))
    return rows.join(record, [*keys, "known_on"], "left").fillna(0, [f"{name}_delivered", f"{name}_delayed"])


def delay_training_rows(current_lines: DataFrame) -> DataFrame:
    """One row per shipment as its first line had it, with the carrier's and the lane's record before that day.

    A shipment's outcome is its first valid line. Later files never change a row, but
    fill an outcome that was still open. Files without a landing day are left out.
    """
    planned, actual = parse_delivery(F.col("planned_delivery")), parse_delivery(F.col("actual_delivery"))
    fields = F.struct("day", "source_file", "line_no", "carrier", "origin", "destination", is_delayed(actual, planned).alias("is_delayed"))
    valid = F.col("carrier").isNotNull() & planned.isNotNull() & actual.isNotNull()
    dated = current_lines.withColumn("day", shipment_path_date(F.col("source_file"))).where("day IS NOT NULL AND shipment_id IS NOT NULL")
    firsts = dated.groupBy("shipment_id").agg(F.min(fields).alias("first"), F.min(F.when(valid, fields)).alias("outcome"))
    rows = firsts.select("shipment_id", F.col("first.day").alias("known_on"), "first.carrier", "first.origin", "first.destination", F.col("outcome.is_delayed").alias("is_delayed"))
    outcomes = firsts.where("outcome IS NOT NULL").select("outcome.*")
    rows = _with_record(rows, outcomes, ["carrier"], "carrier")
    return _with_record(rows, outcomes, ["origin", "destination"], "lane").select(*TRAINING_COLUMNS)
