"""Change tracking of shipments: duplicate lines, field-level change capture,
slowly changing history and the difference a re-landing made.

All windows are keyed by shipment or file, whose groups are small; nothing is
ordered globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightline.functions.shipments import CSV_FIELDS, parse_delivery
from freightline.operators.sequences import running_count, with_neighbour
from freightline.sources.bronze import bounded_broadcast

# Raw CSV fields whose changes are recorded, in this order.
TRACKED_TEXT_COLUMNS = ["carrier", "origin", "destination", "planned_delivery", "actual_delivery", "cost_usd", "service_level"]
# Typed fields that open a new version of a shipment when they change.
SCD2_COLUMNS = ["carrier", "origin", "destination", "planned_delivery", "actual_delivery", "cost_usd"]


def duplicate_shipment_rows(current_lines: DataFrame) -> DataFrame:
    """Groups of two or more identical lines inside one file (NULL equals NULL)."""
    g = current_lines.groupBy("source_file", *CSV_FIELDS).agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies")
    )
    return g.filter(F.col("copies") > 1).select("source_file", F.col("first_line_no").cast("int"), "shipment_id", "copies")


def kept_raw_lines(current_lines: DataFrame) -> DataFrame:
    """Current lines that pass Silver validation, with their fields still as raw text."""
    planned = parse_delivery(F.col("planned_delivery"))
    actual = parse_delivery(F.col("actual_delivery"))
    return current_lines.filter(
        F.col("shipment_id").isNotNull() & F.col("carrier").isNotNull() & planned.isNotNull() & actual.isNotNull()
    )


def _landing_day(col: str = "landed_at"):
    return F.floor(F.unix_seconds(F.col(col)) / F.lit(86400))


VERSION_ORDER = ["landed_at", "line_no", "source_file"]


def shipment_changes(current_lines: DataFrame) -> DataFrame:
    """One row per tracked field whose raw text differs from the shipment's previous kept line."""
    kept = kept_raw_lines(current_lines).select("shipment_id", *VERSION_ORDER, *TRACKED_TEXT_COLUMNS)
    with_prev = with_neighbour(kept, ["shipment_id"], VERSION_ORDER, _landing_day(), TRACKED_TEXT_COLUMNS, prefix="old_")
    later = with_prev.filter(~F.col("_first_in_key"))
    diffs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"old_{c}").alias("old_value"), F.col(c).alias("new_value"))
            for c in TRACKED_TEXT_COLUMNS
        ]
    )
    changed = F.filter(diffs, lambda d: ~d["old_value"].eqNullSafe(d["new_value"]))
    return later.select(
        "shipment_id", "source_file", F.col("line_no").cast("int"), F.col("landed_at").alias("changed_at"),
        F.explode(changed).alias("d"),
    ).select("shipment_id", "source_file", "line_no", "changed_at", "d.column_name", "d.old_value", "d.new_value")


def shipment_history_scd2(history: DataFrame) -> DataFrame:
    """Versioned history: a kept line opens a version when its tracked values differ from the line before.

    Neighbours, version numbers and validity ends are all computed per (shipment,
    landing day) and stitched across days, so no shipment is ordered in one task.
    """
    lines = history.select("shipment_id", *VERSION_ORDER, *SCD2_COLUMNS, "is_delayed", "delay_days")
    prev = with_neighbour(lines, ["shipment_id"], VERSION_ORDER, _landing_day(), SCD2_COLUMNS, prefix="_p_")
    same = None
    for c in SCD2_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col(f"_p_{c}"))
        same = eq if same is None else same & eq
    starts = prev.filter(F.col("_first_in_key") | ~same).drop(*[f"_p_{c}" for c in SCD2_COLUMNS], "_first_in_key")
    numbered = running_count(starts, ["shipment_id"], VERSION_ORDER, _landing_day(), "version")
    ended = with_neighbour(numbered, ["shipment_id"], VERSION_ORDER, _landing_day(), ["landed_at"], prefix="next_", following=True)
    return ended.select(
        "shipment_id",
        "version",
        *SCD2_COLUMNS,
        "is_delayed",
        "delay_days",
        F.col("landed_at").alias("valid_from"),
        F.col("next_landed_at").alias("valid_to"),
        F.col("next_landed_at").isNull().alias("is_current"),
    )


def replaced_batch_rows(shipment_rows: DataFrame) -> DataFrame:
    """Lines a re-landing added, removed or changed, against the landing it replaced."""
    landings = shipment_rows.select("source_file", "landed_at").distinct()
    wr = Window.partitionBy("source_file").orderBy(F.col("landed_at").desc())
    ranked = landings.withColumn("_r", F.row_number().over(wr)).filter(F.col("_r") <= 2)
    pairs = ranked.groupBy("source_file").agg(
        F.max("landed_at").alias("latest_landed_at"),
        F.min("landed_at").alias("previous_landed_at"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") == 2).drop("_n")
    pairs = bounded_broadcast(pairs)
    latest = shipment_rows.join(
        (pairs.select("source_file", F.col("latest_landed_at").alias("landed_at"))), ["source_file", "landed_at"], "left_semi"
    )
    previous = shipment_rows.join(
        (pairs.select("source_file", F.col("previous_landed_at").alias("landed_at"))), ["source_file", "landed_at"], "left_semi"
    )
    l = latest.select("source_file", "line_no", F.struct(*CSV_FIELDS).alias("new"))
    p = previous.select("source_file", "line_no", F.struct(*CSV_FIELDS).alias("old"))
    both = l.join(p, ["source_file", "line_no"], "full_outer")
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(~F.col("new").eqNullSafe(F.col("old")), F.lit("changed"))
    )
    diff = both.withColumn("change", change).filter(F.col("change").isNotNull())
    return diff.join(pairs, "source_file").select(
        "source_file",
        F.col("line_no").cast("int"),
        "change",
        F.when(F.col("new").isNull(), F.col("old.shipment_id")).otherwise(F.col("new.shipment_id")).alias("shipment_id"),
        "previous_landed_at",
        "latest_landed_at",
    )
