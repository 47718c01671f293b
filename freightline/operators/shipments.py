"""Shipment lines to Silver shipments: typing, validation and enrichment.

Columns are bound by name, so reordered or extra CSV columns pass through
unchanged. All steps are row-local projections and filters, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.functions.shipments import (
    CSV_FIELDS,
    SILVER_SHIPMENT_COLUMNS,
    cost_category,
    delay_days,
    is_delayed,
    parse_cost,
    parse_delivery,
    transit_days,
)

LINEAGE_COLUMNS = ["source_file", "landed_at", "line_no"]
HISTORY_SHIPMENT_COLUMNS = LINEAGE_COLUMNS + SILVER_SHIPMENT_COLUMNS
UPSERT_SHIPMENT_COLUMNS = ["shipment_id", "source_file", "landed_at", "line_no"] + SILVER_SHIPMENT_COLUMNS[1:]

# Validation checks in the order they are applied, with the column each one reads.
REJECT_REASONS = [
    ("missing_shipment_id", "shipment_id"),
    ("missing_carrier", "carrier"),
    ("missing_planned_delivery", "planned_delivery"),
    ("bad_planned_delivery", "planned_delivery"),
    ("missing_actual_delivery", "actual_delivery"),
    ("bad_actual_delivery", "actual_delivery"),
]


def type_shipments(lines: DataFrame) -> DataFrame:
    """Deliveries as UTC timestamps and cost as a double; other text stays as given."""
    return lines.withColumns(
        {
            "planned_delivery": parse_delivery(F.col("planned_delivery")),
            "actual_delivery": parse_delivery(F.col("actual_delivery")),
            "cost_usd": parse_cost(F.col("cost_usd")),
        }
    )


def valid_shipments(typed: DataFrame) -> DataFrame:
    """Lines with an id, a carrier, and both deliveries present after typing."""
    return typed.filter(
        F.col("shipment_id").isNotNull()
        & F.col("carrier").isNotNull()
        & F.col("planned_delivery").isNotNull()
        & F.col("actual_delivery").isNotNull()
    )


def enrich_shipments(valid: DataFrame) -> DataFrame:
    """Add transit_days, is_delayed, delay_days and cost_category."""
    actual, planned = F.col("actual_delivery"), F.col("planned_delivery")
    return (
        valid.withColumns({"transit_days": transit_days(actual, planned), "is_delayed": is_delayed(actual, planned)})
        .withColumn("delay_days", delay_days(F.col("is_delayed"), F.col("transit_days")))
        .withColumn("cost_category", cost_category(F.col("cost_usd")))
    )


def silver_shipments(lines: DataFrame) -> DataFrame:
    """Typed, validated and enriched lines; every input column is kept, enrichments last."""
    return enrich_shipments(valid_shipments(type_shipments(lines)))


def silver_shipment_rows(lines: DataFrame) -> DataFrame:
    """Silver shipments restricted to the CSV fields and enrichments, in table order."""
    return silver_shipments(lines.select(*CSV_FIELDS)).select(*SILVER_SHIPMENT_COLUMNS)


def shipment_history_rows(current_lines: DataFrame) -> DataFrame:
    """Kept lines of every current file with their lineage, in history column order."""
    return silver_shipments(current_lines).select(*HISTORY_SHIPMENT_COLUMNS)


def rejection_reason(raw: DataFrame) -> DataFrame:
    """Add ``reason`` and ``raw_value``: the first failed check of a raw line, NULL if it passes."""
    planned = parse_delivery(F.col("planned_delivery"))
    actual = parse_delivery(F.col("actual_delivery"))
    checks = [
        (F.col("shipment_id").isNull(), "missing_shipment_id", None),
        (F.col("carrier").isNull(), "missing_carrier", None),
        (F.col("planned_delivery").isNull(), "missing_planned_delivery", None),
        (planned.isNull(), "bad_planned_delivery", "planned_delivery"),
        (F.col("actual_delivery").isNull(), "missing_actual_delivery", None),
        (actual.isNull(), "bad_actual_delivery", "actual_delivery"),
    ]
    reason = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for cond, name, col in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
        value = F.when(cond, F.col(col) if col else F.lit(None).cast("string")).otherwise(value)
    return raw.withColumns({"reason": reason, "raw_value": value})


def shipment_quarantine(current_lines: DataFrame) -> DataFrame:
    """Every current line that validation rejects, with the first failed check."""
    return (
        rejection_reason(current_lines)
        .filter(F.col("reason").isNotNull())
        .select("source_file", "line_no", "shipment_id", "reason", "raw_value")
    )


def latest_versions(history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per shipment_id: its kept line with the greatest (landed_at, source_file, line_no).

    ``max_by`` aggregates map-side first, so each task ships at most one candidate
    per shipment to the shuffle. Pass ``columns`` to carry only what the caller
    needs: fields inside the aggregated struct are not pruned by the optimizer.
    """
    wanted = [c for c in (columns or UPSERT_SHIPMENT_COLUMNS) if c != "shipment_id"]
    order = F.struct("landed_at", "source_file", "line_no")
    value = F.struct(*wanted)
    return history.groupBy("shipment_id").agg(F.max_by(value, order).alias("v")).select("shipment_id", "v.*")
