"""Rejected shipment lines: what can be repaired, and how each field of the files fares per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.functions.common import shipment_path_date
from freightline.functions.shipments import CSV_FIELDS, delay_days, is_delayed, parse_cost, parse_delivery, transit_days
from freightline.operators.shipments import rejection_reason

REPAIRED_COLUMNS = ["source_file", "line_no", "shipment_id", "carrier", "planned_delivery", "actual_delivery", "is_delayed", "delay_days"]
#: Fields that Silver types; the others stay text, so no value of theirs is invalid.
TYPED_FIELDS = {"planned_delivery": parse_delivery, "actual_delivery": parse_delivery, "cost_usd": parse_cost}


def parse_planned(text: Column) -> Column:
    """A planned delivery in one of the valid forms, or written 'dd/MM/yyyy'; NULL for anything else."""
    day_first = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("dd/MM/yyyyXXX"))
    return F.coalesce(parse_delivery(text), F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}$"), day_first))


def try_repairs(lines: DataFrame) -> DataFrame:
    """Every rejected line with what repair makes of it, and whether it is ``repaired``.

    A delivered line that lacks its carrier or a valid planned date takes them from other
    lines of the shipment, each field from the last line that has it. Valid values stay.
    """
    place = [F.col(c) for c in ("landed_at", "source_file", "line_no")]

    def last(value: Column) -> Column:
        return F.max(F.when(value.isNotNull(), F.struct(*place, value.alias("value"))))["value"]

    rejected = rejection_reason(lines).where("reason IS NOT NULL").select(
        "source_file", "line_no", "shipment_id", "reason", "raw_value", "carrier",
        parse_planned(F.col("planned_delivery")).alias("planned_delivery"),
        parse_delivery(F.col("actual_delivery")).alias("actual_delivery"),
    )
    delivered = F.col("shipment_id").isNotNull() & F.col("actual_delivery").isNotNull()
    known = lines.where("shipment_id IS NOT NULL").groupBy(F.col("shipment_id").alias("id")).agg(
        last(F.col("carrier")).alias("its_carrier"), last(parse_planned(F.col("planned_delivery"))).alias("its_planned")
    )
    filled = rejected.where(delivered).join(known, F.col("shipment_id") == F.col("id"), "left").withColumns({
        "carrier": F.coalesce("carrier", "its_carrier"), "planned_delivery": F.coalesce("planned_delivery", "its_planned"),
    }).drop("id", "its_carrier", "its_planned")
    tried = filled.withColumn("repaired", F.col("carrier").isNotNull() & F.col("planned_delivery").isNotNull())
    # The others have nothing to be looked up by, so they need no join.
    tried = tried.unionByName(rejected.where(~delivered).withColumn("repaired", F.lit(False)))
    late = is_delayed(F.col("actual_delivery"), F.col("planned_delivery"))
    return tried.withColumns({"is_delayed": late, "delay_days": delay_days(late, transit_days(F.col("actual_delivery"), F.col("planned_delivery")))})


def field_profile(lines: DataFrame) -> DataFrame:
    """Per landing day and field: lines, missing and invalid values, distinct values and the most frequent one.

    Values are counted before anything else, so a value that most lines share is one row
    from each task.
    """
    day = shipment_path_date(F.col("source_file")).alias("landing_day")
    values = lines.select(day, *CSV_FIELDS).unpivot(["landing_day"], CSV_FIELDS, "field", "value")
    counted = values.groupBy("landing_day", "field", "value").agg(F.count(F.lit(1)).alias("times"))
    invalid = F.lit(False)
    for field, parse in TYPED_FIELDS.items():
        invalid = F.when(F.col("field") == field, parse(F.col("value")).isNull()).otherwise(invalid)
    present = F.col("value").isNotNull()
    top = F.min(F.when(present, F.struct((-F.col("times")).alias("rarity"), "value")))
    return counted.groupBy("landing_day", "field").agg(
        F.sum("times").alias("lines"),
        F.coalesce(F.sum(F.when(~present, F.col("times"))), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.when(present & invalid, F.col("times"))), F.lit(0)).alias("invalid"),
        F.count("value").alias("distinct_values"),
        top.alias("top"),
    ).select(
        "landing_day", "field", "lines", "missing", "invalid", "distinct_values",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.rarity"), F.lit(0)).alias("top_count"),
    )
