"""Typing and enrichment of shipment CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightline.functions.common import utc_date

# The ten fields of a shipment export line, in file order.
CSV_FIELDS = [
    "shipment_id", "carrier", "origin", "destination", "planned_delivery",
    "actual_delivery", "cost_usd", "weight_kg", "service_level", "remarks",
]

# Accepted delivery forms and the cost form.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
COST_PATTERN = r"^-?\d+(\.\d+)?$"

# Cost category limits in US dollars: Low below the first, Medium below the second.
LOW_COST_BELOW = 500
MEDIUM_COST_BELOW = 2000

ENRICHED_COLUMNS = ["transit_days", "is_delayed", "delay_days", "cost_category"]
SILVER_SHIPMENT_COLUMNS = CSV_FIELDS + ENRICHED_COLUMNS


def parse_delivery(text: Column) -> Column:
    """'yyyy-MM-dd' (midnight) or 'yyyy-MM-dd HH:mm:ss' as a UTC timestamp, else NULL.

    The text is pinned to UTC with an explicit offset, so the instant does not depend
    on the session time zone; impossible dates such as Feb 30 give NULL.
    """
    date_only = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-ddXXX"))
    date_time = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(text.rlike(DATE_PATTERN), date_only).when(text.rlike(DATETIME_PATTERN), date_time)


def parse_cost(text: Column) -> Column:
    """Decimal text with an optional minus sign as a double, else NULL."""
    return F.when(text.rlike(COST_PATTERN), text.try_cast("double"))


def transit_days(actual: Column, planned: Column) -> Column:
    """Signed calendar days from the planned to the actual UTC date."""
    return F.datediff(utc_date(actual), utc_date(planned))


def is_delayed(actual: Column, planned: Column) -> Column:
    """Actual later than planned, never NULL; a later time on the planned day counts."""
    return F.coalesce(actual > planned, F.lit(False))


def delay_days(delayed: Column, transit: Column) -> Column:
    return F.when(delayed, transit).otherwise(F.lit(0))


def cost_category(cost: Column) -> Column:
    """'Low' below 500, 'Medium' below 2000, otherwise 'High' (NULL cost included)."""
    return (
        F.when(cost < F.lit(LOW_COST_BELOW), F.lit("Low"))
        .when(cost < F.lit(MEDIUM_COST_BELOW), F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def parse_weight_kg(text: Column) -> Column:
    """Gross weight as a double, accepting an optional ' kg' suffix."""
    return F.regexp_replace(F.trim(text), r"(?i)\s*kg$", "").try_cast("double")
