"""Alerts for shipments that are past their planned date and not delivered.

Whether a shipment is overdue can change without a new line of it: time passes with every
landing day. So the days are never gone through one by one; each state of a shipment says
on which landing day it becomes overdue, and lasts until the next state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightline.functions.common import utc_date
from freightline.functions.shipments import parse_delivery

DAILY_SCHEMA = "shipment_id string, last struct<landed_at: timestamp, line_no: int, source_file: string, carrier: string, planned: date, open: boolean>, landing_day date"


def daily_last_lines(lines: DataFrame) -> DataFrame:
    """Per landing_day and shipment, the last of the day's ``lines``.

    Lines without an id give one row for the day, which shows that files landed.
    """
    state = F.struct(
        "landed_at", "line_no", "source_file", "carrier",
        utc_date(parse_delivery(F.col("planned_delivery"))).alias("planned"), parse_delivery(F.col("actual_delivery")).isNull().alias("open"),
    )
    return lines.groupBy("shipment_id", "landing_day").agg(F.max(state).alias("last")).select("shipment_id", "last", "landing_day")


def overdue_runs(daily: DataFrame) -> DataFrame:
    """One row per unbroken run of landing days on which a shipment is overdue, given ``daily_last_lines``."""
    days = daily.select("landing_day").distinct()
    # The first landing day from each date on: one row per date, however many shipments there are.
    since = F.date_add(F.lag("landing_day", 1).over(Window.partitionBy(F.lit(0)).orderBy("landing_day")), 1)
    coming = days.select("landing_day", F.coalesce(since, "landing_day").alias("since"))
    coming = coming.select(F.explode(F.sequence("since", "landing_day")).alias("date"), F.col("landing_day").alias("first_day"))

    life = Window.partitionBy("shipment_id").orderBy("landing_day")
    # A file of an earlier day may have landed later, so the last line so far isn't always the newest day's.
    states = daily.where("shipment_id IS NOT NULL").select(
        "shipment_id", "landing_day", F.max("last").over(life).alias("last"), F.lead("landing_day").over(life).alias("until")
    ).select("shipment_id", "landing_day", "until", "last.*")
    late = states.where("open AND planned IS NOT NULL").withColumn("date", F.greatest("landing_day", F.date_add("planned", 1)))
    spans = late.join(coming, "date").where("until IS NULL OR first_day < until")
    goes_on = F.coalesce(F.lag("until").over(Window.partitionBy("shipment_id").orderBy("first_day")) == F.col("first_day"), F.lit(False))
    numbered = spans.withColumn("begins", ~goes_on).withColumn("run", F.count_if("begins").over(Window.partitionBy("shipment_id").orderBy("first_day")))
    return numbered.groupBy("shipment_id", "run").agg(
        F.min("first_day").alias("raised_on"),
        F.max_by("until", "first_day").alias("cleared_on"),
        F.min_by(F.struct("carrier", "planned"), "first_day").alias("first"),
    ).select("shipment_id", "raised_on", "cleared_on", F.col("first.carrier").alias("carrier"), F.col("first.planned").alias("planned_date"))
