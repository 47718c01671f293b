"""Shipment analytics over the latest version of every shipment.

Everything here first aggregates to small (carrier, day) or (carrier, value)
tables with map-side combining, and only then applies windows, so a hot carrier
never lands in one task with all of its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightline.functions.common import as_money, money_mean, pct, utc_date
from freightline.sources.bronze import bounded_broadcast

COST_CATEGORIES = ["Low", "Medium", "High"]


def carrier_monthly_otd(versions: DataFrame) -> DataFrame:
    monthly = versions.withColumn("month", F.trunc(utc_date(F.col("planned_delivery")), "month"))
    g = monthly.groupBy("carrier", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_delayed")).alias("d"),
        F.sum(F.col("delay_days").cast("decimal(20,0)")).alias("dd"),
    )
    return g.select(
        "carrier",
        "month",
        F.col("n").alias("total_shipments"),
        F.col("d").alias("delayed_shipments"),
        pct(F.col("n") - F.col("d"), F.col("n")).alias("on_time_rate_pct"),
        money_mean(F.col("dd"), F.col("n")).alias("avg_delay_days"),
    )


def carrier_rank_by_month(monthly: DataFrame) -> DataFrame:
    """Competition rank of carriers within each month by on-time rate (ties share a rank)."""
    w = Window.partitionBy("month").orderBy(F.col("on_time_rate_pct").desc())
    return monthly.select(
        "month",
        "carrier",
        "on_time_rate_pct",
        F.rank().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("month")).cast("int").alias("carriers_in_month"),
    )


def daily_counts(versions: DataFrame) -> DataFrame:
    """Shipments and delayed shipments per carrier and UTC planned day."""
    return (
        versions.withColumn("day", utc_date(F.col("planned_delivery")))
        .groupBy("carrier", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_delayed")).alias("d"))
    )


def rolling_7day_delay_rate_by_carrier(versions: DataFrame, days: int = 7) -> DataFrame:
    """Trailing-window delay rate per carrier for every day between its first and last day.

    Quiet days are filled from a per-carrier calendar built with ``sequence``; the
    trailing sums run over the compact daily table with a range frame.
    """
    daily = daily_counts(versions)
    spans = daily.groupBy("carrier").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = spans.select("carrier", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(daily, ["carrier", "day"], "left").fillna(0, ["n", "d"])
    w = Window.partitionBy("carrier").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    rolled = filled.select(
        "carrier",
        "day",
        F.sum("n").over(w).cast("bigint").alias("shipments_7d"),
        F.sum("d").over(w).cast("bigint").alias("delayed_7d"),
    )
    return rolled.withColumn("delay_rate_7d_pct", pct(F.col("delayed_7d"), F.col("shipments_7d")))


def daily_delay_trend(versions: DataFrame) -> DataFrame:
    g = (
        versions.withColumn("day", utc_date(F.col("planned_delivery")))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count_if(F.col("is_delayed")).alias("delayed"),
            F.sum(F.col("delay_days").cast("decimal(20,0)")).alias("dd"),
            F.sum(as_money(F.col("cost_usd"))).alias("cost"),
        )
    )
    return g.select(
        "day",
        "shipments",
        "delayed",
        pct(F.col("delayed"), F.col("shipments")).alias("delay_rate_pct"),
        money_mean(F.col("dd"), F.col("shipments")).alias("avg_delay_days"),
        F.round(F.col("cost"), 2).cast("double").alias("total_cost_usd"),
    )


def delay_days_distribution(versions: DataFrame) -> DataFrame:
    counts = versions.groupBy("carrier", "delay_days").agg(F.count(F.lit(1)).alias("shipments"))
    total = F.sum("shipments").over(Window.partitionBy("carrier"))
    return counts.select("carrier", F.col("delay_days").cast("int"), "shipments", pct(F.col("shipments"), total).alias("share_pct"))


def cost_category_mix_by_carrier(versions: DataFrame) -> DataFrame:
    """One column per cost category, plus the NULL-cost rows (also counted in high)."""
    g = versions.groupBy("carrier").agg(
        *[F.count_if(F.col("cost_category") == c).alias(c.lower()) for c in COST_CATEGORIES],
        F.count_if(F.col("cost_usd").isNull()).alias("null_cost"),
    )
    return g.withColumn("total", F.col("low") + F.col("medium") + F.col("high"))


def carrier_route_rollup(versions: DataFrame) -> DataFrame:
    """Route, carrier and grand-total delay KPIs in one ROLLUP aggregation.

    ``grouping_id`` tells a rolled-up NULL from a NULL origin or destination group.
    """
    g = versions.rollup("carrier", F.struct("origin", "destination").alias("route")).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(F.col("is_delayed")).alias("delayed_shipments"),
    )
    level = F.when(F.col("gid") == 0, "route").when(F.col("gid") == 1, "carrier").otherwise("all")
    return g.select(
        level.alias("level"),
        "carrier",
        F.col("route.origin").alias("origin"),
        F.col("route.destination").alias("destination"),
        "total_shipments",
        "delayed_shipments",
        pct(F.col("delayed_shipments"), F.col("total_shipments")).alias("delay_rate_pct"),
    )


def worst_route_per_origin(routes: DataFrame, min_shipments: int = 1) -> DataFrame:
    candidates = routes.filter(F.col("origin").isNotNull() & (F.col("total_shipments") >= min_shipments))
    w = Window.partitionBy("origin").orderBy(
        F.col("delay_rate_pct").desc(), F.col("total_shipments").desc(), F.col("destination").asc_nulls_first()
    )
    return (
        candidates.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select("origin", "destination", "total_shipments", "delay_rate_pct")
    )


def carrier_cost_outliers(versions: DataFrame, k: float = 3.0) -> DataFrame:
    """Shipments costing more than k population standard deviations above their carrier's mean."""
    costed = versions.filter(F.col("cost_usd").isNotNull())
    stats = costed.groupBy("carrier").agg(F.avg("cost_usd").alias("carrier_mean_cost"), F.stddev_pop("cost_usd").alias("s"))
    # One row per carrier: broadcast it so a carrier holding many rows causes no skewed join.
    joined = costed.select("shipment_id", "carrier", "cost_usd").join(bounded_broadcast(stats), "carrier")
    out = joined.filter((F.col("s") > 0) & (F.col("cost_usd") > F.col("carrier_mean_cost") + F.lit(k) * F.col("s")))
    return out.select(
        "shipment_id",
        "carrier",
        "cost_usd",
        "carrier_mean_cost",
        ((F.col("cost_usd") - F.col("carrier_mean_cost")) / F.col("s")).alias("z_score"),
    )


def in_transit_backlog(current_lines: DataFrame) -> DataFrame:
    """Open shipments per carrier at the latest landing, and how many are overdue.

    A shipment's status is its last line by (landed_at, line_no), valid or not.
    """
    from freightline.functions.common import shipment_path_date
    from freightline.functions.shipments import parse_delivery

    lines = current_lines.filter(F.col("shipment_id").isNotNull())
    as_of = lines.agg(F.max(shipment_path_date(F.col("source_file"))).alias("as_of")).withColumn("_k", F.lit(1))
    last = lines.groupBy("shipment_id").agg(
        F.max_by(F.struct("carrier", "planned_delivery", "actual_delivery"), F.struct("landed_at", "line_no")).alias("v")
    )
    status = last.select(
        F.col("v.carrier").alias("carrier"),
        utc_date(parse_delivery(F.col("v.planned_delivery"))).alias("planned"),
        parse_delivery(F.col("v.actual_delivery")).isNull().alias("open"),
    ).filter("open").withColumn("_k", F.lit(1))
    dated = status.join(F.broadcast(as_of), "_k", "left_outer")
    return dated.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("open_shipments"),
        F.count_if(F.col("planned") < F.col("as_of")).alias("overdue"),
        F.min("planned").alias("oldest_planned"),
    )



def carrier_service_level_otd(versions: DataFrame) -> DataFrame:
    """On-time KPIs per carrier and service level; the level's case is normalised ('EXPRESS' is 'Express')."""
    level = F.initcap(F.lower(F.col("service_level")))
    g = versions.withColumn("service_level", level).groupBy("carrier", "service_level").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_delayed")).alias("d"),
        F.sum(F.col("delay_days").cast("decimal(20,0)")).alias("dd"),
    )
    return g.select(
        "carrier",
        "service_level",
        F.col("n").alias("total_shipments"),
        F.col("d").alias("delayed_shipments"),
        pct(F.col("n") - F.col("d"), F.col("n")).alias("on_time_rate_pct"),
        money_mean(F.col("dd"), F.col("n")).alias("avg_delay_days"),
    )


def lane_weekly_volume(versions: DataFrame) -> DataFrame:
    """Shipments, delays and cost per directed lane and ISO week (Monday) of planned delivery."""
    day = utc_date(F.col("planned_delivery"))
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))
    routed = versions.filter(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    g = routed.withColumn("week_start", week).groupBy("origin", "destination", "week_start").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("is_delayed")).alias("delayed"),
        F.sum(as_money(F.col("cost_usd"))).alias("cost"),
    )
    return g.select(
        "origin", "destination", "week_start", "shipments", "delayed",
        pct(F.col("delayed"), F.col("shipments")).alias("delay_rate_pct"),
        F.round(F.col("cost"), 2).cast("double").alias("total_cost_usd"),
    )
