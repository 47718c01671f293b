"""Gold KPI aggregates, dashboard rankings and headline answers.

Averages are ``sum(x) / count(rows)``: rows with a NULL value stay in the
denominator. Money and 2-place Silver values are summed as exact decimals and
rounded half up only at the end. Every aggregate combines map-side before the
shuffle, so a carrier or country holding a large share of rows costs no more
than any other group.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.functions.common import as_money, money_mean, pct

OTD_COLUMNS = [
    "carrier", "total_shipments", "delayed_shipments", "on_time_rate_pct",
    "avg_delay_days", "total_cost_usd", "avg_cost_per_shipment",
]
ROUTE_COLUMNS = ["origin", "destination", "total_shipments", "delay_rate_pct", "avg_delay_days", "avg_cost_usd"]
FLIGHT_SUMMARY_COLUMNS = ["origin_country", "flight_status", "total_flights", "avg_speed_kmh", "avg_altitude_ft"]

DASHBOARD_ROWS = 20


def _shipment_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_delayed")).alias("d"),
        F.sum(F.col("delay_days").cast("decimal(20,0)")).alias("dd"),
        F.sum(as_money(F.col("cost_usd"))).alias("cost"),
    ]


def otd_by_carrier(silver: DataFrame, keys: tuple[str, ...] = ("carrier",)) -> DataFrame:
    """On-time delivery and cost KPIs per carrier (or per ``keys``)."""
    g = silver.groupBy(*keys).agg(*_shipment_measures())
    return g.select(
        *keys,
        F.col("n").alias("total_shipments"),
        F.col("d").alias("delayed_shipments"),
        pct(F.col("n") - F.col("d"), F.col("n")).alias("on_time_rate_pct"),
        money_mean(F.col("dd"), F.col("n")).alias("avg_delay_days"),
        F.round(F.col("cost"), 2).cast("double").alias("total_cost_usd"),
        money_mean(F.col("cost"), F.col("n")).alias("avg_cost_per_shipment"),
    )


def delay_by_route(silver: DataFrame, keys: tuple[str, ...] = ("origin", "destination")) -> DataFrame:
    """Delay and cost KPIs per directed route (or per ``keys``); NULL ends are groups."""
    g = silver.groupBy(*keys).agg(*_shipment_measures())
    return g.select(
        *keys,
        F.col("n").alias("total_shipments"),
        pct(F.col("d"), F.col("n")).alias("delay_rate_pct"),
        money_mean(F.col("dd"), F.col("n")).alias("avg_delay_days"),
        money_mean(F.col("cost"), F.col("n")).alias("avg_cost_usd"),
    )


def flight_summary(flights: DataFrame, keys: tuple[str, ...] = ("origin_country", "flight_status")) -> DataFrame:
    """Count, mean speed and mean altitude per origin country and flight status (or per ``keys``)."""
    g = flights.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(as_money(F.col("velocity_kmh"))).alias("speed"),
        F.sum(as_money(F.col("altitude_ft"))).alias("alt"),
    )
    return g.select(
        *keys,
        F.col("n").alias("total_flights"),
        money_mean(F.col("speed"), F.col("n")).alias("avg_speed_kmh"),
        money_mean(F.col("alt"), F.col("n")).alias("avg_altitude_ft"),
    )


#: Grouping columns, row count and leading KPI of each Gold table.
GOLD_KPIS = {
    "otd_by_carrier": (["carrier"], "total_shipments", "on_time_rate_pct"),
    "delay_by_route": (["origin", "destination"], "total_shipments", "delay_rate_pct"),
    "flight_summary": (["origin_country", "flight_status"], "total_flights", "avg_speed_kmh"),
}


def kpi_rows(tables: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """The rows of several Gold tables in one form: ``keep``, table_name, group_1, group_2, total, kpi."""
    parts = []
    for name, df in tables.items():
        groups, total, kpi = GOLD_KPIS[name]
        two = [F.col(c) for c in groups] + [F.lit(None).cast("string")]
        parts.append(df.select(*keep, F.lit(name).alias("table_name"), two[0].alias("group_1"), two[1].alias("group_2"), F.col(total).alias("total"), F.col(kpi).alias("kpi")))
    return functools.reduce(DataFrame.unionByName, parts)


def top_rows(df: DataFrame, order: list[Column], k: int = DASHBOARD_ROWS) -> DataFrame:
    """First ``k`` rows in a total order, numbered from 1 as ``position``.

    The limit runs as a per-partition top-k followed by a merge of k rows per
    partition, so only those rows are ever sorted together.
    """
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("position", *df.columns)


def carriers_by_on_time_rate(otd: DataFrame, k: int = DASHBOARD_ROWS) -> DataFrame:
    return top_rows(otd, [F.col("on_time_rate_pct").desc(), F.col("carrier").asc_nulls_first()], k)


def routes_by_delay_rate(routes: DataFrame, k: int = DASHBOARD_ROWS) -> DataFrame:
    order = [F.col("delay_rate_pct").desc(), F.col("origin").asc_nulls_first(), F.col("destination").asc_nulls_first()]
    return top_rows(routes, order, k)


def top_flight_groups(summary: DataFrame, k: int = DASHBOARD_ROWS) -> DataFrame:
    order = [F.col("total_flights").desc(), F.col("origin_country").asc_nulls_first(), F.col("flight_status").asc_nulls_first()]
    return top_rows(summary, order, k)


def first_row(df: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    return df.orderBy(*order).limit(1).select(*columns)


def best_carrier(otd: DataFrame) -> DataFrame:
    return first_row(otd, [F.col("on_time_rate_pct").desc(), F.col("carrier").asc()], ["carrier", "on_time_rate_pct", "total_shipments"])


def worst_carrier(otd: DataFrame) -> DataFrame:
    return first_row(otd, [F.col("on_time_rate_pct").asc(), F.col("carrier").asc()], ["carrier", "on_time_rate_pct", "total_shipments"])


def most_expensive_carrier(otd: DataFrame) -> DataFrame:
    candidates = otd.filter(F.col("avg_cost_per_shipment").isNotNull())
    return first_row(
        candidates,
        [F.col("avg_cost_per_shipment").desc(), F.col("carrier").asc()],
        ["carrier", "avg_cost_per_shipment", "total_shipments"],
    )


def most_delayed_route(routes: DataFrame) -> DataFrame:
    order = [F.col("delay_rate_pct").desc(), F.col("origin").asc_nulls_first(), F.col("destination").asc_nulls_first()]
    return first_row(routes, order, ["origin", "destination", "delay_rate_pct", "total_shipments"])


def most_reliable_route(routes: DataFrame) -> DataFrame:
    order = [F.col("delay_rate_pct").asc(), F.col("origin").asc_nulls_first(), F.col("destination").asc_nulls_first()]
    return first_row(routes, order, ["origin", "destination", "delay_rate_pct", "total_shipments"])


def overall_delay_rate(otd: DataFrame) -> DataFrame:
    """Delayed share of all shipments, weighted by shipments (not a mean of carrier rates)."""
    totals = otd.agg(
        F.coalesce(F.sum("total_shipments"), F.lit(0)).cast("bigint").alias("total_shipments"),
        F.coalesce(F.sum("delayed_shipments"), F.lit(0)).cast("bigint").alias("delayed_shipments"),
    )
    return totals.withColumn("overall_delay_rate_pct", pct(F.col("delayed_shipments"), F.col("total_shipments")))


def top_country(summary: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Country with the most flights over the kept statuses; NULL countries never win."""
    rows = summary if not statuses else summary.filter(F.col("flight_status").isin(list(statuses)))
    per_country = rows.filter(F.col("origin_country").isNotNull()).groupBy("origin_country").agg(
        F.sum("total_flights").cast("bigint").alias("total_flights")
    )
    return first_row(per_country, [F.col("total_flights").desc(), F.col("origin_country").asc()], ["origin_country", "total_flights"])


def fastest_country(flights: DataFrame) -> DataFrame:
    """Country with the highest mean speed, from Silver rows rather than rounded Gold means."""
    per_country = (
        flights.filter(F.col("origin_country").isNotNull())
        .groupBy("origin_country")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum(as_money(F.col("velocity_kmh"))).alias("speed"))
        .withColumn("avg_speed_kmh", money_mean(F.col("speed"), F.col("flights")))
        .filter(F.col("avg_speed_kmh").isNotNull())
    )
    return first_row(per_country, [F.col("avg_speed_kmh").desc(), F.col("origin_country").asc()], ["origin_country", "avg_speed_kmh", "flights"])


def delay_split_counts(silver: DataFrame) -> DataFrame:
    return silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_delayed")).alias("delayed"),
        F.count_if(~F.col("is_delayed")).alias("on_time"),
    )

