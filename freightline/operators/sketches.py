"""Approximate aggregates and sampling for dashboards at fleet scale.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are Spark's own
mergeable sketches: each task builds a small sketch per group and only sketches
are shuffled, so their cost does not grow with a group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.functions.common import stable_uniform

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_aircraft_per_country(history: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return history.groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("observations"), F.approx_count_distinct("icao24", rsd).alias("approx_aircraft")
    )


def approx_speed_quantiles_by_country(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    speeds = history.filter(F.col("velocity_kmh").isNotNull())
    q = F.percentile_approx("velocity_kmh", [0.5, 0.9, 0.99], accuracy)
    return speeds.groupBy("origin_country").agg(F.count(F.lit(1)).alias("speeds"), q.alias("q")).select(
        "origin_country", "speeds", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50_speed_kmh", "p90_speed_kmh", "p99_speed_kmh"])]
    )


def approx_distinct_shipments_per_carrier(current_lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    lines = current_lines.filter(F.col("shipment_id").isNotNull())
    return lines.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("shipment_id", rsd).alias("approx_shipments")
    )


def approx_cost_quantiles_by_carrier(versions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    costs = versions.filter(F.col("cost_usd").isNotNull())
    q = F.percentile_approx("cost_usd", [0.5, 0.95], accuracy)
    return costs.groupBy("carrier").agg(F.count(F.lit(1)).alias("shipments"), q.alias("q")).select(
        "carrier", "shipments", F.col("q")[0].alias("p50_cost_usd"), F.col("q")[1].alias("p95_cost_usd")
    )


def heavy_hitter_routes(versions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``min_share`` of shipments.

    Route counts are combined map-side, so they are exact at the cost of one small
    aggregate; a ROLLUP adds the grand total in the same pass over the input.
    """
    routed = versions.filter(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    g = routed.rollup(F.struct("origin", "destination").alias("route")).agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("est_shipments")
    )
    total = g.filter(F.col("gid") == 1).select(F.col("est_shipments").alias("_n"), F.lit(1).alias("_k"))
    counts = g.filter(F.col("gid") == 0).withColumn("_k", F.lit(1))
    joined = counts.join(F.broadcast(total), "_k")
    hitters = joined.filter(F.col("est_shipments") >= F.lit(min_share) * F.col("_n"))
    return hitters.select(
        "route.origin", "route.destination", "est_shipments", (F.col("est_shipments") * 100.0 / F.col("_n")).alias("share_pct")
    )


def stratified_sample(df: DataFrame, key: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample with the same probability in every stratum.

    The draw is a hash of the row key and the seed, so the sample does not depend
    on partitioning, survives task retries, and changes with the seed.
    """
    return df.filter(stable_uniform(F.col(key), seed) < F.lit(fraction))
