"""Route-network algorithms as iterative DataFrame jobs.

Each iteration is a join and an aggregate over the edge list; the driver only
loops over iterations and reads one convergence number per iteration. Lineage is
cut with reliable checkpoints in the session's checkpoint folder, so a lost
executor recomputes at most one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.operators.components import component_stars
from freightline.session import ensure_checkpoint_dir

DAMPING = 0.85
CHECKPOINT_EVERY = 5


def _cut(df: DataFrame, i: int) -> DataFrame:
    if i % CHECKPOINT_EVERY == 0:
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.cache()


def city_nodes(versions: DataFrame) -> DataFrame:
    ends = versions.select(F.col("origin").alias("city")).unionByName(versions.select(F.col("destination").alias("city")))
    return ends.filter(F.col("city").isNotNull()).distinct()


def undirected_edges(versions: DataFrame) -> DataFrame:
    e = versions.filter(F.col("origin").isNotNull() & F.col("destination").isNotNull()).select(
        F.col("origin").alias("a"), F.col("destination").alias("b")
    )
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.filter(F.col("a") != F.col("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node name in its component."""
    labels = nodes.join(component_stars(edges), F.col("city") == F.col("node"), "left").select("city", F.coalesce("component", "city").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("city", "component", "component_size")


def route_weights(versions: DataFrame) -> DataFrame:
    """Shipment counts per directed route between two different cities."""
    routed = versions.filter(
        F.col("origin").isNotNull() & F.col("destination").isNotNull() & (F.col("origin") != F.col("destination"))
    )
    return routed.groupBy(F.col("origin").alias("u"), F.col("destination").alias("v")).agg(F.count(F.lit(1)).alias("w"))


def pagerank(weights: DataFrame, damping: float = DAMPING, tol: float = 1e-11) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1."""
    nodes = weights.select(F.col("u").alias("city")).unionByName(weights.select(F.col("v").alias("city"))).distinct()
    out_w = weights.groupBy(F.col("u").alias("city")).agg(F.sum("w").alias("out_shipments"))
    in_w = weights.groupBy(F.col("v").alias("city")).agg(F.sum("w").alias("in_shipments"))
    degree = nodes.join(out_w, "city", "left").join(in_w, "city", "left").fillna(0, ["out_shipments", "in_shipments"])
    degree = _cut(degree, 0)
    n = degree.count()
    if n == 0:
        return degree.select("city", F.lit(None).cast("double").alias("hub_rank"), "out_shipments", "in_shipments")
    share = weights.join(out_w.withColumnRenamed("city", "u"), "u").select("u", "v", (F.col("w") / F.col("out_shipments")).alias("p")).cache()
    ranks = _cut(degree.select("city", "out_shipments", F.lit(1.0 / n).alias("r")), 0)
    dangling = ranks.filter(F.col("out_shipments") == 0).agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
    for i in count(1):
        flow = share.join(ranks.select(F.col("city").alias("u"), "r"), "u").groupBy(F.col("v").alias("city")).agg(
            F.sum(F.col("r") * F.col("p")).alias("inflow")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(flow, "city", "left").select(
            "city", "out_shipments", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("r"), F.col("r").alias("_old")
        )
        new = _cut(new, i)
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("r") - F.col("_old"))), F.coalesce(F.sum(F.when(F.col("out_shipments") == 0, F.col("r"))), F.lit(0.0))
        ).first()
        ranks = new.drop("_old")
        if delta < tol:
            break
    return degree.join(ranks.select("city", F.col("r").alias("hub_rank")), "city").select(
        "city", "hub_rank", F.col("out_shipments").cast("bigint"), F.col("in_shipments").cast("bigint")
    )


def min_hops(weights: DataFrame) -> DataFrame:
    """Fewest directed legs between every ordered pair of distinct reachable cities (parallel BFS)."""
    edges = weights.select("u", "v").distinct().cache()
    known = _cut(edges.select(F.col("u").alias("from_city"), F.col("v").alias("to_city"), F.lit(1).alias("hops")), 0)
    frontier = known
    for i in count(2):
        step = frontier.join(edges.withColumnRenamed("u", "to_city"), "to_city").select(
            "from_city", F.col("v").alias("to_city"), F.lit(i).alias("hops")
        ).filter(F.col("from_city") != F.col("to_city")).distinct()
        fresh = _cut(step.join(known, ["from_city", "to_city"], "left_anti"), i)
        if fresh.limit(1).count() == 0:
            break
        known = _cut(known.unionByName(fresh), 0)
        frontier = fresh
    return known.select("from_city", "to_city", F.col("hops").cast("int"))
