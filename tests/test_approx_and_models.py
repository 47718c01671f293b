"""Approximate, sampled, graph and learned queries checked against exact or brute-force answers."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from freightline.plans import inputs
from freightline.plans import queries as q


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_distinct_shipments_within_tolerance(spark, root):
    lines = inputs.current_lines(spark, root).filter(F.col("shipment_id").isNotNull())
    exact = {r.carrier: r.n for r in lines.groupBy("carrier").agg(F.count_distinct("shipment_id").alias("n")).collect()}
    approx = {r.carrier: r.approx_shipments for r in q.approx_distinct_shipments_per_carrier(spark, root).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] + 1 for k in exact)


def _rank_ok(values, v, quantile):
    s = sorted(values)
    n = len(s)
    target = math.ceil(quantile * n)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_speed_quantiles_ranks(spark, root):
    speeds = defaultdict(list)
    for r in inputs.flight_history(spark, root).filter(F.col("velocity_kmh").isNotNull()).select("origin_country", "velocity_kmh").collect():
        speeds[r.origin_country].append(r.velocity_kmh)
    for r in q.approx_speed_quantiles_by_country(spark, root).collect():
        vals = speeds[r.origin_country]
        assert r.speeds == len(vals)
        assert r.p50_speed_kmh <= r.p90_speed_kmh <= r.p99_speed_kmh
        for v, qq in ((r.p50_speed_kmh, 0.5), (r.p90_speed_kmh, 0.9), (r.p99_speed_kmh, 0.99)):
            assert _rank_ok(vals, v, qq)


def test_approx_cost_quantiles_ranks(spark, root):
    costs = defaultdict(list)
    for r in inputs.shipment_versions(spark, root, ["carrier", "cost_usd"]).where("cost_usd IS NOT NULL").collect():
        costs[r.carrier].append(r.cost_usd)
    found = q.approx_cost_quantiles_by_carrier(spark, root).collect()
    assert {r.carrier: r.shipments for r in found} == {c: len(v) for c, v in costs.items()}
    for r in found:
        assert r.p50_cost_usd <= r.p95_cost_usd
        assert _rank_ok(costs[r.carrier], r.p50_cost_usd, 0.5) and _rank_ok(costs[r.carrier], r.p95_cost_usd, 0.95)


def test_heavy_hitters_cover_every_big_route(spark, root):
    routes = Counter(
        (r.origin, r.destination)
        for r in inputs.shipment_versions(spark, root, ["origin", "destination"]).collect()
        if r.origin is not None and r.destination is not None
    )
    n = sum(routes.values())
    got = {(r.origin, r.destination): r.est_shipments for r in q.heavy_hitter_routes(spark, root).collect()}
    assert {k for k, c in routes.items() if c >= 0.01 * n} <= got.keys()
    assert all(routes[k] >= 0.005 * n and abs(c - routes[k]) <= 0.001 * n for k, c in got.items())


def test_stratified_sample_is_deterministic_and_balanced(spark, root):
    a = {r.shipment_id for r in q.stratified_shipment_sample(spark, root, 0.1, 7).collect()}
    b = {r.shipment_id for r in q.stratified_shipment_sample(spark, root, 0.1, 7).collect()}
    c = {r.shipment_id for r in q.stratified_shipment_sample(spark, root, 0.1, 8).collect()}
    assert a == b and a != c
    per = Counter(r.carrier for r in inputs.shipment_versions(spark, root, ["carrier"]).collect())
    sampled = Counter(r.carrier for r in q.stratified_shipment_sample(spark, root, 0.1, 7).collect())
    for carrier, n in per.items():
        if n >= 400:
            assert abs(sampled[carrier] - 0.1 * n) <= 4 * math.sqrt(0.1 * 0.9 * n)


def test_pagerank_matches_power_iteration(spark, root):
    got = {r.city: r for r in q.city_hub_rank(spark, root).collect()}
    w = Counter(
        (r.origin, r.destination)
        for r in inputs.shipment_versions(spark, root, ["origin", "destination"]).collect()
        if r.origin is not None and r.destination is not None and r.origin != r.destination
    )
    cities = sorted({c for e in w for c in e})
    idx = {c: i for i, c in enumerate(cities)}
    n = len(cities)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for (u, v), c in w.items():
        m[idx[v], idx[u]] += c
        out[idx[u]] += c
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    assert set(got) == set(cities)
    assert abs(sum(x.hub_rank for x in got.values()) - 1.0) < 1e-9
    for c in cities:
        assert got[c].hub_rank == pytest.approx(r[idx[c]], rel=1e-6)
        assert got[c].out_shipments == out[idx[c]]


def test_min_hops_match_bfs(spark, root):
    edges = defaultdict(set)
    for r in inputs.shipment_versions(spark, root, ["origin", "destination"]).collect():
        if r.origin is not None and r.destination is not None and r.origin != r.destination:
            edges[r.origin].add(r.destination)
    expected = {}
    for s in list(edges):
        frontier, seen, d = {s}, {s}, 0
        while frontier:
            d += 1
            nxt = {v for u in frontier for v in edges.get(u, ())} - seen
            for v in nxt:
                expected[(s, v)] = d
            seen |= nxt
            frontier = nxt
    got = {(r.from_city, r.to_city): r.hops for r in q.min_hop_routes(spark, root).collect()}
    assert got == expected


def _auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    ranks, i = {}, 0
    order = []
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            order.append(((i + j + 1) / 2, pairs[k][1]))
        i = j
    pos = sum(1 for _, y in order if y)
    neg = len(order) - pos
    rank_sum = sum(r for r, y in order if y)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)
