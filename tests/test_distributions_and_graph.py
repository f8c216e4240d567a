"""Percentiles, sketches and the zone rank, against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from meterline.operators.percentiles import exact_percentiles
from meterline.plans import distributions, zone_graph


def _nearest_rank(values, p):
    values = sorted(values)
    return values[math.ceil(p * len(values)) - 1]


def test_exact_percentiles_with_a_hot_key(spark):
    rnd = random.Random(5)
    rows = [(1, round(rnd.uniform(0, 50), 2)) for _ in range(6000)]  # one key holds most rows
    rows += [(k, round(rnd.uniform(0, 5), 1)) for k in range(2, 40) for _ in range(rnd.randint(1, 30))]
    rows += [(None, 1.0), (None, 3.0), (7, None), (7, float("nan")), (99, None)]
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r.k: r for r in exact_percentiles(df, "k", "v", [0.5, 0.9, 0.99], partitions=16).collect()}
    by_key = defaultdict(list)
    for k, v in rows:
        if v is not None and not math.isnan(v):
            by_key[k].append(v)
    assert set(got) == set(by_key)
    for k, values in by_key.items():
        assert got[k].n == len(values)
        assert (got[k].p50, got[k].p90, got[k].p99) == tuple(_nearest_rank(values, p) for p in (0.5, 0.9, 0.99))


def test_approx_quantiles_within_rank_bounds(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    est = {r.PULocationID: r for r in distributions.approx_distance_quantiles(trips).collect()}
    values = defaultdict(list)
    for r in trips.select("PULocationID", "trip_distance").collect():
        if r.trip_distance is not None and not math.isnan(r.trip_distance):
            values[r.PULocationID].append(r.trip_distance)
    for zone, vs in values.items():
        n = len(vs)
        assert est[zone].trips == n
        for p, got in ((0.5, est[zone].p50), (0.9, est[zone].p90), (0.99, est[zone].p99)):
            assert got in vs
            at_or_below = sum(1 for v in vs if v <= got)
            assert abs(at_or_below - p * n) <= 0.01 * n or got == _nearest_rank(vs, p)


def test_distinct_pairs_estimate_within_five_percent(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    exact = (trips.where("tpep_pickup_datetime is not null and PULocationID is not null and DOLocationID is not null")
             .groupBy(F.to_date("tpep_pickup_datetime").alias("d")).agg(
                 F.count_distinct("PULocationID", "DOLocationID").alias("n")))
    truth = {r.d: r.n for r in exact.collect()}
    for r in distributions.approx_distinct_od_pairs_per_day(trips).collect():
        assert abs(r.est_pairs - truth[r.pickup_date]) <= 0.05 * truth[r.pickup_date]


def test_heavy_hitters(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    total = trips.count()
    counts = Counter(r.PULocationID for r in trips.select("PULocationID").collect())
    got = {r.PULocationID: r.est_share for r in distributions.heavy_hitter_zones(trips).collect()}
    for zone, c in counts.items():
        if zone is not None and c / total >= 0.01:
            assert abs(got[zone] - c / total) <= 0.1 * c / total
        if zone in got:
            assert c / total >= 0.009


def test_sampled_histogram_scales_up(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    est = distributions.sampled_distance_histogram(trips, fraction=0.2).agg(F.sum("est_trips")).first()[0]
    assert abs(est - trips.count()) <= 0.05 * trips.count()


def _numpy_rank(edges, nodes, damping=0.85):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in edges:
        w[idx[a], idx[b]] += 1
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = (1 - damping) / n + damping * (flow + r[out == 0].sum() / n)
    return {v: r[idx[v]] for v in nodes}


def test_zone_rank_small_graph_with_dangling_nodes(spark):
    rows = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (5, None), (None, 6), (2, 7)]
    trips = spark.createDataFrame(rows, "PULocationID int, DOLocationID int")
    got = {r.zone_id: r.rank for r in zone_graph.zone_rank(trips).collect()}
    nodes = sorted({v for pair in rows for v in pair if v is not None})
    expected = _numpy_rank([(a, b) for a, b in rows if a is not None and b is not None], nodes)
    assert set(got) == set(nodes)
    for v in nodes:
        assert abs(got[v] - expected[v]) <= 1e-6 * expected[v]
    assert abs(sum(got.values()) - 1) < 1e-9


def test_zone_rank_on_trips(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    got = {r.zone_id: r.rank for r in zone_graph.zone_rank(trips).collect()}
    pairs = [(r[0], r[1]) for r in trips.select("PULocationID", "DOLocationID").collect()]
    nodes = sorted({v for p in pairs for v in p if v is not None})
    expected = _numpy_rank([p for p in pairs if None not in p], nodes)
    assert max(abs(got[v] - expected[v]) / expected[v] for v in nodes) <= 1e-6


def test_zone_pair_travel_times_within_rank_bounds(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    got = {(r.PULocationID, r.DOLocationID): r for r in distributions.zone_pair_travel_times(trips).collect()}
    minutes = defaultdict(list)
    for r in trips.select("PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime").collect():
        if None in (r[0], r[1], r[2], r[3]):
            continue
        m = (r[3] - r[2]).total_seconds() / 60
        if 0 < m <= 24 * 60:
            minutes[(r[0], r[1])].append(m)
    assert set(got) == set(minutes)
    for pair, vs in minutes.items():
        n = len(vs)
        assert got[pair].trips == n
        for p, est in ((0.5, got[pair].median_minutes), (0.9, got[pair].p90_minutes)):
            at_or_below = sum(1 for v in vs if v <= est + 1e-9)
            assert abs(at_or_below - p * n) <= 0.01 * n or abs(est - _nearest_rank(vs, p)) < 1e-6
