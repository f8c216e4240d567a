"""Communities of zones and the fastest ways between them."""

from __future__ import annotations

import random
from itertools import product

from meterline.plans.zone_communities import zone_communities
from meterline.plans.zone_routes import fastest_routes, fastest_zone_routes_job
from tests.helpers import rows_of

PAIRS = "PULocationID int, DOLocationID int"


def modularity(trips, community):
    inside = sum(community[a] == community[b] for a, b in trips) / len(trips)
    ends = {}
    for zone in (z for trip in trips for z in trip):
        ends[community[zone]] = ends.get(community[zone], 0) + 1
    return inside - sum((n / 2 / len(trips)) ** 2 for n in ends.values())


def test_planted_communities_are_found(spark):
    draw = random.Random(6)
    planted = {zone: zone % 5 for zone in range(1, 61)}
    trips = []
    while len(trips) < 6000:
        a, b = draw.randint(1, 60), draw.randint(1, 60)
        if planted[a] == planted[b] or draw.random() < 0.1:
            trips.append((a, b))
    rows = trips + [(None, 3), (4, None), (99, 99)]
    found = {r.zone_id: r for r in zone_communities(spark.createDataFrame(rows, PAIRS)).collect()}
    assert {z: r.community for z, r in found.items()} == {z: p or 5 for z, p in planted.items()} | {99: 99}
    inside, ends = (sum(f(planted[a] == 2, planted[b] == 2) for a, b in trips) for f in (lambda a, b: 2 * (a and b), lambda a, b: a + b))
    assert found[7].share_within == inside / ends
    assert found[99].share_within == 1
    assert zone_communities(spark.createDataFrame([], PAIRS)).count() == 0


def test_every_merge_raises_modularity(spark):
    draw = random.Random(1)
    trips = [(draw.randint(1, 30), min(draw.randint(1, 30), draw.randint(1, 30))) for _ in range(900)]
    found = {r.zone_id: r.community for r in zone_communities(spark.createDataFrame(trips, PAIRS)).collect()}
    assert modularity(trips, found) > max(0, modularity(trips, {z: z for z in found}))


def test_fastest_routes_equal_a_plain_search(spark):
    draw = random.Random(3)
    legs = {(draw.randint(1, 25), draw.randint(1, 25)): draw.randint(1, 40) for _ in range(70)}
    legs |= {(100 + i, 101 + i): 1 for i in range(20)}
    nodes = {n for pair in legs for n in pair}
    best = {pair: seconds for pair, seconds in legs.items() if pair[0] != pair[1]}
    for k, a, b in product(sorted(nodes), nodes, nodes):
        if a != b and (a, k) in best and (k, b) in best:
            best[a, b] = min(best.get((a, b), 10**9), best[a, k] + best[k, b])
    found = {(r.start, r.end): r for r in fastest_routes(spark.createDataFrame([(*p, s) for p, s in legs.items()], "start int, end int, seconds int")).collect()}
    assert {pair: r.seconds for pair, r in found.items()} == best
    assert found[100, 120].seconds == 20 and found[100, 120].via == 101
    for (a, b), r in found.items():
        assert r.seconds == legs[a, r.via] + (best[r.via, b] if r.via != b else 0)


def test_routes_over_the_trips(spark, small_dir):
    rows = rows_of(fastest_zone_routes_job(spark, small_dir))
    assert all(seconds <= (direct or seconds) and (via == end) == (seconds == direct) for _, end, seconds, via, direct in rows)
