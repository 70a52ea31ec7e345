"""Alternative ways against a plain search of all simple paths."""

import random

import pytest

from aerograph.operators.graph import PropertyGraph
from aerograph.plans.alternatives import route_alternatives


def plain_ways(codes, edges, percent):
    leg = {}
    for s, d, label, dist in edges:
        if label == "route" and dist is not None and s != d and d < len(codes):
            leg[s, d] = min(dist, leg.get((s, d), dist))
    ways = {}

    def go(path, total):
        if codes[path[-1]] == "SEA":
            ways.setdefault(path[0], []).append((path, total))
            return
        for (s, d), dist in leg.items():
            if s == path[-1] and d not in path:
                go((*path, d), total + dist)

    for v, code in enumerate(codes):
        if code != "SEA":
            go((v,), 0)
    return {(p, len(p) - 1, t) for of in ways.values() for p, t in of if 100 * t <= (100 + percent) * min(t for _, t in of)}


@pytest.mark.parametrize("seed, percent", [(0, 10), (1, 40)])
def test_all_ways_within_the_allowance(spark, seed, percent):
    rng = random.Random(seed)
    codes = ["SEA", "SEA", None, *"ABCDEF"]
    n = len(codes)
    # distances of 0, parallel edges, self-loops, other labels and missing vertices
    edges = [(rng.randrange(n), rng.randrange(n + 1), rng.choice(["route"] * 4 + ["charter"]), rng.choice([None, 0, *range(5, 60, 5)])) for _ in range(45)]
    edges += [(7, 8, "route", 100), (8, 0, "route", 100), (7, 0, "route", 200), (7, 0, "route", 220)]
    v = spark.createDataFrame([(i, "airport", c) for i, c in enumerate(codes)], "id long, labelV string, code string")
    e = spark.createDataFrame([(i, *r) for i, r in enumerate(edges)], "id long, src long, dst long, labelE string, dist int")
    found = [(tuple(r["itinerary"]), r["legs"], r["total_dist"]) for r in route_alternatives(PropertyGraph(v, e), percent=percent).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_ways(codes, edges, percent) and found


def test_no_destination(spark):
    v = spark.createDataFrame([(1, "airport", "A"), (2, "airport", None)], "id long, labelV string, code string")
    e = spark.createDataFrame([(1, 1, 2, "route", 5)], "id long, src long, dst long, labelE string, dist int")
    assert route_alternatives(PropertyGraph(v, e)).isEmpty()
