"""Nearest airports, closures and shortest itineraries against plain versions of them."""

import math
import random
from collections import defaultdict

import pytest

from aerograph import jobs
from aerograph.operators.dominators import dominators
from aerograph.sources.tables import load_graph
from tests.helpers import assert_same_bag


def miles(a, b):
    (p, l), (q, m) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 3958.8 * math.asin(min(1.0, math.sqrt(h)))


def nearest(place, points):
    return min((round(miles(place, at), 9), i) for i, at in points.items())


def test_nearest_direct_airport(spark, sf0001):
    g = load_graph(spark, sf0001)
    airports = {r["id"]: r for r in g.vertices.where("labelV = 'airport'").collect()}
    sea = {i for i, r in airports.items() if r["code"] == "SEA"}
    served = {r["src"] for r in g.edges.collect() if r["dst"] in sea and r["src"] != r["dst"]}
    placed = {i: (r["lat"], r["lon"]) for i, r in airports.items() if r["lat"] is not None and r["lon"] is not None and abs(r["lat"]) <= 90 and abs(r["lon"]) <= 180}
    points = {i: at for i, at in placed.items() if i in served}
    expected = [(i, airports[i]["code"], near, airports[near]["code"], miles(placed[i], placed[near])) for i in placed.keys() - served - sea for d, near in [nearest(placed[i], points)]]
    assert_same_bag(jobs.nearest_direct_airport(spark, sf0001).collect(), expected)


def reached(starts, after, closed=None):
    seen, todo = set(), [s for s in starts if s != closed]
    while todo:
        v = todo.pop()
        if v not in seen:
            seen.add(v)
            todo += [w for w in after[v] if w != closed]
    return seen


@pytest.mark.parametrize("seed", range(4))
def test_dominators_are_those_whose_closing_cuts_off(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(90)] + [(i, i + 1) for i in range(60, 75)] + [(3, 60)]
    after = defaultdict(set)
    for s, d in edges:
        after[s].add(d)
    roots = [0, 1, 60][: seed % 3 + 1]
    found = dominators(spark.createDataFrame([(r,) for r in roots], "id long"), spark.createDataFrame(edges, "src long, dst long"))
    every = reached(roots, after)
    expected = {v: {c for c in every - {v} if v not in reached(roots, after, closed=c)} for v in every}
    assert {r["id"]: set(r["doms"]) for r in found.collect()} == expected


def test_airport_closure_impact(spark, sf0001):
    g = load_graph(spark, sf0001)
    codes = {r["id"]: r["code"] for r in g.vertices.where("labelV = 'airport'").collect()}
    before = defaultdict(set)
    for r in g.edges.where("labelE = 'route'").collect():
        if r["src"] in codes and r["dst"] in codes:
            before[r["dst"]].add(r["src"])
    sea = [i for i, c in codes.items() if c == "SEA"]
    every = reached(sea, before) - set(sea)
    lost = {i: len(every - {i} - reached(sea, before, closed=i)) for i in codes}
    got = jobs.airport_closure_impact(spark, sf0001).collect()
    assert {tuple(r) for r in got} == {(i, codes[i], n) for i, n in lost.items() if n}
