"""Components, triangles, timed journeys and busy stops against plain versions of them."""

import datetime
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aerograph.operators import graph
from aerograph.operators.graph import PropertyGraph
from aerograph.operators.iterative import strong_components, triangles
from aerograph.plans.flights import earliest_arrivals
from aerograph.plans.structure import match_two_hop


def made_up_edges(seed, n=40, m=70):
    rng = random.Random(seed)
    return [(rng.randrange(n), rng.randrange(n)) for _ in range(m)] + [(0, i) for i in range(1, n, 3)]


@pytest.mark.parametrize("seed", range(2))
def test_strong_components(spark, seed):
    edges = made_up_edges(seed)
    after = defaultdict(set)
    for s, d in edges:
        after[s].add(d)

    def reached(v):
        seen, todo = set(), [v]
        while todo:
            v = todo.pop()
            if v not in seen:
                seen.add(v)
                todo += after[v]
        return seen

    reach = {v: reached(v) for v in range(42)}
    expected = {v: min(w for w in reach[v] if v in reach[w]) for v in reach}
    found = strong_components(spark.range(42), spark.createDataFrame(edges, "src long, dst long"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected.items())


def test_triangles(spark):
    edges = made_up_edges(5, n=25, m=90)
    near = defaultdict(set)
    for s, d in edges:
        if s != d:
            near[s].add(d)
            near[d].add(s)
    found = {r["id"]: (r["neighbours"], r["triangles"]) for r in triangles(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {v: (len(near[v]), sum(b in near[a] for a, b in itertools.combinations(near[v], 2))) for v in near}


def test_earliest_arrivals(spark):
    rng = random.Random(4)
    zero = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)
    minutes = lambda m: zero + datetime.timedelta(minutes=m)
    codes = ["SEA", None, "SEA", *"ABCDEFGH"]
    routes = [(i, rng.randrange(11), rng.randrange(12), rng.choice(["route", "route", "charter"])) for i in range(60)]
    flights = [(rng.randrange(62), d := rng.randrange(0, 1500, 15), d + rng.randrange(-15, 300, 15)) for _ in range(250)]
    v = spark.createDataFrame([(i, "airport", c) for i, c in enumerate(codes)] + [(11, "Airport", "SEA")], "id long, labelV string, code string")
    e = spark.createDataFrame(routes, "id long, src long, dst long, labelE string")
    rows = [(r, minutes(d), minutes(a)) for r, d, a in flights] + [(1, None, minutes(5)), (1, minutes(5), None)] + [(flights[0][0], *map(minutes, flights[0][1:]))]
    table = spark.createDataFrame(rows, "route_id long, departs_at timestamp, arrives_at timestamp")
    legs = [(s, d, t, a) for i, s, d, label in routes if label == "route" and d < 11 for r, t, a in flights if r == i and a > t and t >= 120]
    reached = {leg: leg[3] for leg in legs if codes[leg[1]] == "SEA"}
    before = None
    while reached != before:
        before = dict(reached)
        for leg in legs:
            onward = [at for (s, _, t, _), at in reached.items() if s == leg[1] and t >= leg[3] + 45]
            if onward:
                reached[leg] = min(reached.get(leg, 10**9), *onward)
    expected = {}
    for leg, at in reached.items():
        if codes[leg[0]] != "SEA":
            expected[leg[0]] = min(expected.get(leg[0], 10**9), at)
    found = earliest_arrivals(PropertyGraph(v, e), table, minutes(120)).withColumn("at", (F.unix_seconds("arrives_at") - int(zero.timestamp())) / 60).collect()
    assert {r["id"]: (r["code"], r["at"]) for r in found} == {i: (codes[i], at) for i, at in expected.items()} and expected


def test_edges_of_a_hub_are_dealt_out(spark):
    edges = [(i, i % 200, 7) for i in range(1000)] + [(1000 + i, 7, i) for i in range(30)]
    v = spark.range(200).select("id", F.lit("airport").alias("labelV"))
    e = spark.createDataFrame(edges, "id long, src long, dst long").withColumn("labelE", F.lit("route"))
    found = match_two_hop(PropertyGraph(v, e))
    starting = defaultdict(list)
    for i, s, _ in edges:
        starting[s].append(i)
    assert Counter((r["e_id"], r["e2_id"]) for r in found.collect()) == Counter((i, j) for i, _, d in edges for j in starting[d])
    g = PropertyGraph(v, e)
    _, dealt = g._spread(v.select(F.struct("id").alias("b")), "b.id", e.select(F.struct("src", "dst", "id").alias("e")), "e.dst")
    sizes = [r["count"] for r in dealt.groupBy("e.dst", "_part").count().collect()]
    assert sum(sizes) == 1030 and max(sizes) < 250


def test_two_hop_chains_are_complete_when_they_are_put_together(spark, monkeypatch):
    # edges from and into a busy vertex, which several tasks look up
    monkeypatch.setattr(graph, "LOOKED_UP_AT_ONCE", 100)
    edges = [(i, i % 50, 7) for i in range(600)] + [(600 + i, 7, i % 60) for i in range(400)]
    v = spark.range(50).select("id", F.lit("airport").alias("labelV"))
    e = spark.createDataFrame(edges, "id long, src long, dst long").withColumn("labelE", F.lit("route"))
    found = match_two_hop(PropertyGraph(v, e))
    starting = defaultdict(list)
    for i, s, d in edges:
        if d < 50:
            starting[s].append(i)
    assert Counter((r["e_id"], r["e2_id"]) for r in found.collect()) == Counter((i, j) for i, _, d in edges if d < 50 for j in starting[d])
    # the last join makes the chains, so that no other one has to shuffle them
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert re.search(r"\bb#", joins[0]) and not re.search(r"\bc#", joins[0])
