"""Graph algorithms against brute-force computations on the collected tables."""

import heapq
from collections import defaultdict, deque

import pytest

from aerograph import jobs
from aerograph.operators.iterative import connected_components, pagerank
from aerograph.sources.tables import load_graph


@pytest.fixture(scope="module")
def net(spark, sf001):
    g = load_graph(spark, sf001)
    v = g.vertices.select("id", "labelV", "code").collect()
    airports = {r["id"]: r["code"] for r in v if r["labelV"] == "airport"}
    edges = [
        (r["src"], r["dst"], r["dist"])
        for r in g.edges.where("labelE = 'route'").select("src", "dst", "dist").collect()
        if r["src"] in airports and r["dst"] in airports
    ]
    return airports, edges


def _bfs(adj, starts):
    dist = {s: 0 for s in starts}
    q = deque(starts)
    while q:
        u = q.popleft()
        for w in adj[u]:
            if w not in dist:
                dist[w] = dist[u] + 1
                q.append(w)
    return dist


def test_reachable_from_airport(spark, sf001, net):
    airports, edges = net
    adj = defaultdict(set)
    for s, d, _ in edges:
        adj[s].add(d)
    start = jobs.EXAMPLE_SOURCE_AIRPORT
    expected = {k: v for k, v in _bfs(adj, [start]).items() if k != start} if start in airports else {}
    got = {r["id"]: r["hops"] for r in jobs.reachable_from_airport(spark, sf001).collect()}
    assert got == expected


def test_reach_within_three_stops(spark, sf001, net):
    airports, edges = net
    radj = defaultdict(set)
    for s, d, _ in edges:
        radj[d].add(s)
    targets = [a for a, c in airports.items() if c == "SEA"]
    dist = _bfs(radj, targets)
    expected = {k: v for k, v in dist.items() if 1 <= v <= 3 and k not in targets}
    got = {r["id"]: r["hops"] for r in jobs.reach_within_three_stops(spark, sf001).collect()}
    assert got == expected


def test_shortest_route_distance(spark, sf001, net):
    airports, edges = net
    radj = defaultdict(list)
    for s, d, w in edges:
        if w is not None:
            radj[d].append((s, w))
    targets = {a for a, c in airports.items() if c == "SEA"}
    best = {t: (0, 0) for t in targets}
    heap = [(0, 0, t) for t in targets]
    while heap:
        d, h, u = heapq.heappop(heap)
        if best.get(u, (d, h)) < (d, h):
            continue
        for s, w in radj[u]:
            c = (d + w, h + 1)
            if s not in best or c < best[s]:
                best[s] = c
                heapq.heappush(heap, (c[0], c[1], s))
    expected = {k: v for k, v in best.items() if k not in targets}
    got = {r["id"]: (r["total_dist"], r["hops"]) for r in jobs.shortest_route_distance_to_sea(spark, sf001).collect()}
    assert got == expected


def test_route_components(spark, sf001, net):
    airports, edges = net
    parent = {a: a for a in airports}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for a in airports:
        members[find(a)].append(a)
    expected = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r["id"]: (r["component"], r["size"]) for r in jobs.route_components(spark, sf001).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # a path 0-1-...-199 plus a separate triangle and an isolated vertex
    ids = spark.range(0, 204).withColumnRenamed("id", "id")
    chain = [(i + 1, i) if i % 2 else (i, i + 1) for i in range(199)]
    tri = [(200, 201), (201, 202), (202, 200)]
    e = spark.createDataFrame(chain + tri, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(ids, e).collect()}
    assert all(got[i] == 0 for i in range(200))
    assert got[200] == got[201] == got[202] == 200 and got[203] == 203


def test_pagerank(spark, sf001, net):
    airports, edges = net
    ids = sorted(airports)
    n = len(ids)
    out = defaultdict(int)
    m = defaultdict(int)
    for s, d, _ in edges:
        out[s] += 1
        m[(s, d)] += 1
    rank = {v: 1.0 / n for v in ids}
    for _ in range(300):
        dangling = sum(rank[v] for v in ids if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in ids}
        for (s, d), k in m.items():
            new[d] += 0.85 * rank[s] * k / out[s]
        rank = new
    got = {r["id"]: r["rank"] for r in jobs.airport_pagerank(spark, sf001).collect()}
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert max(abs(got[v] - rank[v]) / rank[v] for v in ids) < 1e-3


def test_pagerank_small(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    e = spark.createDataFrame([(1, 2), (2, 1), (1, 1)], "src long, dst long")  # 3 dangles
    r = {x["id"]: x["rank"] for x in pagerank(ids, e, rel_tol=1e-12).collect()}
    assert abs(sum(r.values()) - 1) < 1e-9 and r[3] < r[2] < r[1]


def test_reach_grows_with_the_limit(spark, sf0001):
    g = load_graph(spark, sf0001)
    code = {r.id: r.code for r in g.vertices.where("labelV = 'airport'").collect()}
    into = {}
    for e in g.edges.where("labelE = 'route'").collect():
        if e.src in code and e.dst in code:
            into.setdefault(e.dst, set()).add(e.src)
    hops = {i: 0 for i, c in code.items() if c == "SEA"}
    edge, expected = set(hops), {}
    for k in range(1, 5):
        edge = {s for d in edge for s in into.get(d, ())} - set(hops)
        hops |= {i: k for i in edge}
        expected[k] = {(i, code[i], h) for i, h in hops.items() if h}
    for k in (1, 4):
        assert {tuple(r) for r in jobs.reach_within_k_stops(spark, sf0001, k).collect()} == expected[k]
