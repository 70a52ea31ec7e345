"""Approximate queries within their stated error bounds, against exact answers."""

import math

from aerograph import jobs
from tests.helpers import duck_query


def test_approx_distinct_origins(spark, sf001):
    got = {r["id"]: r["origins_est"] for r in jobs.approx_distinct_origins(spark, sf001).collect()}
    _, exact = duck_query(sf001, """
        WITH ap AS (SELECT id FROM graph_vertices WHERE labelV = 'airport')
        SELECT dst, count(DISTINCT src) FROM graph_edges
        WHERE labelE = 'route' AND src IN (SELECT id FROM ap) AND dst IN (SELECT id FROM ap) AND src <> dst
        GROUP BY dst""")
    exact = dict(exact)
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_elevation_median(spark, sf001):
    got = {r["country"]: (r["n"], r["median_elev"]) for r in jobs.approx_elevation_median(spark, sf001).collect()}
    _, rows = duck_query(sf001, """
        SELECT country, list(elev ORDER BY elev) FROM graph_vertices
        WHERE labelV = 'airport' AND country IS NOT NULL AND elev IS NOT NULL GROUP BY country""")
    assert set(got) == {c for c, _ in rows}
    for c, elevs in rows:
        n, med = got[c]
        assert n == len(elevs)
        ranks = [i + 1 for i, x in enumerate(elevs) if x == med]
        target = math.ceil(n / 2)
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_destinations(spark, sf001):
    got = {r["id"]: r["share_est"] for r in jobs.heavy_destinations(spark, sf001).collect()}
    _, rows = duck_query(sf001, """
        WITH ap AS (SELECT id FROM graph_vertices WHERE labelV = 'airport'),
        r AS (SELECT dst FROM graph_edges WHERE labelE = 'route'
              AND src IN (SELECT id FROM ap) AND dst IN (SELECT id FROM ap))
        SELECT dst, count(*) / (SELECT count(*) FROM r) FROM r GROUP BY dst""")
    share = dict(rows)
    for k, s in share.items():
        if s >= 0.01:
            assert k in got
        if s < 0.005:
            assert k not in got
    assert all(abs(got[k] - share[k]) <= 0.1 * share[k] for k in got)
    assert got
