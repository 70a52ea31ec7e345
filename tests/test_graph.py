"""PropertyGraph operators against brute force, and the report job end to end
on a small made-up graph whose reports are worked out by hand."""

import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerograph import app
from aerograph.operators.graph import PropertyGraph, all_distinct
from aerograph.schema import EDGE_SCHEMA, VERTEX_SCHEMA
from aerograph.sources.graphml_export import write_graphml
from aerograph.sources.tables import load_graph

LABELS = ["airport", "country", "Airport"]

graphs = st.tuples(
    st.lists(st.sampled_from(LABELS), min_size=1, max_size=6),
    st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7), st.sampled_from(["route", "contains"])), max_size=14),
)


def _graph(spark, labels, edges):
    v = spark.createDataFrame([(i, lab) for i, lab in enumerate(labels)], "id long, labelV string")
    e = spark.createDataFrame([(k, s, d, lab) for k, (s, d, lab) in enumerate(edges)], "id long, src long, dst long, labelE string")
    return PropertyGraph(v, e)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graphs)
def test_match_against_brute_force(spark, g_in):
    labels, edges = g_in
    g = _graph(spark, labels, edges)
    ids = set(range(len(labels)))
    E = [(k, s, d, lab) for k, (s, d, lab) in enumerate(edges)]
    # one hop: every edge with both ends present
    one = g.match([("a", "e", "b")]).select("e.id").collect()
    assert Counter(r[0] for r in one) == Counter(k for k, s, d, _ in E if s in ids and d in ids)
    # two hop with distinct ids over route edges between airports
    ap = {i for i, lab in enumerate(labels) if lab == "airport"}
    r = [(k, s, d) for k, s, d, lab in E if lab == "route" and s in ap and d in ap]
    expect = Counter(
        (k1, k2) for k1, s1, d1 in r for k2, s2, d2 in r if d1 == s2 and len({s1, d1, d2}) == 3
    )
    two = (
        g.match(
            [("a", "e", "b"), ("b", "e2", "c")],
            vertex_where={n: F.col("labelV") == "airport" for n in "abc"},
            edge_where={"e": F.col("labelE") == "route", "e2": F.col("labelE") == "route"},
        )
        .where(all_distinct("a", "b", "c"))
        .select("e.id", "e2.id")
        .collect()
    )
    assert Counter((x[0], x[1]) for x in two) == expect
    # converging pattern: ordered pairs of edges into one existing vertex
    conv = g.match([("c", None, "a"), ("p", None, "a")]).select("c.id", "p.id", "a.id").collect()
    ok = [(s, d) for _, s, d, _ in E if s in ids and d in ids]
    assert Counter(tuple(x) for x in conv) == Counter((s1, s2, d1) for s1, d1 in ok for s2, d2 in ok if d1 == d2)
    # self-loop pattern binds the same vertex at both ends
    loops = g.match([("x", "e", "x")]).select("e.id").collect()
    assert Counter(x[0] for x in loops) == Counter(k for k, s, d, _ in E if s == d and s in ids)
    # vertex-induced subgraph keeps edges with both ends kept
    sub = g.filter_vertices(F.col("labelV") == "airport").edges.select("id").collect()
    assert sorted(x[0] for x in sub) == sorted(k for k, s, d, _ in E if s in ap and d in ap)


@pytest.mark.parametrize("column", ["labelV", "src", "labelE", None])
def test_required_columns(spark, tmp_path, column):
    row = {"id": 1, "labelV": "airport", "type": "airport", "src": 1, "dst": 1, "labelE": "route", column: None}
    vertices = [(1, "airport", "airport"), (2, row["labelV"], "airport")]
    edges = [(1, 1, 1, "route"), (2, row["src"], 1, row["labelE"])]
    spark.createDataFrame(vertices, "id long, labelV string, type string").write.parquet(f"{tmp_path}/graph_vertices.parquet")
    spark.createDataFrame(edges, "id long, src long, dst long, labelE string").write.parquet(f"{tmp_path}/graph_edges.parquet")
    if column:
        with pytest.raises(ValueError, match=column):
            load_graph(spark, str(tmp_path))
        assert load_graph(spark, str(tmp_path), required=False).vertices.count() == 2
    else:
        assert load_graph(spark, str(tmp_path)).edges.count() == 2


def test_validate_rejects_dangling_edges(spark, odd_dir):
    load_graph(spark, odd_dir)  # only looks for nulls
    with pytest.raises(ValueError, match="dangling"):
        load_graph(spark, odd_dir, validate=True)


def _vertex(id_, label, code=None, desc=None, elev=None, country=None, lat=None, lon=None):
    return (id_, label, label, code, None, desc, None, None, None, elev, country, None, lat, lon, None, None)


def test_report_job_on_a_small_graph(spark, tmp_path):
    # A made-up network: codes, names and coordinates are invented for the test.
    vertices = spark.createDataFrame(
        [
            _vertex(1, "airport", "SEA", "Hub", 100, "US", 47.0, -122.0),
            _vertex(2, "airport", "AAA", "A", 10, "US", -1.0, -1.0),
            _vertex(3, "airport", "BBB", "B", 20, "US", -2.0, -3.0),
            _vertex(4, "airport", "CCC", "C", None, "ZZ", 5.0, -5.0),
            _vertex(10, "country", "US", "Usland"),
            _vertex(11, "country", "ZZ", "Zedland"),
            _vertex(20, "continent", "NO", "North"),
        ],
        VERTEX_SCHEMA,
    )
    edges = spark.createDataFrame(
        [
            (100, 2, 1, "route", 70), (101, 3, 2, "route", 80), (102, 4, 1, "route", 90),
            (103, 10, 1, "contains", None), (104, 10, 2, "contains", None), (105, 10, 3, "contains", None),
            (106, 11, 4, "contains", None), (107, 20, 1, "contains", None), (108, 20, 2, "contains", None),
            (109, 20, 3, "contains", None), (110, 20, 4, "contains", None),
        ],
        EDGE_SCHEMA,
    )
    feed = str(tmp_path / "feed")
    write_graphml(spark, vertices, edges, feed)
    out = str(tmp_path / "reports")
    os.makedirs(out)
    written = app.run(spark, feed, ("b2", "b22", "b1"), out_dir=out, stamp="2026.05.06.07.08.09")
    read = {k: open(p, encoding="utf-8").read() for k, p in written.items()}
    assert read["b2"] == (
        "Countries elevations\n\nContinent \t Country \t CountryDescription \t Elevations\n"
        "North\tUS\tUsland\t[10, 20, 100]\nNorth\tZZ\tZedland\t[]\n"
    )
    assert read["b22"] == (
        "Countries elevations\n\nContinent \t Country \t CountryDescription \t ElevationsAvg\n"
        "North\tUS\tUsland\t43.333333333333336\nNorth\tZZ\tZedland\tnull\n"
    )
    assert read["b1"] == (
        "One step\n\nAirportCode \t Latitude \t Longitude \t Travel\n"
        "BBB\t-2.0\t-3.0\t[BBB, AAA, SEA]\n"
        "\nDirect\n\nAirportCode \t Latitude \t Longitude \t Travel\n"
        "AAA\t-1.0\t-1.0\t[AAA, SEA]\n"
    )
    assert sorted(os.listdir(out)) == sorted(
        [f"2026.05.06.07.08.09-{r}.txt" for r in ("b1", "b2", "b22")]
        + [f".2026.05.06.07.08.09-{r}.txt.crc" for r in ("b1", "b2", "b22")]
    )
