"""GraphML export and ingestion: typed tables survive a round trip through
GraphML files unchanged, and ingestion rules hold on hand-written files."""

import datetime
import os

import pandas as pd
import pyarrow as pa
import pytest

from aerograph.schema import EDGE_SCHEMA, VERTEX_SCHEMA, conform
from aerograph.sources import graphml
from aerograph.sources.graphml_export import write_graphml
from aerograph.sources.tables import load_graph
from tests.helpers import assert_same_bag


def test_round_trip(spark, odd_dir, tmp_out):
    g = load_graph(spark, odd_dir)
    out = os.path.join(tmp_out, "export")
    files = write_graphml(spark, g.vertices, g.edges, out)
    assert files and all(f.endswith(".graphml") for f in files)
    feed = graphml.read_graphml(spark, out)
    v = graphml.vertex_table(feed)
    e = graphml.edge_table(feed)
    assert v.columns == g.vertices.columns
    assert e.columns == g.edges.columns
    assert_same_bag(v.collect(), g.vertices.collect())
    assert_same_bag(e.collect(), g.edges.collect())
    assert graphml.quarantine(feed).count() == 0


# Made-up GraphML for the test: opaque key ids, a default, a repeated key, a
# non-numeric id, a missing label, spaces around numbers and a later duplicate.
FILE_A = """<?xml version="1.0" encoding="UTF-8"?>
<graphml xmlns="http://graphml.graphdrawing.org/xmlns">
<key id="d0" for="node" attr.name="labelV" attr.type="string"/>
<key id="d1" for="node" attr.name="type" attr.type="string"/>
<key id="d2" for="node" attr.name="code" attr.type="string"/>
<key id="d3" for="node" attr.name="elev" attr.type="int"/>
<key id="d4" for="node" attr.name="runways" attr.type="int"><default>2</default></key>
<key id="d5" for="node" attr.name="note" attr.type="string"/>
<key id="e0" for="edge" attr.name="labelE" attr.type="string"/>
<key id="e1" for="edge" attr.name="dist" attr.type="int"/>
<graph id="G" edgedefault="directed">
<edge id="9" source=" 1" target="2"><data key="e0">route</data><data key="e1"> 70 </data></edge>
<node id=" 1"><data key="d0">airport</data><data key="d1">airport</data><data key="d2">X&amp;Y</data><data key="d2">XY </data><data key="d3"> 12 </data><data key="d5">ignored</data></node>
<node id="n7"><data key="d0">airport</data><data key="d1">airport</data></node>
<node id="3"><data key="d0">airport</data></node>
<node id="2"><data key="d0">airport</data><data key="d1">airport</data><data key="d3">n/a</data><data key="d4">4</data></node>
<edge id="e-1" source="1" target="2"><data key="e0">route</data></edge>
<edge id="10" source="1" target="2"></edge>
<node id="2"><data key="d0">airport</data><data key="d1">airport</data><data key="d3">5</data></node>
</graph>
</graphml>
"""


def test_ingestion_rules(spark, tmp_out):
    root = os.path.join(tmp_out, "feed")
    os.makedirs(root)
    with open(os.path.join(root, "a.graphml"), "w", encoding="utf-8") as fh:
        fh.write(FILE_A)
    feed = graphml.read_graphml(spark, root)
    v = {r["id"]: r for r in graphml.vertex_table(feed).collect()}
    assert sorted(v) == [1, 2]
    assert v[1]["code"] == "XY " and v[1]["elev"] == 12 and v[1]["runways"] == 2
    assert v[2]["elev"] == 5 and v[2]["runways"] == 2  # the later duplicate wins
    e = graphml.edge_table(feed).collect()
    assert [(r["id"], r["src"], r["dst"], r["labelE"], r["dist"]) for r in e] == [(9, 1, 2, "route", 70)]
    q = sorted((r["kind"], r["element_id"], r["reason"]) for r in graphml.quarantine(feed).collect())
    assert q == [
        ("edge", "10", "missing_label"),
        ("edge", "e-1", "bad_id"),
        ("node", "3", "missing_label"),
        ("node", "n7", "bad_id"),
    ]
    ledger = graphml.file_ledger(feed).collect()
    assert [(r["file_name"], r["nodes_read"], r["nodes_rejected"], r["edges_read"], r["edges_rejected"]) for r in ledger] == [
        ("a.graphml", 5, 2, 3, 2)
    ]


def test_declarations_are_dealt_out_once(spark):
    rows = [("a", "k1", "node", "code", "string", None), ("a", "k2", "node", "elev", "int", "5"), ("a", "k3", "edge", "dist", "int", None), ("b", "k1", "node", "icao", "string", None)]
    keys = spark.createDataFrame(rows, "file_name string, key_id string, key_for string, attr_name string, attr_type string, default_value string")
    found = graphml._file_keys(keys, "node")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r["file_name"]: (r["kmap"], r["dmap"]) for r in found.collect()} == {
        "a": ({"k1": "code", "k2": "elev"}, {"elev": "5"}),
        "b": ({"k1": "icao"}, {}),
    }


def large_file(nodes: int) -> str:
    """A made-up graph: all nodes, then all edges; later nodes replace earlier ones."""
    keys = "".join(
        f'<key id="{k}" for="{kind}" attr.name="{name}" attr.type="string"/>\n'
        for k, kind, name in [("a", "node", "labelV"), ("b", "node", "type"), ("c", "node", "code"), ("e", "edge", "labelE")]
    )
    node = lambda i: f'<node id="{i % 900}"><data key="a">airport</data><data key="b">a > b</data><data key="c">{i} </data></node>\n'
    edges = "".join(f'<edge id="{i}" source="{i}" target="1"><data key="e">route</data></edge>\n' for i in range(700))
    aside = '<!-- <node id="-1"/> --><node id="5000"/><node id="5001" name="x/>"></node>'
    return f"<graphml>\n{keys}<graph>\n{''.join(map(node, range(nodes)))}{aside}{edges}</graph>\n</graphml>\n"


@pytest.mark.parametrize("end", [60, 9000, -12])
def test_a_cut_file_fails(spark, tmp_out, end):
    path = os.path.join(tmp_out, "cut.graphml")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(large_file(100)[:end])
    with pytest.raises(Exception, match="cut short"):
        graphml.read_graphml(spark, path)


def test_blank_text_survives(spark, tmp_out):
    values = ["", " ", "  ", "\n\t", " a ", "]]>", "<data>&amp;", "\r\n", "é\u2028", None]
    v = spark.createDataFrame([(i, " ", "", c, c) for i, c in enumerate(values)], "id long, labelV string, type string, code string, desc string")
    v = conform(v, VERTEX_SCHEMA)
    e = conform(spark.createDataFrame([(1, 0, 1, "")], "id long, src long, dst long, labelE string"), EDGE_SCHEMA)
    write_graphml(spark, v, e, os.path.join(tmp_out, "blank"))
    feed = graphml.read_graphml(spark, os.path.join(tmp_out, "blank"))
    assert_same_bag(graphml.vertex_table(feed).collect(), v.collect())
    assert_same_bag(graphml.edge_table(feed).collect(), e.collect())
