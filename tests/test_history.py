"""Versions of a feed's graph, whatever the order in which its files land, and the merged file."""

import datetime
import os
import random

import pytest

from aerograph import app
from aerograph.schema import EDGE_SCHEMA, VERTEX_SCHEMA, conform
from aerograph.sources import graphml, history
from aerograph.sources.graphml_export import write_single_graphml
from tests.helpers import assert_same_bag, bag

DAYS = [datetime.datetime(2026, month, day, 12) for month, day in ((1, 5), (1, 31), (2, 1), (4, 30), (4, 30))]


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    """Made-up exports of a small graph that changes from file to file."""
    rng = random.Random(3)
    root = str(tmp_path_factory.mktemp("exports"))
    for n in range(len(DAYS)):
        places = [(i, "airport", rng.choice(["AA", "BB"]), None, rng.choice([None, 10, 20])) for i in range(10, 18) if rng.random() < 0.7]
        places += [(1, "continent", None, rng.choice(["North", "South"]), None), (2, "country", None, "A land", None), (3, "country", None, "", None)]
        inside = [(i * 10 + j, j, i, rng.choice(["contains", "contains", "left"])) for i in range(10, 18) for j in (1, 2, 3) if rng.random() < 0.5]
        v = conform(spark.createDataFrame([(*p, p[1]) for p in places], "id long, labelV string, country string, desc string, elev int, type string"), VERTEX_SCHEMA)
        e = conform(spark.createDataFrame(inside, "id long, src long, dst long, labelE string"), EDGE_SCHEMA)
        write_single_graphml(spark, v, e, root, f"{n}.graphml")
    return root


def feed(spark, root, order, upto=len(DAYS)):
    """The exports, delivered a day apart in ``order``."""
    rows = [(f"{n}.graphml", DAYS[n], datetime.datetime(2026, 6, 1 + at)) for at, n in enumerate(order) if n < upto]
    return graphml.read_graphml(spark, root, spark.createDataFrame(rows, "file_name string, exported_at timestamp, delivered_at timestamp"))


def test_history_doesn_t_depend_on_the_order_of_delivery(spark, exports):
    found = [bag(history.vertex_history(feed(spark, exports, order)).collect()) for order in ([0, 1, 2, 3, 4], [4, 2, 0, 3, 1])]
    assert found[0] == found[1] and sum(found[0].values()) > 20


def test_a_merged_file_gives_the_graph_of_all(spark, exports, tmp_out):
    parts = app.load_graphml_graph(spark, exports).graph
    for _ in range(2):  # the second replaces the first
        merged = app.merge_graphml(spark, exports, tmp_out, "all.graphml")
    assert [n for n in os.listdir(tmp_out) if not n.startswith(".")] == ["all.graphml"]
    assert_same_bag(app.elements_table(app.load_graphml_graph(spark, merged).graph).collect(), app.elements_table(parts).collect())
    with open(merged, encoding="utf-8") as fh:
        text = fh.read()
    with open(merged, "w", encoding="utf-8") as fh:
        fh.write(text[: len(text) // 2])
    os.remove(os.path.join(tmp_out, ".all.graphml.crc"))
    with pytest.raises(Exception, match="cut short"):
        app.load_graphml_graph(spark, merged)
