"""Write typed vertex and edge tables as GraphML files.

Every partition of the vertex and edge tables becomes one complete GraphML
document (declarations, then its elements), written in parallel by Spark's text
writer without a shuffle.  The feed reader reads the folder back as one graph:
edges may name nodes held in other files.  Keys are named after the properties
and typed by the fixed schemas; null values are simply omitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.functions.xml import attribute, escape_text
from aerograph.schema import EDGE_PROPERTIES, VERTEX_PROPERTIES
from aerograph.sources.reports import write_text_file

_TYPE_NAMES = {T.StringType(): "string", T.IntegerType(): "int", T.DoubleType(): "double"}


def key_declarations() -> list[str]:
    keys = [
        f'<key id="{p}" for="node" attr.name="{p}" attr.type="{_TYPE_NAMES[t]}"/>'
        for p, t in VERTEX_PROPERTIES
    ]
    keys += [
        f'<key id="{p}" for="edge" attr.name="{p}" attr.type="{_TYPE_NAMES[t]}"/>'
        for p, t in EDGE_PROPERTIES
    ]
    return keys


def _data_elements(props: list[tuple[str, T.DataType]]):
    parts = [
        F.when(
            F.col(p).isNotNull(),
            F.concat(F.lit(f'<data key="{p}">'), escape_text(F.col(p).cast("string")), F.lit("</data>")),
        ).otherwise(F.lit(""))
        for p, _ in props
    ]
    return F.concat(*parts)


def node_lines(vertices: DataFrame) -> DataFrame:
    return vertices.select(
        F.concat(
            F.lit("<node"),
            attribute("id", F.col("id").cast("string")),
            F.lit(">"),
            _data_elements(VERTEX_PROPERTIES),
            F.lit("</node>"),
        ).alias("line")
    )


def edge_lines(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.concat(
            F.lit("<edge"),
            attribute("id", F.col("id").cast("string")),
            attribute("source", F.col("src").cast("string")),
            attribute("target", F.col("dst").cast("string")),
            F.lit(">"),
            _data_elements(EDGE_PROPERTIES),
            F.lit("</edge>"),
        ).alias("line")
    )


def _documents(head: list[str], tail: list[str]):
    def wrap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"line": head})
        for b in batches:
            yield b
        yield pd.DataFrame({"line": tail})

    return wrap


HEAD = [
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<graphml xmlns="http://graphml.graphdrawing.org/xmlns">',
    *key_declarations(),
    '<graph id="G" edgedefault="directed">',
]
TAIL = ["</graph>", "</graphml>"]


def write_single_graphml(spark: SparkSession, vertices: DataFrame, edges: DataFrame, out_dir: str, file_name: str) -> str:
    """Write ``vertices`` and then ``edges`` as one GraphML file, replacing an earlier one
    when it is complete; returns its path.  One task writes it, sorting on disk."""
    frame = spark.createDataFrame([(0, "\n".join(HEAD)), (3, "\n".join(TAIL))], "part int, line string")
    nodes = node_lines(vertices).select(F.lit(1).alias("part"), "line")
    lines = frame.unionByName(nodes).unionByName(edge_lines(edges).select(F.lit(2).alias("part"), "line"))
    return write_text_file(spark, lines, ["part"], out_dir, file_name)


def write_graphml(spark: SparkSession, vertices: DataFrame, edges: DataFrame, out_dir: str) -> list[str]:
    """Write ``vertices`` and ``edges`` under ``out_dir`` (which must not exist)
    as ``part-*.graphml`` files; returns the written file paths."""
    lines = node_lines(vertices).unionByName(edge_lines(edges))
    docs = lines.mapInPandas(_documents(HEAD, TAIL), "line string")
    docs.write.mode("error").text(out_dir)

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(conf)
    written = []
    for status in fs.listStatus(root):
        p = status.getPath()
        name = p.getName()
        if name.startswith("part-") and name.endswith(".txt"):
            dest = jvm.org.apache.hadoop.fs.Path(root, name[: -len(".txt")] + ".graphml")
            fs.rename(p, dest)
            written.append(dest.toString())
    return sorted(written)
