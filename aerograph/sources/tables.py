"""Typed graph tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.operators.graph import PropertyGraph
from aerograph.schema import EDGE_SCHEMA, VERTEX_SCHEMA, conform

VERTEX_TABLE = "graph_vertices"
EDGE_TABLE = "graph_edges"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def missing_values(table: DataFrame, schema: T.StructType) -> DataFrame:
    """``column`` of each row of ``table`` that lacks a value which ``schema`` requires.
    Parquet's statistics answer it for all row groups that are complete."""
    required = [f.name for f in schema.fields if not f.nullable]
    lacking = table.where(" OR ".join(f"{c} IS NULL" for c in required))
    return lacking.select(F.coalesce(*[F.when(F.col(c).isNull(), c) for c in required]).alias("column"))


def load_graph(spark: SparkSession, tables_dir: str, validate: bool = False, required: bool = True) -> PropertyGraph:
    """The typed graph stored as ``graph_vertices`` and ``graph_edges`` Parquet
    tables in ``tables_dir``.

    Columns are selected in schema order and cast to the schema's types (casts
    to the stored type vanish from the plan, so filters and column pruning still
    reach the scans).  The load fails on a null in a required column, unless
    ``required`` is false.  With ``validate`` it also fails on a repeated id or an
    edge whose endpoint is missing, which takes a pass over both tables."""
    g = PropertyGraph(
        conform(read_table(spark, tables_dir, VERTEX_TABLE), VERTEX_SCHEMA, check_required=False),
        conform(read_table(spark, tables_dir, EDGE_TABLE), EDGE_SCHEMA, check_required=False),
    )
    if validate:
        from aerograph.plans.structure import typed_graph_validation

        problems = typed_graph_validation(g).groupBy("check").count().collect()
        if problems:
            found = ", ".join(f"{r['check']}: {r['count']}" for r in problems)
            raise ValueError(f"graph tables in {tables_dir} are invalid ({found})")
    elif required:
        lacking = missing_values(g.vertices, VERTEX_SCHEMA).unionByName(missing_values(g.edges, EDGE_SCHEMA)).first()
        if lacking:
            raise ValueError(f"graph tables in {tables_dir} are invalid: required column {lacking['column']} has nulls")
    return g
