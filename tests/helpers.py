"""Comparison helpers: bags of rows, with floats compared to a relative tolerance."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb


GRAPH_TABLES = (
    "graph_vertices",
    "graph_edges",
    "graphml_files",
    "graphml_keys",
    "graphml_nodes",
    "graphml_edges",
    "flights",
)


def duck_query(tables_dir: str, sql: str, tables=GRAPH_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(spark_rows, duck_rows):
    a, b = bag(spark_rows), bag(duck_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"bags differ: spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
            f"only in spark {only_a}; only in duckdb {only_b}"
        )
