"""Route results kept current while edge rows arrive on a stream.

Edges arrive in any order; vertices are a static table.  Direct routes are a
stream-static join.  One-stop routes need both legs, and either may arrive
first, so they are a stream-stream join on the stop airport: each leg is
first narrowed by stream-static joins (the second leg to edges into the
destination airports, which are few and size-checked), and the join state
keeps every narrowed leg because no arrival bound exists.  Results go to a
Parquet file sink, whose commit log makes output exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerograph.functions.predicates import DEFAULT_DESTINATION, is_airport, is_route
from aerograph.operators.joins import broadcast_if_small
from aerograph.schema import EDGE_SCHEMA


def edge_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """Edge rows appended as Parquet files to ``folder`` (files matching
    ``file_glob``), as a streaming DataFrame."""
    return spark.readStream.schema(EDGE_SCHEMA).option("pathGlobFilter", file_glob).parquet(folder)


def _airports(vertices: DataFrame) -> DataFrame:
    return vertices.where(is_airport()).select("id", "code", "lat", "lon")


def direct_routes_stream(edges: DataFrame, vertices: DataFrame, dest: str = DEFAULT_DESTINATION) -> DataFrame:
    """Streaming direct connections into airports coded ``dest``: one row per
    arriving edge of any label from an airport to a different such airport."""
    ap = _airports(vertices)
    dests = broadcast_if_small(ap.where(F.col("code") == dest).select(F.col("id").alias("c_id"), F.col("code").alias("c_code")))
    origins = ap.select(F.col("id").alias("a_id"), "code", "lat", "lon")
    e = edges.select("src", "dst").join(dests, F.col("dst") == F.col("c_id"))
    j = e.join(origins, F.col("src") == F.col("a_id")).where(F.col("a_id") != F.col("c_id"))
    return j.select(
        F.col("code").alias("airportCode"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.col("c_code").alias("destAirportCode"),
    )


def one_stop_routes_stream(
    edges: Callable[[], DataFrame], vertices: DataFrame, dest: str = DEFAULT_DESTINATION
) -> DataFrame:
    """Streaming one-stop routes a -> b -> c into airports coded ``dest`` over
    ``route`` edges with pairwise different airport ids.  ``edges`` builds a
    fresh streaming DataFrame over the same source (one per leg)."""
    ap = _airports(vertices)
    dests = broadcast_if_small(ap.where(F.col("code") == dest).select(F.col("id").alias("c_id"), F.col("code").alias("c_code")))
    stops = ap.select(F.col("id").alias("b_id"), F.col("code").alias("b_code"))
    origins = ap.select(F.col("id").alias("a_id"), F.col("code").alias("a_code"), "lat", "lon")

    second = (
        edges()
        .where(is_route())
        .select(F.col("src").alias("s2"), F.col("dst").alias("d2"))
        .join(dests, F.col("d2") == F.col("c_id"))
        .join(stops, F.col("s2") == F.col("b_id"))
        .where(F.col("b_id") != F.col("c_id"))
        .select("b_id", "b_code", "c_id", "c_code")
    )
    first = (
        edges()
        .where(is_route())
        .select(F.col("src").alias("s1"), F.col("dst").alias("d1"))
        .join(origins, F.col("s1") == F.col("a_id"))
        .where(F.col("s1") != F.col("d1"))
        .select("a_id", "a_code", "lat", "lon", F.col("d1").alias("stop"))
    )
    j = first.join(second, (F.col("stop") == F.col("b_id")) & (F.col("a_id") != F.col("c_id")))
    return j.select(
        F.col("a_code").alias("airportCode"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.col("b_code").alias("stepAirportCode"),
        F.col("c_code").alias("destAirportCode"),
    )


def start_to_parquet(
    result: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append a streaming result to a Parquet table.  With ``available_now`` the
    query processes what has arrived and stops; restarting with the same
    checkpoint resumes after the last committed batch."""
    w = result.writeStream.format("parquet").outputMode("append").option("path", out_dir).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
