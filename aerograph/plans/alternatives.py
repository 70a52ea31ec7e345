"""All ways to a destination that are not much longer than the shortest one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.functions.predicates import DEFAULT_DESTINATION, is_airport
from aerograph.operators.graph import PropertyGraph
from aerograph.operators.iterative import shortest_paths_to
from aerograph.operators.joins import broadcast_if_small
from aerograph.plans.structure import airport_route_edges
from aerograph.session import materialize


def detours(legs: DataFrame, distances: DataFrame) -> DataFrame:
    """``legs`` (src, dst, dist) with ``detour``: by how much the shortest way on gets longer
    if it has to begin with that leg.  ``distances`` holds the shortest (id, total)."""
    here = distances.select(F.col("id").alias("src"), F.col("total").alias("from_here"))
    there = distances.select(F.col("id").alias("dst"), F.col("total").alias("from_there"))
    return legs.join(here, "src").join(there, "dst").select("src", "dst", "dist", (F.col("dist") + F.col("from_there") - F.col("from_here")).alias("detour"))


def route_alternatives(g: PropertyGraph, dest: str = DEFAULT_DESTINATION, percent: int = 10) -> DataFrame:
    """Every way from each airport to the first airport coded ``dest`` that it meets, if it
    visits no airport twice and is at most ``percent`` longer than the shortest.

    Returns ``itinerary`` (airport ids in flying order), ``legs`` and ``total_dist``.  Edges
    without a distance are not flown; of parallel ones the shortest counts.

    The detours of a way's legs add up to what it is longer than the shortest.  So a way is
    given up at the leg that uses up its allowance, and no others are carried along than
    those that can still arrive in time."""
    routes = airport_route_edges(g).where("src != dst AND dist IS NOT NULL")
    targets = g.vertices.where(is_airport() & (F.col("code") == dest)).select("id")
    legs = materialize(routes.groupBy("src", "dst").agg(F.min("dist").cast("long").alias("dist")))
    distances = materialize(shortest_paths_to(targets, legs.withColumnRenamed("dist", "w")).select("id", "total"))
    origins = distances.join(targets, "id", "left_anti")
    longest = origins.agg(F.max("total")).first()[0] or 0
    useful = detours(legs, distances).where(F.col("detour") * 100 <= longest * percent)
    useful = useful.join(targets.toDF("src"), "src", "left_anti")
    arrives = targets.select(F.col("id").alias("dst"), F.lit(True).alias("arrived"))
    useful = broadcast_if_small(materialize(useful.join(arrives, "dst", "left")))

    # ``allowance`` is counted in hundredths of the distance's unit
    ways = origins.select(F.col("id").alias("src"), F.array("id").alias("itinerary"), F.lit(0).cast("long").alias("total_dist"), (F.col("total") * percent).alias("allowance"))
    found = []
    while True:
        longer = ways.join(useful, "src").where("detour * 100 <= allowance AND NOT array_contains(itinerary, dst)")
        longer = materialize(longer.select(
            F.col("dst").alias("src"),
            F.concat("itinerary", F.array("dst")).alias("itinerary"),
            (F.col("total_dist") + F.col("dist")).alias("total_dist"),
            (F.col("allowance") - F.col("detour") * 100).alias("allowance"),
            "arrived",
        ))
        found.append(longer.where("arrived").select("itinerary", (F.size("itinerary") - 1).alias("legs"), "total_dist"))
        ways = longer.where("arrived IS NULL").drop("arrived")
        if ways.isEmpty():
            return reduce(DataFrame.unionByName, found)
