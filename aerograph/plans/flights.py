"""Journeys by flights with times."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerograph.functions.predicates import DEFAULT_DESTINATION, is_airport
from aerograph.operators.graph import PropertyGraph
from aerograph.plans.structure import airport_route_edges
from aerograph.session import materialize

#: Least minutes between landing and the next departure.
CHANGE_MINUTES = 45
MINUTE, HOUR = 60_000_000, 3_600_000_000


def timed_legs(g: PropertyGraph, flights: DataFrame) -> DataFrame:
    """``src, dst, departs, arrives`` (in microseconds) of the flights (route_id,
    departs_at, arrives_at) on routes between airports that land after they depart."""
    routes = airport_route_edges(g).select(F.col("id").alias("route_id"), "src", "dst")
    times = [F.unix_micros("departs_at").alias("departs"), F.unix_micros("arrives_at").alias("arrives")]
    return flights.where("arrives_at > departs_at").join(routes, "route_id").select("src", "dst", *times).distinct()


def best_onward(legs: DataFrame) -> DataFrame:
    """``legs`` with ``onward``: the earliest ``reached`` of all that leave where a leg
    lands, late enough to change.

    Departures and landings of an airport are put in order within each hour, and hours are
    summed up, so the flights of a hub are spread over its hours."""
    leaving = legs.select(F.col("src").alias("airport"), F.col("departs").alias("time"), "reached", F.lit(None).alias("leg"))
    landing = legs.select(F.col("dst").alias("airport"), (F.col("arrives") + CHANGE_MINUTES * MINUTE).alias("time"), F.lit(None).cast("long").alias("reached"), F.struct(*legs.columns).alias("leg"))
    events = leaving.unionByName(landing).withColumn("hour", F.floor(F.col("time") / HOUR))
    hours = events.groupBy("airport", "hour").agg(F.min("reached").alias("first"))
    later = F.min("first").over(Window.partitionBy("airport").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("airport", "hour", later.alias("later"))
    same_hour = F.min("reached").over(Window.partitionBy("airport", "hour").orderBy(F.desc("time")))
    found = events.withColumn("same_hour", same_hour).where("leg IS NOT NULL").join(hours, ["airport", "hour"])
    return found.select("leg.*", F.least("same_hour", "later").alias("onward"))


def earliest_arrivals(g: PropertyGraph, flights: DataFrame, start: datetime.datetime, dest: str = DEFAULT_DESTINATION) -> DataFrame:
    """For every airport but those coded ``dest``, the earliest time at which a traveller who
    sets out at ``start`` (with a time zone) or later can be in one of those, with any number
    of flights; airports without such a journey are left out.

    Each round lets journeys have one more flight, until no flight leads there earlier."""
    airports = g.vertices.where(is_airport()).select("id", "code")
    targets = airports.where(F.col("code") == dest).select(F.col("id").alias("dst"), F.lit(True).alias("there"))
    since = int(start.timestamp()) * 1_000_000 + start.microsecond
    legs = timed_legs(g, flights).where(F.col("departs") >= since).join(targets, "dst", "left")
    legs = materialize(legs.select("src", "dst", "departs", "arrives", F.when(F.col("there"), F.col("arrives")).alias("reached")))
    while True:
        earlier = F.least("reached", "onward")
        step = materialize(best_onward(legs).select("src", "dst", "departs", "arrives", earlier.alias("reached"), (~earlier.eqNullSafe(F.col("reached"))).alias("changed")))
        legs = step.drop("changed")
        if step.where("changed").isEmpty():
            break
    first = legs.where("reached IS NOT NULL").groupBy(F.col("src").alias("id")).agg(F.timestamp_micros(F.min("reached")).alias("arrives_at"))
    return first.join(airports.where(~F.col("code").eqNullSafe(F.lit(dest))), "id").select("id", "code", "arrives_at")
