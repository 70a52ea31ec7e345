"""One-stop connections that can be flown, found while flights are reported.

Flights arrive in the order of their reports, each at most six hours after departure; later
ones are listed apart.  That bounds how old a flight can still arrive, which lets the join of
first and second flights forget each flight once no other can connect to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerograph.functions.predicates import DEFAULT_DESTINATION, is_airport
from aerograph.operators.graph import PropertyGraph
from aerograph.operators.joins import broadcast_if_small
from aerograph.plans.structure import airport_route_edges
from aerograph.streaming.routes import start_to_parquet

FLIGHT = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("departs_at", T.TimestampType()),
        T.StructField("arrives_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
REPORTED_WITHIN = "INTERVAL 6 HOURS"
SHORTEST_CHANGE, LONGEST_CHANGE = "INTERVAL 45 MINUTES", "INTERVAL 6 HOURS"
# a watermark drops rows at its own time too, and is cut to milliseconds
WATERMARK = "6 hours 1 second"


def flight_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(FLIGHT)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(folder)


def late_flights(flights: DataFrame) -> DataFrame:
    """Flights reported too long after departure to be connected."""
    return flights.where(f"received_at > departs_at + {REPORTED_WITHIN}")


def connections_stream(flights: Callable[[], DataFrame], g: PropertyGraph, dest: str = DEFAULT_DESTINATION) -> DataFrame:
    """Pairs of flights a -> b -> c into airports coded ``dest``, between three different
    airports, with 45 minutes to 6 hours to change.  ``flights`` builds a fresh stream over
    the same source for each of the two.  Repeated reports of a flight count once."""
    routes = airport_route_edges(g).where("src != dst").select(F.col("id").alias("route_id"), "src", "dst")
    airports = g.vertices.where(is_airport()).select("id", "code")
    targets = airports.where(F.col("code") == dest).toDF("dst", "destAirportCode")
    in_time = f"received_at BETWEEN departs_at AND departs_at + {REPORTED_WITHIN}"

    def flown(time: str, routes: DataFrame) -> DataFrame:
        valid = flights().where(in_time).where("arrives_at > departs_at")
        once = valid.withWatermark(time, WATERMARK).dropDuplicates(["flight_id", time])
        return once.join(routes, "route_id")

    into = routes.join(broadcast_if_small(targets), "dst").join(airports.toDF("src", "stepAirportCode"), "src")
    first = flown("arrives_at", routes.join(airports.toDF("src", "airportCode"), "src")).select(
        F.col("flight_id").alias("first_flight"), F.col("src").alias("a"), F.col("dst").alias("stop"), "airportCode", "departs_at", F.col("arrives_at").alias("landed")
    )
    second = flown("departs_at", into).select(
        F.col("flight_id").alias("second_flight"), F.col("src").alias("b"), F.col("dst").alias("c"), "stepAirportCode", "destAirportCode", F.col("departs_at").alias("leaves"), "arrives_at"
    )
    change = f"leaves BETWEEN landed + {SHORTEST_CHANGE} AND landed + {LONGEST_CHANGE}"
    return first.join(second, F.expr(f"stop = b AND a != c AND {change}")).select(
        "first_flight", "second_flight", "airportCode", "stepAirportCode", "destAirportCode", "departs_at", "arrives_at"
    )


def start(flights: Callable[[], DataFrame], g: PropertyGraph, root: str) -> list[StreamingQuery]:
    """Append connections and late flights to the tables ``connections`` and ``late`` under
    ``root``, resuming from the checkpoints there."""
    results = {"connections": connections_stream(flights, g), "late": late_flights(flights())}
    return [start_to_parquet(rows, f"{root}/{name}", f"{root}/checkpoints/{name}") for name, rows in results.items()]
