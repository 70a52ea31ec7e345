"""Runnable queries over a folder of typed graph tables.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``graph_vertices.parquet`` and ``graph_edges.parquet`` (and, for the feed
queries, the GraphML feed tables), and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.plans import containment, routes, structure
from aerograph.session import materialize, scratch_path
from aerograph.sources import reports
from aerograph.sources.tables import EDGE_TABLE, load_graph, table_path


# -- routes -----------------------------------------------------------------------


def direct_routes_southwest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.direct_routes(load_graph(spark, tables_dir), southwest_only=True)


def direct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.direct_routes(load_graph(spark, tables_dir))


def one_stop_routes_southwest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.one_stop_routes(load_graph(spark, tables_dir), southwest_only=True)


def one_stop_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.one_stop_routes(load_graph(spark, tables_dir))


def two_stop_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.two_stop_routes(load_graph(spark, tables_dir))


def _code_of(g, vertex_id: int) -> str | None:
    """The code of one vertex (a single scalar fetched to parameterise a plan)."""
    row = g.vertices.where(F.col("id") == vertex_id).select("code").first()
    return row["code"] if row else None


# Vertex whose code names the destination of the ``*_to_code`` examples.
EXAMPLE_DESTINATION_VERTEX = 101


def direct_routes_to_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = load_graph(spark, tables_dir)
    return routes.direct_routes(g, dest=_code_of(g, EXAMPLE_DESTINATION_VERTEX))


def one_stop_routes_to_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = load_graph(spark, tables_dir)
    return routes.one_stop_routes(g, dest=_code_of(g, EXAMPLE_DESTINATION_VERTEX))


def southwest_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.southwest_airports(load_graph(spark, tables_dir))


def itinerary_counts_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.itinerary_counts_by_origin(load_graph(spark, tables_dir))


def stopover_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.stopover_ranking(load_graph(spark, tables_dir))


def one_stop_only_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.one_stop_only_origins(load_graph(spark, tables_dir))


# -- containment ----------------------------------------------------------------------


def elevation_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return containment.elevation_lists(load_graph(spark, tables_dir))


def elevation_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return containment.elevation_averages(load_graph(spark, tables_dir))


def elevation_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return containment.elevation_rollup(load_graph(spark, tables_dir))


def orphan_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return containment.orphan_airports(load_graph(spark, tables_dir))


def multi_parent_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return containment.multi_parent_airports(load_graph(spark, tables_dir))


def country_code_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return containment.country_code_mismatch(load_graph(spark, tables_dir))


def empty_containers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return containment.empty_containers(load_graph(spark, tables_dir))


def continent_elevation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return containment.continent_elevation_summary(load_graph(spark, tables_dir))


# -- reports ----------------------------------------------------------------------
#
# Each writes its text file into ``out_dir`` (default: a fresh folder under the
# checkpoint directory) and returns the lines as rows.


def _report_place(spark: SparkSession, out_dir: str | None, stamp: str | None) -> tuple[str, str]:
    return out_dir or scratch_path(spark, "reports"), stamp or reports.report_stamp()


def _numbered_report(spark: SparkSession, lines: DataFrame, name: str, out_dir: str | None, stamp: str | None) -> DataFrame:
    out_dir, stamp = _report_place(spark, out_dir, stamp)
    lines = materialize(lines)
    reports.write_numbered_report(spark, lines, out_dir, f"{stamp}-{name}.txt")
    return lines


def elevation_list_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, stamp: str | None = None) -> DataFrame:
    """Write ``<stamp>-b2.txt``: sorted elevations by continent and country."""
    lines = reports.elevation_list_lines(spark, containment.elevation_lists(load_graph(spark, tables_dir)))
    return _numbered_report(spark, lines, "b2", out_dir, stamp)


def elevation_average_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, stamp: str | None = None) -> DataFrame:
    """Write ``<stamp>-b22.txt``: mean elevations by continent and country."""
    lines = reports.elevation_average_lines(spark, containment.elevation_averages(load_graph(spark, tables_dir)))
    return _numbered_report(spark, lines, "b22", out_dir, stamp)


def route_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, stamp: str | None = None, all_direct: bool = False
) -> DataFrame:
    """Write ``<stamp>-b1.txt``: south-western one-stop routes, then direct routes (from
    anywhere with ``all_direct``)."""
    g = load_graph(spark, tables_dir)
    out_dir, stamp = _report_place(spark, out_dir, stamp)
    direct = routes.direct_routes(g, southwest_only=not all_direct)
    lines = materialize(reports.route_report_lines(routes.one_stop_routes(g, southwest_only=True), direct))
    reports.write_route_report(spark, lines, out_dir, stamp)
    return lines


def route_report_all_direct(spark: SparkSession, tables_dir: str, out_dir: str | None = None, stamp: str | None = None) -> DataFrame:
    return route_report(spark, tables_dir, out_dir, stamp, all_direct=True)


# -- graph structure --------------------------------------------------------------


def _structure(name: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return getattr(structure, name)(load_graph(spark, tables_dir))

    run.__name__ = name
    run.__doc__ = getattr(structure, name).__doc__
    return run


airport_subgraph_edges = _structure("airport_subgraph_edges")
route_subgraph_vertices = _structure("route_subgraph_vertices")
match_one_hop = _structure("match_one_hop")
match_two_hop = _structure("match_two_hop")
match_converging = _structure("match_converging")
dangling_edges = _structure("dangling_edges")
graph_profile = _structure("graph_profile")
airport_route_degree = _structure("airport_route_degree")
top_inbound_airports = _structure("top_inbound_airports")
reciprocal_route_pairs = _structure("reciprocal_route_pairs")
parallel_route_groups = _structure("parallel_route_groups")
longest_routes_per_origin = _structure("longest_routes_per_origin")
routes_between_countries = _structure("routes_between_countries")
route_counts_by_continent_pair = _structure("route_counts_by_continent_pair")
duplicate_code_airports = _structure("duplicate_code_airports")
elevation_extremes_by_country = _structure("elevation_extremes_by_country")
airport_null_profile = _structure("airport_null_profile")


def typed_graph_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the violations of the graph tables to a fresh folder under the checkpoint
    directory, so they are on record before other queries run, and return them."""
    out = scratch_path(spark, "violations")
    structure.typed_graph_validation(load_graph(spark, tables_dir, required=False)).write.parquet(out)
    return spark.read.parquet(out)


# -- GraphML feed declarations ------------------------------------------------------


def graphml_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key declarations of each feed file checked against the fixed schemas,
    from the feed's ``graphml_files`` and ``graphml_keys`` tables."""
    from aerograph.sources import graphml
    from aerograph.sources.tables import read_table

    return graphml.key_audit(
        read_table(spark, tables_dir, "graphml_files"), read_table(spark, tables_dir, "graphml_keys")
    )


def graphml_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed tables as GraphML files to a fresh folder under the
    checkpoint directory, read them back with the feed reader and report, per
    written file, how many nodes and edges it holds."""
    from aerograph.sources import graphml
    from aerograph.sources.graphml_export import write_graphml

    g = load_graph(spark, tables_dir)
    out = scratch_path(spark, "graphml-export")
    write_graphml(spark, g.vertices, g.edges, out)
    feed = graphml.read_graphml(spark, out)
    n = feed.nodes.groupBy("file_name").agg(F.count(F.lit(1)).alias("nodes"))
    e = feed.edges.groupBy("file_name").agg(F.count(F.lit(1)).alias("edges"))
    return feed.deliveries.select("file_name").join(n, "file_name", "left").join(e, "file_name", "left").select(
        "file_name",
        F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes"),
        F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
    )


# -- graph algorithms ------------------------------------------------------------------

# Airport the reachability example starts from.
EXAMPLE_SOURCE_AIRPORT = 101


def reachable_from_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerograph.plans import algorithms

    return algorithms.reachable_from_airport(load_graph(spark, tables_dir), EXAMPLE_SOURCE_AIRPORT)


def reach_within_three_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerograph.plans import algorithms

    return algorithms.reach_within_stops(load_graph(spark, tables_dir), max_edges=3)


def reach_within_k_stops(spark: SparkSession, tables_dir: str, max_edges: int = 4) -> DataFrame:
    """Airports that reach SEA over at most ``max_edges`` routes, with the fewest needed."""
    from aerograph.plans import algorithms

    return algorithms.reach_within_stops(load_graph(spark, tables_dir), max_edges=max_edges)


def shortest_route_distance_to_sea(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerograph.plans import algorithms

    return algorithms.shortest_route_distance(load_graph(spark, tables_dir))


def route_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerograph.plans import algorithms

    return algorithms.route_components(load_graph(spark, tables_dir))


def airport_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerograph.plans import algorithms

    return algorithms.airport_pagerank(load_graph(spark, tables_dir))


def nearest_direct_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerograph.plans import algorithms

    return algorithms.nearest_direct_airport(load_graph(spark, tables_dir))


def airport_closure_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerograph.plans import algorithms

    return algorithms.airport_closure_impact(load_graph(spark, tables_dir))


def country_shortest_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerograph.plans import algorithms

    return algorithms.country_shortest_itineraries(load_graph(spark, tables_dir))


def route_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerograph.plans import alternatives

    return alternatives.route_alternatives(load_graph(spark, tables_dir))


def strong_route_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerograph.plans import algorithms

    return algorithms.strong_route_components(load_graph(spark, tables_dir))


def airport_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerograph.plans import algorithms

    return algorithms.airport_triangles(load_graph(spark, tables_dir))


# When the travellers of the earliest-arrival example set out.
EXAMPLE_START = datetime.datetime(2026, 6, 8, 6, tzinfo=datetime.timezone.utc)


def earliest_arrival_at_sea(spark: SparkSession, tables_dir: str, start: datetime.datetime = EXAMPLE_START) -> DataFrame:
    from aerograph.plans.flights import earliest_arrivals
    from aerograph.sources.tables import read_table

    return earliest_arrivals(load_graph(spark, tables_dir), read_table(spark, tables_dir, "flights"), start)


# -- estimates and audits -------------------------------------------------------------


def _estimates(name: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        from aerograph.plans import estimates

        return getattr(estimates, name)(load_graph(spark, tables_dir))

    run.__name__ = name
    return run


approx_distinct_origins = _estimates("approx_distinct_origins")
approx_elevation_median = _estimates("approx_elevation_median")
heavy_destinations = _estimates("heavy_destinations")
route_distance_audit = _estimates("route_distance_audit")


# -- streaming ------------------------------------------------------------------------------


def _stream_path(tables_dir: str, name: str) -> str:
    """A pattern that fits one table only.  A stream takes a folder of part files by its
    path, but a table in one file only by a pattern."""
    return table_path(tables_dir, name)[:-1] + "[t]"


def _run_stream(spark: SparkSession, result: DataFrame, purpose: str) -> DataFrame:
    from aerograph.streaming.routes import start_to_parquet

    root = scratch_path(spark, purpose)
    q = start_to_parquet(result, f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def streaming_direct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct routes into SEA from the edge table read as a stream (every row
    that has arrived), written to an exactly-once Parquet sink."""
    from aerograph.sources.tables import read_table
    from aerograph.streaming import routes as sroutes

    edges = sroutes.edge_stream(spark, _stream_path(tables_dir, EDGE_TABLE))
    result = sroutes.direct_routes_stream(edges, read_table(spark, tables_dir, "graph_vertices"))
    return _run_stream(spark, result, "stream-direct-routes")


def streaming_one_stop_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-stop routes into SEA from the edge table read as a stream, either
    leg arriving first."""
    from aerograph.sources.tables import read_table
    from aerograph.streaming import routes as sroutes

    result = sroutes.one_stop_routes_stream(
        lambda: sroutes.edge_stream(spark, _stream_path(tables_dir, EDGE_TABLE)),
        read_table(spark, tables_dir, "graph_vertices"),
    )
    return _run_stream(spark, result, "stream-one-stop-routes")


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late or out-of-order feed files, with the feed's delivery table read as a
    stream."""
    from aerograph.streaming.late_files import LateFileReport, manifest_stream

    root = scratch_path(spark, "late-files")
    job = LateFileReport(spark, f"{root}/state")
    q = job.start(manifest_stream(spark, _stream_path(tables_dir, "graphml_files")), f"{root}/checkpoint")
    q.awaitTermination()
    return job.report()


def streaming_daily_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of each export day, delivered in time and late, with the feed's delivery table
    read as a stream."""
    from aerograph.streaming.daily import DailyDeliveries
    from aerograph.streaming.late_files import manifest_stream

    root = scratch_path(spark, "daily-deliveries")
    job = DailyDeliveries(spark, f"{root}/state")
    job.start(manifest_stream(spark, _stream_path(tables_dir, "graphml_files")), f"{root}/checkpoint").awaitTermination()
    return job.days()


def streaming_flight_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-stop connections into SEA that can be flown, with the flights read as a stream.
    Flights reported too late go to a table of their own beside the result."""
    from aerograph.streaming import connections

    flights = lambda: connections.flight_stream(spark, _stream_path(tables_dir, "flights"))
    root = scratch_path(spark, "flight-connections")
    for query in connections.start(flights, load_graph(spark, tables_dir), root):
        query.awaitTermination()
    return spark.read.parquet(f"{root}/connections")


# -- learning --------------------------------------------------------------------------------


def elevation_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerograph.plans.learning import impute_elevations

    return impute_elevations(load_graph(spark, tables_dir))


def route_link_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerograph.plans.links import predict_routes

    return predict_routes(load_graph(spark, tables_dir))
