"""The load-query-report job: read a GraphML graph, run the elevation and route queries and
write their text reports beside the input.

    python -m aerograph <input path> [--reports b2,b22,b1,b1-all] [--out DIR]

The typed tables are checkpointed once (to the cluster's shared checkpoint
folder), so every report reads them without re-parsing the XML and a lost
executor recomputes from the checkpoint, not from the files.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.operators.graph import PropertyGraph
from aerograph.plans import containment, routes
from aerograph.session import ensure_checkpoint_dir, materialize, recommended_conf
from aerograph.sources import graphml, reports
from aerograph.sources.graphml_export import write_single_graphml

ELEVATION_REPORTS = ("b2", "b22")
ROUTE_REPORTS = ("b1", "b1-all")


@dataclass
class LoadedGraph:
    graph: PropertyGraph
    quarantine: DataFrame


def parent_of(path: str) -> str:
    p = path.rstrip("/")
    return p.rsplit("/", 1)[0] if "/" in p else "."


def load_graphml_graph(
    spark: SparkSession,
    input_path: str,
    manifest: DataFrame | None = None,
    tables_out: str | None = None,
) -> LoadedGraph:
    """Ingest GraphML into typed vertex and edge tables.  With ``tables_out``
    the vertex, edge and quarantine tables are written there as Parquet (and
    read back); otherwise the typed tables are checkpointed."""
    feed = graphml.read_graphml(spark, input_path, manifest=manifest)
    ensure_checkpoint_dir(spark)
    # Parse and type the files once; the three tables all derive from these.
    nodes = materialize(graphml.typed_nodes(feed))
    edges = materialize(graphml.typed_edges(feed))
    feed.release()
    v, e = graphml.latest_vertices(nodes), graphml.latest_edges(edges)
    q = graphml.rejected(nodes, edges)
    if tables_out:
        base = tables_out.rstrip("/")
        v.write.parquet(f"{base}/vertices")
        e.write.parquet(f"{base}/edges")
        q.write.parquet(f"{base}/quarantine")
        return LoadedGraph(
            PropertyGraph(spark.read.parquet(f"{base}/vertices"), spark.read.parquet(f"{base}/edges")),
            spark.read.parquet(f"{base}/quarantine"),
        )
    return LoadedGraph(PropertyGraph(materialize(v), materialize(e)), q)


def merge_graphml(spark: SparkSession, input_path: str, out_dir: str, file_name: str, manifest: DataFrame | None = None) -> str:
    """Merge all GraphML files under ``input_path`` into one file that alone gives the same
    graph, for jobs that take a single file; returns its path."""
    g = load_graphml_graph(spark, input_path, manifest).graph
    return write_single_graphml(spark, g.vertices, g.edges, out_dir, file_name)


def elements_table(g: PropertyGraph) -> DataFrame:
    """Vertices and edges as one table: ``kind`` is ``node`` or ``edge``, and columns that a
    kind doesn't have are null."""
    nodes = g.vertices.select(F.lit("node").alias("kind"), "*")
    return nodes.unionByName(g.edges.select(F.lit("edge").alias("kind"), "*"), allowMissingColumns=True)


def elevation_report_lines(spark: SparkSession, g: PropertyGraph) -> DataFrame:
    """``(report, line_no, line)`` for both elevation reports, computed from one
    checkpointed per-group histogram."""
    hist = materialize(containment.elevation_histogram(g))
    b2 = reports.elevation_list_lines(spark, containment.lists_from_histogram(hist))
    b22 = reports.elevation_average_lines(spark, containment.averages_from_histogram(hist))
    return b2.select(F.lit("b2").alias("report"), "line_no", "line").unionByName(
        b22.select(F.lit("b22").alias("report"), "line_no", "line")
    )


def route_report_data(g: PropertyGraph, all_direct: bool = False) -> DataFrame:
    """``(section, line)``: south-western one-stop routes into SEA, then direct
    routes into SEA (south-western only unless ``all_direct``)."""
    return reports.route_report_lines(
        routes.one_stop_routes(g, southwest_only=True),
        routes.direct_routes(g, southwest_only=not all_direct),
    )


def write_elevation_reports(spark: SparkSession, lines: DataFrame, which: tuple[str, ...], out_dir: str, stamp: str) -> dict[str, str]:
    """Write those of ``which`` from the lines of both elevation reports."""
    return {
        r: reports.write_numbered_report(spark, lines.where(F.col("report") == r), out_dir, f"{stamp}-{r}.txt")
        for r in ELEVATION_REPORTS
        if r in which
    }


def run(
    spark: SparkSession,
    input_path: str,
    which: tuple[str, ...] = ELEVATION_REPORTS,
    out_dir: str | None = None,
    stamp: str | None = None,
    manifest: DataFrame | None = None,
) -> dict[str, str]:
    """Load ``input_path`` and write the chosen reports into ``out_dir`` (default:
    beside the input), all sharing one time stamp.  Returns report -> path."""
    unknown = set(which) - {*ELEVATION_REPORTS, *ROUTE_REPORTS}
    if unknown:
        raise ValueError(f"unknown reports: {', '.join(sorted(unknown))}")
    if set(ROUTE_REPORTS) <= set(which):
        raise ValueError("b1 and b1-all are written to the same file; choose one")
    out_dir = out_dir or parent_of(input_path)
    stamp = stamp or reports.report_stamp()
    g = load_graphml_graph(spark, input_path, manifest).graph
    written: dict[str, str] = {}
    if any(r in which for r in ELEVATION_REPORTS):
        lines = materialize(elevation_report_lines(spark, g))
        written.update(write_elevation_reports(spark, lines, which, out_dir, stamp))
    for r in ROUTE_REPORTS:
        if r in which:
            data = route_report_data(g, all_direct=(r == "b1-all"))
            written[r] = reports.write_route_report(spark, data, out_dir, stamp)
    return written


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("input", help="GraphML file or folder of GraphML files")
    ap.add_argument("--reports", default=",".join(ELEVATION_REPORTS))
    ap.add_argument("--out", default=None, help="output folder (default: beside the input)")
    ap.add_argument(
        "--checkpoint-dir",
        default=None,
        help="shared checkpoint folder, used only when spark.checkpoint.dir is not set",
    )
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("aerograph-reports").config(map=recommended_conf()).getOrCreate()
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None) and args.checkpoint_dir:
        sc.setCheckpointDir(args.checkpoint_dir)
    for name, path in run(spark, args.input, tuple(args.reports.split(",")), args.out).items():
        print(f"{name}\t{path}")
