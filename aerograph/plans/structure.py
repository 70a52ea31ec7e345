"""Structural queries: subgraphs, raw pattern matches, degrees, label profiles,
route statistics and integrity checks of the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerograph.functions.predicates import has_label, is_airport, is_contains, is_route
from aerograph.operators.graph import PropertyGraph
from aerograph.operators.joins import broadcast_if_small


def airport_route_edges(g: PropertyGraph, route_only: bool = True) -> DataFrame:
    """Edges (all columns) between two airport vertices; with ``route_only``
    just those labelled exactly 'route'."""
    sub = g.filter_vertices(is_airport())
    return sub.edges.where(is_route()) if route_only else sub.edges


def airport_subgraph_edges(g: PropertyGraph) -> DataFrame:
    """Vertex-induced subgraph on airports: edges of any label with both ends
    airports, columns unchanged."""
    return g.filter_vertices(is_airport()).edges.select("id", "src", "dst", "labelE", "dist")


def route_subgraph_vertices(g: PropertyGraph) -> DataFrame:
    """Edge subgraph on 'route' edges with every vertex kept, as route out- and
    in-degrees per vertex (edges with a missing endpoint are not counted)."""
    ids = g.vertices.select(F.col("id").alias("vid"))
    e = g.filter_edges(is_route()).edges
    e = e.join(ids, e["src"] == ids["vid"], "left_semi").join(ids, e["dst"] == ids["vid"], "left_semi")
    out_deg = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_routes"))
    in_deg = e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_routes"))
    return (
        g.vertices.select("id", "labelV")
        .join(out_deg, "id", "left")
        .join(in_deg, "id", "left")
        .select(
            "id",
            "labelV",
            F.coalesce("out_routes", F.lit(0)).cast("bigint").alias("out_routes"),
            F.coalesce("in_routes", F.lit(0)).cast("bigint").alias("in_routes"),
        )
    )


def match_one_hop(g: PropertyGraph) -> DataFrame:
    """``(a)-[e]->(b)`` over the whole graph, flattened."""
    m = g.match([("a", "e", "b")], vertex_columns=["id", "labelV", "code"], edge_columns=["id", "labelE"])
    return m.select(
        F.col("e.id").alias("e_id"),
        F.col("a.id").alias("a_id"),
        F.col("a.labelV").alias("a_label"),
        F.col("a.code").alias("a_code"),
        F.col("b.id").alias("b_id"),
        F.col("b.labelV").alias("b_label"),
        F.col("b.code").alias("b_code"),
        F.col("e.labelE").alias("labelE"),
    )


def match_two_hop(g: PropertyGraph) -> DataFrame:
    """``(a)-[e]->(b); (b)-[e2]->(c)`` over route edges between airports, with
    no distinctness condition."""
    m = g.match(
        [("a", "e", "b"), ("b", "e2", "c")],
        vertex_where={n: is_airport() for n in "abc"},
        edge_where={"e": is_route(), "e2": is_route()},
        vertex_columns=["id"],
        edge_columns=["id"],
        spread_hubs=True,
    )
    return m.select(
        F.col("e.id").alias("e_id"),
        F.col("e2.id").alias("e2_id"),
        F.col("a.id").alias("a_id"),
        F.col("b.id").alias("b_id"),
        F.col("c.id").alias("c_id"),
    )


def match_converging(g: PropertyGraph) -> DataFrame:
    """``(c)-[e1]->(a); (p)-[e2]->(a)`` over contains edges whose ends exist,
    every ordered pair including e1 = e2."""
    m = g.filter_edges(is_contains()).match(
        [("c", "e1", "a"), ("p", "e2", "a")], vertex_columns=["id"], edge_columns=["id"]
    )
    return m.select(
        F.col("e1.id").alias("e1_id"),
        F.col("e2.id").alias("e2_id"),
        F.col("c.id").alias("c_id"),
        F.col("p.id").alias("p_id"),
        F.col("a.id").alias("a_id"),
    )


def dangling_edges(g: PropertyGraph) -> DataFrame:
    """Edges whose src or dst names no vertex, flagging the missing end(s)."""
    ids = g.vertices.select(F.col("id").alias("vid"), F.lit(True).alias("hit"))
    s = ids.withColumnRenamed("vid", "src").withColumnRenamed("hit", "src_ok")
    d = ids.withColumnRenamed("vid", "dst").withColumnRenamed("hit", "dst_ok")
    e = g.edges.select("id", "src", "dst", "labelE").join(s, "src", "left").join(d, "dst", "left")
    return e.where(F.col("src_ok").isNull() | F.col("dst_ok").isNull()).select(
        "id",
        "src",
        "dst",
        "labelE",
        F.col("src_ok").isNull().alias("missing_src"),
        F.col("dst_ok").isNull().alias("missing_dst"),
    )


def graph_profile(g: PropertyGraph) -> DataFrame:
    """Row counts per vertex label and per edge label (labels compare exactly)."""
    v = g.vertices.groupBy(F.col("labelV").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    e = g.edges.groupBy(F.col("labelE").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return v.select(F.lit("vertex").alias("kind"), "label", "n").unionByName(
        e.select(F.lit("edge").alias("kind"), "label", "n")
    )


def airport_route_degree(g: PropertyGraph) -> DataFrame:
    """Route edge counts and distinct other-airport neighbours, out and in,
    for every airport (zeros included)."""
    e = g.dealt_by_ends(airport_route_edges(g).select("src", "dst"))
    pairs = e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    other = F.col("src") != F.col("dst")
    out_deg = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("n").alias("out_routes"), F.count(F.when(other, 1)).alias("out_airports")
    )
    in_deg = pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("n").alias("in_routes"), F.count(F.when(other, 1)).alias("in_airports")
    )
    zero = F.lit(0).cast("bigint")
    return (
        g.vertices.where(is_airport())
        .select("id", "code")
        .join(out_deg, "id", "left")
        .join(in_deg, "id", "left")
        .select(
            "id",
            "code",
            F.coalesce(F.col("out_routes").cast("bigint"), zero).alias("out_routes"),
            F.coalesce(F.col("in_routes").cast("bigint"), zero).alias("in_routes"),
            F.coalesce("out_airports", zero).alias("out_airports"),
            F.coalesce("in_airports", zero).alias("in_airports"),
        )
    )


def top_inbound_airports(g: PropertyGraph, top: int = 10) -> DataFrame:
    """Airports by inbound route edges (self-loops excluded), dense-ranked; all
    airports ranked ``top`` or better, so ties may give more rows."""
    e = airport_route_edges(g).where(F.col("src") != F.col("dst"))
    counts = e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_routes"))
    # Rank the few distinct counts that can reach the top, then join them back:
    # no window ever sees the airports themselves.
    best = counts.select("in_routes").distinct().orderBy(F.desc("in_routes")).limit(top)
    ranks = best.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("in_routes"))).cast("int"))
    ranked = counts.join(F.broadcast(ranks), "in_routes")
    codes = g.vertices.select("id", "code")
    return ranked.where(F.col("rank") <= top).join(codes, "id").select("id", "code", "in_routes", "rank")


def reciprocal_route_pairs(g: PropertyGraph) -> DataFrame:
    """Unordered airport pairs x < y with route edges in both directions."""
    e = airport_route_edges(g).where(F.col("src") != F.col("dst"))
    x = F.least("src", "dst")
    y = F.greatest("src", "dst")
    agg = e.groupBy(x.alias("x_id"), y.alias("y_id")).agg(
        F.count(F.when(F.col("src") < F.col("dst"), 1)).alias("forward"),
        F.count(F.when(F.col("src") > F.col("dst"), 1)).alias("backward"),
    )
    both = agg.where((F.col("forward") > 0) & (F.col("backward") > 0))
    codes = g.vertices.select("id", "code")
    return (
        both.join(codes.withColumnRenamed("id", "x_id").withColumnRenamed("code", "x_code"), "x_id")
        .join(codes.withColumnRenamed("id", "y_id").withColumnRenamed("code", "y_code"), "y_id")
        .select("x_id", "x_code", "y_id", "y_code", "forward", "backward")
    )


def parallel_route_groups(g: PropertyGraph) -> DataFrame:
    """Ordered airport pairs (self-loops included) with two or more route edges."""
    e = g.dealt_by_ends(airport_route_edges(g).select("src", "dst", "dist"))
    return (
        e.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("edges"), F.min("dist").alias("min_dist"), F.max("dist").alias("max_dist"))
        .where(F.col("edges") >= 2)
    )


def longest_routes_per_origin(g: PropertyGraph, top: int = 3) -> DataFrame:
    """Each airport's outbound routes (to another airport, known distance) with
    dense rank by distance at most ``top``; ties all kept."""
    e = airport_route_edges(g).where((F.col("src") != F.col("dst")) & F.col("dist").isNotNull())
    # Rank distinct (origin, distance) values, not edges: a hub's window then
    # holds at most one row per distinct distance, however many edges it has.
    dists = e.select("src", "dist").distinct()
    w = Window.partitionBy("src").orderBy(F.desc("dist"))
    best = dists.withColumn("rank", F.dense_rank().over(w).cast("int")).where(F.col("rank") <= top)
    ranked = e.join(best, ["src", "dist"])
    codes = g.vertices.select(F.col("id").alias("dst"), F.col("code").alias("dest_code"))
    return ranked.join(codes, "dst").select(
        F.col("src").alias("origin_id"),
        F.col("id").alias("edge_id"),
        F.col("dst").alias("dest_id"),
        "dest_code",
        "dist",
        "rank",
    )


def routes_between_countries(g: PropertyGraph) -> DataFrame:
    """Route edges between different airports grouped by the airports' own
    country codes (null is its own group)."""
    e = airport_route_edges(g).where(F.col("src") != F.col("dst"))
    a = g.vertices.where(is_airport())
    src_c = a.select(F.col("id").alias("src"), F.col("country").alias("origin_country"))
    dst_c = a.select(F.col("id").alias("dst"), F.col("country").alias("dest_country"))
    pairs = g.dealt_by_ends(e.select("src", "dst", "dist")).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dist").alias("ds"), F.count("dist").alias("dn")
    )
    j = pairs.join(src_c, "src").join(dst_c, "dst")
    agg = j.groupBy("origin_country", "dest_country").agg(
        F.sum("n").alias("routes"),
        F.count(F.lit(1)).alias("airport_pairs"),
        F.sum("ds").alias("ds"),
        F.sum("dn").alias("dn"),
    )
    return agg.select(
        "origin_country",
        "dest_country",
        F.col("routes").cast("bigint").alias("routes"),
        "airport_pairs",
        F.when(F.col("dn") > 0, F.col("ds").cast("double") / F.col("dn")).alias("avg_dist"),
    )


def route_counts_by_continent_pair(g: PropertyGraph) -> DataFrame:
    """Route edges (self-loops included) counted once per (origin continent,
    destination continent) pair of their airports, with distance sums."""
    e = g.dealt_by_ends(airport_route_edges(g).select("src", "dst", "dist"))
    pairs = e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"), F.sum("dist").alias("ds"))
    conts = g.vertices.where(has_label("continent")).select(F.col("id").alias("cid"), F.col("desc").alias("cname"))
    conts = broadcast_if_small(conts)
    member = (
        g.edges.where(is_contains())
        .select(F.col("src").alias("cid"), F.col("dst").alias("aid"))
        .join(conts, "cid")
        .select("aid", "cid", "cname")
        .distinct()
    )
    so = member.select(F.col("aid").alias("src"), F.col("cname").alias("origin_continent"))
    do = member.select(F.col("aid").alias("dst"), F.col("cname").alias("dest_continent"))
    j = pairs.join(so, "src").join(do, "dst")
    return j.groupBy("origin_continent", "dest_continent").agg(
        F.sum("n").cast("bigint").alias("routes"), F.sum("ds").cast("bigint").alias("dist_sum")
    )


def duplicate_code_airports(g: PropertyGraph) -> DataFrame:
    """Codes (compared exactly, nulls ignored) held by two or more airports."""
    a = g.vertices.where(is_airport() & F.col("code").isNotNull())
    return (
        a.groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("airports"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.countDistinct("country").alias("countries"),
        )
        .where(F.col("airports") >= 2)
    )


def elevation_extremes_by_country(g: PropertyGraph) -> DataFrame:
    """Highest and lowest airports per own country code; ties all appear."""
    a = g.vertices.where(is_airport() & F.col("country").isNotNull() & F.col("elev").isNotNull()).select(
        "id", "code", "country", "elev"
    )
    ext = a.groupBy("country").agg(F.max("elev").alias("hi"), F.min("elev").alias("lo"))
    # one row per country: broadcast it so a country holding most airports is
    # never a hot shuffle key
    j = a.join(broadcast_if_small(ext), "country")
    hi = j.where(F.col("elev") == F.col("hi")).select("country", F.lit("highest").alias("side"), "id", "code", "elev")
    lo = j.where(F.col("elev") == F.col("lo")).select("country", F.lit("lowest").alias("side"), "id", "code", "elev")
    return hi.unionByName(lo)


AIRPORT_PROPERTIES = [
    "code", "icao", "desc", "region", "runways", "longest", "elev",
    "country", "city", "lat", "lon", "author", "date",
]


def airport_null_profile(g: PropertyGraph) -> DataFrame:
    """Null count per airport property in one pass (a single aggregate row
    unpivoted into one row per property)."""
    a = g.vertices.where(is_airport())
    aggs = [F.count(F.lit(1)).alias("airports")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}") for c in AIRPORT_PROPERTIES
    ]
    one = a.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("property"), F.col(f"n_{c}").alias("nulls")) for c in AIRPORT_PROPERTIES])
    )
    return one.select("airports", stacked.alias("p")).select("p.property", "airports", "p.nulls")


def typed_graph_validation(g: PropertyGraph) -> DataFrame:
    """Violations of the typed tables' invariants, one row each: required
    nulls, repeated ids and edges whose endpoints are missing."""
    v, e = g.vertices, g.edges
    vnull = v.where(F.col("id").isNull() | F.col("labelV").isNull() | F.col("type").isNull()).select(
        F.lit("vertex_required_null").alias("check"), F.col("id").alias("subject")
    )
    vrep = (
        v.where(F.col("id").isNotNull()).groupBy("id").count().where(F.col("count") > 1)
        .select(F.lit("vertex_id_repeated").alias("check"), F.col("id").alias("subject"))
    )
    enull = e.where(
        F.col("id").isNull() | F.col("src").isNull() | F.col("dst").isNull() | F.col("labelE").isNull()
    ).select(F.lit("edge_required_null").alias("check"), F.col("id").alias("subject"))
    erep = (
        e.where(F.col("id").isNotNull()).groupBy("id").count().where(F.col("count") > 1)
        .select(F.lit("edge_id_repeated").alias("check"), F.col("id").alias("subject"))
    )
    d = dangling_edges(g)
    dsrc = d.where("missing_src").select(F.lit("dangling_src").alias("check"), F.col("id").alias("subject"))
    ddst = d.where("missing_dst").select(F.lit("dangling_dst").alias("check"), F.col("id").alias("subject"))
    return vnull.unionByName(vrep).unionByName(enull).unionByName(erep).unionByName(dsrc).unionByName(ddst)
