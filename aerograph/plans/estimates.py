"""Approximate and audit queries.  Quantiles use a mergeable sketch; counts use
exact partial aggregates, which combine map-side and are as cheap as a sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.functions.geo import haversine_miles
from aerograph.functions.predicates import is_airport, is_route
from aerograph.operators.graph import PropertyGraph
from aerograph.plans.structure import airport_route_edges

# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_origins(g: PropertyGraph) -> DataFrame:
    """Distinct origin airports per destination airport (self-loops excluded).

    Counted exactly, in two phases (distinct ``(src, dst)`` pairs hashed on both
    columns, then per-``dst`` partial counts), so a hub's origins are spread over
    many tasks.  A HyperLogLog
    sketch would not be cheaper here and miscounts small groups through
    register collisions."""
    e = airport_route_edges(g).where(F.col("src") != F.col("dst"))
    pairs = g.dealt_by_ends(e.select("src", "dst")).distinct()
    est = pairs.groupBy(F.col("dst").alias("id")).agg(F.count("src").cast("double").alias("origins_est"))
    codes = g.vertices.select("id", "code")
    return est.join(codes, "id").select("id", "code", "origins_est")


def approx_elevation_median(g: PropertyGraph) -> DataFrame:
    """Approximate median elevation (an actual member of the group) per own
    country code, with the exact group size."""
    a = g.vertices.where(is_airport() & F.col("country").isNotNull() & F.col("elev").isNotNull())
    return a.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("elev", 0.5, QUANTILE_ACCURACY).cast("int").alias("median_elev"),
    )


# Share of all route edges above which a destination counts as heavy; set
# between the must-report (1%) and must-not-report (0.5%) bounds.
HEAVY_SHARE = 0.0075


def heavy_destinations(g: PropertyGraph, share: float = HEAVY_SHARE) -> DataFrame:
    """Destinations receiving at least ``share`` of all route edges.  Counts per
    destination combine map-side, so the hub's edges never meet in one task;
    the total is one scalar aggregate."""
    e = airport_route_edges(g)
    counts = e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return counts.select("id", F.lit(None).cast("string").alias("code"), F.lit(0.0).alias("share_est")).limit(0)
    heavy = counts.where(F.col("n") >= F.lit(share * total)).select(
        "id", (F.col("n") / F.lit(float(total))).alias("share_est")
    )
    return heavy.join(g.vertices.select("id", "code"), "id").select("id", "code", "share_est")


# Allowed disagreement between stated and great-circle distance.
DIST_REL_TOLERANCE = 0.02
DIST_ABS_TOLERANCE = 1.0


def route_distance_audit(g: PropertyGraph) -> DataFrame:
    """Route edges between airports with known coordinates whose stated
    distance is missing or off the haversine distance by more than 2% + 1 mile."""
    e = g.edges.where(is_route()).select("id", "src", "dst", "dist")
    # finding the coordinates of both ends also tells that they are airports
    a = g.vertices.where(is_airport() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    s = a.select(F.col("id").alias("src"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    d = a.select(F.col("id").alias("dst"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    j = e.join(s, "src").join(d, "dst").withColumn(
        "gc_miles", haversine_miles(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    )
    bad = F.col("dist").isNull() | (
        F.abs(F.col("dist") - F.col("gc_miles")) > F.lit(DIST_REL_TOLERANCE) * F.col("gc_miles") + F.lit(DIST_ABS_TOLERANCE)
    )
    return j.where(bad).select("id", "src", "dst", "dist", "gc_miles")
