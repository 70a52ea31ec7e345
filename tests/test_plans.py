"""Physical plans: filters reach the Parquet scans, unused columns are pruned,
and no query plans a Cartesian product, a nested-loop join or Python
evaluation."""

import re

import pytest

from aerograph import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

# Queries whose plan is built without running iterative or streaming jobs.
LAZY = [
    "one_stop_routes_southwest", "one_stop_routes", "direct_routes_southwest", "direct_routes",
    "two_stop_routes", "southwest_airports", "itinerary_counts_by_origin", "stopover_ranking",
    "one_stop_only_origins", "elevation_lists", "elevation_averages", "elevation_list_report",
    "elevation_average_report", "route_report", "route_report_all_direct", "elevation_rollup",
    "orphan_airports", "multi_parent_airports", "country_code_mismatch", "empty_containers",
    "continent_elevation_summary", "airport_subgraph_edges", "route_subgraph_vertices",
    "match_one_hop", "match_two_hop", "match_converging", "dangling_edges", "graph_profile",
    "airport_route_degree", "top_inbound_airports", "reciprocal_route_pairs",
    "parallel_route_groups", "longest_routes_per_origin", "routes_between_countries",
    "route_counts_by_continent_pair", "duplicate_code_airports", "elevation_extremes_by_country",
    "airport_null_profile", "typed_graph_validation", "approx_distinct_origins",
    "approx_elevation_median", "route_distance_audit", "graphml_key_audit",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_forbidden_operators(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_route_search_pushdown_and_pruning(spark, sf0001):
    text = plan_text(jobs.one_stop_routes_southwest(spark, sf0001))
    pushed = " ".join(re.findall(r"PushedFilters: \[[^\]]*\]?", text))
    assert "EqualTo(code,SEA)" in pushed
    assert "EqualTo(labelE,route)" in pushed
    assert "EqualTo(labelV,airport)" in pushed
    assert "LessThan(lat,0.0)" in pushed
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    read = {c.split(":")[0] for s in schemas for c in s.split(",")}
    assert read <= {"id", "labelV", "code", "lat", "lon", "src", "dst", "labelE"}


def test_containment_broadcasts_small_sides_only(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.elevation_lists(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # continents and countries are broadcast after the size check; airports and
    # edges join by shuffle
    assert text.count("BroadcastExchange") == 2
    assert "SortMergeJoin" in text


def test_elevation_lists_are_built_from_a_histogram(spark, sf0001):
    text = optimized(jobs.elevation_lists(spark, sf0001))
    # the first aggregate groups by elevation as well, so no raw list is collected
    assert "collect_list" in text
    assert "array_repeat" in text


def test_distance_audit_looks_up_each_end_once(spark, sf0001):
    text = optimized(jobs.route_distance_audit(spark, sf0001))
    # the coordinates of an end also tell that it is an airport
    assert len(re.findall(r"\bJoin \w+", text)) == 2
