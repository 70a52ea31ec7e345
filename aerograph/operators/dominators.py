"""Dominators: the vertices that every path from a set of roots to a vertex passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.session import materialize


def dominators(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, doms``: for every vertex that can be reached from ``roots`` (id) along
    ``edges`` (src, dst), the other vertices without which it could not.

    A root has none, since it is reached by itself.  The search begins with the vertices on
    one shortest path, which include all dominators, and strikes out those that another
    path avoids: a dominator of a vertex must be, or dominate, each of its predecessors.
    Only vertices whose list became shorter are looked at again.  A list is at most as long
    as the shortest path.
    """
    pairs = materialize(edges.where("src != dst").select("src", "dst").distinct())
    with_itself = F.array_append("doms", F.col("id"))
    frontier = materialize(roots.select("id").distinct().withColumn("doms", F.array().cast("array<long>")))
    levels = []
    while not frontier.isEmpty():
        levels.append(frontier)
        step = frontier.select(F.col("id").alias("src"), with_itself.alias("doms")).join(pairs, "src")
        step = step.groupBy(F.col("dst").alias("id")).agg(F.min(F.struct(F.size("doms"), "doms")).getField("doms").alias("doms"))
        seen = reduce(DataFrame.unionByName, levels).select("id")
        frontier = materialize(step.join(seen, "id", "left_anti"))
    if not levels:
        return frontier
    found = changed = materialize(reduce(DataFrame.unionByName, levels))
    while not changed.isEmpty():
        open_lists = found.where(F.size("doms") > 0).select(F.col("id").alias("dst"), F.col("doms").alias("listed"))
        avoided = F.explode(F.array_except("listed", "doms")).alias("gone")
        struck = (
            changed.select(F.col("id").alias("src"), with_itself.alias("doms"))
            .join(pairs, "src")
            .join(open_lists, "dst")
            .select(F.col("dst").alias("id"), avoided)
            .groupBy("id")
            .agg(F.collect_set("gone").alias("gone"))
        )
        changed = materialize(found.join(struck, "id").select("id", F.array_except("doms", "gone").alias("doms")))
        found = materialize(found.join(changed, "id", "left_anti").unionByName(changed))
    return found
