"""Iterative graph algorithms as loops of DataFrame jobs.

The driver only steers the loop: each round is a distributed join and
aggregate, and the driver reads one scalar per round (is the frontier empty,
how much did ranks move).  Every round's result is checkpointed to the shared
checkpoint folder, which cuts lineage, so a lost executor recomputes one round
rather than the whole history.  Edge inputs are reduced to distinct
``(src, dst)`` pairs first, so parallel edges never multiply the work.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aerograph.session import ensure_checkpoint_dir, materialize, scoped_conf


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage."""
    return materialize(df)


def _cut_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``_cut`` that also returns the row count, observed while the checkpoint
    is written (no extra job)."""
    obs = Observation(f"rows-{uuid.uuid4().hex}")
    out = _cut(df.observe(obs, F.count(F.lit(1)).alias("n")))
    return out, obs.get["n"]


def bfs_levels(
    sources: DataFrame,
    edges: DataFrame,
    max_hops: int | None = None,
) -> DataFrame:
    """Fewest hops from any of ``sources`` (column ``id``) along ``edges``
    (``src`` -> ``dst``) to every reachable vertex: ``(id, hops)``, with the
    sources at hop 0.  Stops when the frontier is empty or at ``max_hops``."""
    spark = sources.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = _cut(edges.select("src", "dst").distinct())
    frontier = _cut(sources.select("id").distinct())
    levels = [frontier.withColumn("hops", F.lit(0))]
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        nxt = frontier.join(pairs, frontier["id"] == pairs["src"]).select(F.col("dst").alias("id")).distinct()
        visited = reduce(DataFrame.unionByName, levels).select("id")
        nxt = nxt.join(visited, "id", "left_anti")
        nxt, found = _cut_counted(nxt)
        if found == 0:
            break
        levels.append(nxt.withColumn("hops", F.lit(hop)))
        frontier = nxt
    return reduce(DataFrame.unionByName, levels).select("id", F.col("hops").cast("int").alias("hops"))


def shortest_paths_to(
    targets: DataFrame,
    edges: DataFrame,
    max_rounds: int = 10_000,
) -> DataFrame:
    """Least total weight, then fewest hops, of walks from every vertex to any
    of ``targets`` (column ``id``) over weighted ``edges`` (``src, dst, w``;
    weights non-negative).  Returns ``(id, total, hops)`` including the targets
    at ``(0, 0)``.  Bellman-Ford from the targets backwards, relaxing only from
    vertices that improved in the previous round; a target never improves,
    because every candidate has at least one hop."""
    spark = targets.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = _cut(edges.groupBy("src", "dst").agg(F.min("w").alias("w")))
    best = _cut(
        targets.select("id").distinct().select(
            "id", F.lit(0).cast("bigint").alias("total"), F.lit(0).alias("hops")
        )
    )
    frontier = best
    for _ in range(max_rounds):
        cand = (
            frontier.join(w, frontier["id"] == w["dst"])
            .groupBy(F.col("src").alias("id"))
            .agg(F.min(F.struct((F.col("total") + F.col("w")).alias("total"), (F.col("hops") + 1).alias("hops"))).alias("c"))
            .select("id", "c.total", "c.hops")
        )
        old = best.select("id", F.struct("total", "hops").alias("o"))
        improved = (
            cand.join(old, "id", "left")
            .where(F.col("o").isNull() | (F.struct("total", "hops") < F.col("o")))
            .select("id", "total", "hops")
        )
        improved, found = _cut_counted(improved)
        if found == 0:
            break
        # a union adds its inputs' partitions; coalesce keeps the count fixed
        best = _cut(
            best.join(improved.select("id"), "id", "left_anti").unionByName(improved).coalesce(parts)
        )
        frontier = improved
    else:
        raise RuntimeError(f"distances still improve after {max_rounds} rounds")
    return best


def connected_components(vertex_ids: DataFrame, edges: DataFrame, max_rounds: int = 1_000) -> DataFrame:
    """Weakly connected components: ``(id, component)`` with the smallest id of
    each component, isolated vertices included.

    Alternates the large-star and small-star operations of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which turn the
    graph into stars around each component's smallest id in a logarithmic
    number of rounds, independent of the graph's diameter."""
    spark = vertex_ids.sparkSession
    ensure_checkpoint_dir(spark)
    und = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
    )
    cur = _cut(und.distinct())  # (a, b) with a > b
    for _ in range(max_rounds):
        # large-star: link every larger neighbour of x to the smallest of x's
        # closed neighbourhood
        both = cur.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
            cur.select(F.col("b").alias("x"), F.col("a").alias("y"))
        )
        mins = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = (
            both.join(mins, "x")
            .where(F.col("y") > F.col("x"))
            .select(F.col("y").alias("a"), F.col("m").alias("b"))
            .distinct()
        )
        large = _cut(large)
        # small-star: link x and its smaller neighbours to the smallest of them
        smin = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(smin, "a")
            .where(F.col("b") != F.col("m"))
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smin.select("a", F.col("m").alias("b")))
            .distinct()
        )
        cur = _cut(small)
        # Converged when the edges form disjoint stars: every vertex has at
        # most one parent and no parent has a parent.  Each star is then a
        # whole component around its smallest id.
        nested = cur.join(cur.select(F.col("a").alias("b")), "b", "left_semi").select("a")
        shared = cur.groupBy("a").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1).select("a")
        if nested.unionByName(shared).isEmpty():
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    parent = cur.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    return vertex_ids.select("id").join(parent, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def strong_components(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Strongly connected components: ``(id, component)`` with the smallest id of each.

    Every vertex takes the smallest id from which it can be reached.  A vertex that keeps
    its own is the smallest of its component, which are the vertices of the same colour
    that reach it.  These go, as do vertices without a way in or out, and the rest is
    coloured again."""
    pairs = _cut(edges.where("src != dst").select("src", "dst").distinct())
    left = _cut(vertex_ids.select("id").distinct())
    done = []
    while True:
        through = left.join(pairs.select(F.col("src").alias("id")), "id", "left_semi").join(pairs.select(F.col("dst").alias("id")), "id", "left_semi")
        through = _cut(through)
        done.append(left.join(through, "id", "left_anti").select("id", F.col("id").alias("component")))
        if through.isEmpty():
            return reduce(DataFrame.unionByName, done)
        colours = changed = through.withColumn("colour", F.col("id"))
        while True:
            offered = changed.join(pairs, changed["id"] == pairs["src"]).groupBy(F.col("dst").alias("id")).agg(F.min("colour").alias("offer"))
            better = colours.join(offered, "id").where("offer < colour").select("id", F.col("offer").alias("colour"))
            changed, found = _cut_counted(better)
            if not found:
                break
            colours = _cut(colours.join(changed, "id", "left_anti").unionByName(changed))
        to, of = colours.toDF("dst", "to"), colours.toDF("src", "of")
        backwards = pairs.join(to, "dst").join(of, "src").where("to = of").select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        whole = bfs_levels(colours.where("id = colour").select("id"), backwards).select("id")
        done.append(colours.join(whole, "id", "left_semi").select("id", F.col("colour").alias("component")))
        left = _cut(through.join(whole, "id", "left_anti"))
        pairs = _cut(pairs.join(left.toDF("src"), "src", "left_semi").join(left.toDF("dst"), "dst", "left_semi"))


def triangles(edges: DataFrame) -> DataFrame:
    """``id, neighbours, triangles`` of every vertex with an edge to another; direction and
    parallel edges don't matter.

    Each edge points to the end with more neighbours.  So even a hub starts few of the
    pairs of edges that may close a triangle: at most the root of twice all edges."""
    ends = edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    pairs = _cut(ends.distinct())
    both = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    degrees = _cut(both.groupBy("id").agg(F.count("*").alias("neighbours")))
    rank = lambda end: degrees.select(F.col("id").alias(end), F.struct("neighbours", "id").alias(f"{end}_rank"))
    ranked = pairs.join(rank("a"), "a").join(rank("b"), "b")
    ordered = _cut(ranked.select(F.least("a_rank", "b_rank").alias("low"), F.greatest("a_rank", "b_rank").alias("high")))
    wedges = ordered.join(ordered.withColumnRenamed("high", "higher"), "low").where("high < higher")
    closed = wedges.join(ordered.select(F.col("low").alias("high"), F.col("high").alias("higher")), ["high", "higher"], "left_semi")
    corners = closed.select(F.explode(F.array("low.id", "high.id", "higher.id")).alias("id")).groupBy("id").agg(F.count("*").alias("triangles"))
    return degrees.join(corners, "id", "left").select("id", "neighbours", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))


def pagerank(
    vertex_ids: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 2e-5,
    max_rounds: int = 500,
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly:
    ``rank(v) = (1-d)/N + d * (sum_u rank(u) m(u,v)/out(u) + dangling/N)``.
    ``edges`` (src, dst) count with multiplicity; vertices without out-edges
    are dangling.  Iterates until no rank moves by more than ``rel_tol``
    (relative); the remaining error is about ``rel_tol * d / (1 - d)``.

    The weight table is hash-partitioned by ``src`` once and checkpointed, and
    the rank table keeps the same partitioning by ``id`` across rounds, so a
    round shuffles only the per-destination partial sums.  Each round is one
    checkpointed job plus one scalar aggregate (dangling mass and largest
    relative change) read by the driver.
    """
    spark = vertex_ids.sparkSession
    ensure_checkpoint_dir(spark)
    # Static planning keeps the checkpointed tables' hash partitioning visible
    # to the next round, so the co-partitioned join needs no exchange.  The
    # only shuffle per round is a partial aggregate, which needs no skew
    # handling.
    with scoped_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        return _pagerank(spark, vertex_ids, edges, damping, rel_tol, max_rounds)


def _pagerank(spark, vertex_ids, edges, damping, rel_tol, max_rounds) -> DataFrame:
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mult = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    out = mult.groupBy("src").agg(F.sum("m").alias("out"))
    weights = _cut(
        mult.join(out, "src")
        .select("src", "dst", (F.col("m") / F.col("out")).alias("w"))
        .repartition(parts, "src")
    )
    has_out = out.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ids = vertex_ids.select("id").distinct()
    rank = _cut(
        ids.join(has_out, "id", "left")
        .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        .repartition(parts, "id")
    )
    stats = rank.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(~F.col("has_out"), 1)).alias("k")).first()
    n = stats["n"]
    if n == 0:
        return rank.select("id", F.lit(None).cast("double").alias("rank"))
    rank = rank.withColumn("rank", F.lit(1.0 / n))
    dangling = stats["k"] / n
    for _ in range(max_rounds):
        contrib = (
            rank.join(weights, rank["id"] == weights["src"])
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = rank.join(contrib, "id", "left").select(
            "id",
            "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("prev"),
        )
        # The round's dangling mass and largest change are observed while the
        # checkpoint is written: one job per round.
        obs = Observation(f"pagerank-{uuid.uuid4().hex}")
        new = _cut(
            new.observe(
                obs,
                F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling"),
                F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("prev")).alias("moved"),
            )
        )
        stats = obs.get
        rank = new.drop("prev")
        dangling = stats["dangling"] or 0.0
        if stats["moved"] is not None and stats["moved"] < rel_tol:
            break
    else:
        raise RuntimeError(f"ranks still move after {max_rounds} rounds")
    return rank.select("id", "rank")
