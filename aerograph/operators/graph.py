"""The property graph: two DataFrames, subgraphs and fixed-length pattern matching.

Patterns are lists of ``(source, edge, target)`` steps.  A repeated vertex name means
the same vertex; an edge name of ``None`` leaves the edge anonymous, so it yields no
column.  Each named element becomes a struct column (``a.code``), as pattern-match
results conventionally are.  Matching is a chain of equi-joins: start with the
most selective step and Catalyst prunes the struct fields nobody reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small

#: A vertex with more edges than this has them looked up by several tasks.
LOOKED_UP_AT_ONCE = 2_000_000
#: Edges that one task groups by both ends.
GROUPED_AT_ONCE = 1_000_000

Step = tuple[str, "str | None", str]


def all_distinct(*names: str) -> Column:
    """Pairwise inequality of the bound vertices' ids (a simple-path condition)."""
    conds = [
        F.col(f"{x}.id") != F.col(f"{y}.id")
        for i, x in enumerate(names)
        for y in names[i + 1 :]
    ]
    out = conds[0] if conds else F.lit(True)
    for c in conds[1:]:
        out = out & c
    return out


class PropertyGraph:
    """A directed, labeled multigraph held as a vertex and an edge DataFrame."""

    def __init__(self, vertices: DataFrame, edges: DataFrame):
        self.vertices = vertices
        self.edges = edges
        self._known_hubs: dict[tuple[str, int], list[tuple[int, int]]] = {}

    # -- subgraphs ---------------------------------------------------------

    def filter_vertices(self, condition: Column | str) -> "PropertyGraph":
        """Vertex-induced subgraph: keep matching vertices and the edges whose
        both ends are kept (two semi-joins, so no edge row is duplicated)."""
        kept = self.vertices.where(condition)
        ids = kept.select(F.col("id").alias("_kid"))
        edges = self.edges.join(ids, self.edges["src"] == ids["_kid"], "left_semi")
        edges = edges.join(ids, edges["dst"] == ids["_kid"], "left_semi")
        return PropertyGraph(kept, edges)

    def filter_edges(self, condition: Column | str) -> "PropertyGraph":
        """Edge subgraph: keep matching edges and every vertex."""
        return PropertyGraph(self.vertices, self.edges.where(condition))

    def dealt_by_ends(self, edges: DataFrame) -> DataFrame:
        """``edges`` (of this graph) with those of the same src and dst in one partition.  Most
        pairs of ends are rare, so a task that groups edges by both holds nearly as many groups
        as it reads edges.  With more edges there are more partitions, none bigger."""
        parts = -(-self._edge_count // GROUPED_AT_ONCE)
        return edges.repartition(parts, "src", "dst") if parts > 1 else edges

    # -- pattern matching --------------------------------------------------

    def match(
        self,
        steps: Sequence[Step],
        vertex_where: dict[str, Column] | None = None,
        edge_where: dict[str, Column] | None = None,
        vertex_columns: Iterable[str] | None = None,
        edge_columns: Iterable[str] | None = None,
        broadcast_vertices: Iterable[str] = (),
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        spread_hubs: bool = False,
    ) -> DataFrame:
        """One row per binding of the pattern ``steps``.

        ``vertex_where`` / ``edge_where`` filter an element before it is joined
        (a predicate over unqualified columns).  ``vertex_columns`` and
        ``edge_columns`` restrict each struct to the listed fields; vertex
        elements that share a predicate then share one scan and one exchange.
        Names in ``broadcast_vertices`` are broadcast when a row-count check
        shows the filtered side is small; otherwise they join by shuffle.
        Every step must touch an element bound by an earlier one, so the plan
        never contains a Cartesian product.  With ``spread_hubs`` the edges of a vertex
        that has more than a partition's share of them are joined in several tasks.
        """
        vertex_where = dict(vertex_where or {})
        edge_where = dict(edge_where or {})
        vcols = list(vertex_columns) if vertex_columns is not None else list(self.vertices.columns)
        if "id" not in vcols:
            vcols = ["id"] + vcols
        ecols = list(edge_columns) if edge_columns is not None else list(self.edges.columns)
        for c in ("src", "dst"):
            if c not in ecols:
                ecols.append(c)
        to_broadcast = set(broadcast_vertices)

        def vertex_side(name: str) -> DataFrame:
            v = self.vertices
            if name in vertex_where:
                v = v.where(vertex_where[name])
            v = v.select(F.struct(*vcols).alias(name))
            if name in to_broadcast:
                v = broadcast_if_small(v, broadcast_rows)
            return v

        def edge_side(name: str) -> DataFrame:
            e = self.edges
            if name in edge_where:
                e = e.where(edge_where[name])
            return e.select(F.struct(*ecols).alias(name))

        hidden: list[str] = []
        bound: set[str] = set()
        found_by: dict[str, str] = {}
        df: DataFrame | None = None
        for i, (s, e, t) in enumerate(steps):
            ename = e if e else f"_anon_edge_{i}"
            if not e:
                hidden.append(ename)
            es = edge_side(ename)
            conds = [F.col(f"{name}.id") == F.col(f"{ename}.{end}") for name, end in ((s, "src"), (t, "dst")) if name in bound]
            if df is not None and not conds:
                raise ValueError(f"step {i} ({s})-[{e}]->({t}) touches no bound vertex")
            pre_bound = set(bound)
            # New vertices join the edges before these meet the bindings found so far: there
            # can be far more bindings than edges, and they needn't be shuffled for it.
            ends = [(s, "src"), (t, "dst")]
            if t in to_broadcast and s not in to_broadcast:
                ends.reverse()  # join the small, broadcast side first
            for name, end in ends:
                if name not in bound:
                    vs = vertex_side(name)
                    if spread_hubs and name not in to_broadcast:
                        es = self._look_up(es, f"{ename}.{end}", vs, f"{name}.id")
                    else:
                        es = es.join(vs, F.col(f"{name}.id") == F.col(f"{ename}.{end}"))
                    bound.add(name)
                    found_by[name] = f"{ename}.{end}"
                elif s == t and name not in pre_bound:
                    # (x)-[e]->(x): the loop closes on the vertex just bound
                    es = es.where(F.col(f"{name}.id") == F.col(f"{ename}.{end}"))
            if df is None:
                df = es
            elif spread_hubs and len(conds) == 1:
                vertex, end = (s, "src") if s in pre_bound else (t, "dst")
                df = self._extend(df, f"{vertex}.id", found_by[vertex], es, f"{ename}.{end}")
            else:
                df = df.join(es, reduce(and_, conds))
        assert df is not None, "empty pattern"
        if hidden:
            df = df.drop(*hidden)
        return df

    def _look_up(self, edges: DataFrame, end: str, vertices: DataFrame, vertex: str) -> DataFrame:
        """``edges`` joined with the ``vertices`` at their ``end`` (the src or dst of each).  If
        a vertex has more edges than one task should sort, several tasks share them."""
        same = F.col(end) == F.col(vertex)
        most = max(self._share, LOOKED_UP_AT_ONCE)
        if not self._hubs(end, most):
            return edges.join(vertices, same)
        vertices, edges = self._spread(vertices, vertex, edges, end, most)
        return edges.join(vertices, same & (F.col("_part") == F.col("_copy"))).drop("_copy", "_part")

    def _extend(self, df: DataFrame, vertex: str, found_by: str, edges: DataFrame, end: str) -> DataFrame:
        """The bindings ``df`` with each of the ``edges`` whose ``end`` is ``vertex``.  Where many
        meet, both are dealt out: ``edges``, and ``df`` by the edge end that ``vertex`` was
        ``found_by``."""
        df, edges = self._spread(df, vertex, edges, end)
        df, edges = df.withColumnRenamed("_copy", "_copy_2"), edges.withColumnRenamed("_part", "_part_2")
        edges, df = self._spread(edges, end, df, found_by)
        same = (F.col(vertex) == F.col(end)) & (F.col("_part") == F.col("_copy")) & (F.col("_part_2") == F.col("_copy_2"))
        return df.join(edges, same).drop("_copy", "_part", "_copy_2", "_part_2")

    @cached_property
    def _edge_count(self) -> int:
        return self.edges.count()

    @property
    def _share(self) -> int:
        """A partition's share of the edges."""
        return max(1, self._edge_count // int(self.edges.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def _hubs(self, end: str, most: int) -> list[tuple[int, int]]:
        """Vertices that are the ``end`` of more than ``most`` edges, and into how many parts
        to deal these.  There are few: with a partition's share for ``most``, no more than partitions."""
        key = (end.split(".")[-1], most)
        if key not in self._known_hubs:
            counts = self.edges.groupBy(F.col(key[0]).alias("hub")).agg(F.ceil(F.count("*") / most).alias("n"))
            found = counts.where("n > 1 AND hub IS NOT NULL").collect() if self._edge_count > most else []
            self._known_hubs[key] = [(r["hub"], r["n"]) for r in found]
        return self._known_hubs[key]

    def _spread(self, df: DataFrame, vertex: str, edges: DataFrame, end: str, most: int | None = None) -> tuple[DataFrame, DataFrame]:
        """``edges`` dealt out by ``_part`` where more than ``most`` (a partition's share) have
        the same ``end``, and ``df`` with a ``_copy`` of each row for every part of its ``vertex``."""
        found = self._hubs(end, most or self._share)
        hubs = F.broadcast(edges.sparkSession.createDataFrame(found, "_hub long, _n long"))
        n = F.coalesce("_n", F.lit(1))
        dealt = edges.join(hubs, F.col(end) == F.col("_hub"), "left")
        dealt = dealt.withColumn("_part", F.pmod(F.xxhash64(end.split(".")[0]), n)).drop("_hub", "_n")
        copied = df.join(hubs, F.col(vertex) == F.col("_hub"), "left")
        return copied.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), n - 1))).drop("_hub", "_n"), dealt
