"""GraphML ingestion.

A feed is a folder of GraphML files delivered over time; together they form one
graph, and an edge may name a node held in another file.  The files are read once, each
by as many tasks as its size asks for (see ``elements``), and Spark parses the single
``key``, ``node`` and ``edge`` elements.

Each element keeps where it came from: the file (relative to the feed folder)
and its position in document order.  Data keys resolve through the declarations of the same
file; a repeated key keeps its last value and an absent property takes the
key's declared default.  Values are typed by the fixed table schema: text is
kept exactly, blank and empty text included, numbers are read after trimming white
space, and unreadable numbers become null.  An empty tag (``<data key="code"/>``) stands
for null.  Elements with an unreadable id or a missing label are
quarantined with a reason; among valid elements of one id, the one from the
file delivered last wins (ties: greater file name), and within a file the later
element.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.operators.joins import broadcast_if_small
from aerograph.schema import EDGE_PROPERTIES, EDGE_SCHEMA, VERTEX_PROPERTIES, VERTEX_SCHEMA
from aerograph.sources.elements import TEXT_MARK, read_elements

KEY_READ_SCHEMA = "_id string, _for string, `_attr.name` string, `_attr.type` string, default string"
NODE_READ_SCHEMA = "_id string, data array<struct<_key: string, _VALUE: string>>"
EDGE_READ_SCHEMA = (
    "_id string, _source string, _target string, data array<struct<_key: string, _VALUE: string>>"
)

BAD_ID = "bad_id"
MISSING_LABEL = "missing_label"

_SPACE = r"^\s+|\s+$"


@dataclass
class GraphMLFeed:
    """Raw elements of a feed, as read from its files.

    ``keys``: file_name, key_id, key_for, attr_name, attr_type, default_value.
    ``nodes``: file_name, element_id, data (array of key/value structs), seq.
    ``edges``: file_name, element_id, source, target, data, seq.
    ``deliveries``: file, file_name, delivered_at and, if known, exported_at — one row per
    file; ``file`` is the hash of its path.
    ``seq`` orders elements of one file in document order.
    """

    keys: DataFrame
    nodes: DataFrame
    edges: DataFrame
    deliveries: DataFrame

    def release(self) -> None:
        """Free what reading kept in memory, once the tables that use it are written."""
        self.keys.unpersist()
        self.deliveries.unpersist()


def _qualified_root(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    return p.getFileSystem(conf).makeQualified(p).toString().rstrip("/")


def _literal_path(name: str) -> str:
    """A file name whose pattern characters stand for themselves."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", name)


def _relative_name(root_uri: str) -> Column:
    """File path relative to the feed folder (the bare name for a single file)."""
    # a URI, in which a plus sign stands for itself
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    prefix = root_uri + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(
        F.substring_index(path, "/", -1)
    )


def _unmarked(text: Column) -> Column:
    """Text without the mark that the reader puts before it."""
    return F.when(text.startswith(TEXT_MARK), F.substring(text, 2, 1 << 30)).otherwise(text)


def read_graphml(
    spark: SparkSession,
    root: str,
    manifest: DataFrame | None = None,
    mode: str = "FAILFAST",
    file_names: list[str] | None = None,
) -> GraphMLFeed:
    """Read every ``*.graphml`` file under ``root`` (a folder, searched
    recursively, or a single file).

    ``manifest`` (file_name, delivered_at and perhaps exported_at) states the times of each
    file, names relative to ``root``; only listed files belong to the feed.  Without
    it, each file's modification time is its delivery time.  ``mode`` is the XML
    parse mode: ``FAILFAST`` stops on a malformed element instead of inventing rows.
    A file that ends before its graph does always fails.

    With ``file_names`` (relative to ``root``) no other file is opened.
    """
    paths = [root] if file_names is None else [f"{root.rstrip('/')}/{_literal_path(n)}" for n in file_names]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.graphml")
        .load(paths)
        .select(
            F.xxhash64("_metadata.file_path").alias("file"),
            _relative_name(_qualified_root(spark, root)).alias("file_name"),
            F.col("modificationTime").alias("delivered_at"),
        )
    )
    if manifest is not None:
        times = ["delivered_at", *(["exported_at"] if "exported_at" in manifest.columns else [])]
        files = files.drop("delivered_at").join(broadcast_if_small(manifest), "file_name").select("file", "file_name", *times)
    files = files.persist()
    found = read_elements(spark, paths, "graphml", ("key", "node", "edge"), ("data", "default"), "*.graphml")
    found = found.join(broadcast_if_small(files.select("file", "file_name")), "file")

    def elements(tag: str, schema: str) -> DataFrame:
        parsed = F.from_xml("xml", schema, {"mode": mode, "ignoreSurroundingSpaces": "false"})
        return found.where(F.col("tag") == tag).select("file_name", F.struct("block", "at").alias("seq"), parsed.alias("e"))

    data = F.transform(
        F.coalesce(F.col("e.data"), F.array().cast("array<struct<_key: string, _VALUE: string>>")),
        lambda d: F.struct(d["_key"].alias("key"), _unmarked(d["_VALUE"]).alias("value")),
    )
    keys = elements("key", KEY_READ_SCHEMA).select(
        "file_name",
        F.col("e._id").alias("key_id"),
        F.col("e._for").alias("key_for"),
        F.col("e.`_attr.name`").alias("attr_name"),
        F.col("e.`_attr.type`").alias("attr_type"),
        _unmarked(F.col("e.default")).alias("default_value"),
    )
    nodes = elements("node", NODE_READ_SCHEMA).select("file_name", F.col("e._id").alias("element_id"), data.alias("data"), "seq")
    edges = elements("edge", EDGE_READ_SCHEMA).select(
        "file_name",
        F.col("e._id").alias("element_id"),
        F.col("e._source").alias("source"),
        F.col("e._target").alias("target"),
        data.alias("data"),
        "seq",
    )
    return GraphMLFeed(keys.persist(), nodes, edges, files)


# -- typing ------------------------------------------------------------------------


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, _SPACE, "")


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    return _trimmed(raw).try_cast(dtype)


def _file_keys(keys: DataFrame, kind: str) -> DataFrame:
    """Per file, two maps over the declarations that apply to ``kind``
    elements: key id -> property name, and property name -> declared default."""
    # dealt out once: every grouping below is by file
    k = keys.where(F.col("key_for") == kind).repartition("file_name").dropDuplicates(["file_name", "key_id"])
    by_name = k.groupBy("file_name", "attr_name").agg(
        F.collect_list(F.struct("key_id", "attr_name")).alias("ids"), F.max("default_value").alias("default_value")
    )
    declared = F.when(F.col("default_value").isNotNull() & F.col("attr_name").isNotNull(), F.struct("attr_name", "default_value"))
    return by_name.groupBy("file_name").agg(
        F.map_from_entries(F.flatten(F.collect_list("ids"))).alias("kmap"),
        F.map_from_entries(F.collect_list(declared)).alias("dmap"),
    )


def _named(elements: DataFrame, keys: DataFrame, props: list[tuple[str, T.DataType]]) -> DataFrame:
    """``elements`` with ``raw``, the text of each of ``props``: its last entry, or the
    declared default when it has none.  Each key is looked up among its file's
    declarations once."""
    names = F.transform("data", lambda d: F.try_element_at(F.col("kmap"), d["key"]))
    named = elements.join(keys, "file_name", "left").withColumns(
        {"names": F.reverse(names), "values": F.reverse(F.col("data.value"))}
    )

    def text(prop: Column) -> Column:
        at = F.array_position("names", prop).cast("int")
        return F.when(at > 0, F.get("values", at - 1)).otherwise(F.try_element_at(F.col("dmap"), prop))

    return named.withColumn("raw", F.transform(F.array(*[F.lit(p) for p, _ in props]), text))


def _resolve(props: list[tuple[str, T.DataType]]) -> list[Column]:
    """Typed property columns from ``raw``."""
    return [_typed(F.get("raw", F.lit(i)), dtype).alias(prop) for i, (prop, dtype) in enumerate(props)]


def _id(c: str) -> Column:
    return _trimmed(F.col(c)).try_cast("bigint")


def typed_nodes(feed: GraphMLFeed) -> DataFrame:
    """Every node occurrence, typed: file_name, element_id, seq, delivered_at,
    the 16 vertex columns and ``reason`` (null for valid nodes)."""
    fk = broadcast_if_small(_file_keys(feed.keys, "node"))
    n = _named(feed.nodes, fk, VERTEX_PROPERTIES).join(
        broadcast_if_small(feed.deliveries), "file_name", "left"
    )
    typed = n.select(
        "file_name",
        "element_id",
        "seq",
        "delivered_at",
        _id("element_id").alias("id"),
        *_resolve(VERTEX_PROPERTIES),
    )
    reason = (
        F.when(F.col("id").isNull(), F.lit(BAD_ID))
        .when(F.col("labelV").isNull() | F.col("type").isNull(), F.lit(MISSING_LABEL))
    )
    return typed.withColumn("reason", reason)


def typed_edges(feed: GraphMLFeed) -> DataFrame:
    """Every edge occurrence, typed: file_name, element_id, seq, delivered_at,
    the 5 edge columns and ``reason``."""
    fk = broadcast_if_small(_file_keys(feed.keys, "edge"))
    e = _named(feed.edges, fk, EDGE_PROPERTIES).join(
        broadcast_if_small(feed.deliveries), "file_name", "left"
    )
    typed = e.select(
        "file_name",
        "element_id",
        "seq",
        "delivered_at",
        _id("element_id").alias("id"),
        _id("source").alias("src"),
        _id("target").alias("dst"),
        *_resolve(EDGE_PROPERTIES),
    )
    reason = (
        F.when(F.col("id").isNull() | F.col("src").isNull() | F.col("dst").isNull(), F.lit(BAD_ID))
        .when(F.col("labelE").isNull(), F.lit(MISSING_LABEL))
    )
    return typed.withColumn("reason", reason)


def _latest_by_id(typed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per id: the valid occurrence delivered last (ties: greater file
    name, then later in the file).  ``max_by`` aggregates partially, so a
    repeated id is reduced map-side before the shuffle."""
    order = F.struct("delivered_at", "file_name", "seq")
    values = F.struct(*[c for c in columns if c != "id"])
    latest = (
        typed.where(F.col("reason").isNull())
        .groupBy("id")
        .agg(F.max_by(values, order).alias("v"))
    )
    return latest.select("id", *[F.col("v")[c].alias(c) for c in columns if c != "id"])


def latest_vertices(typed: DataFrame) -> DataFrame:
    """The typed vertex table from typed node occurrences."""
    return _latest_by_id(typed, VERTEX_SCHEMA.fieldNames())


def latest_edges(typed: DataFrame) -> DataFrame:
    """The typed edge table from typed edge occurrences."""
    return _latest_by_id(typed, EDGE_SCHEMA.fieldNames())


def rejected(typed_node_rows: DataFrame, typed_edge_rows: DataFrame) -> DataFrame:
    """Quarantine rows (kind, file_name, element_id, reason) from typed occurrences."""
    n = typed_node_rows.where(F.col("reason").isNotNull()).select(
        F.lit("node").alias("kind"), "file_name", "element_id", "reason"
    )
    e = typed_edge_rows.where(F.col("reason").isNotNull()).select(
        F.lit("edge").alias("kind"), "file_name", "element_id", "reason"
    )
    return n.unionByName(e)


def vertex_table(feed: GraphMLFeed) -> DataFrame:
    """The typed 16-column vertex table of the feed, one row per valid id."""
    return latest_vertices(typed_nodes(feed))


def edge_table(feed: GraphMLFeed) -> DataFrame:
    """The typed 5-column edge table of the feed, one row per valid id; edges
    naming an absent node are kept."""
    return latest_edges(typed_edges(feed))


def quarantine(feed: GraphMLFeed) -> DataFrame:
    """Every rejected element occurrence: kind, file_name, element_id, reason."""
    return rejected(typed_nodes(feed), typed_edges(feed))


def file_ledger(feed: GraphMLFeed) -> DataFrame:
    """Per delivered file: node and edge occurrences read and rejected."""
    n = typed_nodes(feed).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("nodes_read"),
        F.count(F.col("reason")).alias("nodes_rejected"),
    )
    e = typed_edges(feed).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("edges_read"),
        F.count(F.col("reason")).alias("edges_rejected"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        feed.deliveries.join(n, "file_name", "left")
        .join(e, "file_name", "left")
        .select(
            "file_name",
            "delivered_at",
            F.coalesce("nodes_read", zero).alias("nodes_read"),
            F.coalesce("nodes_rejected", zero).alias("nodes_rejected"),
            F.coalesce("edges_read", zero).alias("edges_read"),
            F.coalesce("edges_rejected", zero).alias("edges_rejected"),
        )
    )


def vertex_changes(feed: GraphMLFeed) -> DataFrame:
    """For ids delivered in several files: per consecutive pair of those files
    (in delivery order), the properties whose typed values differ."""
    props = [name for name, _ in VERTEX_PROPERTIES]
    per_file = (
        typed_nodes(feed)
        .where(F.col("reason").isNull())
        .groupBy("id", "file_name", "delivered_at")
        .agg(F.max_by(F.struct(*props), F.col("seq")).alias("v"))
    )
    w = Window.partitionBy("id").orderBy("delivered_at", "file_name")
    paired = per_file.select(
        "id",
        F.lag("file_name").over(w).alias("from_file"),
        F.col("file_name").alias("to_file"),
        F.lag("v").over(w).alias("prev"),
        "v",
    ).where(F.col("from_file").isNotNull())
    changed = F.filter(
        F.array(
            *[
                F.when(~F.col("prev")[p].eqNullSafe(F.col("v")[p]), F.lit(p))
                for p in sorted(props)
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return paired.select("id", "from_file", "to_file", changed.alias("changed")).where(
        F.size("changed") > 0
    )


# -- key audit -----------------------------------------------------------------------

_TYPE_NAMES = {T.StringType(): "string", T.IntegerType(): "int", T.DoubleType(): "double"}

# Target properties of the typed tables: (kind, property, GraphML type name).
TARGET_PROPERTIES = [("node", p, _TYPE_NAMES[t]) for p, t in VERTEX_PROPERTIES] + [
    ("edge", p, _TYPE_NAMES[t]) for p, t in EDGE_PROPERTIES
]


def key_audit(files: DataFrame, keys: DataFrame) -> DataFrame:
    """Per file and target property: whether a key declares it for the right
    element kind, its declared type (null if undeclared or ambiguous), whether
    that type matches, and whether it carries a default."""
    targets = F.array(
        *[
            F.struct(F.lit(k).alias("kind"), F.lit(p).alias("property"), F.lit(t).alias("target_type"))
            for k, p, t in TARGET_PROPERTIES
        ]
    )
    per_file = files.select("file_name", F.explode(targets).alias("t")).select("file_name", "t.*")
    k = keys.dropDuplicates(["file_name", "key_id"]).select(
        "file_name",
        F.col("key_for").alias("kind"),
        F.col("attr_name").alias("property"),
        "attr_type",
        "default_value",
        F.lit(True).alias("hit"),
    )
    j = per_file.join(k, ["file_name", "kind", "property"], "left")
    agg = j.groupBy("file_name", "property", "target_type").agg(
        F.count("hit").alias("n"),
        F.first("attr_type", ignorenulls=True).alias("one_type"),
        F.max(F.col("hit") & F.col("default_value").isNotNull()).alias("any_default"),
    )
    declared_type = F.when(F.col("n") == 1, F.col("one_type"))
    return agg.select(
        "file_name",
        "property",
        (F.col("n") > 0).alias("declared"),
        declared_type.alias("declared_type"),
        F.when(F.col("n") > 0, F.coalesce(declared_type == F.col("target_type"), F.lit(False))).alias(
            "type_ok"
        ),
        F.coalesce(F.col("any_default"), F.lit(False)).alias("has_default"),
    )
