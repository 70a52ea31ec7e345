"""The past of a GraphML feed: which version of each vertex and edge was valid when.

Files take their place by the time of their export, so a late delivery changes the past and
not the present.  A version is valid from its file's time until the next version's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerograph.functions.predicates import CONTINENT, COUNTRY, has_label, is_airport, is_contains
from aerograph.operators.graph import PropertyGraph
from aerograph.operators.joins import broadcast_if_small
from aerograph.plans.containment import GROUP_KEYS
from aerograph.schema import EDGE_SCHEMA, VERTEX_SCHEMA
from aerograph.session import materialize
from aerograph.sources.graphml import GraphMLFeed, typed_edges, typed_nodes


def file_times(feed: GraphMLFeed) -> DataFrame:
    """``file_name, time``: when each file was exported or, if unknown, delivered."""
    exported = [F.col("exported_at")] if "exported_at" in feed.deliveries.columns else []
    return feed.deliveries.select("file_name", F.coalesce(*exported, "delivered_at").alias("time"))


def versions(typed: DataFrame, times: DataFrame, columns: list[str]) -> DataFrame:
    """``columns, valid_from, valid_to`` of each different version of each id.

    Of the elements of an id in one file the last counts, and of files with equal times that
    with the greatest name.  A version equal to the one before continues it.  ``valid_to``
    is null for the last."""
    rest = [c for c in columns if c != "id"]
    last = typed.where("reason IS NULL").groupBy("id", "file_name").agg(F.max_by(F.struct(*rest), "seq").alias("v"))
    timed = last.join(broadcast_if_small(times), "file_name").groupBy("id", "time").agg(F.max_by("v", "file_name").alias("v"))
    by_time = Window.partitionBy("id").orderBy("time")
    new = timed.withColumn("before", F.lag("v").over(by_time)).where("NOT v <=> before").drop("before")
    return new.select("id", *[F.col("v")[c].alias(c) for c in rest], F.col("time").alias("valid_from"), F.lead("time").over(by_time).alias("valid_to"))


def vertex_history(feed: GraphMLFeed) -> DataFrame:
    """Every version of every vertex with the time it was valid."""
    return versions(typed_nodes(feed), file_times(feed), VERTEX_SCHEMA.fieldNames())


def edge_history(feed: GraphMLFeed) -> DataFrame:
    """Every version of every edge with the time it was valid."""
    return versions(typed_edges(feed), file_times(feed), EDGE_SCHEMA.fieldNames())


def as_of(history: DataFrame, time: Column) -> DataFrame:
    """The versions that were valid at ``time``, as a table of one row per id."""
    valid = (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return history.where(valid).drop("valid_from", "valid_to")


def graph_as_of(vertices: DataFrame, edges: DataFrame, time: Column) -> PropertyGraph:
    """The graph of all files exported by ``time``, from both histories."""
    return PropertyGraph(as_of(vertices, time), as_of(edges, time))


# -- months ---------------------------------------------------------------------------


def _month(time: Column | str) -> Column:
    """The first day of a time's month in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def _monthly(history: DataFrame, end: Column) -> DataFrame:
    """``history`` with the months at whose end a version was valid: ``since`` to before
    ``until`` (``end`` if it still is)."""
    months = {"since": _month("valid_from"), "until": F.coalesce(_month("valid_to"), end)}
    return history.withColumns(months).where("since < until").drop("valid_from", "valid_to")


def _both(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Equal keys whose months overlap, with the months that both have."""
    right = right.withColumnsRenamed({"since": "since2", "until": "until2"})
    months = {"since": F.greatest("since", "since2"), "until": F.least("until", "until2")}
    return left.join(right, key).withColumns(months).where("since < until").drop("since2", "until2")


def elevation_averages_by_month(feed: GraphMLFeed) -> DataFrame:
    """Mean elevation by continent, airport country and country name at the end of every
    month from the first file's to the last one's.

    Versions are joined by id and overlapping months, and each membership adds to its group
    in its first month and subtracts after its last, so the work follows the number of
    versions, not of months."""
    last = file_times(feed).agg(_month(F.max("time"))).first()[0]
    end = F.add_months(F.lit(last), 1)
    vertices = materialize(_monthly(vertex_history(feed), end).select("id", "labelV", "desc", "country", "elev", "since", "until"))
    contains = materialize(_monthly(edge_history(feed).where(is_contains()), end).select("src", F.col("dst").alias("id"), "since", "until"))

    def inside(label: str, name: str) -> DataFrame:
        parents = vertices.where(has_label(label)).select(F.col("id").alias("src"), F.col("desc").alias(name), "since", "until")
        return _both(contains, broadcast_if_small(parents), "src").drop("src")

    airports = vertices.where(is_airport()).select("id", "country", "elev", "since", "until")
    members = _both(_both(airports, inside(CONTINENT, "continent"), "id"), inside(COUNTRY, "countryDesc"), "id")
    change = F.explode(F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign"))))
    changes = members.select(*GROUP_KEYS, "elev", change.alias("c")).groupBy(*GROUP_KEYS, "c.month").agg(
        F.sum(F.col("c.sign") * F.coalesce("elev", F.lit(0)).cast("long")).alias("total"),
        F.sum(F.when(F.col("elev").isNotNull(), F.col("c.sign")).otherwise(0)).alias("known"),
        F.sum("c.sign").alias("members"),
    )
    by_month = Window.partitionBy(*GROUP_KEYS).orderBy("month")
    so_far = [F.sum(c).over(by_month).alias(c) for c in ("total", "known", "members")]
    until = F.add_months(F.coalesce(F.lead("month").over(by_month), end), -1)
    states = changes.select(*GROUP_KEYS, "month", *so_far, until.alias("until")).where("members > 0 AND month <= until")
    return states.select(
        F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("month"),
        *GROUP_KEYS,
        F.when(F.col("known") > 0, F.col("total").cast("double") / F.col("known")).alias("elevationsAvg"),
    )
