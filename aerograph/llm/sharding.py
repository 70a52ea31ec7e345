"""Contiguous shards of near-equal byte size from global prefix sums."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aerograph.llm.tables import spool, without

#: Bytes that a record takes besides its text: the length prefix of the shard format.
RECORD_OVERHEAD = 8


def record_size(text: str = "text") -> Column:
    """Bytes of a record: the UTF-8 text (null: none) and its length prefix."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + RECORD_OVERHEAD


def balanced_shards(items: DataFrame, n_shards: int, size: Column, order: Column) -> DataFrame:
    """``items`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (position in the
    shard, gapless from 0); columns of those names are replaced.

    The items are lined up by the number ``order``.  Key ranges of about equal counts are
    summed on their own; their totals give each range its offset, and an item belongs to
    the shard in whose equal part of all bytes it starts.  A shard's size thus differs
    from the target by less than one item at either end.  Items with a null order come
    last; ties are lined up by size and then arbitrarily.  An empty table stays empty.
    With fewer items than shards some shards stay empty.
    """
    spark = items.sparkSession
    n_ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = items.select(
        F.struct("*").alias("item"), order.alias("at"), F.coalesce(order.cast("double"), F.lit(float("nan"))).alias("at_double"), size.cast("long").alias("size")
    )
    steps = [i / n_ranges for i in range(1, n_ranges)]
    cuts = keyed.where("at IS NOT NULL").agg(F.percentile_approx("at_double", steps, 10_000)).first()[0] or [0.0]
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="at_double", outputCol="range", handleInvalid="keep").transform(keyed)
    along = W.partitionBy("range").orderBy(F.col("at").asc_nulls_last(), "size").rowsBetween(W.unboundedPreceding, 0)
    summed = spool(
        ranged.select("item", "range", "size", F.sum("size").over(along).alias("bytes"), F.count("*").over(along).alias("rows")),
        "shard-sums",
    )
    # one row per range, so these windows stay small
    before = W.orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    totals = summed.groupBy("range").agg(F.max("bytes").alias("range_bytes"), F.max("rows").alias("range_rows"))
    offsets = totals.select(
        "range",
        F.coalesce(F.sum("range_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("range_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("range_bytes").over(W.partitionBy()).alias("all_bytes"),
    )
    target = F.greatest(F.ceil(F.col("all_bytes") / n_shards), F.lit(1))
    placed = summed.join(F.broadcast(offsets), "range").select(
        "item",
        F.least(F.floor((F.col("bytes_before") + F.col("bytes") - F.col("size")) / target), F.lit(n_shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("rows") - 1).alias("index"),
    )
    firsts = placed.groupBy("shard").agg(F.min("index").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *[F.col("item").getField(c).alias(c) for c in without(items, ["shard", "slot"])],
        "shard",
        (F.col("index") - F.col("first")).alias("slot"),
    )
