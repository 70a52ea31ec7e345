"""Late and out-of-order deliveries, flagged as the landing folder is watched.

Delivery records arrive in ``delivered_at`` order.  A file is *late* when it
landed more than 48 hours after it was exported, and *out of order* when some
file exported strictly later landed strictly earlier, which needs only the
largest export time seen among earlier deliveries.  That running maximum is
the whole state: one value per delivery time, kept beside the output.
Within a batch the earlier-delivered maximum comes from the maxima of earlier
days and a window over the deliveries of the same day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerograph.operators.joins import broadcast_if_small
from aerograph.streaming.batches import BatchTables

LATE_HOURS = 48.0

MANIFEST = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("graph_version", T.StringType()),
        T.StructField("declared_bytes", T.LongType()),
    ]
)
REPORT = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("lag_hours", T.DoubleType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("out_of_order", T.BooleanType()),
    ]
)
STATE = T.StructType([T.StructField("delivered_at", T.TimestampType()), T.StructField("max_exported", T.TimestampType())])


def manifest_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(MANIFEST).option("pathGlobFilter", file_glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(folder)


def earlier_exports(state: DataFrame, first_delivery) -> DataFrame:
    """Latest exports by delivery time from former batches.  All that precede
    ``first_delivery``, the batch's first, act alike and become one row."""
    before = F.col("delivered_at") < F.lit(first_delivery)
    return state.where("delivered_at IS NOT NULL").groupBy(F.when(before, F.lit(None)).otherwise(F.col("delivered_at"))).agg(
        F.min("delivered_at").alias("delivered_at"), F.max("max_exported").alias("exported_at")
    ).select("delivered_at", "exported_at")


def flag_files(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Flags for one batch of delivery records.  A file is out of order if one with
    a later export time was delivered strictly earlier, in this batch or in a
    former one (``earlier``: delivered_at, exported_at)."""
    micros = F.unix_micros("delivered_at")
    day = F.floor(micros / F.lit(86_400_000_000))
    every = batch.withColumn("own", F.lit(True)).unionByName(earlier, allowMissingColumns=True).withColumn("day", day)
    until = lambda w: w.rangeBetween(Window.unboundedPreceding, -1)
    days = every.groupBy("day").agg(F.max("exported_at").alias("latest"))  # one row a day
    before = days.select("day", F.max("latest").over(until(Window.orderBy("day"))).alias("before"))
    same_day = F.max("exported_at").over(until(Window.partitionBy("day").orderBy(micros)))
    batch = every.withColumn("same_day", same_day).where("own").join(broadcast_if_small(before), "day", "left")
    prior = F.greatest("same_day", "before")
    lag = (F.unix_micros("delivered_at") - F.unix_micros("exported_at")) / F.lit(3_600_000_000.0)
    known = F.col("exported_at").isNotNull()
    return batch.select(
        "file_name",
        "exported_at",
        "delivered_at",
        lag.alias("lag_hours"),
        F.coalesce(known & (lag > LATE_HOURS), F.lit(False)).alias("late"),
        F.coalesce(known & (prior > F.col("exported_at")), F.lit(False)).alias("out_of_order"),
    )


class LateFileReport:
    def __init__(self, spark: SparkSession, state_root: str):
        self.tables = BatchTables(spark, state_root, {"report": REPORT, "state": STATE})

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        first_delivery = batch.agg(F.min("delivered_at")).first()[0]
        flags = flag_files(batch, earlier_exports(self.tables.read("state", before=batch_id), first_delivery))
        self.tables.write("report", flags.where(F.col("late") | F.col("out_of_order")), batch_id)
        self.tables.write("state", batch.groupBy("delivered_at").agg(F.max("exported_at").alias("max_exported")), batch_id)

    def report(self) -> DataFrame:
        return self.tables.read("report")

    def start(self, manifest: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        w = manifest.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint_dir)
        if available_now:
            w = w.trigger(availableNow=True)
        return w.start()
