"""Deliveries counted by export day while files land.

A file is in time if it lands at most 48 hours after its export.  So once files are delivered
that are 48 hours younger than a day's end, none can be in time for that day any more: its
counts are written for good and leave the running state, which holds the last few days only.
Late files are listed apart and counted from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerograph.streaming.batches import BatchTables
from aerograph.streaming.late_files import LATE_HOURS, MANIFEST

HOUR = 3_600_000_000
DAY = 24 * HOUR
COUNTS = T.StructType([T.StructField("day", T.LongType()), T.StructField("files", T.LongType()), T.StructField("declared_bytes", T.LongType())])
# one row without a day says up to when files have been delivered
OPEN = T.StructType([*COUNTS.fields, T.StructField("delivered", T.LongType())])


def _sums(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day").agg(F.sum("files").alias("files"), F.sum("declared_bytes").alias("declared_bytes"))


class DailyDeliveries:
    """Tables under ``state_root``: ``late`` (delivery records of late files), ``closed``
    (counts of days that no file can be in time for) and ``open`` (those of other days, as of
    each batch)."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.tables = BatchTables(spark, state_root, {"late": MANIFEST, "closed": COUNTS, "open": OPEN})

    def _open(self, before: int | None = None) -> DataFrame:
        return self.tables.read("open", since=self.tables.last(before), before=before)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        exported, delivered = F.unix_micros("exported_at"), F.unix_micros("delivered_at")
        late = delivered - exported > int(LATE_HOURS * HOUR)
        self.tables.write("late", batch.where(late), batch_id)

        before = self._open(batch_id)
        latest = before.select("delivered").unionByName(batch.select(delivered.alias("delivered"))).agg(F.max("delivered").alias("delivered"))
        in_time = batch.where(~late).select(F.floor(exported / DAY).alias("day"), F.lit(1).alias("files"), F.coalesce("declared_bytes", F.lit(0)).alias("declared_bytes"))
        days = _sums(before.where("day IS NOT NULL").select(*COUNTS.names).unionByName(in_time))
        until = latest.first()[0] or 0
        is_closed = (F.col("day") + 1) * DAY + int(LATE_HOURS * HOUR) <= until
        self.tables.write("closed", days.where(is_closed), batch_id)
        self.tables.write("open", days.where(~is_closed).unionByName(latest, allowMissingColumns=True), batch_id)

    def late_files(self) -> DataFrame:
        return self.tables.read("late")

    def days(self) -> DataFrame:
        """``export_day`` (UTC) with ``files`` and ``declared_bytes`` of those in time, and
        ``late_files``.  Files without an export time count nowhere."""
        counts = _sums(self.tables.read("closed").unionByName(self._open().where("day IS NOT NULL").select(*COUNTS.names)))
        late = self.late_files().groupBy(F.floor(F.unix_micros("exported_at") / DAY).alias("day")).agg(F.count("*").alias("late_files"))
        every = counts.join(late, "day", "full").fillna(0, ["files", "declared_bytes", "late_files"])
        return every.select(F.date_from_unix_date(F.col("day").cast("int")).alias("export_day"), "files", "declared_bytes", "late_files")

    def start(self, manifest: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        w = manifest.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint_dir)
        if available_now:
            w = w.trigger(availableNow=True)
        return w.start()
