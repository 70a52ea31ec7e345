"""Shared helpers of the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.session import scratch_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def spool(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint directory and read
    it back: later steps neither recompute it nor depend on the executors that
    made it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df`` but those that ``names`` will replace."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def by_doc(docs: DataFrame) -> DataFrame:
    """``docs`` as ``doc`` (its doc_id), ``text`` and, if there are more columns, a struct
    ``others`` of them, so that no name of theirs can clash with an operator's own."""
    others = without(docs, ["doc_id", "text"])
    return docs.select(F.col("doc_id").alias("doc"), "text", *([F.struct(*others).alias("others")] if others else []))


def as_before(docs: DataFrame, made: list[str]) -> list[Column]:
    """From a frame that came from ``by_doc(docs)``: the columns that ``docs`` had, but
    those that ``made`` replaces."""
    own = {"doc_id": F.col("doc"), "text": F.col("text")}
    return [(own[c.lower()] if c.lower() in own else F.col("others").getField(c)).alias(c) for c in without(docs, made)]
