"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

    run(spark, "/data/tables")

reads the tables ``documents``, ``labels`` and ``benchmark``.  Each stage is written to the
shared checkpoint folder before the next one reads it, so a lost executor repeats at most
part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.llm import jobs
from aerograph.llm.benchmarks import find_benchmarks
from aerograph.llm.sharding import balanced_shards, record_size
from aerograph.llm.similar import drop_near_duplicates
from aerograph.llm.tables import read_table, spool, without


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return jobs.rate(docs, spark, tables_dir).where("kept").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without benchmark passages."""
    return find_benchmarks(docs, read_table(spark, tables_dir, "benchmark")).where("NOT contaminated").select(*docs.columns)


def sample_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample that meets the target shares of sources, languages and topics if each
    document is used ``repeat_weight`` times."""
    return jobs.mix(docs).where("sampled").select(*without(docs, ["repeat_weight"]), "repeat_weight")


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their ``shard`` and their ``slot`` in it."""
    return balanced_shards(docs, jobs.SHARDS, record_size(), F.col("doc_id"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_clean),
    ("mixture", sample_mixture),
    ("shards", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = spool(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
