"""The text operators applied to the tables ``documents``, ``benchmark``, ``labels``,
``pages`` and ``conversations`` of a folder, with production settings.

Each function takes ``(spark, tables_dir)``, works on whole tables and texts, and returns
one row per input row (or conversation) with counts and digests of the operator's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aerograph.llm import archives, benchmarks, chat, language, mixing, quality, repair, search, secret_scan, sharding, similar, spans, suffixes
from aerograph.llm.tables import read_table
from aerograph.session import materialize, scratch_path

SHARDS = 24
#: Of the documents, those with this remainder of the id's CRC are kept from training.
HELD_OUT, FOLDS = 2, 4


def sampled_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the probability and the weight that meet the target mix, and
    whether the sample has it."""
    return mix(read_table(spark, tables_dir, "documents")).drop("text")


def mix(docs: DataFrame) -> DataFrame:
    attributes = {"mix_source": F.col("source"), "mix_lang": F.col("lang"), "mix_topic": mixing.topic()}
    temperatures = {"mix_source": 0.7, "mix_lang": 0.8, "mix_topic": 1.0}
    tokens = F.size(F.split(F.coalesce("text", F.lit("")), r"\s+"))
    return mixing.sample_to_targets(docs, attributes, tokens, temperatures, [F.col("doc_id")])


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """All conversations rendered and read back."""
    # rows that repeat a turn are messages of their own
    repeat = F.row_number().over(W.partitionBy("conv_id", "turn").orderBy("role", "text"))
    events = turns.select(
        "conv_id", F.struct("turn", repeat.alias("repeat")).alias("message"), F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text"
    )
    return chat.conversation_digests(chat.render(chat.fold_events(events)))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in contiguous shards of near-equal size."""
    sized = read_table(spark, tables_dir, "documents").select(
        "doc_id", sharding.record_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    )
    return sharding.balanced_shards(sized, SHARDS, F.col("size"), F.col("doc_id")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text, learned from the labelled texts that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    found = language.identify_language(docs.select("doc_id", "text"), docs.where(~held_out).select("doc_id", "lang", "text"), chance)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmarks.find_benchmarks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without strings of 50 bytes that earlier ones have."""
    cut = suffixes.drop_repeated_strings(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rated_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text statistics of every document and whether the rules keep it."""
    return rate(read_table(spark, tables_dir, "documents").select("doc_id", "text"), spark, tables_dir).drop("text")


def rate(docs: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = read_table(spark, tables_dir, "labels")
    return quality.judge(docs, labels.where("quality = 1 AND NOT toxic <=> 1"), labels.where("quality = 0"))


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without sequences of 20 words that occurred before."""
    cut = spans.drop_repeated_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return similar.similarity_classes(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    pages = read_table(spark, tables_dir, "pages")
    folder = scratch_path(spark, "archives")
    found = archives.read_archives(archives.write_archives(pages, folder), folder)
    of_page = lambda name: F.col(name).cast(pages.schema["page_id"].dataType).alias(name)
    return found.select(of_page("page_id"), "payload_bytes", "payload_digest", "record_type", of_page("refers_to"))


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts and places."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.NOVEL)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The faults of each conversation, its cheapest repair, and a digest of what it gives."""
    plans = materialize(repair.plan_repairs(turns))
    digests = repair.repaired_digests(turns, plans)
    return plans.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
