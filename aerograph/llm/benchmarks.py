"""Finding benchmark passages in documents: an exact containment join of word windows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aerograph.llm.tables import as_before, by_doc
from aerograph.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Between words: ASCII characters other than digits and lower-case letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Consecutive words that make a shingle.
SHINGLE = 4
#: Most windows that are broadcast at once; more are joined in several blocks.
BLOCK_WINDOWS = 100_000


def words_of(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and all non-ASCII characters."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAKS), "")


def shingle(words: Column, at: Column, size: int) -> Column:
    """A hash of ``size`` words from position ``at``."""
    return F.xxhash64(F.lit(size), *[F.get(words, at + k) for k in range(size)])


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """``window`` (words), ``items`` (sorted ids, as text): each distinct window of
    ``length`` words; shorter items are one window, items without words none."""
    words = items.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    each = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("window"))
    return each.groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))


def doc_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """``docs`` (with ``words``) with each position ``at`` and the ``token`` that starts there."""
    placed = docs.select("*", F.posexplode("words").alias("at", "word"))
    tokens = [shingle(F.col("words"), F.col("at"), s) for s in sizes]
    return placed.drop("word").withColumn("token", tokens[0] if len(tokens) == 1 else F.explode(F.array(*tokens)))


def rarest_shingles(docs: DataFrame, windows: DataFrame, sizes: list[int], blocks: int) -> DataFrame:
    """``windows`` with the ``token`` that is rarest in all of ``docs``, and its ``offset``.

    A document that contains a window contains all its shingles, so to find candidates one
    is enough, and the rarest gives the fewest."""
    each = [
        windows.where(F.least(F.size("window"), F.lit(SHINGLE)) == s)
        .select("*", F.explode(F.sequence(F.lit(0), F.size("window") - s)).alias("offset"))
        .withColumn("token", shingle(F.col("window"), F.col("offset"), s))
        for s in sizes
    ]
    tokens = reduce(DataFrame.unionByName, each)
    distinct = materialize(tokens.select("token").distinct())
    found = doc_shingles(docs, sizes).select("token")
    part = lambda i: distinct.where(F.pmod("token", F.lit(blocks)) == i)
    counts = reduce(DataFrame.unionByName, [found.join(F.broadcast(part(i)), "token") for i in range(blocks)]).groupBy("token").count()
    rated = tokens.join(counts, "token", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    best = rated.groupBy("window").agg(F.min(F.struct("count", "offset", "token")).alias("best"), F.first("items").alias("items"))
    return best.where("best.count > 0").select("window", "items", "best.offset", "best.token")


def find_benchmarks(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence of an item's
    window), ``item_ids`` (as text, sorted; of items with occurring windows) and
    ``contaminated`` (any word hit).

    A window is ``length`` consecutive words of an item (doc_id, text), or all words of a
    shorter one.  Null and empty texts have no words and match nothing.  Rows with equal id
    and text get equal results.  Without items nothing is hit.  Columns of the new names
    are replaced.
    """
    keyed = by_doc(docs).withColumn("print", F.xxhash64("text")).withColumn("words", words_of(F.col("text")))
    windows = materialize(item_windows(items, length))
    sizes = sorted(r[0] for r in windows.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect()) or [SHINGLE]
    blocks = 1 + windows.count() // BLOCK_WINDOWS
    texts = keyed.select("doc", "print", "words")
    wanted = materialize(rarest_shingles(texts, windows, sizes, blocks))
    candidates = doc_shingles(texts, sizes)
    hits = []
    for i in range(blocks):
        block = wanted.where(F.pmod("token", F.lit(blocks)) == i)
        start = F.col("at") - F.col("offset")
        within = (start >= 0) & (start + F.size("window") <= F.size("words"))
        same = F.slice(F.col("words"), F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
        hits.append(candidates.join(F.broadcast(block), "token").where(within).where(same).select("doc", "print", start.alias("start"), (start + F.size("window")).alias("end"), "items"))
    before = F.max("end").over(W.partitionBy("doc", "print").orderBy("start", "end").rowsBetween(W.unboundedPreceding, -1))
    new = F.greatest(F.col("end") - F.greatest(F.col("start"), F.coalesce(before, F.lit(0))), F.lit(0))
    found = (
        reduce(DataFrame.unionByName, hits)
        .distinct()
        .withColumn("new", new)
        .groupBy(F.col("doc").alias("hit_doc"), F.col("print").alias("hit_print"))
        .agg(F.sum("new").alias("hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("ids"))
    )
    same_doc = F.col("doc").eqNullSafe(F.col("hit_doc")) & F.col("print").eqNullSafe(F.col("hit_print"))
    made = ["n_words", "n_hit", "item_ids", "contaminated"]
    hit = F.coalesce("hit", F.lit(0)).cast("long")
    counted = keyed.withColumn("n_words", F.size("words").cast("long")).drop("words")
    return counted.join(found, same_doc, "left").select(
        *as_before(docs, made), "n_words", hit.alias("n_hit"), F.coalesce("ids", F.array().cast("array<string>")).alias("item_ids"), (hit > 0).alias("contaminated")
    )
