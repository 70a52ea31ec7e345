"""Quality rules: text statistics and an n-gram likelihood ratio against trusted text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.llm.tables import without
from aerograph.operators.joins import broadcast_if_small
from aerograph.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Rules that reject a document whatever its likelihood.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Hash buckets of the two multinomials.
BUCKETS = 1 << 15
#: Trusted documents are dealt into so many parts; no document is compared with its own part.
FOLDS = 5
#: Ratios of examples are counted in steps of a thousandth.
RATIO_DIGITS = 3


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def grams_of(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``words``) by n-gram: the ``bucket`` of each word and of each pair that
    a word forms with the one before (the first word: with none)."""
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")
    placed = docs.select("*", F.posexplode("words").alias("at", "word"))
    both = F.array(bucket(F.lit(1), "word"), bucket(F.lit(2), F.get("words", F.col("at") - 1), "word"))
    return placed.select(*without(docs, ["words"]), F.explode(both).alias("bucket"))


def fold() -> Column:
    """The part, from 0 to FOLDS - 1, to which ``doc_id`` belongs."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")


def text_statistics(docs: DataFrame) -> DataFrame:
    """From ``docs`` (row, text): ``row`` and the counts that the rules use, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (all 0 for a null
    or empty text).  Lines without a word never count as duplicates.

    If three-word windows repeat, they are sorted by hash, which makes equal ones
    neighbours.  The starts of those that have an equal neighbour, in order, each add three
    words, or as many as lie before the next start.  Each step is a projection of its own,
    so no array is computed per element."""
    content = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words, hashes, windows, repeats = F.col("words"), F.col("hashes"), F.col("windows"), F.col("repeats")
    hashed = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
    placed = F.when(~unique, F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    twin = lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"])
    covered = F.transform(repeats, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(repeats, i + 1) - at, F.lit(3))))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    return (
        docs.select("row", words_of(F.col("text")).alias("words"), lines.alias("lines"), F.regexp_count(content, F.lit(SYMBOLS)).alias("n_symbols"))
        .select(
            "row",
            "n_symbols",
            F.size("words").alias("n_words"),
            F.char_length(F.array_join("words", "")).alias("word_chars"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            F.slice(hashed, 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("hashes"),
        )
        .select("row", *counts, placed.alias("windows"))
        .select("row", *counts, F.sort_array(F.transform(F.filter(windows, twin), lambda w: w["at"])).alias("repeats"))
        .select(
            "row",
            *[F.col(c).cast("long").alias(c) for c in counts],
            F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
        )
    )


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``bucket, log_ratios``: for each fold, the log of an n-gram's share in the trusted documents of
    all other folds over its share in all documents, both smoothed by one count.

    The n-grams of all ``docs`` are counted, and all of ``trusted`` (doc_id) mark the target.
    The model has FOLDS times BUCKETS numbers whatever the size of the corpus."""
    ids = broadcast_if_small(trusted.select("doc_id").distinct().withColumn("fold", fold()))
    words = docs.select("doc_id", "text").join(ids, "doc_id", "left").select("fold", words_of(F.col("text")).alias("words"))
    parts = [f"t{k}" for k in range(FOLDS)]
    counts = grams_of(words).groupBy("bucket").agg(F.count("*").alias("n"), *[F.count_if(F.col("fold") == k).alias(t) for k, t in enumerate(parts)])
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    cells = materialize(counts.join(every, "bucket", "right").fillna(0))
    total = cells.agg(*[F.sum(c).alias(c) for c in ("n", *parts)]).first()
    share = lambda part, whole: F.ln((part + 1) / (whole + BUCKETS))

    def log_ratio(own: str) -> Column:
        others = [t for t in parts if t != own]
        whole = sum(total[t] for t in others)
        return share(sum(F.col(t) for t in others), whole) - share(F.col("n"), total["n"]) if whole else F.lit(0.0)

    return cells.select("bucket", F.array(*map(log_ratio, parts)).alias("log_ratios"))


def _key() -> list[Column]:
    """A document's id and a hash of its text, which tells apart documents of one id."""
    return [F.col("doc_id").alias("key"), F.xxhash64("text").alias("print")]


def _joined(rows: DataFrame, figures: DataFrame) -> DataFrame:
    """``rows`` with the ``figures`` of the same ``key`` and ``print``, if there are any."""
    theirs = figures.withColumnsRenamed({"key": "their_key", "print": "their_print"})
    same = F.col("key").eqNullSafe(F.col("their_key")) & F.col("print").eqNullSafe(F.col("their_print"))
    return rows.join(theirs, same, "left").drop("their_key", "their_print")


def measure(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """``key`` and ``print`` of each of ``docs``, the counts of ``text_statistics``, ``ratio`` (the
    mean log-likelihood ratio of its words and word pairs; null without words) and
    ``base_failed``."""
    grams = grams_of(docs.select(*_key(), fold().alias("fold"), words_of(F.col("text")).alias("words")))
    ratio = F.avg(F.get("log_ratios", F.col("fold"))).alias("ratio")
    scores = grams.join(F.broadcast(ratios), "bucket").groupBy("key", "print").agg(ratio)
    # aggregated, so that conditions on the counts aren't pushed into the steps that make
    # them, where whole arrays would be computed anew for each element
    counted = text_statistics(docs.select(F.struct(*_key()).alias("row"), "text"))
    counted = counted.groupBy("row").agg(F.first(F.struct(*COUNTS)).alias("counts")).select("row.*", "counts.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return _joined(counted, scores).withColumn("base_failed", failed)


def best_cut(good: np.ndarray, bad: np.ndarray, good_n: np.ndarray | None = None, bad_n: np.ndarray | None = None) -> float:
    """The ratio below which documents are rejected: where the share of ``bad`` above it and
    the share of ``good`` below it have the lowest sum, midway between two examples.  If
    several places are equally good, the lowest; minus infinity if no cut is better than none.
    ``good_n`` and ``bad_n`` tell how often each ratio occurs (default: once)."""
    if not len(good) or not len(bad):
        return float("-inf")
    values = np.unique(np.concatenate([good, bad]))
    cuts = np.concatenate([[-np.inf], (values[1:] + values[:-1]) / 2])

    def below(ratios, n):
        order = np.argsort(ratios)
        sums = np.concatenate([[0], np.cumsum(np.ones(len(ratios)) if n is None else n[order])])
        return sums[np.searchsorted(ratios[order], cuts)] / sums[-1]

    return float(cuts[np.argmin(np.round(below(good, good_n) + 1 - below(bad, bad_n), 12))])


def judge(docs: DataFrame, trusted: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """``docs`` with its text statistics, ``ratio``, ``base_failed`` and ``kept``.

    ``ratio`` compares trusted text with the whole corpus (see ``measure``).  A document is
    kept if it passes the fixed rules and its ratio isn't below the cut that best separates
    good from bad examples (see ``best_cut``).  These are all documents of ``trusted`` and of
    ``rejected`` (doc_id) that pass the fixed rules.  No document shapes the ratios that it is
    measured by, so good examples score like any unseen good text.  Without examples of both
    kinds only the fixed rules decide.  Columns of the new names are replaced."""
    figures = materialize(measure(docs, likelihood_ratios(docs, trusted)))
    cut = float("-inf")
    if rejected is not None:
        examples = trusted.select("doc_id", F.lit(True).alias("good")).unionAll(rejected.select("doc_id", F.lit(False))).distinct()
        known = figures.where("NOT base_failed AND ratio IS NOT NULL").join(examples, F.col("key") == F.col("doc_id"))
        found = known.groupBy("good", F.round("ratio", RATIO_DIGITS).alias("ratio")).agg(F.count("*").alias("n")).collect()
        sides = [[r for r in found if r.good == kind] for kind in (True, False)]
        cut = best_cut(*[np.array([r.ratio for r in side]) for side in sides], *[np.array([r.n for r in side]) for side in sides])
    made = [*COUNTS, "ratio", "base_failed"]
    carried = without(docs, [*made, "kept"])
    judged = _joined(docs.select(*_key(), F.struct(*carried).alias("row")), figures)
    kept = ~F.col("base_failed") & (F.coalesce("ratio", F.lit(0.0)) >= cut)
    return judged.select(*[F.col("row").getField(c).alias(c) for c in carried], *made, kept.alias("kept"))
