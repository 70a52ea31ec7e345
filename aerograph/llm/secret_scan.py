"""Secrets in texts: known forms, and strings near sensitive words that don't compress.

An identifier or a placeholder is made of words that its surroundings or other texts use too,
so it adds little to them when both are compressed together.  A random key adds nearly all of
its bytes.  What a string adds is measured with Zstandard, primed with the text around it and
with a dictionary of the words that stand near sensitive words anywhere in the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_left
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from operator import or_

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.llm.tables import as_before, by_doc

#: In the order in which spans with equal starts are listed.
ASSIGN, ACCESS, HEX, NOVEL = KINDS = ("assign", "access", "hex", "novel")
#: Each known form with the group that counts and its least length.
FORMS = {
    ASSIGN: (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ACCESS: (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    HEX: (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: What the forms can't do without, in lower case but for ``AKIA``.
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
SENSITIVE = (*ASSIGNED, "credential", "private", "bearer", "pwd")
SENSITIVE_WORD = re.compile(f"(?ai:{'|'.join(SENSITIVE)})")
#: Strings that may be keys: letters and digits in one piece.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
#: How far after a sensitive word a candidate may start, and how much text around it is known.
REACH, AROUND = 48, 256
#: Least bytes that each byte of a key adds.  Pieces are measured that are too short for
#: letter frequencies to matter, so random hex digits count like random letters.
NOVELTY, PIECE = 0.9, 48
DICTIONARY_BYTES = 1 << 15
SPAN = "array<struct<kind: string, start: long, end: long, novelty: double>>"


def mentions(text: Column, words: tuple[str, ...]) -> Column:
    return reduce(or_, [F.contains(F.lower(text), F.lit(w)) for w in words])


def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For mapInPandas over (text): each stretch of a text that has a sensitive word."""
    for batch in batches:
        blocks = ((text, {m.start() // AROUND for m in SENSITIVE_WORD.finditer(text)}) for text in batch["text"])
        yield pd.DataFrame({"stretch": [text[b * AROUND : (b + 1) * AROUND] for text, found in blocks for b in sorted(found)]}, dtype=object)


def identifier_dictionary(docs: DataFrame, size: int = DICTIONARY_BYTES) -> bytes:
    """The words most often found near sensitive words in all ``docs`` (text), up to
    ``size`` bytes, the most frequent last.  Stretches that are copied count once, and words
    of four letters or more are too long to be parts of random keys."""
    stretches = docs.where(mentions(F.col("text"), SENSITIVE)).select("text").mapInPandas(surroundings, "stretch string")
    words = F.explode(F.array_distinct(F.regexp_extract_all("stretch", F.lit("[A-Za-z][a-z]{3,}"), 0))).alias("word")
    counts = stretches.select(F.xxhash64("stretch").alias("print"), words).distinct().groupBy("word").count().where("count > 1")
    top = counts.orderBy(F.desc("count"), "word").limit(size // 5).collect()
    return " ".join(r["word"] for r in reversed(top)).encode()[-size:]


class Novelty:
    """Measures how many bytes a string adds to what is known, per byte of its own."""

    def __init__(self, identifiers: bytes):
        self.identifiers = identifiers

    def __call__(self, text: str, start: int, end: int) -> float:
        around = text[max(0, start - AROUND) : start] + " " + text[end : end + AROUND]
        known = self.identifiers.rjust(8) + b" " + around.encode("utf-8", "replace")
        dictionary = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False)
        own = text[start:end].encode("utf-8", "replace")
        frame = len(compressor.compress(b""))
        return sum(len(compressor.compress(own[i : i + PIECE])) - frame for i in range(0, len(own), PIECE)) / len(own)


def near_sensitive_words(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Candidates that start at most ``REACH`` after a sensitive word and don't overlap
    ``known`` spans (start, kind, end)."""
    words = [m.end() for m in SENSITIVE_WORD.finditer(text)]
    starts, ends = [k[0] for k in known], list(accumulate((k[2] for k in known), max))
    for m in CANDIDATE.finditer(text) if words else ():
        before = bisect(words, m.start())
        overlapping = bisect_left(starts, m.end())
        if before and m.start() - words[before - 1] <= REACH and not (overlapping and ends[overlapping - 1] > m.start()):
            yield m.span()


def secrets_in(text: str, novelty: Novelty) -> list[tuple[str, int, int, float]]:
    """All spans (kind, start, end, novelty) in code points, by start and kind."""
    found = []
    for kind, (form, group, least) in FORMS.items():
        found += [(m.start(), KINDS.index(kind), m.end()) for m in form.finditer(text) if m.end(group) - m.start(group) >= least]
    rated = [(*span, novelty(text, span[0], span[2])) for span in found]
    for start, end in near_sensitive_words(text, sorted(found)):
        if (added := novelty(text, start, end)) >= NOVELTY:
            rated.append((start, KINDS.index(NOVEL), end, added))
    return [(KINDS[kind], start, end, added) for start, kind, end, added in sorted(rated)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``secrets``: every span (kind, start, end, novelty) of a
    known form, and of other strings near sensitive words that don't compress.  Names of short
    words that no other text has can look like keys.

    Positions are code points, ends exclusive.  Spans of one kind don't overlap.  Null and
    empty texts have none, rows with equal text equal ones, and an empty table stays
    empty.  ``novelty`` tells a random key (about 1) from a placeholder.  A column
    named ``secrets`` is replaced.
    """
    dictionary = identifier_dictionary(docs)

    @F.pandas_udf(SPAN)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        novelty = Novelty(dictionary)
        for texts in batches:
            yield pd.Series([[] if t is None else [dict(zip(("kind", "start", "end", "novelty"), s)) for s in secrets_in(t, novelty)] for t in texts], dtype=object)

    # most texts have nothing that any form begins with and needn't leave the JVM
    text = F.col("text")
    worth = mentions(text, SENSITIVE) | F.contains(text, F.lit("AKIA")) | text.rlike("[0-9a-f]{32}")
    return by_doc(docs).withColumn("found", scanned(F.when(worth, text))).select(*as_before(docs, ["secrets"]), F.col("found").alias("secrets"))
