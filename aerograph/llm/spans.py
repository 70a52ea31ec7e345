"""Removing word sequences that occurred before, anywhere in a corpus.

Windows of words could be the edges of a De Bruijn graph, but a row for each would be many
times the corpus.  Instead each document is cut into runs of windows around one anchor (see
``repeats``), and a run that occurred before is removed as a whole.  Where runs around an
anchor differ, those that come first are opened into single windows, and these are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerograph.llm.hashing import Stretches, text_bytes
from aerograph.llm.repeats import paths_of, placed, repeated_paths
from aerograph.llm.tables import as_before, by_doc, spool

#: Words of the stretch that files a window.
ANCHOR_WORDS = 5


def words_in(text: str | None) -> list[bytes]:
    return text_bytes(text).tobytes().split()


def codes_of(words: list[bytes]) -> np.ndarray:
    """One hash per word.  Sums over letters, which do for short stretches, can be equal for
    long words that differ."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def word_codes(text: str | None) -> np.ndarray:
    return codes_of(words_in(text))


def windows_in(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start to before its end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def open_paths(window: int):
    """For mapInPandas over (doc, text, paths): the edges of the named paths."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, text, wanted in zip(batch["doc"], batch["text"], batch["paths"]):
                if wanted is not None:
                    codes = word_codes(text)
                    paths = paths_of(codes, window, ANCHOR_WORDS)
                    mine = np.isin(placed(paths.contents, paths.starts), wanted)
                    at = windows_in(paths.starts[mine], paths.ends[mine])
                    edges = Stretches(codes)(at, at + window).view(np.int64)
                    found.append(pd.DataFrame({"edge": edges, "doc": int(doc), "start": at}))
            if found:
                yield pd.concat(found)

    return rows


def cut_udf(window: int):
    """Of a text: the number of words, of removed words, and the kept words."""

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            out = []
            for text, paths, edges in zip(*columns):
                words = words_in(text)
                removed = np.zeros(len(words), bool)
                if paths is not None or edges is not None:
                    codes = codes_of(words)
                    own = paths_of(codes, window, ANCHOR_WORDS)
                    whole = np.isin(placed(own.contents, own.starts), [] if paths is None else paths)
                    single = Stretches(codes).every(window)
                    single = np.isin(placed(single, np.arange(len(single))), [] if edges is None else edges)
                    at = np.concatenate([windows_in(own.starts[whole], own.ends[whole]), np.flatnonzero(single)])
                    cover = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                    removed = np.cumsum(cover[:-1]) > 0
                kept = b" ".join([words[i] for i in np.flatnonzero(~removed)])
                out.append((len(words), int(removed.sum()), kept.decode()))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])

    return cut


def drop_repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: the words that no repeat
    covers, joined by one space.

    Words are runs without ASCII white space.  A repeat is a sequence of ``window`` words
    that also starts earlier: in a document with a smaller doc_id or before it in the same
    one.  All are judged on the input.  Null texts have no words.  Documents without an id
    keep all words and take none from others.  Rows with the same id and text count as one
    document and are cut alike.  Columns of the new names are replaced.
    """
    keyed = by_doc(docs)
    texts = keyed.select("doc", "text")
    marks = spool(repeated_paths(texts, word_codes, window, ANCHOR_WORDS, within=True), "repeated-spans")
    gathered = lambda df, name, column: df.groupBy("doc").agg(F.collect_list(column).alias(name))
    branching = gathered(marks.where("NOT repeats"), "paths", "path")
    edges = texts.join(branching, "doc", "left").withColumn("doc", F.col("doc").cast("string")).mapInPandas(open_paths(window), "edge long, doc long, start long")
    order = F.rank().over(W.partitionBy("edge").orderBy("doc", "start"))
    later = edges.withColumn("order", order).where("order > 1")
    cuts = gathered(later, "edges", F.col("edge").bitwiseXOR(F.shiftleft("start", 24)))
    repeated = gathered(marks.where("repeats"), "paths", "path")
    made = ["n_words", "n_removed", "kept_text"]
    return (
        keyed.join(repeated, "doc", "left")
        .join(cuts, "doc", "left")
        .withColumn("cut", cut_udf(window)("text", "paths", "edges"))
        .select(*as_before(docs, made), *[F.col("cut").getField(c).alias(c) for c in made])
    )
