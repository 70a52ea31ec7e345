"""Finding windows of text that occur more than once in a corpus.

Comparing every window of every document would shuffle many times the corpus.  Instead
each window is filed under its *anchor*, the short stretch inside it with the lowest hash.
Equal windows have equal anchors, and neighbouring windows mostly share theirs, so a
document becomes a chain of *paths*: runs of windows around one anchor.  Only one short
row per path is shuffled.  A path whose content occurred before repeats as a whole.  Where
paths around one anchor differ, the first of each content is left to a finer comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aerograph.llm.hashing import Stretches

#: Bits that hold a position while the lowest hash is sought: texts of up to 2**28 items.
POSITION = np.uint64((1 << 28) - 1)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


@dataclass
class Paths:
    """The paths of one document: windows ``starts[i]`` to ``ends[i]`` (exclusive), their
    anchor's hash and the hash of all that they cover."""

    anchors: np.ndarray
    contents: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def paths_of(codes: np.ndarray, window: int, anchor: int) -> Paths:
    if len(codes) < window:
        none = np.zeros(0, np.int64)
        return Paths(none, none, none, none)
    if len(codes) > POSITION:
        raise ValueError(f"a text has {len(codes)} items; at most {POSITION} can be compared")
    stretches = Stretches(codes)
    seeds = stretches.every(anchor)
    lowest = sliding_min((seeds & ~POSITION) | np.arange(len(seeds), dtype=np.uint64), window - anchor + 1) & POSITION
    starts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    ends = np.append(starts[1:], len(lowest))
    contents = stretches(starts, ends + window - 1)
    return Paths(seeds[lowest[starts]].view(np.int64), contents.view(np.int64), starts, ends)


def placed(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Names of stretches by what they hold and where they start, so that a name never
    fits another text that has the same document id."""
    return hashes.view(np.int64) ^ (starts.astype(np.int64) << 24)


def path_rows(codes: Callable, window: int, anchor: int, within: bool) -> Callable:
    """For mapInPandas over (doc, text).  ``start`` is the path's first window, or 0 if
    repeats within a document don't count.  Of equal contents in one batch only the first
    competes under its anchor; the others are known repeats, get ``~start`` and are spread
    evenly, so a text with very many copies doesn't gather in one task."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [paths_of(codes(text), window, anchor) for text in batch["text"]]
            sizes = [len(p.starts) for p in found]
            if not sum(sizes):
                continue
            doc = np.repeat(batch["doc"].to_numpy(np.int64), sizes)
            anchors, contents, start = (np.concatenate([getattr(p, k) for p in found]) for k in ("anchors", "contents", "starts"))
            if not within:
                start = np.zeros_like(start)
            order = np.lexsort((start, doc, contents))
            doc, anchors, contents, start = doc[order], anchors[order], contents[order], start[order]
            new = np.concatenate([[True], contents[1:] != contents[:-1]])
            once = new | np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])])
            doc, anchors, contents, start, new = doc[once], anchors[once], contents[once], start[once], new[once]
            anchors = np.where(new, anchors, contents ^ (doc * 0x9E3779B97F4A7C1 + start * 0xFF51AFD7ED55))
            yield pd.DataFrame({"anchor": anchors, "content": contents, "doc": doc, "start": np.where(new, start, ~start)})

    return rows


def repeated_paths(docs: DataFrame, codes: Callable, window: int, anchor: int, within: bool) -> DataFrame:
    """``doc, path, anchor, repeats`` of the paths of ``docs`` (doc, text) that repeat an
    earlier one as a whole, and of those to compare more finely (``repeats`` false).
    Earlier means a smaller ``doc`` or, if ``within``, also an earlier start.  ``path``
    names a path by content and start (see ``placed``)."""
    rows = docs.where("doc IS NOT NULL AND text IS NOT NULL").mapInPandas(
        path_rows(codes, window, anchor, within), "anchor long, content long, doc long, start int"
    )
    around = W.partitionBy("anchor")
    first = F.rank().over(W.partitionBy("anchor", "content").orderBy("doc", "start")) == 1
    return (
        rows.repartition("anchor")
        .sortWithinPartitions("anchor", "content", "doc", "start")
        .withColumn("differ", F.min("content").over(around) != F.max("content").over(around))
        .withColumn("repeats", ~first | (F.col("start") < 0))
        .where("repeats OR differ")
        .withColumn("start", F.when(F.col("start") < 0, F.bitwise_not("start")).otherwise(F.col("start")).cast("long"))
        .select("doc", F.col("content").bitwiseXOR(F.shiftleft("start", 24)).alias("path"), "anchor", "repeats")
    )
