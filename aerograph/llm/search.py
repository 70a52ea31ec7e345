"""Ranked search of all documents for a set of items, with term-pair bounds.

A document can reach an item's best ten only if its terms could add up to the tenth score.
The terms of an item are taken in pairs.  For each pair an intersection list, made from all
documents, holds the best joint scores: its head bounds what both terms give any document,
tighter than the sum of their own maxima when they seldom meet, and its tenth is a score
that ten documents surely reach.  Documents that have only terms whose bounds stay below are
never looked at.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aerograph.llm.tables import spool

#: Terms are runs of ASCII letters and digits and all non-ASCII characters; A-Z are lowered.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Terms of all items that are searched together; more are searched in several passes.
BLOCK_TERMS = 1 << 20


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


@dataclass
class Statistics:
    """Of all documents with terms: their number and terms, and the weight of each term."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, term: np.ndarray, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of ``length`` terms."""
        norm = 10 + 90 * length * self.documents // self.terms
        return self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm))


def count_terms(vocabulary: dict[bytes, int]):
    """For mapInPandas over (doc_id, text): the number of terms of each document, and which
    of the vocabulary it has how often."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = terms_of(text)
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                if words:
                    out.append((doc, len(words), list(counts), list(counts.values())))
            yield pd.DataFrame(out, columns=["doc_id", "length", "terms", "counts"], dtype=object)

    return rows


class Postings:
    """The documents of one batch by term: where they stand in it and what the term adds."""

    def __init__(self, batch: pd.DataFrame, statistics: Statistics):
        sizes = batch["terms"].str.len().to_numpy(np.int64)
        term, tf = (np.concatenate([*batch[c], []]).astype(np.int64) for c in ("terms", "counts"))
        at = np.repeat(np.arange(len(batch)), sizes)
        impact = statistics.impacts(term, tf, batch["length"].to_numpy(np.int64)[at])
        order = np.argsort(term, kind="stable")
        self.at, self.impact = at[order], impact[order]
        self.ends = np.searchsorted(term[order], np.arange(len(statistics.weights) + 1))

    def __getitem__(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.ends[term], self.ends[term + 1])
        return self.at[part], self.impact[part]


def best(scores: np.ndarray, docs: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores stand; equal ones by document."""
    if len(scores) > k:
        reach = np.partition(scores, -k)[-k]
        able = np.flatnonzero(scores >= reach)
        return able[np.lexsort((docs[able], -scores[able]))[:k]]
    return np.lexsort((docs, -scores))


def intersections(pairs: list[tuple[int, int]], statistics: Statistics, k: int):
    """For mapInPandas over counted documents: by pair of terms the ``k`` highest joint
    scores of documents that have both.  A pair of one term twice is that term alone."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tops = [np.zeros(0, np.int64)] * len(pairs)
        for batch in batches:
            postings = Postings(batch, statistics)
            for i, (one, other) in enumerate(pairs):
                at, joint = postings[one]
                if one != other:
                    at2, impact2 = postings[other]
                    _, here, there = np.intersect1d(at, at2, assume_unique=True, return_indices=True)
                    joint = joint[here] + impact2[there]
                if len(joint):
                    tops[i] = np.sort(np.concatenate([tops[i], joint]))[-k:]
        yield pd.DataFrame({"pair": np.repeat(np.arange(len(pairs)), [len(t) for t in tops]), "joint": np.concatenate([*tops, np.zeros(0, np.int64)])})

    return rows


@dataclass
class Plan:
    """How one item is searched: its pairs of terms by ascending bound, what all pairs up to
    each can add at most, and a score that ``k`` documents reach."""

    pairs: list[tuple[int, int]]
    bounds: np.ndarray
    reached: int


def paired(terms: list[int], weights: np.ndarray) -> list[tuple[int, int]]:
    """Terms of similar weight two by two; the last may be alone."""
    terms = sorted(terms, key=lambda t: (-weights[t], t))
    return [(*sorted(terms[i : i + 2]),) if i + 1 < len(terms) else (terms[i], terms[i]) for i in range(0, len(terms), 2)]


def plan(pairs: list[tuple[int, int]], lists: dict[tuple[int, int], list[int]], k: int) -> Plan:
    head = lambda pair: max(lists.get(pair, ()), default=0)
    most = {p: max(head(p), head((p[0], p[0])), head((p[1], p[1]))) for p in pairs}
    pairs = sorted(pairs, key=most.get)
    tenths = [lists[q][k - 1] for p in pairs for q in (p, (p[0], p[0]), (p[1], p[1])) if len(lists.get(q, [])) >= k]
    return Plan(pairs, np.cumsum([most[p] for p in pairs]), max(tenths, default=1))


def search(plans: list[Plan], statistics: Statistics, k: int):
    """For mapInPandas over counted documents: by item the ``k`` best of them."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64)
        scores, docs = [none] * len(plans), [none] * len(plans)
        for batch in batches:
            postings, ids = Postings(batch, statistics), batch["doc_id"].to_numpy(np.int64)
            total = np.zeros(len(ids), np.int64)
            for i, p in enumerate(plans):
                reached = max(p.reached, scores[i][-1] if len(scores[i]) == k else 1)
                # documents with none but the first pairs can't reach the score
                enough = int(np.searchsorted(p.bounds, reached))
                met = [postings[t] for pair in p.pairs[enough:] for t in set(pair)]
                at = np.unique(np.concatenate([none, *[m[0] for m in met]]))
                for where, impact in met:
                    total[where] += impact
                for rest in range(enough - 1, -1, -1):
                    gone = total[at] + p.bounds[rest] < reached
                    total[at[gone]] = 0
                    at = at[~gone]
                    for t in set(p.pairs[rest]):
                        where, impact = postings[t]
                        if len(where) and len(at):
                            place = np.minimum(np.searchsorted(where, at), len(where) - 1)
                            total[at] += np.where(where[place] == at, impact[place], 0)
                able = at[total[at] >= reached]
                every, named = np.concatenate([scores[i], total[able]]), np.concatenate([docs[i], ids[able]])
                total[at] = 0
                top = best(every, named, k)
                scores[i], docs[i] = every[top], named[top]
        yield pd.DataFrame({"item": np.repeat(np.arange(len(plans)), [len(s) for s in scores]), "doc_id": np.concatenate([none, *docs]), "score": np.concatenate([none, *scores])})

    return rows


def search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    items = [set(terms_of(t)) for t in texts]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items)))}
    counted = spool(docs.select("doc_id", "text").mapInPandas(count_terms(vocabulary), "doc_id long, length long, terms array<int>, counts array<int>"), "counted-terms")
    documents, terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    df = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the items' terms
        df[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in df], np.int64)
    statistics = Statistics(documents, terms, weights)

    sought = [paired([vocabulary[t] for t in item if df[vocabulary[t]]], weights) for item in items]
    pairs = sorted({q for ps in sought for a, b in ps for q in ((a, b), (a, a), (b, b))})
    ranked = counted.where("doc_id IS NOT NULL AND size(terms) > 0")
    joint = ranked.mapInPandas(intersections(pairs, statistics, k), "pair int, joint long")
    order = F.row_number().over(W.partitionBy("pair").orderBy(F.desc("joint")))
    lists: dict[tuple[int, int], list[int]] = {}
    for r in joint.withColumn("order", order).where(F.col("order") <= k).orderBy("pair", "order").collect():  # k rows a pair
        lists.setdefault(pairs[r["pair"]], []).append(r["joint"])
    plans = [plan(ps, lists, k) for ps in sought]
    return ranked.mapInPandas(search(plans, statistics, k), "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each of ``items`` (item_id, text) the ``k``
    documents of ``docs`` (doc_id, text) with the highest scores above 0, by the terms that
    they share; equal scores by ascending doc_id.

    All documents count in the statistics; those without an id aren't ranked, and rows with
    equal id are documents of their own.  Null and empty texts have no terms, and an item
    that shares none has no rows.  Equal rows of ``items`` are one item.  The items are read
    in blocks of ``BLOCK_TERMS`` terms, each searched in one pass over the documents' terms.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col("item_id"), "text").distinct()
    found = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long, text string")

    def searched(block: list) -> DataFrame:
        names = spark.createDataFrame([(i, r["item_id"], r["text"]) for i, r in enumerate(block)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}, text string")
        return search_block(docs, [r["text"] for r in block], k).join(F.broadcast(names), "item").select("item_id", "doc_id", "score", "text")

    block, size = [], 0
    for row in wanted.toLocalIterator():
        block.append(row)
        size += len(row["text"] or "") // 4
        if size >= BLOCK_TERMS:
            found, block, size = found.unionByName(searched(block)), [], 0
    if block:
        found = found.unionByName(searched(block))
    rank = F.row_number().over(W.partitionBy("item_id", "text").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
