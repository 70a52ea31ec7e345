"""Near-duplicate documents: a join on the Jaccard similarity of word n-gram sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aerograph.llm.hashing import Stretches, mixed, word_codes
from aerograph.llm.tables import spool
from aerograph.operators.iterative import connected_components

#: Documents that are compared with each other in one task; larger buckets are split.
BLOCK = 2048
#: Distinct n-grams that are compared at a time.
COLUMNS = 4096
#: Bytes that a task hands on at a time.
SENT_BYTES = 1 << 24
#: n-grams that are hashed at a time.
CHUNK = 4096


def choose_bands(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most rows a band can have, hence the fewest false candidates, so
    that at most ``most_hashes`` hashes find a pair at ``threshold`` with chance ``recall``."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1)
    for rows in range(2, most_hashes):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows > most_hashes:
            return best
        best = (bands, rows)
    return best


def gram_set(text: str | None, n: int) -> np.ndarray:
    """The hashes of the distinct ``n``-word sequences of a text, sorted; a shorter text is
    one sequence, one without words has none."""
    codes = word_codes(text)
    return np.unique(Stretches(codes).every(min(n, len(codes)))) if len(codes) else codes


def band_keys(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash: per band a hash of the lowest values under ``rows`` hash functions."""
    factors = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    lowest = np.full(bands * rows, ~np.uint64(0))
    for at in range(0, len(grams), CHUNK):
        np.minimum(lowest, (grams[at : at + CHUNK, None] * factors).min(axis=0), out=lowest)
    places = np.arange(1, rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mixed((mixed(lowest.reshape(bands, rows)) * (places | np.uint64(1))).sum(axis=1)).view(np.int64)


def signatures(n: int, bands: int, rows: int):
    """For mapInPandas over (doc, text); texts without words are left out."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc"], batch["text"]):
                grams = gram_set(text, n)
                if len(grams):
                    out.append((int(doc), f"{mixed(grams).sum():016x}{np.bitwise_xor.reduce(mixed(grams * grams)):016x}", band_keys(grams, bands, rows)))
            yield pd.DataFrame(out, columns=["doc", "grams", "bands"])

    return sign


def members(n: int, bands: int, rows: int):
    """For mapInPandas over (doc, text, buckets): for each bucket block the document is
    compared in, its n-gram hashes (shortened to 32 bits) and band keys."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["key", "left", "right", "doc", "band", "part", "keys", "grams"]
        for batch in batches:
            out, size = [], 0
            for doc, text, buckets in zip(batch["doc"], batch["text"], batch["buckets"]):
                grams = gram_set(text, n)
                keys = band_keys(grams, bands, rows).astype(np.int32).tobytes()
                short = np.unique(grams.astype(np.uint32)).tobytes()
                for b in buckets:
                    own = int(doc) % b["parts"]
                    for other in range(b["parts"]):
                        out.append((b["key"], min(own, other), max(own, other), int(doc), b["band"], own, keys, short))
                        size += len(short)
                if size > SENT_BYTES:
                    yield pd.DataFrame(out, columns=columns)
                    out, size = [], 0
            yield pd.DataFrame(out, columns=columns)

    return send


def in_common(grams: list[np.ndarray]) -> np.ndarray:
    """By pair: how many hashes two sets share."""
    _, codes = np.unique(np.concatenate(grams), return_inverse=True)
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    mine = np.bincount(codes)[codes] > 1  # what only one has adds nothing
    order = np.argsort(codes[mine], kind="stable")
    codes, owner = codes[mine][order], owner[mine][order]
    column = np.cumsum(np.diff(codes, prepend=-1) > 0) - 1
    common = np.zeros((len(grams), len(grams)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [at, at + COLUMNS])
        table = np.zeros((len(grams), column[high - 1] - at + 1), np.float32)
        table[owner[low:high], column[low:high] - at] = 1
        common += table @ table.T
    return common


def compare(docs: np.ndarray, parts: np.ndarray | None, band: int, keys: np.ndarray, grams: list[np.ndarray], threshold: float) -> pd.DataFrame:
    """By document of one bucket block: the number of similar ones (``links``) and the
    smallest one that links lead to (``dst``).  A pair counts in the first band that it
    shares, and only across ``parts`` if these are given."""
    sizes = np.array([len(g) for g in grams])
    common = in_common(grams)
    alike = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(alike, False)
    if parts is not None:
        alike &= parts[:, None] != parts
    counts, root = np.zeros(len(docs), np.int64), np.arange(len(docs))
    for i in range(len(docs)):
        partners = np.flatnonzero(alike[i])
        if len(partners):
            counts[i] = np.count_nonzero(~(keys[partners, :band] == keys[i, :band]).any(axis=1))
            joined = np.unique(np.append(root[partners], root[i]))
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    return pd.DataFrame({"src": docs, "dst": docs[root], "links": counts})


def verify(threshold: float):
    """For mapInPandas over the rows of ``members``, sorted by bucket block."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []

        def closed() -> pd.DataFrame:
            once = {(row[1], row[-1]): row for row in held}  # rows may repeat
            blocks, docs, bands, parts, keys, grams = zip(*once.values())
            order = np.argsort(docs)
            keys = np.stack([np.frombuffer(keys[i], np.int32) for i in order])
            _, left, right = blocks[0]
            return compare(np.array(docs)[order], np.array(parts)[order] if left < right else None, bands[0], keys, [np.frombuffer(grams[i], np.uint32) for i in order], threshold)

        for batch in batches:
            out = []
            blocks = zip(batch["key"], batch["left"], batch["right"])
            for row in zip(blocks, *[batch[c] for c in ("doc", "band", "part", "keys", "grams")]):
                if held and row[0] != held[0][0]:
                    out.append(closed())
                    held = []
                held.append(row)
            if out:
                yield pd.concat(out)
        if held:
            yield closed()

    return links


def similarity_classes(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """``doc_id, class_id, n_links, n_copies``, one row for each document id.

    Two texts are linked if their sets of ``n``-word sequences have a Jaccard similarity of
    ``threshold`` or more.  ``class_id`` is the smallest id that links lead to, ``n_links``
    the number of different texts linked with the document's own, and ``n_copies`` the
    number of other documents with the same set.  MinHash bands find a pair at the
    threshold with chance ``recall`` and more similar ones more surely; every candidate
    pair is then compared in full.

    Texts without words stand alone.  Documents without an id are left out.  Rows with the
    same id count as one document with all their texts.
    """
    bands, rows = choose_bands(threshold, recall)
    keyed = docs.select(F.col("doc_id").alias("doc"), "text")
    signed = spool(
        keyed.where("doc IS NOT NULL").mapInPandas(signatures(n, bands, rows), "doc long, grams string, bands array<long>"), "signatures"
    )
    # copies are compared once, by the first of them
    firsts = signed.groupBy("grams").agg(F.min_by(F.struct("doc", "bands"), "doc").alias("first"), F.count_distinct("doc").alias("copies"))
    firsts = spool(firsts.select("grams", "first.doc", "first.bands", "copies"), "distinct-texts")
    banded = firsts.select("doc", F.posexplode("bands").alias("band", "hash"))
    full = banded.groupBy("band", "hash").agg(
        F.count("*").alias("size"), F.min("doc").alias("least"), F.bit_xor(F.xxhash64("doc")).alias("who")
    )
    # the same documents often meet in many bands; comparing them in the first is enough
    buckets = full.where("size > 1").groupBy("size", "least", "who").agg(F.min(F.struct("band", "hash")).alias("at"))
    parts = F.ceil(F.col("size") / BLOCK).cast("int").alias("parts")
    places = (
        banded.join(buckets.select("at.band", "at.hash", parts), ["band", "hash"])
        .groupBy("doc")
        .agg(F.collect_list(F.struct(F.xxhash64("band", "hash").alias("key"), "band", "parts")).alias("buckets"))
    )
    sent = keyed.join(places, "doc").mapInPandas(
        members(n, bands, rows), "key long, left int, right int, doc long, band int, part int, keys binary, grams binary"
    )
    block = ["key", "left", "right"]
    found = spool(
        sent.repartition(*block).sortWithinPartitions(*block).mapInPandas(verify(threshold), "src long, dst long, links long"), "links"
    )
    links = found.groupBy("src").agg(F.sum("links").alias("n_links"))
    classes = connected_components(firsts.select(F.col("doc").alias("id")).distinct(), found.where("src <> dst").select("src", "dst"))
    by_text = (
        firsts.join(classes, firsts["doc"] == classes["id"])
        .join(links, firsts["doc"] == links["src"], "left")
        .select("grams", "component", F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.col("copies") - 1).alias("n_copies"))
    )
    return (
        keyed.where("doc IS NOT NULL").select("doc").distinct()
        .join(signed.select("doc", "grams").join(by_text, "grams").groupBy("doc").agg(F.min("component").alias("component"), F.max("n_links").alias("n_links"), F.max("n_copies").alias("n_copies")), "doc", "left")
        .select(
            F.col("doc").alias("doc_id"),
            F.coalesce("component", "doc").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("n_copies", F.lit(0)).alias("n_copies"),
        )
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near-duplicates, that with the smallest id.
    Of rows that repeat the id one stays; rows without an id all stay."""
    firsts = similarity_classes(docs).where("doc_id = class_id").select("doc_id")
    one = F.row_number().over(W.partitionBy("doc_id").orderBy(F.xxhash64("text"))).alias("one")
    rows = docs.join(firsts, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"), one).where("one = 1")
    return rows.select("row.*").unionByName(docs.where("doc_id IS NULL"))
