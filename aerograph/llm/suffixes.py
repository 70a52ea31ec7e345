"""Removing byte strings that an earlier document already has, by suffix sorting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.llm.hashing import BYTE_CODES, Stretches, byte_codes, text_bytes
from aerograph.llm.repeats import paths_of, repeated_paths
from aerograph.llm.spans import windows_in
from aerograph.llm.tables import as_before, by_doc, spool
from aerograph.operators.joins import broadcast_if_small
from aerograph.session import materialize

#: Bytes of the stretch that files a string.  Longer ones are shared by fewer strings that
#: differ, shorter ones make fewer paths.
ANCHOR_BYTES = 24
#: Text bytes that are sorted at a time.
BLOCK_BYTES = 1 << 22
#: The pieces around an anchor that has more of them are dealt out string by string.
FREQUENT_PIECES = 1 << 12


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` (bytes) in order of at least their first ``depth`` bytes.

    In two stages: suffixes smaller than their successor are sorted directly; the others
    follow from these.  The buckets of first bytes are gone through in ascending order.
    A suffix larger than its successor starts with the same or a greater byte, so its
    successor's place is known when its bucket is reached, and gives its own.
    """
    n = len(text)
    # larger than the successor: the next different byte is smaller, or the text ends
    turn = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    falls = np.append(text[turn[1:]] < text[turn[:-1]], True)
    larger = np.repeat(falls, np.diff(turn, prepend=-1))
    direct = np.flatnonzero(~larger)
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    keys = [np.ascontiguousarray(eights[direct + k]).view(">u8").ravel().astype(np.uint64) for k in range(0, depth, 8)]
    direct = direct[np.lexsort(keys[::-1])]
    direct = np.split(direct, np.cumsum(np.bincount(text[direct], minlength=256))[:-1])
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(sorted_part: np.ndarray) -> None:
        before = sorted_part[sorted_part > 0] - 1
        before = before[larger[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        values, at = np.unique(first[order], return_index=True)
        for value, part in zip(values, np.split(before[order], at[1:])):
            waiting[value].append(part)

    done = []
    if n and larger[-1]:
        waiting[text[-1]].append(np.array([n - 1]))
    for bucket in range(256):
        while waiting[bucket]:  # runs of one byte feed their own bucket
            part = waiting[bucket].pop(0)
            done.append(part)
            induce(part)
        done.append(direct[bucket])
        induce(direct[bucket])
    return np.concatenate(done)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix but the first: how many bytes, up to ``depth``, it shares with the
    one before it."""
    shared = np.zeros(max(0, len(suffixes) - 1), np.int64)
    alive = np.arange(len(shared))
    for k in range(depth):
        alive = alive[text[suffixes[alive] + k] == text[suffixes[alive + 1] + k]]
        shared[alive] += 1
    return shared


def open_paths(window: int):
    """For mapInPandas over (doc, text, paths): the bytes of the named paths."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, wanted in zip(batch["doc"], batch["text"], batch["paths"]):
                if wanted is not None:
                    data, own = text_bytes(text), paths_of(byte_codes(text), window, ANCHOR_BYTES)
                    _, once = np.unique(own.contents, return_index=True)
                    for i in once[np.isin(own.contents[once], wanted)]:
                        piece = data[own.starts[i] : own.ends[i] + window - 1].tobytes()
                        out.append((own.anchors[i], int(doc), own.contents[i], piece))
            yield pd.DataFrame(out, columns=["anchor", "doc", "path", "piece"])

    return rows


def open_strings(window: int):
    """For mapInPandas over (doc, text, paths): each string of the named paths by its hash,
    and where in its path it starts."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, wanted in zip(batch["doc"], batch["text"], batch["paths"]):
                codes = byte_codes(text)
                own = paths_of(codes, window, ANCHOR_BYTES)
                _, once = np.unique(own.contents, return_index=True)
                once = once[np.isin(own.contents[once], wanted)]
                starts, sizes = own.starts[once], own.ends[once] - own.starts[once]
                at = windows_in(starts, own.ends[once])
                each = lambda values: np.repeat(values, sizes)
                strings = Stretches(codes)(at, at + window).view(np.int64)
                yield pd.DataFrame({"anchor": each(own.anchors[once]), "string": strings, "doc": int(doc), "path": each(own.contents[once]), "at": at - each(starts)})

    return rows


def earlier_frequent_strings(texts: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """What ``earlier_strings`` finds, for ``paths`` (doc, paths) around frequent anchors.

    The first document of each string is found by an aggregate that combines before the
    shuffle, so neither an anchor nor a string has to fit into the memory of one task."""
    opened = texts.join(paths, "doc").mapInPandas(open_strings(window), "anchor long, string long, doc long, path long, at int")
    strings = spool(opened, "frequent-strings")
    key = ["anchor", "string"]
    shared = strings.groupBy(*key).agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return strings.join(shared, key).where("doc > first").groupBy("doc", "path").agg(F.collect_list("at").alias("strings"))


def earlier_strings(window: int):
    """For mapInPandas over (anchor, doc, path, piece), sorted by anchor: for each piece
    that has strings of an earlier document, where in it they start."""

    def related(block: pd.DataFrame) -> pd.DataFrame:
        """The pieces with a string whose hash occurs twice; the others share none."""
        sizes = block["piece"].str.len().to_numpy(np.int64)
        owner = np.repeat(np.arange(len(block)), sizes)
        hashes = Stretches(BYTE_CODES[np.frombuffer(b"".join(block["piece"]), np.uint8)]).every(window)
        at = np.flatnonzero(owner[: len(hashes)] == owner[window - 1 :])
        order = np.argsort(hashes[at])
        twin = np.flatnonzero(np.diff(hashes[at][order]) == 0)
        return block.iloc[np.unique(owner[at[order[np.concatenate([twin, twin + 1])]]])]

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = related(block)
        if block.empty:
            return pd.DataFrame(columns=["doc", "path", "strings"], dtype=object)
        sizes = block["piece"].str.len().to_numpy(np.int64)
        ends = np.cumsum(sizes)
        text = np.frombuffer(b"".join(block["piece"]), np.uint8)
        owner = np.repeat(np.arange(len(block)), sizes)
        suffixes = sort_suffixes(text, window)
        suffixes = suffixes[suffixes + window <= ends[owner[suffixes]]]
        group = np.concatenate([[0], np.cumsum(common_prefixes(text, suffixes, window) < window)])
        doc = block["doc"].to_numpy(np.int64)[owner[suffixes]]
        first = np.full(group[-1] + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, group, doc)
        late = np.sort(suffixes[doc > first[group]])
        mine = owner[late]
        at = late - (ends - sizes)[mine]
        who, cut = np.unique(mine, return_index=True)
        strings = pd.Series(np.split(at, cut[1:]) if len(who) else [], dtype=object)  # also when nothing repeats
        return pd.DataFrame({"doc": block["doc"].to_numpy()[who], "path": block["path"].to_numpy()[who], "strings": strings})

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["piece"].str.len().sum())
            if size >= BLOCK_BYTES:  # the last anchor may go on in the next batch
                block = pd.concat(held, ignore_index=True)
                last = block["anchor"].to_numpy() == block["anchor"].iloc[-1]
                if not last.all():
                    yield compare(block[~last])
                held, size = [block[last]], int(block["piece"][last].str.len().sum())
        if held:
            yield compare(pd.concat(held, ignore_index=True))

    return rows


def cut_udf(window: int):
    """Of a text: its size in bytes, the removed runs, and the bytes that stay."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            out = []
            for text, paths, partly in zip(*columns):
                data = text_bytes(text)
                removed = np.zeros(len(data), bool)
                if paths is not None or partly is not None:
                    own = paths_of(byte_codes(text), window, ANCHOR_BYTES)
                    whole = np.isin(own.contents, [] if paths is None else paths)
                    at = [windows_in(own.starts[whole], own.ends[whole])]
                    for part in [] if partly is None else partly:
                        starts = own.starts[own.contents == part["path"]]
                        at.append((starts[:, None] + np.asarray(part["strings"])).ravel())
                    at = np.concatenate(at)
                    cover = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + window, minlength=len(data) + 1)
                    removed = np.cumsum(cover[:-1]) > 0
                spans = np.count_nonzero(np.diff(removed, prepend=False) & removed)
                out.append((len(data), int(removed.sum()), spans, data[~removed].tobytes()))
            yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def drop_repeated_strings(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``:
    the UTF-8 bytes that no string of ``window`` bytes covers that also starts in a document
    with a smaller doc_id.

    All are judged on the input, and no string crosses documents.  Null texts are empty.
    Repeats inside one document stay, as do documents without an id; rows with the same id
    count as one document.  Cuts may fall inside a character, so ``kept`` is binary.
    Columns of the new names are replaced.

    Paths (see ``repeats``) of which an earlier document has an exact copy go as a whole.
    Of the rest, only pieces that share an anchor with a different piece can have strings
    in common; their suffixes are sorted and neighbours compared.  Around anchors with very
    many pieces, single strings are compared by their hashes instead.
    """
    keyed = by_doc(docs)
    texts = keyed.select("doc", "text")
    marks = spool(repeated_paths(texts, byte_codes, window, ANCHOR_BYTES, within=False), "repeated-strings")
    gathered = lambda df, name, column: df.groupBy("doc").agg(F.collect_list(column).alias(name))
    unlike = marks.where("NOT repeats")
    frequent = materialize(unlike.groupBy("anchor").count().where(F.col("count") > FREQUENT_PIECES).select("anchor"))
    crowded = None if frequent.isEmpty() else broadcast_if_small(frequent)
    few = gathered(unlike if crowded is None else unlike.join(crowded, "anchor", "left_anti"), "paths", "path")
    pieces = texts.join(few, "doc", "left").withColumn("doc", F.col("doc").cast("string")).mapInPandas(open_paths(window), "anchor long, doc long, path long, piece binary")
    partly = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        earlier_strings(window), "doc long, path long, strings array<int>"
    )
    if crowded is not None:
        many = gathered(unlike.join(crowded, "anchor", "left_semi"), "paths", "path")
        partly = partly.unionByName(earlier_frequent_strings(texts, many, window))
    made = ["n_bytes", "n_removed", "n_spans", "kept"]
    return (
        keyed.join(gathered(marks.where("repeats"), "paths", "path"), "doc", "left")
        .join(gathered(partly, "partly", F.struct("path", "strings")), "doc", "left")
        .withColumn("cut", cut_udf(window)("text", "paths", "partly"))
        .select(*as_before(docs, made), *[F.col("cut").getField(c).alias(c) for c in made])
    )
