"""Conversations rebuilt from an event log and rendered for training.

The log holds messages as they were streamed: pieces that are appended, edits that replace
a message and regenerations that start it anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Event kinds after which a message's earlier events no longer count.
RESETS = ("edit", "regenerate")
OPEN, CLOSE = "### ", "</turn>\n"
#: Control strings and what stands for them inside texts; the first pair keeps this
#: reversible.  Undone in reverse order.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\e"))
#: Roles also escape what ends the header.
ROLE_ESCAPES = (*ESCAPES, (":", "\\c"), ("\n", "\\n"))


def escaped(text: Column, pairs=ESCAPES) -> Column:
    for plain, code in pairs:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column, pairs=ESCAPES) -> Column:
    for plain, code in reversed(pairs):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text``: the final state of each message of a log
    (conv_id, message, seq, kind, role, text).

    By ``seq``, a message is what was appended since its last reset: an ``edit`` or
    ``regenerate`` event drops what came before and contributes its own text, events of
    other kinds append theirs.  Null texts are empty.  The role is that of the message's
    last event.  Messages are folded one by one, so a long conversation is spread over
    tasks.  Events of one message with equal ``seq`` apply in order of kind and text.
    """
    of_message = W.partitionBy("conv_id", "message")
    reset = F.max(F.when(F.col("kind").isin(*RESETS), F.col("seq"))).over(of_message)
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    live = events.withColumn("reset", reset).where("reset IS NULL OR seq >= reset").groupBy("conv_id", "message")
    return live.agg(F.sort_array(F.collect_list(event)).alias("events")).select(
        "conv_id", "message", F.element_at("events", -1)["role"].alias("role"), F.array_join("events.text", "").alias("text")
    )


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id, message, rendered, loss_start, loss_chars``: each message between its
    control strings, and which of its characters count in the training loss (the text of
    ``learned_role``; none of others).  A conversation is the concatenation of its messages
    by ``message``.  Control strings inside texts are escaped; ``read_back`` undoes it."""
    head = F.concat(F.lit(OPEN), escaped(F.coalesce("role", F.lit("")), ROLE_ESCAPES), F.lit(":\n"))
    text = escaped(F.coalesce("text", F.lit("")))
    learned = F.coalesce(F.col("role") == learned_role, F.lit(False))
    return messages.select(
        "conv_id",
        "message",
        F.concat(head, text, F.lit(CLOSE)).alias("rendered"),
        F.char_length(head).alias("loss_start"),
        F.when(learned, F.char_length(text)).otherwise(0).alias("loss_chars"),
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """``rendered`` with ``role``, ``text`` and ``loss_text``, parsed from the output."""
    header_end = F.instr("rendered", ":\n")
    body_end = F.char_length("rendered") - len(CLOSE)
    under_mask = F.substring(F.col("rendered"), F.col("loss_start") + 1, F.col("loss_chars"))
    return rendered.select(
        "*",
        unescaped(F.substring(F.col("rendered"), F.lit(len(OPEN) + 1), header_end - len(OPEN) - 1), ROLE_ESCAPES).alias("role"),
        unescaped(F.substring(F.col("rendered"), header_end + 2, body_end - header_end - 1)).alias("text"),
        unescaped(under_mask).alias("loss_text"),
    )


def digest_conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For mapInPandas over messages sorted by conversation: one row for each.  Only
    running hashes are held, so a conversation may be of any length."""
    conv, state = None, None

    def row():
        turns, loss, n_turns, loss_chars, chars = state
        return (conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    for batch in batches:
        out = []
        for conv_id, role, text, loss_text, chars in zip(*[batch[c] for c in ("conv_id", "role", "text", "loss_text", "chars")]):
            if state is None or conv_id != conv:
                if state is not None:
                    out.append(row())
                conv, state = conv_id, [sha256(), sha256(), 0, 0, 0]
            state[0].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
            state[1].update(loss_text.encode("utf-8", "replace"))
            state[2] += 1
            state[3] += len(loss_text)
            state[4] += chars
        yield pd.DataFrame(out, columns=columns)
    if state is not None:
        yield pd.DataFrame([row()], columns=columns)


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """One row per conversation with counts and digests of what ``read_back`` finds: all
    turns, and the text under the loss mask."""
    parsed = read_back(rendered).select("conv_id", "message", "role", "text", "loss_text", F.char_length("rendered").alias("chars"))
    in_order = parsed.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    # as text, since pandas would turn numbers beside nulls into floats
    digests = in_order.withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(
        digest_conversations,
        "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
    return digests.withColumn("conv_id", F.col("conv_id").cast(rendered.schema["conv_id"].dataType))
