"""Repairing the structure of conversations with the cheapest edits.

A repaired conversation is an optional system message and then pairs of a user's and an
assistant's message.  Each message is one symbol: its role and its fault.  What a symbol
costs, from each state of that structure to each other, is a small matrix; matrices combine
by adding costs and keeping the cheaper, together with the edits that they stand for.  Pairs
of symbols that recur in many conversations become rules (Re-Pair), and the matrix of a rule
is made once for all conversations that use it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What keeping a truncated message costs besides.
UNFINISHED = 3
LEGAL = ("su", "ua", "au")

#: States of a repaired conversation by the last role; from each, where a role leads.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
COMPLETE = (START, ASSISTANT)
#: A message that must go; others are their role's letter, in upper case if truncated.
GONE, OTHER_ROLE, BETWEEN = "-", "x", "\n"
FIRST_RULE = 0x10000
#: Edit texts up to this length are stored as such, longer ones as two parts.
PLAIN = 64


class Edits:
    """A text of edits made of two others, which several texts may share."""

    __slots__ = ("left", "right", "size")

    def __init__(self, left, right):
        self.left, self.right, self.size = left, right, length(left) + length(right)


def length(edits: str | Edits) -> int:
    return len(edits) if isinstance(edits, str) else edits.size


def joined(left: str | Edits, right: str | Edits) -> str | Edits:
    if not length(left):
        return right
    if not length(right):
        return left
    return left + right if isinstance(left, str) and isinstance(right, str) and len(left) + len(right) <= PLAIN else Edits(left, right)


def pieces(edits: str | Edits) -> Iterator[str]:
    todo = [edits]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            yield part
        else:
            todo += [part.right, part.left]


def precedes(one: str | Edits, other: str | Edits) -> bool:
    """Whether ``one`` is less than ``other``; parts that both share are not read."""
    left, right = [one], [other]
    while left and right:
        a, b = left.pop(), right.pop()
        if a is b:
            continue
        if isinstance(a, str) and isinstance(b, str):
            n = min(len(a), len(b))
            if a[:n] != b[:n]:
                return a[:n] < b[:n]
            left += [a[n:]] if a[n:] else []
            right += [b[n:]] if b[n:] else []
        elif isinstance(b, str) or not isinstance(a, str) and a.size >= b.size:
            left += [a.right, a.left]
            right.append(b)
        else:
            left.append(a)
            right += [b.right, b.left]
    return not left and bool(right)


#: From state to state: the least cost and its edits; what can't be reached is missing.
Matrix = dict[tuple[int, int], tuple[int, "str | Edits"]]


def add(matrix: Matrix, way: tuple[int, int], cost: int, edits: str | Edits) -> None:
    known = matrix.get(way)
    if known is None or cost < known[0] or cost == known[0] and precedes(edits, known[1]):
        matrix[way] = (cost, edits)


def combined(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest ways through both; of equally cheap ones the least in ASCII order.

    Equally cheap edits of the same messages never begin with each other (what one had
    more would be insertions, and cost more), so the lesser stays so whatever follows."""
    out: Matrix = {}
    for (start, middle), (cost, edits) in first.items():
        for (same, end), (more, others) in second.items():
            if middle == same:
                add(out, (start, end), cost + more, joined(edits, others))
    return out


def insertions() -> Matrix:
    """Going on without a message, or with one or two inserted."""
    stay: Matrix = {(s, s): (0, "") for s in range(4)}
    one = {(a, b): (COSTS[INSERT], INSERT) for role in "ua" for a, b in STEPS[role].items()}
    once = stay | {way: e for way, e in one.items() if way not in stay}
    return combined(once, once)


def symbol_matrix(symbol: str) -> Matrix:
    """What becomes of one message, after any insertions before it."""
    out: Matrix = {(s, s): (COSTS[DELETE], DELETE) for s in range(4)}
    if symbol != GONE:
        more = UNFINISHED if symbol.isupper() else 0
        for role, steps in STEPS.items():
            for a, b in steps.items():
                if role == symbol.lower():
                    add(out, (a, b), COSTS[KEEP] + more, KEEP)
                if role != "s":
                    add(out, (a, b), COSTS[REROLE] + more, REROLE)
    return combined(insertions(), out)


def recurring_pairs(text: str) -> tuple[str, dict[str, str]]:
    """``text`` with recurring pairs of symbols replaced by new ones, again and again until
    no pair recurs, and what each new symbol stands for, in the order of their making.
    Pairs never reach across ``BETWEEN``."""
    rules: dict[str, str] = {}
    while True:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        inside = (codes[:-1] != ord(BETWEEN)) & (codes[1:] != ord(BETWEEN))
        pairs, counts = np.unique(((codes[:-1] << np.uint64(32)) | codes[1:])[inside], return_counts=True)
        often = np.flatnonzero(counts > 2)
        used: set[str] = set()
        for i in often[np.argsort(-counts[often], kind="stable")]:
            pair = chr(int(pairs[i]) >> 32) + chr(int(pairs[i]) & 0xFFFFFFFF)
            if used.isdisjoint(pair):  # the counts of others may have changed
                used.update(pair)
                rule = chr(FIRST_RULE + len(rules))
                rules[rule] = pair
                text = text.replace(pair, rule)
        if not used:
            return text, rules


def cheapest_edits(conversations: list[str]) -> list[tuple[int, str]]:
    """For each string of symbols the least cost of a repair and its edits."""
    distinct = list(dict.fromkeys(conversations))
    text, rules = recurring_pairs(BETWEEN.join(distinct))
    matrices = {s: symbol_matrix(s) for s in set("".join(distinct))}
    for rule, (left, right) in rules.items():
        matrices[rule] = combined(matrices[left], matrices[right])
    done = {}
    for conversation, short in zip(distinct, text.split(BETWEEN)):
        ways: Matrix = {(START, START): (0, "")}
        for symbol in short:
            ways = combined(ways, matrices[symbol])
        ends: Matrix = {}
        for (_, end), (cost, edits) in combined(ways, insertions()).items():
            if end in COMPLETE:
                add(ends, (START, START), cost, edits)
        cost, edits = ends[START, START]
        done[conversation] = (cost, "".join(pieces(edits)))
    return [done[c] for c in conversations]


# -- tables -----------------------------------------------------------------------------


def marked(turns: DataFrame) -> DataFrame:
    """``turns`` with each message's first fault: ``blank``, ``duplicate`` (of role and text
    earlier in the conversation) or ``truncated`` (no end of a sentence)."""
    text = F.col("text")
    copy = F.row_number().over(W.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    return turns.withColumn("copy", copy).withColumn("fault", fault)


IN_ORDER = ("turn", "role", "text")


PLAN_SCHEMA = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, symbols string"


def summarized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For mapInPandas over marked messages in order: one row for each conversation, with a
    symbol for each message."""
    columns = [c.split()[0] for c in PLAN_SCHEMA.split(", ")]
    conv, state = None, None

    def row():
        turns, faults, illegal, symbols, _ = state
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return (conv, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, "".join(symbols))

    for batch in batches:
        out = []
        for conv_id, turn, role, fault in zip(batch["conv_id"], batch["turn"], batch["role"], batch["fault"]):
            if state is None or conv_id != conv:
                if state is not None:
                    out.append(row())
                conv, state = conv_id, [None, dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), 0, [], None]
            if turn is not None:
                turn, seen = int(turn), state[0]
                state[0] = (turn, turn, 1) if seen is None else (seen[0], turn, seen[2] + (turn != seen[1]))
            if fault is not None:
                state[1][fault] += 1
            initial = role[:1]
            if state[4] is not None and state[4] + initial not in LEGAL:
                state[2] += 1
            state[4] = initial
            symbol = GONE if fault in (BLANK, DUPLICATE) else initial if initial in STEPS else OTHER_ROLE
            state[3].append(symbol.upper() if fault == TRUNCATED else symbol)
        yield pd.DataFrame(out, columns=columns)
    if state is not None:
        yield pd.DataFrame([row()], columns=columns)


def planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For mapInPandas over summaries: with the cost and the edits of each repair."""
    for batch in batches:
        if len(batch):
            cost, audit = zip(*cheapest_edits(list(batch["symbols"])))
            yield batch.drop(columns="symbols").assign(cost=cost, audit=audit)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """For each conversation of ``turns`` (conv_id, turn, role, text) its faults and its
    cheapest repair: ``conv_id, gaps`` (missing turns), ``blank, duplicate, truncated,
    illegal`` (neighbouring roles that can't follow each other), ``cost`` and ``audit``, one
    letter an edit in order (K keep, R new role, D delete, I insert).

    Messages are taken by turn, nulls first, and equal turns by role and text.  Null roles
    and texts are empty.  A conversation passes through one task as a stream; of each
    message one letter is held.
    """
    rows = filled(turns).repartition("conv_id")
    plans = marked(rows).sortWithinPartitions("conv_id", *IN_ORDER, "copy").select("conv_id", F.col("turn").cast("string").alias("turn"), "role", "fault")
    plans = plans.withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(summarized, PLAN_SCHEMA)
    plans = plans.mapInPandas(planned, PLAN_SCHEMA.replace("symbols string", "cost long, audit string"))
    return plans.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def filled(turns: DataFrame) -> DataFrame:
    empty = lambda c: F.coalesce(c, F.lit("")).alias(c)
    return turns.select("conv_id", "turn", empty("role"), empty("text"))


def edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For mapInPandas over the edits of each conversation followed by its messages: the
    repaired messages."""
    audit, at, last, place, conv = "", 0, "", 0, None

    def inserted():
        """Insertions that stand before the next message."""
        nonlocal at, last, place
        while at < len(audit) and audit[at] == INSERT:
            last = "assistant" if last[:1] == "u" else "user"
            at, place = at + 1, place + 1
            yield (conv, place, last, "", INSERT)

    for batch in batches:
        out = []
        for conv_id, edits, role, text in zip(batch["conv_id"], batch["audit"], batch["role"], batch["text"]):
            if edits is not None:
                out += inserted()
                audit, at, last, place, conv = edits, 0, "", 0, conv_id
                continue
            out += inserted()
            edit = audit[at]
            at += 1
            if edit != DELETE:
                last = role if edit == KEEP else "assistant" if last[:1] == "u" else "user"
                place += 1
                out.append((conv, place, last, text, edit))
        yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text", "edit"])
    yield pd.DataFrame(list(inserted()), columns=["conv_id", "place", "role", "text", "edit"])


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, edit``: the messages of ``turns`` after the edits of
    ``plans`` (see ``plan_repairs``), each conversation in order within one partition."""
    rows = filled(turns).select("*", F.lit(None).cast("string").alias("audit"))
    heads = plans.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "audit")
    stream = heads.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *IN_ORDER)
    stream = stream.select(F.col("conv_id").cast("string").alias("conv_id"), "audit", "role", "text")
    fixed = stream.mapInPandas(edited, "conv_id string, place long, role string, text string, edit string")
    return fixed.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, digest = None, None
    for batch in batches:
        out = []
        for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
            line = f"{role}:{text}".encode("utf-8", "replace")
            if digest is None or conv_id != conv:
                if digest is not None:
                    out.append((conv, digest.hexdigest()))
                conv, digest = conv_id, sha256(line)
            else:
                digest.update(b"\n" + line)
        yield pd.DataFrame(out, columns=["conv_id", "repaired_sha256"])
    if digest is not None:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: of each repaired conversation's lines ``role:text``;
    those without a message left have no row."""
    lines = repair(turns, plans).select(F.col("conv_id").cast("string").alias("conv_id"), "role", "text")
    return lines.mapInPandas(digested, "conv_id string, repaired_sha256 string").withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
