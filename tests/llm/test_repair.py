"""Repairs of conversations against trying all edits; all messages are made up."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from aerograph.llm import jobs, repair

LEGAL = re.compile(r"(s?(ua)+)?")
SYMBOLS = "suaxSUAX-"


def outcome(symbols, audit):
    """The cost of ``audit`` on ``symbols``, or None if it doesn't fit."""
    cost, roles, at = 0, "", 0
    for edit in audit:
        if edit == "I":
            cost, roles = cost + 3, roles + "?"
            continue
        if at == len(symbols):
            return None
        symbol, at = symbols[at], at + 1
        if edit == "D":
            cost += 4
        elif symbol == "-" or edit == "K" and symbol.lower() == "x":
            return None
        else:
            cost += 3 * symbol.isupper() + 3 * (edit == "R")
            roles += symbol.lower() if edit == "K" else "?"
    fits = any(LEGAL.fullmatch("".join(r)) for r in itertools.product(*["ua" if r == "?" else r for r in roles]))
    return cost if at == len(symbols) and fits else None


def plain(symbols):
    audits = ("".join(a) for n in range(len(symbols), len(symbols) + 3) for a in itertools.product("DIKR", repeat=n))
    return min((cost, audit) for audit in audits if (cost := outcome(symbols, audit)) is not None)


def test_edits_are_the_cheapest():
    rng = random.Random(1)
    some = ["", *SYMBOLS, *("".join(p) for p in itertools.product("suaA-", repeat=2)), *("".join(rng.choice(SYMBOLS) for _ in range(n)) for n in (3, 4) for _ in range(25))]
    assert repair.cheapest_edits(some) == [plain(s) for s in some]


def test_long_and_shared_conversations():
    rng = random.Random(2)
    long = ["ua" * 5000, "".join(rng.choice("uuaaasAU-") for _ in range(3000))]
    many = ["".join(rng.choice("uaUA-") for _ in range(rng.randrange(12))) for _ in range(2000)] + long
    found = repair.cheapest_edits(many)
    assert found[-2] == (0, "K" * 10_000)
    assert all(outcome(s, a) == c for s, (c, a) in zip(many[:60], found))
    for symbols, (cost, audit) in zip(many, found):  # message by message, without rules
        ways = {(0, 0): (0, "")}
        for symbol in symbols:
            ways = repair.combined(ways, repair.symbol_matrix(symbol))
        ends = [(c, "".join(repair.pieces(e))) for (_, end), (c, e) in repair.combined(ways, repair.insertions()).items() if end in repair.COMPLETE]
        assert min(ends) == (cost, audit)
    assert len(repair.recurring_pairs("\n".join(many))[0]) < sum(map(len, many)) / 2


def expected(rows):
    """Counts, edits and the repaired lines of one conversation (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    faults, symbols, seen = [], "", set()
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        symbol = "-" if fault in ("blank", "duplicate") else role[:1] if role[:1] in ("s", "u", "a") else "x"
        symbols += symbol.upper() if fault == "truncated" else symbol
    (cost, audit), lines, left = plain(symbols), [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            lines.append((role if edit == "K" else "assistant" if lines and lines[-1][0][0] == "u" else "user", text))
    turns = {t for t, *_ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), lines


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    texts = ["Hello.", "Yes!", "and then", "", " \n", None, "Why?  \n", "é.", "a: b\nc."]
    turn = lambda: rng.choice([None, *range(6)])
    return {c: [(turn(), rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]), rng.choice(texts)) for _ in range(rng.randrange(1, 6))] for c in range(60)}


def test_repaired_conversations(spark, conversations):
    rows = [(c, *m) for c, ms in conversations.items() for m in ms]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4).withColumns({"fault": F.lit(1), "audit": F.lit(2), "copy": F.lit(3)})
    got = {r[0]: tuple(r)[1:] for r in jobs.repaired_conversations(turns).collect()}
    assert got == {c: expected(ms)[0] for c, ms in conversations.items()}
    messages = repair.repair(turns, repair.plan_repairs(turns)).orderBy("conv_id", "place").collect()
    for c, ms in conversations.items():
        mine = [m for m in messages if m.conv_id == c]
        assert [(m.role, m.text) for m in mine] == expected(ms)[1] and [m.place for m in mine] == list(range(1, len(mine) + 1))
    assert jobs.repaired_conversations(turns.limit(0)).count() == 0
