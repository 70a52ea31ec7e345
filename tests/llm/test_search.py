"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerograph.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k=10):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in df.items()}
    out = []
    for item, text in set(items):
        scores = []
        for i, c in counted:
            m = 100 - 90 + 90 * c.total() * n // total
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]), i))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def made_up():
    """Texts of common and rare words, copies, odd rows, and items that quote them."""
    rng = random.Random(6)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 3000}"
    texts = [" ".join(word() for _ in range(rng.choice([3, 30, 200]))) for _ in range(400)]
    texts += [texts[7]] * 30 + [None, "", "., !", "É é ÉCOLE école STRASSE straße", "w1 " * 20_000, "A-b_c d٣"]
    items = [(i, " ".join(rng.choice(texts[:400]).split()[:20])) for i in range(40)]
    items += [(90, None), (91, "!"), (92, "nowhere found"), (93, "École B w1 w1"), (94, "w1"), (3, items[3][1]), (4, "w2 w5")]
    return list(enumerate(texts)), items


@pytest.mark.parametrize("block", [1 << 20, 50])
def test_best_documents(spark, made_up, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    docs, items = made_up if block > 50 else (made_up[0], made_up[1][:6])
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).withColumns({"score": F.lit(1), "item": F.lit(1), "length": F.lit(1)})
    found = search.rank_documents(d, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == ranked(docs, items)


def test_pairs_that_never_meet_are_bounded_tighter():
    lists = {(0, 0): [9, 5], (1, 1): [8, 7], (2, 2): [3, 1], (2, 3): [4], (3, 3): [2]}
    plan = search.plan([(0, 1), (2, 3)], lists, k=2)
    assert plan.pairs == [(2, 3), (0, 1)] and list(plan.bounds) == [4, 13] and plan.reached == 7  # 17 without pairs


def test_empty_tables_and_rows_without_id(spark, made_up):
    docs = spark.createDataFrame([*made_up[0][:50], (None, made_up[0][0][1]), made_up[0][2]], "doc_id long, text string")
    items = spark.createDataFrame(made_up[1], "item_id long, text string")
    assert search.rank_documents(docs.limit(0), items).count() == search.rank_documents(docs, items.limit(0)).count() == 0
    found = search.rank_documents(docs, items.where("item_id = 3"), k=60)
    rows = found.collect()
    assert all(r.doc_id is not None for r in rows) and sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    assert [r.doc_id for r in rows].count(2) == 2 * bool([r for r in rows if r.doc_id == 2])
