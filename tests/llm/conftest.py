import random

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"
#: Names that the operators use for columns of their own.
CLASHING = ("doc", "row", "words", "path", "edge", "key", "print", "bucket", "at", "size", "range", "shard", "kept", "n_words", "score")


def sentence(rng: random.Random, n: int) -> str:
    """Invented words, most of them unique."""
    return " ".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") + str(rng.randrange(10**rng.choice((1, 4)))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Made-up documents: shared passages, copies, edited copies, loops, nulls, an empty
    and a long text, repeated rows, and a row without an id."""
    rng = random.Random(5)
    shared = [sentence(rng, 40) for _ in range(3)]
    rows = []
    for i in range(40):
        parts = [sentence(rng, rng.randrange(90)), rng.choice(shared) if i % 3 == 0 else "", sentence(rng, rng.randrange(60))]
        rows.append((i, "\n".join(parts)))
    base = sentence(rng, 120)
    rows += [(50 + i, base) for i in range(5)]
    for i in range(8):
        words = base.split()
        words[10 * i + 3] = "edited"
        rows.append((60 + i, " ".join(words)))
    rows += [(70, "la la " * 60), (71, "aaaa" * 50), (72, None), (73, ""), (74, " \n "), (75, "é漢字 " * 30), (76, sentence(rng, 20_000))]
    rows += [rows[3], rows[72 - 20], (None, base)]
    return [(i, t, "xx" if i is None or i % 2 else None, f"s{(i or 0) % 3}") for i, t in rows]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def clashing(docs):
    return docs.withColumns({name: F.lit(7) for name in CLASHING})


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
