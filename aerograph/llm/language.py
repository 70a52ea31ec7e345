"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  One binary classifier per bit, a weight for each
hashed byte n-gram, predicts that bit of a text's language; the codeword that the
predictions miss least names the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.llm.hashing import BYTE_CODES, Stretches
from aerograph.llm.tables import without

UNKNOWN = "und"
GRAM_BYTES = 4
BUCKETS = 1 << 16
#: About so many documents of each language are used for training.
TRAINING_ROWS = 2_000
#: Texts whose best codeword leads by less are marked ambiguous.
MIN_LEAD = 0.1
LETTER = re.compile(r"[^\W\d_]")
NO_LETTERS = re.compile(r"[\W\d_]+")


def codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1, any two of which differ in half of the bits or more: rows
    of a Hadamard matrix, without the columns on which all agree."""
    if n < 2:
        return np.ones((n, 1), int)
    size = 1 << n.bit_length()
    parity = np.array([[bin(i & j).count("1") % 2 for j in range(1, size)] for i in range(1, n + 1)])
    bits = 1 - 2 * parity
    return bits[:, np.abs(bits.sum(axis=0)) < n]


def gram_buckets(text: str) -> np.ndarray:
    """The bucket of each byte n-gram of a text in lower case; runs of anything but
    letters count as one space."""
    data = np.frombuffer(NO_LETTERS.sub(" ", f" {text.lower()} ").encode("utf-8", "replace"), np.uint8)
    return (Stretches(BYTE_CODES[data]).every(GRAM_BYTES) >> np.uint64(48)).astype(np.int64)


def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For mapInPandas over (lang, text)."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            counts = np.zeros(BUCKETS, np.int64)
            for text in texts:
                counts += np.bincount(gram_buckets(text), minlength=BUCKETS)
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})


def train(labelled: DataFrame, chance: Column) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (lang, text) and, by bucket and bit, the log of an
    n-gram's share in languages with the bit set over its share in the others.

    ``chance`` is an even number from 0 to 1 by row; rows are used up to a chance that
    gives about TRAINING_ROWS for each language.  The counts have at most BUCKETS rows for
    each language, whatever the size of the corpus."""
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").withColumn("chance", chance)
    rates = known.groupBy("lang").agg((F.lit(float(TRAINING_ROWS)) / F.count("*")).alias("rate"))
    chosen = known.join(F.broadcast(rates), "lang").where("chance < rate").select("lang", "text")
    counts = chosen.mapInPandas(count_grams, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.zeros((len(langs), BUCKETS))
    table[np.searchsorted(langs, counts["lang"]), counts["bucket"]] = counts["n"]
    shares = (table + 0.5) / (table.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    codes = codewords(len(langs))
    side = lambda sign: np.stack([shares[codes[:, b] == sign].mean(axis=0) if (codes[:, b] == sign).any() else np.full(BUCKETS, 1 / BUCKETS) for b in range(codes.shape[1])], axis=1)
    return langs, np.log(side(1) / side(-1)).astype(np.float32)


def predict_udf(langs: list[str], weights: np.ndarray):
    codes = codewords(len(langs))

    def decode(text: str | None) -> tuple[str, float, bool]:
        if not langs or not LETTER.search(text or ""):
            return UNKNOWN, 0.0, True
        buckets = gram_buckets(text)
        # the mean log-ratio of a bit is its vote; sure votes weigh more in the loss
        votes = weights[buckets].sum(axis=0) / max(1, len(buckets))
        loss = np.log1p(np.exp(-4.0 * votes * codes)).sum(axis=1)
        odds = np.exp(loss.min() - loss)
        best, share = int(loss.argmin()), odds / odds.sum()
        second = np.partition(share, -2)[-2] if len(langs) > 1 else 0.0
        return langs[best], float(share[best]), bool(share[best] - second < MIN_LEAD)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([decode(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return predict


def identify_language(docs: DataFrame, labelled: DataFrame, chance: Column) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, learned from
    ``labelled`` (see ``train``).

    Whole texts are read and nothing but the text counts.  A null text, one without a
    letter, or any text if nothing could be learned gets ``und`` and score 0.  Columns of
    the new names are replaced.
    """
    made = ["lang_pred", "score", "ambiguous"]
    predicted = predict_udf(*train(labelled, chance))(docs["text"])
    kept = [docs[c] for c in without(docs, made)]
    nested = docs.select(F.struct(*kept).alias("row"), predicted.alias("found"))
    return nested.select(*[F.col("row").getField(c).alias(c) for c in without(docs, made)], *[F.col("found").getField(c).alias(c) for c in made])
