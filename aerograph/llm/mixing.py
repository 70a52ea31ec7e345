"""Sampling and weighting documents so that their tokens meet target shares by several attributes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aerograph.llm.tables import without
from aerograph.operators.joins import broadcast_if_small
from aerograph.session import materialize

#: Patterns that assign a topic, first match first; other texts are "prose".
TOPICS = {"licence": r"(?i)licen[sc]e", "contact": "@", "markup": r"[|<>$%#]{2}| \| "}

#: Tokens of the weighted sample, as a share of all tokens.  At 1 only documents of cells
#: that have more than their target are left out.
SAMPLE_SHARE = 1.0


def topic(text: str = "text", topics: dict[str, str] | None = None) -> Column:
    """The first topic whose pattern occurs in the text; ``prose`` if none does."""
    patterns = (topics or TOPICS).items()
    return F.coalesce(*[F.when(F.col(text).rlike(p), F.lit(name)) for name, p in patterns], F.lit("prose"))


def tempered_targets(cells: DataFrame, attribute: str, temperature: float) -> DataFrame:
    """Target shares in proportion to the observed shares to the power ``temperature``:
    1 keeps the mix, 0 makes all values equal."""
    sums = cells.groupBy(attribute).agg(F.sum("tokens").alias("n")).where("n > 0")
    powered = F.pow(F.col("n"), F.lit(float(temperature)))
    return sums.select(attribute, (powered / F.sum(powered).over(W.partitionBy())).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4, rounds: int = 4) -> DataFrame:
    """Iterative proportional fitting: ``cells`` (the attributes and ``tokens``) with
    ``share``, the share of all tokens that a cell should have.

    Each pass scales the shares attribute by attribute to ``targets`` (attribute value,
    ``target``); values without a target get none.  The passes go on, ``rounds`` to a
    job, until every marginal is within ``tolerance`` of its target.  Targets that no
    weighting can meet together end the passes once they no longer come closer; then the
    last attribute's targets hold and the others are as near as the passes came.
    """
    for name, target in targets.items():
        wanted = target.select(F.col(name).alias("value"), F.col("target").alias(f"target_{name}"))
        cells = cells.join(wanted, F.col(name).eqNullSafe(F.col("value")), "left").drop("value")
    cells = cells.withColumn("share", F.col("tokens").cast("double"))
    for name in targets:
        cells = cells.fillna(0.0, [f"target_{name}"])
    error = float("inf")
    while True:
        for _ in range(rounds):
            for name in targets:
                total = F.sum("share").over(W.partitionBy(name))
                cells = cells.withColumn("share", F.when(total > 0, F.col("share") * F.col(f"target_{name}") / total).otherwise(0.0))
        cells = materialize(cells)
        misses = []
        for name in targets:
            marginal = cells.groupBy(name).agg(F.sum("share").alias("now"), F.first(f"target_{name}").alias("wanted"))
            misses.append(marginal.agg(F.max(F.abs(F.col("now") - F.col("wanted"))).alias("miss")))
        last, error = error, reduce(DataFrame.unionAll, misses).agg(F.max("miss")).first()[0] or 0.0
        if error <= tolerance or error > 0.99 * last:
            return cells.select(*targets, "tokens", "share")


def sample_to_targets(
    docs: DataFrame, attributes: dict[str, Column], tokens: Column, temperatures: dict[str, float], row_key: list[Column], seed: int = 0, sample_share: float = SAMPLE_SHARE
) -> DataFrame:
    """``docs`` with their attributes, ``n_tokens``, ``keep_probability``, ``repeat_weight``
    and ``sampled``.

    Token shares by attribute are raked to tempered targets.  A document should occur as
    often as its cell's wanted share over its present share says, times ``sample_share``.
    Up to 1 that is its probability, and its weight is 1.  Above, it is kept for certain and
    ``repeat_weight`` says how often to use it, so a rare cell never thins out the others.
    The sample meets the targets if its documents count by their weights; it then has
    ``sample_share`` of all tokens.

    A document is kept if a hash of ``row_key`` and ``seed`` falls below its probability.
    The same row thus always meets the same fate, whatever the partitioning, and repeated
    rows share it.  Null attributes form a value of their own.  Documents without tokens
    are kept with weight 1.  Input columns with the names of new ones are replaced.
    """
    carried = without(docs, [*attributes, "n_tokens", "keep_probability", "repeat_weight", "sampled"])
    rated = docs.select(
        F.struct(*[docs[c] for c in carried]).alias("row"),
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *row_key), 11) / float(1 << 53)).alias("chance"),
        *[c.alias(n) for n, c in attributes.items()],
        tokens.cast("long").alias("n_tokens"),
    )
    cells = materialize(rated.groupBy(*attributes).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"))
    raked = rake(cells, {n: tempered_targets(cells, n, temperatures[n]) for n in attributes})
    part = lambda column: F.col(column) / F.sum(column).over(W.partitionBy())
    factors = raked.select(*[F.col(n).alias(f"cell_{n}") for n in attributes], (sample_share * part("share") / part("tokens")).alias("cell_uses"))
    same = reduce(Column.__and__, [F.col(n).eqNullSafe(F.col(f"cell_{n}")) for n in attributes])
    uses = F.coalesce(F.when(F.col("n_tokens") > 0, F.col("cell_uses")), F.lit(1.0))
    probability = F.least(uses, F.lit(1.0))
    return rated.join(broadcast_if_small(factors), same, "left").select(
        *[F.col("row").getField(c).alias(c) for c in carried],
        *attributes,
        "n_tokens",
        probability.alias("keep_probability"),
        F.greatest(uses, F.lit(1.0)).alias("repeat_weight"),
        (F.col("chance") < probability).alias("sampled"),
    )
