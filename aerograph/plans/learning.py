"""Learning from the graph: filling in missing airport elevations.

The imputer chooses among candidate predictors by validation: labelled
airports are split by a hash of their id into a fitting part and a held-out
part, every candidate is fitted on the first and scored by mean absolute error
on the second, and the best candidate is refitted on all labels and applied to
the airports without an elevation.  Candidates are medians over airports that
share a property (own country, region) or are route neighbours, and blends of
them; each falls back to the own-country median and then to the overall median
where it has no support.  Every statistic is a grouped quantile sketch
(``percentile_approx``), so groups of any size aggregate in bounded memory
and no group is collected in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.functions.predicates import is_airport
from aerograph.operators.graph import PropertyGraph
from aerograph.operators.joins import broadcast_if_small
from aerograph.plans.structure import airport_route_edges

QUANTILE_ACCURACY = 10_000
HOLDOUT_BUCKETS = 5  # one bucket in five is held out for validation


def _median(c: str) -> Column:
    return F.percentile_approx(F.col(c).cast("double"), 0.5, QUANTILE_ACCURACY)


def _fit(labelled: DataFrame, targets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Candidate predictions for ``targets`` (id, country, region) from the
    ``labelled`` airports (id, country, region, elev); ``pairs`` are undirected
    route neighbour pairs (id, nb)."""
    overall = labelled.agg(_median("elev")).first()[0]  # one scalar
    by_country = labelled.groupBy("country").agg(_median("elev").alias("country_med"))
    by_region = labelled.groupBy("region").agg(_median("elev").alias("region_med"))
    nb = (
        pairs.join(targets.select("id"), "id", "left_semi")
        .join(labelled.select(F.col("id").alias("nb"), "elev"), "nb")
        .groupBy("id")
        .agg(_median("elev").alias("nb_med"))
    )
    # per-country and per-region medians are one row per group: size-checked
    # broadcasts, so a country holding most airports is no hot shuffle key
    t = (
        targets.join(broadcast_if_small(by_country), "country", "left")
        .join(broadcast_if_small(by_region), "region", "left")
        .join(nb, "id", "left")
    )
    base = F.coalesce(F.col("country_med"), F.lit(overall).cast("double"))
    return t.select(
        "id",
        base.alias("country"),
        F.coalesce("region_med", base).alias("region"),
        F.coalesce("nb_med", base).alias("neighbours"),
        ((base + F.coalesce("nb_med", base)) / 2).alias("country_neighbours"),
        ((base * 3 + F.coalesce("nb_med", base)) / 4).alias("country_neighbours_light"),
    )


CANDIDATES = ["country", "region", "neighbours", "country_neighbours", "country_neighbours_light"]


def impute_elevations(g: PropertyGraph) -> DataFrame:
    """``(id, elev_pred)`` for every airport with a null elevation."""
    airports = g.vertices.where(is_airport()).select("id", "country", "region", "elev")
    edges = airport_route_edges(g).where(F.col("src") != F.col("dst"))
    pairs = (
        edges.select(F.col("src").alias("id"), F.col("dst").alias("nb"))
        .unionByName(edges.select(F.col("dst").alias("id"), F.col("src").alias("nb")))
        .distinct()
    )
    labelled = airports.where(F.col("elev").isNotNull())
    held = F.abs(F.xxhash64("id")) % HOLDOUT_BUCKETS == 0
    fit_part, check_part = labelled.where(~held), labelled.where(held)

    scored = _fit(fit_part, check_part, pairs.join(fit_part.select(F.col("id").alias("nb")), "nb", "left_semi"))
    scored = scored.join(check_part.select("id", "elev"), "id")
    errors = scored.agg(*[F.avg(F.abs(F.col(c) - F.col("elev"))).alias(c) for c in CANDIDATES]).first()
    valid = {c: errors[c] for c in CANDIDATES if errors[c] is not None}
    best = min(valid, key=valid.get) if valid else "country"

    missing = airports.where(F.col("elev").isNull())
    final = _fit(labelled, missing, pairs)
    return final.select("id", F.coalesce(F.col(best), F.lit(0.0)).cast("double").alias("elev_pred"))
