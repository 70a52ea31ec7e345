"""Elevation imputation: one finite prediction per airport lacking an
elevation, and on held-out labels it is no worse than 1.05 times the
own-country median baseline."""

import math
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from aerograph.operators.graph import PropertyGraph
from aerograph.plans.learning import impute_elevations
from aerograph.sources.tables import load_graph


def test_rows_are_the_missing_airports(spark, sf001):
    g = load_graph(spark, sf001)
    got = impute_elevations(g).collect()
    missing = {r["id"] for r in g.vertices.where("labelV = 'airport' AND elev IS NULL").select("id").collect()}
    assert {r["id"] for r in got} == missing and len(got) == len(missing)
    assert all(math.isfinite(r["elev_pred"]) for r in got)


def test_holdout_quality(spark, sf001):
    g = load_graph(spark, sf001)
    hidden = F.abs(F.hash("id", F.lit(7))) % 5 == 0
    is_label = (F.col("labelV") == "airport") & F.col("elev").isNotNull()
    truth = {r["id"]: r["elev"] for r in g.vertices.where(is_label & hidden).select("id", "elev").collect()}
    masked = g.vertices.withColumn("elev", F.when(is_label & hidden, F.lit(None)).otherwise(F.col("elev")))
    pred = {r["id"]: r["elev_pred"] for r in impute_elevations(PropertyGraph(masked, g.edges)).collect()}
    visible = g.vertices.where(is_label & ~hidden).select("country", "elev").collect()
    by_country = defaultdict(list)
    for r in visible:
        by_country[r["country"]].append(r["elev"])
    overall = statistics.median([r["elev"] for r in visible])
    meta = {r["id"]: r["country"] for r in g.vertices.select("id", "country").collect()}
    def baseline(i):
        same = by_country.get(meta[i]) if meta[i] is not None else None
        return statistics.median(same) if same else overall

    base = [abs(truth[i] - baseline(i)) for i in truth]
    ours = [abs(truth[i] - pred[i]) for i in truth]
    assert sum(ours) / len(ours) <= 1.05 * sum(base) / len(base)
