"""Scoring with stored models, nearest-centre assignment and propensity deciles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.expressions import array_item_by_name, sigmoid
from cohortlens.functions.joins import join_small
from cohortlens.functions.ranking import order_statistics
from cohortlens.schemas import FEATURES, SCORES
from cohortlens.sources.storage import shared_root

N_DECILES = 10
# Rank accuracy of the approximate deciles: ranks are within n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def model_logit(cols: Sequence[str] = FEATURES) -> Column:
    """intercept + sum_j coefficients_j * (x_j - means_j) / scales_j, arrays matched by feature_names."""
    total = F.col("intercept")
    for c in cols:
        z = (F.col(c).cast("double") - array_item_by_name("means", "feature_names", c)) / array_item_by_name(
            "scales", "feature_names", c
        )
        total = total + array_item_by_name("coefficients", "feature_names", c) * z
    return total


def route_to_models(labelled: DataFrame, models: DataFrame) -> DataFrame:
    """Pairs each customer with its segment's model; customers without one drop out.

    The model table has one small row per modelled segment and is broadcast
    after a check of its row count.
    """
    return join_small(labelled, models, "cluster")


def propensity_scores(labelled: DataFrame, models: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """customer_id, cluster and the probability of response under the segment's model."""
    routed = route_to_models(labelled, models)
    return routed.select("customer_id", "cluster", sigmoid(model_logit(cols)).alias("propensity_score"))


def quantile_edges(scored: DataFrame, col: str = "propensity_score", q: int = N_DECILES) -> list[float]:
    """The q - 1 inner edges: linearly interpolated k/q quantiles of all scores.

    Edge k is v[i] + (v[i+1] - v[i]) * f with i + f = (n - 1) * k / q.  Only
    the 2 (q - 1) needed order statistics are located, by range-sliced
    running counts over distinct scores.
    """
    shared_root(scored.sparkSession)
    scored = scored.select(col).where(F.col(col).isNotNull()).checkpoint()
    n = scored.count()
    if n == 0:
        return []
    positions = [(n - 1) * k / q for k in range(1, q)]
    ranks = set()
    for p in positions:
        i = math.floor(p)
        ranks.add(i)
        ranks.add(min(i + 1, n - 1))
    values = order_statistics(scored, col, sorted(ranks))
    edges = []
    for p in positions:
        i = math.floor(p)
        f = p - i
        lo = values[i]
        hi = values[min(i + 1, n - 1)]
        edges.append(lo + (hi - lo) * f)
    return edges


def approx_quantile_edges(scored: DataFrame, col: str = "propensity_score", q: int = N_DECILES) -> list[float]:
    """Inner edges from mergeable quantile sketches (percentile_approx)."""
    probs = [k / q for k in range(1, q)]
    row = scored.agg(F.percentile_approx(col, probs, APPROX_ACCURACY).alias("e")).collect()[0]
    return [] if row["e"] is None else [float(e) for e in row["e"]]


def decile_of(score: Column, edges: Sequence[float]) -> Column:
    """1 + the number of edges strictly below the score; ties share the lower bin."""
    total = F.lit(1)
    for e in edges:
        total = total + F.when(score > F.lit(float(e)), 1).otherwise(0)
    return total.cast("int")


def assign_deciles(scored: DataFrame, edges: Sequence[float], col: str = "propensity_score") -> DataFrame:
    return scored.withColumn("decile", decile_of(F.col(col), edges))


def propensity_deciles(scored: DataFrame, q: int = N_DECILES) -> DataFrame:
    """Adds decile (q = highest) from exact quantile edges over all scores together."""
    return assign_deciles(scored, quantile_edges(scored, q=q))


def approx_propensity_deciles(scored: DataFrame, q: int = N_DECILES) -> DataFrame:
    """Adds decile from approximate quantile edges, for very large score volumes."""
    return assign_deciles(scored, approx_quantile_edges(scored, q=q))


def decile_edge_table(scored: DataFrame, q: int = N_DECILES) -> DataFrame:
    """k, edge and the number of scores strictly below each edge."""
    spark = scored.sparkSession
    edges = quantile_edges(scored, q=q)
    if not edges:
        return spark.createDataFrame([], "k int, edge double, n_below bigint")
    s = F.col("propensity_score")
    counts = scored.agg(*[F.count_if(s < F.lit(e)).alias(f"b{k}") for k, e in enumerate(edges, 1)]).collect()[0]
    rows = [(k, float(e), int(counts[f"b{k}"])) for k, e in enumerate(edges, 1)]
    return spark.createDataFrame(rows, "k int, edge double, n_below bigint")


def score_customers(labelled: DataFrame, models: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Scores every customer of a modelled segment and ranks all scores into deciles.

    With no models the result is an empty table with the score schema.
    """
    shared_root(labelled.sparkSession)
    scores = propensity_scores(labelled, models, cols).checkpoint()
    edges = quantile_edges(scores)
    if not edges:
        return labelled.sparkSession.createDataFrame([], SCORES)
    return assign_deciles(scores, edges).select(*SCORES.fieldNames())


def union_segment_scores(*parts: DataFrame) -> DataFrame:
    """UNION ALL of per-segment score tables, matched by column name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_decile(scored: DataFrame, limit: int | None = 10) -> DataFrame:
    """Decile-10 rows in (cluster, customer_id) order; the first `limit`, or all with None."""
    top = scored.where(F.col("decile") == N_DECILES).orderBy("cluster", "customer_id")
    return top if limit is None else top.limit(limit)


def centres_by_feature(centres: DataFrame, cols: Sequence[str] = FEATURES) -> dict[int, list[float]]:
    """Reads a centre table (one row per segment) into {cluster: coordinates in cols order}."""
    out = {}
    for r in centres.collect():
        pos = {name: i for i, name in enumerate(r["feature_names"])}
        out[int(r["cluster"])] = [float(r["centre"][pos[c]]) for c in cols]
    return out


def assign_to_centres(
    points: DataFrame, centres: dict[int, list[float]], cols: Sequence[str] = FEATURES, keep: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """customer_id (or the columns to keep), nearest centre's cluster and the distance to it; lowest cluster wins a tie.

    Centres are one short vector per segment and enter the plan as literals.
    """
    candidates = []
    for cluster in sorted(centres):
        centre = centres[cluster]
        sq = None
        for c, v in zip(cols, centre, strict=True):
            d = (F.col(c) - F.lit(v)) * (F.col(c) - F.lit(v))
            sq = d if sq is None else sq + d
        candidates.append(F.struct(sq.alias("sq"), F.lit(cluster).alias("cluster")))
    best = F.array_min(F.array(*candidates))
    return points.select(
        *keep,
        best["cluster"].cast("int").alias("cluster"),
        F.sqrt(best["sq"]).alias("distance"),
    )


def assign_clusters(points: DataFrame, centres: dict[int, list[float]], cols: Sequence[str] = FEATURES) -> DataFrame:
    """customer_id and the nearest centre's cluster: the predict half of a K-Means fit."""
    return assign_to_centres(points, centres, cols).select("customer_id", "cluster")
