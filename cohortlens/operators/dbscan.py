"""Density clustering (DBSCAN) as Spark joins and aggregates.

Neighbours are counted and linked inside bounded regions of space (see
`cohortlens.operators.regions`), so no table of neighbour pairs arises.

Clusters: each region joins its core points by union-find; points that lie in
the border of several regions link their parts.  The connected components of
the parts' roots are found with the alternating large-star / small-star contraction (Kiveris et al., 2014),
checkpointed each round.  Components are numbered by their smallest core
customer_id; a non-core point takes the lowest number among its core
neighbours, or -1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.joins import join_small
from cohortlens.functions.ranking import dense_index
from cohortlens.operators import regions
from cohortlens.schemas import FEATURES
from cohortlens.sources.storage import shared_root

EPS = 0.8
MIN_SAMPLES = 50
MAX_ROUNDS = 200


def eps_neighbour_pairs(points: DataFrame, eps: float = EPS, cols: Sequence[str] = FEATURES) -> DataFrame:
    """customer_a < customer_b and their distance, for every pair within eps."""
    return regions.neighbour_pairs(points, cols, eps)


def core_degrees(points: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES, cols: Sequence[str] = FEATURES) -> DataFrame:
    """customer_id, n_neighbours (itself included) and is_core, for every point."""
    return regions.neighbour_counts(points, cols, eps).withColumn("is_core", F.col("n_neighbours") >= F.lit(min_samples))


def _edge_signature(edges: DataFrame) -> tuple:
    """Count and two order-free hash sums of an edge set; equal signatures mean an unchanged set."""
    r = edges.agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("v", "u").cast("decimal(38,0)")).alias("h2"),
    ).collect()[0]
    return (int(r["n"]), r["h1"], r["h2"])


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """node and root (the smallest node id of its component) for every node.

    nodes has a column `node`; edges has columns u and v (undirected).
    Raises RuntimeError if the contraction has not converged in max_rounds.
    """
    shared_root(nodes.sparkSession)
    e = edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct().checkpoint()
    before = _edge_signature(e)
    for _ in range(max_rounds):
        # large star: every neighbour above a node links to the node's smallest neighbour
        both = e.unionAll(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.join(m, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v"))
            .distinct()
        )
        # small star: a node and its smaller neighbours all link to the smallest of them
        oriented = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        m2 = oriented.groupBy("u").agg(F.min("v").alias("m"))
        spokes = oriented.join(m2, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        hubs = m2.select(F.col("u").alias("a"), F.col("m").alias("b"))
        small = (
            spokes.unionAll(hubs)
            .where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
            .distinct()
            .checkpoint()
        )
        now = _edge_signature(small)
        same = now == before
        e, before = small, now
        if same:
            roots = e.groupBy("u").agg(F.min("v").alias("root"))
            labelled = nodes.select("node").join(roots.withColumnRenamed("u", "node"), "node", "left")
            return labelled.select("node", F.coalesce(F.col("root"), F.col("node")).alias("root"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def dbscan_labels(
    points: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES, cols: Sequence[str] = FEATURES
) -> DataFrame:
    """customer_id and cluster (-1 for noise) for every point.

    points are read several times and not stored again here: give a stored
    table, or columns derived from one, where they take long to compute.
    """
    shared_root(points.sparkSession)
    points = points.select("customer_id", *cols)
    counts = regions.neighbour_counts(points, cols, eps, enough=min_samples)
    degrees = counts.select("customer_id", (F.col("n_neighbours") >= min_samples).alias("is_core")).checkpoint()
    if degrees.where("is_core").isEmpty():
        return points.select("customer_id", F.lit(-1).cast("int").alias("cluster"))
    parts = regions.linked_cores(points.join(degrees, "customer_id"), cols, eps).checkpoint()
    # a core point known to several regions links their parts; only the parts' roots are then joined
    core = parts.where("is_core").groupBy("customer_id").agg(F.min("root").alias("root"), F.collect_set("root").alias("roots")).checkpoint()
    links = core.select(F.explode("roots").alias("u"), F.col("root").alias("v")).distinct().checkpoint()
    comps = connected_components(links.select(F.col("u").alias("node")).distinct(), links).checkpoint()
    numbers = join_small(comps, dense_index(comps, "root", "cluster"), "root").select(F.col("node").alias("root"), "cluster").checkpoint()
    core_labels = core.join(numbers, "root").select("customer_id", "cluster")
    # a border point takes the lowest cluster number among its core neighbours
    border = parts.where("not is_core").join(numbers, "root").groupBy("customer_id").agg(F.min("cluster").alias("cluster"))
    found = core_labels.unionByName(border)
    label = F.coalesce(F.col("cluster"), F.lit(-1)).cast("int")
    return points.select("customer_id").join(found, "customer_id", "left").select("customer_id", label.alias("cluster"))


def census(labels: DataFrame) -> DataFrame:
    """One row: clusters found (labels other than -1), noise points and distinct labels."""
    c = F.col("cluster")
    return labels.agg(
        F.countDistinct(F.when(c != -1, c)).alias("n_clusters"),
        F.count_if(c == -1).alias("n_noise"),
        F.countDistinct(c).alias("n_labels"),
    )


def cluster_customers(features: DataFrame, n_clusters: int = 4, method: str = "kmeans", cols: Sequence[str] = FEATURES) -> DataFrame:
    """Standardizes the complete customers, clusters them and returns their unscaled features plus cluster.

    method is "kmeans" or "dbscan"; n_clusters is ignored by DBSCAN.
    features are read several times, as points are in dbscan_labels.
    """
    from cohortlens.operators.features import complete_customers
    from cohortlens.operators.kmeans import kmeans_segments
    from cohortlens.operators.scaling import standardize

    if method not in ("kmeans", "dbscan"):
        raise ValueError(f"customers are clustered by kmeans or dbscan, not by {method!r}")
    complete = complete_customers(features, list(cols))
    z = standardize(complete, cols)
    labels = kmeans_segments(z, cols, k=n_clusters) if method == "kmeans" else dbscan_labels(z, cols=cols)
    return complete.join(labels, "customer_id", "inner")


def dbscan_segments(points: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Density clustering of points into segments and noise (-1)."""
    return dbscan_labels(points, eps, min_samples, cols)
