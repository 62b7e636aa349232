"""Training table for the propensity models: outcomes, eligibility, weights, folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.joins import join_small
from cohortlens.functions.ranking import row_index
from cohortlens.sources.storage import shared_root

N_FOLDS = 5
MIN_ROWS = 100


def customer_outcomes(responses: DataFrame, target_col: str = "responded") -> DataFrame:
    """1 if a customer ever responded, 0 if contacted with known outcomes only.

    Pending (null) outcomes are ignored; customers with only pending records
    get no row.
    """
    return (
        responses.where(F.col("customer_id").isNotNull() & F.col(target_col).isNotNull())
        .groupBy("customer_id")
        .agg(F.max(target_col).cast("int").alias(target_col))
    )


def attach_responses(labelled: DataFrame, responses: DataFrame, target_col: str = "responded") -> DataFrame:
    """Left join of each labelled customer to its past campaign outcome."""
    return labelled.join(customer_outcomes(responses, target_col), "customer_id", "left")


def training_rows(training: DataFrame, target_col: str = "responded") -> DataFrame:
    """Rows with a known outcome."""
    return training.where(F.col(target_col).isNotNull())


def segment_response_rates(training: DataFrame, target_col: str = "responded") -> DataFrame:
    """Training rows, responders and response rate per cluster, noise included."""
    rows = training_rows(training, target_col)
    return (
        rows.groupBy("cluster")
        .agg(F.count("*").alias("n_customers"), F.sum(target_col).cast("long").alias("n_responded"))
        .withColumn("response_rate", F.col("n_responded") / F.col("n_customers"))
    )


def segment_eligibility(training: DataFrame, target_col: str = "responded", min_rows: int = MIN_ROWS) -> DataFrame:
    """Per cluster: n_rows, n_positive and status (noise, too_small, single_class, trainable)."""
    rows = training_rows(training, target_col)
    y = F.col(target_col)
    stats = rows.groupBy("cluster").agg(
        F.count("*").alias("n_rows"),
        F.sum(y).cast("long").alias("n_positive"),
        F.min(y).alias("_lo"),
        F.max(y).alias("_hi"),
    )
    status = (
        F.when(F.col("cluster") == -1, F.lit("noise"))
        .when(F.col("n_rows") < F.lit(min_rows), F.lit("too_small"))
        .when(F.col("_lo") == F.col("_hi"), F.lit("single_class"))
        .otherwise(F.lit("trainable"))
    )
    return stats.select("cluster", "n_rows", "n_positive", status.alias("status"))


def trainable_rows(training: DataFrame, target_col: str = "responded", min_rows: int = MIN_ROWS) -> DataFrame:
    """Training rows of trainable segments only (a semi join on the eligible clusters)."""
    ok = segment_eligibility(training, target_col, min_rows).where(F.col("status") == "trainable")
    return join_small(training_rows(training, target_col), ok.select("cluster"), "cluster", "left_semi")


def balanced_weights(rows: DataFrame, group_cols=("cluster",), target_col: str = "responded") -> DataFrame:
    """Adds weight = n / (2 * n_class) within each group, so both classes weigh n / 2."""
    group_cols = list(group_cols)
    counts = rows.groupBy(*group_cols).agg(
        F.count("*").alias("_n"), F.sum(F.col(target_col)).alias("_n_pos")
    )
    y = F.col(target_col)
    n_class = F.when(y == 1, F.col("_n_pos")).otherwise(F.col("_n") - F.col("_n_pos"))
    return (
        join_small(rows, counts, group_cols)
        .withColumn("weight", F.col("_n") / (F.lit(2.0) * n_class))
        .drop("_n", "_n_pos")
    )


def _fold_count(offset, m, f: int, k: int):
    """Number of integers j in [offset, offset + m) with j mod k = f."""
    hi = F.floor((offset + m - 1 - f) / F.lit(k))
    lo = F.floor((offset - 1 - f) / F.lit(k))
    return hi - lo


def stratified_folds(rows: DataFrame, target_col: str = "responded", k: int = N_FOLDS) -> DataFrame:
    """Adds fold: unshuffled stratified folds within each cluster, in customer_id order.

    The class of the cluster's first customer takes offsets from 0, the
    other class from the first class's size; a class of m rows gives fold f
    as many rows as there are j in [o, o + m) with j mod k = f, filling
    folds 0..k-1 with consecutive runs.  Positions within a class come from
    range-sliced running counts, so a large segment is never one task.
    """
    shared_root(rows.sparkSession)
    rows = rows.checkpoint()
    y = F.col(target_col)
    per_class = rows.groupBy("cluster", target_col).agg(
        F.count("*").alias("_m"), F.min("customer_id").alias("_first_id")
    )
    first_class = rows.groupBy("cluster").agg(F.min_by(y, F.col("customer_id")).alias("_first_class"))
    sizes = per_class.join(first_class, "cluster")
    first_size = sizes.where(y == F.col("_first_class")).select("cluster", F.col("_m").alias("_first_m"))
    offsets = sizes.join(first_size, "cluster").withColumn(
        "_o", F.when(y == F.col("_first_class"), F.lit(0)).otherwise(F.col("_first_m"))
    ).select("cluster", target_col, "_o", "_m")
    indexed = row_index(rows, ["cluster", target_col], "customer_id", "_pos")
    with_o = join_small(indexed, offsets, ["cluster", target_col])
    bounds = []
    running = None
    for f in range(k):
        c = _fold_count(F.col("_o"), F.col("_m"), f, k)
        running = c if running is None else running + c
        bounds.append(running)
    fold = F.lit(k - 1)
    for f in reversed(range(k - 1)):
        fold = F.when(F.col("_pos") < bounds[f], F.lit(f)).otherwise(fold)
    return with_o.withColumn("fold", fold.cast("int")).drop("_pos", "_o", "_m")
