"""What a run releases: the better model of each segment, and the scores that changed since the run before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.evaluation import model_auc
from cohortlens.operators.features import complete_customers
from cohortlens.operators.history import features_at
from cohortlens.operators.logistic import fit_logistic
from cohortlens.operators.responses import MIN_ROWS, trainable_rows
from cohortlens.operators.scoring import score_customers
from cohortlens.schemas import MODELS, SCORES


def retrained_models(training: DataFrame, test: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Models fitted on the contacts made before the first test contact; on all where there is no test contact."""
    before = F.col("contacted_at") < test.select(F.min("contacted_at")).scalar()
    earlier = training.where(F.coalesce(before, F.lit(True))).checkpoint()
    return fit_logistic(trainable_rows(earlier, min_rows=min_rows), ["cluster"])


def compare_models(test: DataFrame, published: DataFrame, new: DataFrame) -> DataFrame:
    """Per segment with a model: test contacts, responders, the AUC of both models on them, and the winner.

    A new model wins where nothing is published or where it ranks responders
    better; an AUC is null without the model or without both outcomes.
    """
    counts = test.groupBy("cluster").agg(F.count("*").alias("n_test"), F.sum("responded").cast("long").alias("n_positive"))
    compared = published.select("cluster", F.lit(True).alias("_known")).join(new.select("cluster"), "cluster", "full").join(counts, "cluster", "left")
    for name, models in (("auc_published", published), ("auc_new", new)):
        compared = compared.join(model_auc(test, models).select("cluster", F.col("auc").alias(name)), "cluster", "left")
    better = F.col("_known").isNull() | (F.col("auc_new") > F.col("auc_published"))
    none = F.lit(0).cast("long")
    return compared.select(
        "cluster",
        F.coalesce("n_test", none).alias("n_test"),
        F.coalesce("n_positive", none).alias("n_positive"),
        "auc_published",
        "auc_new",
        F.when(better, "new").otherwise("published").alias("winner"),
    )


def winning_models(compared: DataFrame, published: DataFrame, new: DataFrame) -> DataFrame:
    """The next model table: the winner's row of every segment."""

    def of(models: DataFrame, winner: str) -> DataFrame:
        chosen = compared.where(F.col("winner") == winner).select("cluster")
        return models.select(*MODELS.fieldNames()).join(F.broadcast(chosen), "cluster", "left_semi")

    return of(published, "published").unionByName(of(new, "new"))


def scores_of_latest_runs(txns: DataFrame, runs: DataFrame, models: DataFrame, n_runs: int = 2) -> list[DataFrame]:
    """Scores and deciles as of each of the latest segment runs, newest first.

    Every run sees the transactions as they were known when it was published,
    and its own segments.  Deciles rank the customers of one run.
    """
    times = [r[0] for r in runs.select("assigned_at").distinct().orderBy(F.desc("assigned_at")).take(n_runs)]
    if not times:
        return []
    segments = runs.select("assigned_at", "customer_id", "cluster").dropDuplicates(["assigned_at", "customer_id"])
    placed = complete_customers(features_at(txns, times)).join(segments, ["assigned_at", "customer_id"]).checkpoint()
    return [score_customers(placed.where(F.col("assigned_at") == F.lit(str(t)).cast("timestamp_ntz")), models) for t in times]


def score_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Customers who are new, gone or changed in cluster or decile between two score tables."""

    def named(scores: DataFrame, prefix: str) -> DataFrame:
        return scores.select("customer_id", *[F.col(c).alias(f"{prefix}_{c}") for c in ("cluster", "decile")])

    both = named(old, "old").join(named(new, "new"), "customer_id", "full")
    moved = (F.col("old_cluster") != F.col("new_cluster")) | (F.col("old_decile") != F.col("new_decile"))
    change = F.when(F.col("old_decile").isNull(), "new").when(F.col("new_decile").isNull(), "gone").when(moved, "changed")
    return both.select("customer_id", change.alias("change"), "old_cluster", "new_cluster", "old_decile", "new_decile").where("change is not null")


def no_scores(like: DataFrame) -> DataFrame:
    """An empty score table."""
    return like.sparkSession.createDataFrame([], SCORES)
