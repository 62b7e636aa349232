"""Batch tasks that write their results, and the jobs that chain them.

Each task reads its inputs as DataFrames, writes its table (replacing the
previous run's) and returns what it wrote read back, so a rerun or a restart
after a stop leaves exactly one copy of every table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import scoring
from cohortlens.sources import storage

log = logging.getLogger(__name__)


def score_customers_task(spark: SparkSession, labelled: DataFrame, models: DataFrame, scores_path: str) -> DataFrame:
    """Scores labelled customers, writes the scores CSV and returns it read back."""
    scored = scoring.score_customers(labelled, models)
    out = storage.read_scores_csv(spark, storage.write_scores_csv(scored, scores_path))
    counts = out.agg(F.count("*").alias("n"), F.count_if(F.col("decile") == 10).alias("top")).collect()[0]
    log.info("scored %d customers, %d in the top decile", counts["n"], counts["top"])
    return out


def train_models_task(
    spark: SparkSession, training: DataFrame, models_path: str, min_rows: int = 100, C: float = 1.0
) -> DataFrame:
    """Fits one model per trainable segment, replaces the model table and returns it."""
    from cohortlens.operators.logistic import fit_logistic
    from cohortlens.operators.responses import trainable_rows

    rows = trainable_rows(training, min_rows=min_rows)
    models = storage.save_models(fit_logistic(rows, ["cluster"], C=C), models_path)
    log.info("trained %d propensity models", models.count())
    return models


def extract_features_task(
    spark: SparkSession, txns: DataFrame, features_path: str, months: int = 12, as_of=None
) -> DataFrame:
    """The ten features over the trailing months of current transactions, staged as a table.

    The window applies to the current version of each transaction: the
    latest load per id is found from three narrow columns, and full rows are
    read only inside the window, with the date bounds pushed to the scan.
    """
    from cohortlens.operators import features, transactions

    window = transactions.current_in_window(txns, months=months, as_of=as_of)
    return storage.stage_parquet(features.customer_features(window), features_path)


def contact_time_training_task(spark: SparkSession, txns_table: str, responses: DataFrame, training_path: str) -> DataFrame:
    """The training table without hindsight, from transactions of a catalog table; replaces the staged one."""
    from cohortlens.operators.history import features_at_contacts
    from cohortlens.sources.tables import read_transactions_table

    storage.shared_root(spark)
    return storage.stage_parquet(features_at_contacts(read_transactions_table(spark, txns_table), responses), training_path)


def backfill_segment_runs(spark: SparkSession, txns_table: str, runs: DataFrame, centres: DataFrame, runs_path: str) -> DataFrame:
    """Segments of the missed weekly runs, staged together with the published ones.

    The staged table of runs is replaced as a whole, so a rerun adds no rows.
    """
    from cohortlens.operators.history import missed_runs, segments_at
    from cohortlens.operators.scoring import centres_by_feature
    from cohortlens.sources.tables import read_transactions_table

    storage.shared_root(spark)
    published = [r["assigned_at"] for r in runs.select("assigned_at").distinct().collect()]  # one per weekly run
    missed = missed_runs(published)
    log.info("missed runs: %s", missed)
    filled = segments_at(read_transactions_table(spark, txns_table), missed, centres_by_feature(centres)).checkpoint()
    columns = ["customer_id", "cluster", "assigned_at"]
    storage.stage_parquet(runs.select(*columns).distinct().unionByName(filled.select(*columns)), runs_path)
    return filled


def retrain_or_keep_models(
    spark: SparkSession, txns_table: str, published_path: str, responses: DataFrame, followups: DataFrame, labels: DataFrame, next_path: str
) -> DataFrame:
    """Retrains each segment's model, compares it with the published one on the latest campaign and stores the winners.

    responses hold the campaigns to learn from, followups the latest one.
    The next model table is replaced as a whole, so a rerun adds no rows.
    """
    from cohortlens.operators import releases
    from cohortlens.operators.features import complete_customers
    from cohortlens.operators.history import features_at_contacts
    from cohortlens.sources.tables import read_transactions_table

    storage.shared_root(spark)
    txns, published = read_transactions_table(spark, txns_table), storage.load_models(spark, published_path)
    segments = labels.where("cluster != -1").select("customer_id", "cluster")
    training, test = (
        complete_customers(features_at_contacts(txns, contacts)).join(segments, "customer_id").checkpoint() for contacts in (responses, followups)
    )
    new = releases.retrained_models(training, test)
    compared = releases.compare_models(test, published, new).checkpoint()
    models = storage.save_models(releases.winning_models(compared, published, new), next_path)
    log.info("stored %d models", models.count())
    return compared


def publish_score_changes(
    spark: SparkSession,
    txns_table: str,
    published_path: str,
    runs: DataFrame,
    changes_path: str,
    table: str = storage.PUBLISHED_SCORES_TABLE,
) -> DataFrame:
    """Publishes the latest run's scores and stores what changed since the run before.

    Both tables are replaced as a whole, so a rerun adds no rows.  Without
    any run the published table stays as it is.
    """
    from cohortlens.operators import releases
    from cohortlens.sources.tables import read_transactions_table

    storage.shared_root(spark)
    models = storage.load_models(spark, published_path)
    scored = releases.scores_of_latest_runs(read_transactions_table(spark, txns_table), runs, models)
    if scored:
        log.info("published %d scored customers to %s", storage.publish_scores(scored[0], table), table)
    new, old = [*scored, releases.no_scores(runs), releases.no_scores(runs)][:2]
    return storage.stage_parquet(releases.score_changes(old, new), changes_path)


def ingest_branch_files(spark: SparkSession, txns: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Customer features from the warehouse's current transactions and all branch files together.

    New uploads are stored as CSV files first; malformed lines go to a
    quarantine table and all transactions to a combined one.  For first
    values, warehouse rows come before file rows.
    """
    from cohortlens.operators import features, transactions
    from cohortlens.sources import branch_files
    from cohortlens.sources.csv_uploads import COLUMNS

    log.info("stored %d new uploads", branch_files.load_uploads(lines, f"{out_dir}/uploads"))

    def ordered(rows: DataFrame, source: int, first: str, second) -> DataFrame:
        places = [F.lit(source).alias("source"), F.col(first).alias("place"), second.cast("int").alias("line_no")]
        return rows.select(*places, *COLUMNS)

    combined = ordered(transactions.current_transactions(txns), 0, "txn_id", F.lit(0))
    parsed = branch_files.read_uploads(spark, f"{out_dir}/uploads")
    if parsed:
        storage.stage_parquet(parsed[1], f"{out_dir}/quarantine")
        combined = combined.unionByName(ordered(parsed[0], 1, "upload_id", F.col("line_no")))
    combined = storage.stage_parquet(combined, f"{out_dir}/transactions")
    return features.customer_features(combined, order_col=F.struct("source", "place", "line_no"))


def cluster_and_profile_task(
    spark: SparkSession,
    features_table: DataFrame,
    labelled_path: str,
    profile_path: str,
    projection_path: str,
    k: int = 4,
    n_init: int = 10,
    seed: int = 42,
) -> DataFrame:
    """K-Means segments of the complete customers, written with named profiles and plot coordinates."""
    from cohortlens.operators import features, kmeans, profiles, projection, scaling
    from cohortlens.schemas import FEATURES

    complete = features.complete_customers(features_table)
    z = scaling.standardize(complete).checkpoint()
    labels = kmeans.kmeans_segments(z, k=k, n_init=n_init, seed=seed)
    labelled = storage.stage_parquet(
        complete.join(labels, "customer_id", "inner").select("customer_id", *FEATURES, "cluster"), labelled_path
    )
    storage.write_profiles_csv(profiles.profile_clusters(labelled), profile_path)
    zl = scaling.standardize(labelled, keep=("customer_id", "cluster"))
    storage.stage_parquet(projection.pca_projection(zl), projection_path)
    n_segments = labelled.select("cluster").distinct().count()
    log.info("clustering complete: %d segments", n_segments)
    return labelled


def publish_scores_task(spark: SparkSession, scores_path: str, table: str = storage.PUBLISHED_SCORES_TABLE) -> DataFrame:
    """Reads the newest scores CSV with its declared schema and replaces the published table."""
    scored = storage.read_scores_csv(spark, scores_path)
    written = storage.publish_scores(scored, table)
    log.info("published %d scored customers to %s", written, table)
    return spark.read.table(table)


def run_summary(
    features_table: DataFrame, labelled: DataFrame, eligibility: DataFrame, models: DataFrame, scored: DataFrame
) -> DataFrame:
    """One row of counts describing a run."""
    from cohortlens.operators.features import complete_customers

    spark = features_table.sparkSession
    n_customers = features_table.count()
    n_complete = complete_customers(features_table).count()
    n_segments = labelled.where(F.col("cluster") != -1).select("cluster").distinct().count()
    n_trainable = eligibility.where(F.col("status") == "trainable").count()
    n_models = models.count()
    counts = scored.agg(F.count("*").alias("n"), F.count_if(F.col("decile") == 10).alias("top")).collect()[0]
    row = (n_customers, n_complete, n_segments, n_trainable, n_models, int(counts["n"]), int(counts["top"]))
    log.info("run summary: %s", row)
    return spark.createDataFrame(
        [row],
        "n_customers bigint, n_complete bigint, n_segments bigint, n_trainable bigint, "
        "n_models bigint, n_scored bigint, n_top_decile bigint",
    )


def weekly_refresh(
    spark: SparkSession,
    txns: DataFrame,
    responses: DataFrame,
    out_dir: str,
    as_of=None,
    table: str = storage.PUBLISHED_SCORES_TABLE,
    min_rows: int = 100,
) -> DataFrame:
    """Weekly retrain and publish; every stage replaces its table, so reruns and restarts are safe.

    Stages: twelve-month features, K-Means segments with profiles and
    projection, outcomes, models, scores, publish.  Each stage writes its
    table under out_dir and the next stage reads it back.
    """
    from cohortlens.operators import responses as resp

    features_table = extract_features_task(spark, txns, f"{out_dir}/features", as_of=as_of)
    labelled = cluster_and_profile_task(
        spark, features_table, f"{out_dir}/labelled", f"{out_dir}/cluster_profiles_csv", f"{out_dir}/projection"
    )
    training = resp.attach_responses(labelled, responses)
    models = train_models_task(spark, training, f"{out_dir}/models", min_rows=min_rows)
    scored = score_customers_task(spark, labelled, models, f"{out_dir}/scored_customers_csv")
    published = publish_scores_task(spark, f"{out_dir}/scored_customers_csv", table)
    summary = run_summary(features_table, labelled, resp.segment_eligibility(training, min_rows=min_rows), models, scored)
    storage.stage_parquet(summary, f"{out_dir}/run_summary")
    return published


def segment_and_score(
    spark: SparkSession,
    txns: DataFrame,
    responses: DataFrame,
    out_dir: str,
    min_rows: int = 100,
    method: str = "kmeans",
    eps: float = 0.8,
    min_samples: int = 50,
) -> DataFrame:
    """The whole flow over all current transactions: features, segments, their
    profiles, quality and projection, cross-validated models, scores and the
    top-decile preview.  method is "kmeans" or "dbscan"; eps and min_samples
    belong to the latter.
    """
    from cohortlens.operators import dbscan, evaluation, features, kmeans, profiles, projection, quality, scaling, scoring
    from cohortlens.operators import responses as resp
    from cohortlens.operators import transactions
    from cohortlens.schemas import FEATURES

    features_table = storage.stage_parquet(
        features.customer_features(transactions.current_transactions(txns)), f"{out_dir}/features"
    )
    complete = features.complete_customers(features_table)
    z = scaling.standardize(complete)
    if method not in ("kmeans", "dbscan"):
        raise ValueError(f"customers are clustered by kmeans or dbscan, not by {method!r}")
    labels = kmeans.kmeans_segments(z) if method == "kmeans" else dbscan.dbscan_segments(z, eps, min_samples)
    labelled = storage.stage_parquet(
        complete.join(labels, "customer_id").select("customer_id", *FEATURES, "cluster"), f"{out_dir}/labelled"
    )
    zl = scaling.standardize(labelled, keep=("customer_id", "cluster"))
    measured = {
        "silhouette": F.lit(quality.silhouette(zl).first()[0]).cast("double"),
        "davies_bouldin": F.lit(quality.davies_bouldin(zl).first()[0]).cast("double"),
    }
    storage.stage_parquet(profiles.cluster_census(labelled).withColumns(measured), f"{out_dir}/segment_quality")
    storage.write_profiles_csv(profiles.profile_clusters(labelled), f"{out_dir}/cluster_profiles_csv")
    storage.stage_parquet(projection.pca_projection(zl), f"{out_dir}/projection")
    training = storage.stage_parquet(resp.attach_responses(labelled, responses), f"{out_dir}/training")
    rows = resp.trainable_rows(training, min_rows=min_rows)
    storage.stage_parquet(evaluation.cv_summary(evaluation.cross_validate_auc(rows)), f"{out_dir}/cv_auc")
    models = train_models_task(spark, training, f"{out_dir}/models", min_rows=min_rows)
    scored = score_customers_task(spark, labelled, models, f"{out_dir}/scored_customers_csv")
    storage.stage_parquet(scoring.top_decile(scored, 10), f"{out_dir}/top_decile_preview")
    return scored


def retrain_and_publish(
    spark: SparkSession, txns: DataFrame, responses: DataFrame, out_dir: str, table: str = storage.PUBLISHED_SCORES_TABLE, as_of=None
) -> DataFrame:
    """The weekly run's data work as one batch job that is safe to rerun (see weekly_refresh)."""
    return weekly_refresh(spark, txns, responses, out_dir, as_of=as_of, table=table)
