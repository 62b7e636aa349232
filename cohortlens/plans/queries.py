"""Named reports over a folder of warehouse tables.

Each function takes a SparkSession and the folder holding the input tables
(bank_txns, txn_csv_lines, campaign_responses, segment_labels,
segment_centres, segment_models) and returns a DataFrame.  They compose the
operators in `cohortlens.operators`; jobs that write tables live in
`cohortlens.plans.tasks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import features as feat
from cohortlens.operators import responses as resp
from cohortlens.operators import scaling
from cohortlens.operators import scoring
from cohortlens.operators import transactions as tx
from cohortlens.schemas import FEATURES
from cohortlens.sources import storage, tables


# ---------------------------------------------------------------- inputs


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions: the latest load of every txn_id."""
    return tx.current_transactions(tables.bank_txns(spark, data_dir))


def features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features of every customer of the current transactions.

    Reports read them several times (statistics, then scoring or clustering).
    Each time they are derived from the stored per-customer aggregate, which
    keeps those passes from rescanning and re-merging the transactions.
    """
    return feat.customer_features(current(spark, data_dir))


def complete_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.complete_customers(features_of(spark, data_dir))


def labelled_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features joined to the published segment of each customer."""
    joined = features_of(spark, data_dir).join(tables.segment_labels(spark, data_dir), "customer_id", "inner")
    return joined.select("customer_id", "cluster", *FEATURES)


def complete_labelled_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.complete_customers(labelled_of(spark, data_dir))


def training_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete labelled customers with their past campaign outcome."""
    return resp.attach_responses(complete_labelled_of(spark, data_dir), tables.campaign_responses(spark, data_dir))


# ---------------------------------------------------------- transactions


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every transaction, upserted into the current-transactions table."""
    from cohortlens.streaming.upsert import upsert_latest

    path = storage.work_dir(spark, data_dir, "current_transactions")
    return upsert_latest(spark, tables.bank_txns(spark, data_dir), path)


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined loads with their first failing rule; the valid loads go to a clean table."""
    valid, quarantine = tx.validate_transactions(tables.bank_txns(spark, data_dir))
    storage.stage_parquet(valid, storage.work_dir(spark, data_dir, "valid_transactions"))
    return storage.stage_parquet(quarantine, storage.work_dir(spark, data_dir, "quarantined_transactions"))


def trailing_12m_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions of the twelve months up to the latest transaction date."""
    return tx.current_in_window(tables.bank_txns(spark, data_dir), months=12)


def transaction_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest transaction date over all current transactions."""
    return tx.snapshot_date(current(spark, data_dir))


# -------------------------------------------------------------- features


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rfm_features(current(spark, data_dir))


def behavioural_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.behavioural_features(current(spark, data_dir))


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_demographics(current(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(spark, data_dir)


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete customers, written to a quarantine table, naming their null features."""
    bad = feat.incomplete_customers(features_of(spark, data_dir))
    return storage.stage_parquet(bad, storage.work_dir(spark, data_dir, "incomplete_customers"))


# --------------------------------------------------------------- scaling


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.feature_scaling_table(complete_of(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.standardize(complete_of(spark, data_dir))


def standardize_within_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.standardize(complete_labelled_of(spark, data_dir), by=["cluster"])


# ---------------------------------------------------- published segments


# ------------------------------------------------------------- responses


def attach_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_of(spark, data_dir)


def segment_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return resp.segment_response_rates(training_of(spark, data_dir))


def segment_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return resp.segment_eligibility(training_of(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = resp.trainable_rows(training_of(spark, data_dir))
    return resp.balanced_weights(rows).select("customer_id", "cluster", "responded", "weight")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = resp.trainable_rows(training_of(spark, data_dir))
    return resp.stratified_folds(rows).select("customer_id", "cluster", "responded", "fold")


# --------------------------------------------------------------- scoring


def _published_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_customers(complete_labelled_of(spark, data_dir), tables.segment_models(spark, data_dir))


def propensity_decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = scoring.propensity_scores(complete_labelled_of(spark, data_dir), tables.segment_models(spark, data_dir))
    return scoring.decile_edge_table(scores)


def approx_propensity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = scoring.propensity_scores(complete_labelled_of(spark, data_dir), tables.segment_models(spark, data_dir))
    return scoring.approx_propensity_deciles(scores)


def top_decile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.top_decile(_published_scores(spark, data_dir), limit=10)


def campaign_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    top = scoring.top_decile(_published_scores(spark, data_dir), limit=None)
    return top.select("customer_id", "cluster", "propensity_score")


def assign_to_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    z = scaling.standardize(complete_of(spark, data_dir))
    centres = scoring.centres_by_feature(tables.segment_centres(spark, data_dir))
    return scoring.assign_to_centres(z, centres)


def assign_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest published centre gives the segment, whose published model gives the score."""
    complete = complete_of(spark, data_dir)
    z = scaling.standardize(complete)
    centres = scoring.centres_by_feature(tables.segment_centres(spark, data_dir))
    assigned = scoring.assign_to_centres(z, centres).select("customer_id", "cluster")
    labelled = complete.join(assigned, "customer_id", "inner")
    return scoring.score_customers(labelled, tables.segment_models(spark, data_dir))


def unscored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer without a score, with the first reason it has none."""
    features = features_of(spark, data_dir)
    labels = tables.segment_labels(spark, data_dir)
    models = tables.segment_models(spark, data_dir).select("cluster", F.lit(True).alias("_has_model"))
    joined = features.join(labels, "customer_id", "left").join(models, "cluster", "left")
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    reason = (
        F.when(~complete, F.lit("incomplete"))
        .when(F.col("cluster").isNull(), F.lit("unlabelled"))
        .when(F.col("cluster") == -1, F.lit("noise"))
        .when(F.col("_has_model").isNull(), F.lit("no_model"))
    )
    out = joined.select("customer_id", "cluster", reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def score_customers_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with the published models, written to the scores CSV and read back."""
    from cohortlens.plans import tasks

    return tasks.score_customers_task(
        spark,
        complete_labelled_of(spark, data_dir),
        tables.segment_models(spark, data_dir),
        storage.work_dir(spark, data_dir, "scored_customers_csv"),
    )


# ---------------------------------------------------------------- models


def train_models_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """One propensity model per trainable published segment, stored as the model table."""
    from cohortlens.plans import tasks

    return tasks.train_models_task(
        spark, training_of(spark, data_dir), storage.work_dir(spark, data_dir, "segment_models")
    )


# ------------------------------------------------------------ clustering


def _z_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.standardize(complete_of(spark, data_dir))


def _z_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete labelled customers, z-scored together over that set, noise included."""
    return scaling.standardize(complete_labelled_of(spark, data_dir), keep=("customer_id", "cluster"))


# ------------------------------------------------------------------ jobs


def extract_features_task(spark: SparkSession, data_dir: str) -> DataFrame:
    from cohortlens.plans import tasks

    return tasks.extract_features_task(
        spark, tables.bank_txns(spark, data_dir), storage.work_dir(spark, data_dir, "weekly", "features")
    )


def cluster_and_profile_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages the weekly features, then clusters, profiles and projects them."""
    from cohortlens.plans import tasks

    features_table = extract_features_task(spark, data_dir)
    out = storage.work_dir(spark, data_dir, "weekly")
    return tasks.cluster_and_profile_task(
        spark, features_table, f"{out}/labelled", f"{out}/cluster_profiles_csv", f"{out}/projection"
    )


def publish_scores_task(spark: SparkSession, data_dir: str) -> DataFrame:
    from cohortlens.plans import tasks

    score_customers_task(spark, data_dir)
    return tasks.publish_scores_task(spark, storage.work_dir(spark, data_dir, "scored_customers_csv"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from cohortlens.plans import tasks

    features_table = features_of(spark, data_dir)
    labelled = features_table.join(tables.segment_labels(spark, data_dir), "customer_id").select(*features_table.columns, "cluster")
    complete, models = feat.complete_customers(labelled), tables.segment_models(spark, data_dir)
    training = resp.attach_responses(complete, tables.campaign_responses(spark, data_dir))
    scored = scoring.score_customers(complete, models)
    return tasks.run_summary(features_table, labelled, resp.segment_eligibility(training), models, scored)


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from cohortlens.plans import tasks

    return tasks.weekly_refresh(
        spark,
        tables.bank_txns(spark, data_dir),
        tables.campaign_responses(spark, data_dir),
        storage.work_dir(spark, data_dir, "weekly"),
    )


def segment_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    from cohortlens.plans import tasks

    return tasks.segment_and_score(
        spark,
        tables.bank_txns(spark, data_dir),
        tables.campaign_responses(spark, data_dir),
        storage.work_dir(spark, data_dir, "segment_and_score"),
    )


def density_segment_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow with density clustering: segments, profiles, models and ranked scores."""
    from cohortlens.plans import tasks

    return tasks.segment_and_score(
        spark,
        tables.bank_txns(spark, data_dir),
        tables.campaign_responses(spark, data_dir),
        storage.work_dir(spark, data_dir, "density_segment_and_score"),
        method="dbscan",
    )


# --------------------------------------------------------------- density


def eps_neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    from cohortlens.operators import dbscan

    return dbscan.eps_neighbour_pairs(_z_complete(spark, data_dir))


def dbscan_core_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    from cohortlens.operators import dbscan

    return dbscan.core_degrees(_z_complete(spark, data_dir))


def dbscan_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from cohortlens.operators import dbscan

    return dbscan.dbscan_labels(_z_complete(spark, data_dir))


def dbscan_census(spark: SparkSession, data_dir: str) -> DataFrame:
    from cohortlens.operators import dbscan

    return dbscan.census(dbscan_segments(spark, data_dir))


# ------------------------------------------------------------ csv uploads


def read_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the branch CSV uploads; malformed lines go to a quarantine table."""
    from cohortlens.sources import csv_uploads

    rows, quarantine = _parsed_csv(spark, data_dir)
    return rows


def _parsed_csv(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parses the uploads once (checkpointed), writes the quarantine table and returns both parts."""
    from cohortlens.sources import csv_uploads

    storage.shared_root(spark)
    judged = csv_uploads.judge_transaction_lines(tables.txn_csv_lines(spark, data_dir)).checkpoint()
    rows, quarantine = csv_uploads.split_judged(judged)
    storage.stage_parquet(quarantine, storage.work_dir(spark, data_dir, "csv_quarantine"))
    return rows, quarantine


def ingest_branch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features from the warehouse's transactions and the branch files together."""
    from cohortlens.plans import tasks

    out = storage.work_dir(spark, data_dir, "branch_files")
    return tasks.ingest_branch_files(spark, tables.bank_txns(spark, data_dir), tables.txn_csv_lines(spark, data_dir), out)


# -------------------------------------------------------------- streaming


def stream_transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams bank_txns loads into the current-transactions table; returns the table."""
    from cohortlens.streaming import transactions as st

    base = storage.work_dir(spark, data_dir, "stream_upsert")
    return st.stream_transaction_upsert(
        spark, tables.table_path(data_dir, "bank_txns"), f"{base}/current", f"{base}/checkpoint"
    )


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams bank_txns loads and keeps the ten customer features current."""
    from cohortlens.streaming import transactions as st

    base = storage.work_dir(spark, data_dir, "stream_customer_features")
    return st.stream_customer_features(
        spark,
        tables.table_path(data_dir, "bank_txns"),
        f"{base}/current",
        f"{base}/state",
        f"{base}/checkpoint",
    )


# ------------------------------------------------------------- campaigns


def campaign_response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts, known outcomes, response rate and mean days to respond per campaign."""
    from cohortlens.operators import campaigns

    return campaigns.campaign_summary(tables.campaign_responses(spark, data_dir))


def decile_response_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past response rate and lift per propensity decile of the published scores."""
    from cohortlens.operators import campaigns

    outcomes = resp.customer_outcomes(tables.campaign_responses(spark, data_dir))
    return campaigns.decile_lift(_published_scores(spark, data_dir), outcomes)


def campaign_lift_out_of_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate and lift per decile on contacts made after the scores were published."""
    from cohortlens.operators import campaigns

    labels = tables.read_table(spark, data_dir, "segment_labels")
    published_at = labels.select(F.max("assigned_at")).scalar()
    contacts = tables.read_table(spark, data_dir, "followup_responses")
    return campaigns.campaign_lift(_published_scores(spark, data_dir), contacts, published_at)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose segment changed between the latest two segment runs."""
    from cohortlens.operators import campaigns

    return campaigns.segment_migration(tables.read_table(spark, data_dir, "segment_runs"))


# ---------------------------------------------------------------- history


def contact_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every campaign contact with its outcome and the customer's features as known when contacted."""
    from cohortlens.plans import tasks

    return tasks.contact_time_training_task(
        spark,
        tables.catalog_table(spark, data_dir, "bank_txns"),
        tables.campaign_responses(spark, data_dir),
        storage.work_dir(spark, data_dir, "contact_time_training_set"),
    )


def campaign_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the segment models on the latest campaign, trained on the campaigns before it."""
    from cohortlens.operators import history

    centres = scoring.centres_by_feature(tables.segment_centres(spark, data_dir))
    return history.backtest_campaign(contact_time_training_set(spark, data_dir), centres)


def backfill_segment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of the weekly runs that were missed, from transactions as known at that time."""
    from cohortlens.plans import tasks

    return tasks.backfill_segment_runs(
        spark,
        tables.catalog_table(spark, data_dir, "bank_txns"),
        tables.read_table(spark, data_dir, "segment_runs"),
        tables.segment_centres(spark, data_dir),
        storage.work_dir(spark, data_dir, "segment_runs"),
    )


# --------------------------------------------------------------- releases


def retrain_or_keep_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and published segment models compared on the latest campaign, with the one to publish."""
    from cohortlens.plans import tasks

    return tasks.retrain_or_keep_models(
        spark,
        tables.catalog_table(spark, data_dir, "bank_txns"),
        tables.table_path(data_dir, "segment_models"),
        tables.campaign_responses(spark, data_dir),
        tables.read_table(spark, data_dir, "followup_responses"),
        tables.segment_labels(spark, data_dir),
        storage.work_dir(spark, data_dir, "next_models"),
    )


def publish_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who are new, gone or ranked differently since the run before the latest one."""
    from cohortlens.plans import tasks

    return tasks.publish_score_changes(
        spark,
        tables.catalog_table(spark, data_dir, "bank_txns"),
        tables.table_path(data_dir, "segment_models"),
        tables.read_table(spark, data_dir, "segment_runs"),
        storage.work_dir(spark, data_dir, "score_changes"),
    )
