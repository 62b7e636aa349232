"""Which models and score changes a run releases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import history, releases
from cohortlens.operators.features import complete_customers
from cohortlens.plans import queries, tasks
from cohortlens.schemas import FEATURES, MODELS
from cohortlens.sources import storage, tables
from tests.conftest import scale_dir


def numpy_auc(rows, model) -> float | None:
    x = rows[list(model.feature_names)].to_numpy(dtype=float)
    score = model.intercept + ((x - np.array(model.means)) / np.array(model.scales)) @ np.array(model.coefficients)
    y = rows.responded.to_numpy()
    up, down = score[y == 1], score[y == 0]
    if not len(up) or not len(down):
        return None
    return ((up[:, None] > down).sum() + 0.5 * (up[:, None] == down).sum()) / (len(up) * len(down))


def test_the_better_model_of_each_segment_is_stored(spark):
    folder = scale_dir("sf0.01")
    compared = {r.cluster: r for r in queries.retrain_or_keep_models(spark, folder).collect()}
    path = storage.work_dir(spark, folder, "next_models")
    stored = {r.cluster: r for r in storage.load_models(spark, path).collect()}
    published = {r.cluster: r for r in tables.segment_models(spark, folder).collect()}
    followups = tables.read_table(spark, folder, "followup_responses")
    test = complete_customers(history.features_at_contacts(tables.bank_txns(spark, folder), followups))
    test = test.join(tables.segment_labels(spark, folder), "customer_id").toPandas()
    assert compared.keys() == stored.keys() >= published.keys()
    assert {r.winner for r in compared.values()} <= {"new", "published"}
    for cluster, row in compared.items():
        own = test[test.cluster == cluster]
        assert (row.n_test, row.n_positive) == (len(own), own.responded.sum())
        if cluster in published:
            assert row.auc_published == pytest.approx(numpy_auc(own, published[cluster]))
        wins = cluster not in published or (row.auc_new or 0) > row.auc_published
        assert row.winner == ("new" if wins else "published")
        if wins:
            assert row.auc_new == pytest.approx(numpy_auc(own, stored[cluster]))
        else:
            assert stored[cluster] == published[cluster]


def test_models_without_a_test_campaign(spark):
    """No contact to measure on: published models stay, and a segment without one gets the new model."""
    made_up = spark.range(240).select(
        (F.col("id") % 2).cast("int").alias("cluster"),
        F.timestamp_seconds(F.col("id")).cast("timestamp_ntz").alias("contacted_at"),
        *[(F.xxhash64("id", F.lit(f)) % 100).cast("double").alias(f) for f in FEATURES],
        (F.col("id") % 3 == 0).cast("int").alias("responded"),
    )
    new = releases.retrained_models(made_up, made_up.limit(0))
    published = new.where("cluster = 0").select(*MODELS.fieldNames())
    compared = releases.compare_models(made_up.limit(0), published, new)
    assert sorted(compared.collect()) == [(0, 0, 0, None, None, "published"), (1, 0, 0, None, None, "new")]
    assert releases.winning_models(compared, published, new).count() == 2


def test_features_of_a_run_equal_the_extract_made_at_that_time(spark, tmp_path):
    txns, at = tables.bank_txns(spark, scale_dir("sf0.001")), dt.datetime(2025, 12, 22, 6)
    got = history.features_at(txns, [at, dt.datetime(2025, 12, 1, 6)]).where(F.col("assigned_at") == F.lit(str(at)).cast("timestamp_ntz"))
    known = txns.where(F.col("loaded_at") <= F.lit(str(at)).cast("timestamp_ntz"))
    want = {r.customer_id: r for r in tasks.extract_features_task(spark, known, f"{tmp_path}/features", as_of=at).collect()}
    rows = got.collect()
    assert len(rows) == len(want) > 100
    for r in rows:
        for f in FEATURES:
            assert r[f] == (want[r.customer_id][f] if r[f] is None else pytest.approx(want[r.customer_id][f], rel=1e-9, abs=1e-6)), (r.customer_id, f)


def test_changes_lead_from_one_run_to_the_next(spark):
    folder = scale_dir("sf0.001")
    changes = queries.publish_score_changes(spark, folder).toPandas()
    runs, models = tables.read_table(spark, folder, "segment_runs"), tables.segment_models(spark, folder)
    new, old = ({r.customer_id: (r.cluster, r.decile) for r in s.collect()} for s in releases.scores_of_latest_runs(tables.bank_txns(spark, folder), runs, models))
    assert set(changes.change) == {"new", "gone", "changed"}
    for r in changes.itertuples():
        if r.change == "gone":
            assert old.pop(r.customer_id) == (r.old_cluster, r.old_decile)
        else:
            assert old.get(r.customer_id, (None, None)) != (r.new_cluster, r.new_decile)
            old[r.customer_id] = (r.new_cluster, r.new_decile)
    assert old == new
    assert {r.customer_id: (r.cluster, r.decile) for r in spark.read.table(storage.PUBLISHED_SCORES_TABLE).collect()} == new


def test_changes_with_one_run_or_none(spark, tmp_path):
    folder = scale_dir("sf0.001")
    runs = tables.read_table(spark, folder, "segment_runs")
    last = runs.where(F.col("assigned_at") == runs.select(F.max("assigned_at")).scalar())
    args = tables.catalog_table(spark, folder, "bank_txns"), tables.table_path(folder, "segment_models")
    one = tasks.publish_score_changes(spark, *args, last, f"{tmp_path}/changes")
    assert one.count() > 0 and one.where("change != 'new' or old_cluster is not null").count() == 0
    assert tasks.publish_score_changes(spark, *args, runs.limit(0), f"{tmp_path}/changes").count() == 0
