"""Reports on transactions as they were known earlier."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import history
from cohortlens.operators.features import complete_customers
from cohortlens.operators.scoring import centres_by_feature
from cohortlens.plans import queries
from cohortlens.schemas import FEATURES
from cohortlens.sources import storage, tables
from tests.conftest import scale_dir


def test_later_loads_and_split_customers_change_no_training_row(spark, monkeypatch):
    folder = scale_dir("sf0.001")
    txns, responses = tables.bank_txns(spark, folder), tables.campaign_responses(spark, folder)
    once = sorted(history.features_at_contacts(txns, responses).collect())
    last = responses.agg(F.max("contacted_at")).first()[0]
    later = txns.withColumns({"loaded_at": F.lit(str(last + dt.timedelta(seconds=1))).cast("timestamp_ntz"), "amount": F.lit(1e9)})
    monkeypatch.setattr(history, "CUSTOMER_ROWS", 100)
    again = sorted(history.features_at_contacts(txns.unionByName(later), responses).collect())
    assert len(once) == len(again) > 100
    for a, b in zip(once, again):
        assert [x if x is None else pytest.approx(x) if isinstance(x, float) else x for x in a] == list(b)


def test_backtest_equals_numpy_on_the_same_rows(spark):
    folder = scale_dir("sf0.01")
    rows = complete_customers(queries.contact_time_training_set(spark, folder)).toPandas()
    centres = centres_by_feature(tables.segment_centres(spark, folder))
    got = {r.cluster: r for r in queries.campaign_backtest(spark, folder).collect()}

    latest = rows.sort_values(["contacted_at", "campaign_id"]).campaign_id.iloc[-1]
    is_test = (rows.campaign_id == latest).to_numpy()
    is_train = (rows.contacted_at < rows.contacted_at[is_test].min()).to_numpy()
    x, y = rows[FEATURES].to_numpy(dtype=float), rows.responded.to_numpy()
    z = (x - x[is_train].mean(0)) / x[is_train].std(0)
    names = sorted(centres)
    cluster = np.array(names)[((z[:, None] - np.array([centres[c] for c in names])[None]) ** 2).sum(-1).argmin(1)]
    assert got.keys() == {c for c in names if (is_train & (cluster == c)).sum() >= 100 and len(set(y[is_train & (cluster == c)])) == 2}
    for c, row in got.items():
        train, test = is_train & (cluster == c), is_test & (cluster == c)
        assert (row.n_train, row.n_test, row.n_positive) == (train.sum(), test.sum(), y[test].sum())
        # class-balanced, L2-penalised logistic regression by Newton steps
        mean, sd = x[train].mean(0), x[train].std(0)
        design = np.c_[np.ones(train.sum()), (x[train] - mean) / np.where(sd == 0, 1, sd)]
        weight = train.sum() / (2 * np.where(y[train] == 1, y[train].sum(), (1 - y[train]).sum()))
        penalty, beta = np.diag([0.0] + [1.0] * len(FEATURES)), np.zeros(len(FEATURES) + 1)
        for _ in range(50):
            p = 1 / (1 + np.exp(-design @ beta))
            hessian = design.T @ (design * (weight * p * (1 - p))[:, None]) + penalty
            beta -= np.linalg.solve(hessian, design.T @ (weight * (p - y[train])) + penalty @ beta)
        score = np.c_[np.ones(test.sum()), (x[test] - mean) / np.where(sd == 0, 1, sd)] @ beta
        up, down = score[y[test] == 1], score[y[test] == 0]
        if len(up) and len(down):
            auc = ((up[:, None] > down).sum() + 0.5 * (up[:, None] == down).sum()) / (len(up) * len(down))
            assert row.auc == pytest.approx(auc, abs=1e-6)
        else:
            assert row.auc is None


def test_a_rerun_adds_no_segment_runs(spark):
    folder = scale_dir("sf0.001")
    filled = queries.backfill_segment_runs(spark, folder)
    stored = storage.read_staged(spark, storage.work_dir(spark, folder, "segment_runs"))
    n, runs = stored.count(), stored.select("assigned_at").distinct().count()
    assert filled.count() > 0 and runs == 6
    queries.backfill_segment_runs(spark, folder)
    assert storage.read_staged(spark, storage.work_dir(spark, folder, "segment_runs")).count() == n


def test_missed_runs():
    day = lambda d, h=6: dt.datetime(2025, 12, d, h)
    assert history.missed_runs([]) == history.missed_runs([day(1)]) == []
    # the 1st, 8th, 15th, 22nd and 29th are Mondays; a run on the Sunday after still counts for its week
    assert history.missed_runs([day(1), day(14, 23), day(29)]) == [day(15), day(22)]
    assert history.missed_runs([day(3), day(16), day(22, 5)]) == [day(8)]
