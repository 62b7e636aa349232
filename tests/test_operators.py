"""Hand-checkable cases for the operators, built from small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import features, responses, scaling, scoring
from cohortlens.operators import transactions as tx
from cohortlens.schemas import TRANSACTIONS


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def txn_frame(spark, rows):
    full = [(*r, ts("2026-01-01 00:00:00")) for r in rows]
    return spark.createDataFrame(full, TRANSACTIONS)


EDGE_ROWS = [
    (1, 1, ts("2024-01-01 23:00:00"), 10.0, "digital", "checking", 100.0, None, 12),
    (2, 1, ts("2024-01-09 23:00:00"), 30.0, None, "savings", 300.0, 40, 13),
    (3, 1, ts("2024-01-05 00:00:00"), None, "branch", "savings", None, 41, 14),
    (4, 2, ts("2024-01-03 12:00:00"), 5.5, "Digital", "loan", 50.0, 25, 1),
    (5, 3, None, None, "atm", None, None, None, None),
    (6, None, ts("2024-01-10 01:00:00"), 99.0, "digital", "loan", 1.0, 30, 2),
]


def test_customer_features_null_and_order_rules(spark):
    out = {r["customer_id"]: r for r in features.customer_features(txn_frame(spark, EDGE_ROWS)).collect()}
    assert sorted(out) == [1, 2, 3]
    c1, c2, c3 = out[1], out[2], out[3]
    assert (c1.recency, c1.frequency, c1.monetary, c1.avg_txn_amount) == (0, 3, 40.0, 20.0)
    assert c1.std_txn_amount == pytest.approx(14.142136, abs=1e-6)
    assert c1.digital_ratio == pytest.approx(1 / 3)
    assert (c1.unique_products, c1.avg_balance, c1.age, c1.tenure_months) == (2, 200.0, 40, 12)
    assert (c2.recency, c2.frequency, c2.monetary, c2.std_txn_amount, c2.digital_ratio) == (6, 1, 5.5, 0.0, 0.0)
    assert (c3.recency, c3.frequency, c3.monetary, c3.avg_txn_amount) == (None, 0, 0.0, None)
    assert (c3.std_txn_amount, c3.digital_ratio, c3.unique_products, c3.age) == (0.0, 0.0, 0, None)


def test_features_ignore_row_order_and_partitioning(spark):
    df = txn_frame(spark, EDGE_ROWS)
    a = sorted(features.customer_features(df).collect())
    b = sorted(features.customer_features(df.orderBy(F.desc("txn_id")).repartition(5)).collect())
    assert a == b


def test_current_transactions_latest_load_wins_and_keeps_nulls(spark):
    base = ts("2024-03-01 00:00:00")
    rows = [
        (7, 1, base, 10.0, "digital", "loan", 1.0, 30, 2, ts("2024-03-01 01:00:00")),
        (7, 1, base, 10.0, "digital", "loan", 1.0, 30, 2, ts("2024-03-01 01:00:00")),
        (7, 1, base, None, "atm", "loan", 1.0, 30, 2, ts("2024-03-05 01:00:00")),
        (8, None, ts("1970-01-01 00:00:00"), 1.0, "atm", "loan", 1.0, 30, 2, ts("2024-03-05 01:00:00")),
    ]
    out = {r.txn_id: r for r in tx.current_transactions(spark.createDataFrame(rows, TRANSACTIONS)).collect()}
    assert len(out) == 2
    assert out[7].amount is None and out[7].channel == "atm"
    assert out[8].customer_id is None


def repeated_loads(spark):
    """Transactions 0 to 399 in four partitions, every tenth corrected later, with the partition they are read in as balance."""
    ids = spark.range(400).withColumn("loads", F.when(F.col("id") % 10 == 0, 2).otherwise(1)).repartition(4)
    load = F.explode(F.sequence(F.lit(1), "loads")).alias("load")
    at = F.timestamp_add("DAY", F.col("load"), F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    made = {"txn_id": F.col("id"), "loaded_at": at, "amount": F.col("load"), "balance": F.spark_partition_id()}
    columns = [made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TRANSACTIONS.fields]
    return ids.select("id", load).select(*columns).localCheckpoint()


def test_transactions_loaded_once_are_not_shuffled(spark):
    out = tx.current_transactions(repeated_loads(spark)).withColumn("at", F.spark_partition_id()).collect()
    once = [r for r in out if r.txn_id % 10]
    assert len(out) == 400 and len(once) == 360
    assert all(r.balance == r["at"] for r in once)


def test_current_transactions_with_many_repeated_ids(spark, monkeypatch):
    loads = repeated_loads(spark)
    few = sorted(tx.current_transactions(loads).select("txn_id", "amount").collect())
    monkeypatch.setattr(tx, "REPEATED_MAX_IDS", 3)
    assert few == sorted(tx.current_transactions(loads).select("txn_id", "amount").collect())
    assert few == [(i, 1.0 if i % 10 else 2.0) for i in range(400)]


def test_validation_reasons_in_rule_order(spark):
    load = ts("2024-03-10 00:00:00")
    rows = [
        (1, None, None, None, "atm", "loan", 1.0, 30, 2, load),
        (2, 5, None, 1.0, "atm", "loan", 1.0, 30, 2, load),
        (3, 5, ts("1970-01-01 00:00:00"), None, "atm", "loan", 1.0, 30, 2, load),
        (4, 5, ts("2024-03-11 00:00:00"), 1.0, "atm", "loan", 1.0, 30, 2, load),
        (5, 5, ts("2024-03-01 00:00:00"), None, "atm", "loan", 1.0, 30, 2, load),
        (6, 5, ts("2024-03-01 00:00:00"), -3.0, " Digital", "SAVINGS", None, None, None, load),
    ]
    valid, bad = tx.validate_transactions(spark.createDataFrame(rows, TRANSACTIONS))
    reasons = {r.txn_id: r.reason for r in bad.collect()}
    assert reasons == {
        1: "missing_customer",
        2: "missing_date",
        3: "date_out_of_range",
        4: "date_out_of_range",
        5: "missing_amount",
    }
    assert [r.txn_id for r in valid.collect()] == [6]


def test_trailing_window_uses_calendar_months(spark):
    rows = [
        (1, 1, ts("2024-02-28 10:00:00"), 1.0, "atm", "loan", 1.0, 30, 2),
        (2, 1, ts("2024-02-28 10:00:01"), 1.0, "atm", "loan", 1.0, 30, 2),
        (3, 1, ts("2025-02-28 10:00:00"), 1.0, "atm", "loan", 1.0, 30, 2),
        (4, 1, None, 1.0, "atm", "loan", 1.0, 30, 2),
    ]
    kept = tx.trailing_window(txn_frame(spark, rows), months=12)
    assert sorted(r.txn_id for r in kept.collect()) == [2, 3]


def test_standardize_constant_column_and_values(spark):
    df = spark.createDataFrame([(i, float(v), 7.0) for i, v in enumerate([1, 2, 4, 9])], "customer_id long, a double, b double")
    out = sorted(scaling.standardize(df, ["a", "b"]).collect())
    assert [round(r.a, 6) for r in out] == [-0.973329, -0.648886, 0.0, 1.622214]
    assert all(r.b == 0.0 for r in out)


def test_balanced_weights_example(spark):
    rows = [(i, 0, 1 if i < 20 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "customer_id long, cluster int, responded int")
    w = {r.responded: r.weight for r in responses.balanced_weights(df).collect()}
    assert w == {0: 0.625, 1: 2.5}


def test_stratified_folds_example(spark):
    rows = [(i, 0, 0) for i in range(1, 8)] + [(i, 0, 1) for i in range(8, 14)]
    df = spark.createDataFrame(rows, "customer_id long, cluster int, responded int")
    folds = responses.stratified_folds(df).collect()
    sizes = {c: [0] * 5 for c in (0, 1)}
    for r in folds:
        sizes[r.responded][r.fold] += 1
    assert sizes[0] == [2, 2, 1, 1, 1]
    assert sizes[1] == [1, 1, 2, 1, 1]
    by_id = {r.customer_id: r.fold for r in folds}
    assert [by_id[i] for i in range(1, 8)] == [0, 0, 1, 1, 2, 3, 4]


@pytest.mark.parametrize(
    "scores, expected",
    [
        (list(range(1, 14)), [1, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10, 10]),
        ([1, 2, 3], [1, 5, 10]),
        ([0.5] * 7, [1] * 7),
    ],
)
def test_deciles_examples(spark, scores, expected):
    df = spark.createDataFrame([(i, 0, float(s)) for i, s in enumerate(scores)], "customer_id long, cluster int, propensity_score double")
    out = sorted(scoring.propensity_deciles(df).collect())
    assert [r.decile for r in out] == expected


def _numpy_objective_gradient(X, y, beta, C=1.0):
    mu, sd = X.mean(0), X.std(0)
    sd = np.where(X.min(0) == X.max(0), 1.0, sd)
    Z = np.c_[np.ones(len(X)), (X - mu) / sd]
    n, npos = len(y), y.sum()
    w = np.where(y == 1, n / (2 * npos), n / (2 * (n - npos)))
    p = 1 / (1 + np.exp(-(Z @ beta)))
    g = C * Z.T @ (w * (p - y)) + np.r_[0, beta[1:]]
    return g, mu, sd


def _numpy_newton(X, y, C=1.0, iters=60):
    mu, sd = X.mean(0), X.std(0)
    sd = np.where(X.min(0) == X.max(0), 1.0, sd)
    Z = np.c_[np.ones(len(X)), (X - mu) / sd]
    n, npos = len(y), y.sum()
    w = np.where(y == 1, n / (2 * npos), n / (2 * (n - npos)))
    b = np.zeros(Z.shape[1])
    R = np.diag(np.r_[0, np.ones(Z.shape[1] - 1)])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(Z @ b)))
        g = C * Z.T @ (w * (p - y)) + R @ b
        H = C * (Z * (w * p * (1 - p))[:, None]).T @ Z + R
        b = b - np.linalg.solve(H, g)
    return b


def test_single_feature_functions_agree_with_the_combined_table(spark):
    df = txn_frame(spark, EDGE_ROWS)
    combined = {r.customer_id: r for r in features.customer_features(df).collect()}
    for name in ["recency", "frequency", "monetary", "avg_txn_amount", "std_txn_amount", "digital_ratio", "unique_products", "avg_balance"]:
        got = {r.customer_id: r[name] for r in getattr(features, name)(df).collect()}
        assert got == {k: v[name] for k, v in combined.items()}, name


def test_approx_deciles_stay_within_one_of_exact(spark):
    rng = np.random.default_rng(4)
    scores = np.round(rng.beta(2, 5, 5000), 4)
    df = spark.createDataFrame([(i, 0, float(s)) for i, s in enumerate(scores)], "customer_id long, cluster int, propensity_score double")
    exact = {r.customer_id: r.decile for r in scoring.propensity_deciles(df).collect()}
    approx = scoring.approx_propensity_deciles(df).collect()
    assert all(abs(r.decile - exact[r.customer_id]) <= 1 for r in approx)
    by_score = {}
    for r in approx:
        by_score.setdefault(r.propensity_score, set()).add(r.decile)
    assert all(len(v) == 1 for v in by_score.values())
    ordered = sorted(approx, key=lambda r: r.propensity_score)
    assert all(a.decile <= b.decile for a, b in zip(ordered, ordered[1:]))


def test_join_small_falls_back_to_a_shuffle_join_beyond_the_bound(spark):
    from cohortlens.functions.joins import join_small

    big = spark.range(200).select((F.col("id") % 3).alias("k"), F.col("id"))
    small = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k long, tag string")
    for bound in (0, 10):
        out = join_small(big, small, "k", max_rows=bound)
        assert out.count() == 200
        assert {r.tag for r in out.collect()} == {"a", "b", "c"}


def test_window_of_current_loads_equals_window_after_merge(spark):
    base = ts("2025-03-01 00:00:00")
    rows = [
        # made-up loads: a correction moves txn 1 out of the window, txn 2 into it
        (1, 1, ts("2025-02-01 00:00:00"), 1.0, "atm", "loan", 1.0, 30, 2, ts("2025-02-02 00:00:00")),
        (1, 1, ts("2023-02-01 00:00:00"), 1.0, "atm", "loan", 1.0, 30, 2, ts("2025-02-03 00:00:00")),
        (2, 1, ts("2023-01-01 00:00:00"), 2.0, "atm", "loan", 1.0, 30, 2, ts("2025-01-02 00:00:00")),
        (2, 1, ts("2025-01-01 00:00:00"), 2.0, "atm", "loan", 1.0, 30, 2, ts("2025-01-05 00:00:00")),
        (3, 2, base, 3.0, "atm", "loan", 1.0, 30, 2, ts("2025-03-01 01:00:00")),
        (3, 2, base, 3.0, "atm", "loan", 1.0, 30, 2, ts("2025-03-01 01:00:00")),
        (4, 2, None, 3.0, "atm", "loan", 1.0, 30, 2, ts("2025-03-01 01:00:00")),
    ]
    df = spark.createDataFrame(rows, TRANSACTIONS)
    expected = sorted(tx.trailing_window(tx.current_transactions(df), 12).collect())
    got = sorted(tx.current_in_window(df, 12).collect())
    assert got == expected
    assert [r.txn_id for r in got] == [2, 3]


def test_range_positions_number_each_group_in_order(spark):
    from cohortlens.functions.ranking import range_positions

    rows = [(None if i % 3 == 0 else "ab"[i % 2], (i * 37) % 101) for i in range(100)]
    df = spark.createDataFrame(rows, "g string, x long").repartition(5)
    got = range_positions(df, ["g"], ["x"], "place", "size").collect()
    for g in (None, "a", "b"):
        own = sorted(x for h, x in rows if h == g)
        assert sorted((r.place, r.x, r.size) for r in got if r.g == g) == [(i, x, len(own)) for i, x in enumerate(own)]
    assert [r.position for r in range_positions(df.limit(1), [], ["x"]).collect()] == [0]
