"""Streaming jobs: arrivals in several files and runs, restarts, corrections and late rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest

from cohortlens.operators import features, transactions
from cohortlens.schemas import TRANSACTIONS
from cohortlens.sources import storage
from cohortlens.streaming import transactions as st


def ts(s):
    return dt.datetime.fromisoformat(s)


# Made-up loads: copies, a correction that changes amount and customer, a row
# loaded 40 days late, a null customer and a null date.
LOADS = [
    [
        (1, 10, ts("2024-05-01 10:00:00"), 50.0, "digital", "loan", 100.0, 30, 5, ts("2024-05-01 11:00:00")),
        (2, 10, ts("2024-05-02 10:00:00"), 20.0, "atm", "savings", 120.0, None, 6, ts("2024-05-02 11:00:00")),
        (3, 11, ts("2024-05-03 09:00:00"), 5.0, "Digital", "loan", 10.0, 44, 1, ts("2024-05-03 11:00:00")),
    ],
    [
        (3, 11, ts("2024-05-03 09:00:00"), 5.0, "Digital", "loan", 10.0, 44, 1, ts("2024-05-03 11:00:00")),
        (4, None, ts("2024-05-09 01:00:00"), 7.0, "digital", "loan", 1.0, 20, 2, ts("2024-05-09 02:00:00")),
        (2, 11, ts("2024-05-02 10:00:00"), 25.0, "branch", "savings", 120.0, 50, 6, ts("2024-05-04 11:00:00")),
    ],
    [
        (5, 12, ts("2024-04-01 08:00:00"), 9.0, "digital", "checking", 3.0, 61, 9, ts("2024-05-11 08:00:00")),
        (6, 12, None, None, None, None, None, None, None, ts("2024-05-11 09:00:00")),
        (1, 10, ts("2024-05-01 10:00:00"), 40.0, "digital", "loan", 100.0, 30, 5, ts("2024-04-30 11:00:00")),
    ],
]


def _all(spark, batches):
    return spark.createDataFrame([r for b in batches for r in b], TRANSACTIONS)


def _staging(spark, folder, batches):
    # one Parquet file per arrival, directly inside the streamed folder
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        target = os.path.join(folder, f"load{i:03d}.parquet")
        if os.path.exists(target):
            continue
        tmp = tempfile.mkdtemp(prefix="load-")
        spark.createDataFrame(rows, TRANSACTIONS).coalesce(1).write.mode("overwrite").parquet(f"{tmp}/out")
        part = next(f for f in os.listdir(f"{tmp}/out") if f.startswith("part-") and f.endswith(".parquet"))
        shutil.copy(os.path.join(tmp, "out", part), target)


def test_stream_upsert_equals_latest_after_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-upsert-")
    src = os.path.join(root, "src")
    _staging(spark, src, LOADS[:2])
    st.stream_transaction_upsert(spark, src, f"{root}/sink", f"{root}/ckpt", max_files_per_trigger=1)
    _staging(spark, src, LOADS)
    out = st.stream_transaction_upsert(spark, src, f"{root}/sink", f"{root}/ckpt", max_files_per_trigger=1)
    again = st.stream_transaction_upsert(spark, src, f"{root}/sink", f"{root}/ckpt", max_files_per_trigger=1)
    expected = transactions.current_transactions(_all(spark, LOADS))
    assert sorted(out.collect()) == sorted(expected.collect())
    assert sorted(again.collect()) == sorted(expected.collect())
    by_id = {r.txn_id: r for r in out.collect()}
    assert by_id[1].amount == 50.0  # an earlier loaded_at never replaces a later one
    assert by_id[2].customer_id == 11 and by_id[2].amount == 25.0


def test_stream_features_equal_batch_features(spark):
    root = tempfile.mkdtemp(prefix="stream-features-")
    src = os.path.join(root, "src")
    _staging(spark, src, LOADS[:1])
    args = (f"{root}/current", f"{root}/state", f"{root}/ckpt")
    first = st.stream_customer_features(spark, src, *args, max_files_per_trigger=1)
    assert sorted(r.customer_id for r in first.collect()) == [10, 11]
    _staging(spark, src, LOADS)
    out = st.stream_customer_features(spark, src, *args, max_files_per_trigger=1)
    expected = features.customer_features(transactions.current_transactions(_all(spark, LOADS)))
    assert sorted(out.collect()) == sorted(expected.select(*out.columns).collect())
    c10 = {r.customer_id: r for r in out.collect()}[10]
    assert c10.frequency == 1 and c10.monetary == 50.0


def test_stream_features_when_a_correction_moves_a_customers_only_transaction(spark):
    root = tempfile.mkdtemp(prefix="stream-move-")
    src = os.path.join(root, "src")
    # made-up loads: customer 21's only transaction is later corrected to belong to customer 22
    moves = [
        [(1, 21, ts("2024-05-01 10:00:00"), 5.0, "atm", "loan", 1.0, 30, 2, ts("2024-05-01 11:00:00"))],
        [(1, 22, ts("2024-05-01 10:00:00"), 5.0, "atm", "loan", 1.0, 30, 2, ts("2024-05-02 11:00:00"))],
    ]
    args = (f"{root}/current", f"{root}/state", f"{root}/ckpt")
    _staging(spark, src, moves[:1])
    st.stream_customer_features(spark, src, *args)
    _staging(spark, src, moves)
    out = st.stream_customer_features(spark, src, *args).collect()
    assert [r.customer_id for r in out] == [22]


def test_stream_features_from_many_id_ranges_write_only_touched_customers(spark, monkeypatch):
    monkeypatch.setattr(st, "CHANGE_SETS", 2)
    root = tempfile.mkdtemp(prefix="stream-ranges-")
    src = os.path.join(root, "src")
    # made-up loads: 30 customers over many id ranges, then corrections for customer 3 only
    row = lambda i, c, amount, at: (i, c, ts("2024-05-01 10:00:00") + dt.timedelta(hours=i), amount, "digital" if i % 3 else "atm", f"p{i % 4}", 1.5 * i, 20 + i, i, ts(at))
    first = [row(i, i % 30, 10.37 * (i % 11), "2024-06-01 11:00:00") for i in range(300)]
    fixes = [row(i, 3, 999.99, "2024-06-02 11:00:00") for i in (33, 213)]
    args = (f"{root}/current", f"{root}/state", f"{root}/ckpt")
    batches = [first[:150], first[150:], fixes]
    for n in (1, 2, 3):
        _staging(spark, src, batches[:n])
        out = st.stream_customer_features(spark, src, *args, width=40)
    expected = features.customer_features(transactions.current_transactions(_all(spark, batches)))
    for got, want in zip(sorted(out.collect()), sorted(expected.select(*out.columns).collect()), strict=True):
        assert got == pytest.approx(want)
    last = [r for r in storage.finished_runs(spark, f"{root}/state/features") if not r.endswith(st.WHOLE)][-1]
    assert [r.customer_id for r in spark.read.parquet(last).collect()] == [3]
