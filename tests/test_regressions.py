"""Time zones, interrupted writes, single-class fits, empty outcomes and quality edge cases."""

from __future__ import annotations

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import campaigns, features, transactions
from cohortlens.plans import queries
from cohortlens.schemas import FEATURES, TRANSACTIONS
from cohortlens.sources import storage
from cohortlens.streaming import buckets, upsert
from tests.conftest import scale_dir


def load(txn_id: int, customer: int | None, day: str, loaded: str = "2025-12-31 00:00:00") -> tuple:
    return (txn_id, customer, dt.datetime.fromisoformat(day), 5.0, "atm", "loan", 1.0, 30, 2, dt.datetime.fromisoformat(loaded))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_trailing_window_is_the_same_in_every_time_zone(spark, zone):
    days = ["2024-06-30 23:00:00", "2024-07-01 00:00:00", "2024-07-01 00:00:01", "2025-06-30 20:00:00", "2025-07-01 00:00:00"]
    txns = spark.createDataFrame([load(i, 1, d) for i, d in enumerate(days)], TRANSACTIONS)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert sorted(r.txn_id for r in transactions.trailing_window(txns).collect()) == [2, 3, 4]
        assert sorted(r.txn_id for r in transactions.current_in_window(txns).collect()) == [2, 3, 4]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_upsert_survives_a_stop_between_write_and_commit(spark, tmp_path):
    path = str(tmp_path / "current")
    upsert.upsert_latest(spark, spark.createDataFrame([load(1, 1, "2025-01-01"), load(2_000_001, 2, "2025-01-01")], TRANSACTIONS), path)
    # a run folder without its completion marker, as a stopped job leaves it
    spark.createDataFrame([(1, 0)], "txn_id long, bucket int").write.partitionBy("bucket").parquet(f"{path}/run-9999/unfinished")
    assert sorted(r.txn_id for r in upsert.read_current(spark, path).collect()) == [1, 2_000_001]
    late = spark.createDataFrame([load(1, 7, "2025-01-01", "2026-01-01 00:00:00")], TRANSACTIONS)
    merged, _ = upsert.merge_into_current(spark, late, path)
    assert [r.txn_id for r in merged.collect()] == [1]  # only the touched bucket was read
    assert {r.txn_id: r.customer_id for r in upsert.read_current(spark, path).collect()} == {1: 7, 2_000_001: 2}
    assert set(buckets.bucket_folders(spark, path)) == {0, 2}


def test_features_read_the_transactions_once(spark):
    txns = spark.createDataFrame([load(1, 1, "2025-01-01"), load(2, None, "2025-01-11")], TRANSACTIONS)
    got = features.customer_features(txns)
    assert [(r.customer_id, r.recency) for r in got.collect()] == [(1, 10)]
    assert "LocalTableScan" not in got._jdf.queryExecution().toString()


def test_decile_lift_without_responders_is_null(spark):
    scored = spark.createDataFrame([(1, 10), (2, 1)], "customer_id long, decile int")
    for outcome in (0, None):
        outcomes = spark.createDataFrame([(1, outcome), (2, outcome)], "customer_id long, responded int")
        assert [r.lift for r in campaigns.decile_lift(scored, outcomes).collect()] == [None, None]


def test_published_table_is_replaced_and_input_folders_keep_their_name(spark, tmp_path):
    scores = "customer_id long, cluster int, propensity_score double, decile int"
    for n in (2, 1):
        rows = spark.createDataFrame([(i, 0, 0.5, 1) for i in range(n)], scores)
        assert storage.publish_scores(rows, "scores_of_the_test", str(tmp_path / "scores")) == n
    assert storage.source_tag("hdfs://store/data").startswith("data-")


def test_segment_migration_compares_the_latest_runs(spark):
    runs = [dt.datetime(2025, 12, d) for d in (1, 8, 22)]
    rows = [(1, 0, runs[0]), (1, 1, runs[1]), (1, 2, runs[2]), (1, 2, runs[2]), (2, 3, runs[1]), (2, 3, runs[2]), (3, 0, runs[2])]
    table = spark.createDataFrame(rows, "customer_id long, cluster int, assigned_at timestamp_ntz")
    assert [tuple(r) for r in campaigns.segment_migration(table).collect()] == [(1, 1, 2)]
    back = campaigns.segment_migration(table, str(runs[2]), str(runs[1]))
    assert [tuple(r) for r in back.collect()] == [(1, 2, 1)]
    assert campaigns.segment_migration(table.where(F.col("assigned_at") == runs[0])).count() == 0


def test_campaign_lift_averages_to_one(spark):
    lift = queries.campaign_lift_out_of_sample(spark, scale_dir("sf0.01")).toPandas()
    assert len(lift) > 5 and np.average(lift["lift"], weights=lift["n_customers"]) == pytest.approx(1)


def test_density_run_ranks_the_scores_of_its_segments(spark):
    scored = queries.density_segment_and_score(spark, scale_dir("sf0.01"))
    assert scored.columns == ["customer_id", "cluster", "propensity_score", "decile"]
    assert scored.where("cluster = -1").count() == 0
    assert len(FEATURES) == 10


def test_steps_leave_no_shuffle_files(spark):
    storage.shared_root(spark)
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = files()
    spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().checkpoint()
    deadline = time.monotonic() + 10  # Spark removes them in the background
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not files() - before
