"""Batch jobs: written tables, reruns that replace rather than append, exact round trips."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.plans import tasks
from cohortlens.sources import storage, tables
from tests.conftest import scale_dir


def test_weekly_refresh_rerun_replaces_every_table(spark):
    data = scale_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="weekly-")
    txns, responses = tables.bank_txns(spark, data), tables.campaign_responses(spark, data)
    table = "weekly_refresh_test_scores"
    first = tasks.weekly_refresh(spark, txns, responses, out, table=table, min_rows=20).collect()
    second = tasks.weekly_refresh(spark, txns, responses, out, table=table, min_rows=20)
    rows = second.collect()
    assert len(rows) == len(first) > 0
    assert second.select("customer_id").distinct().count() == len(rows)
    assert {r.decile for r in rows} <= set(range(1, 11))
    labelled = storage.read_staged(spark, f"{out}/labelled")
    assert labelled.count() == labelled.select("customer_id").distinct().count()
    profile = spark.read.option("header", True).csv(storage.latest_run(spark, f"{out}/cluster_profiles_csv"))
    assert profile.columns[0] == "cluster"
    assert [int(r.cluster) for r in profile.collect()] == sorted(int(r.cluster) for r in profile.collect())
    projection = storage.read_staged(spark, f"{out}/projection")
    assert set(projection.columns) == {"customer_id", "cluster", "pc1", "pc2"}
    summary = storage.read_staged(spark, f"{out}/run_summary").collect()[0]
    assert summary.n_scored == len(rows)


def test_scores_csv_round_trip_keeps_full_precision(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="scores-"), "csv")
    values = [(1, 0, 0.1 + 0.2, 3), (2, 1, 1 / 3, 10), (3, 2, 5e-324, 1)]
    df = spark.createDataFrame(values, "customer_id long, cluster int, propensity_score double, decile int")
    run = storage.write_scores_csv(df, path)
    back = sorted(storage.read_scores_csv(spark, run).collect())
    assert [tuple(r) for r in back] == values


def test_publish_replaces_table(spark):
    df = spark.createDataFrame([(1, 0, 0.5, 10), (2, 0, 0.25, 1)], "customer_id long, cluster int, propensity_score double, decile int")
    table = "publish_replace_test"
    assert storage.publish_scores(df, table) == 2
    assert storage.publish_scores(df.where(F.col("customer_id") == 1), table) == 1
    assert spark.read.table(table).count() == 1


def test_runs_are_numbered_in_the_order_of_writes(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    old = f"{path}/run-20260105T060000.123456-0a1b2c3d"
    spark.range(1).write.parquet(old)
    assert storage.latest_run(spark, path) == f"file:{old}"
    for n in range(2, 13):
        storage.stage_parquet(spark.range(n), path) if n > 10 else storage.new_run(path)
    assert storage.read_staged(spark, path).count() == 12
    assert storage.new_run(path) < storage.new_run(path)
