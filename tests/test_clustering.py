"""Clustering, quality and projection operators on small rows made up for the tests."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import dbscan


def one_d(spark, values, clusters):
    rows = [(i + 1, int(c), float(v)) for i, (v, c) in enumerate(zip(values, clusters))]
    return spark.createDataFrame(rows, "customer_id long, cluster int, x double")


def test_dbscan_border_point_takes_lowest_cluster(spark):
    values = [0, 0.25, 0.5, 0.75, 1.75, 2.75, 3, 3.25, 3.5, 10]
    rows = [(i + 1, float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "customer_id long, x double")
    out = dbscan.dbscan_labels(df, eps=1.0, min_samples=4, cols=["x"]).orderBy("customer_id")
    assert [r.cluster for r in out.collect()] == [0, 0, 0, 0, 0, 1, 1, 1, 1, -1]


def test_components_of_a_long_chain(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, n)] + [(1000 + i, 1000 + i + 1) for i in range(5)], "u long, v long")
    nodes = spark.createDataFrame([(i,) for i in range(1, n + 1)] + [(1000 + i,) for i in range(6)] + [(5000,)], "node long")
    roots = {r.node: r.root for r in dbscan.connected_components(nodes, edges).collect()}
    assert all(roots[i] == 1 for i in range(1, n + 1))
    assert all(roots[1000 + i] == 1000 for i in range(6))
    assert roots[5000] == 5000


def test_cluster_customers_rejects_unknown_method(spark):
    df = spark.createDataFrame([(1, 1.0)], "customer_id long, x double")
    with pytest.raises(ValueError):
        dbscan.cluster_customers(df, method="other", cols=["x"])


def test_density_clustering_stores_no_copy_of_the_features(spark, monkeypatch):
    df = spark.createDataFrame([(i, i % 7 / 100) for i in range(120)], "customer_id long, x double")
    stored, checkpoint = [], type(df).checkpoint
    monkeypatch.setattr(type(df), "checkpoint", lambda self, *a: stored.append(self.columns) or checkpoint(self, *a))
    labelled = dbscan.cluster_customers(df, method="dbscan", cols=["x"]).collect()
    assert len(labelled) == 120
    assert stored and not any("x" in columns for columns in stored)


def test_density_clustering_stores_no_second_copy_of_the_points(spark):
    columns = [F.rand(i).alias(f"x{i}") for i in range(10)]
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    size = lambda: sum(p.stat().st_size for p in folder.rglob("part-*"))
    before = size()
    points = spark.range(5_000).select(F.col("id").alias("customer_id"), *columns).checkpoint()
    stored = size() - before
    labels = dbscan.dbscan_labels(points, 0.1, 50, [f"x{i}" for i in range(10)])
    assert labels.where("cluster = -1").count() == 5_000
    assert size() - before < 2 * stored
