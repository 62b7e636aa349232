"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "bank_txns",
    "txn_csv_lines",
    "campaign_responses",
    "segment_labels",
    "segment_centres",
    "segment_models",
    "segment_runs",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cohortlens-tests-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("cohortlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir", os.path.join(scratch, "checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def frame_rows(df: pd.DataFrame, key: list[str]) -> list[tuple]:
    cols = list(df.columns)
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in (r[i] for i in idx)))


def close(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, key: list[str], tol: float = 1e-9, ordered: bool = False):
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
        b = [tuple(_norm(v) for v in r) for r in duck_df.itertuples(index=False, name=None)]
    else:
        a, b = frame_rows(got, key), frame_rows(duck_df, key)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if not close(x, y, tol)]
    assert not bad, bad[:3]
