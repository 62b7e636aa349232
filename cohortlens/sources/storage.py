"""Staged tables, CSV reports, the model table and the published score table.

Stages hand data to each other through tables in shared storage, never
through the driver.  The shared location is the cluster's checkpoint folder
(`spark.checkpoint.dir`); a session without one gets a folder under its
warehouse, so the same code runs in tests and on a cluster.

Every write goes to a new run folder (`<table>/run-v<number>`) and nothing
is deleted: a rerun makes a newer run the current version of the table, and
readers take the newest run.  Old runs stay until the platform's retention
removes them.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.schemas import MODELS, SCORES

PUBLISHED_SCORES_TABLE = "customer_propensity_scores"
#: Spark's option to remove the shuffle files of a query as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """Shared folder for staged tables and checkpoints, taken from the session.

    Without spark.checkpoint.dir a local session uses a folder under its
    warehouse; a cluster has to name one that all its machines see.

    Jobs that keep their steps there need no shuffle files of earlier steps,
    which Spark would leave on the executors' disks until the driver collects
    garbage.  Unless the session says otherwise, they are removed at once.
    """
    if spark.conf.get(FREE_SHUFFLES, None) is None:
        spark.conf.set(FREE_SHUFFLES, "true")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def source_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so runs over different inputs never share tables."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(os.path.normpath(data_dir))) or "data"
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:10]
    return f"{base}-{digest}"


def work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for the tables a job derives from data_dir."""
    root = shared_root(spark).rstrip("/")
    return "/".join([root, "cohortlens", source_tag(data_dir), *parts])


def _folder(path: str):
    """The Hadoop path and file system of a folder."""
    spark = SparkSession.active()
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_run(path: str) -> str:
    """A fresh run folder under path; run names sort in the order in which they were asked for.

    Numbers rise by one and are claimed by creating a file in the table's
    log, which succeeds for one writer only, so clocks play no part.
    """
    log, fs = _folder(f"{path.rstrip('/')}/_log")
    taken = [s.getPath().getName() for s in fs.listStatus(log)] if fs.exists(log) else []
    number = max((int(name) for name in taken if name.isdigit()), default=0) + 1
    fs.mkdirs(log)
    while not fs.createNewFile(_folder(f"{path.rstrip('/')}/_log/{number:012d}")[0]):
        number += 1
    return f"{path.rstrip('/')}/run-v{number:012d}"


def finished_runs(spark: SparkSession, path: str) -> list[str]:
    """All finished run folders under path, oldest first."""
    root, fs = _folder(path)
    if not fs.exists(root):
        return []
    runs = [st.getPath() for st in fs.listStatus(root) if st.isDirectory() and st.getPath().getName().startswith("run-")]
    done = [r for r in runs if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(r, "_SUCCESS"))]
    return [r.toString() for r in sorted(done, key=lambda r: r.getName())]


def latest_run(spark: SparkSession, path: str) -> str | None:
    """The newest run folder under path, or None when nothing was written there."""
    return next(reversed(finished_runs(spark, path)), None)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """The current version (newest run) of a staged Parquet table."""
    run = latest_run(spark, path)
    if run is None:
        raise FileNotFoundError(f"no staged table under {path}")
    return spark.read.parquet(run)


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Writes df as a new run of the table at path and returns that run read back."""
    run = new_run(path)
    df.write.parquet(run)
    return df.sparkSession.read.parquet(run)


def write_profiles_csv(profile: DataFrame, path: str) -> str:
    """Writes a segment profile as one headed CSV file, cluster first, in cluster order.

    A profile has one row per segment, so a single output file is small.
    Returns the run folder written.
    """
    run = new_run(path)
    cols = ["cluster"] + [c for c in profile.columns if c != "cluster"]
    profile.select(*cols).coalesce(1).orderBy("cluster").write.option("header", True).csv(run)
    return run


def write_scores_csv(scored: DataFrame, path: str) -> str:
    """Writes the four score columns as headed CSV parts, with no index column.

    Doubles are written with full precision so the round trip keeps every
    value.  Returns the run folder written.
    """
    run = new_run(path)
    out = scored.select(
        "customer_id",
        "cluster",
        F.format_string("%.17g", F.col("propensity_score")).alias("propensity_score"),
        "decile",
    )
    out.write.option("header", True).csv(run)
    return run


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a scores CSV (a run folder, or the newest run under path) with its declared schema."""
    run = latest_run(spark, path) or path
    return spark.read.schema(SCORES).option("header", True).option("mode", "FAILFAST").csv(run)


def save_models(models: DataFrame, path: str) -> DataFrame:
    """Stores the model table (one row per segment, arrays per feature) as a new run."""
    return stage_parquet(models.select(*MODELS.fieldNames()), path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Reads the current stored model table."""
    run = latest_run(spark, path) or path
    return spark.read.schema(MODELS).parquet(run)


def published_location(spark: SparkSession, table: str) -> str:
    """Folder of a published table's runs: under the warehouse, named after the table."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + table.replace(".", "/")


def publish_scores(scored: DataFrame, table: str = PUBLISHED_SCORES_TABLE, location: str | None = None) -> int:
    """Replaces the published score table with `scored` and returns the written row count.

    The rows go to a new run folder and the catalog table is re-pointed at
    it, so readers of the table see exactly this run's rows, and no earlier
    run's files are touched.
    """
    spark = scored.sparkSession
    run = new_run(location or published_location(spark, table))
    scored.select(*SCORES.fieldNames()).write.parquet(run)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{run}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=run, source="parquet")
    return spark.read.table(table).count()
