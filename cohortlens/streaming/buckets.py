"""Tables kept in buckets, each replaced as a whole without a gap.

Every write goes to a new run folder.  A bucket's content is that of the
newest finished run that holds it, so a write that stops half-way changes
nothing, and readers never meet a missing bucket.  Only the folders of the
buckets asked for are read.  A run folder that `bucket_folders` no longer
names may be removed by the platform's retention.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.storage import new_run

# Tasks that write one bucket, so that one customer's many rows don't end up in one task.
WRITERS = 8


def bucket_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder that holds each bucket's current rows."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    runs = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("run-")]
    current = {}
    for run in sorted(runs, key=lambda p: p.getName()):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(run, "_SUCCESS")):
            for status in fs.listStatus(run):
                name, _, number = status.getPath().getName().partition("=")
                if name == "bucket" and number.lstrip("-").isdigit():
                    current[int(number)] = status.getPath().toString()
    return current


def read_buckets(spark: SparkSession, path: str, buckets: Collection[int] | None = None) -> DataFrame | None:
    """Current rows of the given buckets (all by default), or None where nothing is stored."""
    folders = bucket_folders(spark, path)
    wanted = [f for b, f in folders.items() if buckets is None or b in buckets]
    return spark.read.parquet(*wanted) if wanted else None


def write_buckets(rows: DataFrame, path: str, bucket: Column, spread: Column) -> None:
    """Replaces the buckets that rows fall into; `spread` deals a bucket's rows out to several tasks."""
    placed = rows.withColumn("bucket", bucket)
    dealt = placed.repartition("bucket", F.pmod(F.xxhash64(spread), F.lit(WRITERS)))
    dealt.write.partitionBy("bucket").parquet(new_run(path))
