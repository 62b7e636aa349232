"""Branch uploads kept as CSV files, with a ledger of what has been loaded.

Every load adds one folder with one file per upload, then enters these
uploads in the ledger.  Only files in the ledger are read, so a load that
stops half-way counts for nothing and is repeated whole, and an upload that
arrives again is passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.csv_uploads import read_transactions_csv
from cohortlens.sources.storage import finished_runs, new_run, shared_root

LEDGER = "upload_id long, n_lines long, folder string"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """upload_id, n_lines and folder of every upload loaded under path."""
    entries = finished_runs(spark, f"{path}/ledger")
    return spark.read.schema(LEDGER).parquet(*entries) if entries else spark.createDataFrame([], LEDGER)


def load_uploads(lines: DataFrame, path: str) -> int:
    """Stores uploads (upload_id, line_no, line) that the ledger lacks as CSV files; returns how many."""
    spark = lines.sparkSession
    shared_root(spark)
    new = lines.select("upload_id", "line_no", "line").dropDuplicates(["upload_id", "line_no"])
    new = new.join(read_ledger(spark, path).select("upload_id"), "upload_id", "left_anti")
    folder = new_run(f"{path}/files")
    counts = new.groupBy("upload_id").agg(F.count("*").alias("n_lines")).withColumn("folder", F.lit(folder)).checkpoint()
    n = counts.count()
    if n:
        in_order = new.repartition("upload_id").sortWithinPartitions("upload_id", "line_no")
        in_order.select("upload_id", "line").write.partitionBy("upload_id").text(folder)
        counts.select("upload_id", "n_lines", "folder").write.parquet(new_run(f"{path}/ledger"))
    return n


def read_uploads(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame] | None:
    """(rows, quarantine) of all loaded files, read by path and parsed by header name; None before the first."""
    folders = [r["folder"] for r in read_ledger(spark, path).select("folder").distinct().collect()]  # one per load
    return read_transactions_csv(spark, folders) if folders else None
