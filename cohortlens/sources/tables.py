"""Readers for the warehouse tables the library works on.

Every reader takes the folder that holds the tables (or a full path) and
returns a lazily scanned DataFrame, so filters and column pruning reach the
Parquet scan.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.storage import source_tag


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside data_dir (a Parquet file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads table `name` from data_dir."""
    return spark.read.parquet(table_path(data_dir, name))


def read_transactions_table(spark: SparkSession, table: str) -> DataFrame:
    """Reads transactions from a catalog table (for example one backed by a warehouse)."""
    return spark.read.table(table)


def catalog_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """The catalog's name for table `name` of data_dir; the table is entered there when it is missing."""
    entry = re.sub(r"\W", "_", f"{name}_{source_tag(data_dir)}").lower()
    if not spark.catalog.tableExists(entry):
        spark.catalog.createTable(entry, path=table_path(data_dir, name), source="parquet")
    return entry


def bank_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_txns")


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_labels").select("customer_id", "cluster")


def campaign_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_responses")


def segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_centres")


def segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_models")


def txn_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_csv_lines")
