"""Upsert of transaction loads into the current-transactions table.

The table is kept in buckets of txn_id ranges.  An upsert reads only the
buckets that the incoming rows touch, keeps the latest load per txn_id and
replaces just those buckets.  Ids rise with load order, so a new batch
touches the newest buckets plus the few holding corrected ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.transactions import current_transactions
from cohortlens.schemas import TRANSACTION_COLUMNS, TRANSACTIONS
from cohortlens.sources.storage import shared_root
from cohortlens.streaming.buckets import bucket_folders, read_buckets, write_buckets

# Ids per partition of the current-transactions table.
TXN_BUCKET_WIDTH = 1_000_000


def txn_bucket(width: int = TXN_BUCKET_WIDTH):
    return F.floor(F.col("txn_id") / F.lit(width)).cast("long")


def merge_into_current(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    width: int = TXN_BUCKET_WIDTH,
    keep_replaced: bool = False,
    write: bool = True,
) -> tuple[DataFrame, DataFrame | None]:
    """Upserts incoming loads into the table at path.

    Returns (touched, replaced): the merged rows of the touched buckets as
    written, and the stored rows of those buckets before the merge (None on
    the first write, or when keep_replaced is false).  A load replaces a stored row only if its loaded_at is
    later; an equal or earlier one leaves it, so replaying a batch is a no-op.
    With write=False the caller writes the merged rows later (write_current),
    after the tables derived from them.
    """
    shared_root(spark)
    rows = incoming.select(*TRANSACTION_COLUMNS)
    before = None
    if bucket_folders(spark, path):
        touched = {r[0] for r in rows.select(txn_bucket(width)).distinct().collect()}
        stored = read_buckets(spark, path, touched)
        if stored is not None:
            stored = stored.select(*TRANSACTION_COLUMNS)
            if keep_replaced:
                stored = before = stored.checkpoint()
            rows = rows.unionByName(stored)
    merged = current_transactions(rows).checkpoint()
    if write:
        write_current(merged, path, width)
    return merged, before


def write_current(merged: DataFrame, path: str, width: int = TXN_BUCKET_WIDTH) -> None:
    """Replaces the touched txn_id ranges of the current-transactions table."""
    write_buckets(merged.select(*TRANSACTION_COLUMNS), path, txn_bucket(width), F.col("txn_id"))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current-transactions table; empty before the first write."""
    stored = read_buckets(spark, path)
    return spark.createDataFrame([], TRANSACTIONS) if stored is None else stored.select(*TRANSACTION_COLUMNS)


def upsert_latest(spark: SparkSession, incoming: DataFrame, path: str, width: int = TXN_BUCKET_WIDTH) -> DataFrame:
    """Upserts incoming loads into the current-transactions table and returns the table."""
    merge_into_current(spark, incoming, path, width)
    return read_current(spark, path)
