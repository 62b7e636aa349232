"""Transaction hygiene: current versions, validation, time windows, snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.schemas import TRANSACTION_COLUMNS
from cohortlens.sources.storage import shared_root

# Earliest transaction date accepted by validation.
EARLIEST_VALID_DATE = "2000-01-01 00:00:00"
# Most ids with several loads that are broadcast to tell their rows from the others.
REPEATED_MAX_IDS = 5_000_000


def current_transactions(txns: DataFrame) -> DataFrame:
    """One row per txn_id: the version with the greatest loaded_at, columns unchanged.

    Exact copies collapse; a correction replaces the earlier load whole, nulls
    included.  Rows with equal (txn_id, loaded_at) are copies, so the pick is
    deterministic.

    Few ids are loaded more than once.  They are found from the ids alone,
    and only their rows are shuffled to pick a version; all other rows stay
    where they are read.  With more than REPEATED_MAX_IDS of them, all rows
    are shuffled.
    """
    shared_root(txns.sparkSession)
    repeated = txns.groupBy("txn_id").agg(F.count("*").alias("_loads")).where(F.col("_loads") > 1).select("txn_id").checkpoint()
    if repeated.count() > REPEATED_MAX_IDS:
        return _latest_loads(txns)
    marked = txns.join(F.broadcast(repeated.withColumn("_repeated", F.lit(True))), "txn_id", "left")
    again = F.col("_repeated").isNotNull() | F.col("txn_id").isNull()
    return marked.where(~again).select(*TRANSACTION_COLUMNS).unionByName(_latest_loads(marked.where(again)))


def _latest_loads(txns: DataFrame) -> DataFrame:
    w = Window.partitionBy("txn_id").orderBy(F.col("loaded_at").desc())
    return (
        txns.withColumn("_version", F.row_number().over(w))
        .where(F.col("_version") == 1)
        .select(*TRANSACTION_COLUMNS)
    )


def failing_reason() -> Column:
    """First failing validation rule of a transaction row, or null when it passes."""
    date = F.col("transaction_date")
    return (
        F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
        .when(date.isNull(), F.lit("missing_date"))
        .when(
            (date < F.lit(EARLIEST_VALID_DATE).cast("timestamp_ntz")) | (date > F.col("loaded_at")),
            F.lit("date_out_of_range"),
        )
        .when(F.col("amount").isNull(), F.lit("missing_amount"))
    )


def validate_transactions(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits loaded rows into (valid, quarantine); copies count once.

    Each distinct (txn_id, loaded_at) is judged on its own values, so a
    correction does not inherit the verdict of the version it replaces.
    The quarantine holds txn_id, loaded_at, customer_id and the first
    failing reason.
    """
    judged = txns.withColumn("reason", failing_reason())
    key = ["txn_id", "loaded_at"]
    valid = judged.where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS).dropDuplicates(key)
    quarantine = judged.where(F.col("reason").isNotNull()).select(*key, "customer_id", "reason").dropDuplicates(key)
    return valid, quarantine


def snapshot_date(txns: DataFrame) -> DataFrame:
    """One row: the latest non-null transaction_date, the reference point for recency."""
    return txns.agg(F.max("transaction_date").alias("snapshot_date"))


def latest_transaction_date(txns: DataFrame) -> dt.datetime | None:
    """The latest transaction_date as a Python value, for use as a literal bound."""
    return txns.agg(F.max("transaction_date")).collect()[0][0]


def _window(months: int, as_of: dt.datetime | str) -> Column:
    """Whether transaction_date lies in the months up to as_of.

    The bound is passed as text: as a Python datetime it would become an
    instant and shift with the session's time zone.
    """
    upper = F.lit(str(as_of)).cast("timestamp_ntz")
    lower = F.timestamp_add("MONTH", F.lit(-int(months)), upper)
    return (F.col("transaction_date") > lower) & (F.col("transaction_date") <= upper)


def trailing_window(
    txns: DataFrame, months: int = 12, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Rows with as_of - months < transaction_date <= as_of.

    Months are calendar months: the day of month and time of day are kept,
    moving to the month's last day when needed.  as_of defaults to the
    latest transaction_date of the input and is passed on as a literal.
    """
    if as_of is None:
        as_of = latest_transaction_date(txns)
    if as_of is None:
        return txns.where(F.lit(False))
    return txns.where(_window(months, as_of))


def current_in_window(txns: DataFrame, months: int = 12, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Current transactions whose transaction_date lies in the trailing window.

    Equal to trailing_window(current_transactions(txns)), but only three
    narrow columns (txn_id, loaded_at, transaction_date) are read for the
    whole table to find each id's latest load; full rows are read with the
    date bounds pushed to the scan and kept when they are that latest load.
    A latest load inside the window is itself inside the window, so nothing
    outside the window needs its wide columns read.
    """
    keys = txns.select("txn_id", "loaded_at", "transaction_date")
    w = Window.partitionBy("txn_id").orderBy(F.col("loaded_at").desc())
    latest = keys.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")
    if as_of is None:
        as_of = latest.agg(F.max("transaction_date")).collect()[0][0]
    if as_of is None:
        return txns.where(F.lit(False)).select(*TRANSACTION_COLUMNS)
    in_window = _window(months, as_of)
    winners = latest.where(in_window).select("txn_id", "loaded_at")
    rows = txns.where(in_window).select(*TRANSACTION_COLUMNS)
    return rows.join(winners, ["txn_id", "loaded_at"], "left_semi").dropDuplicates(["txn_id"]).select(*TRANSACTION_COLUMNS)
