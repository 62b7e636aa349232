"""Transactions as they were known at earlier times.

A load holds from the moment it arrives until the next load of the same
transaction.  With that interval on every row, the state of the table at any
number of past times comes from one pass, and nothing that arrived later can
leak into it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.expressions import whole_days
from cohortlens.functions.joins import join_small
from cohortlens.operators.evaluation import model_auc
from cohortlens.operators.features import complete_customers, feature_state
from cohortlens.operators.logistic import fit_logistic
from cohortlens.operators.responses import MIN_ROWS, trainable_rows
from cohortlens.operators.scaling import standardize
from cohortlens.operators.scoring import assign_to_centres
from cohortlens.schemas import FEATURES

# Transactions of one customer that a task compares with the customer's contacts.
CUSTOMER_ROWS = 1_000_000
# Weekly runs are due on this weekday and hour.
RUN_WEEKDAY, RUN_HOUR = 0, 6


def versions(txns: DataFrame) -> DataFrame:
    """Every load with replaced_at, when the next load of its txn_id arrived; null for the current one.

    Of exact copies all but one are replaced at once, so they never hold.
    """
    later = F.lead("loaded_at").over(Window.partitionBy("txn_id").orderBy("loaded_at"))
    return txns.withColumn("replaced_at", later)


def held_at(time: Column) -> Column:
    """Whether a version was the current one at `time`."""
    return (F.col("loaded_at") <= time) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > time))


def in_months_before(time: Column, months: int) -> Column:
    """Whether transaction_date lies in the calendar months up to `time`."""
    date = F.col("transaction_date")
    return (date > F.timestamp_add("MONTH", F.lit(-months), time)) & (date <= time)


def features_at_contacts(txns: DataFrame, responses: DataFrame, months: int = 12) -> DataFrame:
    """Every contact with a known outcome, with the customer's features as known when it was made.

    Contacts with no transaction in the months before are left out.  The
    transactions of customers with very many rows are split over several
    tasks, each of which gets all contacts of the customer; the aggregate
    joins the parts.
    """
    known = responses.where("customer_id is not null and responded is not null").dropDuplicates(["response_id"])
    contacts = known.select("response_id", "customer_id", "campaign_id", "contacted_at", F.col("responded").cast("int"))
    last = contacts.agg(F.max("contacted_at")).first()[0]
    seen = txns.where(F.col("loaded_at") <= F.lit(str(last)).cast("timestamp_ntz"))
    large = seen.groupBy("customer_id").agg(F.ceil(F.count("*") / CUSTOMER_ROWS).alias("_parts")).where("_parts > 1")
    parts = F.coalesce("_parts", F.lit(1))
    rows = join_small(versions(seen), large, "customer_id", "left").withColumn("_part", F.pmod(F.xxhash64("txn_id"), parts)).drop("_parts")
    copies = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_part")
    asked = join_small(contacts, large, "customer_id", "left").select(*contacts.columns, copies)
    at = F.col("contacted_at")
    held = rows.join(asked, ["customer_id", "_part"]).where(held_at(at) & in_months_before(at, months))
    state = feature_state(held, by=contacts.columns)
    recency = whole_days(F.col("_last_date"), at).alias("recency")
    return state.select("response_id", "customer_id", "campaign_id", "contacted_at", recency, *FEATURES[1:], "responded")


def backtest_campaign(training: DataFrame, centres: dict[int, list[float]], min_rows: int = MIN_ROWS) -> DataFrame:
    """AUC per segment on the latest campaign, of models trained only on contacts made before it.

    training holds rows of features_at_contacts.  Scaling, too, knows only
    the training rows.  A segment without enough of them gets no row.
    """
    rows = complete_customers(training).checkpoint()
    latest = rows.agg(F.max(F.struct("contacted_at", "campaign_id")).alias("last")).select("last.campaign_id")
    test = rows.join(F.broadcast(latest), "campaign_id", "left_semi")
    before = rows.where(F.col("contacted_at") < test.select(F.min("contacted_at")).scalar()).checkpoint()
    placed = assign_to_centres(standardize(rows, keep=["response_id"], fit_on=before), centres, keep=["response_id"])
    placed = placed.select("response_id", "cluster").checkpoint()
    train = trainable_rows(before.join(placed, "response_id"), min_rows=min_rows).checkpoint()
    models = fit_logistic(train, ["cluster"])
    measured = model_auc(test.join(placed, "response_id"), models).withColumnRenamed("n_rows", "n_test")
    counts = train.groupBy("cluster").agg(F.count("*").alias("n_train"))
    none = F.lit(0).cast("long")
    return counts.join(measured, "cluster", "left").select(
        "cluster", "n_train", F.coalesce("n_test", none).alias("n_test"), F.coalesce("n_positive", none).alias("n_positive"), "auc"
    )


def missed_runs(published: Sequence[dt.datetime]) -> list[dt.datetime]:
    """Due times between the first and the last run in whose week nothing was published."""
    if not published:
        return []
    first, last = min(published), max(published)
    due = (first - dt.timedelta(days=(first.weekday() - RUN_WEEKDAY) % 7)).replace(hour=RUN_HOUR, minute=0, second=0, microsecond=0)
    missed = []
    while due <= last:
        if due >= first and not any(due <= at < due + dt.timedelta(days=7) for at in published):
            missed.append(due)
        due += dt.timedelta(days=7)
    return missed


def features_at(txns: DataFrame, times: Sequence[dt.datetime], months: int = 12) -> DataFrame:
    """assigned_at, customer_id and the ten features over the months before each time, as known then.

    All times are worked out together: a version is copied to those at which
    it held, and features are kept apart by time.
    """
    moments = F.array(*[F.lit(str(t)).cast("timestamp_ntz") for t in times])
    seen = versions(txns.where(F.col("loaded_at") <= F.lit(str(max(times))).cast("timestamp_ntz")))
    held = seen.withColumn("assigned_at", F.explode(F.filter(moments, lambda t: held_at(t) & in_months_before(t, months))))
    state = feature_state(held, by=["assigned_at", "customer_id"]).checkpoint()
    state = join_small(state, state.groupBy("assigned_at").agg(F.max("_last_date").alias("_snapshot")), "assigned_at")
    recency = whole_days(F.col("_last_date"), F.col("_snapshot")).alias("recency")
    return state.where("customer_id is not null").select("assigned_at", "customer_id", recency, *FEATURES[1:])


def segments_at(txns: DataFrame, times: Sequence[dt.datetime], centres: dict[int, list[float]], months: int = 12) -> DataFrame:
    """assigned_at, customer_id and cluster: the segments as they would have been published at each time."""
    if not times:
        return txns.where(F.lit(False)).select(F.col("loaded_at").alias("assigned_at"), "customer_id", F.lit(0).alias("cluster"))
    z = standardize(complete_customers(features_at(txns, times, months)), by=["assigned_at"])
    return assign_to_centres(z, centres, keep=["assigned_at", "customer_id"]).drop("distance")
