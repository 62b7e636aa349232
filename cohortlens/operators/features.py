"""Customer features: recency, frequency and spend, five behavioural measures,
and the first recorded age and tenure.

All ten come from one hash aggregate on customer_id, which pre-aggregates on
the map side, so a customer holding a large share of the rows is reduced per
input split before the shuffle.  The snapshot date is a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.expressions import all_not_null, null_column_names, whole_days
from cohortlens.schemas import FEATURES
from cohortlens.sources.storage import shared_root

DIGITAL_CHANNEL = "digital"


def _first_present(value: str, order: Column) -> Column:
    """Value on the row with the smallest order key among rows where value is present."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), order))


def _rfm_aggs() -> list[Column]:
    return [
        F.max("transaction_date").alias("_last_date"),
        F.count("transaction_date").alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("monetary"),
    ]


def _behavioural_aggs() -> list[Column]:
    return [
        F.avg("amount").alias("avg_txn_amount"),
        F.coalesce(F.stddev_samp("amount"), F.lit(0.0)).alias("std_txn_amount"),
        F.avg(F.col("channel").eqNullSafe(DIGITAL_CHANNEL).cast("double")).alias("digital_ratio"),
        F.size(F.collect_set("product_type")).cast("long").alias("unique_products"),
        F.avg("balance").alias("avg_balance"),
    ]


def _demographic_aggs(order: Column) -> list[Column]:
    return [
        _first_present("age", order).alias("age"),
        _first_present("tenure_months", order).alias("tenure_months"),
    ]


def _recency(txns: DataFrame) -> Column:
    snapshot = txns.select(F.max("transaction_date")).scalar()
    return whole_days(F.col("_last_date"), snapshot).alias("recency")


def _customers(txns: DataFrame) -> DataFrame:
    return txns.where(F.col("customer_id").isNotNull())


def rfm_features(txns: DataFrame) -> DataFrame:
    """recency (whole days to the global snapshot), frequency and monetary per customer."""
    agg = _customers(txns).groupBy("customer_id").agg(*_rfm_aggs())
    return agg.select("customer_id", _recency(txns), "frequency", "monetary")


def behavioural_features(txns: DataFrame) -> DataFrame:
    """Mean and sample spread of amounts, digital share, product breadth, mean balance."""
    return _customers(txns).groupBy("customer_id").agg(*_behavioural_aggs())


def customer_demographics(txns: DataFrame, order_col: str | Column = "txn_id") -> DataFrame:
    """First present age and tenure per customer, each on its own, by order_col."""
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    return _customers(txns).groupBy("customer_id").agg(*_demographic_aggs(order))


def feature_state(txns: DataFrame, order_col: str | Column = "txn_id", by: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Per-customer aggregate (or per `by`) of everything but recency, which needs the snapshot.

    `_last_date` is the customer's latest transaction_date.  Rows with a null
    customer_id are kept as one group, so the snapshot can be read from the
    state alone.
    """
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    return txns.groupBy(*by).agg(*_rfm_aggs(), *_behavioural_aggs(), *_demographic_aggs(order))


def partial_state(txns: DataFrame, by: Sequence[str], order_col: str = "txn_id") -> DataFrame:
    """Aggregates per `by` from which merge_partials makes the feature state of their union."""
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(order_col).alias("at"), F.col(c).alias("value"))))
    return txns.groupBy(*by).agg(
        F.max("transaction_date").alias("last_date"),
        F.count("transaction_date").alias("n_dates"),
        F.sum("amount").alias("amounts"),
        F.count("amount").alias("n_amounts"),
        F.regr_sxx("amount", "amount").alias("amount_spread"),  # squared deviations from the mean, summed up
        F.count("*").alias("n_rows"),
        F.count_if(F.col("channel") == DIGITAL_CHANNEL).alias("n_digital"),
        F.collect_set("product_type").alias("products"),
        F.sum("balance").alias("balances"),
        F.count("balance").alias("n_balances"),
        first("age").alias("first_age"),
        first("tenure_months").alias("first_tenure"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """The feature state of each customer_id from the partial aggregates of its transactions."""
    whole = Window.partitionBy("customer_id")
    mean = F.try_divide(F.sum("amounts").over(whole), F.sum("n_amounts").over(whole))
    from_mean = F.coalesce(F.try_divide("amounts", "n_amounts") - F.col("_mean"), F.lit(0.0))
    n = F.sum("n_amounts")
    spread = F.sum(F.coalesce("amount_spread", F.lit(0.0)) + F.col("n_amounts") * from_mean * from_mean)
    return partials.withColumn("_mean", mean).groupBy("customer_id").agg(
        F.max("last_date").alias("_last_date"),
        F.sum("n_dates").alias("frequency"),
        F.coalesce(F.sum("amounts"), F.lit(0.0)).alias("monetary"),
        F.try_divide(F.sum("amounts"), n).alias("avg_txn_amount"),
        F.when(n > 1, F.sqrt(spread / F.greatest(n - 1, F.lit(1)))).otherwise(0.0).alias("std_txn_amount"),
        (F.sum("n_digital") / F.sum("n_rows")).alias("digital_ratio"),
        F.size(F.array_distinct(F.flatten(F.collect_list("products")))).cast("long").alias("unique_products"),
        F.try_divide(F.sum("balances"), F.sum("n_balances")).alias("avg_balance"),
        F.min("first_age")["value"].alias("age"),
        F.min("first_tenure")["value"].alias("tenure_months"),
    )


def features_from_state(state: DataFrame, snapshot: Column) -> DataFrame:
    """The ten features of each non-null customer from feature_state rows."""
    customers = state.where(F.col("customer_id").isNotNull())
    recency = whole_days(F.col("_last_date"), snapshot).alias("recency")
    return customers.select("customer_id", recency, *FEATURES[1:])


def customer_features(txns: DataFrame, order_col: str | Column = "txn_id") -> DataFrame:
    """The ten features per non-null customer_id, in one pass over the transactions.

    The aggregate is checkpointed, one row per customer, and the snapshot
    date is taken from it.

    Only monetary and std_txn_amount are filled; the other features stay
    null when undefined.  order_col decides which row is "first" for age and
    tenure; a struct order (such as upload and line number) is accepted.
    """
    shared_root(txns.sparkSession)
    state = feature_state(txns, order_col).checkpoint()
    return features_from_state(state, state.select(F.max("_last_date")).scalar())


def merge_feature_groups(*groups: DataFrame, on: str = "customer_id") -> DataFrame:
    """One-to-one inner join of per-customer feature tables."""
    out = groups[0]
    for g in groups[1:]:
        out = out.join(g, on, "inner")
    return out


def complete_customers(features: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Customers whose features are all non-null: the ones that can be clustered."""
    return features.where(all_not_null(cols or FEATURES))


def incomplete_customers(features: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Customers with a null feature, naming each null feature in feature order."""
    cols = cols or FEATURES
    named = features.select("customer_id", null_column_names(cols).alias("null_features"))
    return named.withColumn("n_null", F.size("null_features").cast("int")).where(F.col("n_null") > 0)


def _single(txns: DataFrame, agg: Column, name: str) -> DataFrame:
    return _customers(txns).groupBy("customer_id").agg(agg.alias(name))


def recency(txns: DataFrame) -> DataFrame:
    """Whole days from each customer's latest transaction to the global snapshot."""
    return rfm_features(txns).select("customer_id", "recency")


def frequency(txns: DataFrame) -> DataFrame:
    """Number of the customer's rows with a transaction date."""
    return _single(txns, F.count("transaction_date"), "frequency")


def monetary(txns: DataFrame) -> DataFrame:
    """Sum of the customer's amounts, 0 when none is present."""
    return _single(txns, F.coalesce(F.sum("amount"), F.lit(0.0)), "monetary")


def avg_txn_amount(txns: DataFrame) -> DataFrame:
    return _single(txns, F.avg("amount"), "avg_txn_amount")


def std_txn_amount(txns: DataFrame) -> DataFrame:
    """Sample standard deviation of amounts; 0 below two amounts."""
    return _single(txns, F.coalesce(F.stddev_samp("amount"), F.lit(0.0)), "std_txn_amount")


def digital_ratio(txns: DataFrame, channel: str = DIGITAL_CHANNEL) -> DataFrame:
    """Share of all the customer's rows whose channel equals `channel` exactly."""
    return _single(txns, F.avg(F.col("channel").eqNullSafe(channel).cast("double")), "digital_ratio")


def unique_products(txns: DataFrame) -> DataFrame:
    return _single(txns, F.size(F.collect_set("product_type")).cast("long"), "unique_products")


def avg_balance(txns: DataFrame) -> DataFrame:
    return _single(txns, F.avg("balance"), "avg_balance")
