"""Campaign reports: outcome summaries per campaign and response lift per propensity decile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.expressions import whole_days


def campaign_summary(responses: DataFrame) -> DataFrame:
    """Per campaign: contacts, customers, known outcomes, responders, rate and mean days to respond.

    Records arriving twice (same response_id) count once.  Pending outcomes
    are excluded from the rate's denominator.
    """
    once = responses.dropDuplicates(["response_id"])
    y = F.col("responded")
    days = F.when(y == 1, whole_days(F.col("contacted_at"), F.col("responded_at")))
    return (
        once.groupBy("campaign_id")
        .agg(
            F.count("*").alias("n_contacts"),
            F.countDistinct("customer_id").alias("n_customers"),
            F.count(y).alias("n_known"),
            F.count_if(y == 1).alias("n_responded"),
            F.avg(days.cast("double")).alias("avg_days_to_respond"),
        )
        .withColumn("response_rate", F.when(F.col("n_known") > 0, F.col("n_responded") / F.col("n_known")))
        .select("campaign_id", "n_contacts", "n_customers", "n_known", "n_responded", "response_rate", "avg_days_to_respond")
    )


def decile_lift(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per propensity decile: scored customers, those with a known past outcome, responders,
    response rate and lift over the rate of all scored customers with a known outcome.
    """
    joined = scored.join(outcomes, "customer_id", "left")
    y = F.col("responded")
    per = joined.groupBy("decile").agg(
        F.count("*").alias("n_scored"), F.count(y).alias("n_known"), F.count_if(y == 1).alias("n_responded")
    )
    overall = joined.agg(F.try_divide(F.count_if(y == 1), F.count(y)).alias("r")).scalar()
    rate = F.when(F.col("n_known") > 0, F.col("n_responded") / F.col("n_known"))
    return per.select(
        "decile", "n_scored", "n_known", "n_responded", rate.alias("response_rate"), F.try_divide(rate, overall).alias("lift")
    )


def campaign_lift(scored: DataFrame, contacts: DataFrame, published_at: Column) -> DataFrame:
    """Per campaign and propensity decile: customers contacted after the scores were published,
    responders, response rate and lift over the campaign's own rate.

    A customer responded if any record says so; reminders and copies count
    once, and customers without a known outcome or a score are left out.
    """
    later = contacts.where((F.col("contacted_at") > published_at) & F.col("customer_id").isNotNull())
    outcomes = later.groupBy("campaign_id", "customer_id").agg(F.max("responded").alias("responded")).dropna(subset=["responded"])
    per = (
        outcomes.join(scored.select("customer_id", "decile"), "customer_id")
        .groupBy("campaign_id", "decile")
        .agg(F.count("*").alias("n_customers"), F.count_if(F.col("responded") == 1).alias("n_responded"))
    )
    campaign = Window.partitionBy("campaign_id")  # ten rows at most
    overall = F.sum("n_responded").over(campaign) / F.sum("n_customers").over(campaign)
    rate = F.col("n_responded") / F.col("n_customers")
    return per.withColumn("_overall", overall).select(
        "campaign_id", "decile", "n_customers", "n_responded", rate.alias("response_rate"), F.try_divide(rate, F.col("_overall")).alias("lift")
    )


def segment_migration(runs: DataFrame, from_run: str | None = None, to_run: str | None = None) -> DataFrame:
    """Customers whose segment differs between two published runs: customer_id, from_cluster, to_cluster.

    Runs are named by their assigned_at; the latest two are compared by
    default.  Customers in only one of the runs are left out.
    """
    if from_run is None or to_run is None:
        times = [r[0] for r in runs.select(F.col("assigned_at").cast("string").alias("assigned_at")).distinct().orderBy(F.desc("assigned_at")).take(2)]
        if len(times) < 2:
            return runs.where(F.lit(False)).select("customer_id", F.col("cluster").alias("from_cluster"), F.col("cluster").alias("to_cluster"))
        to_run, from_run = to_run or times[0], from_run or times[1]

    def run(at: str, name: str) -> DataFrame:
        chosen = runs.where(F.col("assigned_at") == F.lit(str(at)).cast("timestamp_ntz"))
        return chosen.select("customer_id", F.col("cluster").alias(name)).distinct()

    both = run(from_run, "from_cluster").join(run(to_run, "to_cluster"), "customer_id")
    return both.where("from_cluster != to_cluster")
