"""Structured Streaming jobs over transaction loads.

Both jobs read the transaction table as a file stream and apply each
micro-batch with foreachBatch.  Every batch step is idempotent (a load only
replaces a stored version with an earlier loaded_at), so a batch replayed
after a restart changes nothing, and the saved offsets make a restarted
query resume where it stopped.  No watermark is set: a load is applied
however far its transaction_date lies behind, because late rows must count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.features import feature_state, features_from_state, merge_partials, partial_state
from cohortlens.schemas import TRANSACTIONS
from cohortlens.sources.storage import finished_runs, new_run, shared_root
from cohortlens.streaming.buckets import read_buckets, write_buckets
from cohortlens.streaming.upsert import TXN_BUCKET_WIDTH, merge_into_current, read_current, txn_bucket, write_current

# Change sets of the feature state after which all of it is written once.
CHANGE_SETS = 50
# Ends the name of a change set that holds all customers.
WHOLE = "-whole"


def transaction_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of transaction loads: a folder of Parquet files, or one Parquet file.

    New files landing in the folder are picked up by later runs; a single
    file is streamed through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_transaction_upsert(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upserts every arriving load into the current-transactions table at sink; returns the table."""
    shared_root(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(spark, batch, sink)

    _run(transaction_stream(spark, source, max_files_per_trigger), apply, checkpoint)
    return read_current(spark, sink)


def stored_states(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest feature state of every customer, from the change sets at path; None before the first."""
    runs = finished_runs(spark, path)
    if not runs:
        return None
    since = max((i for i, run in enumerate(runs) if run.endswith(WHOLE)), default=0)
    changes = spark.read.parquet(*runs[since:])
    latest = changes.groupBy("customer_id").agg(F.max_by(F.struct(*changes.columns), "change").alias("s")).select("s.*")
    return latest.where("frequency is not null").drop("change")


def write_changes(spark: SparkSession, states: DataFrame, path: str) -> None:
    """Adds a change set; after CHANGE_SETS of them, one that holds all customers."""
    runs = finished_runs(spark, path)
    number = F.lit(len(runs)).alias("change")
    states.select("*", number).write.parquet(new_run(path))
    if len(runs) % CHANGE_SETS == CHANGE_SETS - 1:
        stored_states(spark, path).select("*", number).write.parquet(new_run(path) + WHOLE)


def stream_customer_features(
    spark: SparkSession,
    source: str,
    current_path: str,
    state_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    width: int = TXN_BUCKET_WIDTH,
) -> DataFrame:
    """Keeps the ten customer features current from the transaction stream.

    Three tables are kept: the current transactions by txn_id range, partial
    aggregates per txn_id range and customer (`<state_path>/partials`), and
    the feature state of every customer as change sets
    (`<state_path>/features`).  A micro-batch renews the partial aggregates of
    the ranges it touches, which takes back what replaced versions had added,
    and writes the feature state of the customers whose transactions changed
    and of no others.  The current transactions are written last, so a batch
    replayed after a stop finds the versions it replaces.  width, the ids per
    range, must stay the same for the life of a state folder.
    """
    shared_root(spark)
    partials_path, features_path = f"{state_path}/partials", f"{state_path}/features"

    def apply(batch: DataFrame, batch_id: int) -> None:
        merged, before = merge_into_current(spark, batch, current_path, width, keep_replaced=True, write=False)
        ids = batch.select("txn_id").distinct().checkpoint()
        owners = merged.join(ids, "txn_id", "left_semi").select("customer_id")
        if before is not None:
            owners = owners.union(before.join(ids, "txn_id", "left_semi").select("customer_id"))
        owners = owners.select(F.col("customer_id").alias("_owner")).distinct().checkpoint()
        partials = partial_state(merged.withColumn("_range", txn_bucket(width)), ["_range", "customer_id"])
        write_buckets(partials, partials_path, F.col("_range"), F.col("customer_id"))
        same = F.col("customer_id").eqNullSafe(F.col("_owner"))
        states = merge_partials(read_buckets(spark, partials_path).join(owners, same, "left_semi"))
        # a customer whose last transaction moved away keeps a row without values
        changed = owners.join(states, same, "left").select(F.col("_owner").alias("customer_id"), *[c for c in states.columns if c != "customer_id"])
        write_changes(spark, changed, features_path)
        write_current(merged, current_path, width)

    _run(transaction_stream(spark, source, max_files_per_trigger), apply, checkpoint)
    state = stored_states(spark, features_path)
    if state is None:
        return features_from_state(feature_state(spark.createDataFrame([], TRANSACTIONS)), F.lit(None).cast("timestamp_ntz"))
    return features_from_state(state, state.select(F.max("_last_date")).scalar())
