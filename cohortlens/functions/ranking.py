"""Ordered computations that never put a whole group into one task.

A window partitioned only by segment sends all of a segment's rows to one
task, and a global window sends everything to one task.  Here each group is
cut into key ranges with boundaries computed once from approximate
quantiles; running totals are taken within each (group, range) slice and the
totals of the earlier slices are added as offsets from a small table.
Boundaries are literals, so a recomputed task lands rows in the same slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.joins import BROADCAST_MAX_ROWS, join_small
from cohortlens.sources.storage import shared_root

# Target number of rows per (group, range) slice.
ROWS_PER_SLICE = 2_000_000


def slice_column(df: DataFrame, order_col: str, n_rows: int, rows_per_slice: int) -> DataFrame:
    """Adds `_slice`, a range bucket of order_col with about rows_per_slice rows each."""
    n_slices = max(1, math.ceil(n_rows / rows_per_slice))
    if n_slices == 1:
        return df.withColumn("_slice", F.lit(0))
    probs = [i / n_slices for i in range(1, n_slices)]
    cuts = df.approxQuantile(order_col, probs, 1.0 / (10 * n_slices))
    splits = sorted({float(c) for c in cuts if c is not None and not math.isnan(c)})
    if not splits:
        return df.withColumn("_slice", F.lit(0))
    splits = [-math.inf, *splits, math.inf]
    tmp = df.withColumn("_slice_key", F.col(order_col).cast("double"))
    bucketed = Bucketizer(
        splits=splits, inputCol="_slice_key", outputCol="_slice_d", handleInvalid="keep"
    ).transform(tmp)
    return bucketed.withColumn("_slice", F.col("_slice_d").cast("int")).drop("_slice_key", "_slice_d")


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Adds `<v>_cum`: inclusive running sums of value_cols within each group.

    Rows are ordered by order_col within a group; ties in order_col are broken
    by no further key, so callers pass a key that is unique within a group.
    """
    group_cols = list(group_cols)
    shared_root(df.sparkSession)
    df = df.checkpoint()
    n_rows = df.count()
    sliced = slice_column(df, order_col, n_rows, rows_per_slice)
    part = [*group_cols, "_slice"]
    w_local = Window.partitionBy(*part).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = sliced
    for v in value_cols:
        local = local.withColumn(f"{v}_cum", F.sum(v).over(w_local))
    totals = sliced.groupBy(*part).agg(*[F.sum(v).alias(f"{v}_tot") for v in value_cols])
    w_off = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *part, *[F.coalesce(F.sum(f"{v}_tot").over(w_off), F.lit(0)).alias(f"{v}_off") for v in value_cols]
    )
    joined = join_small(local, offsets, part)
    for v in value_cols:
        joined = joined.withColumn(f"{v}_cum", F.col(f"{v}_cum") + F.col(f"{v}_off"))
    return joined.drop("_slice", *[f"{v}_off" for v in value_cols])


def range_positions(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str = "position", size: str | None = None
) -> DataFrame:
    """Adds the 0-based position of each row within its group, and the group's row count as `size`.

    Rows are range-partitioned and sorted by group and order (nulls first),
    stored, and numbered inside each partition; a prefix sum over the small
    table of group parts per partition turns these numbers into positions.
    No group is gathered in one task, and the driver keeps nothing that grows
    with the rows.  Null groups count as one.  Rows that tie in all order
    columns get neighbouring positions in no set order.
    """
    shared_root(df.sparkSession)
    keys = [*group_cols, *order_cols]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    groups = [F.col(g).alias(f"_group{i}") for i, g in enumerate(group_cols)]
    parts = placed.groupBy(*groups, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    names = [f"_group{i}" for i in range(len(group_cols))]
    whole = Window.partitionBy(*names)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *names, "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_part_shift"), F.sum("_rows").over(whole).alias("_group_size")
    ).checkpoint()
    if parts.count() <= BROADCAST_MAX_ROWS:
        parts = F.broadcast(parts)
    same = part == F.col("_part")
    for g, own in zip(group_cols, names):
        same = same & F.col(g).eqNullSafe(F.col(own))
    out = placed.join(parts, same).withColumn(name, F.col("_at") + F.col("_part_shift"))
    if size:
        out = out.withColumn(size, F.col("_group_size"))
    return out.select(*df.columns, name, *([size] if size else []))


def row_index(df: DataFrame, group_cols: Sequence[str], order_col: str, name: str = "row_index") -> DataFrame:
    """Adds a 0-based position of each row within its group in order_col order."""
    with_one = df.withColumn("_one", F.lit(1).cast("long"))
    out = running_sums(with_one, group_cols, order_col, ["_one"])
    return out.withColumn(name, F.col("_one_cum") - 1).drop("_one", "_one_cum")


def dense_index(df: DataFrame, col: str, name: str) -> DataFrame:
    """Maps each distinct value of col to its 0-based rank among the distinct values.

    Returns a table (col, name) with one row per distinct value.
    """
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    out = row_index(distinct.withColumn("_g", F.lit(0)), ["_g"], col, name)
    return out.select(col, F.col(name).cast("int").alias(name))


def order_statistics(df: DataFrame, col: str, ranks: Sequence[int]) -> dict[int, float]:
    """Values at the given 0-based ranks of col sorted ascending (nulls excluded).

    Equal values are counted once per row but aggregated first, so a value
    shared by a large share of rows never lands whole in one task.
    """
    wanted = sorted(set(int(r) for r in ranks))
    if not wanted:
        return {}
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_n"))
    cum = running_sums(counts.withColumn("_g", F.lit(0)), ["_g"], col, ["_n"])
    lo = F.col("_n_cum") - F.col("_n")
    hit = F.filter(F.array(*[F.lit(r).cast("long") for r in wanted]), lambda r: (r >= lo) & (r < F.col("_n_cum")))
    rows = cum.select(col, F.explode(hit).alias("_rank")).collect()
    return {int(r["_rank"]): float(r[col]) for r in rows}
