"""Z-scoring with population statistics, globally or within a segment.

z = (x - mean) / sd with the population deviation (divisor n).  A feature
whose minimum equals its maximum is constant and scores 0; testing min = max
rather than sd = 0 keeps float noise in sd from blowing constant columns up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.joins import join_small
from cohortlens.schemas import FEATURES


def _stat_aggs(cols: Sequence[str]):
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_pop(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    return aggs


def scaling_stats(df: DataFrame, cols: Sequence[str] = FEATURES, by: Sequence[str] = ()) -> DataFrame:
    """Wide table of mean, sd, min and max per feature, one row per group (or one row)."""
    by = list(by)
    if by:
        return df.groupBy(*by).agg(F.count("*").alias("_n"), *_stat_aggs(cols))
    return df.agg(F.count("*").alias("_n"), *_stat_aggs(cols))


def feature_scaling_table(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """One row per feature: position, mean, sd, min, max and the scale used for z-scores."""
    wide = scaling_stats(df, cols)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.lit(i + 1).alias("position"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__sd").alias("sd"),
                    F.col(f"{c}__min").alias("min_value"),
                    F.col(f"{c}__max").alias("max_value"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    out = wide.select(stacked.alias("s")).select("s.*")
    return out.withColumn(
        "scale", F.when(F.col("min_value") == F.col("max_value"), F.lit(1.0)).otherwise(F.col("sd"))
    )


def _z(c: str, mean, sd, lo, hi):
    return F.when(lo == hi, F.lit(0.0)).otherwise((F.col(c).cast("double") - mean) / sd)


def standardize(
    df: DataFrame,
    cols: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
    keep: Sequence[str] = ("customer_id",),
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Replaces each feature by its z-score; keeps the `keep` and `by` columns.

    Global statistics are one row of 4 x features numbers and are applied as
    literals.  Per-segment statistics are one row per segment and are joined
    on the segment key.  Global statistics can come from other rows, `fit_on`.
    """
    by = list(by)
    keep = [k for k in keep if k not in by]
    if not by:
        row = scaling_stats(df if fit_on is None else fit_on, cols).collect()[0]
        zs = []
        for c in cols:
            mean, sd, lo, hi = (row[f"{c}__{s}"] for s in ("mean", "sd", "min", "max"))
            if mean is None:
                zs.append(F.lit(None).cast("double").alias(c))
            elif lo == hi:
                zs.append(F.lit(0.0).alias(c))
            else:
                zs.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(c))
        return df.select(*keep, *zs)
    stats = scaling_stats(df, cols, by)
    joined = join_small(df, stats, by)
    zs = [
        _z(c, F.col(f"{c}__mean"), F.col(f"{c}__sd"), F.col(f"{c}__min"), F.col(f"{c}__max")).alias(c)
        for c in cols
    ]
    return joined.select(*keep, *by, *zs)
