"""Column expressions shared by several operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Logistic inputs are clamped to this magnitude before exp() so that
# extreme scores neither overflow nor lose the far tail of the curve.
LOGIT_CLAMP = 700.0


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end (not calendar days), for end >= start.

    The difference of two zone-less timestamps is a day-time interval that no
    session time zone affects; casting it to whole days drops the remainder.
    """
    return (end - start).cast("interval day").cast("long")


def round2(c: Column) -> Column:
    """Round to 2 decimals: nearest integer of 100 * x, halves to even, over 100."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def sigmoid(z: Column) -> Column:
    """The logistic function 1 / (1 + exp(-z)), with z clamped to avoid overflow."""
    zc = F.least(F.greatest(z, F.lit(-LOGIT_CLAMP)), F.lit(LOGIT_CLAMP))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-zc))


def squared_distance(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Sum of squared differences between two equally long lists of columns."""
    terms = [(a - b) * (a - b) for a, b in zip(left, right, strict=True)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def euclidean(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Euclidean distance between two equally long lists of columns."""
    return F.sqrt(squared_distance(left, right))


def all_not_null(cols: Sequence[str]) -> Column:
    """True when every named column is non-null."""
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def null_column_names(cols: Sequence[str]) -> Column:
    """Array of the names of the null columns among cols, in the given order."""
    flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return F.filter(flagged, lambda x: x.isNotNull())


def array_item_by_name(values: str, names: str, name: str) -> Column:
    """Element of array column `values` at the position of `name` in array column `names`."""
    return F.element_at(F.col(values), F.array_position(F.col(names), F.lit(name)).cast("int"))
