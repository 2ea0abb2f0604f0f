"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are rounded to nine decimal places for ranking.
_RANKING_SCALE = 1e9


def round_to_int32(value: Column) -> Column:
    """Round half to even, returning null if the result is not finite or overflows a 32-bit integer."""
    return F.rint(value).try_cast("int")


def sum_where(condition: Column, column: Column | str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(
        F.when(
            condition, F.col(column) if isinstance(column, str) else column
        ).otherwise(0)
    )


def means_differ(
    total: Column,
    count: Column,
    other_total: Column,
    other_count: Column,
    threshold: float,
) -> Column:
    """Check whether two means differ by at least ``threshold``. Cross-multiplies so the exact boundary is included."""
    cross_difference = (
        total.cast("double") * other_count - other_total.cast("double") * count
    )
    return F.abs(cross_difference) >= float(threshold) * count * other_count


def round_for_ranking(score: Column) -> Column:
    """Round a score so that floating-point noise from summation order does not affect rankings."""
    return F.floor(score * _RANKING_SCALE + 0.5) / _RANKING_SCALE


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two numeric arrays, or null if either is null."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
