"""Select the top-N rows or the latest row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows per group, with a 1-based ``place`` column after the keys.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so each map task emits at most
    ``top_n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    other_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, row_number.alias("place"), *other_cols).filter(
        F.col("place") <= top_n
    )


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values per group; nulls sort lowest. Uses map-side aggregation."""
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*order, *other_cols)).alias("latest"))
    return latest.select(*keys, "latest.*").select(*df.columns)
