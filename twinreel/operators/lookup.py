"""Skew-resistant joins between a large fact table or stream and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.operators.skew import required_splits
from twinreel.schemas import MOVIE_DETAIL_COLUMNS

NUM_SALT_BUCKETS = 16
_BYTES_PER_FIELD = 8


def fits_broadcast(df: DataFrame, n_rows: int | None = None) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``.

    Files and filled caches are measured; a source without statistics, such as a database table, never fits. For
    rows of numbers only, a known count ``n_rows`` can take the place of Spark's estimate.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if n_rows is not None:
        return n_rows * (len(df.columns) + 1) * _BYTES_PER_FIELD <= threshold
    return (
        int(
            str(
                df.select("*")
                ._jdf.queryExecution()
                .optimizedPlan()
                .stats()
                .sizeInBytes()
            )
        )
        <= threshold
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``facts`` with a much smaller ``lookup`` without sending a hot key to one task.

    A lookup within the broadcast threshold is broadcast, which avoids shuffling the facts. A larger one is replicated
    ``NUM_SALT_BUCKETS`` times for a salted join, and adaptive query execution splits any remaining skewed partitions.
    Supports streaming input. ``how`` may be any join type that drops unmatched lookup rows.
    """
    if fits_broadcast(lookup, lookup_rows):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return _salted_join(facts, lookup, keys, how, F.lit(NUM_SALT_BUCKETS))


def large_lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup_join`, for a lookup too large to replicate in full, such as one with a row per user.

    An extra scan of the facts detects hot keys. Only those keys are salted, each with as many buckets as it needs.
    The join keys must have the same types on both sides.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return _salted_join(facts, lookup, keys, how, required_splits(facts, keys))


def join_catalog(
    df: DataFrame, movies: DataFrame, columns: Sequence[str] = MOVIE_DETAIL_COLUMNS
) -> DataFrame:
    """Join catalog columns on ``movie_id``, dropping rows whose movie is not in the catalog."""
    return lookup_join(df, movies.select("movie_id", *columns), ["movie_id"])


def filter_in_catalog(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep only rows whose movie is in the catalog."""
    return join_catalog(df, movies, columns=())


def with_is_listed(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add an ``is_listed`` flag indicating whether the row's movie is in the catalog."""
    flagged = lookup_join(
        df,
        movies.select("movie_id", F.lit(True).alias("is_listed")),
        ["movie_id"],
        "left",
    )
    return flagged.fillna(False, ["is_listed"])


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    n_buckets: Column,
) -> DataFrame:
    """Join on ``keys`` plus a salt, replicating each lookup row once per salt bucket.

    The salt hashes the fact row and its partition id, so duplicate rows are spread too and retries get the same salt.
    """
    salted = facts.withColumn(
        "salt", F.pmod(F.hash(F.spark_partition_id(), *facts.columns), n_buckets)
    )
    replicated = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
