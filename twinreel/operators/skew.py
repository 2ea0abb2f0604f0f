"""Detect and handle skewed groups that would overload a single task."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BUCKETS_PER_TASK = 16
# A group is skewed if it exceeds this fraction of an average task's rows.
_SKEW_PARTITION_FRACTION = 0.5
# Groups below this size don't overload a task and aren't worth the extra shuffles needed to split them.
MIN_SKEWED_ROWS_CONF = "spark.twinreel.minCrowdedRows"
_DEFAULT_MIN_SKEWED_ROWS = 100_000
# Windows and aggregates that share a shuffle each buffer a task's rows, so scale the task count, not the task size.
ROWS_PER_TASK_CONF = "spark.twinreel.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

Transform = Callable[[DataFrame], DataFrame]


def detect_skewed_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for rows in groups that exceed half an average shuffle partition, or None if there are none.

    ``MIN_SKEWED_ROWS_CONF`` configures the minimum size of a skewed group. The predicate also matches small groups
    that share a hash bucket with a skewed one.
    """
    return _analyze_skew(df, keys)[0]


def required_splits(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression over ``keys`` for the number of splits each group needs to avoid skew."""
    n_tasks = _shuffle_partitions(df)
    bucket, bucket_counts = _count_rows_per_bucket(df, keys, n_tasks)
    splits = _plan_bucket_splits(bucket_counts, n_tasks)
    if not splits:
        return F.lit(1)
    return F.coalesce(
        F.create_map(*map(F.lit, itertools.chain(*splits.items())))[bucket], F.lit(1)
    )


def required_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed for ``n_rows``, based on ``ROWS_PER_TASK_CONF``."""
    return math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))
    )


def apply_with_skew_handling(
    df: DataFrame, keys: Sequence[str], regular_fn: Transform, skewed_fn: Transform
) -> DataFrame:
    """Apply ``regular_fn`` to groups that fit in a task and ``skewed_fn`` to skewed groups, then union the results.

    Both must produce the same result per group. ``regular_fn`` receives rows partitioned by ``keys``, so its windows
    and aggregates share one shuffle, with task size roughly capped by ``ROWS_PER_TASK_CONF``. ``df`` should be cheap to
    scan: sizing the groups takes one extra pass, or two if it needs more tasks than the session has shuffle partitions.
    """
    is_skewed, n_tasks = _analyze_skew(df, keys)
    partitioning = keys if n_tasks is None else [n_tasks, *keys]
    if is_skewed is None:
        return regular_fn(df.repartition(*partitioning))
    return regular_fn(df.filter(~is_skewed).repartition(*partitioning)).unionByName(
        skewed_fn(df.filter(is_skewed))
    )


def _analyze_skew(
    df: DataFrame, keys: Sequence[str]
) -> tuple[Column | None, int | None]:
    """Return the :func:`detect_skewed_groups` predicate and the required task count (None if one task is enough)."""
    spark = df.sparkSession
    n_tasks = _shuffle_partitions(df)
    bucket, bucket_counts = _count_rows_per_bucket(df, keys, n_tasks)
    min_tasks = required_tasks(spark, sum(bucket_counts.values()))
    if min_tasks > n_tasks:
        n_tasks = min_tasks
        bucket, bucket_counts = _count_rows_per_bucket(df, keys, n_tasks)
    splits = _plan_bucket_splits(
        bucket_counts,
        n_tasks,
        int(spark.conf.get(MIN_SKEWED_ROWS_CONF, str(_DEFAULT_MIN_SKEWED_ROWS))),
    )
    is_skewed = bucket.isin(sorted(splits)) if splits else None
    return is_skewed, (
        max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else None
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _count_rows_per_bucket(
    df: DataFrame, keys: Sequence[str], n_tasks: int
) -> tuple[Column, dict[int, int]]:
    """Return the hash bucket expression and the row count per bucket.

    This takes one pass over the key columns. The number of buckets depends only on the number of tasks.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n_tasks * _BUCKETS_PER_TASK)).cast("int")
    return bucket, dict(df.groupBy(bucket).count().collect())


def _plan_bucket_splits(
    bucket_counts: dict[int, int], n_tasks: int, min_rows: int = 0
) -> dict[int, int]:
    """Return the number of splits for each skewed bucket."""
    limit = max(
        min_rows, _SKEW_PARTITION_FRACTION * sum(bucket_counts.values()) / n_tasks
    )
    return {
        bucket_id: math.ceil(count / limit)
        for bucket_id, count in bucket_counts.items()
        if count > limit
    }
