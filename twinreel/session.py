"""Spark session setup and temporary configuration overrides.

Results do not depend on the session time zone or the defaults below, which only affect performance.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

T = TypeVar("T")

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # With Spark's 4 MB default, the few large files in a directory of small files all end up in one task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_MIN_ROWS_PER_PARTITION = 50_000
_MOST_ROWS_PER_PARTITION = 5_000_000
_SETTINGS_LOCK = threading.RLock()


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Settings from ``conf`` and ``spark-submit`` override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(conf or {}))
        .getOrCreate()
    )
    for key, value in get_unset_conf(spark, _DEFAULTS).items():
        spark.conf.set(key, value)
    spark.sparkContext.setLogLevel("WARN")
    return spark


def get_unset_conf(spark: SparkSession, conf: Mapping[str, str]) -> dict[str, str]:
    """Return the entries of ``conf`` that are not explicitly set on the session."""
    return {
        key: value for key, value in conf.items() if spark.conf.get(key, None) is None
    }


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Holds a lock so that one thread cannot save and later restore another thread's temporary value.
    """
    with _SETTINGS_LOCK:
        previous_conf = {key: spark.conf.get(key, None) for key in conf}
        for key, value in conf.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def static_plan_settings(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily disable AQE and fix the shuffle partition count, for loops with known data sizes."""
    return settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
            # Without AQE, the broadcast timeout also covers all upstream stages.
            "spark.sql.broadcastTimeout": "-1",
            # Let stages that differ only in their codegen stage ID reuse compiled code.
            "spark.sql.codegen.useIdInClassName": "false",
        },
    )


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count for narrow rows, using all cores given enough data and more partitions if needed."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / _MIN_ROWS_PER_PARTITION),
    )
    return max(2, useful_parallelism, math.ceil(row_count / _MOST_ROWS_PER_PARTITION))


def estimate_rows_per_chunk(spark: SparkSession, row_count: int) -> int:
    """Estimate a chunk size for large groups that avoids stragglers in a stage of ``row_count`` narrow rows."""
    return (
        max(
            _MIN_ROWS_PER_PARTITION,
            math.ceil(row_count / estimate_partition_count(spark, row_count)),
        )
        // 2
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this needs no Python workers on executors."""
    literals = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(literals.cast(ArrayType(StructType.fromDDL(schema))))
    )
