"""Helpers for starting, supervising and stopping streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from twinreel.config import StreamOptions
from twinreel.session import estimate_partition_count, settings, get_unset_conf
from twinreel.storage.folders import Folder
from twinreel.storage.tables import format_trigger_id
from twinreel.storage.workspace import cached

BatchWriter = Callable[[DataFrame, str], None]

_DEFAULTS = {
    # Keep state on disk instead of the JVM heap, and upload only the changelog on each trigger.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge events into sessions before the shuffle to reduce skew from highly active users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Use one state store per partition for stream-stream joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# On a locally mounted file system, the default manager spawns a process for each checkpoint file it renames.
_LOCAL_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# Filter late events by the current trigger's watermark. Spark would otherwise use the previous trigger's, so which
# events are dropped would depend on whether an empty trigger ran in between.
_LATE_EVENT_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 0.2


def append_to_folder(
    df: DataFrame,
    path: str,
    name: str,
    options: StreamOptions,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table. Spark's file sink writes each row exactly once, even across restarts."""
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start_query(df, writer, name, options)


def for_each_batch(
    df: DataFrame,
    write: BatchWriter,
    name: str,
    options: StreamOptions,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write(batch, write_id)`` for every trigger. Triggers are numbered from 1.

    After a crash, a batch may be retried with the same write id. The id includes the checkpoint's query id, so
    batches from a new checkpoint aren't mistaken for retries.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write(batch, format_trigger_id(query_id, batch_id + 1))

    return _start_query(
        df, df.writeStream.outputMode(mode).foreachBatch(write_batch), name, options
    )


def computed_once(write: BatchWriter) -> BatchWriter:
    """Wrap ``write`` to cache and fully materialize each batch first, skipping empty batches.

    This updates the state store exactly once, even if ``write`` skips a retried batch or runs several actions on it.
    """

    def write_materialized(batch: DataFrame, write_id: str) -> None:
        with cached(batch):
            if batch.count():
                write(batch, write_id)

    return write_materialized


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it when the block exits."""
    try:
        yield query
    finally:
        query.stop()


def await_queries(queries: Iterable[StreamingQuery], options: StreamOptions) -> None:
    """Wait for a job's queries. If one fails or is stopped, stop them all to keep their tables in sync.

    ``queries`` may start them lazily; if one fails to start, those already running are stopped.
    """
    should_continue = any if options.until_caught_up else all
    with ExitStack() as stack:
        started_queries = [stack.enter_context(running(query)) for query in queries]
        if options.until_caught_up and options.keep_pace:
            for query in started_queries:
                query.processAllAvailable()
            return
        while should_continue(
            [not query.awaitTermination(_POLL_SECONDS) for query in started_queries]
        ):
            pass


def state_partition_settings(
    spark: SparkSession, n_groups: int
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count if a new stream needs more for ``n_groups`` state keys.

    Spark never repartitions state, so an existing checkpoint keeps its original partition count.
    """
    return settings(
        spark,
        {
            _SHUFFLE_PARTITIONS_KEY: str(
                max(
                    int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
                    estimate_partition_count(spark, n_groups),
                )
            )
        },
    )


def _start_query(
    df: DataFrame, writer: DataStreamWriter, name: str, options: StreamOptions
) -> StreamingQuery:
    if options.until_caught_up and not options.keep_pace:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{options.trigger_seconds} seconds")
    spark = df.sparkSession
    defaults = {
        **_DEFAULTS,
        **(_LOCAL_FS_DEFAULTS if Folder(spark, options.checkpoint).is_local else {}),
    }
    with settings(
        spark,
        {
            **get_unset_conf(spark, defaults),
            **_LATE_EVENT_CONF,
            **_get_throttled_partition_conf(spark, options),
        },
    ):
        return writer.option(
            "checkpointLocation", f"{options.checkpoint}/{name}"
        ).start()


def _get_throttled_partition_conf(
    spark: SparkSession, options: StreamOptions
) -> dict[str, str]:
    """Return settings that cap shuffle partitions for a rate-limited stream, as each commits state on every trigger.

    An existing checkpoint keeps its original partition count.
    """
    if options.intake_limit is None:
        return {}
    return {
        _SHUFFLE_PARTITIONS_KEY: str(
            min(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
                estimate_partition_count(spark, options.intake_limit),
            )
        )
    }
