"""Tests for recovery from executor loss, simulated by dropping all shuffle outputs and cached blocks mid-job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_sorted_rows
from twinreel.operators import graph, ordered


@pytest.fixture
def lose_executors_after(spark, monkeypatch):
    """Return a helper that patches a module's function to simulate executor loss after every call.

    The helper returns a list that gains one entry per simulated loss.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    executor_losses = []

    def patch_function(module, name):
        original_func = getattr(module, name)

        def wrapper(*args):
            result = original_func(*args)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            executor_losses.append(name)
            return result

        monkeypatch.setattr(module, name, wrapper)
        return executor_losses

    return patch_function


def test_pagerank_recovers_from_checkpoints_after_executor_loss(
    spark, lose_executors_after
):
    nodes_df = spark.range(4).toDF("node")
    edges_df = create_df(
        spark,
        [(0, 1, 1), (0, 2, 3), (1, 2, 1), (1, 0, 1)],
        "source long, target long, weight long",
    )
    expected = collect_sorted_rows(graph.pagerank(nodes_df, edges_df))
    executor_losses = lose_executors_after(graph, "checkpointed")
    assert_same_rows(graph.pagerank(nodes_df, edges_df), expected)
    assert len(executor_losses) > 1


def test_sequence_numbers_preserve_order_after_executor_loss(
    spark, lose_executors_after
):
    executor_losses = lose_executors_after(ordered, "staged")
    numbered_df, ordering = ordered.assign_sequence_numbers(
        spark.range(5_000).repartition(3), ["id"]
    )
    assert (
        ordering.with_row_number(numbered_df, "no")
        .filter(F.col("no") == F.col("id") + 1)
        .count()
        == 5_000
    )
    assert executor_losses
