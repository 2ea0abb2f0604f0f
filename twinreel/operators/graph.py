"""Graph algorithms built on iterative joins. Each checkpoints to shared storage to limit the cost of executor loss."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinreel.operators.lookup import large_lookup_join, lookup_join
from twinreel.session import static_plan_settings, estimate_partition_count
from twinreel.storage.workspace import checkpointed, clustered, staged

_STEPS_PER_CHECK = 6
_MAX_CHECKS = 200
_MOVES_PER_ROW = 10_000


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted ``pagerank`` of each ``node``. Scans ``edges`` twice.

    The random walk follows an edge (``source``, ``target``, ``weight``) with probability ``damping``. Otherwise, and
    always from dangling nodes, it teleports to a random node. The teleport contribution is a scalar refreshed every
    few iterations, so each iteration is a single join and aggregation. The edges of high-degree nodes are split into
    blocks to spread them across tasks. Iteration stops when no rank has a relative change greater than ``tolerance``.
    """
    spark = nodes.sparkSession
    out_degrees = edges.groupBy("source").agg(
        F.count("*").alias("n_edges"), F.sum("weight").alias("total")
    )
    out_degrees = (
        nodes.toDF("source").join(out_degrees, "source", "left").fillna(0, ["n_edges"])
    )
    out_degrees = staged(
        out_degrees.withColumn("n_blocks", F.ceil(F.col("n_edges") / _MOVES_PER_ROW)),
        "exits",
    )
    n_nodes, n_edges, max_blocks = out_degrees.agg(
        F.count("*"), F.sum("n_edges"), F.max("n_blocks")
    ).first()
    if n_nodes == 0:
        return nodes.select("node", F.lit(0.0).alias("pagerank"))
    n_partitions = estimate_partition_count(spark, n_nodes + n_edges)
    join_keys = ["source", "block"] if max_blocks > 1 else ["source"]
    adjacency = clustered(
        _build_adjacency_lists(edges, out_degrees, n_nodes, damping),
        join_keys,
        n_partitions,
    )

    def update_ranks(ranks: DataFrame, teleport_mass: float) -> DataFrame:
        if max_blocks > 1:
            last_block = F.greatest(F.col("n_blocks") - 1, F.lit(0))
            ranks = ranks.withColumn(
                "block", F.explode(F.sequence(F.lit(0), last_block))
            )
        transitions = adjacency.join(
            ranks.select(*join_keys, "share").hint("shuffle_hash"), join_keys
        ).select("share", F.inline("moves"))
        return transitions.groupBy(F.col("target").alias("source")).agg(
            (F.sum(F.col("share") * F.col("chance")) + teleport_mass).alias("share"),
            F.max(F.when(F.col("n_blocks").isNotNull(), F.col("share"))).alias(
                "share_before"
            ),
            F.max("n_blocks").alias("n_blocks"),
        )

    # Each iteration's aggregation leaves the ranks partitioned for the next iteration's join.
    with static_plan_settings(spark, n_partitions):
        ranks, teleport_mass = out_degrees.withColumn("share", F.lit(1.0)), 1 - damping
        for _ in range(_MAX_CHECKS):
            for _ in range(_STEPS_PER_CHECK):
                ranks = update_ranks(ranks, teleport_mass)
            ranks = checkpointed(ranks)
            total_mass, non_dangling_mass, max_relative_change = ranks.agg(
                F.sum("share"),
                F.sum(F.col("share") * F.signum("n_blocks")),
                F.max(F.abs(F.col("share") / F.col("share_before") - 1)),
            ).first()
            if max_relative_change <= tolerance:
                return ranks.select(
                    F.col("source").alias("node"),
                    (F.col("share") / total_mass).alias("pagerank"),
                )
            teleport_mass = (total_mass - damping * non_dangling_mass) / n_nodes
    raise ArithmeticError(
        f"PageRank didn't settle in {_MAX_CHECKS * _STEPS_PER_CHECK} steps"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by the component's smallest node id.

    ``edges`` must contain each (``source``, ``target``) pair in both directions. Each iteration merges every node into
    the neighbour that comes first in a new pseudo-random order. The graph shrinks by a constant factor regardless of
    topology, so even long chains need few iterations (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    edges = staged(edges.select("source", "target"), "links")
    label_mappings = []
    for seed in itertools.count():
        neighbours = edges.select(
            "source", F.explode(F.array("source", "target")).alias("near")
        )
        representatives = neighbours.groupBy("source").agg(
            F.min_by("near", F.xxhash64("near", F.lit(seed))).alias("label")
        )
        label_mappings.append(staged(representatives, "merges"))
        contracted = _relabel(
            _relabel(edges, "source", label_mappings[-1]), "target", label_mappings[-1]
        )
        edges = staged(
            contracted.filter(F.col("source") != F.col("target")).distinct(), "links"
        )
        if edges.isEmpty():
            break
    # Compose the mappings in reverse order so that only the final join is as large as the graph.
    labels = label_mappings.pop()
    while label_mappings:
        labels = staged(_relabel(label_mappings.pop(), "label", labels), "labels")
    component_ids = staged(
        labels.groupBy("label").agg(F.min("source").alias("component")), "components"
    )
    return large_lookup_join(labels, component_ids, ["label"]).select(
        F.col("source").alias("node"), "component"
    )


def _build_adjacency_lists(
    edges: DataFrame, out_degrees: DataFrame, n_nodes: int, damping: float
) -> DataFrame:
    """Collect transitions into a ``moves`` array per ``source`` and ``block``, to avoid joining one row per edge.

    Every node also gets a zero-probability self-loop, which keeps it in each iteration's output and carries its block
    count and previous rank through the aggregation.
    """
    edge_transitions = lookup_join(
        edges, out_degrees, ["source"], lookup_rows=n_nodes
    ).select(
        "source",
        F.pmod(F.xxhash64("target"), "n_blocks").alias("block"),
        "target",
        (damping * F.col("weight") / F.col("total")).alias("chance"),
    )
    self_loop = {"block": F.lit(0), "target": F.col("source"), "chance": F.lit(0.0)}
    transitions = edge_transitions.unionByName(
        out_degrees.select("source", "n_blocks").withColumns(self_loop),
        allowMissingColumns=True,
    )
    return transitions.groupBy("source", "block").agg(
        F.collect_list(F.struct("target", "chance", "n_blocks")).alias("moves")
    )


def _relabel(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = large_lookup_join(
        df, label_mapping.toDF(column, "merged"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("merged", column)).select(*df.columns)
