"""Spectral embedding of graph nodes by subspace iteration. Only a small Gram matrix is collected to the driver."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.operators.lookup import lookup_join
from twinreel.session import static_plan_settings, estimate_partition_count
from twinreel.storage.workspace import checkpointed, staged

_STEPS_PER_CHECK = 5
_MAX_CHECKS = 200
# Added to every eigenvalue, so that positive ones (neighbours agree) dominate negative ones (neighbours alternate).
_SHIFT = 0.25
# A direction whose squared norm is below this fraction of the largest is treated as rounding error.
_EPSILON = 1e-12


def spectral_vectors(
    edges: DataFrame, dimensions: int, tolerance: float = 0.005
) -> DataFrame:
    """Embed each ``node`` as a ``vector`` of entries in the leading eigenvectors of the normalised adjacency matrix.

    ``edges`` must have ``source``, ``target`` and a positive ``weight`` in both directions, and is read twice. Each
    weight is divided by the square roots of both endpoint degrees, regularised by adding the mean degree so that
    neither hubs nor isolated pairs dominate (Qin and Rohe, 2013). For small graphs, the trailing dimensions are 0.

    Each iteration is one join and one sum with map-side aggregation, so a hub costs one row per task. Iteration stops
    when the relative change in the eigenvalue sum over several steps is within ``tolerance``.
    """
    spark = edges.sparkSession
    degrees = staged(
        edges.groupBy("source").agg(
            F.sum("weight").alias("degree"), F.count("*").alias("n")
        ),
        "degrees",
    )
    n_nodes, n_edges, mean_degree = degrees.agg(
        F.count("*"), F.sum("n"), F.avg("degree")
    ).first()
    initial_vector = F.array(
        *[F.hash("source", F.lit(dim)) / 2**31 for dim in range(dimensions)]
    )
    vectors = degrees.select(
        F.col("source").alias("node"), initial_vector.alias("vector")
    )
    if n_nodes == 0:
        return vectors
    matrix = staged(_build_shifted_matrix(edges, degrees, mean_degree), "adjacency")
    weighted_sum = F.array(
        *[F.sum(F.col("weight") * F.col("vector")[dim]) for dim in range(dimensions)]
    )

    with static_plan_settings(spark, estimate_partition_count(spark, n_edges)):
        previous_sum = 0.0
        for _ in range(_MAX_CHECKS):
            for _ in range(_STEPS_PER_CHECK):
                neighbours = lookup_join(
                    matrix, vectors, ["node"], lookup_rows=n_nodes * dimensions
                )
                vectors = neighbours.groupBy(F.col("target").alias("node")).agg(
                    weighted_sum.alias("vector")
                )
            vectors = checkpointed(vectors)
            entries = vectors.select(
                "vector", F.posexplode("vector").alias("place", "weight")
            )
            gram = [
                row
                for _, row in sorted(
                    entries.groupBy("place").agg(weighted_sum).collect()
                )
            ]
            basis, squared_norms, _ = np.linalg.svd(gram, hermitian=True)
            norms = np.sqrt(
                np.where(
                    squared_norms > _EPSILON * squared_norms[0], squared_norms, np.inf
                )
            )
            vectors = vectors.withColumn(
                "vector", _multiply_by_matrix(basis / norms)("vector")
            )
            eigenvalue_sum = (norms[np.isfinite(norms)] ** (1 / _STEPS_PER_CHECK)).sum()
            if abs(eigenvalue_sum - previous_sum) <= tolerance * eigenvalue_sum:
                return vectors
            previous_sum = eigenvalue_sum
    raise ArithmeticError(
        f"the eigenvectors didn't settle in {_MAX_CHECKS * _STEPS_PER_CHECK} steps"
    )


def _build_shifted_matrix(
    edges: DataFrame, degrees: DataFrame, mean_degree: float
) -> DataFrame:
    """Build the shifted, normalised adjacency matrix as rows of ``node``, ``target`` and ``weight``."""
    entries = edges.select("source", "target", "weight")
    for endpoint in ("source", "target"):
        entries = lookup_join(
            entries,
            degrees.select(F.col("source").alias(endpoint), "degree"),
            [endpoint],
        )
        scaled_weight = F.col("weight") / F.sqrt(F.col("degree") + mean_degree)
        entries = entries.select("source", "target", scaled_weight.alias("weight"))
    return entries.union(
        degrees.select("source", "source", F.lit(_SHIFT))
    ).withColumnRenamed("source", "node")


def _multiply_by_matrix(matrix: np.ndarray) -> Callable[[str], Column]:
    """Return an Arrow UDF that multiplies row vectors by a small square matrix."""

    def multiply(vectors: pa.Array) -> pa.Array:
        products = vectors.flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * len(matrix), products.ravel()
        )

    return F.arrow_udf(multiply, "array<double>")
