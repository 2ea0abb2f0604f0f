"""User and movie latent factors fitted with alternating least squares (ALS), robust to skew from popular movies.

Each factor vector solves a small system of normal equations whose terms are sums over its ratings. Spark partially
aggregates these before the shuffle, so a movie produces one row per task regardless of how many users rated it.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.functions.numbers import dot
from twinreel.operators.lookup import lookup_join
from twinreel.session import static_plan_settings, estimate_partition_count
from twinreel.storage.workspace import checkpointed, clustered, staged

_MAX_ITERATIONS = 200


def fit_latent_factors(
    residuals: DataFrame, rank: int, reg_param: float = 0.3, tolerance: float = 0.002
) -> tuple[DataFrame, DataFrame]:
    """Fit ``factors`` for each ``user_id`` and each ``movie_id`` so that their dot product estimates ``residual``.

    L2 regularisation is ``reg_param`` times the vector's rating count. Ratings are partitioned by user once; a user
    has at most one rating per movie, which bounds the skew. Each iteration solves for all users and then all movies.
    Fitting stops when an iteration reduces the regularised squared error by no more than ``tolerance`` times the
    residual sum of squares.
    """
    spark = residuals.sparkSession
    residuals = staged(residuals, "residuals")
    stat_exprs = (
        F.count("*"),
        F.count_distinct("movie_id"),
        F.sum(F.col("residual") ** 2),
    )
    n_ratings, n_movies, sum_of_squares = residuals.agg(*stat_exprs).first()
    n_partitions = estimate_partition_count(spark, n_ratings)
    solve = _make_ridge_solver(rank, reg_param)
    ratings = clustered(residuals, ["user_id"], n_partitions)
    terms = [*(F.col("factors")[i] for i in range(rank)), F.col("residual")]
    moments = F.array(
        *[F.sum(a * b) for a, b in itertools.combinations_with_replacement(terms, 2)]
    )

    def solve_factors(key: str, joined_ratings: DataFrame) -> DataFrame:
        sums = joined_ratings.groupBy(key).agg(
            moments.alias("moments"), F.count("*").alias("n")
        )
        return sums.select(key, solve("moments", "n").alias("factors"), "moments")

    def solve_user_factors(movie_factors: DataFrame) -> DataFrame:
        return solve_factors(
            "user_id",
            lookup_join(
                ratings, movie_factors, ["movie_id"], lookup_rows=n_movies * rank
            ),
        ).drop("moments")

    initial_factors = F.array(
        *[F.hash("movie_id", F.lit(i)) / 2**31 for i in range(rank)]
    )
    movie_factors = (
        ratings.select("movie_id").distinct().withColumn("factors", initial_factors)
    )
    with static_plan_settings(spark, n_partitions):
        previous_gain = -math.inf
        for _ in range(_MAX_ITERATIONS):
            updated = solve_factors(
                "movie_id",
                ratings.join(
                    solve_user_factors(movie_factors).hint("shuffle_hash"), "user_id"
                ),
            )
            updated = checkpointed(
                updated.select(
                    "movie_id",
                    "factors",
                    _loss_reduction(rank, reg_param).alias("gain"),
                )
            )
            movie_factors, gain = (
                updated.drop("gain"),
                updated.agg(F.sum("gain")).first()[0],
            )
            if n_ratings == 0 or gain - previous_gain <= tolerance * sum_of_squares:
                return solve_user_factors(movie_factors), movie_factors
            previous_gain = gain
    raise ArithmeticError(f"the tastes didn't settle in {_MAX_ITERATIONS} sweeps")


def _loss_reduction(rank: int, reg_param: float) -> Column:
    """Return the squared error reduction from a movie's ``factors``, net of its own and its raters' L2 penalties."""
    row_idx, col_idx = np.triu_indices(rank + 1)

    def select_moments(mask: np.ndarray) -> list[Column]:
        return [
            F.col("moments")[i]
            for i in np.flatnonzero(mask & (row_idx < rank)).tolist()
        ]

    return dot(
        F.col("factors"), F.array(*select_moments(col_idx == rank))
    ) - reg_param * sum(select_moments(col_idx == row_idx))


def _make_ridge_solver(rank: int, reg_param: float) -> Callable[[str, str], Column]:
    """Build an Arrow UDF that solves a ridge regression for each row.

    The UDF takes the upper triangle of the moment matrix of the factors and the residual, and the rating count.
    """

    def solve(moments: pa.Array, counts: pa.Array) -> pa.Array:
        row_idx, col_idx = np.triu_indices(rank + 1)
        matrices = np.zeros((len(counts), rank + 1, rank + 1))
        matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = (
            moments.flatten().to_numpy().reshape(-1, len(row_idx))
        )
        reg_matrices = reg_param * counts.to_numpy()[:, None, None] * np.eye(rank)
        factors = np.linalg.solve(
            matrices[:, :rank, :rank] + reg_matrices, matrices[:, :rank, rank:]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(counts) + 1, dtype=np.int32) * rank, factors.ravel()
        )

    return F.arrow_udf(solve, "array<double>")
