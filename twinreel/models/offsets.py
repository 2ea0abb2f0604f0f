"""Baseline model of global mean plus user bias plus movie bias, fitted by ridge regression."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinreel.operators.lookup import lookup_join
from twinreel.operators.viewing import USER_MOVIE_KEY
from twinreel.session import static_plan_settings, estimate_partition_count
from twinreel.storage.workspace import checkpointed, clustered, staged

_MAX_STEPS = 1_000


@dataclass(frozen=True)
class BiasModel:
    """A fitted model. ``users`` and ``movies`` hold an id, ``n_values``, ``raw_mean`` and the bias (``offset``)."""

    mean: float | None
    users: DataFrame
    movies: DataFrame

    def stacked(self) -> DataFrame:
        """Union the user and movie biases into one DataFrame keyed by ``id_kind`` and ``id_value``."""
        users, movies = (
            df.select(F.lit(kind).alias("id_kind"), "*").withColumnRenamed(
                f"{kind}_id", "id_value"
            )
            for kind, df in (("user", self.users), ("movie", self.movies))
        )
        return users.unionByName(movies)


class BiasEstimator:
    """Fits user and movie biases by minimising squared error on ``value_col`` with an L2 penalty of ``shrinkage``.

    Each alternating least squares (ALS) sweep solves for the user biases given the movie biases, then the reverse.
    Observations are aggregated to one row per user-movie pair and partitioned by user once. Rows per user are thus
    bounded by the number of movies, and a sweep shuffles only partial aggregates per movie.
    """

    def __init__(self, observations: DataFrame, value_col: str, shrinkage: float):
        self.shrinkage = shrinkage
        pairs = observations.groupBy(*USER_MOVIE_KEY).agg(
            F.count("*").alias("n"), F.sum(value_col).alias("total")
        )
        pairs = staged(pairs, "observed-pairs")
        n_pairs, self.n_movies, self.mean = pairs.agg(
            F.count("*"), F.count_distinct("movie_id"), F.sum("total") / F.sum("n")
        ).first()
        self.partitions = estimate_partition_count(pairs.sparkSession, n_pairs)
        self.pairs = clustered(pairs, ["user_id"], self.partitions)

    def solve(self, tolerance: float = 1e-8) -> BiasModel:
        """Fit the model until every bias is within ``tolerance`` of its optimum.

        ALS alone converges slowly, so this runs preconditioned conjugate gradient on the movie biases. The ``pull``
        column is the preconditioned residual: the update one ALS sweep would make to a movie's bias. Each iteration
        makes one pass over the pairs and collects five scalars to the driver.
        """
        weight = F.col("n_values") + self.shrinkage
        bias, residual, direction, matvec = map(
            F.col, ("offset", "pull", "direction", "response")
        )
        operands = [
            (residual, residual),
            (direction, matvec),
            (residual, matvec),
            (matvec, matvec),
        ]
        inner_products = [F.sum(weight * a * b) for a, b in operands]

        with static_plan_settings(self.pairs.sparkSession, self.partitions):
            initial = self._first_guess()
            updated = self._sweep(initial).withColumnRenamed("offset", "swept")
            movies = updated.join(initial.select("movie_id", "offset"), "movie_id")
            movies = checkpointed(
                movies.withColumns(
                    dict.fromkeys(("pull", "direction"), F.col("swept") - bias)
                )
            )
            for _ in range(_MAX_STEPS):
                movies = checkpointed(self._with_response(movies))
                residual_sq, curvature, cross_term, matvec_sq, max_weight = movies.agg(
                    *inner_products, F.max(weight)
                ).first()
                if not residual_sq:
                    break
                step_size = residual_sq / curvature
                next_residual_sq = max(
                    0.0,
                    residual_sq - 2 * step_size * cross_term + step_size**2 * matvec_sq,
                )
                movies = movies.withColumns(
                    {
                        "offset": bias + step_size * direction,
                        "pull": residual - step_size * matvec,
                    }
                )
                # The error in any bias is bounded by the largest weighted residual divided by the shrinkage.
                if (
                    math.sqrt(max_weight * next_residual_sq)
                    <= tolerance * self.shrinkage
                ):
                    break
                movies = movies.withColumn(
                    "direction", residual + next_residual_sq / residual_sq * direction
                )
            else:
                raise ArithmeticError(
                    f"the offsets didn't settle in {_MAX_STEPS} steps"
                )
        return self._complete(movies.select(*initial.columns))

    def residuals(self, biases: BiasModel) -> DataFrame:
        """Return the mean ``residual`` per user-movie pair after subtracting the global mean and both biases."""
        users = biases.users.select("user_id", F.col("offset").alias("user_offset"))
        pairs = self._with_movie_offset(biases.movies).join(users, "user_id")
        residual = self._unexplained() / F.col("n") - F.col("user_offset")
        return pairs.select(*USER_MOVIE_KEY, residual.alias("residual"))

    def _first_guess(self) -> DataFrame:
        return self._solve("movie_id", self.pairs.withColumn("offset", F.lit(0.0)))

    def _sweep(self, movies: DataFrame) -> DataFrame:
        user_bias = self._per_user(self._unexplained())
        return self._solve(
            "movie_id", self._with_movie_offset(movies).withColumn("offset", user_bias)
        )

    def _with_response(self, movies: DataFrame) -> DataFrame:
        """Add the matrix-vector product ``response``: the decrease in the residual per unit step along ``direction``."""
        pairs = self._with_movie_offset(movies.withColumn("offset", F.col("direction")))
        coupling_terms = pairs.withColumn(
            "echo", F.col("n") * self._per_user(F.col("n") * F.col("offset"))
        )
        coupling_terms = coupling_terms.groupBy("movie_id").agg(
            F.sum("echo").alias("echo")
        )
        matvec = F.col("direction") - F.col("echo") / (
            F.col("n_values") + self.shrinkage
        )
        return (
            movies.join(coupling_terms.hint("shuffle_hash"), "movie_id")
            .withColumn("response", matvec)
            .drop("echo")
        )

    def _per_user(self, target: Column) -> Column:
        """Return the regularised user bias that best fits ``target`` across each user's pairs."""
        user_window = Window.partitionBy("user_id")
        return F.sum(target).over(user_window) / (
            F.sum("n").over(user_window) + self.shrinkage
        )

    def _complete(self, movies: DataFrame) -> BiasModel:
        return BiasModel(
            self.mean, self._solve("user_id", self._with_movie_offset(movies)), movies
        )

    def _with_movie_offset(self, movies: DataFrame) -> DataFrame:
        return lookup_join(
            self.pairs,
            movies.select("movie_id", "offset"),
            ["movie_id"],
            lookup_rows=self.n_movies,
        )

    def _solve(self, key: str, pairs: DataFrame) -> DataFrame:
        """Solve for the bias per ``key``, holding the other side's bias (``offset`` in ``pairs``) fixed."""
        return pairs.groupBy(key).agg(
            F.sum("n").alias("n_values"),
            (F.sum("total") / F.sum("n")).alias("raw_mean"),
            (F.sum(self._unexplained()) / (F.sum("n") + self.shrinkage)).alias(
                "offset"
            ),
        )

    def _unexplained(self) -> Column:
        return F.col("total") - F.col("n") * (F.col("offset") + (self.mean or 0.0))
