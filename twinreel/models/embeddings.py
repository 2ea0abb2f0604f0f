"""Low-dimensional movie embeddings learned from users' watch sequences."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinreel.functions.numbers import dot
from twinreel.operators.overlap import PAIR_COLUMNS, symmetrize_pairs
from twinreel.operators.spectral import spectral_vectors
from twinreel.operators.viewing import count_watch_transitions, filter_watches
from twinreel.storage.workspace import staged

# A loose tolerance is enough: nearest neighbours stabilise long before the eigenvalues converge.
_TOLERANCE = 0.02


def embed_movies(events: DataFrame, dimensions: int = 16) -> DataFrame:
    """Compute a unit-length ``embedding`` for every watched movie.

    The vectors are a spectral embedding of the watch transition graph, so movies with similar neighbours have a high
    dot product. ``n_steps`` is the number of transitions supporting a vector. Movies with no transitions get the
    normalised mean embedding and are flagged with ``is_fallback``. Unlike MLlib's Word2Vec, this never holds a user's
    full sequence or all vectors in a single process.
    """
    transitions = symmetrize_pairs(
        count_watch_transitions(events).toDF(*PAIR_COLUMNS, "n_steps")
    ).groupBy(*PAIR_COLUMNS)
    transitions = staged(transitions.agg(F.sum("n_steps").alias("n_steps")), "steps")
    edges = transitions.toDF("source", "target", "weight")
    vectors = spectral_vectors(edges, dimensions, _TOLERANCE).toDF(
        "movie_id", "factors"
    )

    nonzero = vectors.withColumn(
        "length", F.sqrt(dot(F.col("factors"), F.col("factors")))
    ).filter(F.col("length") > 0)
    unit_vector = F.transform("factors", lambda factor: factor / F.col("length"))
    normalised = staged(
        nonzero.select("movie_id", unit_vector.alias("unit")), "embeddings"
    )
    sums = normalised.agg(
        *[F.coalesce(F.sum(F.col("unit")[n]), F.lit(1.0)) for n in range(dimensions)]
    ).first()
    fallback = F.lit([total / math.hypot(*sums) for total in sums])

    support = transitions.groupBy("movie_id").agg(F.sum("n_steps").alias("n_steps"))
    movies = (
        filter_watches(events)
        .select("movie_id")
        .distinct()
        .join(support, "movie_id", "left")
        .fillna(0, ["n_steps"])
    )
    embedding = F.coalesce("unit", fallback).cast("array<float>").alias("embedding")
    is_fallback = F.col("unit").isNull().alias("is_fallback")
    return movies.join(normalised, "movie_id", "left").select(
        *movies.columns, embedding, is_fallback
    )
