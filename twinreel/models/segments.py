"""Behavioural user segmentation with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinreel.functions.events import (
    RATE,
    WATCH,
    has_ids,
    is_watch_or_rating,
    payload_for_type,
)
from twinreel.storage.workspace import staged

_SEED = 7


def segment_users(events: DataFrame, n_segments: int = 5) -> DataFrame:
    """Assign a ``segment`` to each user who has both watch and rating events.

    The features are log event count, mean watch percentage and mean rating, standardised to carry equal weight.
    """
    users = (
        events.filter(has_ids() & is_watch_or_rating())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_events"),
            F.avg(payload_for_type(WATCH)).alias("avg_percent"),
            F.avg(payload_for_type(RATE)).alias("avg_rating"),
        )
    )
    users = staged(users.dropna(), "user-habits")
    features = [F.log("n_events"), F.col("avg_percent"), F.col("avg_rating")]
    n_users, *stats = users.agg(
        F.count("*"), *[F.array(F.avg(col), F.stddev_pop(col)) for col in features]
    ).first()
    if n_users == 0:
        return users.withColumn("segment", F.lit(0))

    standardised = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(features, stats)
    ]
    user_vectors = users.withColumn("point", array_to_vector(F.array(*standardised)))
    estimator = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=n_segments,
        seed=_SEED,
        maxIter=50,
        tol=0.01,
    )
    return estimator.fit(user_vectors).transform(user_vectors).drop("point")
