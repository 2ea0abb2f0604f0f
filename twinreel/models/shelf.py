"""Artifacts built from historical events for the streaming jobs: fill values, rating baselines and trained models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from twinreel.functions.events import RATE
from twinreel.models.online import OnlineRecommender
from twinreel.models.payloads import PayloadModel
from twinreel.operators.cleaning import FILL_SCHEMA, fill_values
from twinreel.session import run_concurrently
from twinreel.storage.tables import SnapshotTable
from twinreel.streaming.windows import BASELINE_SCHEMA, rating_baselines


class ModelStore:
    """Tables under ``path`` written by training and read by the streaming jobs. Each training run adds a version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.fill_values = SnapshotTable(spark, f"{path}/fill_values", FILL_SCHEMA)
        self.rating_baselines = SnapshotTable(
            spark, f"{path}/rating_baselines", BASELINE_SCHEMA
        )
        self.ratings = PayloadModel(spark, f"{path}/ratings", RATE)

    def recommender(
        self, movies: DataFrame, lists_path: str | None = None
    ) -> OnlineRecommender:
        """Return the online recommender for the given movie catalog."""
        return OnlineRecommender(
            self.spark, f"{self.path}/recommender", movies, lists_path
        )

    def train(self, history: DataFrame, movies: DataFrame) -> None:
        """Rebuild all artifacts from ``history``. The recommender also retains watches from earlier runs and its stream."""
        training_jobs = [
            partial(self.rating_baselines.replace, rating_baselines(history)),
            partial(self.recommender(movies).train, history),
        ]
        run_concurrently(self.spark, training_jobs)
        self.ratings.train(history)
        self.fill_values.replace(fill_values(history))

    def is_trained(self) -> bool:
        """Return whether a training run has completed. Fill values are written last, so they mark completion."""
        return self.fill_values.version() > 0
