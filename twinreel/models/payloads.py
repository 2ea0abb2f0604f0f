"""Prediction of event payloads (ratings or watch percentages) from the user and movie."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinreel.config import StreamOptions
from twinreel.functions.events import (
    PAYLOAD_RANGES,
    RATE,
    WATCH,
    clamp_payload,
    has_ids,
    has_type,
    is_valid,
)
from twinreel.functions.numbers import dot
from twinreel.models.offsets import BiasEstimator, BiasModel
from twinreel.models.tastes import fit_latent_factors
from twinreel.operators.lookup import large_lookup_join, lookup_join
from twinreel.operators.viewing import USER_MOVIE_KEY
from twinreel.schemas import POSITION_SCHEMA
from twinreel.session import create_literal_df
from twinreel.storage.tables import AppendTable, SnapshotTable
from twinreel.streaming.runner import computed_once, for_each_batch

SCORED_SCHEMA = f"{POSITION_SCHEMA}, user_id bigint, movie_id bigint, event_payload int, predicted_payload double"
# Pseudo-count of events at the global mean per user and movie. Watch percentages are noisier than ratings.
_SHRINKAGE = {RATE: 2.0, WATCH: 10.0}
# Maximum error of a fitted bias, as a fraction of the payload range.
_TOLERANCE = 0.005


class PayloadModel:
    """A persisted model for one event type: global mean plus user and movie biases plus a latent factor dot product.

    Missing biases and factors contribute zero, so events with unknown users or movies still get a prediction.
    """

    def __init__(self, spark: SparkSession, path: str, event_type: str):
        self.event_type = event_type
        schema = "id_kind string, id_value bigint, offset double, factors array<float>"
        self.table = SnapshotTable(spark, path, schema, partition_by=["id_kind"])

    def train(self, events: DataFrame, taste_factors: int = 0) -> None:
        """Train on valid events of this model's type and save the result as a new version.

        If ``taste_factors`` is nonzero, the bias model's residuals are factorised into that many latent factors.
        """
        valid_events = events.filter(is_valid(self.event_type) & has_ids())
        estimator = BiasEstimator(
            valid_events, "event_payload", _SHRINKAGE[self.event_type]
        )
        min_payload, max_payload = PAYLOAD_RANGES[self.event_type]
        biases = estimator.solve(_TOLERANCE * (max_payload - min_payload))
        if taste_factors:
            user_factors, movie_factors = fit_latent_factors(
                estimator.residuals(biases), taste_factors
            )
            biases = BiasModel(
                biases.mean,
                biases.users.join(user_factors, "user_id"),
                biases.movies.join(movie_factors, "movie_id"),
            )
        mean = (min_payload + max_payload) / 2 if biases.mean is None else biases.mean
        mean_df = create_literal_df(
            self.table.spark, [("all", None, mean, None)], self.table.schema.toDDL()
        )
        self.table.replace(
            mean_df.unionByName(biases.stacked(), allowMissingColumns=True)
        )

    def predict(self, events: DataFrame, few: bool = False) -> DataFrame:
        """Add ``predicted_payload`` and the cold-start flag ``is_cold`` (user or movie not seen in training).

        Set ``few`` for batches that are small relative to the model: it filters the model to the batch's users and
        movies before joining.
        """
        model = self.table.read()
        enriched = events
        for kind, key, join in zip(
            ("user", "movie"), USER_MOVIE_KEY, (large_lookup_join, lookup_join)
        ):
            lookup = (
                model.filter(F.col("id_kind") == kind)
                .drop("id_kind")
                .toDF(key, f"{kind}_offset", f"{kind}_factors")
            )
            if few:
                lookup = lookup.join(events.select(key).distinct(), key, "left_semi")
            enriched = join(enriched, lookup, [key], "left")
        mean = model.filter(F.col("id_kind") == "all").select("offset").scalar()
        terms = [
            F.col("user_offset"),
            F.col("movie_offset"),
            dot(F.col("user_factors"), F.col("movie_factors")),
        ]
        prediction = clamp_payload(
            sum((F.coalesce(term, F.lit(0.0)) for term in terms), mean), self.event_type
        )
        is_cold = F.col("user_offset").isNull() | F.col("movie_offset").isNull()
        return enriched.select(
            *events.columns,
            prediction.alias("predicted_payload"),
            is_cold.alias("is_cold"),
        )

    def start_scoring(
        self, events: DataFrame, sink: AppendTable, options: StreamOptions
    ) -> StreamingQuery:
        """Start a query that scores valid events of this type with the latest model and appends them to ``sink``."""

        @computed_once
        def write_batch(batch: DataFrame, write_id: str) -> None:
            sink.append(self.predict(batch, few=True), write_id)

        return for_each_batch(
            events.filter(is_valid(self.event_type)),
            write_batch,
            f"{self.event_type}_scores",
            options,
        )


def predict_by_type(events: DataFrame, models: Sequence[PayloadModel]) -> DataFrame:
    """Score each event with the model for its type, dropping events that have no matching model."""
    predictions = [
        model.predict(events.filter(has_type(model.event_type))) for model in models
    ]
    return reduce(DataFrame.unionByName, predictions)
