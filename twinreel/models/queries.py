"""Queries that train and apply each model on a recorded dataset.

Every function takes a SparkSession and the dataset directory. Predictive models are trained on events before a split
date, and their predictions are returned alongside the actual values from the holdout period.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinreel.functions.events import (
    KNOWN_EVENT_TYPES,
    RATE,
    happened_before,
    has_ids,
    has_timestamp,
    is_watch_or_rating,
)
from twinreel.models import recommender
from twinreel.models.classifiers import churn_chances, finish_chances
from twinreel.models.demand import forecast_week
from twinreel.models.embeddings import embed_movies
from twinreel.models.offsets import BiasEstimator
from twinreel.models.online import OnlineRecommender
from twinreel.models.payloads import SCORED_SCHEMA, PayloadModel, predict_by_type
from twinreel.models.segments import segment_users
from twinreel.operators.lookup import filter_in_catalog
from twinreel.operators.overlap import jaccard
from twinreel.operators.viewing import (
    USER_MOVIE_KEY,
    get_latest_ratings,
    viewers,
    filter_watches,
)
from twinreel.replay import Replay, split_by_arrival
from twinreel.schemas import POSITION_COLUMNS
from twinreel.session import run_concurrently
from twinreel.sources.dataset import Dataset
from twinreel.sources.topic import FolderTopic
from twinreel.storage.tables import AppendTable, rebuild_view
from twinreel.storage.workspace import staged
from twinreel.streaming.events import read_events
from twinreel.streaming.runner import running

# The last two weeks of the recorded history are held out.
SPLIT_DAY = date(2024, 3, 18)
# Start date of the recorded topic.
TOPIC_START = date(2024, 3, 25)
_RATING_COLUMN_RENAMES = {
    "event_payload": "rating",
    "predicted_payload": "predicted_rating",
}


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean ratings per movie adjusted for user bias, and per user adjusted for movie bias."""
    biases = BiasEstimator(
        get_latest_ratings(Dataset(spark, data_dir).history()), "rating", shrinkage=5
    ).solve()
    adjusted_mean = (F.col("offset") + F.lit(biases.mean)).alias("adjusted_mean")
    return biases.stacked().select(
        "id_kind",
        "id_value",
        F.col("n_values").alias("n_ratings"),
        "raw_mean",
        adjusted_mean,
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DAY
) -> DataFrame:
    """Return held-out ratings with predictions from a persisted model of biases and latent factors."""
    replay = Replay(spark, data_dir, "rating-model")
    ratings = staged(get_latest_ratings(replay.data.history()), "ratings")
    ratings = ratings.withColumnRenamed("rating", "event_payload").withColumn(
        "event_type", F.lit(RATE)
    )
    model = PayloadModel(spark, replay.path("model"), RATE)
    model.train(ratings.filter(happened_before(split)), taste_factors=6)
    predictions = model.predict(
        ratings.filter(~happened_before(split))
    ).withColumnsRenamed(_RATING_COLUMN_RENAMES)
    return predictions.select(*USER_MOVIE_KEY, "rating", "predicted_rating", "is_cold")


def learned_payload_fill(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DAY
) -> DataFrame:
    """Impute null payloads from the user and movie, and also score valid held-out events for evaluation."""
    replay = Replay(spark, data_dir, "payload-models")
    events = replay.data.history().filter(has_ids() & has_timestamp())
    models = [
        PayloadModel(spark, replay.path(event_type), event_type)
        for event_type in KNOWN_EVENT_TYPES
    ]
    run_concurrently(
        spark,
        [
            partial(model.train, events.filter(happened_before(split)))
            for model in models
        ],
    )
    events_to_score = events.filter(
        F.col("event_payload").isNull()
        | (is_watch_or_rating() & ~happened_before(split))
    )
    predictions = predict_by_type(events_to_score, models)
    return predictions.select(
        *USER_MOVIE_KEY,
        "event_type",
        "event_time",
        "event_payload",
        "predicted_payload",
    )


def stream_score_ratings(
    spark: SparkSession, data_dir: str, split: date = TOPIC_START
) -> DataFrame:
    """Return streamed ratings with predictions from a model trained on historical events."""
    replay = Replay(spark, data_dir, "scored-ratings")
    model = PayloadModel(spark, replay.path("model"), RATE)
    model.train(replay.data.history().filter(happened_before(split)))
    scored = AppendTable(spark, replay.path("scored"), SCORED_SCHEMA)
    model.start_scoring(
        replay.events(), scored, replay.catching_up()
    ).awaitTermination()
    return (
        scored.read()
        .withColumnsRenamed(_RATING_COLUMN_RENAMES)
        .select(*POSITION_COLUMNS, *USER_MOVIE_KEY, *_RATING_COLUMN_RENAMES.values())
    )


def item_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies per user from the twenty nearest neighbours of each catalog movie they watched."""
    dataset = Dataset(spark, data_dir)
    seen = staged(
        filter_in_catalog(viewers(dataset.history()), dataset.movies()), "seen"
    )
    neighbours = staged(recommender.nearest_neighbours(seen, jaccard()), "neighbours")
    return recommender.recommend_unseen(seen, neighbours)


def recommend_from_watches(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DAY
) -> DataFrame:
    """Recommend ten unseen movies per user with a persisted model trained on watches before ``split``."""
    replay = Replay(spark, data_dir, "recommendations")
    training_events = replay.data.history().filter(happened_before(split))
    seen = staged(
        filter_in_catalog(viewers(training_events), replay.data.movies()), "seen"
    )
    model = recommender.NeighbourModel(spark, replay.path("model"))
    model.train(seen)
    return rebuild_view(model.recommend(seen), replay.path("recommendations"))


def popularity_backtest(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DAY
) -> DataFrame:
    """Compute per-user recall and NDCG for the baseline that recommends the most popular unseen movies."""
    dataset = Dataset(spark, data_dir)
    pairs = (
        filter_watches(dataset.history())
        .filter(has_timestamp())
        .groupBy(*USER_MOVIE_KEY)
    )
    first_watches = filter_in_catalog(
        pairs.agg(F.min("event_time").alias("event_time")), dataset.movies()
    )
    return recommender.evaluate_popularity_baseline(
        first_watches, is_early=happened_before(split)
    )


def stream_online_recommender(
    spark: SparkSession, data_dir: str, retrain_day: date = date(2024, 4, 8)
) -> DataFrame:
    """Replay the stream, retraining on ``retrain_day``, and return each user's latest recommendations."""
    replay = Replay(spark, data_dir, "online-recommendations")
    topic = FolderTopic(spark, replay.path("topic"))
    options = replay.following()
    online_recommender = OnlineRecommender(
        spark, replay.path("recommender"), replay.data.movies()
    )
    online_recommender.train(replay.data.history())
    earlier_messages, later_messages = split_by_arrival(
        replay.data.messages(), retrain_day
    )
    with running(
        online_recommender.start(read_events(topic, options), options)
    ) as query:
        topic.deliver(earlier_messages)
        query.processAllAvailable()
        online_recommender.train()
        topic.deliver(later_messages)
        query.processAllAvailable()
    return online_recommender.read()


def predict_completion(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DAY
) -> DataFrame:
    """Return the probability that a user completes a movie they started, with the actual outcome."""
    dataset = Dataset(spark, data_dir)
    return finish_chances(dataset.history(), dataset.movies(), split)


def predict_churn(
    spark: SparkSession, data_dir: str, today: date = date(2024, 3, 4)
) -> DataFrame:
    """Return the probability that a recently active user is inactive for the next four weeks, with the actual outcome."""
    return churn_chances(Dataset(spark, data_dir).history(), today)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity, mean watch percentage and mean rating."""
    return segment_users(Dataset(spark, data_dir).history())


def forecast_movie_demand(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 3, 25)
) -> DataFrame:
    """Return one week of forecast and actual daily watch counts for regularly watched movies."""
    dataset = Dataset(spark, data_dir)
    return forecast_week(dataset.history(), dataset.movies(), first_day)


def movie_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie embeddings from users' watch sequences, for similarity search and as model features."""
    return embed_movies(Dataset(spark, data_dir).history())
