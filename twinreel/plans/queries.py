"""Report queries over a recorded dataset. Each function takes a SparkSession and the dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinreel.operators import cleaning, codec
from twinreel.operators.catalog import with_movie_as_of
from twinreel.operators.similar_sets import find_similar_sets
from twinreel.operators.viewing import viewers
from twinreel.plans import (
    affinity,
    agreement,
    audience,
    delivery,
    features,
    movies,
    quality,
)
from twinreel.replay import Replay
from twinreel.schemas import EVENT_COLUMNS, POSITION_COLUMNS
from twinreel.sources.dataset import Dataset
from twinreel.storage.tables import rebuild_view


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic message into a typed event, with null for fields that cannot be parsed."""
    return codec.decode_messages(Dataset(spark, data_dir).messages()).select(
        *POSITION_COLUMNS, *EVENT_COLUMNS
    )


def type_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event type's mean payload and the fill value for its missing payloads."""
    return cleaning.type_means(Dataset(spark, data_dir).history())


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing payloads in the event history and drop events with a missing id."""
    return cleaning.clean_events(Dataset(spark, data_dir).history())


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events on all fields except the timestamp, keeping the earliest and the number of copies."""
    return cleaning.drop_repeats(Dataset(spark, data_dir).history())


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the movie name, year and score as of its event time."""
    dataset = Dataset(spark, data_dir)
    return with_movie_as_of(
        dataset.history().drop("event_payload"), dataset.movies(), dataset.movie_feed()
    )


def means_before_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add point-in-time user and movie means to each event, using only earlier events to avoid data leakage."""
    return features.with_prior_means(Dataset(spark, data_dir).history())


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per day that cleaning would drop, impute or miss."""
    dataset = Dataset(spark, data_dir)
    return quality.compute_daily_quality(dataset.history(), dataset.movies())


def cleaning_effect_on_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how imputation, with and without prior deduplication, changes each movie's means."""
    return quality.measure_cleaning_effect(Dataset(spark, data_dir).history())


def unknown_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that have events but no catalog row, and flag whether they appear in the feed."""
    dataset = Dataset(spark, data_dir)
    return quality.find_unlisted_movies(
        dataset.history(), dataset.movies(), dataset.movie_feed()
    )


def ambiguous_movie_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that share a name and year, with their event counts."""
    dataset = Dataset(spark, data_dir)
    return quality.find_duplicate_titles(dataset.history(), dataset.movies())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot user and movie keys in the event history, with their approximate event counts."""
    return quality.find_hot_keys(Dataset(spark, data_dir).history())


def burst_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that send 20 or more events within a minute."""
    return quality.detect_bursts(Dataset(spark, data_dir).history())


def rating_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a movie's ratings deviate sharply from its baseline."""
    return quality.detect_rating_anomalies(Dataset(spark, data_dir).history())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic."""
    return delivery.find_offset_gaps(Dataset(spark, data_dir).messages())


def watermark_loss_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count worst-case dropped events for watermark delays from five seconds to one day."""
    return delivery.estimate_watermark_loss(Dataset(spark, data_dir).messages())


def events_behind_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late events dropped from the streaming means with a 20-second watermark and a 10-second trigger."""
    return delivery.late_events(Dataset(spark, data_dir).messages())


def intake_backlog_by_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the streaming job's backlog for rate limits from 2 to 20,000 messages per trigger."""
    return delivery.simulate_backlog(Dataset(spark, data_dir).messages())


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between event time and arrival in the topic."""
    return delivery.compute_lag_quantiles(Dataset(spark, data_dir).messages())


def csv_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate CSV files that were already delivered under another id."""
    return agreement.find_duplicate_files(Dataset(spark, data_dir).csv_lines())


def reconcile_csv_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per day found in both the CSV files and the topic, or in only one source."""
    dataset = Dataset(spark, data_dir)
    return agreement.reconcile(
        codec.parse_csv_lines(dataset.csv_lines()),
        codec.decode_messages(dataset.messages()),
    )


def batch_stream_mean_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's means between the batch and streaming pipelines."""
    dataset = Dataset(spark, data_dir)
    return agreement.compute_mean_drift(
        codec.parse_csv_lines(dataset.csv_lines()),
        codec.decode_messages(dataset.messages()),
    )


def event_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pipeline's stored events, and its dropped or rejected events by reason."""
    dataset = Dataset(spark, data_dir)
    csv_events = codec.parse_csv_lines(dataset.csv_lines())
    topic_events = codec.decode_messages(dataset.messages())
    return agreement.count_event_outcomes(csv_events, topic_events, dataset.movies())


def user_movie_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-movie interaction matrix of watch progress and latest rating, for use as recommender input."""
    return audience.build_viewing_matrix(Dataset(spark, data_dir).history())


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's watch activity, ratings and preferred language."""
    dataset = Dataset(spark, data_dir)
    return audience.build_user_profiles(dataset.history(), dataset.movies())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily, 7-day and 28-day active users, and of new users."""
    return audience.count_active_users(Dataset(spark, data_dir).history())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates by week for each weekly cohort of new users."""
    return audience.compute_retention(Dataset(spark, data_dir).history())


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events at inactivity gaps longer than 30 minutes."""
    return audience.sessions(Dataset(spark, data_dir).history())


def movie_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's catalog score, viewer count, completion rate and rating statistics."""
    dataset = Dataset(spark, data_dir)
    return movies.build_scorecard(dataset.history(), dataset.movies())


def top_movies_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per language by Bayesian average rating, which limits the effect of small samples."""
    dataset = Dataset(spark, data_dir)
    return movies.best_rated_by_language(dataset.history(), dataset.movies())


def language_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event counts, distinct users and mean payload by movie language and release year, with subtotals."""
    dataset = Dataset(spark, data_dir)
    return movies.language_year_totals(dataset.history(), dataset.movies())


def watch_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each movie's viewers who reach each 10% step of watch progress."""
    return movies.compute_dropoff(Dataset(spark, data_dir).history())


def weekly_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the largest week-over-week increase in viewers for each week."""
    dataset = Dataset(spark, data_dir)
    return movies.top_weekly_gainers(dataset.history(), dataset.movies())


def rating_by_prior_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating by watch progress at the time of rating."""
    return movies.ratings_by_progress(Dataset(spark, data_dir).history())


def approx_movie_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's monthly and all-time distinct viewers from materialized daily sketches."""
    replay = Replay(spark, data_dir, "movie-reach")
    return movies.estimate_reach(
        rebuild_view(
            movies.build_daily_reach_sketches(replay.data.history()),
            replay.path("sketches"),
        )
    )


def also_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by audience overlap."""
    return affinity.audience_neighbours(Dataset(spark, data_dir).history())


def similar_movies_by_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by rating similarity among shared users."""
    return affinity.rating_neighbours(Dataset(spark, data_dir).history())


def watch_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five movies most often watched immediately after each movie."""
    return affinity.successors(Dataset(spark, data_dir).history())


def movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's PageRank in the graph of movie-to-movie watch transitions."""
    return affinity.compute_centrality(Dataset(spark, data_dir).history())


def movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of movies linked by high audience overlap."""
    return affinity.cluster_movies(Dataset(spark, data_dir).history())


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of movies watched by the same users."""
    return affinity.find_frequent_itemsets(Dataset(spark, data_dir).history())


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with ten or more movies each and at least half in common, e.g. accounts in one household."""
    return find_similar_sets(
        viewers(Dataset(spark, data_dir).history()), threshold=0.5, min_size=10
    )
