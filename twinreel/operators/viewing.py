"""Common transformations of viewing events, shared by reports and models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.functions.clock import HOUR, MINUTE, time_bucket
from twinreel.functions.events import (
    RATE,
    WATCH,
    has_ids,
    has_timestamp,
    has_type,
    is_valid,
)
from twinreel.functions.numbers import means_differ
from twinreel.operators.ordered import OrderedWindow, SlicedWindow, apply_ordered_window
from twinreel.operators.ranking import latest_per_group
from twinreel.session import static_plan_settings, estimate_partition_count
from twinreel.storage.workspace import staged

SESSION_GAP_SECONDS = 30 * MINUTE
USER_MOVIE_KEY = ("user_id", "movie_id")


@dataclass(frozen=True)
class RatingAnomalyThresholds:
    """Minimum daily count, baseline count and difference in means for flagging a movie's daily ratings as anomalous."""

    min_day_ratings: int = 5
    min_usual_ratings: int = 20
    min_difference: float = 2

    def between(
        self,
        day_sum: Column,
        day_count: Column,
        baseline_sum: Column,
        baseline_count: Column,
    ) -> Column:
        """Return whether the day's ratings are anomalous relative to the baseline."""
        has_min_ratings = (day_count >= self.min_day_ratings) & (
            baseline_count >= self.min_usual_ratings
        )
        return has_min_ratings & means_differ(
            day_sum, day_count, baseline_sum, baseline_count, self.min_difference
        )


def filter_user_activity(events: DataFrame) -> DataFrame:
    """Return events with a user id and a timestamp, regardless of movie, type and payload."""
    return events.filter(F.col("user_id").isNotNull() & has_timestamp())


def filter_watches(events: DataFrame) -> DataFrame:
    """Return watch events with user and movie ids, regardless of payload and timestamp."""
    return events.filter(has_type(WATCH) & has_ids())


def viewers(events: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs from watch events."""
    return filter_watches(events).select(*USER_MOVIE_KEY).distinct()


def stage_viewers(events: DataFrame) -> DataFrame:
    """Stage :func:`viewers` as a table. Partitions scale with the event count so that deduplication doesn't spill."""
    spark = events.sparkSession
    with static_plan_settings(spark, estimate_partition_count(spark, events.count())):
        return staged(viewers(events), "viewers")


def filter_timestamped_ratings(events: DataFrame) -> DataFrame:
    """Return valid rating events with user and movie ids and a timestamp."""
    return events.filter(is_valid(RATE) & has_ids() & has_timestamp())


def get_latest_ratings(events: DataFrame) -> DataFrame:
    """Return the latest ``rating`` and its timestamp per user and movie. Ties go to the higher rating."""
    ratings = filter_timestamped_ratings(events).select(
        *USER_MOVIE_KEY, "event_time", F.col("event_payload").alias("rating")
    )
    return latest_per_group(ratings, USER_MOVIE_KEY, ["event_time", "rating"])


def count_watch_transitions(events: DataFrame) -> DataFrame:
    """Count direct transitions from watching ``movie_id`` to watching ``next_movie_id``, as ``n_steps``."""

    def find_transitions(df: DataFrame, window: OrderedWindow) -> DataFrame:
        transitions = window.with_next(
            df.distinct(), F.col("movie_id"), "next_movie_id"
        )
        return transitions.filter(F.col("next_movie_id") != F.col("movie_id"))

    watches = (
        filter_watches(events)
        .filter(has_timestamp())
        .select(*USER_MOVIE_KEY, "event_time")
    )
    window = SlicedWindow(
        ["user_id"], ["event_time", "movie_id"], time_bucket(F.col("event_time"), HOUR)
    )
    return (
        apply_ordered_window(watches, window, find_transitions)
        .groupBy("movie_id", "next_movie_id")
        .agg(F.count("*").alias("n_steps"))
    )
