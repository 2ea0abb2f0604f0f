"""User activity reports.

Events are aggregated to one row per day or week before any plain per-user window is applied. This bounds the window
partition size by the date range, even for shared accounts with very high event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinreel.functions.clock import interval, time_bucket, week_start
from twinreel.functions.events import (
    RATE,
    WATCH,
    event_date,
    has_ids,
    has_timestamp,
    has_type,
    is_watch_or_rating,
    payload_for_type,
)
from twinreel.functions.numbers import sum_where
from twinreel.functions.text import normalize_language
from twinreel.operators.lookup import lookup_join
from twinreel.operators.ordered import OrderedWindow, SlicedWindow, apply_ordered_window
from twinreel.operators.viewing import (
    SESSION_GAP_SECONDS,
    USER_MOVIE_KEY,
    filter_user_activity,
    viewers,
)


def build_viewing_matrix(events: DataFrame) -> DataFrame:
    """Return watch and rating counts, maximum watch progress and the latest rating per user and movie."""
    valid_events = events.filter(has_ids() & has_timestamp() & is_watch_or_rating())
    timestamped_rating = F.when(has_type(RATE), F.struct("event_time", "event_payload"))
    return valid_events.groupBy(*USER_MOVIE_KEY).agg(
        F.count_if(has_type(WATCH)).alias("n_watches"),
        F.count_if(has_type(RATE)).alias("n_ratings"),
        F.max(payload_for_type(WATCH)).alias("furthest_percent"),
        F.max(timestamped_rating)["event_payload"].alias("latest_rating"),
        F.max("event_time").alias("last_time"),
    )


def build_user_profiles(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's movie count, mean watch percentage and rating, active days and most watched language."""
    valid_events = events.filter(has_ids() & is_watch_or_rating())
    activity_stats = valid_events.groupBy("user_id").agg(
        F.avg(payload_for_type(WATCH)).alias("avg_percent"),
        F.avg(payload_for_type(RATE)).alias("avg_rating"),
        F.count_distinct(event_date()).alias("active_days"),
    )
    languages = movies.select(
        "movie_id", normalize_language(F.col("movie_language")).alias("language")
    )
    language_counts = (
        lookup_join(viewers(valid_events), languages, ["movie_id"], "left")
        .groupBy("user_id", "language")
        .count()
    )
    sort_key = F.when(
        F.col("language").isNotNull(),
        F.struct((-F.col("count")).alias("negated"), "language"),
    )
    preferences = language_counts.groupBy("user_id").agg(
        F.sum("count").alias("n_movies"),
        F.min(sort_key)["language"].alias("top_language"),
    )
    joined = activity_stats.join(preferences, "user_id", "left").fillna(0, ["n_movies"])
    return joined.select(
        "user_id",
        "n_movies",
        "avg_percent",
        "avg_rating",
        "active_days",
        "top_language",
    )


def count_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new users and exact distinct users per trailing window for each day with activity.

    Each user is counted exactly once per date, using their most recent active day on or before it. Active days are
    pre-aggregated by how long they remain the most recent, then exploded over the following dates.
    """
    max_window_days = max(window_days)
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    user_days = filter_user_activity(events).select("user_id", event_date()).distinct()
    user_days = user_days.select(
        F.col("event_date").alias("active_date"),
        F.least(
            F.datediff(F.lead("event_date").over(user_window), "event_date"),
            F.lit(max_window_days),
        ).alias("stays_latest"),
        F.lag("event_date").over(user_window).isNull().alias("is_first"),
    )
    user_counts = user_days.groupBy(*user_days.columns).count()
    exploded = user_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("stays_latest") - 1))
    )
    daily_counts = exploded.groupBy(
        F.date_add("active_date", "age").alias("event_date")
    ).agg(
        *[
            sum_where(F.col("age") < days, "count").alias(f"users_{days}d")
            for days in window_days
        ],
        sum_where((F.col("age") == 0) & F.col("is_first"), "count").alias("new_users"),
        F.min("age").alias("idle_days"),
    )
    return daily_counts.filter(F.col("idle_days") == 0).drop("idle_days")


def compute_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    user_weeks = (
        filter_user_activity(events)
        .select("user_id", week_start(F.col("event_time")).alias("week"))
        .distinct()
    )
    user_weeks = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    active_counts = user_weeks.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("n_active")
    )
    # Every user is active in their cohort's first week, so the maximum weekly count is the cohort size.
    cohorts = active_counts.withColumn(
        "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_week"))
    )
    retention_rate = (F.col("n_active") / F.col("cohort_size")).alias("retained_share")
    return cohorts.select(
        "cohort_week", "weeks_later", "cohort_size", "n_active", retention_rate
    )


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize each user's events at gaps longer than ``gap_seconds``, numbering sessions chronologically.

    Events are pre-aggregated by user, movie and time bucket. This is safe because a bucket of ``gap_seconds`` cannot
    contain a session boundary.
    """

    def sessionize(activity: DataFrame, window: OrderedWindow) -> DataFrame:
        period = time_bucket(F.col("event_time"), gap_seconds).alias("period")
        buckets = activity.groupBy("user_id", period, "movie_id").agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("n_events"),
            F.count_if(has_type(RATE)).alias("n_ratings"),
        )
        is_same_session = F.col("first_time") <= F.col("active_until") + interval(
            gap_seconds
        )
        buckets = window.with_max_before(
            window.prepared(buckets), F.col("last_time"), "active_until"
        )
        buckets = window.with_running_sum(
            buckets, F.when(is_same_session, 0).otherwise(1), "session_no"
        )
        return buckets.groupBy("user_id", "session_no").agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            F.sum("n_events").alias("n_events"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.sum("n_ratings").alias("n_ratings"),
        )

    user_window = SlicedWindow(["user_id"], ["first_time", "movie_id"], F.col("period"))
    return apply_ordered_window(filter_user_activity(events), user_window, sessionize)
