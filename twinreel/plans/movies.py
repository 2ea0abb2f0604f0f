"""Movie viewership and rating reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinreel.functions.clock import HOUR, month_start, time_bucket, week_start
from twinreel.functions.events import (
    COMPLETION_THRESHOLD_PERCENT,
    KNOWN_EVENT_TYPES,
    RATE,
    WATCH,
    event_date,
    has_ids,
    has_timestamp,
    has_type,
    is_valid,
    is_watch_or_rating,
    payload_for_type,
)
from twinreel.functions.numbers import round_for_ranking
from twinreel.functions.text import normalize_language
from twinreel.operators.lookup import join_catalog
from twinreel.operators.means import aggregate_payloads
from twinreel.operators.ordered import OrderedWindow, SlicedWindow, apply_ordered_window
from twinreel.operators.ranking import top_per_group
from twinreel.operators.skew import apply_with_skew_handling
from twinreel.operators.viewing import (
    USER_MOVIE_KEY,
    get_latest_ratings,
    filter_watches,
)

# 2^13 HyperLogLog registers take at most 4 KB and give a standard error of 1.1%.
REACH_SKETCH_BITS = 13


def build_scorecard(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the catalog score, viewer count, completion rate and rating statistics for every catalog movie."""
    viewer_stats = (
        _max_watch_progress(events)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_viewers"),
            F.avg((F.col("percent") >= COMPLETION_THRESHOLD_PERCENT).cast("int")).alias(
                "finish_share"
            ),
        )
    )
    # Compute the exact median from a histogram, which has only a few rows even for the most rated movie.
    histogram = (
        events.filter(is_valid(RATE) & has_ids())
        .groupBy("movie_id", "event_payload")
        .count()
    )
    rating = F.col("event_payload").cast("double")
    rating_stats = histogram.groupBy("movie_id").agg(
        F.sum("count").alias("n_ratings"),
        (F.sum(rating * F.col("count")) / F.sum("count")).alias("avg_rating"),
        F.percentile(rating, 0.5, F.col("count")).alias("median_rating"),
    )
    catalog = movies.select("movie_id", "movie_name", "movie_score")
    joined = catalog.join(viewer_stats, "movie_id", "left").join(
        rating_stats, "movie_id", "left"
    )
    return joined.fillna(0, ["n_viewers", "n_ratings"])


def best_rated_by_language(
    events: DataFrame, movies: DataFrame, top_n: int = 10, damping: int = 10
) -> DataFrame:
    """Return the top movies per language by Bayesian average, with a prior of ``damping`` ratings at the global mean."""
    rating_totals = get_latest_ratings(events).groupBy("movie_id")
    rating_totals = rating_totals.agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )
    global_mean = rating_totals.agg(F.sum("rating_sum") / F.sum("n_ratings")).scalar()
    damped_rating = (F.col("rating_sum") + damping * global_mean) / (
        F.col("n_ratings") + damping
    )
    catalog = _with_canonical_language(movies).filter(
        F.col("movie_language").isNotNull()
    )
    scored = join_catalog(
        rating_totals, catalog, ["movie_language", "movie_name"]
    ).select(
        "movie_language",
        "movie_id",
        "movie_name",
        "n_ratings",
        damped_rating.alias("damped_rating"),
    )
    return top_per_group(
        scored,
        ["movie_language"],
        [round_for_ranking(F.col("damped_rating")).desc(), "movie_id"],
        top_n,
    )


def language_year_totals(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Roll up event counts, exact distinct users and movies, and mean payload for each event type.

    The three grains (language and year, language, total) are expanded from two reduced tables: one by movie and one
    by user and dimension values. The latter is partitioned by user, so each task counts its users locally at every
    grain and only the counts are shuffled.
    """
    valid_events = events.filter(has_ids() & has_type(*KNOWN_EVENT_TYPES))
    catalog = _with_canonical_language(movies)
    dimensions = ["event_type", "movie_language", "movie_year"]
    grains = [
        F.struct(
            F.lit(grain).alias("grain"),
            *[
                F.when(F.lit(name in keys), F.col(name)).alias(name)
                for name in dimensions
            ],
        )
        for grain, keys in {
            "language_year": dimensions,
            "language": dimensions[:2],
            "total": dimensions[:1],
        }.items()
    ]

    def expand_grains(df: DataFrame) -> DataFrame:
        return df.select(F.inline(F.array(*grains)), *df.drop(*dimensions).columns)

    def count_users(df: DataFrame) -> DataFrame:
        return (
            expand_grains(df.distinct())
            .distinct()
            .groupBy("grain", *dimensions)
            .agg(F.count("*").alias("n_users"))
        )

    per_movie = expand_grains(
        join_catalog(
            aggregate_payloads(valid_events, ["movie_id", "event_type"]),
            catalog,
            dimensions[1:],
        )
    )
    per_user = join_catalog(valid_events, catalog, dimensions[1:]).select(
        *dimensions, "user_id"
    )
    user_counts = apply_with_skew_handling(
        per_user, ["user_id"], count_users, count_users
    )
    return (
        per_movie.unionByName(user_counts, allowMissingColumns=True)
        .groupBy("grain", *dimensions)
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum("n_users").alias("n_users"),
            F.count("movie_id").alias("n_movies"),
            F.try_divide(F.sum("payload_sum"), F.sum("n_payloads")).alias(
                "avg_payload"
            ),
        )
    )


def compute_dropoff(events: DataFrame, step_percent: int = 10) -> DataFrame:
    """Count each movie's viewers whose watch progress reaches each multiple of ``step_percent``."""
    threshold_aggs = [
        F.struct(
            F.lit(threshold).alias("percent_mark"),
            F.count_if(F.col("percent") >= threshold).alias("n_reached"),
        )
        for threshold in range(step_percent, 101, step_percent)
    ]
    curves = (
        _max_watch_progress(events)
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_viewers"), F.array(*threshold_aggs).alias("marks"))
    )
    points = curves.select("movie_id", "n_viewers", F.inline("marks"))
    return points.withColumn(
        "reached_share", F.col("n_reached") / F.col("n_viewers")
    ).drop("n_viewers")


def top_weekly_gainers(
    events: DataFrame, movies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the catalog movies with the largest week-over-week increase in viewers for each week."""
    weekly = (
        filter_watches(events)
        .filter(has_timestamp())
        .groupBy("movie_id", week_start(F.col("event_time")).alias("week_start"))
    )
    weekly = weekly.agg(F.count_distinct("user_id").alias("n_viewers"))
    prev_week_window = (
        Window.partitionBy("movie_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly = weekly.withColumn(
        "previous_viewers",
        F.coalesce(F.max("n_viewers").over(prev_week_window), F.lit(0)),
    )
    gain = F.col("n_viewers") - F.col("previous_viewers")
    gainers = join_catalog(weekly.filter(gain > 0), movies, ["movie_name"])
    gainers = gainers.select(
        "week_start", "movie_id", "movie_name", "n_viewers", "previous_viewers"
    )
    return top_per_group(gainers, ["week_start"], [gain.desc(), "movie_id"], top_n)


def ratings_by_progress(events: DataFrame, band_percent: int = 10) -> DataFrame:
    """Aggregate each movie's ratings by the user's latest watch progress as of the rating; band 0 means no watch."""

    def attach_prior_watch(valid_events: DataFrame, window: OrderedWindow) -> DataFrame:
        per_timestamp = valid_events.groupBy(*USER_MOVIE_KEY, "event_time").agg(
            F.max(payload_for_type(WATCH)).alias("percent"),
            F.count(payload_for_type(RATE)).alias("n_ratings"),
            F.sum(payload_for_type(RATE)).alias("rating_sum"),
        )
        watch = F.when(F.col("percent").isNotNull(), F.struct("event_time", "percent"))
        return window.with_max_before(
            window.prepared(per_timestamp), watch, "earlier_watch"
        ).filter(F.col("n_ratings") > 0)

    time_window = SlicedWindow(
        USER_MOVIE_KEY, ["event_time"], time_bucket(F.col("event_time"), HOUR)
    )
    ratings = apply_ordered_window(
        events.filter(has_ids() & has_timestamp() & is_watch_or_rating()),
        time_window,
        attach_prior_watch,
    )
    percent = F.coalesce("percent", "earlier_watch.percent", F.lit(0))
    band = (
        (F.ceil(percent / band_percent) * band_percent)
        .cast("int")
        .alias("percent_band")
    )
    return ratings.groupBy("movie_id", band).agg(
        F.sum("n_ratings").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
    )


def build_daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Return the watch count and a mergeable HyperLogLog sketch of viewers per movie and day."""
    by_movie_date = (
        filter_watches(events).filter(has_timestamp()).groupBy("movie_id", event_date())
    )
    return by_movie_date.agg(
        F.count("*").alias("n_watches"),
        F.hll_sketch_agg("user_id", REACH_SKETCH_BITS).alias("viewers"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Return each movie's watch count and approximate distinct viewers per month; a null month marks all-time totals."""
    monthly = sketches.withColumn("event_month", month_start(F.col("event_date")))
    return monthly.groupingSets(
        [["movie_id", "event_month"], ["movie_id"]], "movie_id", "event_month"
    ).agg(
        F.sum("n_watches").alias("n_watches"),
        F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("approx_viewers"),
    )


def _max_watch_progress(events: DataFrame) -> DataFrame:
    """Return the maximum ``percent`` watched per user and movie."""
    valid_watches = events.filter(is_valid(WATCH) & has_ids())
    return valid_watches.groupBy(*USER_MOVIE_KEY).agg(
        F.max("event_payload").alias("percent")
    )


def _with_canonical_language(movies: DataFrame) -> DataFrame:
    return movies.withColumn(
        "movie_language", normalize_language(F.col("movie_language"))
    )
