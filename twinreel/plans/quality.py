"""Data quality reports on the event history and the effects of cleaning it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinreel.functions.clock import HOUR, epoch_micros, interval, time_bucket
from twinreel.functions.events import (
    KNOWN_EVENT_TYPES,
    event_date,
    has_ids,
    has_unknown_type,
    has_type,
    is_out_of_range,
)
from twinreel.functions.numbers import sum_where
from twinreel.functions.text import normalize_title
from twinreel.operators.cleaning import drop_repeats
from twinreel.operators.lookup import large_lookup_join, lookup_join, with_is_listed
from twinreel.operators.means import (
    filled_mean_payload,
    mean_payload,
    with_derived_fill_value,
)
from twinreel.operators.viewing import (
    RatingAnomalyThresholds,
    filter_timestamped_ratings,
    filter_user_activity,
)
from twinreel.schemas import EVENT_COLUMNS
from twinreel.storage.workspace import staged


def compute_daily_quality(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the events per day that cleaning would drop, impute or miss. Each check is counted independently."""
    distinct_events = events.groupBy(*EVENT_COLUMNS).agg(F.count("*").alias("copies"))
    flagged = with_is_listed(distinct_events, movies)
    failure_conditions = {
        "no_user": F.col("user_id").isNull(),
        "no_movie": F.col("movie_id").isNull(),
        "no_payload": F.col("event_payload").isNull(),
        "other_type": has_unknown_type(),
        "out_of_range": is_out_of_range(),
        "unknown_movie": F.col("movie_id").isNotNull() & ~F.col("is_listed"),
    }
    return flagged.groupBy(event_date()).agg(
        F.sum("copies").alias("n_events"),
        *[
            sum_where(condition, "copies").alias(name)
            for name, condition in failure_conditions.items()
        ],
        F.sum(F.col("copies") - 1).alias("n_repeats"),
    )


def measure_cleaning_effect(events: DataFrame) -> DataFrame:
    """Compare the mean payload per movie and event type: raw, imputed, and deduplicated then imputed."""
    keys = ["movie_id", "event_type"]
    payload = F.col("event_payload").cast("double")

    def build_weighted_totals(weight: Column) -> Column:
        return F.struct(
            F.sum(weight).alias("n_events"),
            sum_where(payload.isNotNull(), weight).alias("n_payloads"),
            F.sum(payload * weight).alias("payload_sum"),
        )

    # Keep rows with missing ids under a null movie_id because they contribute to the fill values.
    deduplicated = drop_repeats(events.filter(has_type(*KNOWN_EVENT_TYPES)))
    grouped = deduplicated.groupBy(
        F.when(has_ids(), F.col("movie_id")).alias("movie_id"), "event_type"
    )
    totals = staged(
        grouped.agg(
            build_weighted_totals(F.col("n_copies")).alias("all"),
            build_weighted_totals(F.lit(1)).alias("once"),
        ),
        "movie-totals",
    )

    original_means = with_derived_fill_value(totals.select(*keys, "all.*")).select(
        *keys,
        "n_events",
        mean_payload().alias("raw_mean"),
        filled_mean_payload().alias("filled_mean"),
    )
    dedup_means = with_derived_fill_value(totals.select(*keys, "once.*")).select(
        *keys,
        F.col("n_events").alias("n_distinct"),
        filled_mean_payload().alias("dedup_mean"),
    )
    comparison = original_means.join(dedup_means, keys)
    return comparison.select(
        *keys, "n_events", "n_distinct", "raw_mean", "filled_mean", "dedup_mean"
    )


def find_unlisted_movies(
    events: DataFrame, movies: DataFrame, feed: DataFrame
) -> DataFrame:
    """Summarize events for movies missing from the catalog, and flag whether each movie ever appeared in the feed."""
    movie_events = events.filter(F.col("movie_id").isNotNull())
    unmatched = lookup_join(
        movie_events, movies.select("movie_id"), ["movie_id"], "left_anti"
    )
    summary = unmatched.groupBy("movie_id").agg(
        F.count("*").alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    feed_ids = feed.select("movie_id").distinct().withColumn("in_feed", F.lit(True))
    return summary.join(feed_ids, "movie_id", "left").fillna(False, ["in_feed"])


def find_duplicate_titles(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Find movies with the same name and year, ignoring case and spaces. These are ambiguous without a movie id."""
    titles = movies.withColumn(
        "title",
        F.struct(normalize_title(F.col("movie_name")).alias("name"), "movie_year"),
    )
    titles = titles.filter(F.col("title.name").isNotNull())
    title_groups = titles.groupBy("title").agg(
        F.min("movie_id").alias("group_id"), F.count("*").alias("group_size")
    )
    duplicates = titles.join(title_groups.filter(F.col("group_size") > 1), "title")
    event_counts = (
        events.filter(has_ids()).groupBy("movie_id").agg(F.count("*").alias("n_events"))
    )
    joined = duplicates.join(event_counts, "movie_id", "left").fillna(0, ["n_events"])
    return joined.select(
        "movie_id", "movie_name", "movie_year", "group_id", "group_size", "n_events"
    )


def find_hot_keys(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find users and movies with at least ``min_share`` of the events, in one pass using fixed-size top-k sketches.

    Ids with less than half that share are never returned. A sketch with 20 / ``min_share`` counters has an error below
    ``min_share`` / 4, so the cutoff is set midway between the two bounds. Sketches of the input partitions are merged
    in two stages, so the final task receives at most one per shuffle partition.
    """
    cutoff = 0.75 * min_share
    k = F.lit(round(1 / (0.5 * min_share)))
    max_items_tracked = F.lit(round(20 / min_share))
    id_structs = [
        F.struct(F.lit(entity).alias("id_kind"), F.col(f"{entity}_id").alias("id"))
        for entity in ("user", "movie")
    ]
    merge_bucket = F.spark_partition_id() % int(
        events.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ids = (
        events.select(F.inline(F.array(*id_structs)))
        .dropna()
        .withColumn("merger", merge_bucket)
    )
    partial_sketches = ids.groupBy("id_kind", "merger").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("id"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("n"),
    )
    merged_sketches = partial_sketches.groupBy("id_kind").agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top_k = F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), k))
    candidates = merged_sketches.select(
        "id_kind", top_k.alias("id_value", "approx_events"), "n_total"
    )
    return candidates.filter(F.col("approx_events") >= cutoff * F.col("n_total"))


def detect_bursts(
    events: DataFrame, window_seconds: int = 60, min_events: int = 20
) -> DataFrame:
    """Find users with at least ``min_events`` events in a sliding window of ``window_seconds``, and their peak window.

    A sliding window overlaps at most two fixed buckets of the same length, so one holds at least half its events. A
    first pass uses this to select a small set of candidate users. Their events are counted per timestamp and
    partitioned by hour (or by window length, if longer). Rows in the first ``window_seconds`` of a partition are
    replicated to the previous one, so windows that cross the boundary are complete.
    """
    activity = filter_user_activity(events).select("user_id", "event_time")
    event_time = F.col("event_time")
    bucket_counts = activity.groupBy(
        "user_id", time_bucket(event_time, window_seconds)
    ).count()
    candidates = staged(
        bucket_counts.filter(2 * F.col("count") >= min_events)
        .select("user_id")
        .distinct(),
        "suspects",
    )

    per_timestamp = large_lookup_join(
        activity, candidates, ["user_id"], "left_semi"
    ).groupBy(*activity.columns)
    per_timestamp = per_timestamp.agg(F.count("*").alias("n_events"))
    period_seconds = max(HOUR, window_seconds)
    period = time_bucket(event_time, period_seconds)
    overlap_period = time_bucket(event_time - interval(window_seconds), period_seconds)
    replicated = per_timestamp.select(
        "*",
        F.posexplode(F.array_distinct(F.array(period, overlap_period))).alias(
            "is_lent", "period"
        ),
    )

    window = (
        Window.partitionBy("user_id", "period")
        .orderBy(epoch_micros(event_time))
        .rangeBetween(0, window_seconds * 10**6 - 1)
    )
    window_counts = replicated.withColumn(
        "in_span", F.sum("n_events").over(window)
    ).filter(F.col("is_lent") == 0)
    sort_key = F.struct((-F.col("in_span")).alias("negated"), "event_time")
    peaks = window_counts.groupBy("user_id").agg(
        F.max("in_span").alias("peak_events"),
        F.min(sort_key)["event_time"].alias("peak_start"),
        F.sum("n_events").alias("n_events"),
    )
    return peaks.filter(F.col("peak_events") >= min_events)


def detect_rating_anomalies(
    events: DataFrame, thresholds: RatingAnomalyThresholds = RatingAnomalyThresholds()
) -> DataFrame:
    """Find days when a movie's mean rating deviates sharply from its mean over all other days, e.g. rating campaigns."""
    daily = filter_timestamped_ratings(events).groupBy("movie_id", event_date())
    daily = daily.agg(
        F.count("*").alias("n_ratings"), F.sum("event_payload").alias("day_sum")
    )
    movie_window = Window.partitionBy("movie_id")
    daily = daily.withColumns(
        {
            "other_ratings": F.sum("n_ratings").over(movie_window) - F.col("n_ratings"),
            "other_sum": F.sum("day_sum").over(movie_window) - F.col("day_sum"),
        }
    )
    anomalies = daily.filter(
        thresholds.between(
            *map(F.col, ("day_sum", "n_ratings", "other_sum", "other_ratings"))
        )
    )
    return anomalies.select(
        "movie_id",
        "event_date",
        "n_ratings",
        (F.col("day_sum") / F.col("n_ratings")).alias("day_mean"),
        "other_ratings",
        F.try_divide("other_sum", "other_ratings").alias("other_mean"),
    )
