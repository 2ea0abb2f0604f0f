"""Forecasts of each movie's daily watch events."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinreel.functions.events import event_date, happened_between
from twinreel.functions.numbers import sum_where
from twinreel.operators.lookup import filter_in_catalog
from twinreel.operators.viewing import filter_watches
from twinreel.storage.workspace import staged

_DAYS_OF_WEEK = range(7)


def forecast_week(
    events: DataFrame,
    movies: DataFrame,
    first_day: date,
    training_weeks: int = 12,
    weekly_decay: float = 0.85,
) -> DataFrame:
    """Return actual and forecast daily watch counts for the seven days starting on ``first_day``.

    Only movies averaging at least one watch per training day are included. The forecast is the movie's weekly level
    times the weekday's share of weekly watches. The level is an exponentially weighted mean of the training weeks,
    with decay factor ``weekly_decay``. Weekday shares are pooled across the included movies because per-movie
    estimates are too noisy.
    """
    start = first_day - timedelta(weeks=training_weeks)
    end = first_day + timedelta(weeks=1)
    day_offset = F.datediff(event_date(), F.lit(first_day)).alias("day")
    daily_counts = (
        filter_watches(events)
        .filter(happened_between(start, end))
        .groupBy("movie_id", day_offset)
        .count()
    )

    is_train = F.col("day") < 0
    weekday = F.pmod("day", F.lit(7))
    weight = F.pow(weekly_decay, -1 - F.floor(F.col("day") / 7)) / sum(
        weekly_decay**n for n in range(training_weeks)
    )
    series = filter_in_catalog(daily_counts, movies).groupBy("movie_id")
    series = series.agg(
        sum_where(is_train, "count").alias("past_total"),
        sum_where(is_train, F.col("count") * weight).alias("level"),
        F.array(
            *[sum_where(is_train & (weekday == n), "count") for n in _DAYS_OF_WEEK]
        ).alias("past_by_weekday"),
        F.array(*[sum_where(F.col("day") == n, "count") for n in _DAYS_OF_WEEK]).alias(
            "actual"
        ),
    )
    eligible = staged(
        series.filter(F.col("past_total") >= 7 * training_weeks), "demand"
    )

    shares = eligible.agg(
        F.array(
            *[
                F.sum(F.col("past_by_weekday")[n]) / F.sum("past_total")
                for n in _DAYS_OF_WEEK
            ]
        )
    ).scalar()
    forecast_days = eligible.select(
        "movie_id", "level", F.posexplode("actual").alias("day", "n_watches")
    )
    return forecast_days.select(
        "movie_id",
        F.date_add(F.lit(first_day), "day").alias("event_date"),
        "n_watches",
        (F.col("level") * F.get(shares, "day")).alias("forecast_watches"),
    )
