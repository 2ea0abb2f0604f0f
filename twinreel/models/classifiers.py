"""Logistic regression models for movie completion and user churn."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.functions.events import (
    COMPLETION_THRESHOLD_PERCENT,
    WATCH,
    event_date,
    finite_or_null,
    happened_before,
    happened_between,
    has_ids,
    has_timestamp,
    is_valid,
)
from twinreel.operators.lookup import lookup_join
from twinreel.operators.viewing import USER_MOVIE_KEY, filter_user_activity
from twinreel.storage.workspace import staged

CHURN_PERIOD = timedelta(weeks=4)
# Pseudo-count for smoothing user and movie completion rates towards the global rate.
_PRIOR_PAIRS = 5
_REGULARISATION = 0.005


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression over ``features``.

    The examples are materialised once and used without sampling. If there are fewer than two classes, the prediction
    is a constant: the Laplace-smoothed positive rate.
    """
    feature_array = F.array(*features).cast("array<double>").alias("features")
    training_data = staged(
        examples.select(label.cast("double").alias("label"), feature_array), "examples"
    )
    label_counts = dict(training_data.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2))
    estimator = LogisticRegression(regParam=_REGULARISATION, tol=1e-4)
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector("features"))
    )
    logit = sum(
        (
            weight * feature
            for weight, feature in zip(model.coefficients.tolist(), features)
        ),
        model.intercept,
    )
    return 1 / (1 + F.exp(-logit))


def finish_chances(events: DataFrame, movies: DataFrame, split: date) -> DataFrame:
    """Return the completion label and probability for each user-movie pair first watched on or after ``split``.

    The features are the user and movie completion rates before ``split``, and the catalog score. Training pairs use
    leave-one-out rates to avoid target leakage.
    """
    is_completed = F.col("event_payload") >= COMPLETION_THRESHOLD_PERCENT
    pairs = (
        events.filter(is_valid(WATCH) & has_ids() & has_timestamp())
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            F.max(is_completed).alias("finished"),
            F.max(F.when(happened_before(split), is_completed))
            .cast("int")
            .alias("early_outcome"),
        )
    )
    pairs = staged(pairs, "started-movies")
    is_train = F.col("early_outcome").isNotNull()
    n_train, n_completed = pairs.agg(
        F.count("early_outcome"), F.sum("early_outcome")
    ).first()
    global_rate = ((n_completed or 0) + 1) / (n_train + 2)
    scores = movies.select(
        "movie_id", finite_or_null(F.col("movie_score")).alias("score")
    )

    def count_completions(key: str) -> DataFrame:
        totals = (
            pairs.filter(is_train)
            .groupBy(key)
            .agg(F.count("*"), F.sum("early_outcome"))
        )
        return totals.toDF(key, f"{key}_pairs", f"{key}_finished")

    # Pairs per user are bounded by the number of movies, so only the joins on movie_id need skew handling.
    enriched = pairs.join(count_completions("user_id"), "user_id", "left")
    for movie_lookup in (
        scores,
        staged(count_completions("movie_id"), "finish-records"),
    ):
        enriched = lookup_join(enriched, movie_lookup, ["movie_id"], "left")
    features = [
        F.coalesce("score", F.lit(scores.agg(F.avg("score")).first()[0] or 0.0))
    ]
    for key in USER_MOVIE_KEY:
        n_other_pairs = F.coalesce(f"{key}_pairs", F.lit(0)) - is_train.cast("int")
        n_other_completed = F.coalesce(f"{key}_finished", F.lit(0)) - F.coalesce(
            "early_outcome", F.lit(0)
        )
        rate = (n_other_completed + _PRIOR_PAIRS * global_rate) / (
            n_other_pairs + _PRIOR_PAIRS
        )
        features.append(F.log(rate / (1 - rate)))

    probability = fit_logistic_regression(
        enriched.filter(is_train), features, F.col("early_outcome")
    )
    return enriched.filter(~is_train).select(
        *USER_MOVIE_KEY, "finished", probability.alias("finish_chance")
    )


def churn_chances(
    events: DataFrame, today: date, period: timedelta = CHURN_PERIOD
) -> DataFrame:
    """Return the next period's churn label and probability for each user active in the period before ``today``.

    The model is trained on examples from one period earlier, whose labels are fully observed by ``today``.
    """
    idle_days = F.col("idle_days")
    active_days = F.col("active_days")
    visit_rate = active_days / (F.col("oldest_day") - idle_days + 7)
    features = [
        idle_days,
        F.log(active_days),
        F.log("n_events"),
        F.col("oldest_day"),
        # Expected number of visits missed since the user was last active, given their usual visit rate.
        F.log1p((idle_days - 1) * visit_rate),
    ]
    probability = fit_logistic_regression(
        _build_churn_examples(events, today - period, period),
        features,
        F.col("churned"),
    )
    return _build_churn_examples(events, today, period).select(
        "user_id", "churned", probability.alias("churn_chance")
    )


def _build_churn_examples(
    events: DataFrame, cutoff: date, period: timedelta
) -> DataFrame:
    """Aggregate user activity in the period before ``cutoff``, labelling users inactive in the next as churned."""
    activity = filter_user_activity(events).filter(
        happened_between(cutoff - period, cutoff + period)
    )
    days_ago = F.when(
        F.col("event_date") < cutoff, F.datediff(F.lit(cutoff), "event_date")
    )
    users = (
        activity.groupBy("user_id", event_date())
        .count()
        .groupBy("user_id")
        .agg(
            F.min(days_ago).alias("idle_days"),
            F.max(days_ago).alias("oldest_day"),
            F.count(days_ago).alias("active_days"),
            F.sum(F.when(days_ago.isNotNull(), F.col("count"))).alias("n_events"),
            (F.max("event_date") < cutoff).alias("churned"),
        )
    )
    return users.filter(F.col("active_days") > 0)
