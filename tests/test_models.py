"""Model tests: holdout accuracy, prediction coverage, and absence of temporal leakage."""

from __future__ import annotations

import re
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tests import synthetic
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    publish_events,
    sql_to_pandas,
    spark_to_pandas,
)
from twinreel.functions.events import happened_before
from twinreel.models import queries as models
from twinreel.models import tastes
from twinreel.models.embeddings import embed_movies
from twinreel.models.online import OnlineRecommender
from twinreel.models.segments import segment_users
from twinreel.operators.viewing import count_watch_transitions
from twinreel.schemas import EVENT_SCHEMA, MOVIE_SCHEMA
from twinreel.sources.dataset import Dataset
from twinreel.streaming.events import read_events

TRAINING_PAIRS_SQL = """
    -- uses: watches
    SELECT DISTINCT user_id, movie_id FROM watches JOIN movies USING (movie_id) WHERE event_time < '2024-03-18'"""

# Model name -> (prediction column, valid range, reference SQL for the remaining columns).
PREDICTION_CASES = {
    "predict_ratings": (
        "predicted_rating",
        (1, 10),
        """
        -- uses: latest_ratings
        WITH early AS (SELECT * FROM latest_ratings WHERE event_time < '2024-03-18')
        SELECT user_id, movie_id, rating,
               user_id NOT IN (SELECT user_id FROM early) OR movie_id NOT IN (SELECT movie_id FROM early)
        FROM latest_ratings WHERE event_time >= '2024-03-18'""",
    ),
    "learned_payload_fill": (
        "predicted_payload",
        (1, 100),
        """
        -- uses: history
        SELECT user_id, movie_id, event_type, event_time, event_payload FROM history
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_time IS NOT NULL
          AND event_type IN ('watch', 'rate')
          AND (event_payload IS NULL
               OR event_time >= '2024-03-18' AND event_payload BETWEEN 1 AND if(event_type = 'rate', 10, 100))""",
    ),
    "stream_score_ratings": (
        "predicted_rating",
        (1, 10),
        """
        -- uses: kept_topic_events
        SELECT partition_id, msg_offset, user_id, movie_id, event_payload FROM kept_topic_events
        WHERE event_type = 'rate' AND event_payload BETWEEN 1 AND 10""",
    ),
    "predict_completion": (
        "finish_chance",
        (0, 1),
        """
        -- uses: valid_events
        SELECT user_id, movie_id, max(event_payload) >= 90 FROM valid_events
        WHERE event_type = 'watch' AND event_time IS NOT NULL GROUP BY ALL HAVING min(event_time) >= '2024-03-18'""",
    ),
    "predict_churn": (
        "churn_chance",
        (0, 1),
        """
        -- uses: activity
        SELECT user_id, max(event_time) < '2024-03-04' FROM activity
        WHERE event_time >= '2024-02-05' AND event_time < '2024-04-01'
        GROUP BY ALL HAVING min(event_time) < '2024-03-04'""",
    ),
    "forecast_movie_demand": (
        "forecast_watches",
        (0, 1e6),
        """
        -- uses: watches
        SELECT movie_id, day, count(*) FILTER (event_time::DATE = day)
        FROM (SELECT *, DATE '2024-03-25' + unnest(range(7))::INT AS day FROM watches JOIN movies USING (movie_id))
        GROUP BY ALL HAVING count(*) FILTER (event_time >= '2024-01-01' AND event_time < '2024-03-25') >= 84""",
    ),
}


@pytest.fixture(scope="module")
def result_of(spark):
    """Return a function that runs a model on a dataset and caches the result."""
    cache = {}

    def get_result(name, data_dir):
        if (name, data_dir) not in cache:
            cache[name, data_dir] = getattr(models, name)(spark, data_dir).toArrow()
        return cache[name, data_dir]

    return get_result


def rmse_ratio(actual, predicted, baseline):
    return np.sqrt(
        ((actual - predicted) ** 2).mean() / ((actual - baseline) ** 2).mean()
    )


def roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def training_mean(data_dir, event_type, cutoff):
    predicate = f"event_type = '{event_type}' AND event_time < '{cutoff}'"
    mean_sql = f"-- uses: valid_events\nSELECT avg(event_payload) FROM valid_events WHERE {predicate}"
    return sql_to_pandas(data_dir, mean_sql).iat[0, 0]


@pytest.mark.parametrize("data", ["recorded", "hostile"])
@pytest.mark.parametrize("name", PREDICTION_CASES)
def test_every_expected_row_has_a_prediction_in_range(request, result_of, name, data):
    data = request.getfixturevalue(data)
    column, bounds, expected_sql = PREDICTION_CASES[name]
    assert_same_rows(
        result_of(name, data).drop_columns(column), run_sql(data, expected_sql)
    )
    assert len(result_of(name, data)) > 0
    assert result_of(name, data)[column].to_pandas().between(*bounds).all()


@pytest.mark.parametrize(
    ("name", "keys", "split"),
    [
        ("predict_ratings", ["user_id", "movie_id"], datetime(2024, 3, 18)),
        (
            "learned_payload_fill",
            ["user_id", "movie_id", "event_type"],
            datetime(2024, 3, 18),
        ),
        ("predict_completion", ["user_id", "movie_id"], datetime(2024, 3, 18)),
        ("stream_score_ratings", ["partition_id", "msg_offset"], datetime(2024, 3, 25)),
    ],
)
def test_holdout_payloads_do_not_leak_into_predictions(
    result_of, hostile, tmp_path, name, keys, split
):
    def invert_holdout_payload(user, movie, event_type, payload, time):
        max_payload = {"watch": 100, "rate": 10}.get(event_type, 0)
        should_invert = (
            time and time >= split and payload and 1 <= payload <= max_payload
        )
        return (
            user,
            movie,
            event_type,
            max_payload + 1 - payload if should_invert else payload,
            time,
        )

    tables = synthetic.generate_adversarial_tables()
    tables["interactions"] = [
        invert_holdout_payload(*event) for event in tables["interactions"]
    ]
    columns = [*keys, PREDICTION_CASES[name][0]]
    perturbed = result_of(name, synthetic.write_dataset(tmp_path, **tables))
    assert_same_rows(
        perturbed.select(columns),
        result_of(name, hostile).select(columns),
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    ("name", "columns", "split"),
    [
        ("predict_churn", ["user_id", "churn_chance"], datetime(2024, 3, 4)),
        (
            "forecast_movie_demand",
            ["movie_id", "event_date", "forecast_watches"],
            datetime(2024, 3, 25),
        ),
        (
            "recommend_from_watches",
            ["user_id", "place", "movie_id", "score"],
            datetime(2024, 3, 18),
        ),
    ],
)
def test_removing_holdout_events_does_not_change_predictions(
    result_of, hostile, tmp_path, name, columns, split
):
    tables = synthetic.generate_adversarial_tables()
    tables["interactions"] = [
        event for event in tables["interactions"] if event[4] and event[4] < split
    ]
    truncated = result_of(name, synthetic.write_dataset(tmp_path, **tables))
    assert_same_rows(
        truncated.select(columns), result_of(name, hostile).select(columns)
    )


def test_rating_predictions_beat_mean_baseline(result_of, recorded):
    baseline = training_mean(recorded, "rate", "2024-03-18")
    for name in ("predict_ratings", "stream_score_ratings"):
        predictions = result_of(name, recorded).to_pandas()
        assert (
            rmse_ratio(predictions.rating, predictions.predicted_rating, baseline)
            <= 0.88
        )
        assert (
            predictions.groupby(["user_id", "movie_id"]).predicted_rating.nunique() == 1
        ).all()


@pytest.mark.parametrize(
    ("event_type", "highest", "ratio"), [("rate", 10, 0.85), ("watch", 100, 0.98)]
)
def test_learned_imputation_beats_event_type_mean(
    result_of, recorded, event_type, highest, ratio
):
    predictions = (
        result_of("learned_payload_fill", recorded)
        .to_pandas()
        .query("event_type == @event_type")
    )
    assert predictions.predicted_payload.max() <= highest
    baseline = training_mean(recorded, event_type, "2024-03-18")
    assert (
        rmse_ratio(predictions.event_payload, predictions.predicted_payload, baseline)
        <= ratio
    )


def test_completion_model_meets_auc_and_calibration_thresholds(result_of, recorded):
    predictions = result_of("predict_completion", recorded).to_pandas()
    assert roc_auc(predictions.finished, predictions.finish_chance) >= 0.68
    assert abs(predictions.finish_chance.mean() - predictions.finished.mean()) <= 0.06


def test_churn_model_meets_auc_threshold(result_of, recorded):
    predictions = result_of("predict_churn", recorded).to_pandas()
    assert roc_auc(predictions.churned, predictions.churn_chance) >= 0.8


def test_forecast_beats_seasonal_naive_baseline(result_of, recorded):
    last_week_sql = """
        -- uses: watches
        SELECT movie_id, event_time::DATE + 7 AS event_date, count(*) AS last_week FROM watches GROUP BY ALL"""
    forecasts = (
        result_of("forecast_movie_demand", recorded)
        .to_pandas()
        .merge(sql_to_pandas(recorded, last_week_sql), how="left")
    )
    errors = (
        forecasts[["forecast_watches", "last_week"]]
        .fillna(0)
        .sub(forecasts.n_watches, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_watches <= 0.85 * errors.last_week


@pytest.mark.parametrize("data", ["recorded", "hostile"])
def test_every_user_gets_ranked_top_k_unseen_movies(request, result_of, data):
    data = request.getfixturevalue(data)
    train_pairs = sql_to_pandas(data, TRAINING_PAIRS_SQL)
    recs = result_of("recommend_from_watches", data).to_pandas().sort_values("place")
    assert set(recs.user_id) <= set(train_pairs.user_id)
    for user, seen in train_pairs.groupby("user_id").movie_id:
        user_recs = recs[recs.user_id == user]
        candidates = set(train_pairs.movie_id) - set(seen)
        assert list(user_recs.place) == list(range(1, min(10, len(candidates)) + 1))
        assert (
            user_recs.movie_id.is_unique
            and set(user_recs.movie_id) <= candidates
            and user_recs.score.is_monotonic_decreasing
        )


def test_recommendations_beat_popularity_baseline(spark, result_of, recorded):
    holdout_sql = "-- uses: watches\nSELECT DISTINCT user_id, movie_id FROM watches WHERE event_time >= '2024-03-18'"
    hits = len(
        result_of("recommend_from_watches", recorded)
        .to_pandas()
        .merge(sql_to_pandas(recorded, holdout_sql))
    )
    assert (
        hits
        >= 1.5
        * spark_to_pandas(models.popularity_backtest(spark, recorded)).n_hits.sum()
    )


def test_segments_are_compact(result_of, recorded):
    features_sql = """
        -- uses: valid_events
        SELECT user_id, count(*), avg(event_payload) FILTER (event_type = 'watch'),
               avg(event_payload) FILTER (event_type = 'rate')
        FROM valid_events GROUP BY user_id HAVING count(DISTINCT event_type) = 2"""
    assert_same_rows(
        result_of("user_segments", recorded).drop_columns("segment"),
        run_sql(recorded, features_sql),
    )
    users = result_of("user_segments", recorded).to_pandas()
    features = np.c_[np.log(users.n_events), users.avg_percent, users.avg_rating]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users.segment) == set(range(5))
    distances = (
        (
            features[:, None]
            - pd.DataFrame(features).groupby(users.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.97
    assert (
        distances[np.arange(len(users)), users.segment].sum()
        <= 0.5 * (features**2).sum()
    )


def test_identical_users_share_a_segment(spark):
    events = [
        (user, 1, event_type, 7.3, None)
        for user in range(30)
        for event_type in ("watch", "rate")
    ]
    assert (
        segment_users(create_df(spark, events, EVENT_SCHEMA))
        .select("segment")
        .distinct()
        .count()
        == 1
    )


def test_every_watched_movie_has_an_embedding(spark):
    events = [(1, movie, "watch", 50, datetime(2024, 1, movie)) for movie in (1, 2, 3)]
    events += [
        (2, 4, "watch", 50, datetime(2024, 1, 1)),
        (1, 5, "watch", 50, None),
        (1, 6, "rate", 5, None),
    ]
    movies = spark_to_pandas(
        embed_movies(create_df(spark, events, EVENT_SCHEMA)).orderBy("movie_id")
    )
    assert list(zip(movies.n_steps, movies.is_fallback)) == [
        (1, False),
        (2, False),
        (1, False),
        (0, True),
        (0, True),
    ]
    np.testing.assert_allclose(
        np.linalg.norm(np.stack(movies.embedding), axis=1), 1, rtol=1e-5
    )


def test_embeddings_beat_popularity_baseline_on_holdout_transitions(spark, recorded):
    history = Dataset(spark, recorded).history()
    is_train = happened_before(date(2024, 3, 18))
    movies = spark_to_pandas(embed_movies(history.where(is_train))).set_index(
        "movie_id", verify_integrity=True
    )
    np.testing.assert_allclose(
        np.linalg.norm(np.stack(movies.embedding), axis=1), 1, rtol=1e-5
    )

    transitions = spark_to_pandas(
        count_watch_transitions(history.where(~is_train)).orderBy(
            "movie_id", "next_movie_id"
        )
    )
    transitions = transitions[
        transitions.movie_id.isin(movies.index)
        & transitions.next_movie_id.isin(movies.index)
    ]
    src_vectors, dst_vectors = (
        np.stack(movies.embedding[transitions[column]])
        for column in ("movie_id", "next_movie_id")
    )
    similarity = np.r_[
        (src_vectors * dst_vectors).sum(axis=1),
        (src_vectors * np.random.default_rng(0).permutation(dst_vectors)).sum(axis=1),
    ]
    is_transition = np.arange(len(similarity)) < len(transitions)
    src_popularity, dst_popularity = (
        np.log1p(movies.n_steps[transitions[column]].to_numpy())
        for column in ("movie_id", "next_movie_id")
    )
    popularities = (
        np.tile(src_popularity, 2),
        np.r_[dst_popularity, np.random.default_rng(0).permutation(dst_popularity)],
    )
    baseline_aucs = [
        roc_auc(is_transition, pd.Series(score))
        for score in (np.add(*popularities), -abs(np.subtract(*popularities)))
    ]
    assert roc_auc(is_transition, pd.Series(similarity)) >= max(
        0.62, max(baseline_aucs) + 0.1
    )


def test_online_recommendations_update_on_new_events_and_retraining(
    spark, tmp_path, topic, options
):
    def make_watch_events(users, *movies):
        return [(user, movie, "watch", 50, None) for user in users for movie in movies]

    def stream_and_get_top_rec(*events):
        publish_events(topic, *events)
        recommender.start(read_events(topic, options), options).awaitTermination()
        return collect_sorted_rows(
            recommender.read()
            .where("user_id = 99 AND place = 1")
            .select("movie_id", "model_no")
        )

    movies = create_df(
        spark, [(movie, None, None, None, None) for movie in range(1, 7)], MOVIE_SCHEMA
    )
    recommender = OnlineRecommender(spark, str(tmp_path / "online"), movies)
    history = make_watch_events(range(3), 1, 2) + make_watch_events(range(10, 19), 3)
    recommender.train(create_df(spark, history, EVENT_SCHEMA))
    assert stream_and_get_top_rec(*make_watch_events([99], 1, 777)) == [(2, 1)]
    assert stream_and_get_top_rec(
        *make_watch_events([99], 2), *make_watch_events(range(20, 24), 5, 6)
    ) == [(3, 1)]
    recommender.train(
        create_df(spark, history + make_watch_events([99, 50], 3), EVENT_SCHEMA)
    )
    assert_same_rows(
        recommender.read().where("user_id = 99").select("movie_id", "model_no"),
        [(5, 2), (6, 2)],
    )
    assert stream_and_get_top_rec(*make_watch_events([99], 5, 5)) == [(6, 2)]
    assert stream_and_get_top_rec(*make_watch_events([99], 3, 6)) == []
    assert (
        recommender.seen.read().count()
        == recommender.seen.read().distinct().count()
        == 6 + 9 + 8 + 1 + 5
    )


def test_micro_batch_reads_only_the_buckets_of_its_users(
    spark, tmp_path, topic, options
):
    movies = create_df(
        spark, [(movie, None, None, None, None) for movie in range(5)], MOVIE_SCHEMA
    )
    recommender = OnlineRecommender(spark, str(tmp_path / "online"), movies)
    recommender.train(
        create_df(
            spark,
            [(user, user % 5, "watch", 50, None) for user in range(100)],
            EVENT_SCHEMA,
        )
    )
    user_bucket = recommender.seen.read().where("user_id = 0").first().bucket
    other_files = [
        file
        for file in tmp_path.glob("online/seen/*/*/*.parquet")
        if file.parent.name != f"bucket={user_bucket}"
    ]
    for file in other_files:
        # Deliberately corrupt the file so that the stream fails if it is read.
        file.write_bytes(b"not parquet")
    publish_events(topic, (0, 1, "watch", 50, None))
    recommender.start(read_events(topic, options), options).awaitTermination()
    assert other_files and collect_sorted_rows(
        recommender.read().where("user_id = 0").select("movie_id")
    ) == [(2,), (3,), (4,)]


def test_every_viewer_gets_unseen_recommendations_from_latest_model(
    result_of, recorded
):
    watched_sql = """
        -- uses: watches, kept_topic_events
        SELECT user_id, movie_id
        FROM (FROM watches UNION ALL BY NAME FROM kept_topic_events) JOIN movies USING (movie_id)
        WHERE event_type = 'watch'"""
    recs = result_of("stream_online_recommender", recorded).to_pandas()
    seen = sql_to_pandas(recorded, watched_sql)
    assert recs.merge(seen).empty
    assert recs.groupby("user_id").size().to_dict() == dict.fromkeys(seen.user_id, 10)
    assert set(recs.model_no) == {2}


def test_latent_factors_recover_low_rank_matrix_using_partial_aggregation(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    plans = []
    original_checkpointed = tastes.checkpointed
    monkeypatch.setattr(
        tastes,
        "checkpointed",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpointed(df),
    )
    residuals = rng.normal(size=(300, 2)) @ rng.normal(size=(2, 3))
    rows = [(user, movie, value) for (user, movie), value in np.ndenumerate(residuals)]
    user_factors, movie_factors = tastes.fit_latent_factors(
        create_df(spark, rows, "user_id long, movie_id long, residual double"), 2, 1e-6
    )
    user_factors, movie_factors = (
        np.stack(spark_to_pandas(df.orderBy(df.columns[0])).factors)
        for df in (user_factors, movie_factors)
    )
    np.testing.assert_allclose(user_factors @ movie_factors.T, residuals, atol=1e-3)
    assert re.search(
        r"Exchange hashpartitioning\(movie_id.*\n.*keys=\[movie_id\S*, functions=\[partial_sum",
        plans[-1],
    )


def test_latent_factors_converge_to_optimal_loss(spark):
    residuals = np.random.default_rng(1).normal(size=(40, 12))
    rows = [(user, movie, value) for (user, movie), value in np.ndenumerate(residuals)]
    factor_dfs = tastes.fit_latent_factors(
        create_df(spark, rows, "user_id long, movie_id long, residual double"),
        2,
        0.1,
        2e-4,
    )
    user_factors, movie_factors = (
        np.stack(spark_to_pandas(df.orderBy(df.columns[0])).factors)
        for df in factor_dfs
    )
    loss = ((residuals - user_factors @ movie_factors.T) ** 2).sum() + 0.1 * (
        12 * (user_factors**2).sum() + 40 * (movie_factors**2).sum()
    )
    # For a fully observed matrix, the optimal solution soft-thresholds the leading singular values.
    loss_reduction = (
        (np.linalg.svd(residuals, compute_uv=False)[:2] - 0.1 * np.sqrt(residuals.size))
        ** 2
    ).sum()
    assert loss == pytest.approx((residuals**2).sum() - loss_reduction, rel=0.005)
