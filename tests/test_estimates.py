"""Tests comparing approximate and iterative queries with exact results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    sql_to_pandas,
    spark_to_pandas,
)
from twinreel.models import queries as models
from twinreel.plans import quality
from twinreel.plans import queries as plans
from twinreel.streaming import queries as streaming


@pytest.fixture(params=["recorded", "hostile"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates, exact):
    error = (estimates - exact).abs()
    assert (error <= np.maximum(0.05 * exact, 2)).mean() >= 0.95
    assert (error <= np.maximum(0.15 * exact, 4)).all()


def join_with_exact(result_df, exact_pdf, join_keys):
    joined_pdf = spark_to_pandas(result_df).merge(
        exact_pdf, on=join_keys, how="outer", indicator=True, validate="one_to_one"
    )
    assert (joined_pdf["_merge"] == "both").all()
    return joined_pdf


def test_approx_movie_reach_is_within_tolerance(spark, data):
    exact_sql = """
        -- uses: watches
        SELECT movie_id, date_trunc('month', event_time)::DATE AS event_month,
               count(*) AS n_watches, count(DISTINCT user_id) AS viewers
        FROM watches WHERE event_time IS NOT NULL GROUP BY movie_id, ROLLUP (event_month)"""
    join_keys = ["movie_id", "event_month", "n_watches"]
    joined_pdf = join_with_exact(
        plans.approx_movie_reach(spark, data), sql_to_pandas(data, exact_sql), join_keys
    )
    assert_close_counts(joined_pdf.approx_viewers, joined_pdf.viewers)


def test_stream_approx_audience_is_within_tolerance(spark, data):
    exact_sql = """
        -- uses: kept_topic_events
        SELECT event_time::DATE AS event_date, event_type, count(*) AS n_events,
               count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
        FROM kept_topic_events WHERE event_time IS NOT NULL AND event_type IN ('watch', 'rate') GROUP BY ALL"""
    join_keys = ["event_date", "event_type", "n_events"]
    joined_pdf = join_with_exact(
        streaming.stream_approx_audience(spark, data),
        sql_to_pandas(data, exact_sql),
        join_keys,
    )
    assert_close_counts(joined_pdf.approx_users, joined_pdf.users)
    assert_close_counts(joined_pdf.approx_movies, joined_pdf.movies)


def test_approx_lag_quantiles_are_within_rank_tolerance(spark, data):
    exact_sql = """
        -- uses: topic_events
        SELECT arrived_at::DATE AS arrival_date, count(*) AS n_messages,
               list_sort(list(date_diff('microsecond', event_time, arrived_at) / 1e6)) AS lags
        FROM topic_events WHERE event_time IS NOT NULL GROUP BY ALL"""
    joined_pdf = join_with_exact(
        plans.approx_lag_quantiles(spark, data),
        sql_to_pandas(data, exact_sql),
        ["arrival_date", "n_messages"],
    )
    for row in joined_pdf.itertuples():
        assert row.p50_lag <= row.p95_lag <= row.p99_lag <= row.max_lag == row.lags[-1]
        for quantile, lag in (
            (0.5, row.p50_lag),
            (0.95, row.p95_lag),
            (0.99, row.p99_lag),
        ):
            ranks = np.flatnonzero(row.lags == lag) + 1
            assert (
                np.abs(ranks - quantile * row.n_messages).min()
                <= 0.002 * row.n_messages + 1
            )


def test_approx_hot_keys_are_within_tolerance(spark, data):
    result_pdf = spark_to_pandas(plans.approx_hot_keys(spark, data))
    for kind in ("user", "movie"):
        ids = sql_to_pandas(
            data, f"SELECT {kind}_id AS id FROM interactions WHERE id IS NOT NULL"
        ).id
        counts = ids.value_counts()
        hot_keys_pdf = result_pdf[result_pdf.id_kind == kind].set_index(
            "id_value", verify_integrity=True
        )
        assert set(counts.index[counts >= 0.002 * len(ids)]) <= set(hot_keys_pdf.index)
        assert (counts[hot_keys_pdf.index] >= 0.001 * len(ids)).all()
        assert (
            (hot_keys_pdf.approx_events - counts[hot_keys_pdf.index]).abs()
            <= 0.001 * len(ids)
        ).all()
        assert set(hot_keys_pdf.n_total) == {len(ids)}


def test_partition_sketches_are_merged_in_parallel(spark):
    ids_df = spark.range(0, 90_000, numPartitions=24)
    events_df = ids_df.selectExpr(
        "if(id % 3 = 0, -7, id) AS user_id", "nullif(id % 4, 0) AS movie_id"
    )
    hot_keys_df = quality.find_hot_keys(events_df)
    plan = get_physical_plan(quality.find_hot_keys(events_df))
    assert (
        "SinglePartition" not in plan
        and plan.count("Range (") == 1
        and plan.count("Exchange") == 2
    )
    expected = [
        ("user", -7, 30_000, 90_000),
        *[("movie", movie_id, 22_500, 67_500) for movie_id in (1, 2, 3)],
    ]
    assert_same_rows(
        hot_keys_df.withColumn("approx_events", F.round("approx_events", -2)), expected
    )


def test_approx_similar_users_match_exact_jaccard_pairs(spark, data):
    exact_sql = """
        -- uses: viewers
        WITH sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM viewers QUALIFY n >= 10)
        SELECT a.user_id, b.user_id AS other, count(*) AS n_common, count(*) / (a.n + b.n - count(*)) AS similarity
        FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
        GROUP BY a.user_id, b.user_id, a.n, b.n HAVING similarity >= 0.5"""
    expected = set(sql_to_pandas(data, exact_sql).itertuples(index=False, name=None))
    assert expected and collect_sorted_rows(
        plans.approx_similar_users(spark, data)
    ) == collect_sorted_rows(expected)


def test_pagerank_matches_power_iteration(spark, data):
    ranks_pdf = spark_to_pandas(plans.movie_pagerank(spark, data)).set_index(
        "movie_id", verify_integrity=True
    )
    transitions_pdf = sql_to_pandas(
        data, "-- uses: watch_steps\nSELECT * FROM watch_steps"
    )
    watches_pdf = sql_to_pandas(
        data,
        "-- uses: watches\nSELECT movie_id FROM watches WHERE event_time IS NOT NULL",
    )
    assert set(ranks_pdf.index) == set(watches_pdf.movie_id)

    source_idx = ranks_pdf.index.get_indexer(transitions_pdf.movie_id)
    target_idx = ranks_pdf.index.get_indexer(transitions_pdf.next_movie_id)
    out_weights, in_weights = (
        np.bincount(node_idx, transitions_pdf.n_steps, len(ranks_pdf))
        for node_idx in (source_idx, target_idx)
    )
    scores = np.full(len(ranks_pdf), 1 / len(ranks_pdf))
    for _ in range(300):
        scores = np.bincount(
            target_idx,
            0.85
            * scores[source_idx]
            * transitions_pdf.n_steps
            / out_weights[source_idx],
            len(ranks_pdf),
        )
        scores += (1 - scores.sum()) / len(ranks_pdf)
    np.testing.assert_allclose(
        ranks_pdf[["pagerank", "steps_in", "steps_out"]].T,
        [scores, in_weights, out_weights],
        rtol=1e-7,
    )


def test_rating_biases_match_ridge_regression_solution(spark, data):
    ratings_pdf = sql_to_pandas(
        data, "-- uses: latest_ratings\nSELECT * FROM latest_ratings"
    )
    (user_idx, user_ids), (movie_idx, movie_ids) = pd.factorize(
        ratings_pdf.user_id
    ), pd.factorize(ratings_pdf.movie_id)
    bias_idx = np.concatenate([user_idx, movie_idx + len(user_ids)])
    counts = np.bincount(bias_idx)
    sums = np.bincount(bias_idx, np.tile(ratings_pdf.rating, 2))
    normal_equations = np.diag(counts + 5.0)
    normal_equations[bias_idx, np.roll(bias_idx, len(ratings_pdf))] = 1
    adjusted_means = ratings_pdf.rating.mean() + np.linalg.solve(
        normal_equations, sums - counts * ratings_pdf.rating.mean()
    )
    kinds = ["user"] * len(user_ids) + ["movie"] * len(movie_ids)
    expected = zip(
        kinds,
        [*user_ids, *movie_ids],
        counts.tolist(),
        (sums / counts).tolist(),
        adjusted_means.tolist(),
    )
    assert_same_rows(models.rating_biases(spark, data), expected, tolerance=1e-8)
