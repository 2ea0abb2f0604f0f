"""Tests that spectral vectors match a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import create_df
from twinreel.operators.spectral import spectral_vectors
from twinreel.session import settings

EDGE_SCHEMA = "source bigint, target bigint, weight double"


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_matches_dense_eigendecomposition_for_communities_with_hub(
    spark, broadcast_limit
):
    community = np.arange(60) % 3
    weights = (
        np.triu(
            np.random.default_rng(0).poisson(
                np.where(community[:, None] == community, 2.0, 0.1)
            ),
            1,
        )
        * 1.0
    )
    weights[0, 1:] += 10
    weights += weights.T
    edges = create_df(
        spark,
        [
            (*endpoints, weight)
            for endpoints, weight in np.ndenumerate(weights)
            if weight
        ],
        EDGE_SCHEMA,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = np.array(
            [row.vector for row in spectral_vectors(edges, 3).orderBy("node").collect()]
        )

    degrees = weights.sum(axis=1) + weights.sum(axis=1).mean()
    expected = np.linalg.eigh(weights / np.sqrt(np.outer(degrees, degrees)))[1][:, -3:]
    np.testing.assert_allclose(actual @ actual.T, expected @ expected.T, atol=1e-4)


def test_handles_fewer_nodes_than_dimensions(spark):
    edges = create_df(spark, [(1, 2, 1.0), (2, 1, 1.0)], EDGE_SCHEMA)
    actual = np.array([row.vector for row in spectral_vectors(edges, 4).collect()])
    np.testing.assert_allclose(actual.T @ actual, np.diag([1, 1, 0, 0]), atol=1e-6)
