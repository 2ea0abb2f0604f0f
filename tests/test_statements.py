"""Tests that every query expressible in SQL matches its reference statement."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, run_sql
from twinreel.queries import all_queries
from twinreel.statements import load_statement, list_statement_names

QUERIES = all_queries()


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def assert_query_matches_sql(spark, name: str, data_dir: str) -> int:
    original_conf = spark.conf.getAll
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, load_statement(name))
    assert spark.conf.getAll == original_conf
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty, name):
    if name in list_statement_names():
        assert_query_matches_sql(spark, name, empty)
    else:
        assert QUERIES[name](spark, empty).collect() == []
