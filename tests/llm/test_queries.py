"""Test the corpus queries against their reference SQL and on an empty corpus."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows
from twinreel.llm import queries, statements

REFERENCE_SQL = {
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP,
    queries.deduplicated_lines: statements.DEDUPLICATED_LINES,
    queries.archived_pages: statements.ARCHIVED_PAGES,
}
QUERIES_WITHOUT_SQL = [
    queries.near_duplicate_groups,
    queries.predicted_languages,
    queries.packed_token_ids,
    queries.found_secrets,
    queries.toxicity_scores,
    queries.piece_round_trip,
]


@pytest.fixture(scope="module")
def empty_corpus(recorded, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "benchmark", "pages", "labels"):
        pq.write_table(
            pq.read_table(f"{recorded}/{name}.parquet")[:0], folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, recorded, query):
    original_conf = spark.conf.getAll
    actual = query(spark, recorded).toArrow()
    expected = run_corpus_sql(recorded, REFERENCE_SQL[query])
    assert spark.conf.getAll == original_conf
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query", [*REFERENCE_SQL, *QUERIES_WITHOUT_SQL])
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
