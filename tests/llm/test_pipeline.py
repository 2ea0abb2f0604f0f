"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows
from twinreel.llm import rows as narrow_tables
from twinreel.storage.workspace import staged

CLEAN_DOCUMENTS = [
    (n, f"{generate_text(n, 40)}\n{generate_text(n + 500, 40)}")
    for n in range(5_000, 5_060)
]
INJECTED_DOCUMENTS = {
    "too few letters": (6_001, "12345 67890"),
    "foreign": (6_002, "これは日本語の文章です。" * 5),
    "has a shared line": (
        6_003,
        f"{generate_text(5_000, 40)}\n{generate_text(6_003, 40)}",
    ),
    "original": (6_004, generate_text(7, 900)),
    "near copy": (6_005, generate_text(7, 901)),
    "leaks": (6_006, f"{generate_text(6_006, 30)} {generate_text(9_999, 20)}"),
}


def table(spark, rows):
    lang = F.when(~F.col("doc_id").isin(4, 5, 6, 10, 6_002), "aa")
    metadata_columns = {
        "lang": lang,
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return documents(spark, rows).withColumns(metadata_columns)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    table(spark, [*CLEAN_DOCUMENTS, *INJECTED_DOCUMENTS.values()]).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(
        spark, [(1, generate_text(9_999, 20))], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_removes_injected_defects_and_keeps_clean_documents_despite_executor_loss(
    spark, corpus, library_pieces, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def stage_and_simulate_executor_loss(df, purpose):
        result = staged(df, purpose)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return result

    monkeypatch.setattr(narrow_tables, "staged", stage_and_simulate_executor_loss)
    expected = [
        *CLEAN_DOCUMENTS,
        (6_003, generate_text(6_003, 40)),
        INJECTED_DOCUMENTS["original"],
    ]
    result = corpus_pipeline.run(spark, corpus).select(
        "doc_id", "n_chars", "ids", "round_trip"
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        (doc_id, len(text), library_pieces.encode(text), True)
        for doc_id, text in expected
    )


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    [*zip(dict(corpus_pipeline.STAGES).values(), [68, 77, 72, 77, 77])],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, stage, n_kept):
    docs = with_clashing_columns(table(spark, [*CLEAN_DOCUMENTS, *EDGE_CASE_DOCUMENTS]))
    result = staged(stage(spark, docs, corpus), "stage")
    assert result.count() == n_kept
    assert stage is corpus_pipeline.encode_pieces or result.dtypes == docs.dtypes
    assert stage(spark, table(spark, []), corpus).collect() == []
