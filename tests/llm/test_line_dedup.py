"""Test line deduplication against a plain Python reference."""

from __future__ import annotations

import string

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    DocumentRow,
    ascii_lower,
    documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from twinreel.llm import line_dedup
from twinreel.llm.line_dedup import with_deduplicated_lines, drop_shared_lines

SHARED_LINE_DOCUMENTS = [
    (20, "All rights reserved\nown line of twenty\nAll rights reserved"),
    (21, " \tALL RIGHTS reserved\x0b\r\nshort one\n\nrepeated within\nrepeated within"),
    (22, "short one\nall rights reserved\nÉté à Paris, la\n\xa0all rights reserved"),
    (23, "été à Paris, la\nÉté à PARIS, la\n🎬🎬🎬🎬🎬\nten chars!"),
    (24, "all rights reserved"),
    (25, "🎬🎬🎬🎬🎬\nten chars!\n"),
]


def reference_line_dedup(
    rows: list[DocumentRow], min_documents: int = 2, keep_first: bool = True
) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(string.whitespace))

    doc_ids_by_line = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line.setdefault(normalize(line), set()).add(doc_id)

    def should_keep(line: str, doc_id: int | None) -> bool:
        ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 10
            or len(ids) < min_documents
            or (keep_first and doc_id == min(ids - {None}))
        )

    results = []
    for doc_id, lines in ((doc_id, (text or "").split("\n")) for doc_id, text in rows):
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


@pytest.mark.usefixtures("either_join")
def test_matches_reference_on_edge_cases_and_many_duplicate_lines(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *SHARED_LINE_DOCUMENTS,
        SHARED_LINE_DOCUMENTS[1],
        (26, "\n".join(f"ten chars!\n{n}" for n in range(100_000))),
    ]
    actual = with_deduplicated_lines(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(
        actual.select("doc_id", "kept_text", "n_lines", "n_dropped"),
        reference_line_dedup(rows),
    )


def test_higher_threshold_with_keep_first_disabled(spark):
    actual = with_deduplicated_lines(
        documents(spark, SHARED_LINE_DOCUMENTS), min_documents=3, keep_first=False
    ).drop("text")
    assert_same_rows(
        actual,
        reference_line_dedup(SHARED_LINE_DOCUMENTS, min_documents=3, keep_first=False),
    )


def test_drop_shared_lines_preserves_other_columns(spark):
    docs = with_clashing_columns(
        documents(spark, [*SHARED_LINE_DOCUMENTS, (None, None)])
    )
    deduplicated_df = drop_shared_lines(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (doc_id, text, "own", "own")
        for doc_id, text, _, _ in reference_line_dedup(
            [*SHARED_LINE_DOCUMENTS, (None, None)]
        )
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "kept_text", "others"), expected
    )


def test_plans_contain_no_python_udfs(spark, monkeypatch):
    plans, original_stored = [], line_dedup.stored
    monkeypatch.setattr(
        line_dedup,
        "stored",
        lambda *args: plans.append(get_physical_plan(args[0]))
        or original_stored(*args),
    )
    plans.append(
        get_physical_plan(drop_shared_lines(documents(spark, SHARED_LINE_DOCUMENTS)))
    )
    assert len(plans) == 4 and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_table(spark):
    assert with_deduplicated_lines(documents(spark, [])).collect() == []
