"""Test that winnowing finds exactly the same matches as a brute-force n-gram comparison."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    DocumentRow,
    ascii_lower,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df
from twinreel.llm import decontamination
from twinreel.llm.decontamination import detect_contamination, drop_contaminated

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(
    rows: list[DocumentRow], items: list[DocumentRow], width: int = 13
) -> list[tuple]:
    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - width + 1, bool(words))):
            ngram_index.setdefault(words[start : start + width], set()).add(item_id)
    results = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        runs = [
            list(run)
            for is_match, run in itertools.groupby(
                range(len(words)), matched_positions.__contains__
            )
            if is_match
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                spans,
                sorted(matched_ids - {None}),
                20 * len(matched_positions) >= len(words) > 0,
            )
        )
    return results


@pytest.mark.parametrize(
    ("alphabet", "shortest", "width"),
    [("ab", 9, 13), ("abcdefgh", 1, 13), ("abc", 3, 6)],
)
def test_matches_brute_force_on_random_texts_with_ties_and_overlaps(
    spark, alphabet, shortest, width
):
    rng = random.Random(width)
    items = [(n, " ".join(rng.choices(alphabet, k=n))) for n in range(shortest, 40)]
    rows = [
        (n, " ".join(rng.choices(alphabet, k=rng.randint(0, 80)))) for n in range(100)
    ]
    rows += [
        (100 + n, f"{rows[n][1]} {text[2 * rng.randint(0, 3) :]} {rows[-n][1]}")
        for n, text in items
    ]
    actual = detect_contamination(
        documents(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA), width
    )
    assert_same_rows(actual, brute_force_contamination(rows, items, width))


@pytest.mark.usefixtures("either_join")
def test_matches_brute_force_on_edge_cases(spark):
    items = [
        (1, generate_text(1, 20).upper()),
        (1, generate_text(1, 20)),
        (None, generate_text(3, 13)),
        (2, None),
        (3, "?"),
        (4, "two, words"),
    ]
    items += [(5, generate_text(4_009, 100)), (6, "école"), (7, "İ ß")]
    docs, benchmark = map(
        with_clashing_columns,
        (
            documents(spark, EDGE_CASE_DOCUMENTS),
            create_df(spark, items, BENCHMARK_SCHEMA),
        ),
    )
    assert_same_rows(
        detect_contamination(docs, benchmark),
        brute_force_contamination(EDGE_CASE_DOCUMENTS, items),
    )


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_WORDS", 1)
    items = [(n, generate_text(n, 60)) for n in range(30)]
    rows = [(n, generate_text(n, 25)) for n in range(20, 60)]
    actual = detect_contamination(
        documents(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert_same_rows(actual, brute_force_contamination(rows, items))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = generate_text(1, 13)
    rows = [
        (1, passage + " z" * 247),
        (1, passage + " z" * 248),
        (None, passage),
        (None, generate_text(1, 12)),
        (2, None),
    ]
    docs = with_clashing_columns(documents(spark, rows * 2))
    clean_df = drop_contaminated(
        docs, create_df(spark, [(1, passage)], BENCHMARK_SCHEMA)
    )
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), [rows[1], rows[3], rows[4]] * 2)


def test_empty_tables(spark):
    assert (
        detect_contamination(
            documents(spark, []), create_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert_same_rows(
        detect_contamination(
            documents(spark, [(1, "a")]), create_df(spark, [], BENCHMARK_SCHEMA)
        ),
        [(1, 1, 0, [], [], False)],
    )
