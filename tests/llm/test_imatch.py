"""Test I-Match lexicons and fingerprints against a plain Python reference."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from twinreel.llm.imatch import (
    build_idf_lexicon,
    fingerprint_similarity,
    with_fingerprint,
)

TEXTS = [generate_text(seed, 200) for seed in range(300)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_idf_lexicon(documents(spark, enumerate(TEXTS)))


def reference_idf_lexicon() -> dict[str, float]:
    doc_frequencies = Counter(term for text in TEXTS for term in set(text.split()))
    return {
        term: math.log(len(TEXTS) / n)
        for term, n in doc_frequencies.items()
        if 2 <= n <= len(TEXTS) / 10
    }


def compute_similarities(spark, lexicon, pairs) -> list[float]:
    df = with_fingerprint(create_df(spark, pairs, "text string, other string"), lexicon)
    df = with_fingerprint(df, lexicon, "other", "other_print")
    return [
        similarity
        for (similarity,) in df.select(
            fingerprint_similarity(F.col("fingerprint"), F.col("other_print"))
        ).collect()
    ]


def test_lexicon_contains_terms_within_idf_range(lexicon):
    def signed_hash(term: str) -> int:
        return int.from_bytes(
            xxhash.xxh64_digest(term.encode(), 42), "big", signed=True
        )

    assert_same_rows(
        lexicon,
        [(signed_hash(term), idf) for term, idf in reference_idf_lexicon().items()],
    )


def test_first_signatures_match_iff_lexicon_terms_match(spark, lexicon):
    idf_by_term = reference_idf_lexicon()
    words = TEXTS[0].split()
    variants = [" ".join(words[:i] + words[i + 1 :]) for i in range(len(words))]
    variants += [
        TEXTS[0].upper(),
        " ".join(reversed(words * 2)),
        f"{TEXTS[0]}, unheardof ka",
    ]
    rows = with_fingerprint(documents(spark, enumerate(variants)), lexicon).collect()
    pairs = {
        (
            frozenset(row.text.lower().replace(",", "").split())
            & frozenset(idf_by_term),
            row.fingerprint,
        )
        for row in rows
    }
    assert (
        1
        < len(pairs)
        == len({terms for terms, _ in pairs})
        == len({fingerprint.split(":")[0] for _, fingerprint in pairs})
    )


def test_similarity_decreases_as_more_words_change(spark, lexicon):
    def mean_similarity(n_changed: int) -> float:
        edited = [
            " ".join(a.split()[n_changed:] + b.split()[:n_changed])
            for a, b in zip(TEXTS, reversed(TEXTS))
        ]
        return sum(compute_similarities(spark, lexicon, zip(TEXTS, edited))) / len(
            TEXTS
        )

    unchanged, slightly_changed, half_changed, fully_changed = map(
        mean_similarity, (0, 2, 100, 200)
    )
    assert (
        unchanged == 1
        and slightly_changed > 0.7
        and 0.02 < half_changed < 0.3
        and fully_changed < 0.005
    )


def test_distinguishes_texts_without_lexicon_terms(spark, lexicon):
    assert compute_similarities(
        spark,
        lexicon,
        [("red fox", "blue whale"), ("red fox", "Fox, red!"), (None, "...")],
    ) == [0, 1, 1]


def test_broadcast_and_joined_lexicons_agree_on_edge_cases(spark, lexicon):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    broadcast_df, joined_df = (
        with_fingerprint(docs, lexicon, max_broadcast_terms=limit)
        for limit in (10**6, 0)
    )
    assert broadcast_df.columns == joined_df.columns == docs.columns
    assert "Exchange" not in get_physical_plan(broadcast_df)
    rows = collect_sorted_rows(
        broadcast_df.select("doc_id", "text", "fingerprint", "digest")
    )
    assert rows == collect_sorted_rows(
        joined_df.select("doc_id", "text", "fingerprint", "digest")
    )
    assert [row[:2] for row in rows] == collect_sorted_rows(EDGE_CASE_DOCUMENTS)
    assert {
        fingerprint for _, text, fingerprint, _ in rows if not (text or "").strip()
    } == {":" * 15}


def test_empty_table_yields_no_fingerprints(spark):
    docs = documents(spark, [])
    assert with_fingerprint(docs, build_idf_lexicon(docs)).collect() == []
