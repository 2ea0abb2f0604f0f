"""Test Kneser-Ney models against the standard recursive formula, and language identification on held-out texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from twinreel.llm import kneser_ney, queries
from twinreel.llm.arrays import hash_rows
from twinreel.llm.language import drop_rejected, train_identifier, with_language

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ka lo mi nu pe ra so tu vi ze",
    "bb": "ein sch ung ver keit ö ß",
    "cc": "ка ло ми ну пе",
}


def ngrams(text: str, order: int) -> list[str]:
    padded = " " * (order - 1) + "".join(
        f"{word} " for word in regex.findall(r"[\pL\pM]+", text.lower())
    )
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_cross_entropy(training_text: str, text: str, order: int) -> float:
    counts = {order: Counter(ngrams(training_text, order))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(gram[1:] for gram in counts[length + 1])

    def probability(gram: str) -> float:
        if not gram:
            return 2**-16
        n1, n2 = (list(counts[len(gram)].values()).count(n) + 1 for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count
            for other, count in counts[len(gram)].items()
            if other[:-1] == gram[:-1]
        ]
        if not context_counts:
            return probability(gram[1:])
        discounted_count = max(counts[len(gram)][gram] - discount, 0)
        return (
            discounted_count + discount * len(context_counts) * probability(gram[1:])
        ) / sum(context_counts)

    return np.mean([-math.log2(probability(gram)) for gram in ngrams(text, order)])


def train_model(
    spark, training_text: str, order: int, max_ngrams: int
) -> kneser_ney.CharacterModel:
    counts = [
        (0, gram, count)
        for gram, count in Counter(ngrams(training_text, order)).items()
    ]
    return kneser_ney.fit_models(
        create_df(spark, counts, "model int, gram string, count bigint"),
        1,
        order,
        max_ngrams,
    )[0]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_text(seed, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(100, 180)
    ]
    rows += [(None, "qqq xxx"), ("dd", None), ("ee", "123"), ("aa", ""), rows[0]]
    return train_identifier(
        with_clashing_columns(create_df(spark, rows, LABELLED_SCHEMA))
    )


def test_ngram_counts_are_independent_of_batch_size(monkeypatch):
    monkeypatch.setattr(kneser_ney, "_GRAMS_AT_ONCE", 7)
    texts = ["Hello, wörld!", "", "12", None, "a", "𐐀𐐨 e\u0301 " + generate_text(1, 30)]
    actual = Counter()
    for grams, counts in kneser_ney.count_ngrams(pa.array(texts), 4):
        actual.update(dict(zip(grams.to_pylist(), counts)))
    assert actual == Counter(gram for text in texts for gram in ngrams(text or "", 4))


@pytest.mark.parametrize("order", [2, 4])
def test_cross_entropy_matches_reference(spark, order):
    training_text = generate_text(1, 150)
    texts = [generate_text(2, 20), "Kalo, MI! quux", "日本"]
    actual = kneser_ney.compute_cross_entropies(
        [train_model(spark, training_text, order, 10**6)], pa.array(texts)
    )
    assert actual.ravel() == pytest.approx(
        [reference_cross_entropy(training_text, text, order) for text in texts]
    )


def test_pruned_model_respects_size_limit_and_stays_normalized(spark):
    model = train_model(spark, generate_text(1, 300), 3, max_ngrams=60)
    assert 0 < sum(len(ngram_table.hashes) for ngram_table in model.shares) <= 60
    for context in ("  ", "ka", "a ", "qq"):
        grams = np.array(
            [[*map(ord, context), code_point] for code_point in range(2**16)], np.uint32
        )
        probabilities = np.full(len(grams), 2.0**-16)
        for n in range(3):
            probabilities *= model.backoffs[n].get(hash_rows(grams[:, 2 - n : 2]), 1.0)
            probabilities += model.shares[n].get(hash_rows(grams[:, 2 - n :]), 0.0)
        assert probabilities.sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    known_rows = [
        (lang, generate_text(seed, 15, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    unknown_rows = [
        (None, text)
        for text in (
            "The quick brown fox jumps over the lazy dog",
            "これは日本語の文章です",
        )
    ]
    predictions_df = with_language(
        create_df(spark, known_rows + unknown_rows, LABELLED_SCHEMA), identifier
    )
    assert identifier.languages == list(SYLLABLES)
    assert "Exchange" not in get_physical_plan(predictions_df)
    for row in predictions_df.collect():
        assert row.language in SYLLABLES and row.lang in (row.language, None)
        assert row.rejected == (row.lang is None) == (row.confidence < 0.5)


def test_classifies_edge_case_documents_by_their_letters(spark, identifier):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    rows = with_language(docs, identifier).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.confidence <= 1 for row in rows
    )
    for row in rows:
        assert (row.language == "und") == (not regex.search(r"\pL", row.text or ""))
    accepted_df = drop_rejected(docs, identifier)
    assert accepted_df.dtypes == docs.dtypes
    assert collect_sorted_rows(accepted_df.select("doc_id")) == collect_sorted_rows(
        [(n,) for n in (8, 8, 8, None, None, -(2**63), 2**63 - 1, 9)]
    )


def test_breaks_ties_by_language_sort_order(spark):
    docs = create_df(spark, [("zz", "kalo mi"), ("mm", "kalo mi")], LABELLED_SCHEMA)
    assert {
        row.language for row in with_language(docs, train_identifier(docs)).collect()
    } == {"mm"}


def test_untrained_identifier_rejects_only_texts_without_letters(spark):
    untrained_identifier = train_identifier(create_df(spark, [], LABELLED_SCHEMA))
    predictions_df = with_language(
        documents(spark, [(1, "kalo"), (2, "?")]), untrained_identifier
    )
    assert collect_sorted_rows(
        predictions_df.select("doc_id", "language", "rejected")
    ) == [(1, "und", False), (2, "und", True)]


def test_held_out_accuracy_on_recorded_corpus(spark, recorded):
    labels = dict(read_table_rows(recorded, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, recorded).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert np.mean([row.rejected for row in rows]) < 0.01
