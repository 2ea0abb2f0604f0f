"""Test the clause grammar on examples and the trained model on held-out labels. All abusive sentences are synthetic."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import create_df, get_physical_plan
from twinreel.llm import queries
from twinreel.llm.abuse_lexicon import ENGLISH_LEXICON
from twinreel.llm.clause_grammar import PRIOR_WEIGHTS
from twinreel.llm.toxicity import ToxicityModel, train_toxicity_model, with_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def untrained():
    return ToxicityModel()


def scores(model: ToxicityModel, *texts: str) -> list[float]:
    return model.judge(pa.array(texts)).field("toxicity").to_pylist()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("What a lovely day. Kill the process.", []),
        ("Some IDIOT parked here", ["insult"]),
        ("You are an idiot!", ["insult aimed"]),
        ("Stupid, worthless clown", ["insult further_insult"]),
        ("You aren't an idiot", ["insult aimed negated"]),
        ("She said that you are an idiot", ["insult aimed reported"]),
        ("I'll hurt you", ["threat aimed"]),
        ("We will burn it down", ["threat"]),
        ("I would never hurt you", ["threat aimed negated"]),
        ("Thank you. Idiot; not so\nmoron", ["insult", "insult"]),
        ("not stupid, one might think, and yet a moron", ["insult further_insult"]),
        ("you know that the old plan was always stupid", ["insult"]),
    ],
)
def test_extracts_features_of_matched_clauses(untrained, text, expected):
    (prediction,) = untrained.judge(pa.array([text])).to_pylist()
    assert [" ".join(clause["traits"]) for clause in prediction["clauses"]] == expected


def test_word_score_depends_on_clause_context(untrained):
    toxicity_scores = scores(
        untrained,
        "fine",
        "not an idiot",
        "he said idiot",
        "an idiot",
        "you idiot",
        "you stupid idiot",
    )
    assert (
        toxicity_scores == sorted(set(toxicity_scores))
        and toxicity_scores[2] < 0.2
        and toxicity_scores[4] > 0.7
    )


def test_clauses_accumulate_without_crossing_document_boundaries(untrained):
    predictions = untrained.judge(
        pa.array(["So, you", "idiot here. Fine! A moron", "not"])
    ).to_pylist()
    assert [[clause["text"] for clause in row["clauses"]] for row in predictions] == [
        [],
        ["idiot here", "a moron"],
        [],
    ]
    assert predictions[1]["toxicity"] == pytest.approx(
        1 - 1 / (1.01 + 2 * math.exp(PRIOR_WEIGHTS["insult"]))
    )


def test_edge_case_rows_get_baseline_score_and_long_texts_are_not_truncated(
    spark, untrained
):
    rows = [*EDGE_CASE_DOCUMENTS, (99, generate_text(1, 500_000) + " you idiot")]
    scored_df = with_toxicity(
        with_clashing_columns(documents(spark, rows)), untrained
    ).select("doc_id", "toxicity")
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(rows) and "Exchange" not in get_physical_plan(
        scored_df
    )
    assert all(
        score > 0.7 if doc_id == 99 else score == 0.01 / 1.01
        for doc_id, score in scored_rows
    )


def test_learns_non_english_insults_but_not_words_from_duplicated_text(spark):
    insults = ["grok", "zarf", "blug", "snorkelig", "snorkelan", "snorkelu"]
    toxic_texts = [
        f"{generate_text(n, 20)} {insults[n % 6]} {generate_text(-n, 9)} {insults[n // 6 % 6]}"
        for n in range(180)
    ]
    duplicates = [f"grok zarf {generate_text(7, 300, 'bi do fa gu he')}"] * 60
    texts = (
        toxic_texts
        + duplicates
        + [generate_text(n, 30) for n in range(1_000, 2_000)]
        + ["kalo vile mi"] * 5
    )
    labels = [(n, int(n < 240)) for n in range(len(texts))] + [
        (0, 0),
        (1, None),
        (None, 1),
        (10**9, 1),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), (None, "grok"), (500, None)])
    )
    model = train_toxicity_model(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert model.lexicon.keys() ^ ENGLISH_LEXICON.keys() == {*insults, "snork*", "vile"}
    unseen_form_score, benign_score, negated_score = scores(
        model, "mi snorkelos", generate_text(7, 50, "bi do fa gu he"), "not blug"
    )
    assert unseen_form_score > 0.7 > negated_score and benign_score < 0.01


def test_weights_fit_labels_that_contradict_priors(spark):
    texts = ["he said idiot"] * 200 + ["idiot"] * 200 + ["fine"] * 200
    labels = [(n, int(n < 180 or 200 <= n < 300)) for n in range(600)]
    model = train_toxicity_model(
        documents(spark, enumerate(texts)),
        create_df(spark, labels, LABEL_SCHEMA),
        max_terms=0,
    )
    assert scores(model, "he said idiot", "idiot", "fine") == pytest.approx(
        [0.9, 0.5, 0.0], abs=0.03
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, None), (2, 0)]])
def test_training_keeps_defaults_without_both_classes(spark, labels):
    model = train_toxicity_model(
        documents(spark, [(1, "grok"), (2, "fine")]),
        create_df(spark, labels, LABEL_SCHEMA),
    )
    assert (model.lexicon, model.weights) == (ENGLISH_LEXICON, PRIOR_WEIGHTS)


def test_recall_and_precision_on_held_out_corpus_labels(spark, recorded):
    data_dir = str(Path(recorded).with_name("sf0.1"))
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = [
        row
        for row in queries.toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    predicted, is_toxic = np.array(
        [(row.predicted, labels[row.doc_id]) for row in rows], bool
    ).T
    # Recall is limited: 10% of toxic texts have no abusive word left, or only one that also occurs in clean texts.
    assert predicted[is_toxic].mean() > 0.85 and is_toxic[predicted].mean() > 0.97
