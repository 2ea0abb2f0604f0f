"""Test secret detection rules against a reference and the CNN on held-out findings. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df, get_physical_plan
from twinreel.llm import char_cnn, queries
from twinreel.llm.corpus import Corpus
from twinreel.llm.secret_scan import (
    Candidate,
    find_candidates,
    label_with_rules,
    train_secret_model,
    with_secrets,
)

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"
# Synthetic test data: none of these is or was a real credential.
EDGE_CASE_TEXTS = [
    f'🎬é TOKEN" : \'{"ab12" * 8}\' Api_Key=abcdef passwd=short secret=token=abcdefg',
    "token=a password=b;apikey  =  x.y/z+w== to\u212aen=abcdefgh \u017fecret=abcdefgh token\t=abcdefgh",
    f"AKIA{'Z' * 15} xAKIA{'Z9' * 8}y AKIAAKIA{'0' * 30} {'f' * 23} {'f' * 24}g {'F' * 30}",
    generate_text(1, 200_000) + " secret:" + "q" * 100_000,
]


def reference_rule_spans(
    text: str | None, assign_group: int = 2
) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, assign_group, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[match.re.groups]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_findings(seed: int, count: int) -> list[tuple[str, str, str, bool]]:
    """Generate labeled findings: keys are always secrets, hex digests only after "bearer", names and numbers never."""
    rng, findings = random.Random(seed), []
    for i in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        digest = f"{rng.getrandbits(80):020x}"
        name = generate_text(seed + i, 3).title().replace(" ", "") + "2"
        cases = [
            ("", key, True),
            ("x=", key, True),
            ("bearer ", digest, True),
            ("commit ", digest, False),
        ]
        prefix, value, is_secret = rng.choice(
            [*cases, ("", name, False), ("x=", str(rng.getrandbits(50)), False)]
        )
        findings.append(
            (
                f"{generate_text(i, 5)} {prefix}",
                value,
                f" {generate_text(-i, 5)}",
                is_secret,
            )
        )
    return findings


@pytest.fixture(scope="module")
def model(spark):
    rows_with_nulls = [
        (None, None, None, True),
        ("a", "b", "c", None),
        (None, "Kalo2Mi3", None, False),
    ]
    return train_secret_model(
        with_clashing_columns(
            create_df(
                spark,
                generate_findings(0, 1_500) * 2 + rows_with_nulls,
                FINDINGS_SCHEMA,
            )
        )
    )


def test_gradients_match_finite_differences():
    net = char_cnn.init_network(np.random.default_rng(1))
    examples = [
        char_cnn.encode_input("k=", "aB3aB3aB3", " é"),
        char_cnn.encode_input("", "x", ""),
    ]
    labels = np.array([1.0, 0.0])

    def compute_loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels) * net.logits(examples)).mean()

    for params, gradient in zip(net, net.gradients(examples, labels)):
        perturbation = np.random.default_rng(2).normal(0, 1e-7, params.shape)
        base_loss = compute_loss()
        params += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_long_values_are_scored_in_full_regardless_of_block_size(monkeypatch):
    net = char_cnn.init_network(np.random.default_rng(1))
    examples = [
        char_cnn.encode_input("", value, "")
        for value in ("a" * 500, "a" * 490 + "Z9/" + "a" * 7, "b")
    ]
    base_logits = net.logits(examples)
    monkeypatch.setattr(char_cnn, "_WINDOWS_AT_ONCE", 7)
    assert base_logits[0] != base_logits[1] and net.logits(examples) == pytest.approx(
        base_logits
    )


def test_recall_precision_and_calibration_on_unseen_findings(model):
    findings = generate_findings(5_000, 1_500)
    probs, predicted = model.judge(
        [Candidate("learned", 0, 0, *finding[:3]) for finding in findings]
    )
    labels = np.array([finding[3] for finding in findings])
    assert predicted[labels].mean() >= 0.98 and labels[predicted].mean() >= 0.97
    assert np.mean((probs - labels) ** 2) < 0.02


def test_higher_target_recall_lowers_thresholds(spark):
    # Mislabel a fifth of the negatives as secrets so that the classes are not separable.
    noisy_findings = [
        (*finding[:3], finding[3] or n % 5 == 0)
        for n, finding in enumerate(generate_findings(0, 1_000))
    ]
    high_recall_model, low_recall_model = (
        train_secret_model(
            create_df(spark, noisy_findings, FINDINGS_SCHEMA), recall, steps=60
        )
        for recall in (0.99, 0.5)
    )
    assert max(high_recall_model.thresholds) < 0.4 and low_recall_model.thresholds == (
        0.5,
        0.5,
    )


def test_training_epoch_uses_every_example(monkeypatch):
    seen = set()
    original_gradients = char_cnn.CharNet.gradients
    monkeypatch.setattr(
        char_cnn.CharNet,
        "gradients",
        lambda net, *batch: seen.update(map(bytes, batch[0]))
        or original_gradients(net, *batch),
    )
    examples = [char_cnn.encode_input("", str(i), "") for i in range(300)]
    char_cnn.train(
        char_cnn.init_network(np.random.default_rng(1)),
        examples[:10],
        examples[10:],
        min_steps=1,
    )
    assert len(seen) == len(examples)


def test_dropping_one_finding_from_large_training_set_changes_model(spark):
    findings = generate_findings(0, 16_000)
    held_out = generate_findings(50_000, 1_000)
    candidates = [Candidate("learned", 0, 0, *row[:3]) for row in held_out]
    labels = np.array([row[3] for row in held_out])
    models = [
        train_secret_model(create_df(spark, rows, FINDINGS_SCHEMA))
        for rows in (findings, findings[1:])
    ]
    (probs, predicted), (other_probs, _) = (model.judge(candidates) for model in models)
    assert (probs != other_probs).any()
    assert predicted[labels].mean() >= 0.98 and labels[predicted].mean() >= 0.97


def test_model_detects_additional_secrets_by_format_and_context(spark, model):
    # Fake credentials.
    key = "q7ZpX2mKv9LtR4wYb8NcJ3hD"
    digest = "9f3a61c07be45d28a1c4"
    text = f"kalo mi {key} nupe ra commit {digest} sotu vize kalo minu pe bearer {digest} KaloMinuPe2 ra"
    (row,) = with_secrets(documents(spark, [(1, text)]), model).collect()
    assert [(secret.kind, secret.start) for secret in row.secrets] == [
        ("learned", 8),
        ("learned", text.rindex(digest)),
    ]


@pytest.mark.parametrize("has_model", [True, False])
def test_rule_matches_are_preserved_for_edge_case_rows(spark, model, has_model):
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, *enumerate(EDGE_CASE_TEXTS)])
    )
    scanned_df = with_secrets(docs_df, model if has_model else None)
    rows = scanned_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + len(
        EDGE_CASE_TEXTS
    ) and "Exchange" not in get_physical_plan(scanned_df)
    for row in rows:
        assert [
            tuple(secret[:3]) for secret in row.secrets if secret.kind != "learned"
        ] == reference_rule_spans(row.text)
        assert all((secret.chance is not None) == has_model for secret in row.secrets)


def test_candidates_include_context_and_rule_label(spark):
    # Fake credential.
    candidates_df = label_with_rules(
        find_candidates(documents(spark, [(1, "ordinarily build2024 token=abc123xyz")]))
    )
    expected = [
        ("ordinarily ", "build2024", " token=abc123xyz", False),
        ("inarily build2024 token=", "abc123xyz", "", True),
    ]
    assert_same_rows(
        candidates_df.select("before", "value", "after", "is_secret"), expected
    )


def test_model_trained_on_rule_labels_generalizes_to_other_key_formats(spark, recorded):
    trained_model = train_secret_model(
        label_with_rules(find_candidates(Corpus(spark, recorded).documents()))
    )
    # Synthetic values, not real credentials.
    texts = [
        "made_up_q7ZpX2mKv9LtR4wYb8NcJ3hDs6Gf",
        "T0k3n/9xQ+Lm2Vb7RzYw4Kp8Hd",
        "4111222233334444",
        "JavaScript",
    ]
    scanned_df = with_secrets(
        documents(
            spark, [(n, f"the and of {text} in to") for n, text in enumerate(texts)]
        ),
        trained_model,
    )
    assert [len(row.secrets) for row in scanned_df.orderBy("doc_id").collect()] == [
        1,
        1,
        0,
        0,
    ]


def test_training_returns_none_without_both_classes(spark):
    assert (
        train_secret_model(label_with_rules(find_candidates(documents(spark, []))))
        is None
    )
    assert (
        train_secret_model(
            create_df(
                spark,
                [row for row in generate_findings(0, 20) if row[3]],
                FINDINGS_SCHEMA,
            )
        )
        is None
    )


def test_stored_corpus_matches_reference(spark, recorded):
    texts = read_table_rows(recorded, "documents", "doc_id", "text")
    expected = {
        doc_id: reference_rule_spans(text, assign_group=0) for doc_id, text in texts
    }
    rows = queries.found_secrets(spark, recorded).collect()
    assert len(rows) == len(expected) and any(expected.values())
    for row in rows:
        spans = [":".join(map(str, span)) for span in expected[row.doc_id]]
        kinds = [s[0] for s in expected[row.doc_id]]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(kinds.count, ("assign", "access", "hex"))
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("learned")
        ] == spans


def test_report_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    # Fake credential fragments, concatenated in random order.
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "passwd",
        "abcdef012345",
        "AKIA",
        "ZZZZ9999",
        *"==: '\"é🎬\n\0x.",
    ]
    rng = random.Random(1)
    texts = [f'é token = "{"ab" * 12}"', None, "", *EDGE_CASE_TEXTS[:3]]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.found_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = [reference_rule_spans(text, assign_group=0) for text in texts]
    counts = [
        tuple(map([span[0] for span in spans].count, ("assign", "access", "hex")))
        for spans in expected
    ]
    serialized_spans = [
        ",".join(":".join(map(str, span)) for span in spans) for spans in expected
    ]
    assert [(row.n_assign, row.n_access, row.n_hex) for row in rows] == counts
    assert rows[0].spans == "assign:2:35,hex:11:35"
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in serialized_spans
    ]
