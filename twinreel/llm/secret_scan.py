"""Detect credentials in text, using regex rules for well-known formats and a neural classifier for similar tokens."""

from __future__ import annotations

import itertools
import math
import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.llm import char_cnn
from twinreel.llm.arrays import lengths_to_offsets, build_list_array, build_struct_array
from twinreel.llm.rows import stored
from twinreel.llm.tasks import map_groups, map_partitions, sliced_udf

LEARNED_KIND = "learned"
CONTEXT_CHARS = 24

# Maps each rule to a regex that captures the secret, and the secret's minimum length.
_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RULE_KINDS = tuple(_RULES)
KINDS = (*RULE_KINDS, LEARNED_KIND)

_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{8,}"
# Ordinary words contain no digits and no uppercase letter directly after a lowercase one.
_NON_WORD_PATTERN = r"[0-9]|[a-z][A-Z]"
_ASSIGNMENT_PATTERN = re.compile(r"""[:=] *["']?\Z""")
# Base62, standard Base64 and URL-safe Base64.
_KEY_ALPHABETS = [
    string.ascii_letters + string.digits + extra_chars
    for extra_chars in ("", "+/", "-_")
]
_MIN_KEY_CHARS = 20
_IDENTIFIER_STYLES = [
    ("", str.title),
    ("", str.title),
    ("_", str.lower),
    ("-", str.lower),
    ("-", str.upper),
]
_CALIBRATION_FOLDS = 4
_NEWTON_STEPS = 50
_TRAINING_ROUNDS = 4
# Parameters are summed as integer multiples of this unit, so that their mean doesn't depend on task order.
_PARAMETER_UNIT = 2.0**-32
_BINS_PER_LOGIT = 100


class Candidate(NamedTuple):
    """A potential secret and its surrounding context. Offsets are in code points, and ``end`` is exclusive.

    ``lead`` counts the code points before ``start`` that belong to a rule's match, such as those of ``token = "``.
    """

    kind: str
    start: int
    end: int
    before: str
    value: str
    after: str
    lead: int = 0


@dataclass(frozen=True)
class SecretModel:
    """A network, the slope and intercept that calibrate its logits, and the thresholds for bare and assigned values."""

    net: char_cnn.CharNet
    calibration: tuple[float, float]
    thresholds: tuple[float, float]

    def judge(self, candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's probability of being a secret, and whether it meets the applicable threshold."""
        probs = char_cnn.sigmoid(
            np.polyval(self.calibration, self.net.logits(_encode_findings(candidates)))
        )
        return probs, probs >= np.take(
            self.thresholds, _assignment_mask(candidates).astype(int)
        )


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per :class:`Candidate`, with its ``doc_id``, for manual or rule-based labelling.

    Candidates are the rule matches plus, with kind ``learned``, every token of eight or more ASCII letters, digits and
    ``+/_-`` that contains a digit or a lowercase-to-uppercase transition and doesn't overlap a rule's captured secret.
    """
    fields = "kind: string, start: bigint, end: bigint, before: string, value: string, after: string, lead: bigint"
    candidates = sliced_udf(
        docs.sparkSession, _find_candidates_batch, f"array<struct<{fields}>>"
    )("text")
    return docs.select("doc_id", F.inline(candidates))


def label_with_rules(candidates: DataFrame) -> DataFrame:
    """Add a rule-based ``is_secret`` label, for use until manually labelled findings are available."""
    return candidates.withColumn("is_secret", F.col("kind") != LEARNED_KIND)


def train_secret_model(
    findings: DataFrame,
    min_recall: float = 0.99,
    findings_per_shard: int = 2_000,
    steps: int = 300,
) -> SecretModel | None:
    """Train a classifier on ``findings`` (``before``, ``value``, ``after``, ``is_secret``).

    Returns None if either class has fewer than two distinct values.

    Findings are deduplicated, those with a null value or label are dropped, and null context is treated as empty. About
    a quarter of the distinct values are held out to calibrate the logits with Platt scaling and to lower the thresholds
    from 0.5 until recall reaches ``min_recall``. The rest are partitioned into shards of about ``findings_per_shard``
    findings per class. In each training round, tasks train the network on their full shards and Spark averages the
    parameters. Even the smallest shard is trained for at least ``steps`` steps across all rounds.

    So that the network learns from the secret itself and not just its context, each random-looking secret is augmented
    with two positives in the context of a negative example: the original value, and a random key drawn from a credential
    alphabet. Identifiers like ``compoundWords2``, built from the words around negative examples, are added as negatives.
    """
    examples = findings.select(
        "before", "value", "after", F.col("is_secret").cast("boolean")
    )
    examples = stored(
        examples.fillna("", ["before", "after"]).dropna().distinct(), "findings"
    )
    value_hash = F.xxhash64("value")
    class_stats = (
        examples.groupBy("is_secret")
        .agg(F.min(value_hash).alias("lowest"), F.max(value_hash).alias("highest"))
        .collect()
    )
    if len(class_stats) < 2 or any(row.lowest == row.highest for row in class_stats):
        return None

    # Findings with the same class and value share a split, and each split has at least one value of each class.
    min_hash, max_hash = (
        _value_by_class({row.is_secret: row[bound] for row in class_stats})
        for bound in ("lowest", "highest")
    )
    is_held_out = (value_hash == min_hash) | (
        (value_hash % _CALIBRATION_FOLDS == 0) & (value_hash != max_hash)
    )
    net = _fit_network(examples.filter(~is_held_out), findings_per_shard, steps)
    return _calibrate_model(net, examples.filter(is_held_out), min_recall)


def with_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Add a ``secrets`` array (``kind``, ``start``, ``end``, ``chance``, ``lead``), ordered by start, then ``KINDS``.

    The span covers only the secret itself. A rule's full match starts ``lead`` code points earlier.

    The network scores every candidate in ``text``, regardless of text length. Rule matches are always kept; other
    candidates are kept if they meet their threshold. Without a model, only rule matches are returned, with a null
    ``chance``. Null or empty text has no secrets. Rows are scanned independently, regardless of id, with no shuffle.
    """
    return_type = "array<struct<kind: string, start: bigint, end: bigint, chance: double, lead: bigint>>"
    return docs.withColumn(
        "secrets",
        sliced_udf(
            docs.sparkSession, partial(_detect_secrets_batch, model), return_type
        )("text"),
    )


def _extract_candidates(texts: pa.Array) -> tuple[list[Candidate], np.ndarray]:
    """Return all candidates and their list offsets. An Arrow regex prefilter selects the patterns to run on each text."""
    prefilters = {kind: pattern for kind, (pattern, _) in _RULES.items()} | {
        LEARNED_KIND: _NON_WORD_PATTERN
    }
    has_match = np.column_stack(
        [
            pc.match_substring_regex(texts, regex).fill_null(False)
            for regex in prefilters.values()
        ]
    )
    candidates = []
    counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(has_match.any(axis=1)):
        text = texts[row].as_py()
        spans = sorted(
            _find_spans(text, np.compress(has_match[row], KINDS).tolist()),
            key=lambda span: span[1],
        )
        for kind, start, end, lead in spans:
            before = text[max(0, start - CONTEXT_CHARS) : start]
            after = text[end : end + CONTEXT_CHARS]
            candidates.append(
                Candidate(kind, start, end, before, text[start:end], after, lead)
            )
        counts[row] = len(spans)
    return candidates, lengths_to_offsets(counts)


def _find_spans(text: str, kinds: Sequence[str]) -> Iterator[tuple[str, int, int, int]]:
    matched = np.zeros(len(text), bool)
    for kind, (pattern, min_chars) in _RULES.items():
        for match in re.finditer(pattern, text, re.ASCII) if kind in kinds else ():
            if len(match[1]) >= min_chars:
                matched[match.start(1) : match.end(1)] = True
                yield kind, *match.span(1), match.start(1) - match.start()
    for token in re.finditer(_TOKEN_PATTERN, text) if LEARNED_KIND in kinds else ():
        if (
            re.search(_NON_WORD_PATTERN, token[0])
            and not matched[token.start() : token.end()].any()
        ):
            yield LEARNED_KIND, *token.span(), 0


def _to_arrow_columns(
    candidates: Sequence[Candidate], *names: str
) -> dict[str, pa.Array]:
    types = dict.fromkeys(("start", "end", "lead"), pa.int64())
    return {
        name: pa.array(
            [getattr(candidate, name) for candidate in candidates],
            types.get(name, pa.string()),
        )
        for name in names
    }


def _find_candidates_batch(texts: pa.Array) -> pa.Array:
    candidates, offsets = _extract_candidates(texts)
    return build_list_array(
        build_struct_array(**_to_arrow_columns(candidates, *Candidate._fields)), offsets
    )


def _detect_secrets_batch(model: SecretModel | None, texts: pa.Array) -> pa.Array:
    candidates, offsets = _extract_candidates(texts)
    probs, meets_threshold = (
        model.judge(candidates)
        if model
        else (pa.nulls(len(candidates), pa.float64()), False)
    )
    keep_mask = (
        np.array([candidate.kind != LEARNED_KIND for candidate in candidates], bool)
        | meets_threshold
    )
    secrets = build_struct_array(
        **_to_arrow_columns(candidates, "kind", "start", "end"),
        chance=probs,
        **_to_arrow_columns(candidates, "lead"),
    )
    return build_list_array(
        secrets.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]
    )


def _encode_findings(findings: Sequence[Candidate]) -> list[np.ndarray]:
    return [
        char_cnn.encode_input(
            finding.before[-CONTEXT_CHARS:],
            finding.value,
            finding.after[:CONTEXT_CHARS],
        )
        for finding in findings
    ]


def _assignment_mask(findings: Sequence[Candidate]) -> np.ndarray:
    return np.array(
        [bool(_ASSIGNMENT_PATTERN.search(finding.before)) for finding in findings], bool
    )


def _synthesize_secrets(
    secrets: Sequence[Candidate], non_secrets: Sequence[Candidate]
) -> Iterator[Candidate]:
    rng = random.Random(0)
    for secret, non_secret in zip(secrets, itertools.cycle(non_secrets)):
        if re.search(_NON_WORD_PATTERN, secret.value):
            key = "".join(
                rng.choices(
                    rng.choice(_KEY_ALPHABETS), k=max(len(secret.value), _MIN_KEY_CHARS)
                )
            )
            yield from (
                Candidate(
                    LEARNED_KIND, 0, 0, non_secret.before, value, non_secret.after
                )
                for value in (secret.value, key)
            )


def _synthesize_identifiers(non_secrets: Sequence[Candidate]) -> Iterator[Candidate]:
    rng = random.Random(0)
    for finding in non_secrets:
        if words := re.findall("[A-Za-z]{2,}", f"{finding.before} {finding.after}"):
            separator, apply_case = rng.choice(_IDENTIFIER_STYLES)
            parts = [
                apply_case(word) for word in rng.choices(words, k=rng.randint(1, 4))
            ]
            if separator or rng.random() < 0.5:
                parts.insert(rng.randint(1, len(parts)), str(rng.randrange(100)))
            yield Candidate(
                LEARNED_KIND, 0, 0, finding.before, separator.join(parts), finding.after
            )


def _value_by_class(values: dict[bool, int]) -> Column:
    return F.when(F.col("is_secret"), values[True]).otherwise(values[False])


def _rows_to_findings(rows: pa.Table | pa.RecordBatch) -> list[Candidate]:
    texts = zip(*(rows[name].to_pylist() for name in ("before", "value", "after")))
    return [Candidate(LEARNED_KIND, 0, 0, *parts) for parts in texts]


def _fit_network(
    examples: DataFrame, findings_per_shard: int, steps: int
) -> char_cnn.CharNet:
    """Train on all ``examples``. The minority class is replicated across shards so that each shard has both classes."""
    class_counts = examples.groupBy("is_secret").count().collect()
    buckets_per_class = {
        is_secret: math.ceil(count / findings_per_shard)
        for is_secret, count in class_counts
    }
    n_shards = max(buckets_per_class.values())
    n_buckets = _value_by_class(buckets_per_class)
    first_shard = F.pmod(F.hash(*examples.columns), n_buckets)
    shards = examples.withColumn(
        "shard", F.explode(F.sequence(first_shard, F.lit(n_shards - 1), n_buckets))
    )
    shards = shards.repartitionById(n_shards, "shard")

    net = char_cnn.init_network(np.random.default_rng(0))
    for seed in range(_TRAINING_ROUNDS):
        train = partial(_train_on_shard, net, math.ceil(steps / _TRAINING_ROUNDS), seed)
        shard_params = map_groups(shards, "shard", train, "place bigint, units bigint")
        mean_params = sorted(
            shard_params.groupBy("place").agg(F.sum("units") / F.count("*")).collect()
        )
        net = net.with_parameters(
            np.array([units for _, units in mean_params]) * _PARAMETER_UNIT
        )
    return net


def _train_on_shard(
    net: char_cnn.CharNet, min_steps: int, seed: int, shard: pa.Table
) -> pa.Table:
    shard = shard.sort_by([(name, "ascending") for name in shard.column_names])
    secrets, non_secrets = (
        _rows_to_findings(shard.filter(pc.equal(shard["is_secret"], label)))
        for label in (True, False)
    )
    if secrets and non_secrets:
        random.Random(seed).shuffle(non_secrets)
        positives = [*secrets, *_synthesize_secrets(secrets, non_secrets)]
        negatives = [*non_secrets, *_synthesize_identifiers(non_secrets)]
        net = char_cnn.train(
            net,
            _encode_findings(positives),
            _encode_findings(negatives),
            min_steps,
            seed,
        )
    fixed_point_params = np.rint(net.flattened() / _PARAMETER_UNIT).astype(np.int64)
    return pa.table(
        {"place": np.arange(len(fixed_point_params)), "units": fixed_point_params}
    )


def _calibrate_model(
    net: char_cnn.CharNet, held_out: DataFrame, min_recall: float
) -> SecretModel:
    """Fit the calibration and thresholds on a histogram of held-out logits, representing each bin by its minimum."""
    scored = map_partitions(
        held_out,
        partial(_score_batches, net),
        "is_secret boolean, assigned boolean, logit double",
    )
    bins = scored.groupBy(
        "is_secret", "assigned", F.floor(F.col("logit") * _BINS_PER_LOGIT)
    )
    bins = sorted(bins.agg(F.min("logit"), F.count("*")).collect())
    is_secret, is_assigned, _, logits, counts = map(np.array, zip(*bins))
    calibration = _fit_platt_scaling(logits, is_secret, counts)
    probs = char_cnn.sigmoid(np.polyval(calibration, logits))

    def select_threshold(mask: np.ndarray) -> float:
        indices = np.flatnonzero(mask if mask.any() else is_secret)
        indices = indices[np.argsort(probs[indices])]
        max_false_negatives = math.floor((1 - min_recall) * (counts[indices].sum() - 1))
        return min(
            0.5,
            float(
                probs[
                    indices[
                        np.searchsorted(
                            np.cumsum(counts[indices]), max_false_negatives, "right"
                        )
                    ]
                ]
            ),
        )

    return SecretModel(
        net,
        calibration,
        (
            select_threshold(is_secret & ~is_assigned),
            select_threshold(is_secret & is_assigned),
        ),
    )


def _score_batches(
    net: char_cnn.CharNet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        findings = _rows_to_findings(batch)
        columns = [
            batch["is_secret"],
            _assignment_mask(findings),
            net.logits(_encode_findings(findings)),
        ]
        yield pa.record_batch(columns, ["is_secret", "assigned", "logit"])


def _fit_platt_scaling(
    logits: np.ndarray, is_secret: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression of the label on the logit. Label smoothing keeps the coefficients finite."""
    targets = np.where(
        is_secret,
        1 - 1 / (counts[is_secret].sum() + 2),
        1 / (counts[~is_secret].sum() + 2),
    )
    inputs = np.vander(logits, 2)
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = char_cnn.sigmoid(inputs @ coefficients)
        hessian = inputs.T * counts * probs * (1 - probs) @ inputs + np.eye(2)
        coefficients += np.linalg.solve(hessian, counts * (targets - probs) @ inputs)
    return float(coefficients[0]), float(coefficients[1])
