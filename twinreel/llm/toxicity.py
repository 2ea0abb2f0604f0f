"""Toxicity scoring based on the clauses matched by :mod:`twinreel.llm.clause_grammar`.

A matched clause has severity ``exp(path weight)``, and the odds that a text is toxic are
``background + sum(severities) ** compounding``. The background term accounts for toxicity the grammar can't detect. A
compounding exponent above 1 makes the odds grow superlinearly with repeated abuse.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinreel.llm.abuse_lexicon import ENGLISH_LEXICON, classify_words, learn_lexicon
from twinreel.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    build_struct_array,
    flatten_list_array,
)
from twinreel.llm.clause_grammar import PRIOR_WEIGHTS, Grammar, WordClass, abuse_grammar
from twinreel.llm.rows import bounded_sample
from twinreel.llm.tasks import sliced_udf, with_text_fields
from twinreel.llm.words import split_terms
from twinreel.storage.workspace import staged_briefly

_RESULT_SCHEMA = "toxicity double, clauses array<struct<text: string, severity: double, traits: array<string>>>"
_IS_CLAUSE_DELIMITER = np.array([chr(byte) in ".!?;\n" for byte in range(256)])
_PRIOR_BACKGROUND = 0.01
# Standard deviation of the Gaussian prior on the weights.
_PRIOR_SCALE = 1.0
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon, grammar weights and scoring parameters. The defaults work for English without training."""

    lexicon: Mapping[str, WordClass] = field(default_factory=lambda: ENGLISH_LEXICON)
    weights: Mapping[str, float] = field(default_factory=lambda: PRIOR_WEIGHTS)
    background: float = _PRIOR_BACKGROUND
    compounding: float = 1.0
    grammar: Grammar = field(default_factory=abuse_grammar, repr=False)

    def matches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the lowercased matching clauses, their feature counts (one per weight) and per-text offsets."""
        words = split_terms(texts)
        vocabulary, codes = words.vocabulary()
        classes = classify_words(vocabulary, *self._entries)[codes]
        delimiter_positions = np.flatnonzero(_IS_CLAUSE_DELIMITER[words.data])
        clause_offsets = np.union1d(
            np.searchsorted(words.starts, delimiter_positions), words.bounds
        )
        # Only paths containing an insult or violence word have a weight, so all other clauses can be skipped.
        triggers = np.flatnonzero(
            (classes == WordClass.INSULT) | (classes == WordClass.VIOLENCE)
        )
        candidates = np.unique(np.searchsorted(clause_offsets, triggers, "right"))
        starts, ends = clause_offsets[candidates - 1], clause_offsets[candidates]
        features = self.grammar.weight_uses(
            classes[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )
        starts, ends, features = (
            values[features.any(axis=1)] for values in (starts, ends, features)
        )
        return (
            words.excerpts(words.starts[starts], words.ends[ends - 1]),
            features,
            np.searchsorted(starts, words.bounds),
        )

    def judge(self, texts: pa.Array) -> pa.Array:
        """Score each text and return a struct array of the fields that :func:`with_toxicity` adds."""
        excerpts, features, offsets = self.matches(texts)
        severities = np.exp(
            (features * [self.weights[name] for name in PRIOR_WEIGHTS]).sum(axis=1)
        )
        traits = build_list_array(
            pa.array(list(PRIOR_WEIGHTS)).take(np.nonzero(features)[1]),
            lengths_to_offsets((features > 0).sum(axis=1)),
        )
        odds = self.background + segment_sums(severities, offsets) ** self.compounding
        return build_struct_array(
            toxicity=odds / (1 + odds),
            clauses=build_list_array(
                build_struct_array(text=excerpts, severity=severities, traits=traits),
                offsets,
            ),
        )

    @cached_property
    def _entries(self) -> tuple[pa.Array, np.ndarray]:
        return pa.array(list(self.lexicon), pa.string()), np.array(
            list(self.lexicon.values()), np.int8
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicon: Mapping[str, WordClass] = ENGLISH_LEXICON,
    max_labelled: int = 200_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Update the insult terms in ``lexicon`` and fit the weights, using the ``toxic`` column of ``labels``.

    At most ``max_labelled`` labelled IDs are sampled by hash, and at most ``max_terms`` insults are learned. This
    bounds the data that is broadcast or collected to the driver. Labels with a null ID, a null value or no matching
    document are ignored. An ID is toxic if any of its labels is, and each of its rows is a training example. Weights
    with little evidence stay close to their priors. Training is skipped unless both classes are present.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = bounded_sample(doc_labels, max_labelled)
    examples = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").drop("doc_id")
    )
    with staged_briefly(examples, "labelled-texts") as training_df:
        class_counts = dict(training_df.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel(lexicon)
        model = ToxicityModel(
            learn_lexicon(
                training_df,
                class_counts[True] / sum(class_counts.values()),
                lexicon,
                max_terms,
            )
        )
        features = sliced_udf(
            docs.sparkSession,
            partial(_count_clause_features, model),
            "array<array<bigint>>",
        )("text")
        summary = (
            training_df.select("toxic", features.alias("paths"))
            .groupBy("toxic", "paths")
            .count()
            .toArrow()
        )
    params = _fit_parameters(summary)
    return ToxicityModel(
        model.lexicon,
        dict(zip(PRIOR_WEIGHTS, params)),
        *map(math.exp, params[-2:]),
        model.grammar,
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for the full ``text``, and the matched ``clauses`` that explain it.

    Clauses are delimited by ``.!?;`` or a newline. Each match has its lowercased ``text``, its ``severity`` and
    ``traits``, the names of the weights on its path. Texts with no matches, including null and empty ones, get the
    background odds. Rows are scored independently, regardless of ID, without a shuffle.
    """
    return with_text_fields(docs, model.judge, _RESULT_SCHEMA)


def _count_clause_features(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    """Return each text's distinct clause feature vectors, each with its occurrence count appended."""
    _, features, offsets = model.matches(texts)
    unique_rows, counts = np.unique(
        np.column_stack([offsets_to_segment_ids(offsets), features]),
        axis=0,
        return_counts=True,
    )
    rows = np.column_stack([unique_rows[:, 1:], counts])
    feature_lists = build_list_array(
        rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
    )
    return build_list_array(
        feature_lists, np.searchsorted(unique_rows[:, 0], np.arange(len(texts) + 1))
    )


def _fit_parameters(summary: pa.Table) -> list[float]:
    """Fit MAP estimates of the weights, log background and log compounding by Fisher scoring with step halving."""
    paths = summary["paths"].combine_chunks()
    rows = flatten_list_array(paths.flatten())[0].reshape(-1, len(PRIOR_WEIGHTS) + 1)
    offsets = lengths_to_offsets(paths.value_lengths().to_numpy())
    features = rows[:, :-1]
    n_clauses = rows[:, -1]
    has_clauses = np.diff(offsets) > 0
    is_toxic = summary["toxic"].to_numpy()
    n_texts = summary["count"].to_numpy()
    prior = np.array([*PRIOR_WEIGHTS.values(), math.log(_PRIOR_BACKGROUND), 0.0])

    def compute_odds_and_jacobian(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        severities, (background, compounding) = n_clauses * np.exp(
            features @ params[:-2]
        ), np.exp(params[-2:])
        sums = np.where(has_clauses, segment_sums(severities, offsets), 1.0)
        abuse_odds = has_clauses * sums**compounding
        weight_gradients = (
            segment_sums(severities[:, None] * features, offsets)
            * (compounding * abuse_odds / sums)[:, None]
        )
        jacobian = np.column_stack(
            [
                weight_gradients,
                np.full(len(sums), background),
                compounding * abuse_odds * np.log(sums),
            ]
        )
        return abuse_odds + background, jacobian

    def log_posterior(params: np.ndarray) -> float:
        odds, _ = compute_odds_and_jacobian(params)
        log_likelihood = n_texts @ (is_toxic * np.log(odds) - np.log1p(odds))
        return log_likelihood - ((params - prior) ** 2).sum() / (2 * _PRIOR_SCALE**2)

    params, step = prior, np.ones_like(prior)
    while np.abs(step).max() > _TOLERANCE:
        odds, jacobian = compute_odds_and_jacobian(params)
        probs, jacobian = odds / (1 + odds), jacobian / odds[:, None]
        gradient = (n_texts * (is_toxic - probs)) @ jacobian - (
            params - prior
        ) / _PRIOR_SCALE**2
        fisher_info = (
            jacobian.T * n_texts * probs * (1 - probs) @ jacobian
            + np.eye(len(prior)) / _PRIOR_SCALE**2
        )
        step = np.linalg.solve(fisher_info, gradient)
        step /= max(1.0, np.abs(step).max())
        while np.abs(step).max() > _TOLERANCE and log_posterior(
            params + step
        ) <= log_posterior(params):
            step /= 2
        params = params + step
    return params.round(5).tolist()
