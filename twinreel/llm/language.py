"""Language identification: predict the language whose character model gives a text the lowest cross-entropy."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinreel.llm.arrays import build_list_array, build_struct_array
from twinreel.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    compute_cross_entropies,
    fit_models,
)
from twinreel.llm.rows import stored
from twinreel.llm.tasks import map_partitions, sliced_udf, with_text_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_PREDICTION_SCHEMA = (
    "language string, confidence double, bits_per_char double, rejected boolean"
)
_CALIBRATION_FOLDS = 10
_STEPS_PER_BIT = 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one model and one rejection threshold, in bits per character, for each language."""

    languages: Sequence[str] = ()
    models: Sequence[CharacterModel] = ()
    thresholds: Sequence[float] = ()

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return a prediction struct for each text, with the fields that :func:`with_language` adds."""
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        entropies = (
            compute_cross_entropies(self.models, texts)
            if self.models
            else np.full((len(texts), 1), np.nan)
        )
        best = entropies.argmin(axis=1)
        bits = entropies.min(axis=1)
        is_scored = has_letter & np.isfinite(bits)
        threshold = np.array(self.thresholds or [math.inf])[best]
        length_weight = np.sqrt(pc.utf8_length(texts).fill_null(0).to_numpy())[:, None]
        log_odds = (
            np.nan_to_num(
                bits[:, None] - np.column_stack([entropies, threshold]),
                neginf=-math.inf,
            )
            * length_weight
        )
        return build_struct_array(
            language=pa.array([*self.languages, UNDETERMINED]).take(
                np.where(is_scored, best, len(self.languages))
            ),
            confidence=np.where(
                is_scored, np.exp2(-np.logaddexp2.reduce(log_odds, axis=1)), 0.0
            ),
            bits_per_char=pa.array(bits, mask=~is_scored),
            rejected=~has_letter | (bits > threshold),
        )


def train_identifier(
    docs: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    max_ngrams: int = 1_000_000,
) -> LanguageIdentifier:
    """Train a Kneser-Ney character model of the given ``order`` for each ``lang``, using every ``text`` in full.

    The ``max_ngrams`` budget is split evenly across languages, which bounds the data collected and broadcast. Rows
    with no language or no letters are ignored, and duplicate rows count each time.

    Thresholds are calibrated on a 10% holdout set, using separate models trained without it. The split is by text
    hash, so duplicates stay together. A language's threshold rejects at most ``false_rejection_rate`` of its own
    holdout texts. It is never below the midpoint of the median in-language and out-of-language scores, which protects
    rare languages with too few texts to estimate the tail. A language with no holdout texts rejects nothing.
    """
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of at least 2")
    is_holdout = (F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0).alias(
        "held"
    )
    labelled = docs.select("lang", "text", is_holdout).dropna()
    counts = map_partitions(
        labelled,
        partial(_count_ngrams_by_language, order=order),
        "lang string, held boolean, gram string, n bigint",
    )
    train_count = F.sum(F.when(~F.col("held"), F.col("n")))
    counts = stored(
        counts.groupBy("lang", "gram").agg(
            F.array(F.sum("n"), train_count).alias("counts")
        ),
        "ngram-counts",
    )

    languages = sorted(
        row.lang
        for row in counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not languages:
        return LanguageIdentifier()

    lang_index = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    model_counts = counts.select(
        "lang", "gram", F.posexplode("counts").alias("trial", "count")
    ).dropna()
    model_counts = model_counts.select(
        (2 * lang_index + F.col("trial")).alias("model"), "gram", "count"
    )
    models = fit_models(
        model_counts, 2 * len(languages), order, max_ngrams // len(languages)
    )
    holdout = labelled.where("held").select(lang_index.alias("label"), "text")
    return LanguageIdentifier(
        languages,
        models[::2],
        _calibrate_thresholds(holdout, models[1::2], false_rejection_rate),
    )


def with_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``language``, ``confidence``, ``bits_per_char`` and ``rejected`` columns, computed from the full ``text``.

    A text above its language's threshold still gets that language, but is marked as rejected. The confidence is the
    language's normalized likelihood, with the threshold acting as a "none of the above" class. Characters aren't
    independent, so the log odds are scaled by the square root of the text length. Ties go to the language that sorts
    first.

    A null text, or one with no letters, is labelled ``und`` with confidence 0 and rejected. An untrained identifier
    labels every text ``und`` and rejects only those two cases. Rows are scored independently, without a shuffle.
    """
    return with_text_fields(docs, identifier.identify, _PREDICTION_SCHEMA)


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that :func:`with_language` would mark as rejected."""
    return docs.where(
        ~sliced_udf(docs.sparkSession, identifier.identify, _PREDICTION_SCHEMA)("text")[
            "rejected"
        ]
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (lang, is_holdout), indices in (
            batch.select(["lang", "held"])
            .to_pandas()
            .groupby(["lang", "held"])
            .indices.items()
        ):
            for ngrams, counts in count_ngrams(batch["text"].take(indices), order):
                labels = {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "held": pa.repeat(bool(is_holdout), len(ngrams)),
                }
                yield pa.record_batch({**labels, "gram": ngrams, "n": counts})


def _compute_entropy_lists(
    models: Sequence[CharacterModel], texts: pa.Array
) -> pa.Array:
    entropies = pa.array(
        compute_cross_entropies(models, texts).ravel(), from_pandas=True
    )
    return build_list_array(entropies, np.arange(len(texts) + 1) * len(models))


def _calibrate_thresholds(
    holdout: DataFrame, models: Sequence[CharacterModel], false_rejection_rate: float
) -> list[float]:
    entropies = sliced_udf(
        holdout.sparkSession, partial(_compute_entropy_lists, models), "array<double>"
    )("text")
    scores = holdout.select(
        "label", F.posexplode(entropies).alias("model", "bits")
    ).dropna()
    is_in_language = (F.col("label") == F.col("model")).alias("own")
    binned_bits = (F.ceil(F.col("bits") * _STEPS_PER_BIT) / _STEPS_PER_BIT).alias(
        "bits"
    )
    histogram = (
        scores.groupBy("model", is_in_language, binned_bits)
        .count()
        .toArrow()
        .to_pandas()
    )
    return [
        _compute_threshold(histogram[histogram["model"] == model], false_rejection_rate)
        for model in range(len(models))
    ]


def _compute_threshold(histogram: pd.DataFrame, false_rejection_rate: float) -> float:
    def quantile(bins: pd.DataFrame, q: float) -> float:
        return float(
            np.quantile(bins["bits"], q, weights=bins["count"], method="inverted_cdf")
        )

    in_language = histogram[histogram["own"]]
    out_of_language = histogram[~histogram["own"]]
    if in_language.empty:
        return math.inf
    midpoint = (
        0.0
        if out_of_language.empty
        else (quantile(in_language, 0.5) + quantile(out_of_language, 0.5)) / 2
    )
    return max(quantile(in_language, 1 - false_rejection_rate), midpoint)
