"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999).

Spark counts the n-grams of all texts and derives the continuation counts. Only the final, size-bounded models are
collected to the driver, where they are held as sorted arrays of hashes.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinreel.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    hash_rows,
    segment_sums,
    slices,
    to_bytes,
    sliding_windows,
)
from twinreel.llm.rows import stored

_GRAMS_AT_ONCE = 1 << 20
# Unigrams back off to a uniform distribution over this many characters. It is the same for every model.
_ALPHABET_SIZE = 1 << 16
_LEVELS_PER_DOUBLING = 4


@dataclass(frozen=True)
class HashArray:
    """Mapping from n-gram hash to numeric value, looked up by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash in ``keys``, or ``default`` where it is missing."""
        indices = find_sorted(self.hashes, keys)
        result = np.full(len(keys), default)
        result[indices >= 0] = self.values[indices[indices >= 0]]
        return result


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated character n-gram model, with discounted probabilities and backoff weights for each order from 1.

    ``P(c | context) = share(context + c) + backoff(context) * P(c | shorter context)``
    """

    shares: Sequence[HashArray]
    backoffs: Sequence[HashArray]


def count_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield n-grams and their partial counts in blocks. The same n-gram may appear in several blocks."""
    for chunk in slices(texts):
        for ngrams, codes, _ in _iter_ngram_blocks(chunk, order):
            yield pa.array(ngrams.view(f"<U{order}").ravel(), pa.string()), np.bincount(
                codes
            )


def fit_models(
    counts: DataFrame, n_models: int, order: int, max_ngrams: int
) -> list[CharacterModel]:
    """Fit one model per ``model`` index below ``n_models``, from the ``count`` of each highest-order ``gram``.

    Each model is pruned to at most its ``max_ngrams`` most frequent n-grams. Discounts and totals are computed before
    pruning, and the pruned probability mass goes to the shorter contexts, so every distribution still sums to 1.
    """
    suffixes = F.explode(
        F.array(*[F.right("gram", F.lit(length)) for length in range(2, order + 1)])
    )
    distinct_ngrams = counts.select("model", suffixes.alias("gram")).distinct()
    continuations = distinct_ngrams.groupBy(
        "model", F.substring("gram", 2, order).alias("gram")
    ).count()
    level = F.round(F.log2("count") * _LEVELS_PER_DOUBLING).cast("int")
    ngrams = stored(counts.unionByName(continuations), "ngrams").withColumns(
        {
            "length": F.length("gram"),
            "level": level,
            "context": F.left("gram", F.length("gram") - 1),
        }
    )

    level_counts = (
        ngrams.groupBy("model", "length", "level").count().toArrow().to_pandas()
    )
    histograms = [
        level_counts[level_counts["model"] == model] for model in range(n_models)
    ]
    min_levels = F.lit(
        [_find_pruning_level(histogram, max_ngrams) for histogram in histograms]
    )
    totals = ngrams.groupBy("model", "context").agg(F.sum("count").alias("total"))
    top_ngrams = ngrams.where(F.col("level") >= min_levels[F.col("model")]).join(
        totals, ["model", "context"]
    )
    table = top_ngrams.select("model", "length", "gram", "count", "total").toArrow()

    def build_tables(model: int, length: int) -> tuple[HashArray, HashArray]:
        rows = table.filter(
            (pc.field("model") == model) & (pc.field("length") == length)
        )
        return _build_hash_arrays(
            rows, length, _estimate_discount(histograms[model], length)
        )

    return [
        CharacterModel(*zip(*[build_tables(model, n + 1) for n in range(order)]))
        for model in range(n_models)
    ]


def compute_cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array
) -> np.ndarray:
    """Return bits per character, with a row per text and a column per model. Texts with nothing to predict get NaN."""
    order = len(models[0].shares)
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros((len(texts), 1))
    for ngrams, codes, offsets in _iter_ngram_blocks(texts, order):
        lengths[:, 0] += np.diff(offsets)
        suffixes = [
            np.unique(hash_rows(ngrams[:, -n - 1 :]), return_inverse=True)
            for n in range(order)
        ]
        contexts = [
            np.unique(hash_rows(ngrams[:, -n - 1 : -1]), return_inverse=True)
            for n in range(order)
        ]
        for model_index, model in enumerate(models):
            probs = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
            for n, (
                (suffix_hashes, suffix_ids),
                (context_hashes, context_ids),
            ) in enumerate(zip(suffixes, contexts)):
                probs *= model.backoffs[n].get(context_hashes, 1.0)[context_ids]
                probs += model.shares[n].get(suffix_hashes, 0.0)[suffix_ids]
            bits[:, model_index] -= segment_sums(np.log2(probs)[codes], offsets)
    return bits / np.where(lengths > 0, lengths, np.nan)


@cache
def _build_letter_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, of letters and combining marks."""
    return np.fromiter(
        (
            unicodedata.category(chr(code))[0] in "LM"
            for code in range(sys.maxunicode + 1)
        ),
        bool,
    )


def _to_code_points(strings: pa.Array) -> np.ndarray:
    return np.frombuffer(
        to_bytes(strings)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's distinct n-grams, the index of the n-gram ending at each character, and the text offsets.

    Each text is normalized to lowercased words, each followed by one space, and is left-padded with spaces as context.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padded = pc.binary_join_element_wise(" " * (order - 1), lowercased, " ", "")
    code_points = _to_code_points(padded)
    padded_offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    is_letter = _build_letter_mask()[code_points]
    is_predicted = is_letter | np.roll(is_letter, 1)
    keep_mask = is_predicted.copy()
    keep_mask[padded_offsets[:-1, None] + np.arange(order - 1)] = True
    offsets = lengths_to_offsets(segment_sums(is_predicted, padded_offsets))
    all_ngrams = sliding_windows(
        np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask], order
    )
    ngram_mask = is_predicted[keep_mask][order - 1 :]
    n_emitted = 0

    for start in range(0, len(all_ngrams), _GRAMS_AT_ONCE):
        ngrams = all_ngrams[start : start + _GRAMS_AT_ONCE]
        indices = np.flatnonzero(ngram_mask[start : start + _GRAMS_AT_ONCE])
        codes, unique_hashes = pd.factorize(hash_rows(ngrams)[indices])
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[codes] = indices
        yield np.ascontiguousarray(ngrams[unique_indices]), codes, np.clip(
            offsets - n_emitted, 0, len(indices)
        )
        n_emitted += len(indices)


def _find_pruning_level(histogram: pd.DataFrame, max_ngrams: int) -> int:
    cumulative_counts = (
        histogram.groupby("level")["count"].sum().sort_index(ascending=False).cumsum()
    )
    return (
        int(max(cumulative_counts.index[cumulative_counts > max_ngrams], default=-1))
        + 1
    )


def _estimate_discount(histogram: pd.DataFrame, length: int) -> float:
    """Estimate Ney's discount from n-grams seen once and twice. Add-one smoothing keeps it strictly between 0 and 1."""
    counts_by_level = histogram[histogram["length"] == length].set_index("level")[
        "count"
    ]
    n1 = counts_by_level.get(0, 0) + 1
    n2 = counts_by_level.get(_LEVELS_PER_DOUBLING, 0) + 1
    return n1 / (n1 + 2 * n2)


def _build_hash_arrays(
    table: pa.Table, length: int, discount: float
) -> tuple[HashArray, HashArray]:
    ngrams = _to_code_points(table["gram"].combine_chunks()).reshape(-1, length)
    hashes, sort_indices = np.unique(hash_rows(ngrams), return_index=True)
    counts = table["count"].to_numpy()[sort_indices]
    totals = table["total"].to_numpy()[sort_indices]
    contexts, first_indices, context_ids = np.unique(
        hash_rows(ngrams[sort_indices, :-1]), return_index=True, return_inverse=True
    )
    backoff_mass = (
        totals[first_indices]
        - np.bincount(context_ids, counts)
        + discount * np.bincount(context_ids)
    )
    return HashArray(hashes, (counts - discount) / totals), HashArray(
        contexts, backoff_mass / totals[first_indices]
    )
