"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum of each window of ``w`` consecutive word ``k``-gram hashes is selected as a fingerprint, so two texts that
share ``w + k - 1`` consecutive words also share a fingerprint within that span. Documents are joined to benchmark items
on their fingerprints, and each candidate match is extended word by word in both directions, so the result is exact and
unaffected by hash collisions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.llm import arrays
from twinreel.llm.rows import join_on_row_key, pack_rows, row_key, stored
from twinreel.llm.tasks import with_text_fields
from twinreel.llm.words import ALPHANUMERIC, split_words, hash_strings
from twinreel.operators.lookup import lookup_join

_WINNOWED_SCHEMA = """
    n_words bigint,
    marks array<struct<span: int, fingerprint: bigint, place: bigint,
                       gram: array<string>, before: array<string>, after: array<string>>>
"""
_BITMAP_WORDS_PER_FINGERPRINT = 16
# Cap the bitmap filter at 16 MB. A more saturated filter only passes more false positives to the join.
_MAX_SIEVE_WORDS = 1 << 21


@dataclass(frozen=True)
class Winnowing:
    """A winnowing configuration that detects every shared sequence of ``span`` words, for matches of up to ``longest`` words."""

    span: int
    longest: int

    @property
    def gram_words(self) -> int:
        """The n-gram size. Longer n-grams match by chance less often; shorter ones allow a wider window and fewer fingerprints."""
        return math.ceil(0.6 * self.span)

    def select(
        self, word_hashes: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of the minimum-hash n-gram in each window within a text, taking the first on ties."""
        ngram_hashes = arrays.mix64(
            arrays.hash_rows(arrays.sliding_windows(word_hashes, self.gram_words))
        )
        min_indices = arrays.sliding_windows(
            ngram_hashes, self.span - self.gram_words + 1
        ).argmin(axis=1)
        within_text = text_ids[: len(min_indices)] == text_ids[self.span - 1 :]
        starts = arrays.deduplicate_sorted(
            (np.arange(len(min_indices)) + min_indices)[within_text]
        )
        return starts, ngram_hashes[starts].view(np.int64)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_overlap_ratio: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for every row.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is matched if it
    is part of a sequence equal to ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``),
    or to an entire shorter item. ``spans`` are the zero-based, end-exclusive ranges of matched words. A document is
    contaminated if its fraction of matched words is nonzero and at least ``min_overlap_ratio``.

    Null and empty texts have no words, in both documents and items. Each row is evaluated on its own full text, even
    if its id is duplicated or null. Items with a null id still match but are omitted from ``item_ids``, and duplicate
    item ids are listed once. An empty benchmark produces no matches.

    Texts are scanned once and never shuffled: a bounded-size bitmap filter prunes fingerprints during the scan, keeping
    only those that may also occur in the benchmark.
    """
    return (
        _score_contamination(docs, benchmark, window_words, min_overlap_ratio)
        .select("row_key.doc_id", "*")
        .drop("row_key")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_overlap_ratio: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Drop the rows that :func:`detect_contamination` flags as contaminated. Null and empty texts are kept."""
    contaminated_keys = (
        _score_contamination(docs, benchmark, window_words, min_overlap_ratio)
        .filter("contaminated")
        .select("row_key")
    )
    return join_on_row_key(
        pack_rows(docs), stored(contaminated_keys.distinct(), "contaminated"), "anti"
    ).select("row.*")


def _score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_overlap_ratio: Fraction,
) -> DataFrame:
    winnowings = _build_winnowings(window_words)
    item_fingerprints = stored(
        _fingerprint_benchmark(benchmark, winnowings), "benchmark-fingerprints"
    )
    counts_by_span = dict(item_fingerprints.groupBy("span").count().collect())
    active_winnowings = [
        winnowing for winnowing in winnowings if winnowing.span in counts_by_span
    ] or winnowings[-1:]
    winnow = partial(
        _winnow,
        active_winnowings,
        _build_bitmap_filter(item_fingerprints, sum(counts_by_span.values())),
    )
    doc_fingerprints = stored(
        with_text_fields(docs.select(row_key(), "text"), winnow, _WINNOWED_SCHEMA).drop(
            "text"
        ),
        "winnowed",
    )

    candidates = lookup_join(
        doc_fingerprints.select("row_key", F.inline("marks")),
        item_fingerprints,
        ["span", "fingerprint"],
    )
    doc_matches = join_on_row_key(
        doc_fingerprints.drop("marks"), _find_matched_words(candidates), "left"
    )
    matched_positions = F.coalesce("hit", F.array())
    n_matched = F.coalesce(F.array_size("hit"), F.lit(0)).cast("long")
    next_positions = F.transform(matched_positions, lambda position: position + 1)
    return doc_matches.select(
        "row_key",
        "n_words",
        n_matched.alias("n_hit"),
        F.arrays_zip(
            F.array_except(matched_positions, next_positions),
            F.array_except(next_positions, matched_positions),
        )
        .cast("array<struct<start: bigint, end: bigint>>")
        .alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        (
            (n_matched > 0)
            & (
                n_matched * min_overlap_ratio.denominator
                >= F.col("n_words") * min_overlap_ratio.numerator
            )
        ).alias("contaminated"),
    )


def _build_winnowings(window_words: int) -> list[Winnowing]:
    """Build one configuration for full windows and one per power-of-two length bucket of shorter items.

    Shorter items need denser fingerprints.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spans = [2**power for power in range((window_words - 1).bit_length())]
    short_winnowings = [
        Winnowing(span, min(2 * span, window_words) - 1) for span in spans
    ]
    return [*short_winnowings, Winnowing(window_words, window_words)]


def _fingerprint_benchmark(
    benchmark: DataFrame, winnowings: Sequence[Winnowing]
) -> DataFrame:
    """Fingerprint each item using the configuration for its length. ``n_needed`` is the minimum match length in words."""
    items = with_text_fields(
        benchmark.select("item_id", "text"),
        partial(_winnow, winnowings, None),
        _WINNOWED_SCHEMA,
    )
    min_match_length = F.least("n_words", F.lit(winnowings[-1].span)).alias("n_needed")
    fingerprints = items.select("item_id", min_match_length, F.inline("marks"))
    spans = F.lit([winnowing.span for winnowing in winnowings])
    fingerprints = fingerprints.filter(
        F.col("span")
        == F.array_max(F.filter(spans, lambda span: span <= F.col("n_needed")))
    )
    column_renames = {name: f"item_{name}" for name in ("gram", "before", "after")}
    return fingerprints.drop("place").withColumnsRenamed(column_renames).distinct()


def _build_bitmap_filter(marks: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a bitmap of 64-bit words with the bit for each fingerprint in ``marks`` set."""
    bitmap = np.zeros(
        min(n_fingerprints * _BITMAP_WORDS_PER_FINGERPRINT + 1, _MAX_SIEVE_WORDS),
        np.int64,
    )
    word_index = F.pmod(F.shiftright("fingerprint", 6), F.lit(len(bitmap))).alias(
        "word"
    )
    bitmasks = (
        marks.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitmap


def _winnow(
    winnowings: Sequence[Winnowing], sieve: np.ndarray | None, texts: pa.Array
) -> pa.Array:
    """Return each text's word count and the fingerprints that pass the optional bitmap filter ``sieve``.

    Each fingerprint includes its n-gram and the context words on both sides, ordered nearest first.
    """
    words = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
    vocabulary, word_ids = words.vocabulary()
    word_hashes = hash_strings(vocabulary)[word_ids]
    text_ids = arrays.offsets_to_segment_ids(words.bounds)

    def gather_words(
        range_starts: np.ndarray, lengths: np.ndarray, step: int = 1
    ) -> pa.Array:
        selected_words = vocabulary.take(
            word_ids[arrays.concat_ranges(range_starts, lengths, step)]
        )
        return arrays.build_list_array(
            selected_words, arrays.lengths_to_offsets(lengths)
        )

    fingerprints, fingerprint_starts = [], []
    for winnowing in winnowings:
        starts, hashes = winnowing.select(word_hashes, text_ids)
        if sieve is not None:
            passes_filter = sieve[(hashes >> 6) % len(sieve)] >> (hashes & 63) & 1 == 1
            starts = starts[passes_filter]
            hashes = hashes[passes_filter]
        ends = starts + winnowing.gram_words
        context_size = winnowing.longest - winnowing.gram_words
        positions = starts - words.bounds[text_ids[starts]]
        fingerprint_starts.append(starts)
        fingerprints.append(
            arrays.build_struct_array(
                span=np.full(len(starts), winnowing.span, np.int32),
                fingerprint=hashes,
                place=positions,
                gram=gather_words(starts, ends - starts),
                before=gather_words(
                    starts - 1, np.minimum(context_size, positions), step=-1
                ),
                after=gather_words(
                    ends,
                    np.minimum(context_size, words.bounds[text_ids[starts] + 1] - ends),
                ),
            )
        )
    starts = np.concatenate(fingerprint_starts)
    order = np.argsort(starts, kind="stable")
    fingerprints_by_text = arrays.build_list_array(
        pa.concat_arrays(fingerprints).take(order),
        np.searchsorted(starts[order], words.bounds),
    )
    return arrays.build_struct_array(
        n_words=np.diff(words.bounds), marks=fingerprints_by_text
    )


def _find_matched_words(candidates: DataFrame) -> DataFrame:
    """Verify and extend candidate matches, keeping those of at least ``n_needed`` words.

    Return the sorted matched word positions (``hit``) and ``item_ids`` per ``row_key``.
    """
    extended = candidates.filter(F.col("gram") == F.col("item_gram")).select(
        "row_key",
        "item_id",
        "n_needed",
        (F.col("place") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (
            F.col("place")
            + F.size("gram")
            + _common_prefix_length("after", "item_after")
        ).alias("end"),
    )
    matches = extended.filter(F.col("end") - F.col("start") >= F.col("n_needed"))
    positions = F.transform(
        F.collect_set(F.struct("start", "end")),
        lambda span: F.sequence(span["start"], span["end"] - 1),
    )
    return matches.groupBy("row_key").agg(
        F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word array columns."""
    is_equal = F.zip_with(
        left_col, right_col, lambda left, right: left.eqNullSafe(right)
    )
    return F.array_position(F.array_append(is_equal, False), False) - 1
