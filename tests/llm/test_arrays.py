"""Test the shared helpers against plain Python on arbitrary text."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import documents
from twinreel.llm.arrays import segment_sums, slices
from twinreel.llm.rows import bounded_sample
from twinreel.llm.words import NOT_WHITE_SPACE, split_terms, split_words, hash_strings

TEXTS = st.lists(st.none() | st.text(st.sampled_from("ab \t\n\x0b\x1c\xa0é日")))


@settings(deadline=None)
@given(TEXTS)
def test_split_words_respects_text_boundaries(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], NOT_WHITE_SPACE)
    actual = words.strings().to_pylist()
    expected = [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == expected


def test_split_terms_splits_on_unicode_punctuation():
    assert split_terms(pa.array(["«Été»—don’t。R2"])).strings().to_pylist() == [
        "été",
        "don",
        "t",
        "r2",
    ]


@settings(deadline=None)
@given(TEXTS)
def test_slices_cover_all_texts_and_only_singletons_exceed_limit(texts):
    chunks = [chunk.to_pylist() for chunk in slices(pa.array(texts, pa.string()), 8)]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        len(chunk) == 1 or len("".join(filter(None, chunk)).encode()) <= 8
        for chunk in chunks
    )


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
    assert segment_sums(np.empty(0), np.array([0, 0])).tolist() == [0]


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(20_000, numPartitions=n_partitions), 300).collect()
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 300
    assert bounded_sample(spark.range(5), 300).count() == 5


def test_hash_strings_matches_spark_xxhash64(spark):
    texts = ["", "a b c", "é" * 40]
    spark_hashes = (
        documents(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(F.xxhash64("text"))
        .toArrow()[0]
    )
    assert (
        hash_strings(pa.array(texts)).view(np.int64).tolist()
        == spark_hashes.to_pylist()
    )
