"""Test SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    DocumentRow,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df
from twinreel.llm import queries
from twinreel.llm.hamming import find_hamming_edges
from twinreel.llm.simhash import drop_near_duplicates, simhash_groups, simhashes


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
        )
    )


def find_close_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    fingerprints = set(fingerprints)
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(rows: list[DocumentRow]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_components(
        [value for _, value in fingerprints],
        find_close_pairs([value for _, value in fingerprints], 3),
    )
    min_doc_ids = {
        components[value]: doc_id
        for doc_id, value in sorted(
            (r for r in fingerprints if r[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, value, min_doc_ids.get(components[value]))
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize("width", [1, 2, 5])
def test_fingerprints_match_reference_for_custom_shingle_sizes(width):
    texts = [text for doc_id, text in EDGE_CASE_DOCUMENTS if doc_id != 9]
    assert simhashes(pa.array(texts), width).to_pylist() == [
        reference_simhash(text, width) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 1024), (1, 1024), (3, 1024), (3, 24), (4, 1024)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, max_bucket
):
    rng = random.Random(distance)

    def flip_random_bits(center: int, n_bits: int, positions: range) -> int:
        return center ^ sum(1 << position for position in rng.sample(positions, n_bits))

    centers = [rng.getrandbits(64) for _ in range(40)]
    fingerprints = {
        flip_random_bits(center, rng.randint(0, 4), range(64))
        for center in centers
        for _ in range(6)
    }
    fingerprints |= {
        flip_random_bits(centers[0], rng.randint(1, 9), range(30, 64))
        for _ in range(300)
    }
    fingerprints = {
        to_signed_int64(value) for value in fingerprints | {0, 2**63, 2**64 - 1}
    }
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = [
        tuple(row)
        for row in find_hamming_edges(fingerprints_df, distance, max_bucket).collect()
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )
    assert set(edges) == {(dst, src) for src, dst in edges}


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    rows = [(value,) for value in range(512)]
    assert (
        find_hamming_edges(create_df(spark, rows, "fingerprint bigint"), 3).count()
        < len(find_close_pairs(range(512), 3)) / 5
    )


def test_edge_case_rows_are_grouped_by_text(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, generate_text(7, 900)),
        (21, generate_text(7, 901)),
        (22, generate_text(7, 900).upper()),
    ]
    expected = reference_duplicate_groups(rows)
    assert [group_id for doc_id, _, group_id in expected if doc_id in (3, 21, 22)] == [
        1,
        20,
        20,
    ]
    assert_same_rows(
        simhash_groups(with_clashing_columns(documents(spark, rows))), expected
    )


@pytest.mark.usefixtures("either_join")
def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, generate_text(3, 40)),
        *[(100 + n, generate_text(8, 50)) for n in range(500)],
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = [1, 4, 5, 6, 7, 8, 8, None, -(2**63), 2**63 - 1, 9, 10, 100]
    assert_same_rows(
        deduplicated_df.select("doc_id", "row_key", "place"),
        [(doc_id, "own", "own") for doc_id in expected_ids],
    )


def test_empty_table_has_no_groups(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_stored_corpus_matches_reference(spark, recorded):
    expected = reference_duplicate_groups(
        read_table_rows(recorded, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{value % 2**64:016x}", group_id)
        for doc_id, value, group_id in expected
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, recorded), expected_hex)
