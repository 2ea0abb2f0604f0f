"""Link 64-bit fingerprints within a small Hamming distance using deletion variants (Zhang et al., 2013).

If two fingerprints within distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs in at most one
bit. Replacing that bit with a wildcard makes the segments equal, so an equi-join on these variants finds every pair.

A *bucket* contains the fingerprints for which ``fingerprint & mask == key``. Candidate pairs within a bucket are
verified by their exact Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.llm.arrays import offsets_to_segment_ids, slices, flatten_list_array
from twinreel.llm.rows import stored
from twinreel.llm.tasks import map_partitions
from twinreel.operators.lookup import large_lookup_join
from twinreel.session import estimate_partition_count

MAX_BUCKET_SIZE = 1024

_FINGERPRINT_BITS = 64
_MEMBERS_PER_BATCH = 100_000
_BUCKET_KEYS = ["mask", "key"]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must have distinct ``fingerprint`` values and is scanned several times. Edges are emitted in both
    directions and form star graphs rather than listing every pair. Buckets larger than ``max_bucket_size`` are split
    until they fit, without losing any pairs, so no task collects a large group.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    # Above this size, a bucket's members differ in enough unmasked bits for it to be split again.
    size_limit = max(max_bucket_size, 2**max_distance)
    members = _generate_candidates(fingerprints, max_distance // 2 + 1)
    finalized = []
    while True:
        members = stored(members, "buckets").withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = stored(
            members.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > size_limit)
            .drop("count"),
            "crowded",
        )
        if oversized.isEmpty():
            finalized.append(members)
            break
        finalized.append(large_lookup_join(members, oversized, _BUCKET_KEYS, "anti"))
        refined_mask = F.explode(_refine_masks(F.col("mask"), max_distance + 1)).alias(
            "finer"
        )
        split_members = large_lookup_join(
            members, oversized.select(*_BUCKET_KEYS, refined_mask), _BUCKET_KEYS
        )
        members = split_members.select(
            "fingerprint", F.col("finer").alias("mask")
        ).distinct()

    buckets = [
        df.groupBy(*_BUCKET_KEYS).agg(F.collect_list("fingerprint").alias("members"))
        for df in finalized
    ]
    verify = partial(_verify_candidates, max_distance=max_distance)
    return map_partitions(
        reduce(DataFrame.union, buckets).select("members"),
        verify,
        "source bigint, target bigint",
    )


def _generate_candidates(fingerprints: DataFrame, n_segments: int) -> DataFrame:
    """Return each ``fingerprint`` with the ``mask`` of every segment or variant it shares with another fingerprint.

    Variants are generated from the distinct values of a segment. At most two values share a variant, one for each
    value of the wildcard bit, so the join has no hot keys.
    """
    masks = _segment_masks(n_segments)
    segments = fingerprints.select("fingerprint", F.explode(masks).alias("segment"))
    segments = segments.withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("segment"))
    )
    values = stored(segments.groupBy("segment", "value").count(), "segment-values")

    wildcard = F.expr("shiftleft(1L, place)")
    repartitioned = values.repartition(
        estimate_partition_count(
            values.sparkSession, values.count() * _FINGERPRINT_BITS // n_segments
        )
    )
    bit_positions = repartitioned.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(_FINGERPRINT_BITS - 1)))
    )
    bit_positions = bit_positions.filter(F.getbit("segment", "place") == 1)
    variant_cols = [
        "segment",
        "place",
        F.col("value").bitwiseAND(F.bitwise_not(wildcard)).alias("key"),
    ]
    zeros, ones = (
        bit_positions.filter(F.getbit("value", "place") == bit).select(*variant_cols)
        for bit in (0, 1)
    )
    one_bit_matches = zeros.join(
        ones.hint("merge"), ["key", "place", "segment"]
    ).select(
        "segment",
        F.explode(F.array("key", F.col("key").bitwiseOR(wildcard))).alias("value"),
        F.col("segment").bitwiseXOR(wildcard).alias("mask"),
    )
    exact_matches = values.filter(F.col("count") > 1).select(
        "segment", "value", F.col("segment").alias("mask")
    )
    shared_variants = stored(one_bit_matches.union(exact_matches), "shared-variants")
    return large_lookup_join(segments, shared_variants, ["segment", "value"]).select(
        "fingerprint", "mask"
    )


def _segment_masks(n_segments: int) -> Column:
    bits = np.uint64(1) << np.arange(_FINGERPRINT_BITS, dtype=np.uint64)
    masks = np.array(
        [segment.sum() for segment in np.array_split(bits, n_segments)]
    ).view(np.int64)
    return F.array(*[F.lit(mask).cast("long") for mask in masks.tolist()])


def _refine_masks(mask: Column, n_parts: int) -> Column:
    """Split the unmasked bits into ``n_parts`` parts and return ``mask`` extended by each part.

    Fingerprints that differ in fewer than ``n_parts`` bits match on at least one part.
    """
    unmasked_bits = F.filter(
        _segment_masks(_FINGERPRINT_BITS), lambda bit: mask.bitwiseAND(bit) == 0
    )

    def extend_mask(part: Column) -> Column:
        part_bits = F.filter(unmasked_bits, lambda _, index: index % n_parts == part)
        return F.aggregate(part_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(n_parts - 1)), extend_mask)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for buckets in slices(batch["members"], _MEMBERS_PER_BATCH):
            leaves, roots = _build_star_edges(
                *flatten_list_array(buckets), max_distance
            )
            yield pa.record_batch(
                {"source": np.append(leaves, roots), "target": np.append(roots, leaves)}
            )


def _build_star_edges(
    members: np.ndarray, offsets: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Union the matching pairs in each bucket and return the non-root fingerprints with their components' minimums."""
    values, nodes = np.unique(members, return_inverse=True)
    roots = np.arange(len(values))
    bucket_ends = offsets[1:][offsets_to_segment_ids(offsets)]
    unsigned = members.view(np.uint64)
    indices = np.arange(len(members))
    for gap in range(1, np.diff(offsets).max()):
        indices = indices[indices + gap < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(unsigned[indices] ^ unsigned[indices + gap])
            <= max_distance
        ]
        roots = _union_find(roots, nodes[matches], nodes[matches + gap])
    is_leaf = roots != np.arange(len(values))
    return values[is_leaf], values[roots[is_leaf]]


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the pairs and return each node's root, the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
