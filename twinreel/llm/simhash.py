"""Near-duplicate detection with SimHash (Charikar, 2002), based on Hamming distance between 64-bit fingerprints."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinreel.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    offsets_to_segment_ids,
    concat_ranges,
)
from twinreel.llm.hamming import find_hamming_edges
from twinreel.llm.rows import join_on_row_key, pack_rows, row_key, stored
from twinreel.llm.tasks import sliced_udf
from twinreel.llm.words import NOT_WHITE_SPACE, split_words, hash_strings
from twinreel.operators.graph import connected_components
from twinreel.operators.lookup import large_lookup_join

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_SHINGLES_PER_BATCH = 100_000


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, its ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words`` words (or the whole
    text, if shorter) is hashed with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes.
    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is identified by
    its smallest ``doc_id``.

    Null, empty and blank texts get fingerprint 0, which is matched like any other. Each row is grouped by its own
    text, even if its ID is duplicated or null. A group with only null IDs has a null ``component_id``. Empty input
    returns no rows. Fingerprints are deduplicated before the search, so exact duplicates don't add to its cost.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = stored(
        _find_group_representatives(fingerprints, max_distance), "simhash-leaders"
    )
    assignments = large_lookup_join(fingerprints, representatives, ["fingerprint"])
    return assignments.select(
        "row_key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_groups` group: the one with the smallest ID, nulls last.

    Ties are broken by a hash of the text, then by a hash of the rest of the row.
    """
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    keys = stored(
        representatives.select(F.col("leader").alias("row_key")).distinct(),
        "simhash-kept",
    )
    # Spark also applies this window limit before the shuffle, and the join reuses the window's partitioning.
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("tie"))
    rows = pack_rows(docs).withColumn(
        "tie", F.xxhash64(F.col("row").dropFields("text").cast("string"))
    )
    return join_on_row_key(
        rows.withColumn("place", row_number).filter(F.col("place") == 1), keys, "inner"
    ).select("row.*")


def simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the SimHash fingerprint of each text as a signed 64-bit integer."""
    words = split_words(pc.ascii_lower(texts), NOT_WHITE_SPACE)
    tokens = words.strings()
    n_words = np.diff(words.bounds)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)
    shingle_text_ids = offsets_to_segment_ids(lengths_to_offsets(n_shingles))

    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        starts = shingle_starts[offset : offset + _SHINGLES_PER_BATCH]
        text_ids = shingle_text_ids[offset : offset + _SHINGLES_PER_BATCH]
        shingles = build_list_array(
            tokens.take(concat_ranges(starts, widths[text_ids])),
            lengths_to_offsets(widths[text_ids]),
        )
        hash_bytes = (
            hash_strings(pc.binary_join(shingles, " "))
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        for byte_index, values in enumerate(hash_bytes.T):
            byte_counts = np.bincount(
                (text_ids - text_ids[0]) * 256 + values,
                minlength=(text_ids[-1] - text_ids[0] + 1) * 256,
            )
            bit_counts[text_ids[0] : text_ids[-1] + 1, byte_index] += (
                byte_counts.reshape(-1, 256) @ _BYTE_TO_BITS
            )
    majority_bits = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_udf = sliced_udf(
        docs.sparkSession, partial(simhashes, shingle_words=shingle_words), "bigint"
    )
    keyed_docs = docs.select(row_key(), "text")
    return stored(
        keyed_docs.select("row_key", simhash_udf("text").alias("fingerprint")),
        "simhashes",
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the smallest row key in its group (null IDs last)."""
    sort_key = F.struct(F.col("row_key.doc_id").isNull().alias("lacks_id"), "row_key")
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-simhashes",
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    members = stored(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint"
        ),
        "linked-simhashes",
    )
    representatives = stored(
        members.groupBy("component").agg(F.min("first").alias("first_of_all")),
        "simhash-groups",
    )
    assignments = large_lookup_join(
        members.drop("first"), representatives, ["component"]
    )
    representative_key = F.coalesce("first_of_all.row_key", "first.row_key").alias(
        "leader"
    )
    return distinct_fingerprints.join(assignments, "fingerprint", "left").select(
        "fingerprint", representative_key
    )
