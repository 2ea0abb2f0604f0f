"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

Very common terms are uninformative and very rare ones are mostly noise, so a text's signature is the hash of its
distinct mid-frequency terms. Changing one term changes that signature, but not the signatures for random lexicon
subsets that exclude the term. A fingerprint concatenates the signatures for all subsets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.llm.arrays import (
    find_sorted,
    build_list_array,
    mix64,
    offsets_to_segment_ids,
    segment_sums,
    slices,
    flatten_list_array,
)
from twinreel.llm.rows import stored
from twinreel.llm.tasks import map_partitions, sliced_udf
from twinreel.llm.words import split_terms, hash_strings
from twinreel.operators.lookup import large_lookup_join

# 32 MB of hashes.
MAX_BROADCAST_TERMS = 4_000_000

_SEPARATOR = ":"


@dataclass(frozen=True)
class SignatureScheme:
    """Parameters for fingerprinting a text's terms. Fingerprints are comparable only for the same lexicon and scheme.

    Each value in ``shares`` is the fraction of the lexicon sampled into one random subset. The defaults decay from the
    full lexicon to a few thousandths, so the more a text changes, the fewer signatures match. A text with fewer than
    ``min_terms`` lexicon terms falls back to all of its terms; otherwise texts on rare topics would all collide.
    """

    shares: tuple[float, ...] = tuple((2 / 3) ** step for step in range(16))
    min_terms: int = 5
    seed: int = 0

    def fingerprints(self, terms: pa.Array) -> pa.Array:
        """Return the hex signatures for each sorted list of term hashes. A subset with no matching terms gives ``""``."""
        hashes, offsets = flatten_list_array(terms)
        salts = mix64(
            np.arange(len(self.shares), dtype=np.uint64) + np.uint64(self.seed << 16)
        )
        signatures = []
        for fraction, salt in zip(self.shares, salts):
            sampled = np.flatnonzero(
                mix64(hashes.view(np.uint64) ^ salt) >> np.uint64(32)
                < round(fraction * 2**32)
            )
            buffer, byte_offsets = (
                hashes[sampled].tobytes(),
                np.searchsorted(sampled, offsets) * hashes.itemsize,
            )
            chunks = (
                buffer[start:end] for start, end in pairwise(byte_offsets.tolist())
            )
            signatures.append(
                [xxhash.xxh3_64_hexdigest(chunk) if chunk else "" for chunk in chunks]
            )
        return pa.array(map(_SEPARATOR.join, zip(*signatures)), pa.string())


def build_idf_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(10_000),
    min_documents: int = 2,
) -> DataFrame:
    """Return the hashed ``term`` and ``idf`` of each term with ``min_idf <= ln(rows / rows with the term) <= max_idf``.

    Terms are lowercased runs of letters and digits, and must also occur in at least ``min_documents`` rows. All rows
    count, including duplicates and null texts; an empty table gives an empty lexicon. The lexicon size is at most
    ``exp(max_idf)`` times the average number of distinct terms per text, regardless of corpus size.
    """
    counts = map_partitions(
        docs.select("text"),
        _count_document_frequencies,
        "term bigint, n_documents bigint",
    )
    doc_frequencies = counts.groupBy("term").agg(
        F.sum("n_documents").alias("n_documents")
    )
    frequent_terms = doc_frequencies.filter(F.col("n_documents") >= min_documents)
    term_idfs = frequent_terms.select(
        "term", F.log(docs.count() / F.col("n_documents")).alias("idf")
    )
    return stored(term_idfs.filter(F.col("idf").between(min_idf, max_idf)), "lexicon")


def with_fingerprint(
    df: DataFrame,
    lexicon: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    signing: SignatureScheme = SignatureScheme(),
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add ``output_col`` with the fingerprint of the full text in ``text_col``.

    The fingerprint depends only on the set of terms, so identical texts and duplicate rows get the same value. Null,
    empty and wordless texts share a fingerprint with no signatures. A lexicon of up to ``max_broadcast_terms`` terms
    is broadcast to avoid a shuffle; a larger one is joined, with the same result.
    """
    if lexicon.count() > max_broadcast_terms:
        return _with_fingerprint_via_join(df, lexicon, text_col, output_col, signing)
    terms = np.sort(lexicon.select("term").toArrow()["term"].to_numpy())
    return df.withColumn(
        output_col,
        sliced_udf(
            df.sparkSession, partial(_fingerprint_texts, terms, signing), "string"
        )(text_col),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those empty on both sides. Equal fingerprints score 1."""
    matches = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda x, y: F.when((x != "") | (y != ""), x == y),
    )
    similarity = F.try_divide(
        F.size(F.filter(matches, lambda is_match: is_match)),
        F.size(F.array_compact(matches)),
    )
    return F.when(left == right, 1.0).otherwise(similarity)


def _extract_term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted term hashes, each text's distinct terms as ascending indices into them, and text offsets."""
    words = split_terms(texts)
    vocabulary, codes = words.vocabulary()
    hashes, ranks = np.unique(
        hash_strings(vocabulary).view(np.int64), return_inverse=True
    )
    return hashes, *words.once_per_text(ranks[codes])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for hashes, term_ids, _ in map(_extract_term_sets, slices(batch["text"])):
            yield pa.record_batch(
                {
                    "term": hashes,
                    "n_documents": np.bincount(term_ids, minlength=len(hashes)),
                }
            )


def _fingerprint_texts(
    lexicon: np.ndarray, signing: SignatureScheme, texts: pa.Array
) -> pa.Array:
    hashes, term_ids, offsets = _extract_term_sets(texts)
    in_lexicon = (find_sorted(lexicon, hashes) >= 0)[term_ids]
    selected = np.flatnonzero(
        in_lexicon
        | (segment_sums(in_lexicon, offsets) < signing.min_terms)[
            offsets_to_segment_ids(offsets)
        ]
    )
    return signing.fingerprints(
        build_list_array(hashes[term_ids[selected]], np.searchsorted(selected, offsets))
    )


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    hashes, term_ids, offsets = _extract_term_sets(texts)
    return build_list_array(hashes[term_ids], offsets)


def _with_fingerprint_via_join(
    df: DataFrame,
    lexicon: DataFrame,
    text_col: str,
    output_col: str,
    signing: SignatureScheme,
) -> DataFrame:
    spark = df.sparkSession
    digest = F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("digest")
    term_sets = df.select(
        digest,
        sliced_udf(spark, _extract_term_lists, "array<bigint>")(text_col).alias(
            "terms"
        ),
    )
    term_sets = stored(term_sets.dropDuplicates(["digest"]), "term-sets")
    terms = term_sets.select("digest", F.explode("terms").alias("term"))
    lexicon_terms = large_lookup_join(terms, lexicon.select("term"), ["term"])
    lexicon_terms = lexicon_terms.groupBy("digest").agg(
        F.sort_array(F.collect_list("term")).alias("listed")
    )
    below_min_terms = F.coalesce(F.array_size("listed"), F.lit(0)) < signing.min_terms
    fingerprint_udf = sliced_udf(spark, signing.fingerprints, "string")
    fingerprints = term_sets.join(lexicon_terms, "digest", "left").select(
        "digest",
        fingerprint_udf(
            F.when(below_min_terms, F.col("terms")).otherwise(F.col("listed"))
        ).alias("signed"),
    )
    joined = df.select(digest, F.struct("*").alias("row")).join(
        stored(fingerprints, "fingerprints"), "digest"
    )
    return joined.select(
        F.col("row").withField(output_col, F.col("signed")).alias("row")
    ).select("row.*")
