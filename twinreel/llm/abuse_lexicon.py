"""Lexicons for the clause grammar: built-in English word classes, plus insults learned from labelled text in any language."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.llm.arrays import (
    offsets_to_segment_ids,
    hash_rows,
    slices,
    sliding_windows,
    deduplicate_sorted,
)
from twinreel.llm.clause_grammar import WordClass
from twinreel.llm.rows import stored
from twinreel.llm.tasks import map_partitions
from twinreel.llm.words import split_terms, hash_strings

# An entry of this many characters followed by "*" matches every longer word with that prefix.
STEM_CHARS = 5

# Common English words of each class. Apostrophes split words, so "t" is from "isn't" and "ll" from "I'll".
_ENGLISH_WORDS = {
    WordClass.INSULT: """
        asshole bastard bitch clown creep cretin dimwit disgusting dumb dumbass fool freak idiot idiotic idiots imbecile
        jerk loser losers moron moronic morons pathetic scum scumbag stupid trash ugly useless vermin vile worthless
    """,
    WordClass.VIOLENCE: "beat burn choke destroy harm hurt kill murder punch shoot slap stab strangle torture",
    WordClass.INTENT: "deserve deserves going gonna ll must shall should wanna want will",
    WordClass.TARGET: "her him them u ya you your yours yourself yourselves",
    WordClass.NEGATION: "cannot hardly neither never no nobody nor not t",
    WordClass.REPORTING: "accused alleged called claimed claims quoted reported said says shouted told tweeted writes wrote",
}
ENGLISH_LEXICON: Mapping[str, WordClass] = {
    entry: word_class
    for word_class, entries in _ENGLISH_WORDS.items()
    for entry in entries.split()
}

_MIN_PRECISION = 0.75
# Log-likelihood ratio threshold. The probability of a term reaching it by chance is below 1 in 20,000.
_MIN_EVIDENCE = 10.0
_REJECTION_MARGIN = 2


def classify_words(
    vocabulary: pa.Array, entries: pa.Array, classes: np.ndarray
) -> np.ndarray:
    """Look up each word's class by exact match, falling back to its stem and then to ``WordClass.OTHER``."""
    indices = pc.coalesce(
        pc.index_in(vocabulary, entries), pc.index_in(_stem_words(vocabulary), entries)
    )
    return np.append(classes, WordClass.OTHER)[
        indices.fill_null(len(classes)).to_numpy()
    ]


def learn_lexicon(
    labelled_docs: DataFrame,
    toxic_rate: float,
    seed: Mapping[str, WordClass],
    max_terms: int,
) -> dict[str, WordClass]:
    """Extend the ``seed`` lexicon with up to ``max_terms`` insults: words and stems that predict the ``toxic`` label.

    A term needs at least 75% precision and must be statistically significant against the base rate ``toxic_rate``.
    Any rare word in a heavily duplicated toxic text would pass both tests, so toxic texts are deduplicated by the
    words on either side of the term. A seed insult is removed if it occurs mostly in clean texts, for example because
    it is an ordinary word in another language.
    """
    counts = map_partitions(
        labelled_docs, _count_terms, "term string, n_toxic bigint, n_clean bigint"
    )
    counts = counts.groupBy("term").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
    )
    n_texts = F.col("n_toxic") + F.col("n_clean")

    def llr_component(count_col: str, expected_rate: float) -> Column:
        return F.when(
            F.col(count_col) > 0,
            F.col(count_col) * F.log(F.col(count_col) / (n_texts * expected_rate)),
        ).otherwise(0.0)

    log_likelihood_ratio = llr_component("n_toxic", toxic_rate) + llr_component(
        "n_clean", 1 - toxic_rate
    )
    min_precision = max(_MIN_PRECISION, (1 + toxic_rate) / 2)
    is_predictive = (F.col("n_toxic") >= min_precision * n_texts) & (
        log_likelihood_ratio >= _MIN_EVIDENCE
    )
    is_seed_insult = F.col("term").isin(
        [entry for entry, word_class in seed.items() if word_class == WordClass.INSULT]
    )
    is_rejected = is_seed_insult & (
        F.col("n_clean") >= F.col("n_toxic") + _REJECTION_MARGIN
    )
    counts = stored(counts.filter(is_predictive | is_rejected), "term-counts")

    candidates = [
        row.term
        for row in counts.filter(is_predictive)
        .orderBy(-log_likelihood_ratio, "term")
        .limit(max_terms)
        .collect()
    ]
    contexts = map_partitions(
        labelled_docs.filter("toxic"),
        partial(_hash_contexts, candidates),
        "term string, context bigint",
    )
    context_counts = counts.join(contexts.distinct().groupBy("term").count(), "term")
    learned_rows = (
        context_counts.withColumn("n_toxic", F.col("count"))
        .filter(is_predictive)
        .collect()
    )
    rejected_terms = {row.term for row in counts.filter(is_rejected).collect()}
    return {row.term: WordClass.INSULT for row in learned_rows} | {
        entry: seed[entry] for entry in seed if entry not in rejected_terms
    }


def _stem_words(vocabulary: pa.Array) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(vocabulary, 0, STEM_CHARS), "*", ""
    )
    return pc.if_else(
        pc.greater(pc.utf8_length(vocabulary), STEM_CHARS), stems, vocabulary
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (True, False):
            for words in map(
                split_terms,
                slices(batch["text"].filter(pc.equal(batch["toxic"], is_toxic))),
            ):
                vocabulary, word_ids = words.vocabulary()
                word_ids, offsets = words.once_per_text(word_ids)
                terms = pa.concat_arrays(
                    [vocabulary, _stem_words(vocabulary)]
                ).dictionary_encode()
                term_ids = terms.indices.to_numpy().reshape(2, -1)[:, word_ids]
                counts = np.bincount(
                    deduplicate_sorted(
                        np.sort(offsets_to_segment_ids(offsets) << 32 | term_ids, None)
                    )
                    & 0xFFFFFFFF
                )
                counts_by_label = {
                    "n_toxic": counts * is_toxic,
                    "n_clean": counts * (not is_toxic),
                }
                yield pa.record_batch({"term": terms.dictionary, **counts_by_label})


def _hash_contexts(
    candidates: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum hash of the two adjacent words per text and candidate term. Duplicate texts get the same hash."""
    candidate_terms = pa.array(candidates, pa.string())
    for words in (
        split_terms(texts) for batch in batches for texts in slices(batch["text"])
    ):
        (vocabulary, word_ids), text_ids = words.vocabulary(), offsets_to_segment_ids(
            words.bounds
        )
        padded_hashes = np.insert(hash_strings(vocabulary)[word_ids], words.bounds, 0)
        context_hashes = hash_rows(
            sliding_windows(padded_hashes, 3)[np.arange(len(word_ids)) + text_ids, ::2]
        ).view(np.int64)
        for terms in (vocabulary, _stem_words(vocabulary)):
            mask = pc.is_in(terms, candidate_terms).to_numpy(zero_copy_only=False)[
                word_ids
            ]
            occurrences = pa.table(
                {
                    "text": text_ids[mask],
                    "term": terms.take(word_ids[mask]),
                    "context": context_hashes[mask],
                }
            )
            min_hashes = occurrences.group_by(
                ["text", "term"], use_threads=False
            ).aggregate([("context", "min")])
            yield from min_hashes.drop_columns("text").rename_columns(
                ["term", "context"]
            ).to_batches()
