"""Word tokenisation for batches of texts."""

from __future__ import annotations

import itertools
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from twinreel.llm.arrays import (
    from_bytes,
    offsets_to_segment_ids,
    to_bytes,
    deduplicate_sorted,
)

# Same seed as Spark's ``xxhash64``, so hashes computed in Python match those computed in SQL.
HASH_SEED = 42

# Lookup tables marking which bytes are part of a word. Non-ASCII bytes always are.
NOT_WHITE_SPACE = np.array([chr(byte) not in string.whitespace for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_COMMA_OR_PERIOD = np.array([chr(byte) in ",." for byte in range(256)])
_ASCII_LETTERS = np.array([chr(byte) in string.ascii_letters for byte in range(256)])


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """Return all words in order as a string array."""
        return self.excerpts(self.starts, self.ends)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the substrings for the given byte ranges, which must be sorted and non-overlapping."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        return from_bytes(self.data, offsets).take(np.arange(0, 2 * len(starts), 2))

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def with_stops_apart(self) -> Words:
        """Return the words with any trailing comma or period after an ASCII letter split into its own token."""
        has_trailing_punct = (
            _COMMA_OR_PERIOD[self.data[self.ends - 1]]
            & _ASCII_LETTERS[self.data[np.maximum(self.ends - 2, self.starts)]]
        )
        split_indices = np.flatnonzero(has_trailing_punct)
        punct_offsets = self.ends[split_indices] - 1
        starts = np.insert(self.starts, split_indices + 1, punct_offsets)
        ends = np.insert(self.ends, split_indices, punct_offsets)
        return Words(
            self.data,
            starts,
            ends,
            self.bounds + np.searchsorted(split_indices, self.bounds),
        )

    def once_per_text(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate and sort the per-word ``codes`` within each text, returning them with per-text offsets."""
        pairs = deduplicate_sorted(
            np.sort(offsets_to_segment_ids(self.bounds) << 32 | codes)
        )
        return pairs & 0xFFFFFFFF, np.searchsorted(
            pairs, np.arange(len(self.bounds)) << 32
        )


def split_words(texts: pa.Array, word_byte_mask: np.ndarray) -> Words:
    """Split each text into maximal runs of the bytes set in ``word_byte_mask``. Null texts produce no words."""
    data, offsets = to_bytes(texts)
    is_word_byte = word_byte_mask[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def split_terms(texts: pa.Array) -> Words:
    """Split each text into lowercased runs of Unicode letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " "
    )
    return split_words(normalized, ALPHANUMERIC)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, itertools.repeat(HASH_SEED)),
        np.uint64,
        len(encoded),
    )
