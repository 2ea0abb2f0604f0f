"""Tokenize texts into token ids, with a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from twinreel.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    slices,
    flatten_list_array,
)
from twinreel.llm.words import NOT_WHITE_SPACE, Words, split_words

# About 40 MB.
_WORD_CACHE_SIZE = 1_000_000
# The tokenizers library holds a few hundred bytes per token until a call returns.
_BYTES_PER_CALL = 1 << 17
# Delimits each word's ids when many words are encoded as one text. Chosen because it rarely occurs in real text.
_SEPARATOR = "\x01"
_BYTES_PER_JOINED_CALL = 1 << 13
_PROBE_TEXT = " One  Word's\tend,\r\n(12 3) ÉΣ \u0301x\x0b\x0c. "


class Encoder(Protocol):
    """Tokenizer interface used by the token file writer. Instances are serialized and sent to tasks."""

    vocabulary_size: int

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of 32-bit token ids for each text, or an empty list for null."""


class WordCache:
    """LRU cache of token ids by word. It affects encoding speed only, never the result."""

    def __init__(
        self,
        encode_fn: Callable[[pa.Array], pa.Array],
        capacity: int = _WORD_CACHE_SIZE,
    ):
        self._encode = encode_fn
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._idle_calls = np.empty(0, np.int32)

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return the concatenated token ids for each segment of ``words`` delimited by ``offsets``."""
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        is_miss = np.ones(len(encoded.dictionary), bool)
        is_miss[dict_indices[hits]] = False
        new_words = encoded.dictionary.filter(is_miss)

        cache_indices = np.empty(len(is_miss), np.int64)
        cache_indices[dict_indices[hits]], cache_indices[is_miss] = hits, len(
            self._words
        ) + np.arange(len(new_words))
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._encode, slices(new_words, _BYTES_PER_JOINED_CALL))]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._idle_calls = np.pad(self._idle_calls + 1, (0, len(new_words)))
        self._idle_calls[cache_indices] = 0

        ids, word_offsets = flatten_list_array(
            self._ids.take(cache_indices).take(encoded.indices)
        )
        if len(self._words) > self._capacity:
            self._forget()
        return build_list_array(ids, word_offsets[offsets])

    def _forget(self) -> None:
        """Evict the least recently used words. Freeing a quarter of the capacity at once keeps copying infrequent."""
        keep = np.argsort(self._idle_calls, kind="stable")[
            : self._capacity - self._capacity // 4
        ]
        self._words, self._ids, self._idle_calls = (
            self._words.take(keep),
            self._ids.take(keep),
            self._idle_calls[keep],
        )


class LibraryEncoder:
    """Encoder backed by a ``tokenizers`` file, applied without special tokens, truncation or padding.

    The file is read on the driver, so executors don't need access to it. ``by_word`` is several times faster and
    produces the same ids if the tokenizer discards whitespace and splits both on whitespace and between a letter and a
    comma or period. A check against a probe text rejects ``by_word`` for other tokenizers.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        tokenizer = self._load()
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        probes = [_PROBE_TEXT, *_words(pa.array([_PROBE_TEXT])).strings().to_pylist()]
        text_ids, *word_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids for text in probes
        )
        if by_word and text_ids != list(itertools.chain(*word_ids)):
            raise ValueError(
                f"white space matters to {path}, so it can't be applied by word"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of 32-bit token ids for each text, or an empty list for null."""
        if not self._by_word:
            return pa.concat_arrays(
                [
                    self._encode_whole(chunk)
                    for chunk in slices(texts.fill_null(""), _BYTES_PER_CALL)
                ]
            )
        words = _words(texts)
        return self._memory.encode(words.strings(), words.bounds)

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._load()

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode the words as one text to avoid per-text overhead, or individually if the separator is ambiguous."""
        text = f" {_SEPARATOR} ".join(["", *words.to_numpy(zero_copy_only=False), ""])
        separator, joined = self._tokenizer.encode_batch_fast(
            [_SEPARATOR, text], add_special_tokens=False
        )
        ids = np.array(joined.ids, np.int32)
        sep_indices = (
            np.flatnonzero(ids == separator.ids[0]) if len(separator) == 1 else ()
        )
        if len(sep_indices) != len(words) + 1:
            return self._encode_whole(words)
        return build_list_array(
            np.delete(ids, sep_indices), sep_indices - np.arange(len(sep_indices))
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return build_list_array(
            np.fromiter(itertools.chain.from_iterable(id_lists), np.int32),
            lengths_to_offsets([*map(len, id_lists)]),
        )


def _words(texts: pa.Array) -> Words:
    return split_words(texts, NOT_WHITE_SPACE).with_stops_apart()
