"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring (min, +).

A text is encoded by the shortest path through ``text ∘ normaliser ∘ lexicon ∘ pairs ∘ fallback``:

* The *lexicon* is the closure of a byte trie of the pieces, plus an arc that accepts any character without a piece of
  its own. Composing it with a text gives a lattice whose states are the text's byte positions.
* In a unigram model, a piece's weight is its negative log-probability, and any piece may follow any other.
* BPE has no weights, but its outputs form a regular language: a piece sequence is a valid BPE encoding if and only if
  every adjacent pair is one (Berglund, Martens and van der Merwe, 2024). The *pairs* acceptor assigns weight 0 to
  valid pairs and infinity to all others, which leaves one finite path. Its arcs are computed lazily.
* A user-defined piece, such as ``<mask>``, is an arc with a lower weight than all others. BPE never merges across or
  within one, so in BPE models each leftmost-longest occurrence is a separate segment.
* The *fallback* encodes unknown characters as byte pieces or, if the model has none, collapses each run of them into
  one unknown id.

A token cannot span two bytes that are never adjacent in any piece. Texts are split at those boundaries, and the
lattices of all uncached segments are searched together, position by position.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache, cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from twinreel.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    build_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    to_bytes,
    flatten_list_array,
)
from twinreel.llm.encoders import WordCache
from twinreel.llm.piece_model import (
    PieceType,
    PieceModel,
    iter_leftmost_matches,
    find_literal_ends,
)

# In a unigram model, an unknown character scores this much less than the least likely piece.
_UNKNOWN_PENALTY = 10.0
# In a unigram model, a user-defined piece scores this much for each byte after the first.
_USER_DEFINED_BONUS = 0.1
# Maximum depth of the vectorised search. Longer segments are too rare to justify array operations per extra byte.
_LOCKSTEP_BYTES = 64
_PAIR_CACHE_SIZE = 1 << 18
_ARCS_PER_BATCH = 1 << 16
_SENTINEL_BYTE = b"\xff"
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class PieceTransducer:
    """Encodes and decodes batches of texts with the same results as the ``sentencepiece`` library.

    The only exception is a tie between two unigram paths, where the library's result depends on rounding errors.
    """

    def __init__(self, model: PieceModel):
        self.vocabulary_size = len(model.pieces)
        self._model = model
        self._kinds = np.array(model.kinds)
        self._unknown = model.kinds.index(PieceType.UNKNOWN)
        normal, user_defined = (
            np.flatnonzero(self._kinds == kind)
            for kind in (PieceType.NORMAL, PieceType.USER_DEFINED)
        )
        piece_to_id = {
            model.pieces[piece_id]: int(piece_id)
            for piece_id in (*normal, *user_defined)
        }
        self._unmergeable = (
            [model.pieces[piece_id] for piece_id in user_defined]
            if model.is_bpe
            else []
        )
        self._byte_ids = np.array(
            sorted(
                np.flatnonzero(self._kinds == PieceType.BYTE),
                key=model.pieces.__getitem__,
            )
        )

        self._weights = (
            np.zeros(len(model.pieces)) if model.is_bpe else -np.array(model.scores)
        )
        lengths = np.array([len(model.pieces[piece_id]) for piece_id in user_defined])
        if model.is_bpe:
            # Square the lengths so that a whole piece has a lower weight than any split into shorter pieces.
            self._weights[user_defined] = -(lengths**2)
        else:
            self._weights[user_defined] = (-_USER_DEFINED_BONUS * (lengths - 1)).astype(
                np.float32
            )
            self._weights[self._unknown] = (
                self._weights[normal].max() + _UNKNOWN_PENALTY
            )

        # Each trie state is a piece prefix. The transition at index n leads to state n + 1.
        prefixes = sorted(
            {
                piece[:length]
                for piece in piece_to_id
                for length in range(len(piece) + 1)
            }
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        self._transitions = pd.Index(
            [prefix_to_state[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._outputs = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for pair in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            self._joinable[tuple(pair)] = True

    def __getstate__(self) -> dict[str, object]:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_memory", "_pair_weight")
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of 32-bit ids. A null text gives an empty list."""
        data, offsets = to_bytes(self._model.normaliser.apply(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        if self._unmergeable:
            for start, end in iter_leftmost_matches(
                find_literal_ends(self._unmergeable, data, offsets)
            ):
                is_boundary[start], is_boundary[start + 1 : end], is_boundary[end] = (
                    True,
                    False,
                    True,
                )
        segment_offsets = np.flatnonzero(is_boundary)
        encoded = self._memory.encode(
            from_bytes(data, segment_offsets), np.searchsorted(segment_offsets, offsets)
        )
        return encoded if len(self._byte_ids) else self._with_merged_unknowns(encoded)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text by inverting the transducer. Each invalid UTF-8 byte becomes U+FFFD."""
        ids, offsets = flatten_list_array(id_lists, missing=self._unknown)
        ids = np.where(
            (ids >= 0) & (ids < self.vocabulary_size), ids, self._unknown
        ).astype(np.int32)
        data, piece_offsets = to_bytes(self._meanings.take(ids))
        content, texts = data.tobytes(), []
        for start, end in pairwise(offsets.tolist()):
            text_bytes = content[
                piece_offsets[start]
                + self._added_spaces(ids[start:end]) : piece_offsets[end]
            ]
            try:
                texts.append(text_bytes.decode())
            except UnicodeDecodeError:
                texts.append(
                    text_bytes.decode(errors="surrogateescape").translate(
                        _ESCAPED_BYTES
                    )
                )
        return pa.array(texts, pa.string())

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache(self._shortest_paths)

    @cached_property
    def _meanings(self) -> pa.Array:
        return pa.array(self._model.pieces, pa.large_binary())

    @cached_property
    def _pair_weight(self) -> Callable[[int], float]:
        """The weight function for adjacent pieces, keyed by ``left_id * vocabulary_size + right_id``."""
        if not self._model.is_bpe:
            return lambda pair_key: 0.0
        acceptor = _PairAcceptor(self._model)
        return lru_cache(_PAIR_CACHE_SIZE)(
            lambda pair_key: acceptor.weight(*divmod(pair_key, self.vocabulary_size))
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compose the lexicon with the segments. Return rows of arc starts, ends and piece ids, longer pieces last."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        segment_ends = offsets[1:][offsets_to_segment_ids(offsets)]
        fallback_ends = np.zeros(len(data), np.int64)
        fallback_ends[char_starts] = np.append(char_starts[1:], len(data))
        arcs = []
        starts = char_starts
        states = np.zeros(len(char_starts), np.int64)
        depth = 0
        while len(starts):
            states = (
                self._transitions.get_indexer(states << 8 | data[starts + depth]) + 1
            )
            depth += 1
            piece_ids = self._outputs[states]
            match_starts = starts[piece_ids >= 0]
            arcs.append(
                np.array(
                    [match_starts, match_starts + depth, piece_ids[piece_ids >= 0]],
                    np.int32,
                )
            )
            fallback_ends[
                match_starts[fallback_ends[match_starts] == match_starts + depth]
            ] = 0
            is_active = (states > 0) & (starts + depth < segment_ends[starts])
            starts = starts[is_active]
            states = states[is_active]
        unk_starts = np.flatnonzero(fallback_ends)
        fallback = np.array(
            [
                unk_starts,
                fallback_ends[unk_starts],
                np.full(len(unk_starts), self._unknown),
            ],
            np.int32,
        )
        return np.hstack([fallback, *arcs])

    def _shortest_paths(self, segments: pa.Array) -> pa.Array:
        data, offsets = to_bytes(segments)
        arcs = self._lattice(data, offsets)
        depths = arcs[1] - offsets[offsets_to_segment_ids(offsets)[arcs[0]]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        depth_offsets = np.searchsorted(
            depths[order], np.arange(1, min(depths.max(), _LOCKSTEP_BYTES) + 2)
        )
        arcs = arcs[:, order]

        # Track each position's shortest distance and the start and piece id of its best incoming arc. All segments use
        # position 0 as their source. The pair weights let only one piece reach a position, so positions suffice as states.
        distances = np.full(len(data) + 1, math.inf)
        backpointers = np.zeros(len(data) + 1, np.int64)
        last_ids = np.full(len(data) + 1, self._unknown)
        sources = np.arange(len(data) + 1)
        distances[0], sources[offsets] = 0.0, 0
        for batch_start, end in pairwise(depth_offsets):
            starts, ends, piece_ids = arcs[:, batch_start:end]
            codes, pair_keys = pd.factorize(
                last_ids[sources[starts]] * self.vocabulary_size + piece_ids
            )
            pair_weights = np.fromiter(
                map(self._pair_weight, pair_keys.tolist()), float, len(pair_keys)
            )[codes]
            costs = distances[sources[starts]] + self._weights[piece_ids] + pair_weights
            np.minimum.at(distances, ends, costs)
            is_best = costs == distances[ends]
            backpointers[ends[is_best]], last_ids[ends[is_best]] = (
                starts[is_best],
                piece_ids[is_best],
            )
        for batch_start in range(depth_offsets[-1], arcs.shape[1], _ARCS_PER_BATCH):
            for start, end, piece_id in arcs[
                :, batch_start : batch_start + _ARCS_PER_BATCH
            ].T.tolist():
                source = sources.item(start)
                pair_weight = self._pair_weight(
                    last_ids.item(source) * self.vocabulary_size + piece_id
                )
                cost = (
                    distances.item(source) + self._weights.item(piece_id) + pair_weight
                )
                if cost <= distances.item(end):
                    distances[end], backpointers[end], last_ids[end] = (
                        cost,
                        start,
                        piece_id,
                    )
        return self._traced(data, offsets, backpointers, last_ids)

    def _traced(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        backpointers: np.ndarray,
        last_ids: np.ndarray,
    ) -> pa.Array:
        """Backtrack from the end of each segment and return the ids on its shortest path."""
        on_path = np.zeros(len(data) + 1, bool)
        ends = offsets[1:]
        segment_starts = offsets[:-1]
        while len(ends):
            on_path[ends] = True
            is_active = backpointers[ends] > segment_starts
            ends = backpointers[ends[is_active]]
            segment_starts = segment_starts[is_active]
        ends = np.flatnonzero(on_path)
        ids = np.full(len(data), -1, np.int32)
        ids[ends - 1] = last_ids[ends]
        if len(self._byte_ids):
            ends = ends[last_ids[ends] == self._unknown]
            fallback_positions = concat_ranges(
                backpointers[ends], ends - backpointers[ends]
            )
            ids[fallback_positions] = self._byte_ids[data[fallback_positions]]
        return build_list_array(ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets])

    def _with_merged_unknowns(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_array(id_lists)
        keep_mask = np.append(
            (ids != self._unknown) | (np.roll(ids, 1) != self._unknown), True
        )
        keep_mask[offsets] = True
        return build_list_array(
            ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that decoding attributes to the normaliser and strips."""
        normaliser, n_spaces = self._model.normaliser, 0
        for piece_id in (
            ids if normaliser.add_prefix or normaliser.squeeze_spaces else ()
        ):
            if self._kinds[piece_id] == PieceType.CONTROL:
                continue
            piece = (
                b""
                if self._kinds[piece_id] in (PieceType.UNKNOWN, PieceType.BYTE)
                else self._model.pieces[piece_id]
            )
            n_spaces += piece.startswith(b" ")
            if piece != b" " or not normaliser.squeeze_spaces:
                break
        return n_spaces


class _PairAcceptor:
    """Accepts pieces that can be adjacent in BPE output. BPE always applies the leftmost highest-scoring merge."""

    def __init__(self, model: PieceModel):
        self._model = model
        entries = zip(model.pieces, model.scores, model.kinds)
        self._scores = {
            piece: score for piece, score, kind in entries if kind == PieceType.NORMAL
        }
        self._history = cache(self._merge_history)

    def weight(self, left_id: int, right_id: int) -> float:
        """Return 0 if both pieces are fully merged before any merge across their boundary applies, else infinity."""
        left_history = iter(self._history(left_id))
        right_history = iter(self._history(right_id))
        left_state = next(left_history, None)
        right_state = next(right_history, None)
        while left_state and right_state:
            boundary_score = self._scores.get(
                left_state.last + right_state.first, -math.inf
            )
            if (
                boundary_score > left_state.next_score
                and boundary_score >= right_state.next_score
            ):
                break
            if left_state.next_score == right_state.next_score == -math.inf:
                return 0.0
            if left_state.next_score >= right_state.next_score:
                left_state = next(left_history)
            else:
                right_state = next(right_history)
        return math.inf

    def _merge_history(self, piece_id: int) -> list[_MergeState]:
        """Return the merge states that build a piece from its characters, or an empty list if BPE can't reach it."""
        if self._model.kinds[piece_id] != PieceType.NORMAL:
            return [_MergeState(_SENTINEL_BYTE, _SENTINEL_BYTE, -math.inf)]
        symbols = [
            character.encode() for character in self._model.pieces[piece_id].decode()
        ]
        history = []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            history.append(
                _MergeState(symbols[0], symbols[-1], max(scores, default=-math.inf))
            )
            if history[-1].next_score == -math.inf:
                return history if len(symbols) == 1 else []
            merge_index = scores.index(history[-1].next_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]


class _MergeState(NamedTuple):
    """The first and last symbols of a partially merged piece, and the score of its next merge."""

    first: bytes
    last: bytes
    next_score: float
