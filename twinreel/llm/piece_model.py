"""Load the pieces, scores and normaliser from a SentencePiece model file."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinreel.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    offsets_to_segment_ids,
    concat_ranges,
    to_bytes,
)

# SentencePiece's whitespace marker. This module converts it to a regular space.
SPACE_SIGN = "▁"


class PieceType(IntEnum):
    """Piece types, numbered as in the model file format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Protobuf field numbers, one line per message: model, piece, trainer spec and normaliser spec.
_PIECE = 1
_TRAINING = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_TEXT = 44
_RULES = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
# Enum values of the algorithm field.
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class Normaliser:
    """Normalises text with two sequential transducers: leftmost-longest rewrite rules, then whitespace handling.

    ``rules`` is the model's precompiled byte automaton: a double-array trie followed by its replacement strings. The
    rules do not apply to ``literals``, the user-defined pieces as they are stored in the model file.
    """

    rules: bytes = b""
    add_prefix: bool = True
    squeeze_spaces: bool = True
    literals: tuple[bytes, ...] = ()

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise texts for tokenization. Nulls are treated as empty strings."""
        texts = texts.cast(pa.string()).fill_null("")
        is_non_empty = pc.not_equal(texts, "")
        if self.rules:
            texts = self._rewritten(texts)
        if self.squeeze_spaces:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(texts, SPACE_SIGN, " ")
        if self.add_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(is_non_empty, " ", ""), texts, ""
            )
        return pc.utf8_rtrim(texts, " ") if self.squeeze_spaces else texts

    def _rewritten(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_bytes(texts)
        (trie_bytes,) = struct.unpack_from("<I", self.rules)
        outputs = np.frombuffer(self.rules, np.uint8, offset=4 + trie_bytes)
        ends, output_starts = _find_longest_matches(
            np.frombuffer(self.rules, "<u4", trie_bytes // 4, 4), data, offsets
        )
        terminators = np.flatnonzero(outputs == 0)

        sources = np.arange(len(data)) + len(outputs)
        lengths = np.ones(len(data), np.int64)
        literal_ends = find_literal_ends(self.literals, data, offsets)
        for start, end in iter_leftmost_matches(
            np.where(literal_ends > 0, literal_ends, ends)
        ):
            if not literal_ends[start]:
                sources[start], lengths[start:end] = output_starts[start], 0
                lengths[start] = (
                    terminators[terminators.searchsorted(sources[start])]
                    - sources[start]
                )
        return from_bytes(
            np.append(outputs, data)[concat_ranges(sources, lengths)],
            lengths_to_offsets(lengths)[offsets],
        )


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary, indexed by piece id. ``pieces`` holds the decoded bytes of each piece."""

    pieces: Sequence[bytes]
    scores: Sequence[float]
    kinds: Sequence[PieceType]
    is_bpe: bool
    normaliser: Normaliser


def load_model(path: str) -> PieceModel:
    """Load a ``.model`` file. Features the transducer doesn't support raise ``ValueError`` and are never approximated."""
    fields = list(_fields(Path(path).read_bytes()))
    trainer_spec, normaliser_spec, denormaliser_spec = (
        dict(_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINING, _NORMALISER, _DENORMALISER)
    )
    entries = [
        dict(_fields(value)) for field_number, value in fields if field_number == _PIECE
    ]
    kinds = [PieceType(entry.get(_KIND, PieceType.NORMAL)) for entry in entries]
    algorithm = trainer_spec.get(_ALGORITHM, _UNIGRAM)
    literals = tuple(
        entry[_TEXT]
        for entry, kind in zip(entries, kinds)
        if kind == PieceType.USER_DEFINED
    )
    unsupported = {
        "an algorithm other than unigram and BPE": algorithm not in (_UNIGRAM, _BPE),
        "merges through unused pieces": algorithm == _BPE and PieceType.UNUSED in kinds,
        "spaces at the ends of pieces": trainer_spec.get(_SPACE_AS_SUFFIX),
        "unescaped spaces": not normaliser_spec.get(_ESCAPE_SPACES, 1)
        or any(b" " in literal for literal in literals),
        "rules for decoding": denormaliser_spec.get(_RULES),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"{path} has {' and '.join(found)}")

    def decode_piece(text: bytes, kind: PieceType) -> bytes:
        if kind == PieceType.BYTE:
            return bytes([int(text.strip(b"<>"), 16)])
        if kind == PieceType.UNKNOWN:
            return trainer_spec.get(_UNKNOWN_TEXT, " \u2047 ".encode())
        return (
            b""
            if kind == PieceType.CONTROL
            else text.replace(SPACE_SIGN.encode(), b" ")
        )

    return PieceModel(
        [decode_piece(entry[_TEXT], kind) for entry, kind in zip(entries, kinds)],
        [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
        kinds,
        algorithm == _BPE,
        Normaliser(
            normaliser_spec.get(_RULES, b""),
            bool(normaliser_spec.get(_ADD_PREFIX, 1)),
            bool(normaliser_spec.get(_SQUEEZE_SPACES, 1)),
            literals,
        ),
    )


def find_literal_ends(
    literals: Sequence[bytes], data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the end offset of the longest literal starting at each byte, or 0 if none. Matches never span texts."""
    ends = np.zeros(len(data), np.int64)
    content = data.tobytes()
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(literals, key=len, reverse=True)))
    )
    for start, end in pairwise(offsets.tolist()) if literals else ():
        while match := pattern.search(content, start, end):
            ends[match.start()], start = match.end(), match.start() + 1
    return ends


def iter_leftmost_matches(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield non-overlapping ``(start, end)`` matches from left to right, given the match end offset at each byte."""
    last_end = 0
    for start in np.flatnonzero(ends).tolist():
        if start >= last_end:
            last_end = ends.item(start)
            yield start, last_end


def _find_longest_matches(
    units: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the trie from all bytes at once, returning each longest match's end (0 if none) and output offset."""

    def get_child_offset(unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 1 << 9) >> 6)

    ends = np.zeros(len(data), np.int64)
    outputs = np.zeros(len(data), np.int64)
    text_ends = offsets[1:][offsets_to_segment_ids(offsets)]
    starts = np.arange(len(data))
    nodes = np.full(len(data), get_child_offset(units[0]))
    depth = 0
    while len(starts):
        labels = data[starts + depth]
        has_child = units[nodes ^ labels] & (1 << 31 | 0xFF) == labels
        starts = starts[has_child]
        nodes = (nodes ^ labels)[has_child]
        depth = depth + 1
        is_final = units[nodes] >> 8 & 1 == 1
        nodes = nodes ^ get_child_offset(units[nodes])
        ends[starts[is_final]], outputs[starts[is_final]] = (
            starts[is_final] + depth,
            units[nodes[is_final]] & 2**31 - 1,
        )
        has_more = starts + depth < text_ends[starts]
        starts, nodes = starts[has_more], nodes[has_more]
    return ends, outputs


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each protobuf field. Varints are decoded; other values are raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (4 if wire_type == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = offset
    while message[end] & 0x80:
        end += 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[offset : end + 1])),
        end + 1,
    )
