"""A bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

All numbers are little-endian. The file layout is:

1. Data blocks. Each holds ``block_ids`` ids of ``bits`` bits, least significant bit first; only the last may hold fewer.
2. The byte offset of each block plus the end offset (8 bytes each), then each block's CRC-32 (4 bytes).
3. The token offset of each document plus the total token count (8 bytes each).
4. The document ids (8 bytes each), then their non-null flags (1 byte each).
5. Trailer: the block and document counts (8 bytes each), ``block_ids`` and ``bits`` (4 bytes each), and ``MAGIC``.
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from twinreel.llm.arrays import lengths_to_offsets

MAGIC = b"PACKIDS1"
IDS_PER_BLOCK = 1 << 16

_TRAILER = struct.Struct("<QQII8s")
# A group of eight ids is byte-aligned at any bit width, so each position in a group has a fixed shift.
_IDS_PER_GROUP = 8


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each (at most 32), zero-padding the result to a byte boundary."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bits:
        raise ValueError(f"an id doesn't fit into {bits} bits")
    groups = np.pad(ids.astype(np.uint64), (0, -len(ids) % _IDS_PER_GROUP)).reshape(
        -1, _IDS_PER_GROUP
    )
    packed = np.zeros((len(groups), bits), np.uint8)
    for position in range(_IDS_PER_GROUP):
        first_byte, shift = divmod(position * bits, 8)
        shifted = (
            (groups[:, position] << np.uint64(shift))
            .astype("<u8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= shifted[:, byte]
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """Decode the first ``count`` ids from ``data`` produced by :func:`pack`."""
    n_groups = -(-count // _IDS_PER_GROUP)
    padded = data.ljust((n_groups + 1) * bits + 8, b"\0")
    ids = np.empty((n_groups, _IDS_PER_GROUP), np.uint32)
    for position in range(_IDS_PER_GROUP):
        first_byte, shift = divmod(position * bits, 8)
        words = np.ndarray(n_groups, "<u8", padded, first_byte, strides=(bits,))
        ids[:, position] = words >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return ids.ravel()[:count]


class ShardWriter:
    """Sequential writer for one shard file. Buffers less than one block of ids, plus 17 bytes per document."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int = IDS_PER_BLOCK):
        self.n_documents = self.n_ids = 0
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.empty(0, np.int32)
        self._block_bytes: list[int] = []
        self._checksums: list[int] = []
        self._doc_ids = [pa.array([], pa.int64())]
        self._lengths = [np.empty(0, np.int64)]

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given as flat ``token_ids`` and per-document ``offsets``."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(offsets))
        self.n_documents += len(doc_ids)
        self.n_ids += len(token_ids)
        self._pending = np.append(self._pending, token_ids)
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the index and trailer."""
        if len(self._pending):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        for section in (
            lengths_to_offsets(self._block_bytes).astype("<i8"),
            np.array(self._checksums, "<u4"),
            lengths_to_offsets(np.concatenate(self._lengths)).astype("<i8"),
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
        ):
            self._stream.write(section.tobytes())
        self._stream.write(
            _TRAILER.pack(
                len(self._checksums),
                self.n_documents,
                self._block_ids,
                self._bits,
                MAGIC,
            )
        )

    def _write_block(self) -> None:
        block, self._pending = (
            pack(self._pending[: self._block_ids], self._bits),
            self._pending[self._block_ids :],
        )
        self._stream.write(block)
        self._block_bytes.append(len(block))
        self._checksums.append(zlib.crc32(block))


class ShardReader:
    """Random-access reader for one shard file. Document ``doc_ids[i]`` spans tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER.size
        trailer = (
            file.read_at(_TRAILER.size, trailer_offset) if trailer_offset >= 0 else b""
        )
        if not trailer.endswith(MAGIC):
            raise ValueError("not a complete file of packed ids")
        n_blocks, n_documents, self._block_ids, self.bits, _ = _TRAILER.unpack(trailer)
        index_dtype = np.dtype(
            [
                ("offsets", "<i8", (n_blocks + 1,)),
                ("checksums", "<u4", (n_blocks,)),
                ("bounds", "<i8", (n_documents + 1,)),
                ("doc_ids", "<i8", (n_documents,)),
                ("has_id", "?", (n_documents,)),
            ]
        )
        index = np.frombuffer(
            file.read_at(index_dtype.itemsize, trailer_offset - index_dtype.itemsize),
            index_dtype,
        )[0]
        self._offsets = index["offsets"]
        self._checksums = index["checksums"]
        self.bounds = index["bounds"].copy()
        self.doc_ids = pa.array(index["doc_ids"].copy(), mask=~index["has_id"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the required blocks and verifying their checksums."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"ids {start} to {stop} of {self.bounds[-1]}")
        first_block, offset = divmod(start, self._block_ids)
        blocks = [
            self._block(block_index)
            for block_index in range(first_block, -(-stop // self._block_ids))
        ]
        return np.concatenate([np.empty(0, np.uint32), *blocks])[
            offset : offset + stop - start
        ]

    def document(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at ``doc_index`` in this shard."""
        return self.read(self.bounds[doc_index], self.bounds[doc_index + 1])

    def _block(self, block_index: int) -> np.ndarray:
        start, end = self._offsets[block_index : block_index + 2]
        data = self._file.read_at(end - start, start)
        if zlib.crc32(data) != self._checksums[block_index]:
            raise ValueError(f"block {block_index} is damaged")
        return unpack(
            data,
            self.bits,
            min(self._block_ids, self.bounds[-1] - block_index * self._block_ids),
        )
