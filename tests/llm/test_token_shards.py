"""Test that token IDs round-trip through bit-packed shards and match the tokenizer output exactly."""

from __future__ import annotations

import io
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from twinreel.llm import queries
from twinreel.llm.bitpack import ShardReader, ShardWriter, min_bit_width, pack, unpack
from twinreel.llm.encoders import LibraryEncoder, WordCache
from twinreel.llm.files import open_input_file
from twinreel.llm.pieces import compile_model
from twinreel.llm.token_shards import read_token_shards, write_token_shards


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(queries.tokenizer_path(queries.WORD_TOKENIZER), by_word=True)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def serialize_shard(ids: np.ndarray, doc_offsets: list[int], bits: int) -> bytes:
    stream = io.BytesIO()
    writer = ShardWriter(stream, bits, block_ids=20)
    writer.add(
        pa.array([None, *range(len(doc_offsets) - 2)], pa.int64()),
        ids,
        np.array(doc_offsets),
    )
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    for count in (0, 1, 8, 21):
        ids = np.append(
            np.random.default_rng(bits).integers(2**bits, size=count), 2**bits - 1
        )[1:]
        packed_int = sum(
            int(value) << bits * position for position, value in enumerate(ids)
        )
        assert pack(ids, bits) == packed_int.to_bytes((count * bits + 7) // 8, "little")
        assert unpack(pack(ids, bits), bits, count).tolist() == ids.tolist()


def test_bit_width_is_minimal_and_overflow_raises():
    assert [
        min_bit_width(vocab_size) for vocab_size in (1, 2, 3, 32_000, 32_768, 32_769)
    ] == [1, 1, 2, 15, 15, 16]
    with pytest.raises(ValueError, match="fit"):
        pack(np.array([8]), 3)


def test_shard_supports_random_access_by_range_and_document():
    ids = np.arange(100, 170)
    shard = ShardReader(
        pa.BufferReader(serialize_shard(ids, [0, 3, 3, 45, 70], bits=11))
    )
    assert all(
        shard.read(start, end).tolist() == ids[start:end].tolist()
        for start in range(71)
        for end in range(start, 71, 5)
    )
    assert shard.doc_ids.to_pylist() == [None, 0, 1, 2]
    assert [len(shard.document(i)) for i in range(4)] == [3, 0, 42, 25]


def test_corruption_is_detected_and_other_blocks_remain_readable():
    content = serialize_shard(np.arange(70), [0, 70], bits=7)
    # Deliberately corrupted for the test.
    shard = ShardReader(pa.BufferReader(b"\xff" + content[1:]))
    assert shard.read(20, 22).tolist() == [20, 21]
    with pytest.raises(ValueError, match="block 0"):
        shard.document(0)
    with pytest.raises(ValueError, match="not a complete file"):
        ShardReader(pa.BufferReader(content[:-1]))


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.text(" \n\x1c\x85\xa0'sΣé\u0301a1<|>,.")
        | st.just("a<|endoftext|> b"),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_uncached_words_are_batched_unless_one_collides_with_separator(
    library_ids, monkeypatch
):
    fresh_encoder = LibraryEncoder(
        queries.tokenizer_path(queries.WORD_TOKENIZER), by_word=True
    )
    fallback_batch_sizes = []
    encode_whole = fresh_encoder._encode_whole
    monkeypatch.setattr(
        fresh_encoder,
        "_encode_whole",
        lambda words: fallback_batch_sizes.append(len(words)) or encode_whole(words),
    )
    for text in (
        f"{generate_text(1, 300)} \xa0 \u0301x <|endoftext|> it's",
        "q1 \x01 q2\x01",
    ):
        assert fresh_encoder.encode(pa.array([text])).to_pylist() == [library_ids(text)]
    assert fallback_batch_sizes == [3]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = queries.tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        LibraryEncoder(path, by_word=True)
    expected = Tokenizer.from_file(path).encode("a  b", add_special_tokens=False).ids
    assert LibraryEncoder(path).encode(pa.array(["a  b", None])).to_pylist() == [
        expected,
        [],
    ]


def test_cache_evicts_least_recently_used_words():
    cache_misses = []

    def encode_as_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_lengths, capacity=2)
    for word in ("a", "bb", "a", "ccc", "a", "bb"):
        assert cache.encode(pa.array([word, word]), np.array([0, 2])).to_pylist() == [
            [len(word)] * 2
        ]
    assert cache_misses == ["a", "bb", "ccc", "bb"]


def test_all_edge_case_rows_are_written_in_doc_id_order(
    spark, tmp_path, encoder, library_ids
):
    path = str(tmp_path / "with space")
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    write_token_shards(docs_df, path, encoder, end_id=2, shard_ids=10, block_ids=1_000)
    rows = read_token_shards(spark, path).toArrow().sort_by("start").to_pylist()
    expected = [
        (doc_id, library_ids(text) + [2]) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert collect_sorted_rows(
        (row["doc_id"], row["ids"]) for row in rows
    ) == collect_sorted_rows(expected)
    assert [row["doc_id"] for row in rows] == [None] * 3 + sorted(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS if doc_id is not None
    )
    assert [row["start"] for row in rows] == np.cumsum(
        [0] + [len(row["ids"]) for row in rows[:-1]]
    ).tolist()


def test_piece_ids_use_15_bits_and_large_partitions_split_into_shards(
    spark, tmp_path, library_pieces
):
    rows = [(n, generate_text(n, 40) * 10_000) for n in range(8)]
    transducer = compile_model(queries.tokenizer_path(queries.PIECE_MODEL))
    write_token_shards(
        documents(spark, rows), str(tmp_path / "ids"), transducer, end_id=2, shard_ids=1
    )
    manifest = pq.read_table(tmp_path / "ids" / "manifest").sort_by("start").to_pylist()
    assert len(manifest) == len(rows) and manifest[1]["start"] == manifest[0]["n_ids"]
    with open_input_file(str(tmp_path / "ids" / manifest[7]["name"])) as file:
        assert (
            ShardReader(file).bits == 15
            and file.size() < manifest[7]["n_ids"] * 15.1 / 8
        )
        assert (
            library_pieces.decode(ShardReader(file).document(0).tolist()) == rows[7][1]
        )


def test_empty_table_creates_output_dir_that_cannot_be_overwritten(
    spark, tmp_path, encoder
):
    write_token_shards(documents(spark, []), str(tmp_path / "ids"), encoder, end_id=2)
    assert read_token_shards(spark, str(tmp_path / "ids")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(
            documents(spark, [(1, "a")]), str(tmp_path / "ids"), encoder, end_id=2
        )


def test_stored_corpus_matches_reference(spark, recorded, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(recorded, "documents", "doc_id", "text")
    ):
        ids = np.array(library_ids(text) + [2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.packed_token_ids(spark, recorded), expected)
