"""Test that the SentencePiece transducer encodes and decodes like the sentencepiece library."""

from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from twinreel.llm import queries
from twinreel.llm.piece_model import PieceType
from twinreel.llm.pieces import (
    compile_model,
    with_decoded_text,
    with_piece_ids,
    with_round_trip,
)

TEXTS = st.lists(
    st.text() | st.text(" \n▁aeinrst-=*é日🎬") | st.text(" a", max_size=200), min_size=1
)


@pytest.fixture(scope="module")
def transducer():
    return compile_model(queries.tokenizer_path(queries.PIECE_MODEL))


def field(number: int, value: int | bytes) -> bytes:
    """Encode a varint or length-delimited protobuf field."""

    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    is_varint = isinstance(value, int)
    return (
        varint(8 * number) + varint(value)
        if is_varint
        else varint(8 * number + 2) + varint(len(value)) + value
    )


def build_random_model(
    seed: int, is_bpe: bool, normalizer_spec: bytes = b"", more: tuple = ()
) -> bytes:
    """Build a serialized model of random pieces over a tiny alphabet. BPE scores have ties and ignore merge order."""
    rng = random.Random(seed)
    texts = sorted(
        {
            *"▁abc",
            *("".join(rng.choices("▁abc", k=rng.randint(2, 4))) for _ in range(90)),
        }
    )
    pieces = [
        (text, -rng.randint(1, 9 if is_bpe else 4_000) / 256, PieceType.NORMAL)
        for text in texts
    ]
    entries = [
        field(
            1,
            field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + field(3, piece_type),
        )
        for text, score, piece_type in [
            ("<unk>", 0, PieceType.UNKNOWN),
            ("<s>", 0, PieceType.CONTROL),
            *pieces,
            *more,
        ]
    ]
    return (
        b"".join(entries)
        + field(2, field(3, 2 if is_bpe else 1))
        + field(3, normalizer_spec)
    )


def assert_matches_sentencepiece(model: bytes, tmp_path, texts: list[str]) -> None:
    (tmp_path / "model").write_bytes(model)
    compiled_model = compile_model(str(tmp_path / "model"))
    reference = SentencePieceProcessor(model_proto=model)
    ids = compiled_model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert compiled_model.decode(ids).to_pylist() == [
        reference.decode(row) or "" for row in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_encode_matches_sentencepiece(transducer, library_pieces, texts):
    assert transducer.encode(pa.array(texts)).to_pylist() == library_pieces.encode(
        texts
    )


def test_encode_matches_sentencepiece_on_random_piece_sequences(
    transducer, library_pieces
):
    rng = random.Random(0)
    texts = [
        library_pieces.decode(rng.choices(range(259, limit), k=40))
        for limit in (600, 5_000, 32_000) * 300
    ]
    assert transducer.encode(pa.array(texts)).to_pylist() == library_pieces.encode(
        texts
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), min_size=1)
)
def test_decode_matches_sentencepiece(transducer, library_pieces, ids):
    assert transducer.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library_pieces.decode(ids)
    ]


@pytest.mark.parametrize("is_bpe", [True, False], ids=["bpe", "unigram"])
@pytest.mark.parametrize(("add_prefix", "squeeze"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_models_without_byte_fallback_match_sentencepiece(
    tmp_path, is_bpe, add_prefix, squeeze
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaabbbccc  ▁x日"[:size], k=n))
        for n in range(150)
        for size in (9, 11, 14)
    ]
    model = build_random_model(
        2 * add_prefix + squeeze, is_bpe, field(3, add_prefix) + field(4, squeeze)
    )
    assert_matches_sentencepiece(model, tmp_path, [*texts, " ", "  a  "])


def test_applies_model_normalization_rules(tmp_path):
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf", add_dummy_prefix=True, escape_whitespaces=True
    )
    texts = [
        "ＡＢ\u3000ｃ",
        "a\u0301 A\u030a ㏄ ª",
        "\x01",
        "a\tb\u200b\0c",
        "",
        "ⓐ",
        "a",
        "\u0301b",
    ]
    assert_matches_sentencepiece(
        build_random_model(0, False, normalizer.serialized_normalizer_spec()),
        tmp_path,
        texts,
    )


@pytest.mark.parametrize("is_bpe", [True, False], ids=["bpe", "unigram"])
@pytest.mark.parametrize("rule_name", ["identity", "nmt_nfkc_cf"])
def test_user_defined_pieces_are_not_normalized_or_merged(tmp_path, is_bpe, rule_name):
    literals = ["<M>", "<M><M>", "M>a", "▁cabca", "bbbca", "\n", "Ａ", "\u0301日"]
    rng = random.Random(2)
    fragments = [*literals, *"aabbcc  <M>Aｂ", " cabca"]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(600)]
    normalizer = SentencePieceNormalizer(
        rule_name=rule_name, add_dummy_prefix=True, escape_whitespaces=True
    )
    user_defined_pieces = tuple(
        (literal, 0, PieceType.USER_DEFINED) for literal in literals
    )
    model = build_random_model(
        1, is_bpe, normalizer.serialized_normalizer_spec(), user_defined_pieces
    )
    assert_matches_sentencepiece(
        model, tmp_path, [*texts, "cabca", "a<", "M>", "<M", ">"]
    )


def test_tied_paths_prefer_longer_last_piece(tmp_path):
    model = build_random_model(
        1,
        False,
        more=(("x", -1, PieceType.NORMAL), ("xxxxx", 0, PieceType.USER_DEFINED)),
    )
    (tmp_path / "model").write_bytes(model)
    reference = SentencePieceProcessor(model_proto=model)
    texts = ["a" + "x" * n for n in range(1, 100)]
    for actual_ids, reference_ids in zip(
        compile_model(str(tmp_path / "model")).encode(pa.array(texts)),
        reference.encode(texts),
    ):
        assert actual_ids.as_py() == sorted(
            reference_ids,
            key=lambda piece_id: reference.id_to_piece(piece_id).count("x"),
        )


def test_unigram_model_skips_unused_pieces(tmp_path):
    model = build_random_model(
        0, False, more=(("▁abcab", 0, PieceType.UNUSED), ("x", 0, PieceType.UNUSED))
    )
    assert_matches_sentencepiece(model, tmp_path, ["abcab", "x abcabx"])


@pytest.mark.parametrize(
    ("piece", "reason"),
    [
        (("abcab", 0, PieceType.UNUSED), "unused"),
        (("a b", 0, PieceType.USER_DEFINED), "unescaped"),
    ],
)
def test_rejects_unsupported_model(tmp_path, piece, reason):
    (tmp_path / "model").write_bytes(build_random_model(0, True, more=(piece,)))
    with pytest.raises(ValueError, match=reason):
        compile_model(str(tmp_path / "model"))


def test_edge_case_documents_round_trip_exactly(spark, transducer, library_pieces):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    expected = collect_sorted_rows(
        (doc_id, library_pieces.encode(text or ""), text or "")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    for df in (
        with_round_trip(docs, transducer),
        with_decoded_text(with_piece_ids(docs, transducer), transducer),
    ):
        assert collect_sorted_rows(df.select("doc_id", "ids", "decoded")) == expected
        assert "Exchange" not in get_physical_plan(df)


def test_decode_handles_null_arrays_and_invalid_ids(spark, transducer):
    decoded_df = with_decoded_text(
        create_df(spark, [(None,), ([],), ([None, -1, 32_000],)], "ids array<int>"),
        transducer,
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "", " \u2047 " * 3]


def test_recorded_corpus_round_trips(spark, recorded, library_pieces):
    rows = read_table_rows(recorded, "documents", "doc_id", "text")
    actual = queries.piece_round_trip(spark, recorded).select(
        "doc_id", "ids", "round_trip"
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        (doc_id, library_pieces.encode(text), True) for doc_id, text in rows
    )
