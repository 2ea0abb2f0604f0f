"""SentencePiece encoding and decoding of DataFrame columns, using :mod:`twinreel.llm.piece_transducer`.

The model file is loaded and compiled on the driver, then broadcast. Rows are processed independently, regardless of
their ids or any duplicates, so there is no shuffle and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from twinreel.llm.arrays import build_struct_array
from twinreel.llm.piece_model import load_model
from twinreel.llm.piece_transducer import PieceTransducer
from twinreel.llm.tasks import sliced_udf, with_text_fields


def compile_model(path: str) -> PieceTransducer:
    """Compile a ``.model`` file into a transducer."""
    return PieceTransducer(load_model(path))


def with_piece_ids(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Add an ``ids`` column with the piece ids of the full ``text``, without BOS or EOS ids.

    Null or empty text gives an empty array. Time and memory are linear in text length, even for text without spaces.
    Ties between shortest paths are broken in favour of the longer last piece.
    """
    return docs.withColumn(
        "ids", sliced_udf(docs.sparkSession, transducer.encode, "array<int>")("text")
    )


def with_decoded_text(df: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``.

    A null or empty array decodes to an empty string, control ids produce no text, and null or out-of-vocabulary ids
    are treated as the unknown piece.
    """
    return df.withColumn(
        "decoded", sliced_udf(df.sparkSession, transducer.decode, "string")("ids")
    )


def with_round_trip(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Add the columns of :func:`with_piece_ids` and :func:`with_decoded_text` in a single Python UDF pass.

    ``decoded`` differs from ``text`` if normalisation changes the text, if a character is unknown to a model without
    byte pieces, or if the text contains U+2581, which decodes to a space.
    """
    return with_text_fields(
        docs, partial(_round_trip, transducer), "ids array<int>, decoded string"
    )


def _round_trip(transducer: PieceTransducer, texts: pa.Array) -> pa.Array:
    ids = transducer.encode(texts)
    return build_struct_array(ids=ids, decoded=transducer.decode(ids))
