"""Shared tokenizer and configuration fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from twinreel.llm.queries import PIECE_MODEL, tokenizer_path
from twinreel.session import settings


@pytest.fixture(scope="session")
def library_pieces() -> SentencePieceProcessor:
    """The sentencepiece library's reference tokenizer for ``PIECE_MODEL``."""
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with automatic broadcast joins enabled, then disabled to simulate a corpus too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield
