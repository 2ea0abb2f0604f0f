"""A recorded dataset: a directory containing the service's six Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from twinreel import schemas
from twinreel.operators.cleaning import with_finite_payload
from twinreel.sources.topic import RecordedTopic


@dataclass(frozen=True)
class Dataset:
    """Readers for the tables in ``path``. Each table may be a single file or a directory of files."""

    spark: SparkSession
    path: str

    def history(self) -> DataFrame:
        """Read all historical events, replacing non-finite payloads with null. No other cleaning is applied."""
        return with_finite_payload(self._read("interactions", schemas.EVENT_SCHEMA))

    def csv_lines(self) -> DataFrame:
        """Read the recorded CSV files, one row per line."""
        return self._read("csv_lines", schemas.LINE_SCHEMA)

    def messages(self) -> DataFrame:
        """Read the topic messages as a batch DataFrame."""
        return self._read("topic_messages", schemas.MESSAGE_SCHEMA)

    def topic(self) -> RecordedTopic:
        """Return the topic messages as a streaming source."""
        return RecordedTopic(self.spark, self._location("topic_messages"))

    def movies(self) -> DataFrame:
        """Read the initial catalog snapshot, before any changes from the feed."""
        return self._read("movies", schemas.MOVIE_SCHEMA)

    def movie_feed(self) -> DataFrame:
        """Read the catalog change feed."""
        return self._read("movie_feed", schemas.FEED_SCHEMA)

    def erasures(self) -> DataFrame:
        """Read the user data erasure requests."""
        return self._read("erasure_requests", schemas.ERASURE_SCHEMA)

    def _location(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(table))
