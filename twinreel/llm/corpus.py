"""Read a corpus stored as a directory of Parquet tables: documents, web pages, benchmark items and labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Readers for the tables in ``path``. Each table may be a single file or a directory of files."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def pages(self) -> DataFrame:
        """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from the training data: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def labels(self) -> DataFrame:
        """Read the labels for a subset of documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
        return self._read("labels")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{table}.parquet")
