"""Convert raw documents to token ids: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.

Each stage reads the full output of the previous stage, and its result is written to shared storage before the next
one starts, so losing an executor recomputes at most part of one stage. Every stage except the last preserves its input
columns. See each stage's operator for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinreel.llm.corpus import Corpus
from twinreel.llm.decontamination import drop_contaminated
from twinreel.llm.language import drop_rejected, train_identifier
from twinreel.llm.line_dedup import drop_shared_lines
from twinreel.llm.pieces import compile_model, with_round_trip
from twinreel.llm.queries import PIECE_MODEL, tokenizer_path
from twinreel.llm.simhash import drop_near_duplicates
from twinreel.session import build_session
from twinreel.storage.workspace import removing_workspaces, staged


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages learned from the input's ``lang`` labels."""
    return drop_rejected(docs, train_identifier(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping the first document's. No row is dropped; null text becomes empty."""
    deduplicated_df = drop_shared_lines(docs, min_documents=2, min_chars=10)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster (Hamming distance up to 3). All empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the corpus's benchmark."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, adding ``n_tokens`` and ``round_trip`` (whether they decode to the text)."""
    encoded_df = with_round_trip(docs, compile_model(tokenizer_path(PIECE_MODEL)))
    new_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "round_trip": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    return encoded_df.withColumns(new_columns).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the corpus in ``sf_dir``."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it with SentencePiece."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    with removing_workspaces():
        run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
