"""Queries that run each operator over a full stored corpus, given a Spark session and the corpus directory.

Texts and lists are output as digests so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinreel.llm import secret_scan, warc
from twinreel.llm.corpus import Corpus
from twinreel.llm.decontamination import detect_contamination
from twinreel.llm.encoders import LibraryEncoder
from twinreel.llm.language import train_identifier, with_language
from twinreel.llm.line_dedup import with_deduplicated_lines
from twinreel.llm.pieces import compile_model, with_round_trip
from twinreel.llm.simhash import simhash_groups
from twinreel.llm.token_shards import read_token_shards, write_token_shards
from twinreel.llm.toxicity import train_toxicity_model, with_toxicity
from twinreel.storage.workspace import new_workspace_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_ID = 2
TOXICITY_THRESHOLD = 0.7


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and group those linked by Hamming distance <= 3."""
    groups = simhash_groups(
        Corpus(spark, data_dir).documents(), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on four of five folds; the fifth is marked ``held_out``."""
    docs = (
        Corpus(spark, data_dir).documents().withColumn("held_out", _is_in_fold(0, of=5))
    )
    predictions = with_language(docs, train_identifier(docs.filter(~F.col("held_out"))))
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "bits_per_char",
        "rejected",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching benchmark items."""
    corpus = Corpus(spark, data_dir)
    return detect_contamination(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def packed_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read back each one's offset, token count and checksum."""
    path = new_workspace_path(spark, "tokens")
    encoder = LibraryEncoder(
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir), by_word=True
    )
    write_token_shards(Corpus(spark, data_dir).documents(), path, encoder, EOS_ID)
    tokenized_docs = read_token_shards(spark, path, as_bytes=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of an earlier document's, and hash the remaining text."""
    deduplicated = with_deduplicated_lines(
        Corpus(spark, data_dir).documents().select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's secrets using the rules and a network trained on rule-labelled candidates.

    A rule's span covers its full match, so the span of an assignment starts at the variable name.
    """
    docs = Corpus(spark, data_dir).documents()
    model = secret_scan.train_secret_model(
        secret_scan.label_with_rules(secret_scan.find_candidates(docs))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        start = secret["start"] - secret["lead"]
        kind_rank = F.array_position(F.lit(list(secret_scan.KINDS)), secret["kind"])
        return F.struct(
            start,
            kind_rank,
            F.concat_ws(":", secret["kind"], start, secret["end"]).alias("span"),
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    return secret_scan.with_secrets(docs, model).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULE_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*secret_scan.RULE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, with duplicate payloads as revisit records, then read back and summarise each."""
    path = new_workspace_path(spark, "archives")
    warc.write_page_archives(Corpus(spark, data_dir).pages(), path, min_revisit_bytes=0)
    return warc.summarize_archived_pages(warc.read_archives(spark, path)).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar trained on two thirds of the labels; the rest is ``held_out``."""
    corpus = Corpus(spark, data_dir)
    is_held_out = _is_in_fold(1, of=3)
    model = train_toxicity_model(
        corpus.documents(), corpus.labels().filter(~is_held_out)
    )
    return with_toxicity(corpus.documents(), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").cast("long").alias("n_clauses"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, the decoded text's digest, and whether that text matches the original."""
    transducer = compile_model(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return with_round_trip(Corpus(spark, data_dir).documents(), transducer).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
