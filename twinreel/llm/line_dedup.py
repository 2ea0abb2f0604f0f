"""Deduplicate lines across documents, such as menus and licence notices, using only built-in Spark functions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.llm.rows import join_on_row_key, pack_rows, row_key, stored
from twinreel.operators.lookup import large_lookup_join


def with_deduplicated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Add ``kept_text`` (the text without shared lines), ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are split on line feeds and normalized for comparison by trimming ASCII whitespace and lowercasing A-Z. A line
    is shared if it has at least ``min_chars`` code points after normalization and occurs in at least ``min_documents``
    documents. With ``keep_first``, the one with the smallest ``doc_id`` keeps every occurrence.

    A null or empty text counts as one empty line, and a text that loses all its lines becomes empty. Rows with the same
    id count as one document, but each is rebuilt from its own text. The same applies to rows with a null id, which are
    never treated as first. Each input row produces one output row, and time and memory are linear in text length.

    Only 128-bit hashes and positions are shuffled to find shared lines, and very common lines are salted to avoid skew.
    The texts themselves are shuffled at most once.
    """
    occurrences = stored(_hash_lines(docs, min_chars), "line-hashes")
    line_docs = occurrences.select("hash_a", "hash_b", "row_key.doc_id").distinct()
    line_stats = line_docs.groupBy("hash_a", "hash_b").agg(
        F.count("*").alias("n_documents"), F.min("doc_id").alias("first")
    )
    shared_lines = stored(
        line_stats.filter(F.col("n_documents") >= min_documents).drop("n_documents"),
        "shared-lines",
    )

    duplicates = large_lookup_join(occurrences, shared_lines, ["hash_a", "hash_b"])
    if keep_first:
        duplicates = duplicates.filter(
            ~F.col("row_key.doc_id").eqNullSafe(F.col("first"))
        )
    dropped_positions = stored(
        duplicates.groupBy("row_key").agg(F.collect_set("position").alias("dropped")),
        "dropped-lines",
    )

    joined = join_on_row_key(
        pack_rows(docs.drop("kept_text", "n_lines", "n_dropped")),
        dropped_positions,
        "left",
    )
    joined = joined.select(
        "row",
        _split_lines("row.text").alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    output_cols = {
        "kept_text": F.array_join(
            F.transform(kept_positions, lambda position: F.col("lines")[position]), "\n"
        ),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.size("dropped").cast("long"),
    }
    return joined.withColumns(output_cols).select("row.*", *output_cols)


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` from :func:`with_deduplicated_lines`, preserving all rows and columns."""
    passthrough = F.struct("*").withField("text", F.lit("")).alias("others")
    deduplicated = with_deduplicated_lines(
        docs.select("doc_id", "text", passthrough), min_documents, min_chars, keep_first
    )
    return deduplicated.select(
        F.col("others").withField("text", F.col("kept_text")).alias("row")
    ).select("row.*")


def _split_lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    keyed = docs.select(row_key(), "text")
    lines = keyed.select(
        "row_key", F.posexplode(_split_lines("text")).alias("position", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(string.whitespace))).filter(
        F.length("line") >= min_chars
    )
    lines = lines.withColumn("line", _lower_ascii(F.col("line")))
    hashes = F.xxhash64("line").alias("hash_a"), F.xxhash64(
        F.lit("second half"), "line"
    ).alias("hash_b")
    return lines.select("row_key", "position", *hashes)


def _lower_ascii(line: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but would also change non-ASCII capitals."""
    is_ascii = F.length(line) == F.octet_length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
