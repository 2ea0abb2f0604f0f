"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DocumentRow = tuple[int | None, str | None]

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row row_key salt lines dropped position place tie others fingerprint digest signed held language rejected n_words
    marks ids decoded secrets toxicity clauses kept_text n_lines component_id contaminated payload content toxic
""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z only. Return an empty string for None."""
    return (text or "").translate(_ASCII_LOWER)


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra so tu vi ze"
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS: list[DocumentRow] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Two  WORDS\n"),
    (
        6,
        "ÉCOLE école İ ẞ Σς \u212a \u00a0 \u2028 \x1c \x85 nul\0l 日本語のテキスト 🎬🎬 e\u0301",
    ),
    (7, "12345 ... !!!"),
    (8, generate_text(1, 40)),
    (8, generate_text(1, 40)),
    (8, generate_text(2, 40)),
    (None, generate_text(1, 40)),
    (None, generate_text(3, 40)),
    (None, None),
    (-(2**63), generate_text(4, 30) + "\n" + generate_text(5, 30)),
    (2**63 - 1, generate_text(5, 30) + "\r\n" + generate_text(1, 40)),
    (9, "\n".join(generate_text(seed, 100) for seed in range(10, 4_010))),
    (10, "x" * 50_000),
]


def documents(spark: SparkSession, rows: Iterable[DocumentRow]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with an operator's own, one that needs quoting, and an unhashable map."""
    edge_case_columns = {
        "a.b c": F.lit("own"),
        "tags": F.create_map(F.lit("own"), F.lit(1)),
    }
    return rows.withColumns(
        {**dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("own")), **edge_case_columns}
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*[table[name].to_pylist() for name in columns]))


def run_corpus_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables of a stored corpus."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in ("documents", "benchmark", "pages"):
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(statement).to_arrow_table()
