"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import textwrap
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.synthetic import SCHEMAS, to_arrow_table
from twinreel.sources.topic import FolderTopic
from twinreel.statements import prepend_shared_ctes

NOON = datetime(2024, 4, 2, 12)


def after_noon(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the reference time ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        to_arrow_table(rows, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence[object]],
) -> list[tuple]:
    """Collect rows as sorted tuples, comparing floats last so the order is robust to rounding errors."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats within ``tolerance``."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def publish_events(topic: FolderTopic, *events: Sequence[object]) -> None:
    """Publish (user ID, movie ID, event type, payload, seconds after noon) events as a single batch."""
    rows = [
        (*event[:4], None if event[4] is None else after_noon(event[4]))
        for event in events
    ]
    messages = [
        (",".join("" if field is None else str(field) for field in row).encode(),)
        for row in rows
    ]
    topic.publish(create_df(topic.spark, messages, "msg_value binary").coalesce(1))


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete each query's latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in checkpoint_dir.glob("*/commits"):
        last_batch_id = max(
            int(file.name)
            for file in commits_dir.with_name("offsets").iterdir()
            if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against a dataset. A ``-- uses:`` line may list shared CTEs to prepend."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(
            prepend_shared_ctes(textwrap.dedent(statement))
        ).to_arrow_table()


def sql_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    """Return the result of :func:`run_sql` as a pandas DataFrame."""
    return run_sql(data_dir, statement).to_pandas()


def spark_to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas with the same dtypes as :func:`sql_to_pandas`."""
    return df.toArrow().to_pandas()


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-3)
    return a == b
