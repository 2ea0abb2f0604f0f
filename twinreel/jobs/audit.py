"""Audit job: report row counts for the catalog and result tables, and counts of rejected rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinreel.schemas import MOVIES, RESULT_TABLES, TableSpec
from twinreel.session import run_concurrently, create_literal_df
from twinreel.storage.stores import TableStore


class AuditError(RuntimeError):
    """Raised when tables are missing or unreadable. ``failures`` maps each table name to its exception."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(f"missing or unreadable tables: {', '.join(failures)}")
        self.failures = failures


def run_audit(
    store: TableStore, tables: Sequence[TableSpec] = (MOVIES, *RESULT_TABLES)
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` per table without fetching rows. Raise ``AuditError`` on any failure."""
    results = run_concurrently(
        store.spark, [partial(_try_count, store, table) for table in tables]
    )
    counts = dict(zip(map(store.name_of, tables), results))
    if failures := {
        name: result for name, result in counts.items() if isinstance(result, Exception)
    }:
        raise AuditError(failures) from next(iter(failures.values()))
    return create_literal_df(
        store.spark, counts.items(), "table_name string, row_count bigint"
    )


def count_rejects(
    store: TableStore, tables: Sequence[TableSpec] = RESULT_TABLES
) -> DataFrame:
    """Return the ``row_count`` of rejected rows per ``table_name`` and ``reason``."""
    reject_dfs = [
        store.read(table.rejects).select(F.lit(store.name_of(table)), "reason")
        for table in tables
    ]
    rejects = reduce(DataFrame.union, reject_dfs).toDF("table_name", "reason")
    return rejects.groupBy(*rejects.columns).agg(F.count("*").alias("row_count"))


def _try_count(store: TableStore, table: TableSpec) -> int | Exception:
    try:
        return store.count(table)
    except (OSError, Py4JJavaError, PySparkException) as error:
        return error
