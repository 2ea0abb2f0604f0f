"""Helpers for running this package's Arrow functions on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinreel.llm.arrays import slices
from twinreel.storage.folders import Folder
from twinreel.storage.workspace import get_shared_folder

ArrayFunction = Callable[[pa.Array], pa.Array]
PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

_PACKAGE = "twinreel"
_APPS_WITH_PACKAGE: set[str] = set()


def sliced_udf(
    spark: SparkSession, func: ArrayFunction, return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a string or list column in slices of a few megabytes.

    Working memory therefore scales with the largest single value rather than the batch size. ``func`` is broadcast, so
    any model bound to it is loaded once per worker and must be bounded in size. Multiple such UDFs share a worker.
    """
    broadcast_func = _broadcast_function(spark, func)

    def apply_to_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(batch_slice) for batch_slice in slices(batch)]
        )

    return F.arrow_udf(apply_to_slices, return_type)


def with_text_fields(docs: DataFrame, func: ArrayFunction, schema: str) -> DataFrame:
    """Apply ``func`` to ``text`` and add the struct fields in ``schema`` as columns, replacing any of the same name.

    Unlike :func:`sliced_udf`, this yields each slice's result immediately, which suits outputs larger than the input.
    """
    broadcast_func = _broadcast_function(docs.sparkSession, func)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_func.value, slices(batch))

    # Wrap the UDF in a generator (inline) so it is evaluated once, however many downstream filters use its fields.
    result = F.inline(F.array(F.arrow_udf(apply_to_slices, schema)("text")))
    return docs.drop(*StructType.fromDDL(schema).names).select("*", result)


def map_partitions(df: DataFrame, func: PartitionFunction, schema: str) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: iter(func(batches)), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``applyInArrow``. Groups must be bounded in size."""
    _ship_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)


def _broadcast_function(
    spark: SparkSession, func: ArrayFunction
) -> Broadcast[ArrayFunction]:
    _ship_package(spark)
    return spark.sparkContext.broadcast(func)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to executors when running from a checkout. An archived package already ships with the job."""
    sc = spark.sparkContext
    root = resources.files(_PACKAGE)
    if sc.applicationId in _APPS_WITH_PACKAGE or not isinstance(root, Path):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(root.rglob("*.py")):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, f"{get_shared_folder(spark)}/{_PACKAGE}/{sc.applicationId}")
    name = f"{folder.new_name('code')}.zip"
    folder.write_note(name, buffer.getvalue())
    sc.addPyFile(f"{folder.uri}/{name}")
    _APPS_WITH_PACKAGE.add(sc.applicationId)
