"""Read and write a tokenised corpus as bit-packed shards (:mod:`twinreel.llm.bitpack`) ordered by a manifest."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinreel.llm.arrays import from_bytes, build_list_array, slices, flatten_list_array
from twinreel.llm.bitpack import IDS_PER_BLOCK, ShardReader, ShardWriter, min_bit_width
from twinreel.llm.encoders import Encoder
from twinreel.llm.files import (
    open_output_file,
    open_input_file,
    part_file_name,
    publish_folder,
    write_partitions,
)
from twinreel.llm.tasks import map_partitions
from twinreel.operators.ordered import SlicedWindow
from twinreel.storage.folders import Folder

TOKENS_PER_SHARD = 1 << 28

_MANIFEST = "manifest"
_TEXT_BYTES_PER_BATCH = 4 << 20
_TOKENS_PER_BATCH = 1 << 20
# Length of the file name prefix shared by each group of 1,000 partitions.
_NAME_PREFIX_LENGTH = len("part-0000")


def write_token_shards(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    shard_ids: int = TOKENS_PER_SHARD,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenise each full ``text``, append ``end_id``, and write to the new folder ``path`` in ``doc_id`` order.

    A null or empty text produces only ``end_id``. All rows are written, including duplicates. Null document IDs sort
    first, and ties are broken by a hash of the text. Empty input produces a folder with an empty manifest. Shards roll
    over soon after reaching ``shard_ids`` tokens, and a document never spans shards.

    The input is range-partitioned and sorted once, and each task encodes and writes its own partition. The Parquet
    table ``manifest`` records each shard's ``name``, ``n_documents``, ``n_ids`` and global token offset ``start``. The
    folder is published only when complete and contains no output from failed task attempts.
    """
    spark = docs.sparkSession
    sorted_docs = docs.select(F.col("doc_id").cast("long"), "text").orderBy(
        "doc_id", F.xxhash64("text")
    )
    encode = partial(
        _encode_batches, encoder=spark.sparkContext.broadcast(encoder), end_id=end_id
    )
    create_writer = partial(
        ShardWriter,
        bits=min_bit_width(max(encoder.vocabulary_size, end_id + 1)),
        block_ids=block_ids,
    )

    def write_shards(
        folder: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encoded_batches = encode(batches)
        for shard_index, first_batch in enumerate(encoded_batches):
            name = part_file_name(shard_index, ".ids")
            with open_output_file(f"{folder}/{name}") as stream:
                writer = create_writer(stream)
                for batch in itertools.chain([first_batch], encoded_batches):
                    writer.add(*batch)
                    if writer.n_ids >= shard_ids:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "name": [name],
                    "n_documents": [writer.n_documents],
                    "n_ids": [writer.n_ids],
                }
            )

    def write_dataset(folder: str) -> None:
        shards = write_partitions(
            sorted_docs,
            folder,
            write_shards,
            "name string, n_documents bigint, n_ids bigint",
        )
        window = SlicedWindow([], ["name"], F.left("name", F.lit(_NAME_PREFIX_LENGTH)))
        manifest = window.with_running_sum(shards, F.col("n_ids"), "start")
        manifest.withColumn("start", F.col("start") - F.col("n_ids")).write.parquet(
            f"{folder}/{_MANIFEST}"
        )

    publish_folder(spark, path, write_dataset)


def read_token_shards(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and token ``ids``.

    ``ids`` is an array, or a binary value of little-endian uint32s if ``as_bytes`` is set. Shards are read in
    parallel, a few blocks at a time. A corrupt shard fails the job.
    """
    folder = Folder(spark, path).uri
    manifest = spark.read.parquet(f"{folder}/{_MANIFEST}").select("name", "start")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    n_partitions = max(
        1, min(manifest.count(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    return map_partitions(
        manifest.repartition(n_partitions),
        partial(_read_documents, folder, as_bytes),
        schema,
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast[Encoder], end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        row_offset = 0
        for texts in slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            token_ids, offsets = flatten_list_array(encoder.value.encode(texts))
            doc_ids = batch["doc_id"].slice(row_offset, len(texts))
            yield doc_ids, np.insert(
                token_ids, offsets[1:], end_id
            ), offsets + np.arange(len(offsets))
            row_offset += len(texts)


def _read_documents(
    folder: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_input_file(f"{folder}/{entry['name']}") as file:
            shard = ShardReader(file)
            batch_starts = np.searchsorted(
                shard.bounds, np.arange(0, shard.bounds[-1], _TOKENS_PER_BATCH)
            )
            for start, end in itertools.pairwise(
                np.unique([*batch_starts, len(shard.doc_ids)])
            ):
                shard_offsets = shard.bounds[start : end + 1]
                token_ids, offsets = (
                    shard.read(shard_offsets[0], shard_offsets[-1]).astype("<i4"),
                    shard_offsets - shard_offsets[0],
                )
                doc_tokens = (
                    from_bytes(token_ids, 4 * offsets, pa.binary())
                    if as_bytes
                    else build_list_array(token_ids, offsets)
                )
                columns = [
                    shard.doc_ids[start:end],
                    entry["start"] + shard_offsets[:-1],
                    np.diff(offsets),
                    doc_tokens,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
