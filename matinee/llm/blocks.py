"""Join document windows with corpus-wide data without creating a Spark row per window.

A corpus has one window per word or byte, so a row per window would be many times its size. Instead,
documents are grouped into blocks of a few megabytes. Each block deduplicates its windows into
records, which also mitigates hot-key skew, and sends one array of them to each shard of the key space.
A shard returns one response per record in the same order, so the keys need not be shuffled back.

Both steps apply deterministic functions to ordinary Spark groups, so failed tasks are safe to retry.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.llm.arrays import concat_records, run_start_mask
from matinee.settings import get_shuffle_partitions

BLOCK_BYTES = "spark.matinee.llm.blockBytes"

MESSAGE_SCHEMA = "shard int, block int, records binary"
_BYTES_PER_ROW = 32
_MAX_BYTE_PLANES = 32


@dataclass(frozen=True)
class ShardResponses:
    """The shards' responses to one round of requests, as messages keyed by destination block."""

    messages: DataFrame
    dtype: np.dtype


class BlockPartitions:
    """Rows hash-partitioned into `count` blocks of similar size. The shard count equals the block count."""

    def __init__(self, df: DataFrame, n_bytes: int):
        self.count = _choose_block_count(df, n_bytes)
        self._rows = df.withColumn("lot", xxhash64(*df.columns)).withColumn(
            "block", pmod("lot", self.count).cast("int")
        )

    @classmethod
    def of_documents(cls, docs: DataFrame) -> BlockPartitions:
        """Partition (doc_id, text) rows into blocks. Scans the texts once to choose the block count."""
        return cls(
            docs.select(col("doc_id").cast("long").alias("doc_id"), "text"),
            text_bytes(docs),
        )

    def ask(
        self,
        request_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
        request_dtype: np.dtype,
        response_fn: Callable[..., np.ndarray],
        response_dtype: np.dtype,
        knowing: tuple[ShardResponses, ...] = (),
    ) -> ShardResponses:
        """Send requests from every block to the shards and return their responses.

        `request_fn(rows, *responses)` receives a block's rows and its earlier responses from `knowing`.
        It returns each record's shard ID, in ascending order, and the records. `response_fn(records)`
        receives all records for a shard and returns one response per record.
        """

        def build_requests(
            block_id: int, rows: pa.Table, *responses: np.ndarray
        ) -> pa.Table:
            return to_messages(*request_fn(rows, *responses), block_id)

        def handle_requests(messages: pa.Table) -> pa.Table:
            batches = _decompress_records(messages["records"], request_dtype)
            responses = response_fn(np.concatenate(batches)).astype(
                response_dtype, copy=False
            )
            compressed = _pack(
                responses, np.cumsum([len(batch) for batch in batches])[:-1]
            )
            return messages.set_column(2, "records", compressed)

        by_shard = self._apply(build_requests, MESSAGE_SCHEMA, knowing).groupBy("shard")
        response_messages = by_shard.applyInArrow(
            lambda messages: handle_requests(messages), MESSAGE_SCHEMA
        )
        return ShardResponses(response_messages, np.dtype(response_dtype))

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        knowing: tuple[ShardResponses, ...],
    ) -> DataFrame:
        """Apply `func(rows, *responses)` to each block and return the combined results as a DataFrame."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return self._apply(
            lambda _, rows, *responses: func(rows, *responses).cast(arrow_schema),
            schema,
            knowing,
        )

    def _apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        knowing: tuple[ShardResponses, ...],
    ) -> DataFrame:
        # Every call uses the same grouping, so Spark shuffles the rows only once per query plan.
        by_block = self._rows.groupBy("block")
        if not knowing:
            return by_block.applyInArrow(
                lambda key, rows: func(key[0].as_py(), _sort_block_rows(rows)), schema
            )
        dtypes = [responses.dtype for responses in knowing]
        tagged_messages = [
            responses.messages.withColumn("number", lit(i))
            for i, responses in enumerate(knowing)
        ]

        def apply_with_responses(key, rows, messages):
            messages = messages.sort_by("shard")
            responses = [
                from_messages(messages.filter(pc.field("number") == i), dtype)
                for i, dtype in enumerate(dtypes)
            ]
            return func(key[0].as_py(), _sort_block_rows(rows), *responses)

        messages_by_block = reduce(DataFrame.unionByName, tagged_messages).groupBy(
            "block"
        )
        return by_block.cogroup(messages_by_block).applyInArrow(
            apply_with_responses, schema
        )


def text_bytes(docs: DataFrame) -> int:
    """Estimate the total size of the document IDs and texts in bytes."""
    n_rows, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return _BYTES_PER_ROW * n_rows + (n_bytes or 0)


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into shards, so sorted hashes produce sorted shard IDs."""
    return (hashes >> 32) * np.uint64(n_shards) >> 32


def to_messages(
    shard_ids: np.ndarray, records: np.ndarray, block_id: int = 0
) -> pa.Table:
    """Serialize records into one (shard, block, records) row per shard. `shard_ids` must be sorted ascending."""
    shard_starts = np.flatnonzero(run_start_mask(shard_ids))
    return pa.table(
        {
            "shard": shard_ids[shard_starts].astype(np.int32),
            "block": np.full(len(shard_starts), block_id, np.int32),
            "records": _pack(records, shard_starts[1:])[: len(shard_starts)],
        }
    )


def from_messages(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize and concatenate the records of all messages, preserving order."""
    return concat_records(
        [np.empty(0, dtype), *_decompress_records(messages["records"], dtype)]
    )


def iter_byte_planes(
    compressed: pa.ChunkedArray, dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Decompress each message and yield its byte planes: one row per byte offset, one column per record."""
    itemsize = np.dtype(dtype).itemsize
    decompress = zstandard.ZstdDecompressor().decompress
    for message in compressed.to_pylist():
        yield np.frombuffer(decompress(message), np.uint8).reshape(
            -1, itemsize, order=_choose_memory_layout(itemsize)
        ).T


def from_planes(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Reassemble records from byte planes, where each column holds one record's bytes."""
    return planes.T.ravel().view(dtype)


def _sort_block_rows(rows: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically, regardless of shuffle order, and drop the helper columns."""
    return rows.sort_by("lot").drop_columns(["lot", "block"])


def _choose_block_count(df: DataFrame, n_bytes: int) -> int:
    """Choose the number of blocks for `n_bytes` of data.

    Unless configured, the block size scales with the square root of the data size to avoid tiny messages.
    """
    configured_block_bytes = df.sparkSession.conf.get(BLOCK_BYTES, None)
    if configured_block_bytes:
        return n_bytes // int(configured_block_bytes) + 1
    block_bytes = min(max(math.isqrt(2048 * n_bytes), 4 << 20), 128 << 20)
    min_parallelism = min(2 * get_shuffle_partitions(df.sparkSession), n_bytes >> 19)
    return max(n_bytes // block_bytes + 1, min_parallelism)


def _pack(records: np.ndarray, split_indices: np.ndarray) -> pa.Array:
    """Split records at `split_indices` and compress each batch.

    Narrow records are transposed into byte planes first, which makes numeric data compress much better.
    """
    itemsize = records.dtype.itemsize
    compress = zstandard.ZstdCompressor(level=1).compress
    batches = np.split(
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, itemsize),
        split_indices,
    )
    return pa.array(
        [compress(batch.ravel(_choose_memory_layout(itemsize))) for batch in batches],
        pa.binary(),
    )


def _decompress_records(
    compressed: pa.ChunkedArray, dtype: np.dtype
) -> list[np.ndarray]:
    return [
        from_planes(planes, dtype) for planes in iter_byte_planes(compressed, dtype)
    ]


def _choose_memory_layout(itemsize: int) -> str:
    return "F" if itemsize <= _MAX_BYTE_PLANES else "C"
