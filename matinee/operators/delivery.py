"""Send rows to an external system from executor tasks."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Receiver = Callable[[pa.RecordBatch], None]


def deliver(
    df: DataFrame,
    receiver: Receiver,
    group_size: int,
    rows_per_second: float | None = None,
) -> DataFrame:
    """Pass rows through unchanged, emitting each only after it has been delivered to `receiver`.

    The receiver gets non-empty batches of at most `group_size` rows, rate-limited to `rows_per_second`
    per task. Failed tasks are retried, so the receiver must be idempotent (e.g. upsert by key).
    """
    if group_size < 1:
        raise ValueError(f"group_size must be at least 1, not {group_size}")

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, group_size):
                chunk = batch.slice(offset, group_size)
                start_time = time.monotonic()
                receiver(chunk)
                if rows_per_second:
                    time.sleep(
                        max(
                            0.0,
                            start_time
                            + chunk.num_rows / rows_per_second
                            - time.monotonic(),
                        )
                    )
            yield batch

    return df.mapInArrow(send_batches, df.schema)
