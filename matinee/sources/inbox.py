"""An idempotent receiver on shared storage that deduplicates redelivered rows by key."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from matinee.operators.delivery import Receiver
from matinee.operators.sets import SUBPARTITION_COLUMN, subpartition_by_owner
from matinee.sources.storage import Folder, resolve_task_filesystem


class DeduplicatingReceiver:
    """A sink that persists record batches and deduplicates them on read by sender run and key.

    `owner_col` optionally names a key column that incoming rows are clustered by, which makes reads cheaper.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        owner_col: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._owner = owner_col
        self._folder.create()

    def receiver(self, run_no: int = 0) -> Receiver:
        """Return the callback that tasks use to write batches. Rows from later runs supersede earlier ones."""
        run_dir = Folder(self._spark, f"{self._folder.path}/run_no={run_no}")
        run_dir.create()
        uri, keys = run_dir.uri, self._keys

        def write_batch(batch: pa.RecordBatch) -> None:
            fs, path = resolve_task_filesystem(uri)
            # Write to a temp file and rename for atomicity. The deterministic name makes retries idempotent.
            key_hash = hashlib.sha256(
                repr(batch.select(keys).to_pydict()).encode()
            ).hexdigest()
            temp_id = uuid.uuid4()
            pq.write_table(pa.table(batch), f"{path}/.{temp_id}", filesystem=fs)
            fs.move(f"{path}/.{temp_id}", f"{path}/{key_hash}.parquet")

        return write_batch

    def received(self) -> DataFrame:
        """Return the received rows, deduplicated by `run_no` and key."""
        df = self._spark.read.schema(f"{self._schema}, run_no int").parquet(
            self._folder.path
        )
        keys = ["run_no", *self._keys]
        if self._owner is None:
            return df.dropDuplicates(keys)
        return (
            subpartition_by_owner(df, self._owner, keys)
            .dropDuplicates([*keys, SUBPARTITION_COLUMN])
            .drop(SUBPARTITION_COLUMN)
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self.received()
        latest_row = max_by(struct(*df.drop("run_no").columns), "run_no")
        return df.groupBy(*self._keys).agg(latest_row.alias("row")).select("row.*")
