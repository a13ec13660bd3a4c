"""Stream readers for landing folders and other sources. Jobs accept any streaming DataFrame with the same columns."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from matinee.functions.evaluation import quoted
from matinee.sources.tables import RECORD_SCHEMA, REQUEST_SCHEMA

# By default Spark silently skips files over a week older than the newest one, such as restored files.
_MAX_FILE_AGE = "36500d"
_BATCH_BYTES_PER_CORE = 64 << 20
_TEXT_FORMATS = ("json", "csv")


@dataclass(frozen=True)
class FeedSource:
    """Configuration for reading any Spark streaming source as a feed of records.

    `columns` maps each record column to a source column or SQL expression; unmapped columns have
    the same name in both. `schema` applies to file formats. It is optional for JSON and CSV if the
    mapping contains only column names, which are then read as strings in record schema order.
    """

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None

    @classmethod
    def from_json(cls, text: str) -> FeedSource:
        """Parse a source from a JSON object whose keys match this class's fields."""
        return cls(**json.loads(text))

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the source as a streaming DataFrame with the record schema."""
        record_schema = StructType.fromDDL(RECORD_SCHEMA)
        if unknown_columns := self.columns.keys() - record_schema.names:
            raise ValueError(
                f"a record has the columns {record_schema.names}, not {sorted(unknown_columns)}"
            )
        exprs = [self.columns.get(name, name) for name in record_schema.names]
        reader = _create_stream_reader(spark, files_per_batch, self.options).format(
            self.format
        )
        if self.schema is not None:
            reader = reader.schema(self.schema)
        elif self.format in _TEXT_FORMATS:
            exprs = [quoted(expr) for expr in exprs]
            reader = reader.schema(
                ", ".join(f"{expr} string" for expr in dict.fromkeys(exprs))
            )
        elif self.format == "parquet":
            reader = reader.schema(RECORD_SCHEMA)
        columns = [
            F.expr(expr).try_cast(target.dataType).alias(target.name)
            for expr, target in zip(exprs, record_schema)
        ]
        return reader.load().select(*columns)


def record_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream records from all shards of a feed. `source` is a Parquet folder or a JSON-encoded `FeedSource`."""
    feed = (
        FeedSource.from_json(source)
        if source.lstrip().startswith("{")
        else FeedSource(options={"path": source})
    )
    return feed.stream(spark, files_per_batch)


def request_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lookup requests from incoming Parquet files."""
    return (
        _create_stream_reader(spark, files_per_batch, {})
        .schema(REQUEST_SCHEMA)
        .parquet(path)
    )


def line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of incoming text files as a `line` column."""
    return (
        _create_stream_reader(spark, files_per_batch, {})
        .text(path)
        .withColumnRenamed("value", "line")
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None, options: Mapping[str, str]
) -> DataStreamReader:
    """Create a reader that splits a file backlog into bounded micro-batches, so a failure replays only one."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif "maxfilespertrigger" not in map(str.lower, options):
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    return reader.options(**options)
