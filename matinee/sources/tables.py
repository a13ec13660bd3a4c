"""Archived input tables, each stored as a Parquet file or folder in a common data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_SCHEMA = "seq_no bigint, shard_id string, partition_key string, arrived_at timestamp, payload string"
REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, payload string"
PAIR_SCHEMA = "user_id string, item_id string"
MOVIE_SCHEMA = "id string, name string, actors array<string>, movie_type array<string>"
FACT_SCHEMA = "user_id string, actor string, movie_type string"

TABLE_SCHEMAS = {
    "movie_lines": "line string, file_date date",
    "action_lines": "line string, file_date date",
    "movie_json_lines": "line string",
    "stored_recs": PAIR_SCHEMA,
    "lookup_requests": REQUEST_SCHEMA,
    "price_records": RECORD_SCHEMA,
    "trade_records": RECORD_SCHEMA,
    "user_deletions": "user_id string, requested_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table with its predefined schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
