"""Stateless streaming jobs that decode the feeds record by record, without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.streaming import DataStreamWriter

from matinee.plans.feeds import (
    PRICE_FEED,
    TRADE_FEED,
    union_feeds,
    decode_payloads,
    is_valid_tick,
)
from matinee.sources.tables import RECORD_SCHEMA
from matinee.streaming.job import StreamJob

OUTGOING_SCHEMA = "seq_no bigint, partition_key string, payload string"


class _BaseIngest(StreamJob):
    """Append one typed row per record. Malformed payloads or fields produce nulls instead of failing the job."""

    member: str
    member_type: str

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        decoded_df = decode_payloads(stream_df, "name", self.member)
        output_df = decoded_df.select(
            "seq_no", "event_time", "name", self.member, "event_ts"
        )
        return {"decoded": self.file_sink(output_df, "decoded")}

    def result(self) -> DataFrame:
        field_ddl = f"{self.member} {self.member_type}"
        schema = f"seq_no bigint, event_time string, name string, {field_ddl}, event_ts timestamp"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/decoded")


class PriceIngest(_BaseIngest):
    """Decode the price feed into a typed table, with nulls for unparseable values."""

    member = "price"
    member_type = "double"


class TradeIngest(_BaseIngest):
    """Decode the trade feed into a typed table, with nulls for unparseable values."""

    member = "tx_name"
    member_type = "string"


class RepublishPrices(StreamJob):
    """Publish valid ticks as normalized JSON, keyed by stock, and quarantine all other records.

    Downstream jobs can read `<folder>/outgoing` as a stream with `OUTGOING_SCHEMA`.
    """

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        decoded_df = decode_payloads(stream_df, "name", "price")
        outgoing_df = decoded_df.filter(is_valid_tick()).select(
            "seq_no",
            col("name").alias("partition_key"),
            to_json(struct("event_time", "name", "price")).alias("payload"),
        )
        invalid_df = decoded_df.filter(~is_valid_tick()).select(*stream_df.columns)
        return {
            "outgoing": self.file_sink(outgoing_df, "outgoing"),
            "quarantine": self.file_sink(invalid_df, "quarantine"),
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(OUTGOING_SCHEMA).parquet(
            f"{self.folder}/outgoing"
        )


class SourceIngest(StreamJob):
    """Copy both feeds' raw records from their sources to landing folders that downstream jobs can stream from.

    The output folders are `<folder>/price` and `<folder>/trade`.
    """

    _FEEDS = (PRICE_FEED, TRADE_FEED)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            feed: self.file_sink(
                stream_df.filter(col("feed") == feed).drop("feed"), feed
            )
            for feed in self._FEEDS
        }

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(RECORD_SCHEMA)
        return union_feeds(
            *[reader.parquet(f"{self.folder}/{feed}") for feed in self._FEEDS]
        )
