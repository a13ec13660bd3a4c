"""Decode and validate price and trade feed records. All functions support batch and streaming DataFrames."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from matinee.functions.evaluation import evaluate_once
from matinee.functions.payloads import NUMBER, STRING, with_json_members
from matinee.functions.times import parse_event_time

PRICE_FEED = "price"
TRADE_FEED = "trade"

TICK_SCHEMA = "seq_no bigint, name string, event_ts timestamp, price double"

# JSON fields that can appear in a feed payload, with their types.
_PAYLOAD_FIELD_TYPES = {
    "event_time": STRING,
    "name": STRING,
    "price": NUMBER,
    "tx_name": STRING,
}


def decode_payloads(records: DataFrame, *fields: str) -> DataFrame:
    """Add `event_time`, the given payload fields and `event_ts`. Missing or invalid values become null."""
    field_types = {
        field: _PAYLOAD_FIELD_TYPES[field] for field in ("event_time", *fields)
    }
    decoded = with_json_members(records, "payload", field_types).drop("is_object")
    return decoded.withColumn(
        "event_ts", evaluate_once(parse_event_time(col("event_time")))
    )


def is_valid_tick() -> Column:
    """Check that a decoded price record has a stock name, a valid timestamp and a finite positive price."""
    return _has_name_and_timestamp() & coalesce(
        (col("price") > 0) & (col("price") < math.inf), lit(False)
    )


def is_valid_trade() -> Column:
    """Check that a decoded trade record has a stock name, a valid timestamp and a trader."""
    return _has_name_and_timestamp() & col("tx_name").isNotNull()


def decode_valid_ticks(price_records: DataFrame) -> DataFrame:
    """Decode price records and return the valid ticks as (seq_no, name, event_ts, price)."""
    decoded = decode_payloads(price_records, "name", "price")
    return decoded.filter(is_valid_tick()).select("seq_no", "name", "event_ts", "price")


def decode_valid_trades(trade_records: DataFrame) -> DataFrame:
    """Decode trade records and return the valid trades as (seq_no, name, event_ts, tx_name)."""
    decoded = decode_payloads(trade_records, "name", "tx_name")
    return decoded.filter(is_valid_trade()).select(
        "seq_no", "name", "event_ts", "tx_name"
    )


def union_feeds(price_records: DataFrame, trade_records: DataFrame) -> DataFrame:
    """Union the price and trade records, adding a `feed` column that identifies the source."""
    prices = price_records.withColumn("feed", lit(PRICE_FEED))
    return prices.unionByName(trade_records.withColumn("feed", lit(TRADE_FEED)))


def decode_events(records: DataFrame) -> DataFrame:
    """Decode the output of `union_feeds`, keeping only valid ticks and trades."""
    is_valid = when(col("feed") == PRICE_FEED, is_valid_tick()).otherwise(
        is_valid_trade()
    )
    return decode_payloads(records, "name", "price", "tx_name").filter(is_valid)


def _has_name_and_timestamp() -> Column:
    return col("name").isNotNull() & col("event_ts").isNotNull()
