"""Streaming jobs on the stock feeds, replayed from the archive."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.operators.delivery import Receiver
from matinee.plans.feeds import union_feeds
from matinee.queries.inputs import FEEDS_CTE
from matinee.queries.replay import LandingZone, replay
from matinee.sources.scratch import scratch_path
from matinee.sources.streams import FeedSource
from matinee.streaming.delivery import (
    Consumer,
    DeduplicateRecords,
    ShardLoad,
    TailConsumer,
)
from matinee.streaming.ingest import (
    PriceIngest,
    RepublishPrices,
    SourceIngest,
    TradeIngest,
)
from matinee.streaming.prices import LatestPrice, MovingAverage, PriceBars, PriceJumps
from matinee.streaming.trades import TradeCounts, TradePriceMatch, TraderSessions

_ATTACHED_AT = datetime(2024, 3, 6, tzinfo=UTC)
# Maps each record column to its field name in the feeds' JSON Lines files.
_JSON_MEMBERS = {
    "seq_no": "SequenceNumber",
    "shard_id": "ShardId",
    "partition_key": "PartitionKey",
    "arrived_at": "ArrivalTime",
    "payload": "Data",
}


def price_stream_consumer(
    spark: SparkSession, data_dir: str, receiver: Receiver | None = None
) -> DataFrame:
    """Deliver every price record exactly once, in batches of at most 100, across a restart.

    The consumer starts on an empty stream, and is stopped after one file while others are still pending.
    """
    landing_zone = LandingZone(spark, data_dir, "price_records")
    consumer = Consumer(
        spark, scratch_path(spark, "consumer"), receiver or (lambda batch: None)
    )
    consumer.drain(landing_zone.stream())
    for predicate in landing_zone.halves():
        landing_zone.land(predicate)
    consumer.step(landing_zone.stream(files_per_batch=1))
    consumer.drain(landing_zone.stream())
    return consumer.result()


PRICE_STREAM_CONSUMER_SQL = f"""
WITH {FEEDS_CTE}
SELECT seq_no, shard_id, partition_key, arrived_at, payload FROM records WHERE feed = 'price'
"""


def stream_tail_from_latest(
    spark: SparkSession, data_dir: str, attached_at: datetime = _ATTACHED_AT
) -> DataFrame:
    """Consume both feeds from their latest offsets, skipping records that arrived before `attached_at`."""
    job_path = scratch_path(spark, "tail")
    landing_zones = [
        LandingZone(spark, data_dir, table)
        for table in ("price_records", "trade_records")
    ]
    is_backlog = col("arrived_at") < attached_at
    is_first_half, is_second_half = landing_zones[0].halves()
    for predicate in (
        is_backlog,
        ~is_backlog & is_first_half,
        ~is_backlog & is_second_half,
    ):
        for zone in landing_zones:
            zone.land(predicate)
        consumer = TailConsumer(spark, job_path)
        consumer.drain(union_feeds(*[zone.stream() for zone in landing_zones]))
    return consumer.result()


STREAM_TAIL_FROM_LATEST_SQL = f"""
WITH {FEEDS_CTE}
SELECT feed, seq_no, shard_id, arrived_at, payload
FROM records WHERE arrived_at >= TIMESTAMP '{_ATTACHED_AT:%Y-%m-%d %H:%M:%S}'
"""


def stream_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds from JSON Lines files: all prices first, then trades after a restart."""
    landing_zones = [
        LandingZone(spark, data_dir, table)
        for table in ("price_records", "trade_records")
    ]
    sources = [
        FeedSource("json", {"path": zone.path}, _JSON_MEMBERS) for zone in landing_zones
    ]
    job_path = scratch_path(spark, "feeds")
    for zone in landing_zones:
        zone.land_as_json(_JSON_MEMBERS)
        job = SourceIngest(spark, job_path)
        job.drain(union_feeds(*[source.stream(spark) for source in sources]))
    return job.result().select("feed", *_JSON_MEMBERS)


STREAM_SOURCE_INGEST_SQL = (
    f"WITH {FEEDS_CTE} SELECT feed, {', '.join(_JSON_MEMBERS)} FROM records"
)


def price_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the price feed into a typed table, with nulls for unparseable values."""
    return replay(spark, data_dir, PriceIngest, "price_records")


PRICE_STREAM_INGEST_SQL = f"""
WITH {FEEDS_CTE} SELECT seq_no, event_time, name, price, event_ts FROM records WHERE feed = 'price'
"""


def trade_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the trade feed into a typed table, with nulls for unparseable values."""
    return replay(spark, data_dir, TradeIngest, "trade_records")


TRADE_STREAM_INGEST_SQL = f"""
WITH {FEEDS_CTE} SELECT seq_no, event_time, name, tx_name, event_ts FROM records WHERE feed = 'trade'
"""


def stream_republish_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish valid ticks as normalized JSON to an output stream keyed by stock."""
    return replay(spark, data_dir, RepublishPrices, "price_records")


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate price records by partition key and payload to drop producer retries."""
    return replay(spark, data_dir, DeduplicateRecords, "price_records")


STREAM_DROP_RESENDS_SQL = f"""
WITH {FEEDS_CTE}
SELECT min(seq_no) AS seq_no, partition_key, payload,
       arg_min(arrived_at, seq_no) AS arrived_at, count(*) AS n_copies
FROM records WHERE feed = 'price' GROUP BY partition_key, payload
"""


def stream_shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and bytes per feed, shard and arrival minute to detect hot shards."""
    return replay(spark, data_dir, ShardLoad, "price_records", "trade_records")


STREAM_SHARD_LOAD_SQL = f"""
WITH {FEEDS_CTE}
SELECT feed, shard_id, date_trunc('minute', arrived_at) AS window_start, count(*) AS n_records,
       CAST(sum(strlen(partition_key) + strlen(payload)) AS BIGINT) AS n_bytes
FROM records GROUP BY feed, shard_id, window_start
"""


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest price by event time, so late ticks never overwrite newer ones."""
    return replay(spark, data_dir, LatestPrice, "price_records")


STREAM_LATEST_PRICE_SQL = f"""
WITH {FEEDS_CTE}
SELECT name, price, event_ts, seq_no FROM ticks
QUALIFY row_number() OVER (PARTITION BY name ORDER BY event_ts DESC, seq_no DESC) = 1
"""


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute open, high, low and close (OHLC) bars per stock."""
    return replay(spark, data_dir, PriceBars, "price_records")


STREAM_PRICE_BARS_SQL = f"""
WITH {FEEDS_CTE}
SELECT name, date_trunc('minute', event_ts) AS window_start,
       first(price ORDER BY event_ts, seq_no) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY event_ts, seq_no) AS close_price, count(*) AS n_ticks
FROM ticks GROUP BY name, window_start
"""


def stream_price_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's mean price over a five-minute window that slides every minute."""
    return replay(spark, data_dir, MovingAverage, "price_records")


STREAM_PRICE_MOVING_AVERAGE_SQL = f"""
WITH {FEEDS_CTE}
SELECT name, date_trunc('minute', event_ts) - to_minutes(back) AS window_start,
       count(*) AS n_ticks, avg(price) AS mean_price
FROM (SELECT *, unnest(range(5)) AS back FROM ticks) GROUP BY name, window_start
"""


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for price changes of more than 5% between consecutive ticks."""
    return replay(spark, data_dir, PriceJumps, "price_records")


STREAM_PRICE_JUMPS_SQL = f"""
WITH {FEEDS_CTE}
SELECT *, price / previous_price AS price_ratio
FROM (SELECT seq_no, name, event_ts, price,
             lag(price) OVER (PARTITION BY name ORDER BY event_ts, seq_no) AS previous_price
      FROM ticks)
WHERE price / previous_price NOT BETWEEN 0.95 AND 1.05
"""


def stream_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades and distinct traders per stock and minute, dropping trades that arrive over a minute late."""
    return replay(spark, data_dir, TradeCounts, "trade_records")


STREAM_TRADE_COUNTS_SQL = f"""
WITH {FEEDS_CTE}
SELECT name, date_trunc('minute', event_ts) AS window_start,
       count(*) AS n_trades, count(DISTINCT tx_name) AS n_traders
FROM trades WHERE arrived_at <= event_ts + INTERVAL 60 SECONDS GROUP BY name, window_start
"""


def stream_trader_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each trader's trades, starting a new session after more than a minute of inactivity."""
    return replay(spark, data_dir, TraderSessions, "trade_records")


STREAM_TRADER_SESSIONS_SQL = f"""
WITH {FEEDS_CTE},
marked AS (
    SELECT *, epoch(event_ts) - epoch(lag(event_ts) OVER (PARTITION BY tx_name ORDER BY event_ts)) AS gap
    FROM trades
)
SELECT tx_name, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       count(*) AS n_trades, count(DISTINCT name) AS n_stocks
FROM (SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY tx_name ORDER BY event_ts) AS session_no
      FROM marked)
GROUP BY tx_name, session_no
"""


def stream_trade_price_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each trade to its stock's ticks within five seconds, leaving nulls for unmatched trades."""
    return replay(spark, data_dir, TradePriceMatch, "price_records", "trade_records")


STREAM_TRADE_PRICE_MATCH_SQL = f"""
WITH {FEEDS_CTE}
SELECT t.seq_no AS trade_seq, p.seq_no AS price_seq, t.name, t.tx_name,
       t.event_ts AS trade_ts, p.event_ts AS price_ts, p.price
FROM trades t LEFT JOIN ticks p
  ON p.name = t.name
 AND p.event_ts BETWEEN t.event_ts - INTERVAL 5 SECONDS AND t.event_ts + INTERVAL 5 SECONDS
"""
