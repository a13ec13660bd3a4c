"""Reports over the archived stock feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.plans import market
from matinee.plans.feeds import decode_valid_ticks, decode_valid_trades
from matinee.queries.inputs import FEEDS_CTE, read_feeds
from matinee.sources.tables import read_table


def trade_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trade to its stock's last known price using an as-of join."""
    trades = decode_valid_trades(read_table(spark, data_dir, "trade_records"))
    return market.join_prices_asof(
        trades, decode_valid_ticks(read_table(spark, data_dir, "price_records"))
    )


TRADE_PRICE_ASOF_SQL = f"""
WITH {FEEDS_CTE},
quotes AS (SELECT name, event_ts, arg_max(price, seq_no) AS price FROM ticks GROUP BY name, event_ts)
SELECT t.seq_no AS trade_seq, t.name, t.tx_name, t.event_ts AS trade_ts, q.price, q.event_ts AS price_ts
FROM trades t ASOF LEFT JOIN quotes q ON t.name = q.name AND t.event_ts >= q.event_ts
"""


def trader_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's daily trade count, distinct stock count and turnover."""
    return market.compute_daily_turnover(trade_price_asof(spark, data_dir))


TRADER_DAILY_TURNOVER_SQL = f"""
SELECT tx_name, CAST(trade_ts AS DATE) AS trade_date, count(*) AS n_trades,
       count(DISTINCT name) AS n_stocks, count(*) - count(price) AS n_unpriced,
       coalesce(sum(price), 0) AS turnover
FROM ({TRADE_PRICE_ASOF_SQL}) GROUP BY tx_name, trade_date
"""


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, invalid timestamps, out-of-order records and maximum delay per feed, shard and hour."""
    return market.compute_feed_health(read_feeds(spark, data_dir))


FEED_HEALTH_REPORT_SQL = f"""
WITH {FEEDS_CTE}
SELECT feed, shard_id, date_trunc('hour', arrived_at) AS hour_start, count(*) AS n_records,
       count(*) - count(event_ts) AS n_untimed, count(*) FILTER (latest > event_ts) AS n_out_of_order,
       CAST(max(floor(epoch(arrived_at)) - epoch(event_ts)) AS BIGINT) AS max_delay_seconds
FROM (SELECT *, max(event_ts) OVER (PARTITION BY feed, shard_id ORDER BY seq_no) AS latest FROM records)
GROUP BY feed, shard_id, hour_start
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's daily median price and its 5% and 95% quantiles."""
    return market.estimate_price_quantiles(
        decode_valid_ticks(read_table(spark, data_dir, "price_records"))
    )
