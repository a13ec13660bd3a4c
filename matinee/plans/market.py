"""Reports over the archived price and trade feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    percentile_approx,
    struct,
    unix_seconds,
    when,
)

from matinee.functions.times import HOUR, period_start, utc_date
from matinee.operators.ordered import with_preceding_aggregate
from matinee.plans.feeds import decode_payloads
from matinee.sources.scratch import materialize

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def join_prices_asof(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Join each trade to its stock's latest price at or before it, with no staleness limit; nulls if none.

    Ticks and trades are unioned and ordered by event time, ticks first on ties, and the latest tick is
    forward-filled. This avoids a range join, so cost stays proportional to row count even for skewed stocks.
    """
    events = materialize(ticks.unionByName(trades, allowMissingColumns=True))
    events = events.withColumn("is_trade", col("tx_name").isNotNull())
    tick = when(~col("is_trade"), struct("event_ts", "seq_no", "price"))
    return (
        with_preceding_aggregate(
            events, ["name"], ["event_ts", "is_trade", "seq_no"], F.max, tick, "tick"
        )
        .filter("is_trade")
        .select(
            col("seq_no").alias("trade_seq"),
            "name",
            "tx_name",
            col("event_ts").alias("trade_ts"),
            "tick.price",
            col("tick.event_ts").alias("price_ts"),
        )
    )


def compute_daily_turnover(priced_trades: DataFrame) -> DataFrame:
    """Aggregate trade count, distinct stocks and turnover per trader and day. Each trade is one share."""
    return priced_trades.groupBy(
        "tx_name", utc_date("trade_ts").alias("trade_date")
    ).agg(
        count("*").alias("n_trades"),
        count_distinct("name").alias("n_stocks"),
        count_if(col("price").isNull()).alias("n_unpriced"),
        coalesce(F.sum("price"), lit(0.0)).alias("turnover"),
    )


def compute_feed_health(records: DataFrame) -> DataFrame:
    """Report volume, invalid timestamps, out-of-order records and maximum delay per feed, shard and arrival hour."""
    shard_key = ["feed", "shard_id"]
    record_times = materialize(
        decode_payloads(records).select(*shard_key, "seq_no", "arrived_at", "event_ts")
    )
    delay_seconds = unix_seconds("arrived_at") - unix_seconds("event_ts")
    return (
        with_preceding_aggregate(
            record_times, shard_key, ["seq_no"], F.max, col("event_ts"), "latest_before"
        )
        .groupBy(*shard_key, period_start("arrived_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_records"),
            count_if(col("event_ts").isNull()).alias("n_untimed"),
            count_if(col("latest_before") > col("event_ts")).alias("n_out_of_order"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def estimate_price_quantiles(ticks: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each stock's daily 5th, 50th and 95th price percentiles with a bounded-size mergeable sketch."""
    quantiles = percentile_approx(
        "price", list(_QUANTILES.values()), int(1 / rank_error)
    )
    return ticks.groupBy("name", utc_date("event_ts").alias("price_date")).agg(
        count("*").alias("n_ticks"),
        *[quantiles[position].alias(name) for position, name in enumerate(_QUANTILES)],
    )
