"""Streaming jobs for the trade feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, sequence

from matinee.functions.times import (
    MINUTE,
    period_number,
    period_start,
    add_seconds,
    utc_date,
)
from matinee.operators.joins import fanout_join, lookup_join
from matinee.operators.sessions import aggregate_sessions, sessionize
from matinee.plans.feeds import (
    PRICE_FEED,
    decode_events,
    decode_payloads,
    is_valid_trade,
    decode_valid_trades,
)
from matinee.sources.scratch import materialize
from matinee.sources.tables import RECORD_SCHEMA
from matinee.streaming.job import TableJob


class TradeCounts(TableJob):
    """Count trades and traders per stock and minute, routing late and malformed records to separate tables.

    Lateness is based on each record's own arrival delay. A watermark would make it depend on other
    records, so clock skew in a single producer could cause valid trades to be dropped.
    """

    def __init__(self, spark: SparkSession, folder: str, max_delay_seconds: int = 60):
        super().__init__(spark, folder)
        self._is_late = col("arrived_at") > add_seconds("event_ts", max_delay_seconds)
        self.late = self.table("late", RECORD_SCHEMA)
        self.quarantine = self.table("quarantine", RECORD_SCHEMA)
        schema = "name string, window_start timestamp, tx_name string, n_trades bigint"
        self._by_trader = self.summary_table(
            "by_trader", schema, self._combine, utc_date("window_start")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded = materialize(decode_payloads(batch_df, "name", "tx_name"))
        self.quarantine.append(decoded.filter(~is_valid_trade()), batch_id)
        self.late.append(decoded.filter(is_valid_trade() & self._is_late), batch_id)
        on_time_trades = decoded.filter(is_valid_trade() & ~self._is_late).withColumns(
            {"window_start": period_start("event_ts", MINUTE), "n_trades": lit(1)}
        )
        self._by_trader.add(on_time_trades, batch_id)

    def result(self) -> DataFrame:
        by_minute = self._by_trader.totals().groupBy("name", "window_start")
        return by_minute.agg(
            F.sum("n_trades").alias("n_trades"), count("*").alias("n_traders")
        )

    @staticmethod
    def _combine(trades: DataFrame) -> DataFrame:
        by_trader = trades.groupBy("name", "window_start", "tx_name")
        return by_trader.agg(F.sum("n_trades").alias("n_trades"))


class TraderSessions(TableJob):
    """Sessionize each trader's trades by inactivity gap. A late trade may merge two sessions.

    Each batch writes its own sessions. Sessions within the gap are merged on read or during compaction.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 60):
        super().__init__(spark, folder)
        self._sessions = self.summary_table(
            "sessions",
            "tx_name string, name string, started_at timestamp, ended_at timestamp, n_events bigint",
            lambda intervals: sessionize(intervals, "tx_name", "name", gap_seconds),
            utc_date("started_at"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ts = col("event_ts")
        intervals = decode_valid_trades(batch_df).withColumns(
            {"started_at": ts, "ended_at": ts, "n_events": lit(1)}
        )
        self._sessions.add(intervals, batch_id)

    def result(self) -> DataFrame:
        return aggregate_sessions(
            self._sessions.totals(), "tx_name", "n_trades", "n_stocks"
        )


class TradePriceMatch(TableJob):
    """Interval-join each trade to its stock's ticks within `max_seconds`, however late either arrives.

    Reads both feeds. Each match is emitted once, in the batch where its second record arrives. An
    unmatched trade is stored with nulls; that row is filtered out on read if a later batch matches it.
    """

    def __init__(self, spark: SparkSession, folder: str, max_seconds: int = 5):
        super().__init__(spark, folder)
        self._max_seconds = max_seconds
        self._events = self.table(
            "events",
            "feed string, seq_no bigint, name string, event_ts timestamp, price double, "
            "tx_name string, batch_id bigint",
            utc_date("event_ts"),
        )
        self._matches = self.table(
            "matches",
            "trade_seq bigint, price_seq bigint, name string, tx_name string, trade_ts timestamp, "
            "price_ts timestamp, price double, is_belated boolean",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded = decode_events(batch_df).withColumn("batch_id", lit(batch_id))
        new_events = materialize(decoded.select(*self._events.schema.names))
        stored_events = materialize(
            self._stored_near(new_events).filter(col("batch_id") < batch_id)
        )
        new_trade_pairs = self._pairs(
            _select_trades(new_events), _ticks(stored_events.unionByName(new_events))
        )
        matched_ticks = new_trade_pairs.select(
            "trade_seq", "price_seq", "price_ts", "price"
        )
        new_trade_matches = _select_trades(new_events).join(
            matched_ticks, "trade_seq", "left"
        )
        late_matches = self._pairs(_select_trades(stored_events), _ticks(new_events))
        matches = new_trade_matches.withColumn("is_belated", lit(False)).unionByName(
            late_matches.withColumn("is_belated", lit(True))
        )
        self._matches.append(matches, batch_id)
        self._events.append(new_events, batch_id)

    def result(self) -> DataFrame:
        matches = self._matches.read()
        is_matched = col("price_seq").isNotNull()
        late_matched_trades = (
            matches.filter("is_belated").select("trade_seq").distinct()
        )
        unmatched_trades = matches.filter(~is_matched).join(
            late_matched_trades, "trade_seq", "left_anti"
        )
        return (
            matches.filter(is_matched).unionByName(unmatched_trades).drop("is_belated")
        )

    def _reach(self, ts_col: str) -> list[Column]:
        return [
            add_seconds(ts_col, -self._max_seconds),
            add_seconds(ts_col, self._max_seconds),
        ]

    def _slot(self, ts_col: Column | str) -> Column:
        """Return the time bucket. Buckets are as wide as the join window, so a window overlaps at most two."""
        return period_number(ts_col, 2 * self._max_seconds + 1)

    def _slots_in_reach(self, ts_col: str) -> Column:
        return explode(sequence(*[self._slot(bound) for bound in self._reach(ts_col)]))

    def _stored_near(self, new_events: DataFrame) -> DataFrame:
        """Return the stored events in the time buckets that overlap the new events' join windows."""
        buckets = new_events.select(
            "name", self._slots_in_reach("event_ts").alias("slot")
        ).distinct()
        stored_events = self._events.read(
            _get_day_partitions(new_events, *self._reach("event_ts"))
        )
        bucketed_events = stored_events.withColumn("slot", self._slot("event_ts"))
        return lookup_join(
            bucketed_events, buckets, ["name", "slot"], "left_semi"
        ).drop("slot")

    def _pairs(self, trades: DataFrame, ticks: DataFrame) -> DataFrame:
        candidates = fanout_join(
            trades.withColumn("slot", self._slots_in_reach("trade_ts")),
            ticks.withColumn("slot", self._slot("price_ts")),
            ["name", "slot"],
        )
        return candidates.filter(
            col("price_ts").between(*self._reach("trade_ts"))
        ).drop("slot")


def _select_trades(events: DataFrame) -> DataFrame:
    return events.filter(col("feed") != PRICE_FEED).select(
        col("seq_no").alias("trade_seq"),
        "name",
        "tx_name",
        col("event_ts").alias("trade_ts"),
    )


def _ticks(events: DataFrame) -> DataFrame:
    return events.filter(col("feed") == PRICE_FEED).select(
        col("seq_no").alias("price_seq"),
        "name",
        col("event_ts").alias("price_ts"),
        "price",
    )


def _get_day_partitions(df: DataFrame, *ts_cols: Column) -> set[str]:
    """Return the names of the day partitions that contain any of the timestamps."""
    days = explode(array(*[utc_date(ts_col).cast("string") for ts_col in ts_cols]))
    return {row[0] for row in df.select(days).distinct().collect()}
