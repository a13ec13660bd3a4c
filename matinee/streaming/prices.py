"""Streaming jobs that maintain tables from the price feed. Late ticks are never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when, window

from matinee.functions.times import MINUTE, period_start, utc_date
from matinee.operators.joins import lookup_join
from matinee.operators.ordered import with_preceding_aggregate
from matinee.plans.feeds import TICK_SCHEMA, decode_valid_ticks
from matinee.sources.scratch import materialize
from matinee.streaming.job import TableJob

_TICK_TYPE = "struct<event_ts: timestamp, seq_no: bigint, price: double>"
_STOCK_DAY_KEY = ["name", "day"]


class PriceBars(TableJob):
    """Maintain one-minute open, high, low and close (OHLC) bars per stock."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            f"name string, window_start timestamp, first_tick {_TICK_TYPE}, last_tick {_TICK_TYPE}, "
            "high_price double, low_price double, n_ticks bigint"
        )
        self._bars = self.summary_table(
            "bars", schema, self._combine, utc_date("window_start")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bars = decode_valid_ticks(batch).select(
            "name",
            period_start("event_ts", MINUTE).alias("window_start"),
            _tick_struct().alias("first_tick"),
            _tick_struct().alias("last_tick"),
            col("price").alias("high_price"),
            col("price").alias("low_price"),
            lit(1).alias("n_ticks"),
        )
        self._bars.add(bars, batch_id)

    def result(self) -> DataFrame:
        return self._bars.totals().select(
            "name",
            "window_start",
            col("first_tick.price").alias("open_price"),
            "high_price",
            "low_price",
            col("last_tick.price").alias("close_price"),
            "n_ticks",
        )

    @staticmethod
    def _combine(bars: DataFrame) -> DataFrame:
        return bars.groupBy("name", "window_start").agg(
            *_first_last_tick_aggs(),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.sum("n_ticks").alias("n_ticks"),
        )


class MovingAverage(TableJob):
    """Maintain each stock's mean price over sliding event-time windows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "5 minutes",
        slide_duration: str = "1 minute",
    ):
        super().__init__(spark, folder)
        self._window = window("event_ts", length, slide_duration)
        schema = "name string, window_start timestamp, n_ticks bigint, price_sum double"
        self._sums = self.summary_table(
            "sums", schema, self._combine, utc_date("window_start")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        partial_sums = decode_valid_ticks(batch).select(
            "name",
            self._window["start"].alias("window_start"),
            lit(1).alias("n_ticks"),
            col("price").alias("price_sum"),
        )
        self._sums.add(partial_sums, batch_id)

    def result(self) -> DataFrame:
        mean = col("price_sum") / col("n_ticks")
        return self._sums.totals().select(
            "name", "window_start", "n_ticks", mean.alias("mean_price")
        )

    @staticmethod
    def _combine(partial_sums: DataFrame) -> DataFrame:
        return partial_sums.groupBy("name", "window_start").agg(
            F.sum("n_ticks").alias("n_ticks"), F.sum("price_sum").alias("price_sum")
        )


class LatestPrice(TableJob):
    """Maintain each stock's latest tick by event time. A late tick never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._prices = self.summary_table("prices", TICK_SCHEMA, self._combine)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._prices.add(decode_valid_ticks(batch), batch_id)

    def result(self) -> DataFrame:
        return self._prices.totals().select("name", "price", "event_ts", "seq_no")

    @staticmethod
    def _combine(ticks: DataFrame) -> DataFrame:
        return (
            ticks.groupBy("name")
            .agg(F.max(_tick_struct()).alias("tick"))
            .select("name", "tick.*")
        )


class PriceJumps(TableJob):
    """Maintain an alert for each tick whose price ratio to the previous tick is out of range.

    A new tick creates up to two (tick, predecessor) pairs: one for itself and one for the stored
    tick that now follows it. Late data can only move a tick's predecessor closer in event time, so
    pairs are appended and deduplicated by keeping the latest predecessor for each tick.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_ratio: float = 0.95,
        max_ratio: float = 1.05,
    ):
        super().__init__(spark, folder)
        self._ratio = col("tick.price") / col("before.price")
        self._is_jump = (self._ratio < min_ratio) | (self._ratio > max_ratio)
        day = col("day")
        bounds_schema = (
            f"name string, day date, first_tick {_TICK_TYPE}, last_tick {_TICK_TYPE}"
        )
        self._ticks = self.table(
            "ticks", f"name string, day date, tick {_TICK_TYPE}", day
        )
        self._days = self.summary_table(
            "days", bounds_schema, _aggregate_daily_first_last, day
        )
        alerts_schema = f"name string, tick {_TICK_TYPE}, before {_TICK_TYPE}"
        self._alerts = self.summary_table(
            "alerts", alerts_schema, self._closest, utc_date("tick.event_ts")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        ticks = materialize(
            decode_valid_ticks(batch).select(
                "name", utc_date("event_ts").alias("day"), _tick_struct().alias("tick")
            )
        )
        tick = col("tick")
        batch_bounds = materialize(
            _aggregate_daily_first_last(
                ticks.withColumns({"first_tick": tick, "last_tick": tick})
            )
        )
        stored_ticks = self._neighbours(batch_bounds).withColumn("is_new", lit(False))
        combined_ticks = materialize(
            stored_ticks.union(ticks.select("name", "tick", lit(True)))
        )
        pairs = with_preceding_aggregate(
            combined_ticks,
            ["name"],
            ["tick"],
            F.max,
            struct("tick", "is_new"),
            "previous",
        )
        # Write a stored tick's new pair even if it is not a jump, since it may retract an alert.
        should_append = when(col("is_new"), self._is_jump).otherwise(
            col("previous.is_new")
        )
        # Write alerts first: once the ticks are stored, a replayed batch would see each tick twice.
        self._alerts.append(
            pairs.withColumn("before", col("previous.tick")).filter(should_append),
            batch_id,
        )
        self._days.append(batch_bounds, batch_id)
        self._ticks.append(ticks, batch_id)

    def result(self) -> DataFrame:
        previous_price = col("before.price").alias("previous_price")
        ratio = self._ratio.alias("price_ratio")
        alerts = self._alerts.totals().filter(self._is_jump)
        return alerts.select(
            "tick.seq_no", "name", "tick.event_ts", "tick.price", previous_price, ratio
        )

    def _neighbours(self, batch_bounds: DataFrame) -> DataFrame:
        """Return a superset of the stored (name, tick) rows that are adjacent to a new tick."""
        tick = col("tick")
        batch_partitions = self._ticks.partitions_of(batch_bounds)
        same_day_ticks = lookup_join(
            self._ticks.read(batch_partitions), batch_bounds, _STOCK_DAY_KEY
        )
        if not batch_partitions or not self._ticks.partitions:
            return same_day_ticks.select("name", "tick")
        nearest = materialize(
            same_day_ticks.groupBy(*_STOCK_DAY_KEY).agg(
                F.max(when(tick < col("first_tick"), tick)).alias("first_tick"),
                F.min(when(tick > col("last_tick"), tick)).alias("last_tick"),
            )
        )
        # Earlier partitions are needed only if the batch contains a stock's first tick of a day.
        needs_earlier_days = not batch_bounds.join(
            nearest.dropna(subset="first_tick"), _STOCK_DAY_KEY, "left_anti"
        ).isEmpty()
        daily_bounds = self._days.read(
            [
                day
                for day in self._days.partitions
                if needs_earlier_days or day >= min(batch_partitions)
            ]
        )
        bounds = lookup_join(
            daily_bounds, batch_bounds.select("name").distinct(), "name", "left_semi"
        ).unionByName(nearest)
        ticks_in_range = same_day_ticks.filter(
            tick.between(col("first_tick"), col("last_tick"))
        ).select("name", "tick")
        return (
            ticks_in_range.union(
                bounds.select("name", explode(array("first_tick", "last_tick")))
            )
            .dropna()
            .distinct()
        )

    @staticmethod
    def _closest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("name", "tick").agg(F.max("before").alias("before"))


def _tick_struct() -> Column:
    """Return a tick struct that sorts by event time and then by sequence number."""
    return struct("event_ts", "seq_no", "price")


def _first_last_tick_aggs() -> list[Column]:
    return [
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
    ]


def _aggregate_daily_first_last(days: DataFrame) -> DataFrame:
    return days.groupBy(*_STOCK_DAY_KEY).agg(*_first_last_tick_aggs())
