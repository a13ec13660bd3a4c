"""Sessionization of events by inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, unix_micros

from matinee.functions.times import period_number
from matinee.operators.joins import lookup_join
from matinee.sources.scratch import materialize


def sessionize(
    intervals: DataFrame, key: str, subject_col: str, gap_seconds: int
) -> DataFrame:
    """Merge the intervals of each `key` that are at most `gap_seconds` apart into sessions.

    Input and output have the columns (key, subject_col, started_at, ended_at, n_events); a single
    event is a zero-length interval. The output has one row per session and subject, with the
    session's bounds, and can be passed back in with new events for incremental processing.

    Intervals that start in the same `gap_seconds` period always share a session, so only one row per
    key and period is sorted. That count is bounded by the time range, however many events a key has.
    """
    bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    partial_aggs = materialize(
        intervals.groupBy(
            key, period_number("started_at", gap_seconds).alias("period"), subject_col
        ).agg(*bounds, F.sum("n_events").alias("n_events"))
    )
    period_window = Window.partitionBy(key).orderBy("period")
    previous_end = F.max("ended_at").over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("started_at") - unix_micros(previous_end)
    session_window = Window.partitionBy(key, "session_no")
    session_bounds = (
        partial_aggs.groupBy(key, "period")
        .agg(*bounds)
        .withColumn("opens", idle_micros > gap_seconds * 1_000_000)
        .withColumn("session_no", count_if("opens").over(period_window))
        .select(
            key,
            "period",
            F.min("started_at").over(session_window).alias("started_at"),
            F.max("ended_at").over(session_window).alias("ended_at"),
        )
    )
    return (
        lookup_join(
            partial_aggs.drop("started_at", "ended_at"), session_bounds, [key, "period"]
        )
        .groupBy(key, subject_col, "started_at", "ended_at")
        .agg(F.sum("n_events").alias("n_events"))
    )


def aggregate_sessions(
    sessions: DataFrame, key: str, event_count_col: str, subject_count_col: str
) -> DataFrame:
    """Aggregate `sessionize` output to one row per session, with its event and subject counts."""
    return sessions.groupBy(key, "started_at", "ended_at").agg(
        F.sum("n_events").alias(event_count_col), count("*").alias(subject_count_col)
    )
