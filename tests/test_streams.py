"""Tests for streaming jobs with out-of-order data, crashes and batch replays."""

from __future__ import annotations

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from matinee.plans.feeds import union_feeds
from matinee.queries import feed_streams, viewer_streams
from matinee.queries.action_log import USER_ANALYTICS_JOB_SQL
from matinee.queries.inputs import FEEDS_CTE, NOT_BLANK_SQL, read_feeds, read_movies
from matinee.sources.files import read_facts, read_lines
from matinee.sources.inbox import DeduplicatingReceiver
from matinee.sources.storage import Folder
from matinee.sources.streams import FeedSource, record_stream
from matinee.sources.tables import RECORD_SCHEMA
from matinee.streaming.actions import ActionAnalytics, RecommendUpsert, TrendingMovies
from matinee.streaming.delivery import (
    Consumer,
    DeduplicateRecords,
    ShardLoad,
    TailConsumer,
)
from matinee.streaming.ingest import OUTGOING_SCHEMA, PriceIngest, RepublishPrices
from matinee.streaming.lookups import LookupHitRate
from matinee.streaming.prices import LatestPrice, MovingAverage, PriceBars, PriceJumps
from matinee.streaming.trades import TradeCounts, TradePriceMatch, TraderSessions
from tests.support import (
    Inbox,
    Stopped,
    make_arrow_table,
    assert_rows,
    utc_time,
    get_reference_sql,
    make_df,
    collect_rows,
    stop,
)


@pytest.fixture
def rough_run(spark, tmp_path, monkeypatch):
    """Run a job on two out-of-order batches, crashing and restarting it after every commit of the second."""
    publish = Folder.publish

    def commit_and_crash(*args) -> None:
        publish(*args)
        stop()

    def run(job_type, df, **options):
        in_first_batch = xxhash64(*df.columns, monotonically_increasing_id()) > 0
        job_type(spark, str(tmp_path), **options).apply(df.filter(in_first_batch), 0)
        monkeypatch.setattr(Folder, "publish", commit_and_crash)
        for _ in range(10):
            job = job_type(spark, str(tmp_path), **options)
            with suppress(Stopped):
                job.apply(df.filter(~in_first_batch), 1)
                return job
        pytest.fail("a replayed batch keeps changing the tables")

    return run


@pytest.mark.parametrize(
    ("job_type", "table", "query"),
    [
        (DeduplicateRecords, "price_records", feed_streams.stream_drop_resends),
        (LatestPrice, "price_records", feed_streams.stream_latest_price),
        (PriceBars, "price_records", feed_streams.stream_price_bars),
        (MovingAverage, "price_records", feed_streams.stream_price_moving_average),
        (PriceJumps, "price_records", feed_streams.stream_price_jumps),
        (TraderSessions, "trade_records", feed_streams.stream_trader_sessions),
        (TrendingMovies, "action_lines", viewer_streams.stream_trending_movies),
    ],
)
def test_results_are_unaffected_by_arrival_order_and_crashes(
    archive, rough_run, job_type, table, query
):
    archive.assert_defined_by(
        rough_run(job_type, archive.table(table)).result(), get_reference_sql(query)
    )


def test_trades_match_late_arriving_ticks(archive, rough_run):
    job = rough_run(TradePriceMatch, archive.run(read_feeds))
    archive.assert_defined_by(job.result(), feed_streams.STREAM_TRADE_PRICE_MATCH_SQL)


def test_retries_are_deduplicated_across_batches(archive, rough_run):
    job = rough_run(
        LookupHitRate,
        archive.table("lookup_requests"),
        store=archive.table("stored_recs"),
    )
    archive.assert_defined_by(job.result(), viewer_streams.STREAM_LOOKUP_HIT_RATE_SQL)


def test_recommendation_upsert_neither_drops_nor_duplicates_pairs(archive, rough_run):
    job = rough_run(
        RecommendUpsert, archive.table("action_lines"), movies=archive.run(read_movies)
    )
    archive.assert_defined_by(job.result(), viewer_streams.STREAM_RECOMMEND_UPSERT_SQL)


def test_facts_totals_and_rejects_are_written_exactly_once(spark, archive, rough_run):
    job = rough_run(
        ActionAnalytics, archive.table("action_lines"), movies=archive.run(read_movies)
    )
    archive.assert_defined_by(job.result(), viewer_streams.STREAM_ACTION_ANALYTICS_SQL)
    facts = read_facts(spark, f"{job.folder}/facts")
    archive.assert_defined_by(facts.drop("batch_id"), USER_ANALYTICS_JOB_SQL)
    rejected_sql = f"SELECT line FROM action_lines WHERE {NOT_BLANK_SQL} AND NOT contains(line, '_!_')"
    archive.assert_defined_by(
        read_lines(spark, f"{job.folder}/quarantine").select("line"), rejected_sql
    )


def test_every_trade_record_is_counted_or_marked_late_or_quarantined(
    archive, rough_run
):
    job = rough_run(TradeCounts, archive.table("trade_records"))
    archive.assert_defined_by(job.result(), feed_streams.STREAM_TRADE_COUNTS_SQL)
    late_sql = f"WITH {FEEDS_CTE} SELECT seq_no FROM trades WHERE arrived_at > event_ts + INTERVAL 60 SECONDS"
    archive.assert_defined_by(job.late.read().select("seq_no"), late_sql)
    rejected_sql = f"WITH {FEEDS_CTE} SELECT seq_no, payload FROM trade_records ANTI JOIN trades USING (seq_no)"
    archive.assert_defined_by(
        job.quarantine.read().select("seq_no", "payload"), rejected_sql
    )


def land(feed_dir, seq_nos, arrival_time: str = "05 10:00:00") -> None:
    records = [
        (seq_no, f"shard-{seq_no % 2}", "key", utc_time(arrival_time), "{}")
        for seq_no in seq_nos
    ]
    make_df(records, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(
        str(feed_dir)
    )


def get_delivered_seq_nos(job) -> list[int]:
    return sorted(seq_no for (seq_no,) in collect_rows(job.result().select("seq_no")))


def test_consumer_delivers_each_record_once_in_bounded_groups(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    sink = Inbox(tmp_path / "inbox")
    land(feed_dir, range(250))
    land(feed_dir, range(250, 300))
    consumer = Consumer(spark, f"{tmp_path}/job", sink.receiver())
    consumer.step(record_stream(spark, str(feed_dir), files_per_batch=1))
    assert get_delivered_seq_nos(consumer) == list(range(250))
    for restart in (consumer.drain, consumer.drain, consumer.step):
        restart(record_stream(spark, str(feed_dir)))
    assert get_delivered_seq_nos(consumer) == list(range(300))
    assert [len(group) for group in sink.groups()] == [100, 100, 50, 50]
    assert [record["seq_no"] for group in sink.groups() for record in group] == list(
        range(300)
    )


def test_records_are_redelivered_on_restart_after_receiver_failure(spark, tmp_path):
    land(tmp_path / "feed", range(5))
    stream = record_stream(spark, f"{tmp_path}/feed")
    with pytest.raises(StreamingQueryException):
        Consumer(spark, f"{tmp_path}/job", lambda group: 1 / 0).drain(stream)
    consumer = Consumer(spark, f"{tmp_path}/job", lambda group: None)
    consumer.drain(stream)
    assert get_delivered_seq_nos(consumer) == list(range(5))


def test_tail_consumer_skips_backlog_only_on_first_start(spark, tmp_path):
    prices_dir = tmp_path / "prices"
    trades_dir = tmp_path / "trades"
    for first_seq_no in (0, 10, 20):
        land(prices_dir, [first_seq_no])
        land(trades_dir, [first_seq_no + 1])
        consumer = TailConsumer(spark, f"{tmp_path}/job")
        consumer.drain(
            union_feeds(
                record_stream(spark, str(prices_dir)),
                record_stream(spark, str(trades_dir)),
            )
        )
    assert get_delivered_seq_nos(consumer) == [10, 11, 20, 21]


def test_ingest_is_idempotent_when_checkpoint_commit_is_lost(spark, tmp_path):
    job = PriceIngest(spark, f"{tmp_path}/job")
    feed_dir = tmp_path / "feed"
    land(feed_dir, range(3))
    job.drain(record_stream(spark, str(feed_dir)))
    for commit_file in (
        tmp_path / "job" / "checkpoints" / "decoded" / "commits"
    ).iterdir():
        commit_file.unlink()
    land(feed_dir, range(3, 5))
    job.drain(record_stream(spark, str(feed_dir)))
    assert get_delivered_seq_nos(job) == list(range(5))


def test_shard_load_window_accumulates_across_restart(spark, tmp_path):
    job = ShardLoad(spark, f"{tmp_path}/job")
    for seq_nos, arrival_time in [([0, 1, 2], "05 10:00:10"), ([4], "05 10:00:59")]:
        land(tmp_path / "feed", seq_nos, arrival_time)
        job.drain(
            record_stream(spark, f"{tmp_path}/feed").withColumn("feed", lit("price"))
        )
    window_start = utc_time("05 10:00:00")
    assert_rows(
        job.result(),
        [
            ("price", "shard-0", window_start, 3, 15),
            ("price", "shard-1", window_start, 1, 5),
        ],
    )


def test_republished_ticks_round_trip_through_streaming_read(spark, tmp_path, archive):
    archive.table("price_records").write.parquet(f"{tmp_path}/feed")
    job = RepublishPrices(spark, f"{tmp_path}/job")
    job.drain(record_stream(spark, f"{tmp_path}/feed"))
    outgoing_stream = spark.readStream.schema(OUTGOING_SCHEMA).parquet(
        f"{job.folder}/outgoing"
    )
    writer = outgoing_stream.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/copy", checkpointLocation=f"{tmp_path}/position"
    ).awaitTermination()

    ticks = archive.sql(
        f"WITH {FEEDS_CTE} SELECT seq_no, event_time, name, price FROM ticks ORDER BY seq_no"
    )
    expected = [
        (seq_no, name, {"event_time": ts, "name": name, "price": price})
        for seq_no, ts, name, price in ticks
    ]
    replayed_df = archive.run(feed_streams.stream_republish_prices)
    for df in (spark.read.parquet(f"{tmp_path}/copy"), replayed_df):
        assert [
            (seq_no, key, json.loads(payload))
            for seq_no, key, payload in sorted(collect_rows(df))
        ] == expected
    rejected_sql = f"WITH {FEEDS_CTE} SELECT seq_no, payload FROM price_records ANTI JOIN ticks USING (seq_no)"
    quarantine_df = spark.read.parquet(f"{job.folder}/quarantine")
    archive.assert_defined_by(quarantine_df.select("seq_no", "payload"), rejected_sql)


def test_shard_load_includes_feed_lagging_by_days(spark, tmp_path):
    job = ShardLoad(spark, f"{tmp_path}/job")
    feed_dirs = [tmp_path / "prices", tmp_path / "trades"]
    feed_dirs[1].mkdir()
    for i, seq_nos, arrival_time in [
        (0, [0], "08 10:00:00"),
        (0, [2], "08 10:00:30"),
        (1, [0, 2, 4], "04 09:00:00"),
    ]:
        land(feed_dirs[i], seq_nos, arrival_time)
        job.drain(union_feeds(*[record_stream(spark, str(path)) for path in feed_dirs]))
    assert_rows(job.result().select("feed", "n_records"), [("price", 2), ("trade", 3)])


def test_ingests_file_a_month_older_than_latest_file(spark, tmp_path):
    job = PriceIngest(spark, f"{tmp_path}/job")
    feed_dir = tmp_path / "feed"
    land(feed_dir, [0])
    job.drain(record_stream(spark, str(feed_dir)))
    pq.write_table(
        make_arrow_table([(1, "s", "k", utc_time("04 09:00:00"), "{}")], RECORD_SCHEMA),
        feed_dir / "restored.parquet",
    )
    os.utime(feed_dir / "restored.parquet", (0, time.time() - 31 * 86_400))
    job.drain(record_stream(spark, str(feed_dir)))
    assert get_delivered_seq_nos(job) == [0, 1]


@pytest.mark.parametrize(
    ("backlog", "lost_logs", "expected"),
    [
        ([0, 1], [], [10]),
        ([], [], [10]),
        ([0, 1], ["commits"], [10]),
        ([0, 1], ["commits", "offsets"], [0, 1, 10]),
    ],
)
def test_tail_consumer_startup_crash_loses_no_records(
    spark, tmp_path, monkeypatch, backlog, lost_logs, expected
):
    (tmp_path / "feed").mkdir()
    for seq_no in backlog:
        land(tmp_path / "feed", [seq_no])
    stream = record_stream(spark, f"{tmp_path}/feed", files_per_batch=1).withColumn(
        "feed", lit("price")
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "publish", stop)
        TailConsumer(spark, f"{tmp_path}/job").drain(stream)
    # Simulate an earlier crash by clearing the checkpoint logs Spark would not have written yet.
    for log_name in lost_logs:
        for entry in (
            tmp_path / "job" / "checkpoints" / TailConsumer.SINK / log_name
        ).iterdir():
            entry.unlink()
    land(tmp_path / "feed", [10])
    consumer = TailConsumer(spark, f"{tmp_path}/job")
    consumer.drain(stream)
    assert get_delivered_seq_nos(consumer) == expected


def test_graceful_stop_mid_batch_delivers_no_duplicates(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    sink = Inbox(tmp_path / "inbox")
    land(feed_dir, range(500))
    land(feed_dir, range(500, 600))
    receive = sink.receiver()
    stream = record_stream(spark, str(feed_dir), files_per_batch=1)
    consumer = Consumer(
        spark, f"{tmp_path}/job", lambda group: (receive(group), time.sleep(0.3))
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(consumer.run, stream, "1 second")
        while not any((tmp_path / "inbox").iterdir()) and not future.done():
            time.sleep(0.02)
        consumer.request_stop()
        future.result()
    assert get_delivered_seq_nos(consumer) == list(range(500))
    consumer.drain(stream)
    assert [record["seq_no"] for group in sink.groups() for record in group] == list(
        range(600)
    )


def test_deduplicating_receiver_holds_each_record_once_after_mid_batch_failure(
    spark, tmp_path
):
    land(tmp_path / "feed", range(250))
    sink = DeduplicatingReceiver(
        spark, f"{tmp_path}/the inbox", RECORD_SCHEMA, ["seq_no"]
    )
    receive = sink.receiver()
    stream = record_stream(spark, f"{tmp_path}/feed")
    with pytest.raises(StreamingQueryException):
        Consumer(
            spark,
            f"{tmp_path}/job",
            lambda group: receive(group) if len(group) == 100 else 1 / 0,
        ).drain(stream)
    consumer = Consumer(spark, f"{tmp_path}/job", receive, group_size=70)
    consumer.drain(stream)
    assert_rows(sink.read(), collect_rows(consumer.result()))
    assert get_delivered_seq_nos(consumer) == list(range(250))


def test_feed_source_maps_custom_schema_with_sql_expressions(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    message = {
        "meta": {"offset": 9007199254740993},
        "ms": 1709632800123,
        "body": "e30=",
    }
    (tmp_path / "feed" / "a.json").write_text(json.dumps(message))
    column_exprs = {"seq_no": "meta.offset", "shard_id": "'s'", "partition_key": "''"}
    column_exprs |= {"arrived_at": "timestamp_millis(ms)", "payload": "unbase64(body)"}
    schema = "meta struct<offset: long>, ms long, body string"
    source = FeedSource("json", {"path": f"{tmp_path}/feed"}, column_exprs, schema)
    consumer = Consumer(spark, f"{tmp_path}/job", lambda group: None)
    consumer.drain(source.stream(spark))
    assert_rows(
        consumer.result(),
        [(9007199254740993, "s", "", utc_time("05 10:00:00.123"), "{}")],
    )


def make_tick(
    seq_no: int, event_time: str, price: str | float, name: str = "X"
) -> tuple:
    payload = (
        f'{{"event_time": "2024-03-{event_time}", "name": "{name}", "price": {price}}}'
    )
    return seq_no, "s", "k", utc_time("09 00:00:00"), payload


def test_overflowing_price_is_quarantined(spark, tmp_path):
    records = [
        make_tick(1, "05 10:00:00", "1e999"),
        make_tick(2, "05 10:00:00", "1e99"),
    ]
    make_df(records, RECORD_SCHEMA).write.parquet(f"{tmp_path}/feed")
    job = RepublishPrices(spark, f"{tmp_path}/job")
    job.drain(record_stream(spark, f"{tmp_path}/feed"))
    assert get_delivered_seq_nos(job) == [2]
    assert_rows(spark.read.parquet(f"{job.folder}/quarantine").select("seq_no"), [(1,)])


def test_late_ticks_add_and_retract_alerts_across_days(spark, tmp_path):
    job = PriceJumps(spark, str(tmp_path))
    batches = [
        (
            [
                make_tick(1, "04 10:00:00", 100),
                make_tick(2, "07 10:00:00", 108),
                make_tick(3, "07 11:00:00", 108),
            ],
            [2],
        ),
        ([make_tick(4, "05 10:00:00", 104)], []),
        ([make_tick(5, "07 10:30:00", 200)], [3, 5]),
        ([make_tick(6, "05 12:00:00", 100)], [2, 3, 5]),
    ]
    for batch_id, (records, expected_alerts) in enumerate(batches):
        job.apply(make_df(records, RECORD_SCHEMA), batch_id)
        assert get_delivered_seq_nos(job) == expected_alerts


def test_write_amplification_and_storage_stay_bounded_over_same_day_batches(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "feed").mkdir()
    for batch in range(50):
        records = [
            make_tick(
                20 * batch + n, f"05 10:{batch // 2:02}:{batch:02}", 1 + batch, f"S{n}"
            )
            for n in range(20)
        ]
        pq.write_table(
            make_arrow_table(records, RECORD_SCHEMA),
            tmp_path / "feed" / f"{batch:02}.parquet",
        )
    job = PriceBars(spark, f"{tmp_path}/job")
    rows_written = {}
    publish = Folder.publish

    def count_rows_per_file() -> dict:
        return {
            file: pq.read_metadata(file).num_rows
            for file in (tmp_path / "job").rglob("*.parquet")
        }

    monkeypatch.setattr(
        Folder,
        "publish",
        lambda *args: (rows_written.update(count_rows_per_file()), publish(*args)),
    )
    job.drain(record_stream(spark, f"{tmp_path}/feed", files_per_batch=1))
    assert_rows(
        job.result().groupBy("n_ticks", col("close_price") - col("open_price")).count(),
        [(2, 1.0, 500)],
    )
    assert sum(rows_written.values()) < 1.5 * 1000
    job.tables[0].expire()
    assert sum(count_rows_per_file().values()) < 0.7 * 1000
