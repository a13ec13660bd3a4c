"""Tests for named queries against hand-computed results on a small synthetic dataset."""

from __future__ import annotations

import json
from datetime import date

import numpy as np
import pytest

from matinee.queries import all_queries
from tests.support import Archive, assert_rows, utc_time, make_movie_line

QUERIES = all_queries()


def day(day_of_month: int) -> date:
    return date(2024, 3, day_of_month)


def make_action_row(
    user_id: str, item_id: str, event_time: str, action_type: str
) -> tuple:
    return (
        f"{user_id}_!_{item_id}_!_{utc_time(event_time).timestamp():.0f}_!_{action_type}",
        utc_time(event_time).date(),
    )


def make_feed_record(
    seq_no: int, arrival_time: str, event_time: str, name: str, **fields
) -> tuple:
    return (
        seq_no,
        "s",
        "k",
        utc_time(arrival_time),
        json.dumps({"event_time": f"2024-03-{event_time}", "name": name, **fields}),
    )


# The co-star graph is the path A - B - C plus the isolated node D.
ROWS = {
    "movie_lines": [
        (make_movie_line("m1", "A|B", "drama|war") + "_!_" * 5, day(1)),
        (make_movie_line("m2", "B|C|", "drama") + "_!_" * 6, day(1)),
        (" \t", day(1)),
        (make_movie_line("m3", "", "comedy"), day(2)),
        (make_movie_line("m3", "D", ""), day(2)),
    ],
    "action_lines": [
        make_action_row("u1", "m1", "01 10:00:00", "open"),
        make_action_row("u1", "m1", "01 10:00:00", "play"),
        make_action_row("u2", "m3", "01 12:00:00", "open"),
        ("no fields", day(1)),
        make_action_row("u1", "m1", "02 10:00:00", "finish"),
        make_action_row("u2", "m2", "02 09:00:00", "play"),
        make_action_row("u2", "m2", "02 11:00:00", "open"),
        make_action_row("u2", "m9", "02 12:00:00", "finish"),
        (None, day(2)),
        make_action_row("u2", "m1", "09 08:00:00", "open"),
    ],
    "stored_recs": [("u1", "m1"), ("u1", "m8"), ("u2", "m9"), ("7", "m2")],
    "lookup_requests": [
        (1, utc_time("01 10:00:00"), '{"user_id": "u1"}'),
        (1, utc_time("01 10:00:00"), '{"user_id": "u1"}'),
        (2, utc_time("01 11:59:59"), '{"user_id": "u2"}'),
        (3, utc_time("01 13:00:00"), '{"user_id": 7}'),
        (4, utc_time("02 10:00:00"), '{"user_id": "u1"}'),
        (5, utc_time("03 10:00:00"), '{"user_id": '),
    ],
    "user_deletions": [("u2", utc_time("30 00:00:00"))],
    "price_records": [
        make_feed_record(1, "05 10:00:31", "05 10:00:30", "X", price=104),
        make_feed_record(2, "05 10:00:32", "05 10:00:30", "X", price=102),
        make_feed_record(3, "05 10:00:58", "05 10:01:00", "X", price=120),
        make_feed_record(4, "05 10:02:00", "05 10:02:00", "X", price=0),
        make_feed_record(5, "05 10:03:00", "32 10:00:00", "X", price=1),
        make_feed_record(6, "05 11:00:00", "05 10:00:10", "X", price=100),
    ],
    "trade_records": [
        make_feed_record(1, "05 10:00:04", "05 10:00:04", "X", tx_name="Al"),
        make_feed_record(2, "05 10:00:35", "05 10:00:35", "X", tx_name="Al"),
        make_feed_record(3, "05 10:01:36", "05 10:00:35", "x", tx_name="Bo"),
    ],
}

EXPECTED = {
    "movie_catalog_audit": [
        (day(1), 3, 1, 0, 1, 0, 1, 0),
        (day(2), 2, 0, 2, 0, 2, 0, 1),
    ],
    "action_loss_audit": [
        (day(1), "used", 2, 0.5),
        (day(1), "incomplete_movie", 1, 0.25),
        (day(1), "one_field", 1, 0.25),
        (day(2), "used", 3, 0.6),
        (day(2), "unknown_movie", 1, 0.2),
        (day(2), "blank", 1, 0.2),
        (day(9), "used", 1, 1.0),
    ],
    "unusable_movies": [
        ("m3", "incomplete", 1, 1, day(1)),
        ("m9", "unknown", 1, 1, day(2)),
    ],
    "stored_recs_audit": [
        ("u1", 2, 1, 1, True),
        ("u2", 1, 1, 1, True),
        ("7", 1, 0, 0, False),
    ],
    # On March 9, March 1 falls outside the seven-day lookback window.
    "type_daily_trend": [
        ("drama", day(1), 2, 1, 0, None),
        ("drama", day(2), 3, 2, 2, 10.5),
        ("drama", day(9), 1, 1, 3, 7 / 3),
        ("war", day(1), 2, 1, 0, None),
        ("war", day(2), 1, 1, 2, 3.5),
        ("war", day(9), 1, 1, 1, 7.0),
        ("comedy", day(1), 1, 1, 0, None),
    ],
    "viewing_funnel": [
        ("m1", 2, 1, 1, 0.5),
        ("m2", 1, 0, 0, 0.0),
        ("m3", 1, 0, 0, 0.0),
    ],
    # Request 1 converts at exactly 24 hours, 2 misses the window by a second, and 4 shares its action's timestamp.
    "lookup_conversion": [
        (day(1), 3, 3, 1, 1 / 3),
        (day(2), 1, 1, 0, 0.0),
        (day(3), 1, 0, 0, None),
    ],
    "lookup_backtest": [(1, 0, 1), (2, 0, 0), (3, 0, 0), (4, 1, 1), (5, 0, 0)],
    "recommend_store_publish": [
        *[(1, *pair, "insert") for pair in ROWS["stored_recs"]],
        *[(2, *pair, "delete") for pair in ROWS["stored_recs"][1:]],
        *[(2, *pair, "insert") for pair in [("u1", "m2"), ("u2", "m1"), ("u2", "m2")]],
    ],
    "user_erasure": [
        ("u2", "m1", "erased", 4),
        ("u2", "m2", "erased", 6),
        ("u2", "m9", "erased", 0),
        ("u1", "m2", "unsupported", 0),
    ],
    "movie_clusters": [("m1", "m1", 2), ("m2", "m1", 2), ("m3", "m3", 1)],
    "actor_separation": [
        ("A", 1, "B"),
        ("B", 0, None),
        ("C", 1, "B"),
        ("D", None, None),
    ],
    "actor_communities": [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)],
    "stream_price_bars": [
        ("X", utc_time("05 10:00:00"), 100.0, 104.0, 100.0, 102.0, 3),
        ("X", utc_time("05 10:01:00"), 120.0, 120.0, 120.0, 120.0, 1),
    ],
    "stream_price_moving_average": [
        ("X", utc_time("05 09:56:00"), 3, 102.0),
        *[
            ("X", utc_time(f"05 {minute}:00"), 4, 106.5)
            for minute in ("09:57", "09:58", "09:59", "10:00")
        ],
        ("X", utc_time("05 10:01:00"), 1, 120.0),
    ],
    "stream_price_jumps": [(3, "X", utc_time("05 10:01:00"), 120.0, 102.0, 120 / 102)],
    "stream_trade_counts": [("X", utc_time("05 10:00:00"), 2, 1)],
    "stream_trade_price_match": [
        (1, None, "X", "Al", utc_time("05 10:00:04"), None, None),
        (2, 1, "X", "Al", utc_time("05 10:00:35"), utc_time("05 10:00:30"), 104.0),
        (2, 2, "X", "Al", utc_time("05 10:00:35"), utc_time("05 10:00:30"), 102.0),
        (3, None, "x", "Bo", utc_time("05 10:00:35"), None, None),
    ],
    "trade_price_asof": [
        (1, "X", "Al", utc_time("05 10:00:04"), None, None),
        (2, "X", "Al", utc_time("05 10:00:35"), 102.0, utc_time("05 10:00:30")),
        (3, "x", "Bo", utc_time("05 10:00:35"), None, None),
    ],
    "trader_daily_turnover": [
        ("Al", day(5), 2, 1, 1, 102.0),
        ("Bo", day(5), 1, 1, 1, 0.0),
    ],
    "feed_health_report": [
        ("price", "s", utc_time("05 10:00:00"), 5, 1, 0, 2),
        ("price", "s", utc_time("05 11:00:00"), 1, 0, 1, 3590),
        ("trade", "s", utc_time("05 10:00:00"), 3, 0, 0, 61),
    ],
}


@pytest.fixture(scope="module")
def tiny_archive(tmp_path_factory) -> Archive:
    return Archive.build(tmp_path_factory.mktemp("tiny"), ROWS)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(tiny_archive, name):
    assert_rows(tiny_archive.run(QUERIES[name]), EXPECTED[name])


def test_actor_influence_runs_exactly_twenty_iterations(tiny_archive):
    # PageRank scores oscillate between the path's middle and end nodes, so an off-by-one iteration count would fail.
    end_rank = middle_rank = isolated_rank = 0.25
    for _ in range(20):
        base_rank = 0.15 / 4 + 0.85 * isolated_rank / 4
        end_rank, middle_rank, isolated_rank = (
            base_rank + 0.85 * middle_rank / 2,
            base_rank + 0.85 * 2 * end_rank,
            base_rank,
        )
    expected = [
        ("A", 1, end_rank),
        ("B", 2, middle_rank),
        ("C", 1, end_rank),
        ("D", 0, isolated_rank),
    ]
    assert_rows(tiny_archive.run(QUERIES["actor_influence"]), expected)
