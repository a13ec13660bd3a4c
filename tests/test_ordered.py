from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from matinee.operators.ordered import (
    first_k,
    list_heads,
    top_k,
    with_position,
    with_preceding_aggregate,
)
from matinee.operators.sessions import aggregate_sessions, sessionize
from tests.support import assert_rows, utc_time, get_executed_plan, make_df

SCHEMA = "key string, place int, value int"
SPAN_SCHEMA = "key string, subject string, started_at timestamp, ended_at timestamp, n_events bigint"


def random_rows(seed: int) -> list[tuple]:
    """Generate skewed rows where about half share one key, so it spans several range partitions."""
    rng = random.Random(seed)
    keys = ["hot"] * 5 + [None, "", "a", "b", "z"]
    return [
        (rng.choice(keys), place, rng.choice([None, rng.randint(-99, 99)]))
        for place in range(400)
    ]


@pytest.mark.parametrize(
    ("aggregate", "plain"), [(F.max, max), (F.min, min), (F.sum, sum)]
)
def test_running_aggregates_span_range_partitions(configure, aggregate, plain):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = random_rows(1)
    expected = []
    for key, place, value in rows:
        preceding_values = [
            v for k, p, v in rows if k == key and p < place and v is not None
        ]
        expected.append(
            (key, place, value, plain(preceding_values) if preceding_values else None)
        )
    result_df = with_preceding_aggregate(
        make_df(rows, SCHEMA), ["key"], ["place"], aggregate, col("value"), "before"
    )
    assert_rows(result_df, expected)


def test_with_position_numbers_rows_globally_without_single_partition(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered_df = with_position(
        make_df(random_rows(2), SCHEMA), [], [desc("place")], "position"
    )
    assert_rows(
        numbered_df.select("place", "position"),
        [(place, 400 - place) for place in range(400)],
    )
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_top_k_limits_each_group_before_shuffle():
    rows = random_rows(3)
    expected = [
        (*row, rank)
        for key in {row[0] for row in rows}
        for rank, row in enumerate([row for row in rows if row[0] == key][:3], start=1)
    ]
    top_k_df = top_k(make_df(rows, SCHEMA), ["key"], ["place"], 3)
    assert_rows(top_k_df, expected)
    assert get_executed_plan(top_k_df).count("WindowGroupLimit") == 2


def test_first_k_orders_ids_lexicographically():
    ids_df = make_df([("9",), ("10",), ("",), ("09",)], "id string")
    assert_rows(first_k(ids_df, ["id"], 3), [("", 1), ("09", 2), ("10", 3)])


def test_list_heads_returns_entries_up_to_requested_depth():
    requests = [
        (key, depth)
        for key in ("long", "short", "none")
        for depth in (1, 2, 3, 4, 7, 8, 50)
    ]
    entries = [("long", position) for position in range(1, 21)] + [("short", 1)]
    expected = [
        (key, depth, n)
        for key, depth in requests
        for entry_key, n in entries
        if entry_key == key and n <= depth
    ]
    input_dfs = make_df(requests, "key string, depth bigint"), make_df(
        entries, "key string, position bigint"
    )
    assert_rows(list_heads(*input_dfs, ["key"]), expected)


def test_sessionize_matches_sequential_scan_across_two_batches():
    rng = random.Random(4)
    event_offsets = [("busy", rng.randrange(-4000, 4000)) for _ in range(200)]
    event_offsets += [("edge", offset) for offset in (0, 0, 60, 120, 181, 241, 1000)]
    events = [
        (key, rng.choice("abc"), utc_time("05 00:00:00") + timedelta(seconds=offset))
        for key, offset in event_offsets
    ]
    sessions = []
    for key, subject, event_time in sorted(
        events, key=lambda event: (event[0], event[2])
    ):
        if (
            not sessions
            or sessions[-1][0] != key
            or event_time - sessions[-1][1][-1] > timedelta(seconds=60)
        ):
            sessions.append((key, [], set()))
        sessions[-1][1].append(event_time)
        sessions[-1][2].add(subject)

    batches = [
        make_df([(*event, event[2], 1) for event in events[start::2]], SPAN_SCHEMA)
        for start in (0, 1)
    ]
    partial_sessions_df = sessionize(batches[1], "key", "subject", 60)
    sessions_df = sessionize(
        partial_sessions_df.unionByName(batches[0]), "key", "subject", 60
    )
    expected = [
        (key, times[0], times[-1], len(times), len(subjects))
        for key, times, subjects in sessions
    ]
    assert_rows(
        aggregate_sessions(sessions_df, "key", "n_events", "n_subjects"), expected
    )
