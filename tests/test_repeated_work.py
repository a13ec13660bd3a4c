"""Verify that jobs avoid redundant copies, reads and comparisons. All test data is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from matinee.jobs import publish
from matinee.operators import similarity
from matinee.settings import BROADCAST_BYTES, LARGE_GROUP_SIZE
from matinee.sources import keyed, scratch
from matinee.sources.storage import Folder
from matinee.sources.tables import MOVIE_SCHEMA, PAIR_SCHEMA
from matinee.streaming.actions import ActionAnalytics
from tests.support import Inbox, assert_rows, make_df, make_lines_df, group_into_sets

RNG = random.Random(5)
ITEMS = ["", *[f"m{n}" for n in range(59)]]
REGULAR_VIEWS = [(f"u{n}", item) for n in range(40) for item in RNG.sample(ITEMS, 10)]
# Some movies are viewed by nearly all crawlers, some by a few, and the rest by none.
CRAWLER_VIEWS = [
    (f"crawler{n}", item)
    for n in range(9)
    for item in RNG.sample(ITEMS[:6], 5) + RNG.sample(ITEMS[6:30], 9)
]
EDGE_CASE_VIEWS = [
    ("", "m1"),
    ("loner", "unique"),
    (None, "m1"),
    (None, "m2"),
    ("u1", None),
    ("crawler0", None),
]


@pytest.fixture
def stored(monkeypatch) -> dict:
    """Return an isolated scratch table registry for the test."""
    monkeypatch.setattr(scratch, "_tables", {})
    return scratch._tables


def count_rows_written(scratch_tables: dict) -> list[int]:
    """Return the row count of each scratch table, deduplicated by storage path."""
    return list(
        {
            table.folder.path: table.size.n_rows
            for table in reversed(scratch_tables.values())
        }.values()
    )


def compute_expected_co_watching(
    views: list[tuple], k: int, n_neighbours: int
) -> list[tuple]:
    """Compute the expected top-k co-watching recommendations for each user.

    A null user counts towards audience size but not overlap. Null items are ignored.
    """
    views = [(user, item) for user, item in views if item is not None]
    audiences = group_into_sets((item, user) for user, item in views)
    neighbours = {}
    expected = []
    for item, audience in audiences.items():
        overlaps = {
            other: len(audience & other_audience - {None})
            for other, other_audience in audiences.items()
            if other != item
        }
        ranked = sorted(
            (-n / (len(audience) + len(audiences[other]) - n), other)
            for other, n in overlaps.items()
            if n
        )
        neighbours[item] = [other for _, other in ranked[:n_neighbours]]
    for user, watched_items in group_into_sets(views).items():
        scores = Counter(
            other
            for item in watched_items
            for other in neighbours[item]
            if other not in watched_items
        )
        top_items = sorted((-score, item) for item, score in scores.items())[:k]
        expected += [
            (user, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(top_items, 1)
        ]
    return expected


@pytest.mark.parametrize("n_bytes", [0, 1 << 20])
def test_streamed_totals_with_duplicate_null_and_empty_values(
    spark, tmp_path, configure, n_bytes
):
    configure({BROADCAST_BYTES: n_bytes, LARGE_GROUP_SIZE: 1})
    movies = [
        ("m", None, ["A", "A"], ["x"]),
        ("m", None, ["A", None], ["x"]),
        ("", None, ["A"], ["x", ""]),
        ("no cast", None, [], ["x"]),
        ("no types", None, ["A"], None),
        (None, None, ["A"], ["x"]),
        ("unwatched", None, ["B"], ["y"]),
    ]
    batches = [
        make_lines_df("u_!_m", "u_!_m", "u_!_no cast", "one field", "", None),
        make_lines_df(),
        make_lines_df("u_!_", "_!_m", "v_!_no types", "v_!_unknown"),
    ]
    job = ActionAnalytics(spark, str(tmp_path), make_df(movies, MOVIE_SCHEMA))
    for batch_id, batch_df in enumerate(batches):
        job.apply(batch_df, batch_id)
    # A null actor produces fact rows but is not a valid key for counting users.
    assert_rows(job.result(), [("A", "x", 10, 2), ("A", "", 1, 1), (None, "x", 3, 0)])


def test_batch_materializes_user_actor_type_rows_once(spark, tmp_path, stored):
    job = ActionAnalytics(
        spark,
        str(tmp_path),
        make_df([("m", None, ["A", "B", "C"], ["x"])], MOVIE_SCHEMA),
    )
    job.apply(make_lines_df(*[f"u{n % 7}_!_m" for n in range(10)]), 0)
    assert_rows(job.result(), [(actor, "x", 10, 7) for actor in "ABC"])
    assert count_rows_written(stored).count(7 * 3) == 1


def get_sent_rows(sink: Inbox) -> list[tuple]:
    return sorted(tuple(row.values()) for group in sink.groups() for row in group)


def compute_expected_changes(old: list[tuple], new: list[tuple]) -> list[tuple]:
    old, new = ({pair for pair in pairs if None not in pair} for pairs in (old, new))
    return sorted(
        [(*pair, "insert") for pair in new - old]
        + [(*pair, "delete") for pair in old - new]
    )


def test_sync_bulk_inserts_without_extra_copy_or_shuffle(
    spark, tmp_path, configure, monkeypatch, stored
):
    configure({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(keyed, "_MIN_ROWS_PER_FILE", 10)
    store = keyed.open_recommendation_store(spark, str(tmp_path))
    pairs = [(str(n), "m") for n in range(400)]
    store.sync(make_df(pairs, PAIR_SCHEMA))
    assert_rows(store.read(), pairs)
    assert len(store.read().inputFiles()) == 2 * len(store.partitions)
    assert sum(count_rows_written(stored)) == len(pairs)


def test_resumed_publish_does_not_reread_completed_parts(spark, tmp_path, monkeypatch):
    store = keyed.open_recommendation_store(spark, f"{tmp_path}/store")
    sink = Inbox(tmp_path / "inbox")
    publish_args = spark, "publish", store.path, f"{tmp_path}/progress"
    old, new = (
        [(f"u{n}", item) for n in range(40) for item in items] for items in ("ab", "bc")
    )
    store.upsert(make_df(old, PAIR_SCHEMA))
    publish.publish_store(*publish_args, lambda group: None, n_writers=1)
    store.sync(make_df(new, PAIR_SCHEMA))
    original_read = keyed.BucketedTable._read
    read_counts = Counter()
    monkeypatch.setattr(
        keyed.BucketedTable,
        "_read",
        lambda table, names: read_counts.update(names) or original_read(table, names),
    )
    for _ in range(2):
        assert (
            publish.publish_store(
                *publish_args, sink.receiver(), n_writers=1, n_parts=2, max_parts=1
            )
            > 0
        )
    assert get_sent_rows(sink) == compute_expected_changes(old, new)
    assert set(read_counts.values()) == {1}


@pytest.mark.parametrize(
    ("new", "n_parts"),
    [
        ([], 2),
        (REGULAR_VIEWS[5:25] * 2 + EDGE_CASE_VIEWS + [("", "")], 2),
        (REGULAR_VIEWS[5:25] * 2 + EDGE_CASE_VIEWS, 5),
    ],
    ids=["emptied", "fewer parts than buckets", "more parts than buckets"],
)
def test_each_change_is_sent_once_with_duplicate_null_and_empty_ids(
    spark, tmp_path, new, n_parts
):
    store = keyed.open_recommendation_store(spark, f"{tmp_path}/store")
    sink = Inbox(tmp_path / "inbox")
    publish_args = (spark, "publish", store.path, f"{tmp_path}/progress")
    old = REGULAR_VIEWS[:15] + [("leaver", ""), (None, "")]
    store.upsert(make_df(old, PAIR_SCHEMA))
    publish.publish_store(*publish_args, lambda group: None, n_writers=1)
    store.sync(make_df(new, PAIR_SCHEMA))
    for max_parts in (1, None, None):
        publish.publish_store(
            *publish_args,
            sink.receiver(),
            n_writers=1,
            n_parts=n_parts,
            max_parts=max_parts,
        )
    assert get_sent_rows(sink) == compute_expected_changes(old, new)


def test_bucket_partitioned_publish_ignores_pair_partitioned_checkpoint(
    spark, tmp_path
):
    store = keyed.open_recommendation_store(spark, f"{tmp_path}/store")
    sink = Inbox(tmp_path / "inbox")
    store.upsert(make_df(REGULAR_VIEWS, PAIR_SCHEMA))
    Folder(spark, f"{tmp_path}/progress/parts").publish("1-1-of-2", "publish")
    publish.publish_store(
        spark, "publish", store.path, f"{tmp_path}/progress", sink.receiver(), n_parts=2
    )
    assert get_sent_rows(sink) == compute_expected_changes([], REGULAR_VIEWS)
