"""Tests for batch job output, crash recovery and idempotency."""

from __future__ import annotations

import json
import random
import time
from contextlib import suppress
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matinee.jobs import replies
from matinee.jobs.backfill import LateMovieBackfill
from matinee.jobs.catalog import MovieCatalog, merge_delivery
from matinee.jobs.erasure import erase, get_facts_table
from matinee.jobs.export import export_sorted, read_export
from matinee.jobs.incremental_analytics import IncrementalAnalytics
from matinee.jobs.incremental_recommend import IncrementalRecommender
from matinee.jobs.movie_detail import build_movie_detail, import_movie_json
from matinee.jobs.publish import publish_store
from matinee.jobs.user_actions import process_actions
from matinee.plans.actions import decode_actions
from matinee.plans.movies import decode_movies
from matinee.plans.tastes import TasteIndex
from matinee.sources.files import read_facts, read_lines, read_movie_detail
from matinee.sources.keyed import open_recommendation_store
from matinee.sources.storage import Folder
from matinee.sources.tables import FACT_SCHEMA, PAIR_SCHEMA, REQUEST_SCHEMA
from tests.support import (
    Inbox,
    Stopped,
    assert_rows,
    utc_time,
    make_df,
    make_lines_df,
    make_movie_line,
    stop,
    write_file,
)

CATALOG_LINES = [
    make_movie_line("m1", "A", "x|y"),
    make_movie_line("m2", "A", "z"),
    make_movie_line("m3", "B", "w"),
    " ",
]
ACTION_LINES = ["u1_!_m1", "u2_!_m2", "7_!_m3", "", "unreadable"]
EXPECTED_FACTS = [("u1", "A", "x"), ("u1", "A", "y"), ("u2", "A", "z"), ("7", "B", "w")]
EXPECTED_PAIRS = [("u1", "m1"), ("u1", "m2"), ("u2", "m1"), ("u2", "m2"), ("7", "m3")]


@pytest.fixture
def catalog(tmp_path) -> str:
    return write_file(tmp_path / "catalog" / "movies.txt", *CATALOG_LINES)


@pytest.fixture
def log(tmp_path) -> str:
    return write_file(tmp_path / "log" / "day 1 [100%].txt", *ACTION_LINES)


def load_json_lines(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in folder.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]


def test_movie_detail_writes_json_lines_and_overwrites_on_rerun(spark, tmp_path):
    name = 'a "b" \\ \t \N{LINE SEPARATOR} \N{CLAPPER BOARD}'
    catalog = write_file(
        tmp_path / "in" / "movies.txt", make_movie_line("m", "A|", "", name), "\t"
    )
    for _ in range(2):
        build_movie_detail(spark, "detail", catalog, f"{tmp_path}/out")
    assert load_json_lines(tmp_path / "out") == [
        {"id": "m", "name": name, "actors": ["A", ""], "movie_type": []}
    ]


def test_job_rejects_output_path_containing_its_input(spark, tmp_path, catalog):
    with pytest.raises(ValueError, match="would destroy"):
        build_movie_detail(spark, "detail", catalog, f"file:{tmp_path}/")
    assert read_lines(spark, catalog).count() == len(CATALOG_LINES)


def test_job_does_not_overwrite_unrelated_files(spark, tmp_path, catalog):
    notes_path = tmp_path / "home" / "notes.txt"
    for output_path in (write_file(notes_path, "keep me"), str(notes_path)):
        with pytest.raises(FileExistsError, match="notes.txt"):
            build_movie_detail(spark, "detail", catalog, output_path)
    assert notes_path.read_text() == "keep me\n"


def test_json_import_quarantines_corrupt_records_and_handles_empty_input(
    spark, tmp_path
):
    output_paths = f"{tmp_path}/detail", f"{tmp_path}/quarantine"
    # The truncated line is synthetic test data.
    input_path = write_file(
        tmp_path / "in" / "movies.json", '{"id": 1, "actors": [null]}', '{"id": "2', ""
    )
    import_movie_json(spark, "import", input_path, *output_paths)
    assert_rows(read_movie_detail(spark, output_paths[0]), [("1", None, [None], None)])
    assert_rows(read_lines(spark, output_paths[1]), [('{"id": "2',)])

    (tmp_path / "empty").mkdir()
    import_movie_json(spark, "import", f"{tmp_path}/empty", *output_paths)
    assert_rows(read_movie_detail(spark, output_paths[0]), [])


def test_action_job_crash_leaves_store_intact(
    spark, tmp_path, catalog, log, monkeypatch
):
    detail_path, analytics_path, quarantine_path = (
        f"{tmp_path}/{name}" for name in ("detail", "analytics", "quarantine")
    )
    build_movie_detail(spark, "detail", catalog, detail_path)
    store = open_recommendation_store(spark, f"{tmp_path}/store")
    existing_pairs = [("u1", "m1"), ("gone", "m9")]
    store.upsert(make_df(existing_pairs, PAIR_SCHEMA))

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "publish", stop)
        process_actions(
            spark,
            "actions",
            log,
            detail_path,
            analytics_path,
            quarantine_path,
            store.path,
        )
    assert_rows(store.read(), existing_pairs)

    for _ in range(2):
        process_actions(
            spark,
            "actions",
            log,
            detail_path,
            analytics_path,
            quarantine_path,
            store.path,
        )
    assert_rows(store.read(), [*EXPECTED_PAIRS, ("gone", "m9")])
    assert_rows(read_facts(spark, analytics_path), EXPECTED_FACTS)
    assert_rows(read_lines(spark, quarantine_path), [("unreadable",)])


def test_pipeline_resumes_from_first_incomplete_stage(
    spark, tmp_path, catalog, log, monkeypatch
):
    payloads = ['{"user_id": "u1"}', '{"user_id": 7}', '{"user_id": "07"}', "{}"]
    requests_df = make_df(
        [(n, utc_time("01 10:00:00"), payload) for n, payload in enumerate(payloads)]
        * 2,
        REQUEST_SCHEMA,
    )
    requests_df.write.parquet(f"{tmp_path}/requests")
    paths = catalog, log, f"{tmp_path}/requests", f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(replies, "process_actions", stop)
        replies.run_all(spark, "chain", *paths)
    assert replies.run_all(spark, "chain", *paths) == ["actions", "lookup"]
    assert replies.run_all(spark, "chain", *paths) == []
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/replies"),
        [
            (0, "u1", 200, ["m1", "m2"]),
            (1, "7", 200, ["m3"]),
            (2, "07", 404, []),
            (3, None, 404, []),
        ],
    )


def test_incremental_analytics_processes_each_file_exactly_once(
    spark, tmp_path, log, monkeypatch
):
    movies_df = decode_movies(make_lines_df(*CATALOG_LINES))
    analytics = IncrementalAnalytics(spark, log, f"{tmp_path}/out")
    analytics.run(movies_df)
    first_run_facts = [(*fact, 1) for fact in EXPECTED_FACTS]

    write_file(tmp_path / "log" / "day 2.txt", "u2_!_m2")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "publish", stop)
        analytics.run(movies_df)
    assert_rows(analytics.read(), first_run_facts)

    write_file(tmp_path / "log" / "day 3.txt", "u3_!_m3")
    runs = [analytics.run(movies_df) for _ in range(2)]
    assert [(run.number, len(run.files)) for run in runs] == [(2, 2), (3, 0)]
    assert_rows(
        analytics.read(), [*first_run_facts, ("u2", "A", "z", 2), ("u3", "B", "w", 2)]
    )


def test_new_actions_and_movies_add_recommendations_for_existing_users(spark, tmp_path):
    def add_batch(action_lines: list[str], movie_lines: list[str]):
        recommender = IncrementalRecommender(spark, str(tmp_path))
        return recommender.add(
            decode_actions(make_lines_df(*action_lines)),
            decode_movies(make_lines_df(*movie_lines)),
        )

    assert_rows(add_batch(["u1_!_m1", "u3_!_m4"], CATALOG_LINES), [("u1", "m1")])
    next_batch = ["u2_!_m2"], [make_movie_line("m4", "C", "z")]
    new_pairs = [
        ("u1", "m2"),
        ("u2", "m1"),
        ("u2", "m2"),
        ("u2", "m4"),
        ("u3", "m2"),
        ("u3", "m4"),
    ]
    assert_rows(add_batch(*next_batch), new_pairs)
    assert_rows(add_batch(*next_batch), [])


def test_catalog_merge_is_idempotent_and_handles_out_of_order_deliveries(
    spark, tmp_path
):
    deliveries = {
        "2024-03-01": [
            make_movie_line("m1", "A", "x"),
            make_movie_line("m2", "B", "y"),
        ],
        "2024-03-05": [
            make_movie_line("m1", "", "", name="b"),
            make_movie_line("m1", "Z", "z", name="a"),
        ],
    }
    for day in ("2024-03-05", "2024-03-01", "2024-03-05"):
        input_path = write_file(tmp_path / day / "movies.txt", *deliveries[day])
        merge_delivery(spark, "merge", input_path, day, f"{tmp_path}/table")
    march_1 = date(2024, 3, 1)
    march_5 = date(2024, 3, 5)
    expected = [
        ("m1", "b", [], [], march_1, march_5),
        ("m2", "x", ["B"], ["y"], march_1, march_1),
    ]
    assert_rows(MovieCatalog(spark, f"{tmp_path}/table").read(), expected)


def test_export_is_globally_sorted_and_splits_skewed_user_across_files(spark, tmp_path):
    pairs = [("5", str(n)) for n in range(1000)] + [(str(n), "m") for n in range(1000)]
    random.Random(1).shuffle(pairs)
    export_sorted(make_df(pairs, PAIR_SCHEMA), str(tmp_path))
    rows_by_file = [
        pq.read_table(file).to_pylist() for file in sorted(tmp_path.glob("*.parquet"))
    ]
    assert [tuple(row.values()) for rows in rows_by_file for row in rows] == sorted(
        pairs
    )
    assert max(map(len, rows_by_file)) < 500
    expected = [
        (*pair, row_number) for row_number, pair in enumerate(sorted(pairs), start=1)
    ]
    assert_rows(read_export(spark, str(tmp_path)), expected)


def test_publish_keeps_replica_in_sync_after_crash(spark, tmp_path, monkeypatch):
    store = open_recommendation_store(spark, f"{tmp_path}/store")
    recorder = Inbox(tmp_path / "inbox")
    original_publish = Folder.publish

    def run_publish() -> int:
        return publish_store(
            spark, "publish", store.path, f"{tmp_path}/progress", recorder.receiver()
        )

    def crash_after_sending(folder: Folder, *args: str) -> None:
        (stop if folder.path.endswith("sent") else original_publish)(folder, *args)

    store.sync(make_df([("u", "kept"), ("u", "short-lived")], PAIR_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "publish", crash_after_sending)
        run_publish()
    store.sync(make_df([("u", "kept"), ("v", "new")], PAIR_SCHEMA))
    assert [run_publish(), run_publish()] == [4, 0]
    latest_changes = {
        row["item_id"]: row["change_type"]
        for batch in recorder.groups()
        for row in batch
    }
    assert latest_changes == {
        "kept": "insert",
        "short-lived": "delete",
        "new": "insert",
    }


def test_publish_respects_write_rate_limit(spark, tmp_path):
    store = open_recommendation_store(spark, f"{tmp_path}/store")
    recorder = Inbox(tmp_path / "inbox")
    store.upsert(make_df([("u", str(n)) for n in range(120)], PAIR_SCHEMA))
    start_time = time.monotonic()
    paths = store.path, f"{tmp_path}/progress"
    assert (
        publish_store(
            spark,
            "publish",
            *paths,
            recorder.receiver(),
            capacity=40 / 1.5,
            n_writers=2,
        )
        == 120
    )
    assert time.monotonic() - start_time >= 3
    assert max(map(len, recorder.groups())) == 25


def test_publish_resumes_without_resending_completed_parts(spark, tmp_path):
    store = open_recommendation_store(spark, f"{tmp_path}/store")
    recorder = Inbox(tmp_path / "inbox")
    store.upsert(make_df([("u", str(n)) for n in range(90)], PAIR_SCHEMA))
    publish_args = (
        spark,
        "publish",
        store.path,
        f"{tmp_path}/progress",
        recorder.receiver(),
    )
    sent_counts = [
        publish_store(*publish_args, n_parts=3, max_parts=2) for _ in range(3)
    ]
    assert 0 < sent_counts[1] < sent_counts[0] and sent_counts[2] == 0
    assert sorted(
        int(row["item_id"]) for batch in recorder.groups() for row in batch
    ) == list(range(90))


def test_backfill_processes_pending_actions_exactly_once_despite_crashes(
    spark, tmp_path, monkeypatch
):
    def write_partition(source: str, day: int, *lines: str) -> None:
        write_file(
            tmp_path / source / f"file_date=2024-03-0{day}" / "lines.txt", *lines
        )

    def commit_and_crash(*args) -> None:
        original_publish(*args)
        stop()

    write_partition("log", 1, "u1_!_late", "u1_!_late", "u2_!_never")
    write_partition("catalog", 1, make_movie_line("late", "A", ""))
    write_partition("catalog", 2, make_movie_line("late", "A|B", "x"))
    write_partition("catalog", 3, make_movie_line("late", "C", "x"))
    write_partition("log", 3, "u3_!_late")
    backfill = LateMovieBackfill(
        spark, f"{tmp_path}/log", f"{tmp_path}/catalog", f"{tmp_path}/out"
    )
    march_1, march_2, march_3 = (date(2024, 3, day) for day in (1, 2, 3))
    backfill.run(march_1)
    assert_rows(
        backfill.report(),
        [("late", march_1, None, 2, 0), ("never", march_1, None, 1, 0)],
    )
    original_publish = Folder.publish
    monkeypatch.setattr(Folder, "publish", commit_and_crash)
    for _ in range(5):
        with suppress(Stopped):
            backfill.run(march_3)
    backfilled_rows = [
        ("late", march_1, march_2, 2, 4),
        ("late", march_3, march_3, 1, 3),
    ]
    assert_rows(backfill.report(), [*backfilled_rows, ("never", march_1, None, 1, 0)])
    expected_facts = [("u1", actor, "x", 2) for actor in "AABB"] + [
        ("u3", actor, "x", 2) for actor in "ABC"
    ]
    assert_rows(backfill.facts(), expected_facts)


def test_erasure_removes_user_from_all_files_after_crash_and_retry(
    spark, tmp_path, monkeypatch
):
    facts_table = get_facts_table(spark, f"{tmp_path}/facts")
    store = open_recommendation_store(spark, f"{tmp_path}/store")
    facts_table.overwrite(make_df(EXPECTED_FACTS, FACT_SCHEMA))
    store.upsert(make_df([*EXPECTED_PAIRS, ("u2", "m9"), ("7", "m2")], PAIR_SCHEMA))
    index = TasteIndex.build(
        decode_actions(make_lines_df(*ACTION_LINES)),
        decode_movies(make_lines_df(*CATALOG_LINES)),
    )
    erase_args = (
        make_df([("u2",), ("u2",), (None,), ("u1 ",)], "user_id string"),
        index,
        facts_table,
        store,
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store, "change", stop)
        erase(*erase_args)
    erased_rows = [
        ("u2", "m1", "erased", 0),
        ("u2", "m2", "erased", 1),
        ("u2", "m9", "erased", 0),
    ]
    assert_rows(erase(*erase_args), [*erased_rows, ("u1", "m2", "unsupported", 0)])
    assert_rows(erase(*erase_args), [])
    assert_rows(store.read(), [("u1", "m1"), ("7", "m3"), ("7", "m2")])
    assert_rows(
        facts_table.read(), [fact for fact in EXPECTED_FACTS if fact[0] != "u2"]
    )
    tables = [pq.ParquetFile(file).read() for file in tmp_path.rglob("*.parquet")]
    assert {user for table in tables for user in table["user_id"].to_pylist()} == {
        "u1",
        "7",
    }
