from __future__ import annotations

import json
from pathlib import Path

import pytest

from matinee import cli
from matinee.jobs.erasure import get_facts_table
from matinee.queries import all_queries
from matinee.sources.tables import RECORD_SCHEMA
from matinee.streaming.prices import LatestPrice
from tests.support import assert_rows, utc_time, make_df, make_movie_line, write_file

README = Path(__file__).parents[1] / "README.md"


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "create_session", lambda name, settings: spark)

    def run_command(*args: str, **options) -> str:
        cli.main(
            [
                *args,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_raw_files_to_user_recommendations(spark, tmp_path, run):
    catalog_path = write_file(
        tmp_path / "catalog" / "a.txt",
        make_movie_line("1", "A", "x"),
        make_movie_line("2", "A", "y"),
    )
    actions_path = write_file(tmp_path / "log" / "a.txt", "u_!_1", "v_!_2")
    input_paths = {
        "actions_path": actions_path,
        "movie_detail_path": tmp_path / "detail",
    }
    store_path = tmp_path / "store"
    run(
        "movie-detail",
        job_name="nightly",
        input_path=catalog_path,
        output_path=tmp_path / "detail",
    )
    assert "total_pairs" in run("dry-run", **input_paths)
    run("sync-store", **input_paths, store_path=store_path)
    response = json.loads(run("show-user", user_id="u", store_path=store_path))
    assert response == {"user_id": "u", "status_code": 200, "item_ids": ["1", "2"]}
    run("export-store", store_path=store_path, output_path=tmp_path / "export")
    assert spark.read.parquet(f"{tmp_path}/export").count() == 4
    run(
        "publish-store",
        store_path=store_path,
        progress_path=tmp_path,
        receiver="builtins:len",
        n_writers=1,
    )
    assert (tmp_path / "sent" / "1").exists()
    assert run("list-superseded", table_path=store_path, keep_versions=1) == ""


def test_facts_are_backfilled_stored_and_erased(spark, tmp_path, run):
    catalog_partition = write_file(
        tmp_path / "catalog" / "file_date=2024-03-02" / "a.txt",
        make_movie_line("1", "A", "x"),
    )
    actions_partition = write_file(
        tmp_path / "log" / "file_date=2024-03-01" / "a.txt", "u_!_1", "v_!_1"
    )
    landing_paths = {
        "actions_path": tmp_path / "log",
        "catalog_path": tmp_path / "catalog",
    }
    run(
        "backfill-analytics",
        **landing_paths,
        last_day="2024-03-02",
        output_path=tmp_path / "out",
    )
    run(
        "keep-facts",
        analytics_path=tmp_path / "out" / "facts",
        facts_path=tmp_path / "facts",
    )
    run("movie-detail", input_path=catalog_partition, output_path=tmp_path / "detail")
    paths = {
        "actions_path": actions_partition,
        "movie_detail_path": tmp_path / "detail",
        "store_path": tmp_path / "store",
    }
    run("sync-store", **paths)
    make_df([("u",)], "user_id string").write.parquet(f"{tmp_path}/deletions")
    assert (
        run(
            "erase-users",
            **paths,
            deletions_path=tmp_path / "deletions",
            facts_path=tmp_path / "facts",
        )
        == ""
    )
    assert_rows(get_facts_table(spark, f"{tmp_path}/facts").read(), [("v", "A", "x")])


def test_streaming_job_processes_available_data_and_exits(spark, tmp_path, run):
    payload = json.dumps(
        {"event_time": "2024-03-05 10:00:00", "name": "X", "price": 1.5}
    )
    make_df(
        [(1, "s", "k", utc_time("05 10:00:01"), payload)], RECORD_SCHEMA
    ).write.parquet(f"{tmp_path}/feed")
    run(
        "stream",
        "latest-price",
        input_path=tmp_path / "feed",
        output_path=tmp_path / "job",
    )
    assert_rows(
        LatestPrice(spark, f"{tmp_path}/job").result(),
        [("X", 1.5, utc_time("05 10:00:00"), 1)],
    )


def test_streaming_job_accepts_json_source_config(spark, tmp_path, run):
    payload = json.dumps(
        {"event_time": "2024-03-05 10:00:00", "name": "X", "price": 1.5}
    )
    record = {
        "No.": "7",
        "shard_id": "s",
        "partition_key": "",
        "arrived_at": "2024-03-05T10:00:01Z",
        "Data": payload,
    }
    feed_path = write_file(tmp_path / "feed" / "records.json", json.dumps(record))
    source_config = {
        "format": "json",
        "options": {"path": feed_path},
        "columns": {"seq_no": "No.", "payload": "Data"},
    }
    run(
        "stream",
        "latest-price",
        input_path=json.dumps(source_config),
        output_path=tmp_path / "job",
    )
    assert_rows(
        LatestPrice(spark, f"{tmp_path}/job").result(),
        [("X", 1.5, utc_time("05 10:00:00"), 7)],
    )


def test_query_command_prints_or_writes_result(spark, tmp_path, archive, run):
    assert "n_blank" in run("query", "movie_catalog_audit", data_dir=archive.path)
    run(
        "query",
        "movie_catalog_audit",
        data_dir=archive.path,
        output_path=tmp_path / "audit",
    )
    assert spark.read.parquet(f"{tmp_path}/audit").count() > 0


@pytest.mark.parametrize(
    "words", [["movie-detail"], ["query", "unknown"], ["--conf", "no value", "query"]]
)
def test_invalid_arguments_exit_with_usage_error(run, words):
    with pytest.raises(SystemExit) as exc_info:
        run(*words)
    assert exc_info.value.code == 2


@pytest.mark.parametrize(
    ("words", "names"),
    [([], cli.JOBS), (["stream"], cli.STREAMS), (["query"], all_queries())],
)
def test_help_and_readme_list_every_command(capsys, words, names):
    with pytest.raises(SystemExit):
        cli.main([*words, "--help"])
    help_text = capsys.readouterr().out
    readme = README.read_text(encoding="utf-8")
    assert [
        name for name in names if name not in help_text or f"`{name}`" not in readme
    ] == []
