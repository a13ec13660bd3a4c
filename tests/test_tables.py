"""Tests for scratch, versioned and keyed tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, repeat, struct

from matinee.settings import BROADCAST_BYTES, STORE_BUCKETS
from matinee.sources import versioned
from matinee.sources.keyed import read_store, open_recommendation_store
from matinee.sources.scratch import (
    checkpoint_dir,
    fits_broadcast,
    materialize,
    release,
    scratch_scope,
    size_of,
)
from matinee.sources.storage import Folder
from matinee.sources.tables import PAIR_SCHEMA
from matinee.sources.versioned import VersionedTable, list_superseded_folders
from tests.support import Stopped, assert_rows, make_df, stop

SCHEMA = "day string, n bigint"


def create_pairs_df(*pairs: str):
    return make_df([tuple(pair) for pair in pairs], PAIR_SCHEMA)


def get_input_files(df) -> set[Path]:
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = get_input_files(materialize(spark.range(3)))
        assert all(
            file.exists() and file.is_relative_to(checkpoint_dir(spark))
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert outer_scope_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_size_estimate_is_uncompressed_and_includes_nested_values(spark, configure):
    nested_col = struct(array(repeat(lit("x"), 1000), lit(None)).alias("texts"))
    df = materialize(spark.range(500).select(nested_col.alias("nested")))
    assert size_of(df).n_rows == 500
    assert 500_000 < size_of(df).n_bytes < 600_000
    assert fits_broadcast(df) and not fits_broadcast(spark.range(1))
    configure({BROADCAST_BYTES: 500_000})
    assert not fits_broadcast(df)


def test_listing_preserves_special_characters_and_skips_hidden_files(spark, tmp_path):
    assert (
        Folder(spark, str(tmp_path)).names()
        == Folder(spark, f"{tmp_path}/absent").names()
        == []
    )
    names = ["100% [a, b]", "two\nlines"]
    for name in [*names, "_SUCCESS", ".draft"]:
        (tmp_path / name).touch()
    assert Folder(spark, str(tmp_path)).names() == names


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("marker", "first")
    with pytest.raises(FileExistsError):
        folder.publish("marker", "second")
    assert (folder.names(), folder.read_text("marker")) == (["marker"], "first")


def test_overwrite_is_atomic_and_preserves_reader_snapshots(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.overwrite(make_df([("old", 1)], SCHEMA))
    old_snapshot_df = table.read()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "publish", stop)
        table.overwrite(make_df([("broken off", 2)], SCHEMA))
    assert_rows(VersionedTable(spark, str(tmp_path), SCHEMA).read(), [("old", 1)])
    table.overwrite(make_df([("new", 3)], SCHEMA))
    assert_rows(table.read(), [("new", 3)])
    assert_rows(old_snapshot_df, [("old", 1)])
    assert [
        len(list_superseded_folders(spark, table.path, n_versions))
        for n_versions in (1, 2)
    ] == [2, 1]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent_per_batch(
    spark, tmp_path
):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    table = VersionedTable(spark, str(tmp_path), SCHEMA, partition_by=col("day"))
    table.merge(make_df([("mon", 1), ("tue 10:00", 2)], SCHEMA), sum_by_day, batch_id=0)
    monday_files = get_input_files(table.read(["mon"]))
    for _ in range(2):
        affected_partitions = table.merge(
            make_df([("tue 10:00", 3), ("wed", 4)], SCHEMA), sum_by_day, batch_id=1
        )
        assert affected_partitions == {"tue 10:00", "wed"}
    assert_rows(table.read(), [("mon", 1), ("tue 10:00", 5), ("wed", 4)])
    assert get_input_files(table.read(["mon"])) == monday_files


def test_small_appends_are_compacted_without_rewriting_large_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_MAX_FOLDERS", 3)
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    large_files = get_input_files(table.append(spark.range(100_000)))
    for batch_id in (1, 2, 3, 3):
        table.append(spark.range(1, numPartitions=1), batch_id)
    assert table.read().count() == 100_003
    assert large_files < get_input_files(table.read())
    assert len({file.parent for file in get_input_files(table.read())}) == 2


def test_upsert_writes_only_new_pairs(spark, tmp_path):
    store = open_recommendation_store(spark, str(tmp_path))
    store.upsert(create_pairs_df("a1", "a2"))
    batch_df = create_pairs_df("a2", "b1", "b1").union(
        make_df([("c", None)], PAIR_SCHEMA)
    )
    assert_rows(store.missing(batch_df), [("b", "1")])
    assert_rows(store.upsert(batch_df), [("b", "1")])
    assert_rows(store.upsert(batch_df), [])
    assert_rows(store.read(), [("a", "1"), ("a", "2"), ("b", "1")])
    assert store.version == 2


def test_sync_applies_minimal_changes(spark, tmp_path):
    store = open_recommendation_store(spark, str(tmp_path))
    store.sync(create_pairs_df("a1", "a2"))
    expected_changes = [("a", "1", "delete"), ("b", "1", "insert")]
    assert_rows(store.sync(create_pairs_df("a2", "b1")), expected_changes)
    assert_rows(store.sync(create_pairs_df("a2", "b1")), [])
    assert_rows(store.read(), [("a", "2"), ("b", "1")])
    assert_rows(store.changes_between(1, store.version), expected_changes)


def test_read_store_raises_for_missing_store_but_allows_empty_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_store(spark, str(tmp_path))
    open_recommendation_store(spark, str(tmp_path)).upsert(create_pairs_df())
    assert_rows(read_store(spark, str(tmp_path)), [])


def test_rewrites_and_lookups_are_limited_to_matching_buckets(
    spark, tmp_path, configure
):
    pairs = [(f"user {n}", item) for n in range(100) for item in "ab"]
    configure({STORE_BUCKETS: 10})
    open_recommendation_store(spark, str(tmp_path)).sync(make_df(pairs, PAIR_SCHEMA))
    configure({STORE_BUCKETS: 3})
    store = open_recommendation_store(spark, str(tmp_path))
    files_before = get_input_files(store.read())
    bucket_df = store.near(make_df([("user 0",)], "user_id string"))
    assert (len(files_before), len(get_input_files(bucket_df))) == (10, 1)
    assert_rows(bucket_df.filter("user_id = 'user 0'"), pairs[:2])
    store.sync(make_df(pairs[1:], PAIR_SCHEMA))
    assert files_before - get_input_files(store.read()) == get_input_files(bucket_df)
    assert_rows(store.read(), pairs[1:])


def test_expire_deletes_only_unreferenced_data_written_by_current_process(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, partition_by=col("day"))
    (tmp_path / "data" / "of an earlier run").mkdir(parents=True)
    table.overwrite(make_df([("mon", 1), ("tue", 1)], SCHEMA))
    for n in (2, 3):
        table.overwrite(make_df([("tue", n)], SCHEMA), ["tue"])
    for keep_versions, n_files in [(3, 4), (2, 3), (1, 2)]:
        table.expire(keep_versions)
        assert len(list(tmp_path.rglob("*.parquet"))) == n_files
    assert_rows(table.read(), [("mon", 1), ("tue", 3)])
    assert list_superseded_folders(spark, table.path) == [
        f"{tmp_path}/data/of an earlier run"
    ]


def test_release_deletes_materialized_files(spark):
    df = materialize(spark.range(3))
    files = get_input_files(df)
    release(df)
    assert not any(file.parent.exists() for file in files)
