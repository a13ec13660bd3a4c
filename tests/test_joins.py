from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from matinee.operators.joins import catalog_join, fanout_join, lookup_join
from matinee.settings import BROADCAST_BYTES, LARGE_GROUP_SIZE
from matinee.sources.scratch import materialize
from tests.support import assert_rows, get_executed_plan, make_df, collect_rows

# Covers join keys skewed on one or both sides, unmatched keys, null keys and many duplicate rows.
LEFT_ROWS = [("both", n % 7) for n in range(60)] + [
    ("left", 0),
    ("alone", 0),
    (None, 0),
] * 150
LEFT_ROWS += [("right", 1), ("", 2), ("rare", 3), ("stray", 4)]
RIGHT_ROWS = [("both", n % 5) for n in range(30)] + [("right", 0)] * 200
RIGHT_ROWS += [("left", 1), ("", 2), ("rare", None), (None, 4), ("unasked", 5)]
LOOKUP_ROWS = list(dict(RIGHT_ROWS).items())


def nested_loop_join(left_rows, right_rows, how):
    for key, a in left_rows:
        matches = [
            (key, a, b)
            for right_key, b in right_rows
            if key is not None and key == right_key
        ]
        if how in ("inner", "left"):
            yield from matches or ([(key, a, None)] if how == "left" else [])
        elif bool(matches) == (how == "left_semi"):
            yield key, a


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_fanout_join_matches_nested_loop_join(configure, how, broadcast_bytes):
    configure({BROADCAST_BYTES: broadcast_bytes})
    joined_df = fanout_join(
        make_df(LEFT_ROWS, "key string, a int"),
        make_df(RIGHT_ROWS, "key string, b int"),
        "key",
        how,
    )
    assert_rows(joined_df, nested_loop_join(LEFT_ROWS, RIGHT_ROWS, how))
    assert ("SortMergeJoin" in get_executed_plan(joined_df)) == (broadcast_bytes == 0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("is_measured", [False, True])
def test_lookup_join_matches_nested_loop_join(how, is_measured):
    lookup_df = make_df(LOOKUP_ROWS, "key string, b int")
    lookup_df = materialize(lookup_df) if is_measured else lookup_df
    joined_df = lookup_join(
        make_df(LEFT_ROWS, "key string, a int"), lookup_df, "key", how
    )
    assert_rows(joined_df, nested_loop_join(LEFT_ROWS, LOOKUP_ROWS, how))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("large_group", [20, 1000])
def test_catalog_join_matches_nested_loop_join(
    configure, no_broadcasts, how, large_group
):
    configure({LARGE_GROUP_SIZE: large_group})
    joined_df = catalog_join(
        make_df(LEFT_ROWS, "key string, a int"),
        make_df(RIGHT_ROWS, "key string, b int"),
        "key",
        how,
    )
    assert_rows(joined_df, nested_loop_join(LEFT_ROWS, RIGHT_ROWS, how))


def test_fanout_join_rejects_join_types_incompatible_with_salting():
    with pytest.raises(ValueError, match="inner"):
        fanout_join(
            make_df(LEFT_ROWS, "key string, a int"),
            make_df(RIGHT_ROWS, "key string, b int"),
            "key",
            "full",
        )


def create_skewed_df(spark, n_rows: int):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(n_rows, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def test_fanout_join_distributes_duplicate_hot_key_rows_across_partitions(
    spark, no_broadcasts
):
    skewed_df = create_skewed_df(spark, 1500).select("key")
    rows_per_partition = dict(
        collect_rows(
            fanout_join(skewed_df, skewed_df, "key")
            .groupBy(spark_partition_id())
            .count()
        )
    )
    assert sum(rows_per_partition.values()) == 500 * 500 + 1000
    assert max(rows_per_partition.values()) < sum(rows_per_partition.values()) / 3


def test_fanout_join_filters_unmatched_rows_before_shuffle(spark):
    skewed_df = create_skewed_df(spark, 300).toDF("user", "key")
    plan = get_executed_plan(
        fanout_join(
            skewed_df,
            skewed_df.filter("user = 1").select("key"),
            "key",
            cluster_by="user",
        )
    )
    assert plan.index("ShuffleQueryStage") < plan.index("LeftSemi")


def test_lookup_join_allows_aqe_skew_handling_between_aggregations(
    spark, no_broadcasts, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    skewed_df = create_skewed_df(spark, 30_000)
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
    )


def test_catalog_join_distributes_hot_key_across_partitions(spark, no_broadcasts):
    skewed_df = create_skewed_df(spark, 1500)
    joined_df = catalog_join(skewed_df, skewed_df.select("key"), "key")
    rows_per_partition = dict(
        collect_rows(joined_df.groupBy(spark_partition_id()).count())
    )
    assert sum(rows_per_partition.values()) == 500 * 500 + 1000
    assert max(rows_per_partition.values()) < sum(rows_per_partition.values()) / 2
