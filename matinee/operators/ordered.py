"""Rankings and running aggregates that never sort a whole group in one task."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
)

from matinee.operators.joins import fanout_join
from matinee.sources.scratch import materialize

Order = Sequence[Column | str]

# Maps each running aggregate to the function that merges two of its partial results.
_COMBINE = {F.max: greatest, F.min: least, F.sum: operator.add}


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_no`.

    Spark optimizes this pattern into a window group limit on both sides of the shuffle, so a task
    emits at most `k` rows per group, however large the group is.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def first_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first `k` rows of the whole table in ascending order, numbered from 1 in `rank_no`."""
    entry = struct(struct(*order_by).alias("order"), struct(*df.columns).alias("row"))
    return (
        df.orderBy(*order_by)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .select("entry.row.*", (col("index") + 1).alias("rank_no"))
    )


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_func: Callable[[str], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the aggregate (`F.max`, `F.min` or `F.sum`) of `value` over the group's preceding rows.

    The result is null where no preceding row has a value. Rows are range-partitioned about evenly,
    so a large group spans many tasks. Each partition is aggregated independently, then combined with
    the aggregate of the preceding partitions. Sampling the range boundaries takes an extra pass, so
    materialize `df` first if it is expensive to compute.
    """
    partitioned = materialize(
        df.withColumn("_value", value)
        .repartitionByRange(*keys, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_ranges = (
        Window.partitionBy(*keys).orderBy("_range").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    join_key = struct(*keys, "_range").alias("_piece")
    # Only one group can span each partition boundary, so this has fewer rows than there are partitions.
    prefix_aggs = (
        partitioned.groupBy(*keys, "_range")
        .agg(agg_func("_value").alias("_total"))
        .select(join_key, agg_func("_total").over(preceding_ranges).alias("_carry"))
        .filter(col("_carry").isNotNull())
    )
    local_agg = col("_local")
    prefix_agg = col("_carry")
    combined_agg = _COMBINE[agg_func](local_agg, prefix_agg)
    return (
        partitioned.select(
            "*", join_key, agg_func("_value").over(preceding_rows).alias("_local")
        )
        .join(broadcast(prefix_aggs), "_piece", "left")
        .select(
            *df.columns, coalesce(combined_agg, local_agg, prefix_agg).alias(output_col)
        )
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Add each row's position in its group: 1 plus the count, or total `weight`, of the preceding rows.

    If `keys` is empty, the whole table is treated as one group.
    """
    keyed = df.withColumn("_all", lit(0))
    weight = lit(1) if weight is None else weight
    running_totals = with_preceding_aggregate(
        keyed, keys or ["_all"], order_by, F.sum, weight, "_before"
    )
    return running_totals.select(
        *df.columns, (coalesce("_before", lit(0)) + 1).alias(output_col)
    )


def list_heads(
    readers: DataFrame, entries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join `readers` to `entries` on `keys`, keeping entries whose `position` is at most the reader's `depth`.

    Entries are bucketed into pages that double in size, and a reader joins only the pages within its
    depth. The join therefore produces at most twice the final rows, however many entries a key has.
    """
    pages = sequence(lit(1), length(F.bin("depth")))
    paged_entries = entries.withColumn("_page", length(F.bin("position")))
    return (
        fanout_join(
            readers.withColumn("_page", explode(pages)), paged_entries, [*keys, "_page"]
        )
        .filter(col("position") <= col("depth"))
        .drop("_page")
    )
