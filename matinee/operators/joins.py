"""Equi-joins that handle key skew on either side."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline_outer,
    isnotnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from matinee.functions.delimited import (
    escape_element,
    join_elements,
    split_elements,
    unescape_element,
)
from matinee.operators.sets import find_large_groups
from matinee.settings import (
    get_broadcast_threshold,
    get_large_group_threshold,
    get_shuffle_partitions,
    estimate_task_count,
)
from matinee.sources.scratch import fits_broadcast, is_empty, materialize, size_of

SALT_COLUMN = "lane"

_CELLS_PER_PARTITION = 4
_SLOTS_PER_CELL = 16
_TIERS_PER_STEP = 32
# In-memory overhead in bytes of a key and its list, on top of their string data.
_LIST_OVERHEAD = 32
# Approximate factor by which a delimited list grows in bytes when exploded into rows.
_EXPLODE_GROWTH_FACTOR = 3


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` table that has one row per key, or only a few.

    The work per key is then proportional to its input, so Spark's adaptive skew join can split a
    hot key across tasks. That optimization is skipped if the join shares its shuffle with an upstream
    or downstream aggregation on the same key, so a null-safe comparison forces a separate shuffle.
    """
    keys = _normalize_join_keys(on)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(key_aliases[key])) for key in keys]
    joined = df.join(
        lookup.dropna(subset=keys).withColumnsRenamed(key_aliases), join_condition, how
    )
    return joined.select(
        *keys,
        *[
            name
            for name in joined.columns
            if name not in (*keys, *key_aliases.values())
        ],
    )


def catalog_join(
    df: DataFrame, catalog: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join a log that is too large to materialize or count to `catalog`.

    Only the catalog is counted. Keys with few catalog rows use a lookup join, however hot they are in
    the log. Keys with very many fan out even a few log rows, so they are salted across several tasks.
    """
    catalog = materialize(catalog)
    if fits_broadcast(catalog) or is_empty(
        hot_keys := find_large_groups(catalog, [on])
    ):
        return lookup_join(df, catalog, on, how)
    n_salts = _CELLS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salt = pmod(F.hash(*df.columns, spark_partition_id()), n_salts)
    all_salts = explode(sequence(lit(0), lit(n_salts - 1)))
    hot_rows, hot_catalog = (
        lookup_join(side, hot_keys, on, "left_semi") for side in (df, catalog)
    )
    salted = _shuffle_join(
        hot_rows.withColumn("_way", salt),
        hot_catalog.withColumn("_way", all_salts),
        [on, "_way"],
        "inner",
    )
    unsalted = lookup_join(
        *[lookup_join(side, hot_keys, on, "left_anti") for side in (df, catalog)],
        on,
        how,
    )
    return unsalted.unionByName(salted.drop("_way"))


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    cluster_by: str | None = None,
) -> DataFrame:
    """Join `left` to `right` on keys that may have many rows on both sides.

    Spark's skew handling looks at input bytes, so it misses a key whose input is small and whose
    output is huge. Here `right` is broadcast if it is small enough; otherwise hot keys are salted.

    `cluster_by` names the column of `left` by which the result is grouped next. An inner broadcast
    join then repartitions `left` on it before the fan-out, so the larger result is never shuffled.
    `left` must be unique on `cluster_by` and `on`, so that no group's result is larger than `right`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    keys = _normalize_join_keys(on)
    right = materialize(right)
    if not fits_broadcast(right):
        return _salted_join(materialize(left), right, keys, how)
    if cluster_by and how == "inner":
        if not fits_broadcast(left):
            # A group can have any number of unmatched rows, so drop them before the shuffle.
            left = left.join(broadcast(right), keys, "left_semi")
        left = left.repartition(get_shuffle_partitions(left.sparkSession), cluster_by)
    return left.join(broadcast(right), keys, how)


def packed_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    cluster_by: str,
    spread_by: str,
) -> DataFrame:
    """Run an inner `fanout_join` whose result is pre-partitioned for aggregation at any input size.

    Grouping by `cluster_by`, `SALT_COLUMN` and any further columns needs no shuffle. If `right` is
    too large to broadcast, each left row is shuffled with its matches packed into an array, which is
    exploded afterwards. The added `SALT_COLUMN` is 0, except where a value of `cluster_by` has too
    many rows for one task: those rows are salted by the `spread_by` column of `right`.
    """
    keys = _normalize_join_keys(on)
    right = materialize(right)
    if fits_broadcast(right):
        return fanout_join(left, right, keys, cluster_by=cluster_by).withColumn(
            SALT_COLUMN, lit(0)
        )
    packs = _pack_by_key(right, keys, find_large_groups(right, keys)).drop("_pack_no")
    packed = _join_and_cluster_packs(left, packs, keys, cluster_by, spread_by)
    # The arrays are never empty; `inline_outer` only stops Spark from adding a filter for empty ones.
    return packed.select(*left.columns, inline_outer("_pack"), SALT_COLUMN)


def two_hop_join(
    left: DataFrame,
    bridge: DataFrame,
    right: DataFrame,
    on: str,
    via: Sequence[str],
    value_col: str,
    cluster_by: str,
    large: DataFrame | None = None,
) -> DataFrame:
    """Join `left` to `bridge` by `on`, then to `right` by `via`, returning each row with every matching value.

    `value_col` must hold non-null strings, which are shuffled as delimited lists throughout. The lists
    for each `on` key are merged before the join to `left`, which removes most duplicates but not all.
    The result can be grouped like that of `packed_join`. `bridge` should not be heavily skewed on `via`.

    `large` is the result of `find_large_groups(right, via)`, if the caller has already computed it.
    """
    chunk_size = max(get_large_group_threshold(left.sparkSession), 1)
    large = find_large_groups(right, via) if large is None else large
    right_packs = _pack_by_key(
        right.withColumn(value_col, escape_element(col(value_col))),
        list(via),
        large,
        value_col,
    )
    keys = [on] if is_empty(large) else [on, "_pack_no"]
    merged = sort_array(
        array_distinct(split_elements(join_elements(collect_list("_pack"))))
    )
    packs = materialize(
        bridge.join(
            right_packs.withColumn("_pack", join_elements(col("_pack"))), list(via)
        )
        .repartition(*keys)
        .groupBy(*keys)
        .agg(merged.alias("_pack"))
        .withColumn("_start", explode(sequence(lit(1), size("_pack"), lit(chunk_size))))
        .select(
            on, join_elements(F.slice("_pack", "_start", chunk_size)).alias("_pack")
        )
    )
    return (
        _join_and_cluster_lists(left, packs, on, cluster_by)
        .select(
            *left.columns,
            explode_outer(split_elements(col("_pack"))).alias(value_col),
            SALT_COLUMN,
        )
        .withColumn(value_col, unescape_element(col(value_col)))
    )


def anti_join_history(
    batch: DataFrame, history: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `history`. Both must have one row per key.

    A batch small enough to broadcast pre-filters the history, which is then scanned but not shuffled.
    """
    keys = _normalize_join_keys(on)
    batch = materialize(batch)
    if fits_broadcast(batch):
        history = history.join(broadcast(batch), keys, "left_semi")
    return batch.join(history, keys, "left_anti")


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _pack_by_key(
    df: DataFrame, keys: list[str], large: DataFrame, value_col: str | None = None
) -> DataFrame:
    """Collect each key's rows into a `_pack` array: structs of the non-key columns, or `value_col` values.

    Groups listed in `large` are split into several arrays; `_pack_no` is null for all other groups.
    """
    value_cols = (
        [value_col] if value_col else [name for name in df.columns if name not in keys]
    )
    n_packs = ceil(
        col("n_members") / max(get_large_group_threshold(df.sparkSession), 1)
    )
    pack_no = lit(None).cast("long")
    if not is_empty(large):
        df, pack_no = lookup_join(df, large, keys, "left"), pmod(
            xxhash64(*value_cols), n_packs
        )
    # Sorted arrays compress better.
    pack = sort_array(collect_list(struct(*value_cols)))
    return df.groupBy(*keys, pack_no.alias("_pack_no")).agg(
        (pack[value_col] if value_col else pack).alias("_pack")
    )


def _join_and_cluster_packs(
    df: DataFrame, packs: DataFrame, keys: list[str], cluster_by: str, spread_by: str
) -> DataFrame:
    """Join `df` to `packs` and repartition by `cluster_by` and `SALT_COLUMN`, scaling tasks to the output size."""
    df, packs = materialize(df), materialize(packs)
    n_tasks = estimate_task_count(df.sparkSession, _estimate_joined_bytes(df, packs))
    joined = _flag_skewed_keys(fanout_join(df, packs, keys), df, cluster_by, n_tasks)
    singletons = transform("_pack", lambda x: array(x))
    salt = F.hash(get("_pack", 0)[spread_by])
    return _repartition_and_sort(
        _salt_skewed_rows(joined, singletons, salt).select(
            *df.columns, "_pack", SALT_COLUMN
        ),
        cluster_by,
        n_tasks,
    )


def _join_and_cluster_lists(
    df: DataFrame, packs: DataFrame, on: str, cluster_by: str
) -> DataFrame:
    """Join and repartition like `_join_and_cluster_packs`, but for delimited lists.

    The lists of the most frequent keys, up to the broadcast threshold, are broadcast-joined after
    the shuffle. Only the remaining rows are shuffled with their lists attached.
    """
    df = materialize(df)
    n_tasks = estimate_task_count(
        df.sparkSession, _EXPLODE_GROWTH_FACTOR * _estimate_joined_bytes(df, packs)
    )
    if fits_broadcast(packs):
        # A group can have any number of unmatched rows, so drop them before the shuffle.
        prefiltered = (
            df if fits_broadcast(df) else df.join(broadcast(packs), on, "left_semi")
        )
        clustered = prefiltered.repartition(n_tasks, cluster_by).sortWithinPartitions(
            cluster_by
        )
        return clustered.join(broadcast(packs), on).withColumn(SALT_COLUMN, lit(0))
    broadcast_packs = broadcast(_select_broadcast_packs(df, packs, on))
    flagged = _flag_skewed_keys(df, df, cluster_by, n_tasks)
    unskewed = flagged.filter(~col("_is_heavy"))
    rows_to_pack = unskewed.join(broadcast_packs, on, "left_anti").unionByName(
        flagged.filter("_is_heavy")
    )
    packed = _salt_skewed_rows(
        fanout_join(rows_to_pack, packs, on),
        split_elements(col("_pack")),
        F.hash("_pack"),
    )
    deferred = unskewed.join(broadcast_packs, on, "left_semi").select(
        *df.columns, col(on).alias("_wanted"), lit(0).alias(SALT_COLUMN)
    )
    return (
        _repartition_and_sort(
            packed.unionByName(deferred, allowMissingColumns=True), cluster_by, n_tasks
        )
        .join(
            broadcast_packs.withColumnsRenamed({on: "_wanted", "_pack": "_popular"}),
            "_wanted",
            "left",
        )
        .select(*df.columns, coalesce("_pack", "_popular").alias("_pack"), SALT_COLUMN)
    )


def _select_broadcast_packs(df: DataFrame, packs: DataFrame, on: str) -> DataFrame:
    """Select and materialize all lists of the most frequent keys in `df`, up to the broadcast threshold."""
    sizes = packs.select(
        on,
        (octet_length(on) + octet_length("_pack") + _LIST_OVERHEAD).alias("_n_bytes"),
    )
    # Rank keys into at most a few thousand tiers. The hash breaks ties between keys with similar row counts.
    tier = floor(2 * log2(count("*"))) * _TIERS_PER_STEP + pmod(
        xxhash64(on), lit(_TIERS_PER_STEP)
    )
    key_stats = materialize(
        sizes.unionByName(df.select(on), allowMissingColumns=True)
        .groupBy(on)
        .agg(tier.alias("_tier"), F.sum("_n_bytes").alias("_n_bytes"))
        .dropna()
    )
    tiers = sorted(key_stats.groupBy("_tier").sum("_n_bytes").collect(), reverse=True)
    max_bytes = get_broadcast_threshold(df.sparkSession)
    cumulative_bytes = accumulate(n_bytes for _, n_bytes in tiers)
    cutoff_tier = max(
        (
            row["_tier"]
            for row, total in zip(tiers, cumulative_bytes)
            if total > max_bytes
        ),
        default=-1,
    )
    return materialize(
        packs.join(
            broadcast(key_stats.filter(col("_tier") > cutoff_tier)), on, "left_semi"
        )
    )


def _estimate_joined_bytes(df: DataFrame, packs: DataFrame) -> int:
    """Estimate the bytes of packed data after the join, assuming one average-sized pack per row."""
    return size_of(df).n_rows * size_of(packs).n_bytes // max(size_of(packs).n_rows, 1)


def _flag_skewed_keys(
    df: DataFrame, reference_df: DataFrame, cluster_by: str, n_tasks: int
) -> DataFrame:
    """Add `_is_heavy`, true for every `cluster_by` value with too many rows in `reference_df` for one task."""
    n_cells = _CELLS_PER_PARTITION * n_tasks
    skew_threshold = max(
        get_large_group_threshold(df.sparkSession),
        size_of(reference_df).n_rows // n_cells,
    )
    # Count by hash bucket to avoid shuffling every key. A key that collides with a hot key just gets salted too.
    bucket = pmod(xxhash64(cluster_by), lit(_SLOTS_PER_CELL * n_cells))
    # There are at most `n_cells` hot buckets regardless of the data, so they are safe to broadcast.
    hot_buckets = materialize(
        reference_df.groupBy(bucket.alias("_slot"))
        .count()
        .filter(col("count") > skew_threshold)
        .select("_slot")
    )
    joined = df.join(broadcast(hot_buckets), bucket == col("_slot"), "left")
    return joined.select(*df.columns, isnotnull("_slot").alias("_is_heavy"))


def _salt_skewed_rows(packed: DataFrame, singletons: Column, salt: Column) -> DataFrame:
    """Add `SALT_COLUMN`, exploding each skewed row's pack into `singletons` that each get their own `salt`."""
    is_skewed = col("_is_heavy")
    return (
        packed.withColumn(
            "_pack", explode(when(is_skewed, singletons).otherwise(array("_pack")))
        )
        .withColumn(SALT_COLUMN, when(is_skewed, salt).otherwise(0))
        .drop("_is_heavy")
    )


def _repartition_and_sort(df: DataFrame, cluster_by: str, n_tasks: int) -> DataFrame:
    # Sorting improves compression in the next write or shuffle.
    return df.repartition(n_tasks, cluster_by, SALT_COLUMN).sortWithinPartitions(
        cluster_by
    )


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts each hot key over a two-dimensional grid of cells.

    Each side is salted along its own axis and replicated along the other, so two matching rows
    join in exactly one cell. The salt is derived from a row's position in the materialized files,
    which also spreads duplicate rows and is deterministic across task retries.
    """
    grid = materialize(_build_hot_key_grid(left, right, keys))
    if is_empty(grid):
        return _shuffle_join(left, right, keys, how)
    salted_left = _assign_grid_cells(left, grid, keys, own="_row", other="_column")
    salted_right = _assign_grid_cells(right, grid, keys, own="_column", other="_row")
    salted_right = salted_right.drop("_row_count", "_column_count").withColumn(
        "_matched", lit(True)
    )
    joined = _shuffle_join(salted_left, salted_right, [*keys, "_row", "_column"], how)
    if how == "left":
        # A key whose right side is split always has matches, so drop the unmatched rows from its empty cells.
        joined = joined.filter(col("_matched") | (col("_column_count") == 1))
    return joined.drop("_row", "_column", "_row_count", "_column_count", "_matched")


def _shuffle_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Sort-merge join with a fixed partition count, which Spark would otherwise base on the small input."""
    n_tasks = get_shuffle_partitions(left.sparkSession)
    return left.repartition(n_tasks, *keys).join(
        right.repartition(n_tasks, *keys).hint("merge"), keys, how
    )


def _build_hot_key_grid(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute grid dimensions for the keys that exceed one cell's share of the total join cost.

    There are fewer such keys than cells regardless of the data, so the result is safe to broadcast.
    """
    n_cells = _CELLS_PER_PARTITION * get_shuffle_partitions(left.sparkSession)
    n_left = col("_n_left")
    n_right = col("_n_right")
    cells_per_key = col("_cells")
    tagged_keys = left.select(*keys, lit(True).alias("_left")).unionByName(
        right.select(*keys, lit(False).alias("_left"))
    )
    key_costs = (
        tagged_keys.groupBy(*keys)
        .agg(
            count_if("_left").cast("double").alias("_n_left"),
            greatest(count_if(~col("_left")), lit(1)).alias("_n_right"),
        )
        .withColumn("_work", (n_left + 1) * n_right)
    )
    total_cost = key_costs.select(F.sum("_work")).scalar()
    balanced_row_count = greatest(ceil(sqrt(cells_per_key * n_left / n_right)), lit(1))
    row_count = least(balanced_row_count, cells_per_key)
    return (
        key_costs.withColumn("_cells", ceil(col("_work") * n_cells / total_cost))
        .filter(cells_per_key > 1)
        .select(
            *[col(key).alias(f"_hot_{key}") for key in keys],
            row_count.cast("int").alias("_row_count"),
            least(ceil(cells_per_key / row_count), n_right)
            .cast("int")
            .alias("_column_count"),
        )
    )


def _assign_grid_cells(
    df: DataFrame, grid: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
    return (
        df.withColumn("_position", monotonically_increasing_id())
        .join(broadcast(grid), join_condition, "left")
        .fillna(1, ["_row_count", "_column_count"])
        .withColumn(own, pmod(F.hash("_position"), col(f"{own}_count")))
        .withColumn(other, explode(sequence(lit(0), col(f"{other}_count") - 1)))
        .select(*df.columns, "_row", "_column", "_row_count", "_column_count")
    )
