"""Frequent itemset mining over distinct (basket, item) rows, without collecting baskets into arrays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, count, desc, lit, sort_array

from matinee.operators.joins import fanout_join, lookup_join
from matinee.operators.ordered import top_k
from matinee.settings import get_large_group_threshold
from matinee.sources.scratch import is_empty, materialize

_PAIR_COLUMNS = ["item", "other_item", "n_baskets", "other_n_baskets"]


def find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return (item, other_item, support) for pairs that co-occur in at least `min_support` baskets.

    `item` is the less frequent of the two; `n_baskets` and `other_n_baskets` are the per-item supports.
    A frequent pair must still occur when any `min_support - 1` baskets of its item are excluded, so
    an item's largest baskets are skipped during candidate generation and only used to count support.
    """
    basket_items = materialize(basket_items)
    frequent_items = _filter_by_support(
        basket_items, ["item"], min_support
    ).withColumnRenamed("support", "n_baskets")
    basket_items = materialize(lookup_join(basket_items, frequent_items, "item"))
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(
        sizes.filter(col("size") > get_large_group_threshold(basket_items.sparkSession))
    )
    if is_empty(large_baskets):
        return _filter_by_support(
            _pairs(basket_items, basket_items), _PAIR_COLUMNS, min_support
        )

    large_basket_items = lookup_join(basket_items, large_baskets, "basket")
    largest_per_item = top_k(
        large_basket_items, ["item"], [desc("size"), "basket"], min_support - 1
    )
    excluded = materialize(largest_per_item.select("basket", "item"))
    seed_items = basket_items.join(excluded, ["basket", "item"], "left_anti")
    excluded_counts = excluded.groupBy("item").agg(count("*").alias("n_aside"))
    seed_items = lookup_join(seed_items, excluded_counts, "item", "left").fillna(
        0, "n_aside"
    )
    candidates = materialize(
        _pairs(seed_items, basket_items)
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("support"), F.max("n_aside").alias("n_aside"))
        .filter(col("support") + col("n_aside") >= min_support)
        .drop("n_aside")
    )
    excluded_support = _find_pair_occurrences(
        excluded, candidates, basket_items
    ).withColumn("support", lit(1))
    return (
        candidates.unionByName(excluded_support.drop("basket"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("support").alias("support"))
        .filter(col("support") >= min_support)
    )


def find_frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return (items, support) for itemsets of size two or more found in at least `min_support` baskets.

    `items` is sorted ascending. Itemsets grow by one item per pass: within a basket, two frequent
    itemsets that differ only in their last item are merged into a candidate (Zaki, 2000). Each
    itemset starts with its least frequent item, which limits how many itemsets share a prefix.
    """
    basket_items = materialize(basket_items)
    pairs = materialize(find_frequent_pairs(basket_items, min_support))
    itemset_cols = [array("item").alias("prefix"), col("other_item").alias("item")]
    levels = [pairs.select(*itemset_cols, "support")]
    occurrences = materialize(
        _find_pair_occurrences(basket_items, pairs, basket_items).select(
            "basket", *itemset_cols
        )
    )
    while not is_empty(occurrences):
        other_occurrences = occurrences.withColumnRenamed("item", "other_item")
        candidates = (
            fanout_join(other_occurrences, occurrences, ["basket", "prefix"])
            .filter(col("other_item") < col("item"))
            .select(
                "basket",
                array_append("prefix", col("other_item")).alias("prefix"),
                "item",
            )
        )
        level = materialize(
            _filter_by_support(candidates, ["prefix", "item"], min_support)
        )
        if is_empty(level):
            break
        levels.append(level)
        occurrences = materialize(
            lookup_join(candidates, level, ["prefix", "item"], "left_semi")
        )
    items = sort_array(array_append("prefix", col("item")))
    return reduce(DataFrame.unionByName, levels).select(items.alias("items"), "support")


def _filter_by_support(df: DataFrame, keys: list[str], min_support: int) -> DataFrame:
    support_counts = df.groupBy(*keys).agg(count("*").alias("support"))
    return support_counts.filter(col("support") >= min_support)


def _pairs(seed_items: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Pair each seed item with the more frequent items in its basket, breaking ties by item."""
    other_items = basket_items.withColumnsRenamed(
        {"item": "other_item", "n_baskets": "other_n_baskets"}
    )
    support_diff = col("other_n_baskets") - col("n_baskets")
    return fanout_join(seed_items, other_items, "basket", cluster_by="item").filter(
        (support_diff > 0) | ((support_diff == 0) & (col("item") < col("other_item")))
    )


def _find_pair_occurrences(
    seed_items: DataFrame, pairs: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Join each pair to the baskets of its `item` in `seed_items` that also contain its `other_item`."""
    other_items = basket_items.select("basket", col("item").alias("other_item"))
    return (
        fanout_join(seed_items, pairs, "item")
        .join(other_items, ["basket", "other_item"], "left_semi")
        .select("basket", *_PAIR_COLUMNS)
    )
