"""Helpers for sets that are stored as one row per member."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, lit, pmod, xxhash64

from matinee.settings import get_large_group_threshold, get_shuffle_partitions
from matinee.sources.scratch import materialize

SUBPARTITION_COLUMN = "strand"

_N_SUBPARTITIONS = 4


def set_fingerprint(*member_cols: str) -> Column:
    """Aggregate a set into a 128-bit fingerprint without collecting it. Members must be distinct."""
    hashes = [bit_xor(xxhash64(lit(seed), *member_cols)) for seed in (1, 2)]
    return concat_ws("-", *[F.hex(hash_value) for hash_value in hashes])


def subpartition_by_owner(
    members: DataFrame, owner_col: str, keys: Sequence[str]
) -> DataFrame:
    """Repartition so that grouping by `keys` and the added `SUBPARTITION_COLUMN` needs no further shuffle.

    `owner_col` must be one of the keys. Each owner's rows go to only a few partitions, which compresses
    far better than scattering them across all tasks. The data should not be heavily skewed on `owner_col`.
    """
    salted = members.withColumn(
        SUBPARTITION_COLUMN, pmod(F.hash(*keys), _N_SUBPARTITIONS)
    )
    return salted.repartition(
        get_shuffle_partitions(members.sparkSession), owner_col, SUBPARTITION_COLUMN
    )


def find_large_groups(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the materialized keys and `n_members` of groups that are too large to expand into pairs."""
    sizes = members.groupBy(*keys).agg(count("*").alias("n_members"))
    return materialize(
        sizes.filter(col("n_members") > get_large_group_threshold(members.sparkSession))
    )
