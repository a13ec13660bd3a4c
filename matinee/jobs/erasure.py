"""Erase user data from the analytics fact table and the recommendation store."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from matinee.jobs.running import running
from matinee.operators.joins import lookup_join
from matinee.plans.actions import USER_ITEM_KEY, decode_actions
from matinee.plans.movies import ACTOR
from matinee.plans.recommend import count_shared_features
from matinee.plans.tastes import TasteIndex
from matinee.sources.files import read_facts, read_lines, read_movie_detail
from matinee.sources.keyed import BucketedTable, open_existing_store
from matinee.sources.scratch import is_empty, materialize
from matinee.sources.tables import FACT_SCHEMA
from matinee.sources.versioned import VersionedTable, list_superseded_folders


def get_facts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned fact table, which supports deletes alongside concurrent reads."""
    return VersionedTable(spark, path, FACT_SCHEMA)


def erase(
    deletions: DataFrame, index: TasteIndex, facts: VersionedTable, store: BucketedTable
) -> DataFrame:
    """Delete the listed users and return the deleted pairs as (user_id, item_id, reason, n_facts).

    Their own pairs are marked 'erased'. A movie watched only by these users can no longer be recommended,
    so other users' pairs for it are marked 'unsupported'. Each table is updated atomically, and a second
    call finds nothing to delete. Old versions written by this process are expired immediately.
    """
    users = materialize(deletions.select("user_id").dropna().distinct())
    pairs_to_remove = materialize(_find_pairs_to_remove(users, index, store.read()))
    if not lookup_join(facts.read(), users, "user_id", "left_semi").isEmpty():
        facts.overwrite(lookup_join(facts.read(), users, "user_id", "left_anti"))
    if not is_empty(pairs_to_remove):
        store.change(inserts=pairs_to_remove.limit(0), deletes=pairs_to_remove)
    facts.expire()
    store.expire()
    return pairs_to_remove


def keep_facts(
    spark: SparkSession, job_name: str, analytics_path: str, facts_path: str
) -> None:
    """Overwrite the fact table, which supports user erasure, with the facts in an analytics directory."""
    with running(spark, job_name):
        get_facts_table(spark, facts_path).overwrite(read_facts(spark, analytics_path))


def erase_users(
    spark: SparkSession,
    job_name: str,
    deletions_path: str,
    actions_path: str,
    movie_detail_path: str,
    facts_path: str,
    store_path: str,
) -> None:
    """Erase the users in a Parquet dataset and print the superseded directories that still need deleting."""
    with running(spark, job_name):
        actions = decode_actions(read_lines(spark, actions_path))
        index = TasteIndex.build(actions, read_movie_detail(spark, movie_detail_path))
        deletions = spark.read.parquet(deletions_path)
        erase(
            deletions,
            index,
            get_facts_table(spark, facts_path),
            open_existing_store(spark, store_path),
        )
    for folder in list_superseded_folders(spark, facts_path) + list_superseded_folders(
        spark, store_path
    ):
        print(folder)


def _find_pairs_to_remove(
    users: DataFrame, index: TasteIndex, pairs: DataFrame
) -> DataFrame:
    retained_index = replace(
        index, views=lookup_join(index.views, users, "user_id", "left_anti")
    )
    retained_items = retained_index.views.select("item_id").distinct()
    orphans = materialize(
        lookup_join(index.item_features, retained_items, "item_id", "left_anti")
    )
    orphan_pairs = lookup_join(
        pairs, materialize(orphans.select("item_id").distinct()), "item_id", "left_semi"
    )
    unsupported = count_shared_features(retained_index.routes(), orphans).select(
        *USER_ITEM_KEY
    )
    actor_features = index.item_features.filter(col("kind") == ACTOR)
    fact_counts = actor_features.groupBy("item_id").agg(
        F.sum("facts_per_action").alias("n")
    )
    erased_views = lookup_join(
        lookup_join(index.views, users, "user_id", "left_semi"), fact_counts, "item_id"
    )
    erased_pairs = lookup_join(pairs, users, "user_id", "left_semi").join(
        erased_views, USER_ITEM_KEY, "left"
    )
    n_facts = coalesce(col("n_actions") * col("n"), lit(0)).alias("n_facts")
    return erased_pairs.select(
        *USER_ITEM_KEY, lit("erased").alias("reason"), n_facts
    ).union(
        orphan_pairs.join(unsupported, USER_ITEM_KEY, "left_semi").select(
            *USER_ITEM_KEY, lit("unsupported"), lit(0)
        )
    )
