"""Analytics facts (one row per action, actor and movie type) and their aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    grouping_id,
    lit,
)

from matinee.operators.joins import catalog_join, fanout_join, lookup_join
from matinee.operators.ordered import top_k
from matinee.plans.actions import USER_ITEM_KEY, count_audiences, count_views
from matinee.plans.movies import is_complete
from matinee.settings import get_shuffle_partitions
from matinee.sources.scratch import materialize

ACTOR_TYPE_KEY = ["actor", "movie_type"]
FACT_COLUMNS = ["user_id", *ACTOR_TYPE_KEY]

# Names of the cube's grains, in the order of Spark's grouping id over (actor, movie_type).
_GRAINS = ["actor_type", "actor", "type", "all"]


def join_movies(actions: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join each action to every record of its movie; movie columns are null for unknown movies."""
    movie_details = movies.withColumnRenamed("id", "item_id")
    joined = catalog_join(
        actions.select(*USER_ITEM_KEY), movie_details, "item_id", "left"
    )
    return joined.select(*USER_ITEM_KEY, "name", "actors", "movie_type")


def expand_facts(actions: DataFrame, movies: DataFrame) -> DataFrame:
    """Return every (user_id, item_id, actor, movie_type) combination. Input duplicates multiply the output rows.

    The arrays are exploded after the join, so the fact rows are never shuffled.
    """
    return explode_facts(
        catalog_join(
            actions.select(*USER_ITEM_KEY), select_fact_arrays(movies), "item_id"
        )
    )


def select_fact_arrays(movies: DataFrame, *extra_columns: str) -> DataFrame:
    """Select (item_id, actors, movie_type) and `extra_columns` from the complete records, which produce facts."""
    return movies.filter(is_complete()).select(
        col("id").alias("item_id"), "actors", "movie_type", *extra_columns
    )


def explode_facts(joined: DataFrame) -> DataFrame:
    """Explode actions already joined with the output of `select_fact_arrays` into fact rows."""
    with_actor = joined.withColumn("actor", explode("actors"))
    return with_actor.withColumn("movie_type", explode("movie_type")).select(
        *USER_ITEM_KEY, *ACTOR_TYPE_KEY
    )


def build_movie_cells(movies: DataFrame) -> DataFrame:
    """Return distinct (item_id, actor, movie_type) rows, each with its number of facts per action."""
    return (
        movies.select(
            col("id").alias("item_id"), explode("actors").alias("actor"), "movie_type"
        )
        .withColumn("movie_type", explode("movie_type"))
        .groupBy("item_id", *ACTOR_TYPE_KEY)
        .agg(count("*").alias("facts_per_action"))
    )


def count_facts(views: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """Compute `n_facts` by user and `keys`, multiplying counts instead of generating fact rows."""
    return (
        fanout_join(views, cells, "item_id", cluster_by="user_id")
        .groupBy("user_id", *keys)
        .agg(F.sum(col("n_actions") * col("facts_per_action")).alias("n_facts"))
    )


def count_movie_facts(views: DataFrame, fact_arrays: DataFrame) -> DataFrame:
    """Return (actor, movie_type, n_facts) for each combination in a watched movie, summed over its users.

    `fact_arrays` is the output of `select_fact_arrays`.
    """
    # Repartition because the counts are so small that Spark would explode the whole catalogue in one task.
    action_counts = (
        count_audiences(views)
        .select("item_id", "n_actions")
        .repartition(get_shuffle_partitions(views.sparkSession))
    )
    with_actor = catalog_join(action_counts, fact_arrays, "item_id").withColumn(
        "actor", explode("actors")
    )
    return with_actor.select(
        "actor",
        explode("movie_type").alias("movie_type"),
        col("n_actions").alias("n_facts"),
    )


def actor_type_cube(actions: DataFrame, movies: DataFrame) -> DataFrame:
    """Count facts, users and items by actor and type, by each dimension alone, and in total.

    The grouping sets are computed on the catalogue, which is much smaller than the fact table.
    """
    keys = ["grain", *ACTOR_TYPE_KEY]
    views = materialize(count_views(actions))
    grouping_sets = [
        ["item_id", *dimensions]
        for dimensions in (ACTOR_TYPE_KEY, ["actor"], ["movie_type"], [])
    ]
    cells = materialize(
        build_movie_cells(movies)
        .groupingSets(grouping_sets, "item_id", *ACTOR_TYPE_KEY)
        .agg(
            get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
            F.sum("facts_per_action").alias("facts_per_action"),
        )
    )
    user_rows = count_facts(views, cells, keys).select(
        *keys, "n_facts", lit(1).alias("n_users")
    )
    watched_cells = lookup_join(cells, count_audiences(views), "item_id", "left_semi")
    item_rows = watched_cells.select(*keys, lit(1).alias("n_items"))
    grand_total_placeholder = actions.sparkSession.range(1).select(
        lit(_GRAINS[-1]).alias("grain")
    )
    measures = ["n_facts", "n_users", "n_items"]
    return (
        user_rows.unionByName(item_rows, allowMissingColumns=True)
        .unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*[coalesce(F.sum(measure), lit(0)).alias(measure) for measure in measures])
    )


def top_actors_per_type(actions: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` actors by distinct users for each movie type."""
    audiences = (
        count_facts(count_views(actions), build_movie_cells(movies), ACTOR_TYPE_KEY)
        .groupBy(*ACTOR_TYPE_KEY)
        .agg(count("*").alias("n_users"))
    )
    ranked = top_k(audiences, ["movie_type"], [desc("n_users"), "actor"], k)
    return ranked.select("movie_type", "rank_no", "actor", "n_users")
