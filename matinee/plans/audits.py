"""Data quality reports on the catalogue, the action log and the recommendation store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_diff,
    lit,
    median,
    when,
)

from matinee.functions.delimited import (
    first_field,
    has_multiple_fields,
    is_blank,
    remaining_fields,
    split_fields,
)
from matinee.functions.times import utc_date
from matinee.operators.joins import lookup_join
from matinee.plans.actions import USER_ITEM_KEY, count_views
from matinee.plans.movies import N_FIELDS, is_complete, extract_movie_columns
from matinee.sources.scratch import materialize


def audit_catalog(lines: DataFrame) -> DataFrame:
    """Count blank, malformed, incomplete and duplicate-id lines per delivery date."""
    fields = when(~is_blank(col("line")), split_fields(col("line")))
    has_id = col("id").isNotNull()
    has_empty_element = array_contains(concat("actors", "movie_type"), "")
    return (
        lines.select("file_date", fields.alias("fields"))
        .select(
            "file_date",
            array_size("fields").alias("n_fields"),
            *extract_movie_columns(col("fields")),
        )
        .groupBy("file_date")
        .agg(
            count("*").alias("n_lines"),
            count_if(~has_id).alias("n_blank"),
            count_if(col("n_fields") < N_FIELDS).alias("n_short"),
            count_if(col("n_fields") > N_FIELDS).alias("n_long"),
            count_if(has_id & ~is_complete()).alias("n_empty_list"),
            count_if(has_empty_element).alias("n_empty_element"),
            (count("id") - count_distinct("id")).alias("n_repeated_id"),
        )
    )


def action_loss_audit(action_lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Count action lines per day by outcome: used by the recommender, or the reason they were dropped."""
    line = col("line")
    item_counts = action_lines.groupBy(
        "file_date",
        is_blank(line).alias("is_blank"),
        when(has_multiple_fields(line), first_field(remaining_fields(line))).alias(
            "item_id"
        ),
    ).count()
    outcome = (
        when(col("is_blank"), "blank")
        .when(col("item_id").isNull(), "one_field")
        .when(col("is_usable").isNull(), "unknown_movie")
        .when(~col("is_usable"), "incomplete_movie")
        .otherwise("used")
    )
    daily_total = F.sum("n_lines").over(Window.partitionBy("file_date"))
    return (
        item_counts.join(_flag_usable_movies(movies), "item_id", "left")
        .groupBy("file_date", outcome.alias("outcome"))
        .agg(F.sum("count").alias("n_lines"))
        .withColumn("day_share", col("n_lines") / daily_total)
    )


def unusable_movies(actions: DataFrame, movies: DataFrame) -> DataFrame:
    """Find movies referenced by actions that are missing from the catalogue or have no complete record."""
    item_activity = actions.groupBy("item_id").agg(
        count("*").alias("n_actions"),
        count_distinct("user_id").alias("n_users"),
        F.min("file_date").alias("first_date"),
    )
    is_usable = col("is_usable")
    reason = when(is_usable.isNull(), "unknown").when(~is_usable, "incomplete")
    return (
        item_activity.join(_flag_usable_movies(movies), "item_id", "left")
        .select("item_id", reason.alias("reason"), "n_actions", "n_users", "first_date")
        .filter(col("reason").isNotNull())
    )


def compute_delivery_delays(timed_actions: DataFrame) -> DataFrame:
    """Count actions by action date and delivery delay in days, with the cumulative share delivered."""
    day_window = Window.partitionBy("action_date")
    cumulative_actions = F.sum("n_actions").over(day_window.orderBy("days_late"))
    return (
        timed_actions.withColumn("action_date", utc_date("acted_at"))
        .groupBy(
            "action_date", date_diff("file_date", "action_date").alias("days_late")
        )
        .agg(count("*").alias("n_actions"))
        .withColumn(
            "landed_share", cumulative_actions / F.sum("n_actions").over(day_window)
        )
    )


def find_suspected_crawlers(actions: DataFrame, min_ratio: float = 5.0) -> DataFrame:
    """Find users who interact with at least `min_ratio` times as many movies as the median user.

    The exact median keeps one counter per distinct movie count: at most sqrt(2 * views).
    """
    user_counts = materialize(
        count_views(actions)
        .groupBy("user_id")
        .agg(count("*").alias("n_items"), F.sum("n_actions").alias("n_actions"))
    )
    ratio = col("n_items") / user_counts.select(median("n_items")).scalar()
    return user_counts.withColumn("times_median", ratio).filter(
        col("times_median") >= min_ratio
    )


def audit_store(store: DataFrame, actions: DataFrame, movies: DataFrame) -> DataFrame:
    """Count each user's stored recommendations that refer to withdrawn or already watched movies."""
    known_items = movies.select(
        col("id").alias("item_id"), lit(True).alias("is_known")
    ).distinct()
    stored_pairs = lookup_join(store, known_items, "item_id", "left").withColumn(
        "is_stored", lit(True)
    )
    seen_pairs = actions.select(*USER_ITEM_KEY, lit(True).alias("is_seen"))
    flags = ["is_stored", "is_known", "is_seen"]
    return (
        stored_pairs.unionByName(seen_pairs, allowMissingColumns=True)
        .groupBy(*USER_ITEM_KEY)
        .agg(*[(count(flag) > 0).alias(flag) for flag in flags])
        .groupBy("user_id")
        .agg(
            count_if("is_stored").alias("n_stored"),
            count_if(col("is_stored") & ~col("is_known")).alias("n_unknown"),
            count_if(col("is_stored") & col("is_seen")).alias("n_seen"),
            bool_or("is_seen").alias("has_actions"),
        )
        .filter(col("n_stored") > 0)
    )


def _flag_usable_movies(movies: DataFrame) -> DataFrame:
    by_item = movies.groupBy(col("id").alias("item_id"))
    return by_item.agg((count_if(is_complete()) > 0).alias("is_usable"))
