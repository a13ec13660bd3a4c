"""Build responses to lookup requests from the recommendation store and measure their conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lit,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from matinee.functions.payloads import STRING_OR_INTEGER, with_json_members
from matinee.functions.times import DAY, utc_date
from matinee.operators.joins import fanout_join, lookup_join
from matinee.plans.actions import USER_ITEM_KEY, count_audiences, count_views
from matinee.sources.scratch import materialize

# Response status codes.
FOUND = 200
NOT_FOUND = 404


def decode_requests(requests: DataFrame) -> DataFrame:
    """Return (request_id, requested_at, user_id), deduplicating retries. `user_id` is null if the payload has none."""
    decoded = with_json_members(requests, "payload", {"user_id": STRING_OR_INTEGER})
    return decoded.select("request_id", "requested_at", "user_id").distinct()


def count_stored_items(store: DataFrame) -> DataFrame:
    """Count the distinct movies stored for each user, as (user_id, n_items)."""
    return store.groupBy("user_id").agg(count_distinct("item_id").alias("n_items"))


def build_responses(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Return (request_id, user_id, status_code, item_ids), with all of the user's stored movies sorted by id."""
    return lookup_recommendations(
        decode_requests(requests).select("request_id", "user_id"), store
    )


def lookup_recommendations(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Add `status_code` and `item_ids` to rows with a `user_id`.

    The item list is built once per requesting user, regardless of how many requests they make.
    """
    requests = materialize(requests)
    items_by_user = (
        lookup_join(
            store, requests.select("user_id").distinct(), "user_id", "left_semi"
        )
        .groupBy("user_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return fanout_join(requests, items_by_user, "user_id", "left").select(
        *requests.columns,
        when(col("item_ids").isNotNull(), FOUND)
        .otherwise(NOT_FOUND)
        .alias("status_code"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def build_responses_with_fallback(
    requests: DataFrame, store: DataFrame, actions: DataFrame, k: int = 10
) -> DataFrame:
    """Build responses, falling back to the `k` most watched movies for users missing from the store."""
    popular_item_ids = (
        count_audiences(count_views(actions))
        .select(struct(-col("n_users"), "item_id").alias("entry"))
        .orderBy("entry")
        .limit(k)
        .agg(sort_array(collect_list("entry"))["item_id"])
        .scalar()
    )
    is_found = col("status_code") == FOUND
    return build_responses(requests, store).select(
        "request_id",
        when(is_found, "stored").otherwise("popular").alias("origin"),
        when(is_found, col("item_ids")).otherwise(popular_item_ids).alias("item_ids"),
    )


def compute_daily_conversion(
    requests: DataFrame, store: DataFrame, timed_actions: DataFrame
) -> DataFrame:
    """Compute the daily count and share of served requests followed by an action on a stored movie within 24 hours.

    The window covers the end of the request date and the start of the next day. Only the user's last such
    action on that date and first on the next are needed, which avoids joining requests to individual actions.
    """
    user_day_key = ["user_id", "request_date"]
    action_bounds = (
        timed_actions.groupBy(
            *USER_ITEM_KEY, utc_date("acted_at").alias("request_date")
        )
        .agg(F.min("acted_at").alias("first_at"), F.max("acted_at").alias("last_at"))
        .join(store, USER_ITEM_KEY, "left_semi")
        .withColumn("is_next_day", explode(lit([False, True])))
        .withColumn(
            "request_date", date_sub("request_date", col("is_next_day").cast("int"))
        )
        .groupBy(*user_day_key)
        .agg(
            F.max(when(~col("is_next_day"), col("last_at"))).alias("last_today"),
            F.min(when(col("is_next_day"), col("first_at"))).alias("first_tomorrow"),
        )
    )
    decoded_requests = decode_requests(requests).withColumn(
        "request_date", utc_date("requested_at")
    )
    stored_users = store.select("user_id", lit(True).alias("is_served")).distinct()
    flagged_requests = lookup_join(decoded_requests, stored_users, "user_id", "left")
    delay_micros = unix_micros("first_tomorrow") - unix_micros("requested_at")
    is_converted = (col("last_today") > col("requested_at")) | (
        delay_micros <= DAY * 1_000_000
    )
    return (
        lookup_join(flagged_requests, action_bounds, user_day_key, "left")
        .groupBy("request_date")
        .agg(
            count("*").alias("n_requests"),
            count_if("is_served").alias("n_served"),
            count_if(is_converted).alias("n_converted"),
        )
        .withColumn("conversion", try_divide("n_converted", "n_served"))
    )
