"""Readers for the decoded query inputs, and their equivalent SQL common table expressions (CTEs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.plans.actions import decode_actions, decode_timed_actions
from matinee.plans.feeds import union_feeds
from matinee.plans.movies import MOVIE_COLUMNS, decode_movie_json, decode_movies
from matinee.plans.tastes import TasteIndex
from matinee.sources.tables import read_table

NOT_BLANK_SQL = "trim(line, ' ' || chr(9)) <> ''"


def json_object_sql(column: str) -> str:
    """Return SQL that parses the column as JSON, yielding null unless it is a valid JSON object."""
    json_expr = f"TRY_CAST({column} AS JSON)"
    return f"CASE WHEN json_type({json_expr}) = 'OBJECT' THEN {json_expr} END"


def json_field_sql(field_name: str, *json_types: str) -> str:
    """Return SQL that extracts a field of JSON column `doc` as text, or null if its type is not in `json_types`."""
    types_sql = ", ".join(f"'{json_type}'" for json_type in json_types)
    return f"CASE WHEN json_type(doc, '$.{field_name}') IN ({types_sql}) THEN doc ->> '$.{field_name}' END"


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue lines and decode them into movie details."""
    return decode_movies(read_table(spark, data_dir, "movie_lines"))


MOVIES_CTE = f"""
movies AS (
    SELECT f[1] AS id, f[3] AS name,
           CASE WHEN f[6] <> '' THEN string_split(f[6], '|') ELSE [] END AS actors,
           CASE WHEN f[7] <> '' THEN string_split(f[7], '|') ELSE [] END AS movie_type,
           len(f) AS n_fields, line, file_date
    FROM (SELECT *, string_split(line, '_!_') AS f FROM movie_lines WHERE {NOT_BLANK_SQL})
),
movie_features AS (
    SELECT id, 'actor' AS kind, unnest(actors) AS feature FROM movies
    UNION SELECT id, 'type', unnest(movie_type) FROM movies
)"""


def read_supplier_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read movie details from the second supplier's JSON lines, dropping corrupt records."""
    decoded_df = decode_movie_json(read_table(spark, data_dir, "movie_json_lines"))
    return decoded_df.filter("NOT corrupt").select(*MOVIE_COLUMNS)


JSON_MOVIES_CTE = f"""
json_movies AS (
    SELECT {json_field_sql("id", "VARCHAR", "BIGINT", "UBIGINT")} AS id,
           {json_field_sql("name", "VARCHAR")} AS name,
           from_json(doc -> '$.actors', '["VARCHAR"]') AS actors,
           from_json(doc -> '$.movie_type', '["VARCHAR"]') AS movie_type,
           doc IS NULL AS corrupt
    FROM (SELECT {json_object_sql("line")} AS doc FROM movie_json_lines WHERE {NOT_BLANK_SQL})
)"""


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (user_id, item_id, file_date) for each parseable action log line."""
    return decode_actions(read_table(spark, data_dir, "action_lines"))


def read_timed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (user_id, item_id, file_date, acted_at) for each action log line with a valid timestamp."""
    return decode_timed_actions(read_table(spark, data_dir, "action_lines"))


ACTIONS_CTE = """
actions AS (
    SELECT f[1] AS user_id, f[2] AS item_id, file_date,
           CASE WHEN regexp_full_match(f[3], '[0-9]{10}')
                THEN make_timestamp(TRY_CAST(f[3] AS BIGINT) * 1000000) END AS acted_at
    FROM (SELECT string_split(line, '_!_') AS f, file_date FROM action_lines)
    WHERE len(f) > 1
),
views AS (SELECT DISTINCT user_id, item_id FROM actions)"""


def read_index(
    spark: SparkSession, data_dir: str, kind: str | None = None
) -> TasteIndex:
    """Build the taste index from the full action log and catalogue."""
    return TasteIndex.build(
        read_actions(spark, data_dir), read_movies(spark, data_dir), kind
    )


def facts_sql(
    actions: str = "actions", movies: str = "movies", prefix: str = ""
) -> str:
    """Return the facts, fact_features, matches and pairs CTEs, with `prefix` prepended to each name."""
    return f"""
{prefix}facts AS (
    SELECT user_id, item_id, file_date, actor, unnest(movie_type) AS movie_type
    FROM (SELECT user_id, item_id, a.file_date, unnest(actors) AS actor, movie_type
          FROM {actions} a JOIN {movies} m ON a.item_id = m.id)
),
{prefix}fact_features AS (
    SELECT user_id, item_id, 'actor' AS kind, actor AS feature FROM {prefix}facts
    UNION ALL SELECT user_id, item_id, 'type', movie_type FROM {prefix}facts
),
{prefix}matches AS (
    SELECT *
    FROM (SELECT DISTINCT user_id, kind, feature FROM {prefix}fact_features)
    JOIN (SELECT DISTINCT item_id, kind, feature FROM {prefix}fact_features) USING (kind, feature)
),
{prefix}pairs AS (SELECT DISTINCT user_id, item_id FROM {prefix}matches)"""


FACTS_CTE = f"{MOVIES_CTE}, {ACTIONS_CTE}, {facts_sql()}"

STORE_CTE = "store AS (SELECT DISTINCT user_id, item_id FROM stored_recs)"

REQUESTS_CTE = f"""
requests AS (
    SELECT DISTINCT request_id, make_timestamp(epoch_us(requested_at)) AS requested_at,
           {json_field_sql("user_id", "VARCHAR", "BIGINT", "UBIGINT")} AS user_id
    FROM (SELECT *, {json_object_sql("payload")} AS doc FROM lookup_requests)
)"""


def read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the archived price and trade records."""
    tables = (
        read_table(spark, data_dir, name) for name in ("price_records", "trade_records")
    )
    return union_feeds(*tables)


FEEDS_CTE = f"""
payloads AS (
    SELECT feed, seq_no, shard_id, partition_key, payload,
           make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           {json_field_sql("event_time", "VARCHAR")} AS event_time,
           {json_field_sql("name", "VARCHAR")} AS name,
           {json_field_sql("tx_name", "VARCHAR")} AS tx_name,
           CAST({json_field_sql("price", "DOUBLE", "BIGINT", "UBIGINT")} AS DOUBLE) AS price
    FROM (SELECT *, {json_object_sql("payload")} AS doc
          FROM (SELECT 'price' AS feed, * FROM price_records
                UNION ALL SELECT 'trade', * FROM trade_records))
),
records AS (
    SELECT * EXCLUDE (parsed),
           CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = event_time AND year(parsed) > 0
                THEN parsed END AS event_ts
    FROM (SELECT *, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS parsed FROM payloads)
),
ticks AS (
    SELECT * FROM records
    WHERE feed = 'price' AND name IS NOT NULL AND event_ts IS NOT NULL AND price > 0 AND isfinite(price)
),
trades AS (
    SELECT * FROM records
    WHERE feed = 'trade' AND name IS NOT NULL AND event_ts IS NOT NULL AND tx_name IS NOT NULL
)"""
