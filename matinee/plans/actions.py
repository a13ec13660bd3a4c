"""Parse action log lines (user, movie, Unix seconds, ...) into actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    get,
    lit,
    unix_date,
    when,
)

from matinee.functions.delimited import (
    first_field,
    has_multiple_fields,
    is_blank,
    remaining_fields,
    split_fields,
)
from matinee.functions.evaluation import evaluate_once
from matinee.functions.times import parse_unix_seconds

USER_ITEM_KEY = ["user_id", "item_id"]


def decode_action_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into (user_id, item_id, rejected_line), preserving other columns.

    A single-field line gets null ids, and its raw text is stored in `rejected_line`.
    """
    line = col("line")
    is_valid = has_multiple_fields(line)
    return lines.filter(~is_blank(line)).select(
        when(is_valid, _parse_user_id(line)).alias("user_id"),
        when(is_valid, _parse_item_id(line)).alias("item_id"),
        when(~is_valid, line).alias("rejected_line"),
        *lines.drop("line").columns,
    )


def select_valid_actions(decoded: DataFrame) -> DataFrame:
    """Return the valid actions from the output of `decode_action_lines`."""
    return decoded.filter(col("rejected_line").isNull()).drop("rejected_line")


def select_rejected_lines(decoded: DataFrame) -> DataFrame:
    """Return the malformed lines from the output of `decode_action_lines`, in a `line` column."""
    return decoded.select(col("rejected_line").alias("line")).dropna()


def decode_actions(lines: DataFrame) -> DataFrame:
    """Parse lines with at least two fields into (user_id, item_id), preserving other columns."""
    line = col("line")
    return lines.filter(has_multiple_fields(line)).select(
        _parse_user_id(line).alias("user_id"),
        _parse_item_id(line).alias("item_id"),
        *lines.drop("line").columns,
    )


def decode_timed_actions(lines: DataFrame) -> DataFrame:
    """Parse lines whose third field is Unix seconds into (user_id, item_id, acted_at), preserving other columns."""
    rest = remaining_fields(col("line"))
    raw_timestamp = when(has_multiple_fields(rest), first_field(remaining_fields(rest)))
    return (
        decode_actions(lines.withColumn("acted_at", evaluate_once(raw_timestamp)))
        .withColumn("acted_at", evaluate_once(parse_unix_seconds(col("acted_at"))))
        .filter(col("acted_at").isNotNull())
    )


def decode_action_kinds(lines: DataFrame) -> DataFrame:
    """Parse timestamped actions, adding the fourth field as `kind` (null if missing)."""
    return decode_timed_actions(
        lines.withColumn("kind", get(split_fields(col("line")), 3))
    )


def count_views(actions: DataFrame) -> DataFrame:
    """Count actions per user and item."""
    return actions.groupBy(*USER_ITEM_KEY).agg(count("*").alias("n_actions"))


def count_audiences(views: DataFrame) -> DataFrame:
    """Aggregate the output of `count_views` to (item_id, n_actions, n_users)."""
    return views.groupBy("item_id").agg(
        F.sum("n_actions").alias("n_actions"), count("*").alias("n_users")
    )


def split_holdout(lines: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split lines into those that landed at least `days` days before the latest `file_date` and the later holdout."""
    cutoff = lit(lines.agg(F.max(unix_date("file_date")) - days).first()[0]).cast("int")
    is_training = col("file_date") <= date_from_unix_date(cutoff)
    return lines.filter(is_training), lines.filter(~is_training)


def _parse_user_id(line: Column) -> Column:
    return first_field(line)


def _parse_item_id(line: Column) -> Column:
    return first_field(remaining_fields(line))
