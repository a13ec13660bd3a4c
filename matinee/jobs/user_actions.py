"""Jobs that turn the action log into analytics facts and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs.running import validate_output_paths, running
from matinee.plans.actions import (
    select_valid_actions,
    decode_action_lines,
    decode_actions,
    select_rejected_lines,
)
from matinee.plans.facts import FACT_COLUMNS, expand_facts
from matinee.plans.reach import preview_pairs
from matinee.plans.recommend import build_recommended_pairs
from matinee.plans.tastes import TasteIndex
from matinee.sources.files import (
    read_lines,
    read_movie_detail,
    safe_overwrite_writer,
    write_fact_lines,
    write_lines,
)
from matinee.sources.keyed import open_recommendation_store
from matinee.sources.scratch import materialize


def parse_and_quarantine_actions(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse the lines once, quarantine the malformed ones, and return the valid actions."""
    decoded = materialize(decode_action_lines(lines))
    write_lines(select_rejected_lines(decoded), quarantine_path)
    return select_valid_actions(decoded)


def write_facts(actions: DataFrame, movies: DataFrame, path: str) -> None:
    """Overwrite `path` with the actions' (user_id, actor, movie_type) facts as gzipped JSON Lines."""
    write_fact_lines(expand_facts(actions, movies).select(*FACT_COLUMNS), path)


def archive_actions(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid actions and rejected lines to separate Parquet folders and read both back as one DataFrame."""
    spark = lines.sparkSession
    validate_output_paths(spark, [table_path, quarantine_path], [])
    decoded = decode_action_lines(lines)
    safe_overwrite_writer(select_valid_actions(decoded), table_path).parquet(table_path)
    rejected_lines = decoded.dropna(subset="rejected_line").drop("user_id", "item_id")
    safe_overwrite_writer(rejected_lines, quarantine_path).parquet(quarantine_path)
    return spark.read.schema(decoded.schema).parquet(table_path, quarantine_path)


def build_analytics(
    spark: SparkSession,
    job_name: str,
    actions_path: str,
    movie_detail_path: str,
    analytics_path: str,
    quarantine_path: str,
) -> None:
    """Write the analytics facts for the full action log. A rerun overwrites them."""
    validate_output_paths(
        spark, [analytics_path, quarantine_path], [actions_path, movie_detail_path]
    )
    with running(spark, job_name):
        actions = parse_and_quarantine_actions(
            read_lines(spark, actions_path), quarantine_path
        )
        write_facts(
            actions, read_movie_detail(spark, movie_detail_path), analytics_path
        )


def process_actions(
    spark: SparkSession,
    job_name: str,
    actions_path: str,
    movie_detail_path: str,
    analytics_path: str,
    quarantine_path: str,
    store_path: str,
) -> None:
    """Write the analytics facts and upsert the recommendations into the store.

    The store is updated atomically as the last step, so an interrupted run is safe to retry.
    """
    input_paths = [actions_path, movie_detail_path, store_path]
    validate_output_paths(spark, [analytics_path, quarantine_path], input_paths)
    with running(spark, job_name):
        actions = parse_and_quarantine_actions(
            read_lines(spark, actions_path), quarantine_path
        )
        movies = read_movie_detail(spark, movie_detail_path)
        write_facts(actions, movies, analytics_path)
        pairs = build_recommended_pairs(TasteIndex.build(actions, movies))
        open_recommendation_store(spark, store_path).upsert(pairs, are_distinct=True)


def sync_store(
    spark: SparkSession,
    job_name: str,
    actions_path: str,
    movie_detail_path: str,
    store_path: str,
) -> None:
    """Recompute the recommendations and sync the store to match them exactly, deleting stale pairs."""
    with running(spark, job_name):
        index = _build_index_from_files(spark, actions_path, movie_detail_path)
        open_recommendation_store(spark, store_path).sync(
            build_recommended_pairs(index)
        )


def dry_run(
    spark: SparkSession, job_name: str, actions_path: str, movie_detail_path: str
) -> None:
    """Print the recommendation count and the first ten recommendations without writing any output."""
    with running(spark, job_name):
        preview_pairs(
            _build_index_from_files(spark, actions_path, movie_detail_path)
        ).show(truncate=False)


def _build_index_from_files(
    spark: SparkSession, actions_path: str, movie_detail_path: str
) -> TasteIndex:
    actions = decode_actions(read_lines(spark, actions_path))
    return TasteIndex.build(actions, read_movie_detail(spark, movie_detail_path))
