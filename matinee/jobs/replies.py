"""The lookup job and the end-to-end pipeline from raw files to lookup replies."""

from __future__ import annotations

import json
import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from matinee.jobs.movie_detail import build_movie_detail
from matinee.jobs.running import validate_output_paths, running
from matinee.jobs.user_actions import process_actions
from matinee.plans.lookup import lookup_recommendations, decode_requests
from matinee.sources.files import safe_overwrite_writer
from matinee.sources.keyed import open_existing_store
from matinee.sources.scratch import materialize
from matinee.sources.storage import Folder
from matinee.sources.tables import REQUEST_SCHEMA

log = logging.getLogger(__name__)


def answer_lookups(
    spark: SparkSession,
    job_name: str,
    requests_path: str,
    store_path: str,
    replies_path: str,
) -> None:
    """Look up a Parquet table of requests in the store and write one reply per request."""
    validate_output_paths(spark, [replies_path], [requests_path, store_path])
    with running(spark, job_name):
        requests = spark.read.schema(REQUEST_SCHEMA).parquet(requests_path)
        lookup_keys = materialize(
            decode_requests(requests).select("request_id", "user_id")
        )
        replies = lookup_recommendations(
            lookup_keys, open_existing_store(spark, store_path).near(lookup_keys)
        )
        safe_overwrite_writer(replies, replies_path).parquet(replies_path)


def show_user(spark: SparkSession, user_id: str, store_path: str) -> None:
    """Print the lookup reply for a single user as JSON."""
    user_id_lit = lit(str(user_id))
    lookup_keys = spark.range(1).select(user_id_lit.alias("user_id"))
    user_pairs = (
        open_existing_store(spark, store_path)
        .near(lookup_keys)
        .filter(col("user_id") == user_id_lit)
    )
    reply = lookup_recommendations(lookup_keys, user_pairs).first()
    print(json.dumps(reply.asDict()))


def run_all(
    spark: SparkSession,
    job_name: str,
    catalog_path: str,
    actions_path: str,
    requests_path: str,
    output_path: str,
    last_stage: str = "lookup",
) -> list[str]:
    """Run the catalog, actions and lookup stages in order, up to and including `last_stage`.

    Each stage writes a completion marker under `output_path`, so a rerun resumes from the first
    incomplete stage. New input requires a new `output_path`. Returns the stages that were executed.
    """
    movie_detail_path, analytics_path, quarantine_path, store_path, replies_path = (
        f"{output_path}/{name}"
        for name in (
            "movie_detail",
            "user_movie_analytics",
            "quarantine",
            "store",
            "replies",
        )
    )
    stages = {
        "catalog": (build_movie_detail, [catalog_path, movie_detail_path]),
        "actions": (
            process_actions,
            [
                actions_path,
                movie_detail_path,
                analytics_path,
                quarantine_path,
                store_path,
            ],
        ),
        "lookup": (answer_lookups, [requests_path, store_path, replies_path]),
    }
    if last_stage not in stages:
        raise ValueError(
            f"last_stage must be one of {list(stages)}, not {last_stage!r}"
        )
    completion_markers = Folder(spark, f"{output_path}/finished")
    executed_stages = []
    for stage, (job, paths) in stages.items():
        if completion_markers.has(stage):
            log.info("%s: stage %s is already finished", job_name, stage)
        else:
            job(spark, f"{job_name}: {stage}", *paths)
            completion_markers.publish(stage, job_name)
            executed_stages.append(stage)
        if stage == last_stage:
            break
    return executed_stages
