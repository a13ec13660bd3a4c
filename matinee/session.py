"""SparkSession setup for the jobs. Job results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Scheduled jobs do not need the Spark UI; the event log has the same information.
    "spark.ui.enabled": "false",
    # Capturing the call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let iterative jobs and micro-batches reuse generated code across their repeated query plans.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `overrides` take precedence over the default configuration."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULTS, **(overrides or {})})
        .getOrCreate()
    )
