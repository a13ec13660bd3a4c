from __future__ import annotations

import os
from pathlib import Path

import pytest

from matinee.session import create_session
from matinee.settings import LARGE_GROUP_SIZE
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import Archive


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = create_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional-hour UTC offset exposes any accidental use of local time.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins to exercise the query plans used for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def large_groups(configure):
    """Lower the group size threshold to exercise the plans for groups too large to expand into pairs."""
    configure({LARGE_GROUP_SIZE: 3})


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample archives sf0.001 and sf0.01.",
            4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive(samples, tmp_path_factory) -> Archive:
    """Return the smallest sample dataset with edge-case rows added."""
    return Archive.build(
        tmp_path_factory.mktemp("archive"), EDGE_CASE_ROWS, base=samples / "sf0.001"
    )


@pytest.fixture(scope="session")
def larger_archive(samples) -> Archive:
    """Return a sample dataset with enough users and movies to evaluate models and estimates."""
    return Archive(samples / "sf0.01")


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> Archive:
    return Archive.build(tmp_path_factory.mktemp("empty"), {})
