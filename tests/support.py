"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import inspect
import math
import time
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.operators.delivery import Receiver
from matinee.queries import Query
from matinee.sources.tables import TABLE_SCHEMAS, read_table, table_path


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise Stopped


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(rows: Iterable[tuple], schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema))


def make_lines_df(*lines: str | None) -> DataFrame:
    return make_df([(line,) for line in lines], "line string")


def make_movie_line(movie_id: str, actors: str, types: str, name: str = "x") -> str:
    return "_!_".join([movie_id, "x", name, "x", "x", actors, types, "x"])


def write_file(path: Path, *lines: str) -> str:
    """Write lines to a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
    )
    return str(path.parent)


def utc_time(day_and_time: str) -> datetime:
    """Parse a day and time, such as '04 09:30:00', as a UTC timestamp in March 2024."""
    return datetime.fromisoformat(f"2024-03-{day_and_time}+00:00")


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting arrays to tuples and timestamps to UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [_plain(row) for row in zip(*columns)]


def to_multiset(df: DataFrame) -> Counter:
    return Counter(collect_rows(df))


def group_into_sets(pairs: Iterable[tuple]) -> dict[object, set]:
    """Group (key, member) pairs into a set of members per key."""
    members_by_key = defaultdict(set)
    for key, member in pairs:
        members_by_key[key].add(member)
    return dict(members_by_key)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding errors."""
    actual, expected = (
        sorted(map(_plain, rows), key=_order) for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL from its module, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


class Inbox:
    """Records each batch that Spark tasks send to a receiver in its own Parquet file."""

    def __init__(self, folder: Path):
        self._folder = folder
        folder.mkdir()

    def receiver(self) -> Receiver:
        folder = self._folder

        def write_batch(batch: pa.RecordBatch) -> None:
            pq.write_table(
                pa.table(batch), folder / f"{time.time_ns()}-{uuid.uuid4().hex}"
            )

        return write_batch

    def groups(self) -> list[list[dict]]:
        """Return the recorded batches in arrival order."""
        return [
            pq.read_table(file).to_pylist() for file in sorted(self._folder.iterdir())
        ]


class Archive:
    """A directory of input tables that can be queried with both Spark and DuckDB."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._duckdb = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self._duckdb.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(self.path, name)}'"
            )

    @classmethod
    def build(
        cls,
        folder: Path,
        rows_by_table: Mapping[str, list[tuple]],
        base: Path | None = None,
    ) -> Archive:
        for name, schema in TABLE_SCHEMAS.items():
            table = make_arrow_table(rows_by_table.get(name, []), schema)
            if base is not None:
                base_table = pq.read_table(table_path(str(base), name)).cast(
                    table.schema
                )
                table = pa.concat_tables([base_table, table])
            pq.write_table(table, table_path(str(folder), name))
        return cls(folder)

    def table(self, name: str) -> DataFrame:
        return read_table(SparkSession.active(), self.path, name)

    def run(self, query: Query, **options) -> DataFrame:
        return query(SparkSession.active(), self.path, **options)

    def sql(self, statement: str) -> list[tuple]:
        return [_plain(row) for row in self._duckdb.execute(statement).fetchall()]

    def assert_defined_by(self, df: DataFrame, reference_sql: str) -> None:
        """Assert that the DataFrame's columns and rows match the result of the reference SQL."""
        assert df.columns == [
            name for name, *_ in self.sql(f"DESCRIBE {reference_sql}")
        ]
        assert_rows(df, self.sql(reference_sql))


def _plain(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_plain, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _order(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
