"""Command-line interface for batch jobs, streaming jobs and named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import signal
from collections.abc import Callable, Sequence
from typing import NamedTuple, get_type_hints

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matinee.jobs.backfill import backfill_analytics
from matinee.jobs.catalog import merge_delivery
from matinee.jobs.erasure import erase_users, keep_facts
from matinee.jobs.export import export_store
from matinee.jobs.incremental_analytics import extend_analytics
from matinee.jobs.incremental_recommend import extend_recommendations
from matinee.jobs.movie_detail import build_movie_detail, import_movie_json
from matinee.jobs.publish import publish_store
from matinee.jobs.replies import answer_lookups, run_all, show_user
from matinee.jobs.retention import list_superseded
from matinee.jobs.user_actions import (
    build_analytics,
    dry_run,
    process_actions,
    sync_store,
)
from matinee.operators.delivery import Receiver
from matinee.plans.feeds import union_feeds
from matinee.queries import Query, all_queries
from matinee.session import create_session
from matinee.sources.files import read_movie_detail
from matinee.sources.keyed import read_store
from matinee.sources.streams import line_stream, record_stream, request_stream
from matinee.streaming import actions, delivery, ingest, lookups, prices, trades
from matinee.streaming.job import StreamJob

# Each job parameter after the SparkSession becomes a command-line option.
JOBS = {
    "movie-detail": build_movie_detail,
    "import-movies": import_movie_json,
    "merge-catalog": merge_delivery,
    "analytics": build_analytics,
    "extend-analytics": extend_analytics,
    "backfill-analytics": backfill_analytics,
    "user-actions": process_actions,
    "extend-recommendations": extend_recommendations,
    "sync-store": sync_store,
    "export-store": export_store,
    "publish-store": publish_store,
    "keep-facts": keep_facts,
    "erase-users": erase_users,
    "dry-run": dry_run,
    "lookup": answer_lookups,
    "show-user": show_user,
    "run-all": run_all,
    "list-superseded": list_superseded,
}


class StreamingJobSpec(NamedTuple):
    """A streaming job class, its source reader and the names of its input options."""

    job: type[StreamJob]
    reader: Callable[..., DataFrame]
    inputs: Sequence[str] = ("input_path",)


_FEEDS = ("prices_path", "trades_path")
_SOURCE_HELP = (
    "a landing folder of Parquet files, or any Spark stream source as JSON: "
    '{"format": "json", "options": {"path": "..."}, "columns": {"payload": "Data"}}'
)

STREAMS = {
    "ingest-feeds": StreamingJobSpec(ingest.SourceIngest, record_stream, _FEEDS),
    "consume": StreamingJobSpec(delivery.Consumer, record_stream),
    "tail": StreamingJobSpec(delivery.TailConsumer, record_stream, _FEEDS),
    "drop-resends": StreamingJobSpec(delivery.DeduplicateRecords, record_stream),
    "shard-load": StreamingJobSpec(delivery.ShardLoad, record_stream, _FEEDS),
    "ingest-prices": StreamingJobSpec(ingest.PriceIngest, record_stream),
    "ingest-trades": StreamingJobSpec(ingest.TradeIngest, record_stream),
    "republish-prices": StreamingJobSpec(ingest.RepublishPrices, record_stream),
    "price-bars": StreamingJobSpec(prices.PriceBars, record_stream),
    "moving-average": StreamingJobSpec(prices.MovingAverage, record_stream),
    "latest-price": StreamingJobSpec(prices.LatestPrice, record_stream),
    "price-jumps": StreamingJobSpec(prices.PriceJumps, record_stream),
    "trade-counts": StreamingJobSpec(trades.TradeCounts, record_stream),
    "trader-sessions": StreamingJobSpec(trades.TraderSessions, record_stream),
    "match-trades": StreamingJobSpec(trades.TradePriceMatch, record_stream, _FEEDS),
    "action-analytics": StreamingJobSpec(actions.ActionAnalytics, line_stream),
    "recommend": StreamingJobSpec(actions.RecommendUpsert, line_stream),
    "trending-movies": StreamingJobSpec(actions.TrendingMovies, line_stream),
    "hot-movies": StreamingJobSpec(actions.HeavyHitterMovies, line_stream),
    "lookup-hit-rate": StreamingJobSpec(lookups.LookupHitRate, request_stream),
}

# Static side inputs for streaming jobs: constructor parameter -> (CLI option, reader).
_SIDE_INPUTS = {
    "movies": ("movie_detail_path", read_movie_detail),
    "store": ("store_path", read_store),
}

# Option value parsers, keyed by parameter type.
_PARSERS = {
    str: str,
    int: int,
    int | None: int,
    float: float,
    float | None: float,
    Receiver: pkgutil.resolve_name,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Master, memory and `spark.checkpoint.dir` come from Spark's configuration."""
    options = vars(build_parser().parse_args(argv))
    run = options.pop("run")
    command = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    run(create_session(options.get("job_name", command), spark_conf), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="matinee", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        command = _add_command(subparsers, name, job)
        command.set_defaults(run=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            default = name if parameter.name == "job_name" else parameter.default
            _add_option(
                command, parameter.name, get_type_hints(job)[parameter.name], default
            )

    stream_parsers = _add_command(subparsers, "stream", run_stream).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, spec in STREAMS.items():
        command = _add_command(stream_parsers, name, spec.job)
        command.set_defaults(run=run_stream, stream=spec)
        side_input_options = [
            option for option, _ in _get_side_inputs(spec.job).values()
        ]
        for option in spec.inputs:
            help_text = (
                _SOURCE_HELP if spec.reader is record_stream else "a landing folder"
            )
            command.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        for option in [*side_input_options, "output_path"]:
            _add_option(command, option)
        if spec.job is delivery.Consumer:
            _add_option(
                command, "receiver", Receiver, default="matinee.cli:print_records"
            )
        command.add_argument(
            "--every", help="keep running, with a batch this often: '1 minute'"
        )
        command.add_argument(
            "--files-per-batch", type=int, help="take at most so many files at once"
        )

    query_parsers = _add_command(subparsers, "query", run_query).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, query in all_queries().items():
        command = _add_command(query_parsers, name, query)
        command.set_defaults(run=run_query, query=query)
        command.add_argument(
            "--data-dir", required=True, help="folder of the archived tables"
        )
        command.add_argument(
            "--output-path", help="new Parquet folder; without it, rows are printed"
        )
        if "model_path" in inspect.signature(query).parameters:
            command.add_argument(
                "--model-path", help="where to keep the model and its quality figures"
            )
    return parser


def run_stream(
    spark: SparkSession,
    stream: StreamingJobSpec,
    output_path: str,
    every: str | None,
    files_per_batch: int | None,
    receiver: Receiver | None = None,
    **paths: str,
) -> None:
    """Run a streaming job on the available input, or indefinitely with --every. SIGTERM stops it gracefully."""
    job_kwargs = {
        name: read(spark, paths[option])
        for name, (option, read) in _get_side_inputs(stream.job).items()
    }
    if receiver is not None:
        job_kwargs["receiver"] = receiver
    job = stream.job(spark, output_path, **job_kwargs)
    sources = [
        stream.reader(spark, paths[option], files_per_batch) for option in stream.inputs
    ]
    source = union_feeds(*sources) if stream.inputs == _FEEDS else sources[0]
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: job.request_stop())
    try:
        job.run(source, every)
    finally:
        signal.signal(signal.SIGTERM, previous_handler)


def run_query(
    spark: SparkSession,
    query: Query,
    data_dir: str,
    output_path: str | None,
    **options: str | None,
) -> None:
    """Run a named query against a directory of archived tables."""
    result = query(spark, data_dir, **options)
    if output_path is None:
        result.show(truncate=80)
    else:
        result.write.parquet(output_path)


def print_records(batch: pa.RecordBatch) -> None:
    """Print each record to the executor's stdout. Used as the default receiver."""
    print(*batch.to_pylist(), sep="\n", flush=True)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _get_side_inputs(
    job_class: type[StreamJob],
) -> dict[str, tuple[str, Callable[..., DataFrame]]]:
    parameters = inspect.signature(job_class).parameters
    return {
        name: side_input
        for name, side_input in _SIDE_INPUTS.items()
        if name in parameters
    }


def _add_command(subparsers, name: str, target: Callable) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(target)
    return subparsers.add_parser(
        name, help=docstring.splitlines()[0].replace("%", "%%"), description=docstring
    )


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    kind: object = str,
    default: object = inspect.Parameter.empty,
) -> None:
    is_required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_PARSERS[kind],
        metavar="MODULE:FUNCTION" if kind == Receiver else None,
        **(
            {"required": True}
            if is_required
            else {"default": default, "help": "default: %(default)s"}
        ),
    )
