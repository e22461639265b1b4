"""Command-line interface for running named jobs and the collector and dashboard services."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from moodwire import queries
from moodwire.plans.loads import compact_stores, insert_processed
from moodwire.plans.relational import insert_relational
from moodwire.session import build_session
from moodwire.streaming.archive import archive_comments
from moodwire.streaming.ingest import COLLECT_INTERVAL_SECONDS
from moodwire.streaming.mirror import mirror_processed
from moodwire.streaming.tallies import REFRESH_SECONDS

log = logging.getLogger(__name__)

# Long-running commands, mapped to (job, polling interval in seconds).
_SERVICES = {
    "live": (queries.live_application, COLLECT_INTERVAL_SECONDS),
    "collect": (queries.collect_and_store, COLLECT_INTERVAL_SECONDS),
    "dashboard": (queries.stream_dashboard, REFRESH_SECONDS),
}

# Commands that modify stored tables and return no result.
_MAINTENANCE_JOBS = {
    "archive": archive_comments,
    "compact": compact_stores,
    "insert": insert_processed,
    "insert_relational": insert_relational,
    "mirror": mirror_processed,
}

_OPTION_HELP = {
    "data_dir": "folder of the input tables, or a home whose live stores to read",
    "home": "folder for the job's tables and progress; reuse it to resume",
    "model": "deployed, network, another data folder, or a folder that a training job has saved",
    "candidate": "the model that might replace it, named in the same way",
    "vocabulary": "folder that fit_vocabulary has saved (default: the table tokenizer_words)",
    "clock": "ISO time to stamp on stored rows (default: now)",
    "every": "keep running and look for input every so many seconds",
    "sql": "query over the views comments and comment_log",
    "servers": "Kafka bootstrap servers (default: use saved messages and no broker)",
    "url": "JDBC URL of the database (default: the setting spark.moodwire.jdbcUrl)",
    "connections": "most connections to the database at a time",
    "prefix": "what the names of the broker's topics start with, spelled exactly",
    "as_of": "ISO time at which the 24 hours end (default: the newest comment)",
    "topic": "the topic, spelled exactly",
    "size": "number of words to keep",
    "stop_after": "number of the batch, from 0, after which the first run stops",
}


def _job_options(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter. Parameters without a default are required."""
    for param in _job_options(job):
        param_type = next(iter(get_args(param.annotation)), param.annotation)
        subparser.add_argument(
            "--" + param.name.removesuffix("_dir").replace("_", "-"),
            dest=param.name,
            type=datetime.fromisoformat if param_type is datetime else param_type,
            required=param.default is param.empty,
            default=param.default,
            help=_OPTION_HELP.get(param.name),
        )
    if inspect.signature(job).return_annotation is DataFrame:
        subparser.add_argument(
            "--output", help="new folder to write the result to as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=30, help="rows to show without --output"
        )
    subparser.add_argument("--master", help="Spark master URL")
    subparser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="Spark setting, KEY=VALUE",
    )


def make_command_adder(parser: argparse.ArgumentParser) -> Callable[..., None]:
    """Return a function that registers a job as a subcommand, with its parameters as options."""
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, summary: str = "", **defaults: object
    ) -> None:
        summary = summary or inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=summary.splitlines()[0], description=summary
        )
        _add_options(subparser, job)
        subparser.set_defaults(job=job, clock=None, **defaults)

    return add_command


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per service and job."""
    parser = argparse.ArgumentParser(prog="moodwire", description=__doc__)
    add_command = make_command_adder(parser)
    for name, (job, seconds) in _SERVICES.items():
        summary = f"Run {job.__name__} until stopped, looking for input every {seconds} seconds."
        add_command(name, job, summary, every=seconds)
    for name, job in _MAINTENANCE_JOBS.items():
        add_command(name, job)
    for name in queries.__all__:
        add_command(name, getattr(queries, name))
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the parsed command, and write or show its result if it has one."""
    param_names = [param.name for param in _job_options(args.job)]
    result = args.job(spark, **{name: getattr(args, name) for name in param_names})
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one command, shutting down streams gracefully on SIGINT or SIGTERM."""
    args = (parser or build_parser()).parse_args(argv)
    handler = logging.StreamHandler()
    handler.setFormatter(
        logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s")
    )
    handler.addFilter(logging.Filter("moodwire"))
    logging.basicConfig(handlers=[handler])
    # Don't set this on the root logger: Py4J would log from terminating threads, which prints
    # errors at exit.
    logging.getLogger("moodwire").setLevel(logging.INFO)

    spark = build_session(args.master, dict(args.conf))
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, signal.default_int_handler)
    try:
        run_command(spark, args)
    except KeyboardInterrupt:
        log.info("stopped; start again with the same --home to resume")
        raise SystemExit(128 + signal.SIGINT) from None
