"""Command-line interface: ``dayweave <job> --data <folder> --out <folder> [options]``.

Job options are derived from its keyword-only parameters. The exit code is 0 on success, 1 if the job or
one of its checks failed, and 2 if the data store does not exist.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Any, get_args

from pyspark.sql import SparkSession

from dayweave.jobs import Job, all_jobs
from dayweave.session import build_session
from dayweave.sources.files import SharedPath
from dayweave.sources.topic import FolderTopic, KafkaTopic, Topic
from dayweave.streaming.runner import Pace

log = logging.getLogger(__name__)

SUCCESS, CHECKS_FAILED, NO_DATA_STORE = 0, 1, 2

# Maps each validation job to the SQL predicate that selects failed checks from its result.
_FAILURE_PREDICATES = {
    "model_test_run": "NOT passed",
    "validate_staging_suites": "overall = 'FAIL'",
    "expectation_rule_results": "NOT passed",
}


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dayweave").setLevel(logging.INFO)
    return run(build_session(f"dayweave {args.job}"), args)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the selected job and return the exit code."""
    if not SharedPath(spark, args.data).exists():
        log.error("There is no data store at %s", args.data)
        return NO_DATA_STORE
    result = all_jobs()[args.job](spark, args.data, args.out, **build_job_kwargs(args))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)
    failure_predicate = _FAILURE_PREDICATES.get(args.job)
    return (
        CHECKS_FAILED
        if failure_predicate and not result.filter(failure_predicate).isEmpty()
        else SUCCESS
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dayweave", description="Run one of the jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the input tables"
        )
        subparser.add_argument(
            "--out",
            metavar="FOLDER",
            help="the stored tables; scratch space by default",
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result there as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=25,
            metavar="ROWS",
            help="how many rows to print",
        )
        for parameter in _get_keyword_parameters(job):
            _add_option(subparser, parameter)
    return parser


def _get_keyword_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "pace":
        parser.add_argument(
            "--every",
            type=int,
            metavar="SECONDS",
            help="keep running, with a batch this often",
        )
        parser.add_argument(
            "--batch-limit",
            type=int,
            help="the most files, or Kafka messages, in a batch",
        )
    elif parameter.name == "topic":
        topic_group = parser.add_mutually_exclusive_group()
        topic_group.add_argument(
            "--kafka", nargs=2, metavar=("BROKER", "TOPIC"), help="a topic on a broker"
        )
        topic_group.add_argument(
            "--topic-dir", metavar="FOLDER", help="a folder in place of a topic"
        )
    else:
        value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        now = datetime.now(UTC).replace(tzinfo=None)
        default = {"run_time": now, "as_of": now.date()}.get(
            parameter.name, parameter.default
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type={datetime: _parse_utc_datetime, date: date.fromisoformat}.get(
                value_type, value_type
            ),
            default=default,
            help="default: %(default)s",
        )


def _parse_utc_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def build_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments from the parsed CLI arguments."""

    def resolve_argument(name: str) -> Any:
        if name == "pace":
            return Pace(args.every, args.batch_limit)
        return _build_topic(args) if name == "topic" else getattr(args, name)

    return {
        parameter.name: resolve_argument(parameter.name)
        for parameter in _get_keyword_parameters(all_jobs()[args.job])
    }


def _build_topic(args: argparse.Namespace) -> Topic | None:
    if args.kafka:
        return KafkaTopic(*args.kafka)
    return FolderTopic(args.topic_dir) if args.topic_dir else None
