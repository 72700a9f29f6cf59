"""Command-line interface: ``python -m pacegrid JOB SOURCE [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from pacegrid.jobs import JOBS
from pacegrid.plans.geography import BOUNDARY_PROPERTIES_SCHEMA
from pacegrid.plans.survey import read_survey_csv
from pacegrid.session import build_session
from pacegrid.sources import kafka
from pacegrid.sources.database import Database
from pacegrid.sources.geojson import read_features
from pacegrid.sources.register import read_delivery
from pacegrid.sources.tables import Tables
from pacegrid.streaming.messages import TOPICS
from pacegrid.streaming.runner import StreamConfig

# argparse settings for parameters whose type cannot be inferred from their default value.
_OPTIONS = {
    "output": {"help": "folder for the job's tables, reports and progress"},
    "between": {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")},
    "regions": {"nargs": "+"},
    "activity_type": {"help": "read only documents of this type"},
    "database": {"type": Database, "metavar": "JDBC_URL"},
    "delivery": {"help": "folder of <kind>/<number>.json files"},
    "kafka_servers": {"help": "also send the messages to these brokers"},
}

# Options that load an input table from a raw source: (table name, reader, help text).
_RAW_INPUTS = {
    "survey_csv": (
        "survey_rows",
        read_survey_csv,
        "CSV export of the sport-habits survey",
    ),
    "register_folder": (
        "register_files",
        read_delivery,
        "folder of <kind>/<number>.json files",
    ),
    "boundary_files": (
        "boundaries",
        lambda spark, path: read_features(spark, path, BOUNDARY_PROPERTIES_SCHEMA),
        "GeoJSON feature collections",
    ),
    "subscribe": (
        "topic_records",
        lambda spark, servers: kafka.read_kafka_stream(
            spark, servers, [topic.name for topic in TOPICS]
        ),
        "Kafka brokers to consume both topics from",
    ),
}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``source``."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = _to_cli_flag(parameter.name)
    default = parameter.default
    if parameter.name in _OPTIONS:
        parser.add_argument(flag, default=default, **_OPTIONS[parameter.name])
    elif isinstance(default, StreamConfig):
        parser.add_argument(
            "--batches", type=int, default=default.batches, help="files allowing"
        )
        parser.add_argument(
            "--max-bytes", type=int, default=default.max_bytes, help="per batch"
        )
        parser.add_argument(
            "--stop-after", type=int, default=default.stop_after, metavar="BATCHES"
        )
        parser.add_argument(
            "--every", default=default.every, help="stay on, such as '5 minutes'"
        )
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", type=type(default[0]), default=default)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per job parameter."""
    parser = argparse.ArgumentParser(prog="pacegrid")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "source", help="folder of the input tables, as <name>.parquet"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet table"
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        raw_group = subparser.add_argument_group(
            "raw inputs, in place of a table of the source folder"
        )
        for option, (_, _, help_text) in _RAW_INPUTS.items():
            raw_group.add_argument(_to_cli_flag(option), help=help_text)
    return parser


def _build_input_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    overrides = {
        table_name: reader(spark, location)
        for option, (table_name, reader, _) in _RAW_INPUTS.items()
        if (location := getattr(args, option))
    }
    return Tables(spark, args.source, **overrides)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either preview its result or save it as Parquet."""
    args = build_parser().parse_args(argv)
    if "batches" in args:
        args.pace = StreamConfig(
            args.batches, args.stop_after, args.every, args.max_bytes
        )
    logging.basicConfig()
    logging.getLogger("pacegrid").setLevel(logging.INFO)

    job = JOBS[args.job]
    spark = SparkSession.getActiveSession() or build_session()
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    result_df = job(spark, _build_input_tables(spark, args), **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)
