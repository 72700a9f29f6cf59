"""Command-line interface: ``python -m pacegrid.llm JOB SOURCE [--save TABLE]``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pacegrid.llm import jobs
from pacegrid.session import build_session
from pacegrid.storage import releasing_steps

COMMANDS = (
    jobs.simhash_groups,
    jobs.token_digests,
    jobs.deduplicated_lines,
    jobs.personal_data,
    jobs.toxicity_scores,
    jobs.page_texts,
    jobs.source_mix,
    jobs.embedding_groups,
    jobs.embedding_neighbours,
    jobs.chat_texts,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="pacegrid.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "source", help="folder of the input tables, as <name>.parquet"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet table"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then show the first rows of the result or save it as Parquet."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with releasing_steps(spark):
        result_df = args.job(spark, args.source)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(truncate=40)
