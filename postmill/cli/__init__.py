"""Spark jobs that ingest, clean, store and analyse social-media posts.

A LOCATION is a folder, or @name for an entry of the --connections file. A FOLDER is a path on any
file system that Spark can reach.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from postmill.cli import analysis_jobs, batch_jobs, stream_jobs
from postmill.cli.settings import Settings
from postmill.session import build_session

COMMANDS = [*batch_jobs.COMMANDS, *stream_jobs.COMMANDS, *analysis_jobs.COMMANDS]


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="postmill", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for command in COMMANDS:
        help_text = command.job.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        for option in command.options:
            subparser.add_argument(option.flag, **option.settings)
        subparser.add_argument(
            "--connections", metavar="FILE", help="TOML file of named connections"
        )
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. Exceptions propagate so that a scheduler sees a non-zero exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("postmill").setLevel(logging.INFO)
    spark = spark or build_session(f"postmill {args.command.name}")
    args.command.run(Settings(spark, args))
