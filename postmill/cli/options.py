"""Helpers for declaring subcommands, and the command-line options shared between jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from postmill.cli.settings import Settings

Job = Callable[[Settings], None]


@dataclass(frozen=True)
class Option:
    """The arguments of one ``add_argument`` call."""

    flag: str
    settings: Mapping[str, Any]
    must_exist: bool = False


@dataclass(frozen=True)
class Command:
    """A job with its subcommand name and options."""

    name: str
    options: Sequence[Option]
    job: Job

    def run(self, settings: Settings) -> None:
        """Check that the job's required inputs exist, then run it."""
        for opt in self.options:
            if opt.must_exist:
                settings.require(opt.flag.removeprefix("--"))
        self.job(settings)


class CommandRegistry(list[Command]):
    """The subcommands registered by one module."""

    def add(self, name: str, *options: Option) -> Callable[[Job], Job]:
        """Register the decorated job as a subcommand. Its docstring becomes the help text."""

        def register(job: Job) -> Job:
            self.append(Command(name, options, job))
            return job

        return register


def option(flag: str, help: str, **kwargs: Any) -> Option:
    """Define an option. ``kwargs`` are passed to argparse's ``add_argument``."""
    return Option(flag, {"help": help, **kwargs})


def folder(flag: str, help: str, required: bool = True) -> Option:
    """Define an option that takes a path."""
    return option(flag, help, metavar="FOLDER", required=required)


def location_option(flag: str, help: str, required: bool = True) -> Option:
    """Define an option that takes a path or a connection name."""
    return option(flag, help, metavar="LOCATION", required=required)


def require_existing(input_option: Option) -> Option:
    """Return a copy of the option that requires its folder to exist.

    A table that was never written reads as empty, which would hide a typo in the path.
    """
    return replace(input_option, must_exist=True)


TOPIC_OPTION = location_option(
    "--topic", "the topic: a Kafka connection, or a folder that stands in for one"
)
SOURCE_OPTIONS = (
    location_option("--source", "the source table of raw posts"),
    option(
        "--index-column", "the source's name for the post index", default="post_index"
    ),
    option(
        "--readers", "how many connections read a database at once", type=int, default=8
    ),
)
LANDING_OPTION = folder("--landing", "the landing folder")
STORE_OPTION = folder("--store", "the keyed table")
UPSERT_TARGET_OPTION = location_option(
    "--store", "the keyed table: a folder, or a Cassandra connection"
)
APPEND_TARGET_OPTION = location_option(
    "--table", "the table to append to: a folder, or a JDBC connection"
)
QUARANTINE_OPTION = folder(
    "--quarantine", "where rejected records are kept with their reasons"
)
OUTPUT_OPTION = folder("--output", "where the job keeps its tables")
BATCH_OPTION = option(
    "--batch", "a name for this input; a retry must use the same", required=True
)
