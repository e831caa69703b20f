"""Subcommands for ad hoc SQL, predefined queries, and model training and prediction."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from postmill.cli.options import (
    STORE_OPTION,
    CommandRegistry,
    require_existing,
    folder,
    location_option,
    option,
)
from postmill.cli.settings import Settings
from postmill.folders import Folder
from postmill.models import category, downloads, followers, tag_suggestions, themes
from postmill.models.workflow import train_and_predict
from postmill.plans.adhoc import preview, run_sql
from postmill.plans.daily import Ledger
from postmill.plans.event_log import EventLog
from postmill.plans.post_store import post_store
from postmill.plans.wide_rows import daily_wide_row_table
from postmill.queries.registry import QUERIES
from postmill.streaming.follower_changes import FollowerChanges
from postmill.streaming.hourly_counts import hourly_counts_table
from postmill.streaming.landing_delay import LandingDelays
from postmill.streaming.progress import ProgressLog
from postmill.streaming.resends import ResendFilter
from postmill.streaming.sessions import PostSessions
from postmill.streaming.sliding_tags import SlidingTags

COMMANDS = CommandRegistry()

# Readers that return the current rows of outputs whose folders also contain superseded rows.
TABLE_READERS: dict[str, Callable[[Folder], DataFrame]] = {
    "store": lambda root: post_store(root).read(),
    "wide-rows": lambda root: daily_wide_row_table(root).read(),
    "ledger": lambda root: Ledger(root).read(),
    "log": lambda root: EventLog(root).table.read(),
    "monitor": lambda root: ProgressLog(root).report(),
    "filter-resends": lambda root: ResendFilter(root).read(),
    "hourly-counts": lambda root: hourly_counts_table(root).read(),
    "sliding-tags": lambda root: SlidingTags(root).top(),
    "sessions": lambda root: PostSessions(root).read(),
    "follower-changes": lambda root: FollowerChanges(root).read(),
    "landing-delays": lambda root: LandingDelays(root).read(),
}

_SUPERVISED_MODELS = {
    "category": category,
    "followers": followers,
    "downloads": downloads,
    "tags": tag_suggestions,
}
_MODELS = _SUPERVISED_MODELS | {"themes": themes}
_MODEL_OPTIONS = (
    option("model", "what to learn", choices=_MODELS),
    require_existing(STORE_OPTION),
    folder("--models", "where this model, its predictions and its quality are kept"),
)
_RESULT_OPTIONS = (
    location_option(
        "--output", "write the whole result here instead of showing it", required=False
    ),
    option("--rows", "how many rows to show", type=int, default=20),
)


@COMMANDS.add(
    "sql",
    option("text", "a Spark SQL statement; :name stands for a parameter"),
    option(
        "--view",
        f"name a table for the statement; KIND is plain, or one of {', '.join(TABLE_READERS)}",
        nargs=3,
        metavar=("NAME", "KIND", "LOCATION"),
        action="append",
        default=[],
    ),
    option(
        "--parameter",
        "bind a parameter; the value is read as JSON if it can be, else as text",
        nargs=2,
        metavar=("NAME", "VALUE"),
        action="append",
        default=[],
    ),
    *_RESULT_OPTIONS,
)
def sql(given: Settings) -> None:
    """Run ad hoc SQL on any of the tables."""
    views = {
        name: _read_view(given, kind, location)
        for name, kind, location in given.args.view
    }
    parameters = {name: _parse_parameter(value) for name, value in given.args.parameter}
    _deliver(run_sql(given.spark, given.args.text, views, parameters), given)


@COMMANDS.add(
    "query",
    option("name", f"one of {', '.join(QUERIES)}", choices=QUERIES, metavar="NAME"),
    folder("--data", "a folder with the tables as <table>.parquet"),
    *_RESULT_OPTIONS,
)
def query(given: Settings) -> None:
    """Run a predefined report, audit or backfill on a data folder."""
    _deliver(QUERIES[given.args.name](given.spark, given.args.data), given)


@COMMANDS.add("train", *_MODEL_OPTIONS)
def train(given: Settings) -> None:
    """Train a model on the keyed table, save it and report its evaluation metrics."""
    posts = post_store(given.folder("store")).read()
    models_folder = given.folder("models")
    if given.args.model in _SUPERVISED_MODELS:
        train_and_predict(_SUPERVISED_MODELS[given.args.model], posts, models_folder)
    else:
        themes.discover_themes(posts, models_folder)


@COMMANDS.add("predict", *_MODEL_OPTIONS, *_RESULT_OPTIONS)
def predict(given: Settings) -> None:
    """Apply the latest saved model to every post in the keyed table."""
    posts = post_store(given.folder("store")).read()
    model_folder = given.folder("models") / "model"
    if not model_folder.last_generation():
        raise FileNotFoundError(f"no model has been saved in {model_folder.path}")
    _deliver(_MODELS[given.args.model].predict(posts, model_folder), given)


def _read_view(given: Settings, kind: str, location: str) -> DataFrame:
    if kind == "plain":
        return given.connector_at(location).read_as_stored(given.spark)
    if kind not in TABLE_READERS:
        raise ValueError(
            f"{kind} is not a kind of table; use plain, {', '.join(TABLE_READERS)}"
        )
    table_folder = Folder(given.spark, location)
    if not table_folder.exists():
        raise FileNotFoundError(location)
    return TABLE_READERS[kind](table_folder)


def _parse_parameter(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _deliver(result: DataFrame, given: Settings) -> None:
    if given.args.output:
        given.connector("output").write(result, "errorifexists")
    else:
        print(preview(result, given.args.rows).to_string(index=False))
