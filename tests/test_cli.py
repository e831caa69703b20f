"""End-to-end tests for the command-line interface."""

import shlex
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest

from postmill.cli import COMMANDS, main
from postmill.cli.analysis_jobs import TABLE_READERS
from postmill.cli.settings import read_connection
from postmill.schema import (
    APPENDED_POST_SCHEMA,
    CONSUMER_BATCH_SCHEMA,
    EVENT_SCHEMA,
    RAW_POST_SCHEMA,
    REQUEST_SCHEMA,
    STORED_POST_SCHEMA,
)
from postmill.streaming.append import STREAMED_POST
from tests.rows import arrow_table, at, body, event, post, request

STORED_ROW = post(unique_id="stored", follower_count=3, ts=at())
INPUTS = {
    "requests": ([request(1, body()), request(2, "{}")], REQUEST_SCHEMA),
    "source": (
        [post(), post(post_index=2, unique_id="b", title=None)],
        RAW_POST_SCHEMA,
    ),
    "mended": ([post(post_index=2, unique_id="b")], RAW_POST_SCHEMA),
    "events": (
        [event(1), event(1), event(2, at(hours=2), follower_count="2k")],
        EVENT_SCHEMA,
    ),
    "stored": ([STORED_ROW], STORED_POST_SCHEMA),
    "appended": ([STORED_ROW, STORED_ROW], APPENDED_POST_SCHEMA),
    "offsets": ([], CONSUMER_BATCH_SCHEMA),
}
CATCH_UP_ARGS = "--progress ~/progress --until-caught-up"
PUBLISH = "publish-source --source ~/source --topic ~/topic --batch all"
IMPORT_OBJECTS = "import-objects --objects ~/objects --landing ~/landing"
EXPIRE = "expire-landing --landing ~/landing --keep-days 0"
IMPORT_STORE = "import-store --rows ~/stored --store ~/store"
REALTIME = (
    "realtime-path --requests ~/requests --topic ~/topic --table ~/out --refused ~/refused "
    f"--quarantine ~/bad {CATCH_UP_ARGS}"
)


@pytest.fixture
def postmill(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ~ to the input directory and returns stdout tokens."""
    for name, (records, schema) in INPUTS.items():
        (tmp_path / name).mkdir()
        pq.write_table(arrow_table(records, schema), tmp_path / name / "part.parquet")
    (tmp_path / "objects").mkdir()
    (tmp_path / "objects/one.json").write_text(body())

    def run(command):
        main(shlex.split(command.replace("~", str(tmp_path))), spark)
        return capsys.readouterr().out.split()

    return run


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.name)
def test_each_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command.name, "--help"])
    assert exc_info.value.code == 0
    assert command.job.__doc__.split()[0] in capsys.readouterr().out


def test_batch_path_runs_as_separate_jobs(postmill):
    postmill(
        "publish-requests --requests ~/requests --topic ~/topic --quarantine ~/no --batch a"
    )
    postmill(f"land --topic ~/topic --landing ~/landing {CATCH_UP_ARGS}")
    daily_args = "--landing ~/landing --date 2024-01-11"
    postmill(
        f"daily-store {daily_args} --store ~/store --quarantine ~/bad --ledger ~/ledger"
    )
    postmill(f"daily-wide-rows {daily_args} --table ~/wide --quarantine ~/bad-wide")
    query = (
        "SELECT p.follower_count FROM p JOIN w USING (unique_id) WHERE p.category = :c"
    )
    view_args = "--view p store ~/store --view w wide-rows ~/wide"
    assert postmill(f"sql '{query}' {view_args} --parameter c travel") == [
        "follower_count",
        "1500",
    ]


def test_append_job_writes_to_jdbc_table(postmill, tmp_path, monkeypatch):
    column_types = ", ".join(
        f"{name} VARCHAR(99)"
        for name, dtype in STREAMED_POST.items()
        if dtype == "string"
    )
    monkeypatch.setenv("POSTS_DATABASE", uuid.uuid4().hex)
    (tmp_path / "connections.toml").write_text(f"""
        [posts]
        format = "jdbc"
        url = "jdbc:derby:memory:${{POSTS_DATABASE}};create=true"
        dbtable = "posts"
        createTableColumnTypes = "{column_types}"
        """)
    connection_args = "--connections ~/connections.toml"
    postmill(PUBLISH)
    postmill(
        f"append --topic ~/topic --table @posts --quarantine ~/bad {CATCH_UP_ARGS} {connection_args}"
    )
    output = postmill(
        f"sql 'SELECT follower_count FROM p' --view p plain @posts {connection_args}"
    )
    assert output == ["follower_count", "1500"]


def test_source_rows_and_requests_with_overlapping_ids_are_all_delivered(postmill):
    for batch in ("monday", "monday", "tuesday"):
        postmill(f"publish-source --source ~/source --topic ~/topic --batch {batch}")
    postmill(REALTIME)
    assert postmill("sql 'SELECT count(*) n FROM p' --view p plain ~/out") == ["n", "3"]


@pytest.mark.parametrize("kind", TABLE_READERS)
def test_each_table_kind_is_queryable_before_first_write(postmill, tmp_path, kind):
    (tmp_path / "new").mkdir()
    assert postmill(f"sql 'SELECT count(*) n FROM t' --view t {kind} ~/new") == [
        "n",
        "0",
    ]


def test_builtin_query_writes_full_result_and_refuses_to_overwrite(
    postmill, small_data
):
    command = f"query store_health --data {small_data} --output ~/result"
    postmill(command)
    assert postmill("sql 'SELECT count(*) n FROM r' --view r plain ~/result") == [
        "n",
        "20",
    ]
    with pytest.raises(Exception, match="already exists"):
        postmill(command)


def test_missing_input_path_raises_without_writing_output(postmill, tmp_path):
    with pytest.raises(FileNotFoundError, match="--landing"):
        postmill("load-store --landing ~/nowhere --store ~/store --quarantine ~/bad")
    assert not (tmp_path / "store").exists()


def test_missing_secret_or_connection_raises(postmill, tmp_path):
    config_path = tmp_path / "connections.toml"
    config_path.write_text('[posts]\nformat = "jdbc"\npassword = "${NOT_SET_ANYWHERE}"')
    with pytest.raises(KeyError, match="NOT_SET_ANYWHERE"):
        read_connection(str(config_path), "posts")
    with pytest.raises(ValueError, match="no connection named other"):
        read_connection(str(config_path), "other")
    with pytest.raises(ValueError, match="needs --connections"):
        postmill("sql 'SELECT 1' --view p plain @posts")


@dataclass(frozen=True)
class Case:
    """A command, its expected row count in ``view``, and the setup commands to run first."""

    command: str
    n_rows: int
    view: str = "plain ~/out"
    after: Sequence[str] = ()


FROM_LANDING = "--landing ~/landing --quarantine ~/bad"
FROM_TOPIC = "--topic ~/topic --quarantine ~/bad"
FROM_FEED = f"--events ~/events --output ~/out {CATCH_UP_ARGS}"
APPEND = f"append {FROM_TOPIC} --table ~/posts --monitor ~/monitor {CATCH_UP_ARGS}"
TRAIN = "train tags --store ~/store --models ~/models"
ALWAYS_RUN = [
    Case(
        f"load-store {FROM_LANDING} --store ~/out",
        1,
        "store ~/out",
        after=[IMPORT_OBJECTS, EXPIRE],
    ),
    Case(
        "purge --source ~/source --store ~/store --output ~/out",
        0,
        "store ~/store",
        [IMPORT_STORE],
    ),
    Case(
        f"append-existing {FROM_TOPIC} --table ~/appended {CATCH_UP_ARGS}",
        3,
        "plain ~/appended",
        after=[PUBLISH],
    ),
    Case(f"filter-resends {FROM_FEED}", 2, "filter-resends ~/out"),
]
CASES = [
    Case(f"{PUBLISH} --sample 0", 0, "plain ~/topic"),
    Case(f"validate {FROM_TOPIC} --verdicts ~/out --batch a", 2, after=[PUBLISH]),
    Case(f"load-wide-rows {FROM_LANDING} --table ~/out", 1, after=[IMPORT_OBJECTS]),
    Case(
        "archive --landing ~/landing --output ~/out",
        1,
        "plain ~/out/manifest",
        after=[IMPORT_OBJECTS],
    ),
    Case(
        "batch-path --requests ~/requests --output ~/out --batch a",
        1,
        "store ~/out/store",
    ),
    Case("create-table listed --source ~/source --output ~/out --quarantine ~/bad", 1),
    Case(
        "load-log --events ~/events --output ~/out --reload-day 2024-01-10",
        2,
        "log ~/out",
    ),
    Case(
        "compact-store --store ~/store --events ~/events",
        2,
        "store ~/store",
        after=[IMPORT_STORE],
    ),
    Case(
        "resume --topic ~/topic --offsets ~/offsets --output ~",
        2,
        "plain ~/messages",
        [PUBLISH],
    ),
    Case(
        "repair-appended --table ~/appended --source ~/source --output ~",
        1,
        "plain ~/posts",
    ),
    Case(
        "redrive --quarantine ~/bad --source ~/mended --table ~/out",
        1,
        after=[PUBLISH, APPEND],
    ),
    Case(APPEND, 1, "monitor ~/monitor", after=[PUBLISH]),
    Case(REALTIME, 1),
    Case(
        f"upsert {FROM_TOPIC} --store ~/out {CATCH_UP_ARGS}",
        1,
        "store ~/out",
        after=[PUBLISH],
    ),
    Case(
        f"fanout --topic ~/topic --output ~ --check {CATCH_UP_ARGS}",
        1,
        "plain ~/posts",
        [PUBLISH],
    ),
    Case(
        f"clean-landed {FROM_LANDING} --table ~/out {CATCH_UP_ARGS}",
        1,
        after=[IMPORT_OBJECTS],
    ),
    Case(f"dedupe --events ~/events --table ~/out {CATCH_UP_ARGS}", 2),
    Case(f"enrich {FROM_FEED} --store ~/store", 3, after=[IMPORT_STORE]),
    Case(f"hourly-counts {FROM_FEED}", 2, "hourly-counts ~/out"),
    Case(f"sliding-tags {FROM_FEED}", 8, "sliding-tags ~/out"),
    Case(f"sessions {FROM_FEED}", 2, "sessions ~/out"),
    Case(f"follower-changes {FROM_FEED}", 1, "follower-changes ~/out"),
    Case(
        f"landing-delays --topic ~/topic --landing ~/landing --output ~/out {CATCH_UP_ARGS}",
        2,
        "landing-delays ~/out",
        after=[PUBLISH],
    ),
    Case(
        "predict tags --store ~/store --models ~/models --output ~/out",
        2,
        after=[IMPORT_STORE, TRAIN],
    ),
]


@pytest.mark.parametrize(
    "case",
    [
        *ALWAYS_RUN,
        *(pytest.param(case, marks=pytest.mark.exhaustive) for case in CASES),
    ],
    ids=lambda case: case.command.split()[0],
)
def test_each_job_writes_expected_row_count(postmill, case):
    for command in (*case.after, case.command):
        postmill(command)
    output = postmill(f"sql 'SELECT count(*) n FROM r' --view r {case.view}")
    assert output == ["n", str(case.n_rows)]
