"""Tests for the CLI, run in-process and as a subprocess."""

import json
import re
import signal
import subprocess
import sys
import time
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import moodwire
from moodwire import queries
from moodwire.cli import build_parser, run_command
from moodwire.stores.batches import load_table
from moodwire.stores.warehouse import PrimaryKeyError, Warehouse
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import write_tables


@contextmanager
def command(*arguments):
    argv = [
        sys.executable,
        "-m",
        "moodwire",
        *arguments,
        "--conf",
        "spark.ui.enabled=false",
    ]
    with subprocess.Popen(argv, cwd=Path(moodwire.__file__).parents[1]) as process:
        try:
            yield process
        finally:
            process.kill()


def run_cli_in_process(spark, *arguments):
    run_command(spark, build_parser().parse_args(arguments))


def test_parser_sets_service_defaults_and_lists_all_jobs():
    parser = build_parser()
    for name, seconds in {"live": 20, "collect": 20, "dashboard": 5}.items():
        arguments = parser.parse_args([name, "--data", "tables"])
        assert (arguments.every, arguments.clock) == (seconds, None)
    assert all(name in parser.format_help() for name in queries.__all__)


def test_every_job_is_documented():
    docs_path = Path(moodwire.__file__).parents[1] / "docs" / "jobs.md"
    documented_jobs = re.findall(
        r"(?m)^\| `(\w+)` \|", docs_path.read_text(encoding="utf-8")
    )
    assert sorted(documented_jobs) == sorted(queries.__all__)


@pytest.mark.slow
def test_adhoc_sql_writes_parquet_output(given, home):
    sql = "SELECT count(*) AS writes FROM comment_log"
    with command(
        "adhoc_sql", "--data", given.path, "--sql", sql, "--output", home
    ) as process:
        assert process.wait(120) == 0
    write_count = len(given.table("master_log")["seq"].unique())
    assert pq.read_table(home).to_pylist() == [{"writes": write_count}]


def test_insert_rejects_batch_with_existing_primary_keys(spark, tmp_path, home):
    rows = [{"seq": 1, "id": "007"}, {"seq": 2, "id": ""}]
    data = write_tables(tmp_path / "data", {"raw_comments": rows})
    run_cli_in_process(spark, "insert", "--data", data.path, "--home", home)
    data.add_file("raw_comments", [{"seq": 3, "id": "7"}])
    with pytest.raises(PrimaryKeyError):
        run_cli_in_process(spark, "insert", "--data", data.path, "--home", home)
    assert {
        row["id"] for row in collect_rows(Warehouse(spark, home).processed.read())
    } == {"007", ""}


def test_archive_appends_only_new_rows(spark, tmp_path, home):
    data = write_tables(tmp_path / "data", {})
    for seq in range(2):
        data.add_file("raw_comments", [{"seq": seq, "id": "7"}])
        run_cli_in_process(spark, "archive", "--data", data.path, "--home", home)
    assert_same_rows(load_table(spark, f"{home}/archive"), data.rows("raw_comments"))


@pytest.mark.slow
def test_live_processes_new_pages_and_stops_on_sigterm(tmp_path, home):
    data = write_tables(
        tmp_path / "data", {"master_log": [{"seq": 1, "id": "1", "topic": "old"}]}
    )
    html = (
        '<ol class="breadcrumb"><li></li><li>new</li></ol><ul class="comment-list">'
        '<li class="comment" id="comment-1"><div class="comment-text">'
    )

    def wait_for_topics(expected):
        deadline, actual = time.monotonic() + 120, None
        while actual != expected:
            assert process.poll() is None and time.monotonic() < deadline, actual
            time.sleep(0.2)
            if marker := max(Path(home).glob("dashboard/*/_SUCCESS"), default=None):
                document = json.loads(next(marker.parent.glob("part-*")).read_bytes())
                actual = [entry["topic"] for entry in document["trending"]]

    with command(
        "live", "--data", data.path, "--home", home, "--every", "1"
    ) as process:
        wait_for_topics(["old"])
        data.add_file(
            "feed_polls", [{"poll_id": 1, "feed_xml": "<item><link>a</link></item>"}]
        )
        data.add_file(
            "article_pages", [{"fetch_id": 1, "poll_id": 1, "url": "a", "html": html}]
        )
        wait_for_topics(["new"])
        process.send_signal(signal.SIGTERM)
        assert process.wait(60) == 128 + signal.SIGINT
