"""Verify that streaming results match batch results across micro-batch splits and restarts."""

import json
import time
from collections import Counter
from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest

from moodwire import queries
from moodwire.settings import FIXED_CLOCK
from moodwire.sources.tables import stream_table
from moodwire.specs import load_spec_sql
from moodwire.stores.batches import BatchTable, load_table
from moodwire.stores.warehouse import Warehouse
from moodwire.streaming.fetch_watch import FetchMonitor
from moodwire.streaming.trending import SlidingRanking
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import write_tables
from tests.support.odd_data import START_TIME, make_edge_case_tables


def stamped(comment):
    score = comment["score"]
    created_at = comment["created_at"]
    return brute.select_columns([comment], *brute.COMMENT_COLUMNS)[0] | {
        "score": None if score is None else float(score),
        "created_at": created_at
        and created_at.replace(microsecond=created_at.microsecond // 1000 * 1000),
        "stored_at": FIXED_CLOCK,
    }


def expected_processed_rows(data):
    rows_by_id = {row["id"]: row for row in data.rows("processed_comments")}
    rows_by_id |= {
        key: stamped(row) for key, row in brute.latest_messages(data).items()
    }
    return [row for key, row in rows_by_id.items() if key is not None]


def expected_live_dashboard(data):
    collected_by_id = {row["id"]: row for row in brute.collected_master(data)}
    return brute.dashboard_entries(
        (brute.merged_snapshot(data) | collected_by_id).values()
    )


def expected_collected_versions(data):
    labeller = brute.build_labeller(data)
    versions = []
    observations = sorted(
        brute.extract_observations(data),
        key=itemgetter("id", "fetch_id", "item_no", "comment_no"),
    )
    for key, writes in groupby(observations, itemgetter("id")):
        runs = groupby(writes, itemgetter("comment_text", "topic", "score"))
        for version_no, ((text, topic, score), (*run,)) in enumerate(runs, start=1):
            versions.append(
                {"id": key, "version_no": version_no, "writes": len(run)}
                | {
                    "from_fetch_id": run[0]["fetch_id"],
                    "last_seen": run[-1]["created_at"],
                }
                | {
                    "user_comment": text,
                    "topic": topic,
                    "score": score,
                    "sentiment": labeller(text),
                }
            )
    return versions


def expected_labelled_messages(data):
    latest = brute.latest_messages(data, "news.")
    return brute.label_comments(
        data, [row for key, row in latest.items() if key is not None]
    )


def expected_topic_results(data):
    comments = expected_labelled_messages(data)
    summaries = []
    for topic in {row["topic"] for row in comments}:
        topic_comments = [row for row in comments if row["topic"] == topic]
        scores = [row["score"] for row in topic_comments if row["score"] is not None]
        timestamps = [row["created_at"] for row in topic_comments if row["created_at"]]
        label_counts = Counter(row["sentiment"] for row in topic_comments)
        summaries.append(
            {"topic": topic, "comment_count": len(topic_comments)}
            | {"avg_score": sum(scores) / len(scores) if scores else None}
            | {
                "earliest_comment": min(timestamps, default=None),
                "latest_comment": max(timestamps, default=None),
            }
            | {f"{label}_count": label_counts[label] for label in brute.LABELS}
        )
    return summaries


def test_collector_writes_processed_table_and_per_article_counts(spark, odd, home):
    master_rows = collect_rows(queries.collect_and_store(spark, odd.path, home))
    assert_same_rows(Warehouse(spark, home).processed.read(), map(stamped, master_rows))
    saved_counts = Counter()
    for row in collect_rows(load_table(spark, f"{home}/saved_counts")):
        saved_counts[row["article_url"]] += row["comments"]
    assert saved_counts == Counter(
        row["article_url"] for row in brute.extract_observations(odd)
    )


@pytest.fixture
def kill_after_each_write(monkeypatch):
    """Inject a failure after each write in a stream's second micro-batch, one per run."""

    def inject_failures() -> list[str]:
        original_write = BatchTable._write
        failed_paths = []

        def write_then_fail(table, df, folder):
            original_write(table, df, folder)
            if folder.batch.number == 1:
                failed_paths.append(table.path)
                raise RuntimeError("killed by the test")

        monkeypatch.setattr(BatchTable, "_write", write_then_fail)
        return failed_paths

    return inject_failures


@pytest.mark.parametrize("stop_after", [0, 2])
def test_stream_resume_archives_rows_exactly_once(
    spark, odd, home, as_if_huge, stop_after
):
    for _ in range(2):
        archive_df = queries.stream_resume(spark, odd.path, home, stop_after=stop_after)
        assert_same_rows(archive_df, odd.rows("raw_comments"))
    assert len(list(Path(home, "archive").iterdir())) == 3
    assert {folder.name for folder in Path(home).iterdir()} == {"archive", "progress"}


@pytest.mark.slow
@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_comment_changes", "raw_comments"),
        ("stream_conversations", "raw_comments"),
        ("stream_negative_alerts", "master_log"),
        ("stream_resume", "raw_comments"),
    ],
)
def test_restarted_job_processes_new_and_late_arriving_rows(
    spark, tmp_path, home, name, table
):
    rows = make_edge_case_tables(seed=2)[table]
    late_rows, on_time_rows = rows[::2], rows[1::2]
    data = write_tables(tmp_path / "data", {})
    older_rows, newer_rows = (
        [row for row in on_time_rows if (row["seq"] < 9000) == is_old]
        for is_old in (True, False)
    )
    for batch in (older_rows, newer_rows, late_rows):
        data.add_file(table, batch)
        assert_same_rows(
            getattr(queries, name)(spark, data.path, home),
            data.sql(load_spec_sql(name)),
        )


def test_late_arriving_first_write_retracts_alert(spark, tmp_path, home):
    log_rows = [
        {"seq": 10 + i, "id": str(i), "article_url": "a", "sentiment": "negative"}
        for i in range(5)
    ]
    data = write_tables(tmp_path / "data", {"master_log": log_rows})
    assert queries.stream_negative_alerts(spark, data.path, home).collect() == [
        ("a", 14, None, 5, 5)
    ]
    data.add_file("master_log", [{"seq": 1, "id": "4"}])
    assert queries.stream_negative_alerts(spark, data.path, home).isEmpty()


def test_feed_page_join_matches_late_arriving_pages(spark, tmp_path, home):
    feed = "<rss><item><link>a</link></item><item><link>b</link></item></rss>"
    poll_times = [START_TIME + timedelta(days=day) for day in range(3)]
    polls = [
        {"poll_id": i, "polled_at": ts, "feed_xml": feed}
        for i, ts in enumerate(poll_times)
    ]
    data = write_tables(tmp_path / "data", {"feed_polls": polls})
    for i, (poll_id, url) in enumerate([(2, "a"), (2, "b"), (0, "a")]):
        page = {
            "poll_id": poll_id,
            "url": url,
            "fetched_at": poll_times[poll_id],
            "http_status": 200,
        }
        data.add_file("article_pages", [page | {"fetch_id": 9 - i}])
        assert_same_rows(
            queries.stream_feed_page_join(spark, data.path, home),
            brute.fetch_outcomes(data),
        )


def test_pages_arriving_before_polls_are_processed_exactly_once(
    spark, odd, tmp_path, home
):
    table_names = ("article_pages", "tokenizer_words", "token_weights")
    data = write_tables(
        tmp_path / "data", {name: odd.rows(name) for name in table_names}
    )
    assert queries.collect_and_store(spark, data.path, home).isEmpty()
    for offset in range(2):
        data.add_file("feed_polls", odd.rows("feed_polls")[offset::2])
        assert_same_rows(
            queries.collect_and_store(spark, data.path, home),
            brute.collected_master(data),
        )
    assert_same_rows(
        queries.live_history(spark, data.path, home), expected_collected_versions(data)
    )


@pytest.mark.parametrize(
    "job, table, totals",
    [
        (SlidingRanking, "raw_comments", "window_*"),
    ],
)
def test_small_batch_accesses_only_affected_state_and_day_partitions(
    spark, tmp_path, home, job, table, totals
):
    def make_comment(index, seq):
        created_at = START_TIME + timedelta(days=index % 10, hours=12)
        return {
            "seq": seq,
            "id": str(100_000 + index),
            "topic": "a",
            "created_at": created_at,
        }

    data = write_tables(
        tmp_path / "data", {table: [make_comment(i, i) for i in range(20_000)]}
    )
    job(spark, home).run(stream_table(spark, data.path, table))
    last_day = int((START_TIME + timedelta(days=9, hours=12)).timestamp()) // 86_400
    for file in Path(home).glob(f"{totals}/*/day_no=*/*.parquet"):
        if int(file.parent.name.partition("=")[2]) < last_day - 1:
            # Corrupt the unaffected day partitions so that any attempt to read them fails.
            file.write_bytes(b"unreadable")
    data.add_file(
        table, [make_comment(i, 10**6 + i) | {"topic": "b"} for i in (9, 7_779, 19_999)]
    )
    query = job(spark, home).start(stream_table(spark, data.path, table))
    query.awaitTermination()
    (state_metrics,) = query.lastProgress["stateOperators"]
    assert (
        state_metrics["numRowsUpdated"] <= 6
        and state_metrics["customMetrics"]["rocksdbGetCount"] <= 12
    )
    assert (
        1
        <= len({day_dir.name for day_dir in Path(home).glob(f"{totals}/*.1/day_no=*")})
        <= 2
    )


def test_repeated_daily_observations_use_few_state_rows(spark, tmp_path, home):
    observations = [
        {
            "id": str(500 + i),
            "topic": "a",
            "created_at": START_TIME + timedelta(days=day),
        }
        for i in range(100)
        for day in range(60)
    ]
    data = write_tables(tmp_path / "data", {"raw_comments": observations})
    job = SlidingRanking(spark, home)
    query = job.start(stream_table(spark, data.path, "raw_comments"))
    query.awaitTermination()
    (state_metrics,) = query.lastProgress["stateOperators"]
    assert 3 <= state_metrics["numRowsUpdated"] <= 4
    assert_same_rows(job.ranking.read(), data.sql(load_spec_sql("stream_trending_24h")))


def test_ranking_handles_duplicate_late_and_edge_case_observations(
    spark, tmp_path, home
):
    def make_hourly_rows(offset_hours):
        return [
            {
                "id": str(hour),
                "topic": topic,
                "created_at": start + timedelta(hours=hour + offset_hours),
            }
            for topic, start in [
                ("a", START_TIME),
                ("", START_TIME.replace(year=1969, month=12, day=20)),
            ]
            for hour in range(530)
        ]

    valid_row = {"id": "x", "topic": "a", "created_at": START_TIME}
    edge_cases = [valid_row | {name: None} for name in valid_row] + [
        valid_row | {"id": ""},
        valid_row,
        valid_row,
    ]
    data = write_tables(tmp_path / "data", {})
    for batch in (
        make_hourly_rows(50) + edge_cases,
        make_hourly_rows(0),
        make_hourly_rows(10),
        edge_cases,
    ):
        data.add_file("raw_comments", batch)
        ranking_df = queries.stream_trending_24h(spark, data.path, home)
        assert_same_rows(ranking_df, data.sql(load_spec_sql("stream_trending_24h")))


def test_entry_is_overdue_only_after_both_streams_pass_deadline(spark, tmp_path, home):
    data = write_tables(tmp_path / "data", {})
    job = FetchMonitor(spark, home)
    for hour in range(3):
        now = START_TIME + timedelta(hours=hour)
        feed = "<rss><item><link>never fetched</link></item><item><link>other</link></item></rss>"
        page = {
            "fetch_id": hour,
            "poll_id": hour,
            "url": "other",
            "fetched_at": now,
            "http_status": 200,
        }
        data.add_file(
            "feed_polls", [{"poll_id": hour, "polled_at": now, "feed_xml": feed}]
        )
        data.add_file("article_pages", [page])
        job.run(
            *(
                stream_table(spark, data.path, name)
                for name in ("feed_polls", "article_pages")
            )
        )
    overdue = dict(
        job.outcomes().filter("item_no = 1").select("poll_id", "overdue").collect()
    )
    assert overdue == {0: True, 1: True, 2: False}
