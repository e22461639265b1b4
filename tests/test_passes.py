"""Test that jobs avoid redundant scans and recomputation. All pages and feeds are synthetic."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from moodwire import queries
from moodwire.sources.tables import read_master_history
from moodwire.stores.batches import load_table
from moodwire.streaming import ingest
from tests.support.compare import assert_same_rows
from tests.support.folders import write_tables
from tests.support.odd_data import START_TIME


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def poll(poll_id):
    feed = "<rss><item><link>a</link></item></rss>"
    return {"poll_id": poll_id, "polled_at": START_TIME, "feed_xml": feed}


def page(fetch_id, poll_id):
    html = f'<ul class="comment-list"><li class="comment" id="comment-{fetch_id}">'
    metadata = {
        "fetch_id": fetch_id,
        "poll_id": poll_id,
        "url": "a",
        "fetched_at": START_TIME,
    }
    return metadata | {"html": html + '<div class="comment-text">fine</div></li></ul>'}


def test_each_history_report_scans_log_once(spark, tmp_path, home, monkeypatch):
    tables = {"feed_polls": [poll(1)], "article_pages": [page(i, 1) for i in range(5)]}
    data = write_tables(tmp_path / "data", tables)
    counters = []

    def read_history_with_counter(*args):
        log_df, rows_read = with_read_counter(read_master_history(*args))
        counters.append(rows_read)
        return log_df

    monkeypatch.setattr(
        "moodwire.streaming.history.read_master_history", read_history_with_counter
    )
    assert queries.live_history(spark, data.path, home).count() == 5
    assert load_table(spark, f"{home}/master_quality").first().writes == 5
    assert load_table(spark, f"{home}/trending_history").first().times_mentioned == 5
    assert [rows_read.value for rows_read in counters] == [3 * 5]


def test_stored_reports_include_undated_duplicate_and_out_of_order_writes(
    spark, tmp_path, home, as_if_huge
):
    fetch_times = [START_TIME + timedelta(days=day) for day in (3, 9, 1, 5)] + [None]
    pages = [
        page(7, 1) | {"fetch_id": i, "fetched_at": ts}
        for i, ts in enumerate(fetch_times)
    ]
    tables = {"feed_polls": [poll(1)], "article_pages": [*pages, pages[0], page(8, 1)]}
    versions_df = queries.live_history(
        spark, write_tables(tmp_path / "data", tables).path, home
    )
    assert sorted(versions_df.select("id", "writes").collect()) == [("7", 6), ("8", 1)]
    rankings = load_table(spark, f"{home}/trending_history").collect()
    mentions = {
        (row.as_of_day - START_TIME.date()).days: row.times_mentioned
        for row in rankings
    }
    assert mentions == {0: 1, 1: 2, 3: 2, 5: 2, 9: 2}
    for name in ("trending_history", "master_quality"):
        assert_same_rows(
            load_table(spark, f"{home}/{name}"), getattr(queries, name)(spark, home)
        )


def test_collector_computes_each_step_once_with_single_count_action(
    spark, tmp_path, home, monkeypatch
):
    tables = {"feed_polls": [poll(1)], "article_pages": [page(i, 1) for i in range(5)]}
    data = write_tables(tmp_path / "data", tables)
    counters = {}
    count_calls = []

    def instrument(name, step):
        def wrapper(*args):
            df, counters[name] = with_read_counter(step(*args))
            return df

        return wrapper

    def count_spy(df, original_count=type(spark.range(0)).count):
        count_calls.append(df)
        return original_count(df)

    label_stub = instrument(
        "labels", lambda df, _: df.withColumn("sentiment", lit("neutral"))
    )
    monkeypatch.setattr(
        ingest, "parse_pages", instrument("arrivals", ingest.parse_pages)
    )
    monkeypatch.setattr(ingest, "parse_polls", instrument("polls", ingest.parse_polls))
    monkeypatch.setattr(type(spark.range(0)), "count", count_spy)
    master_df = queries.collect_and_store(
        spark, data.path, home, SimpleNamespace(label=label_stub)
    )
    assert len(master_df.collect()) == 5
    row_counts = {name: counter.value for name, counter in counters.items()}
    assert row_counts == {"arrivals": 6, "polls": 1, "labels": 5}
    assert len(count_calls) == 1


@pytest.mark.parametrize("poll_id, waits", [(1, False), (2, True), (None, True)])
def test_buffers_only_pages_without_a_stored_poll(
    spark, tmp_path, home, poll_id, waits
):
    polls = [poll(1), poll(1), poll(None), poll(3) | {"feed_xml": None}, poll(4)]
    pages = [
        page(1, 1),
        page(1, 1),
        page(2, 3),
        page(3, 1) | {"html": None},
        page(4, poll_id),
    ]
    data = write_tables(
        tmp_path / "data", {"feed_polls": polls, "article_pages": pages}
    )
    master_df = queries.collect_and_store(spark, data.path, home)
    assert sorted(row.id for row in master_df.collect()) == (
        ["1"] if waits else ["1", "4"]
    )
    assert Path(home, "early_pages").exists() == waits
    if waits:
        assert [
            row.fetch_id for row in load_table(spark, f"{home}/early_pages").collect()
        ] == [4]
