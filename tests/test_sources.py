"""Test the feed, page, message and snapshot parsers against brute-force implementations."""

import csv
import io
import json
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from moodwire import queries
from moodwire.schemas import INPUT_SCHEMAS
from moodwire.sources import markup
from moodwire.sources.feeds import parse_feed_entries
from moodwire.sources.pages import extract_page_comments, parse_pages
from moodwire.sources.snapshots import PLAIN_FILE_NO, parse_snapshot_records
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows
from tests.support.folders import make_df, session_settings, write_tables


def test_feed_scan(spark, data):
    assert_same_rows(
        queries.feed_scan(spark, data.path), brute.feed_entries(data.rows("feed_polls"))
    )


def test_extract_topics(spark, data):
    pages = [
        page | {"topic": brute.parse_page(page["html"])[0]}
        for page in data.rows("article_pages")
    ]
    expected = brute.select_columns(pages, "fetch_id", "url", "topic")
    assert_same_rows(queries.extract_topics(spark, data.path), expected)


def test_extract_comments(spark, data):
    comments = brute.page_comments(data.rows("article_pages"))
    expected = brute.select_columns(
        comments, "fetch_id", "comment_no", "id", "comment_text", "score"
    )
    assert_same_rows(queries.extract_comments(spark, data.path), expected)


def test_harvest_comments(spark, data):
    actual = queries.harvest_comments(spark, data.path)
    assert_same_rows(
        actual, brute.select_columns(brute.extract_observations(data), *actual.columns)
    )


def test_extraction_rejects(spark, data):
    expected = []
    for page in data.rows("article_pages"):
        _, comments = brute.parse_page(page["html"])
        rejects = [(0, "no_comment_list" if page["html"] else "no_page")] * (
            comments is None
        )
        for comment in comments or []:
            issue_flags = {
                "no_id": not comment["id"],
                "no_score": not comment["has_score"],
                "bad_score": comment["has_bad_score"],
            }
            is_dropped = comment["comment_text"] is None
            reasons = (
                ["no_text"] if is_dropped else filter(issue_flags.get, issue_flags)
            )
            rejects += [(comment["comment_no"], reason) for reason in reasons]
        expected += [
            page | {"comment_no": number, "reason": reason}
            for number, reason in rejects
        ]
    expected = brute.select_columns(expected, "fetch_id", "comment_no", "reason", "url")
    assert_same_rows(queries.extraction_rejects(spark, data.path), expected)


def test_extracts_expected_comments_from_sample_page(spark):
    html = """
    <ol class="breadcrumb"><li>Home</li><li> <a>رياضة</a> </li><li>Title</li></ol>
    <ul class="comment-list wide">
      <li class="comment even" id="comment-1">
        <div class="comment-text"> <p>good &amp; <b>fair</b></p><br> </div>
        <span class="comment-recat-number"> -3 </span></li>
      <li class="comment" id="comment-2"><div class="comment-text">parent</div>
        <ul><li class="comment" id="comment-3"><div class="comment-text">شكرا</div>
          <span class="comment-recat-number">١٢</span></li></ul></li>
      <li class="comment" id="comment-4"><span class="comment-recat-number">9</span></li>
      <li class="comment"><div class="comment-text">no id</div>
        <span class="comment-recat-number">1.5</span></li>
      <li class="comment" id="comment-6"><div class="comment-text"></div></li>
      <li class="comment-ad" id="comment-7"><div class="comment-text">advert</div></li>
    </ul>"""
    pages_df = make_df(spark, [{"html": html}], INPUT_SCHEMAS["article_pages"])
    comments_df = extract_page_comments(parse_pages(pages_df))
    assert comments_df.select(
        "comment_no", "id", "comment_text", "score", "topic"
    ).collect() == [
        (1, "1", "good & fair", -3, "رياضة"),
        (2, "2", "parent", 12, "رياضة"),
        (3, "3", "شكرا", 12, "رياضة"),
        (5, "", "no id", 0, "رياضة"),
        (6, "6", "", 0, "رياضة"),
    ]


def test_parses_page_with_truncated_utf8_character(spark):
    # Synthetic page, deliberately truncated in the middle of its last multibyte character.
    html = '<ul class="comment-list"><li class="comment"><div class="comment-text">نعم'
    truncated_html = lit(html.encode()[:-1]).cast("string")
    pages_df = make_df(spark, [{}], INPUT_SCHEMAS["article_pages"]).withColumn(
        "html", truncated_html
    )
    assert (
        extract_page_comments(parse_pages(pages_df)).first().comment_text
        == "نع\N{REPLACEMENT CHARACTER}"
    )


HTML_FRAGMENTS = [
    *[
        '<ul class="comment-list">',
        '<ol class="breadcrumb">',
        "<ul>",
        "<li>",
        "<p>",
        "<br>",
    ],
    *['<li class="comment" id="comment-1">', '<div class="comment-text">'] * 3,
    *[
        '<span class="comment-recat-number">',
        '<div class="comment-text"/>',
        "<style>p</style>",
    ],
    *[
        "</ul>",
        "</ol>",
        "</li>",
        "</div>",
        "</span>",
        "</p>",
        "</br>",
        "</LI >",
        "<i title='>'>",
    ],
    *["<!-- c -->", "<!DOCTYPE html>", "a ", "4", "&lt;", "< ", "<3"],
    "<div class=comment-text a=/>",
]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@for_all(
    st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=15, max_size=60).map("".join)
)
def test_scanner_matches_tree_parser_on_malformed_html(html):
    page = markup.read_page(html)
    topic, comments = brute.parse_page(html)
    assert markup.read_topic(html) == page["topic"]
    assert ("unknown" if page["topic"] is None else page["topic"].strip()) == topic
    assert (page["comments"] is None) == (comments is None)
    for actual, expected in zip(page["comments"] or [], comments or [], strict=True):
        assert (actual["text"] and actual["text"].strip()) == expected["comment_text"]
        assert (actual["score"] is not None) == expected["has_score"]
        if actual["text"] is not None:
            thread_cols = ("parent_no", "root_no", "depth", "replies")
            assert brute.select_columns([actual], *thread_cols) == brute.select_columns(
                [expected], *thread_cols
            )


def test_deeply_nested_threads_do_not_hit_recursion_limit():
    comment = '<li class="comment"><div class="comment-text">x</div>'
    html = '<ul class="comment-list">' + comment * 20_000
    comments = markup.read_page(html)["comments"]
    assert (comments[0]["replies"], comments[-1]["depth"]) == (19_999, 19_999)


def test_message_delays(spark, data):
    delays_by_hour = defaultdict(list)
    for row in brute.messages(data):
        if not row["reason"]:
            hour = row["msg_time"].replace(minute=0, second=0, microsecond=0)
            delays_by_hour[hour].append(
                row["created_at"] and row["msg_time"] - row["created_at"]
            )
    expected = []
    for hour, delays in delays_by_hour.items():
        micros = [
            delay // timedelta(microseconds=1) for delay in delays if delay is not None
        ]
        thresholds = {
            "over_a_minute": 60e6,
            "over_an_hour": 3600e6,
            "over_a_day": 86400e6,
        }
        expected.append(
            {"hour_start": hour, "messages": len(delays), "undated": delays.count(None)}
            | {"from_future": sum(delay < 0 for delay in micros)}
            | {
                name: sum(delay > limit for delay in micros)
                for name, limit in thresholds.items()
            }
            | {"longest_delay_micros": max(micros, default=None)}
        )
    assert_same_rows(queries.message_delays(spark, data.path), expected)


def test_snapshot_scan(spark, data):
    expected = brute.snapshot_records(data.rows("snapshot_files"))
    assert_same_rows(queries.snapshot_scan(spark, data.path), expected)


def test_missing_snapshot_returns_empty_df_with_same_schema(spark, given, tmp_path):
    empty_df = queries.snapshot_scan(spark, str(tmp_path))
    assert empty_df.dtypes == queries.snapshot_scan(spark, given.path).dtypes
    assert empty_df.count() == 0


def test_snapshot_parser_handles_long_fields_and_truncated_files(spark):
    long_text = 'a"\n,' * 25_000
    csv_texts = [
        'id,comment\n1,"' + long_text.replace('"', '""') + '"\n',
        'id,comment\n2,"cut\noff',
        "\ufeff",
    ]
    files = [{"file_no": i, "csv_text": text} for i, text in enumerate(csv_texts)]
    records_df = parse_snapshot_records(
        make_df(spark, files, INPUT_SCHEMAS["snapshot_files"])
    )
    actual = sorted(records_df.select("id", "user_comment").collect())
    assert actual == [("1", long_text), ("2", "cut\noff")]


def test_snapshot_scan_reads_plain_csv_file(spark, tmp_path):
    (tmp_path / "snapshot.csv").write_bytes(
        'id,comment\r\n007,"a\nb"\r\n'.encode("utf-8-sig")
    )
    records_df = queries.snapshot_scan(spark, str(tmp_path))
    assert records_df.select("record_no", "id", "user_comment").collect() == [
        (1, "007", "a\nb")
    ]


def test_snapshot_scan_unions_multi_partition_csv_with_table(
    spark, tmp_path, as_if_huge
):
    rng, buffer = Random(0), io.StringIO()
    fragments = ["a", '"', ",", "\n", "\r\n", "\n\n", "é"]
    records = [[str(i), "".join(rng.choices(fragments, k=i % 9))] for i in range(3000)]
    csv.writer(buffer).writerows(
        [[], ["id", "comment"], *records[:9], [], *records[9:]]
    )
    (tmp_path / "snapshot.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))
    table_snapshot = {"file_no": 0, "csv_text": "id\nolder"}
    write_tables(tmp_path, {"snapshot_files": [table_snapshot]})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        actual = queries.snapshot_scan(spark, str(tmp_path))
    csv_snapshot = {"file_no": PLAIN_FILE_NO, "csv_text": buffer.getvalue()}
    assert_same_rows(actual, brute.snapshot_records([table_snapshot, csv_snapshot]))


@pytest.mark.parametrize(
    "root", ['<rss xmlns="urn:feed"', '<x:rss xmlns:x="urn:x" xmlns="urn:feed"']
)
def test_parses_feed_items_in_default_namespace(spark, root):
    item = "<item><atom:link>self</atom:link><link> a </link><title>T</title></item>"
    feed = f'{root} xmlns:atom="urn:atom">{item}<atom:item/></{root[1:].split()[0]}>'
    entries_df = parse_feed_entries(
        make_df(spark, [{"feed_xml": feed}], INPUT_SCHEMAS["feed_polls"])
    )
    assert entries_df.select("item_no", "article_url", "article_title").collect() == [
        (1, "a", "T")
    ]
