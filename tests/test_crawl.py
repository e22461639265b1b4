"""Test crawl and reply thread reports against brute-force reference implementations."""

from collections import defaultdict

from moodwire import queries
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows


def test_feed_coverage(spark, data):
    pages, expected = data.rows("article_pages"), []
    for poll in data.rows("feed_polls"):
        matches = [
            brute.find_entry_pages(entry, pages) for entry in brute.feed_entries([poll])
        ]
        fetch_ok = [
            any(page["http_status"] == 200 and page["html"] for page in entry_pages)
            for entry_pages in matches
        ]
        poll_pages = [page for page in pages if page["poll_id"] == poll["poll_id"]]
        expected.append(
            {
                "poll_id": poll["poll_id"],
                "entries": len(matches),
                "fetched": sum(fetch_ok),
                "failed": sum(map(bool, matches)) - sum(fetch_ok),
                "missed": matches.count([]),
                "unlisted_pages": sum(
                    all(page not in entry_pages for entry_pages in matches)
                    for page in poll_pages
                ),
            }
        )
    assert_same_rows(queries.feed_coverage(spark, data.path), expected)


def test_vanished_comments(spark, data):
    fetch_times = defaultdict(dict)
    fetch_ids_by_comment = defaultdict(set)
    for row in brute.page_comments(data.rows("article_pages")):
        if row["id"]:
            fetch_times[row["url"]][row["fetch_id"]] = row["fetched_at"]
            fetch_ids_by_comment[row["url"], row["id"]].add(row["fetch_id"])
    expected = [
        {
            "url": url,
            "id": comment_id,
            "last_fetch_id": max(fetch_ids),
            "last_seen": fetch_times[url][max(fetch_ids)],
            "missing_since": fetch_times[url][min(later_ids)],
            "fetches_seen": len(fetch_ids),
        }
        for (url, comment_id), fetch_ids in fetch_ids_by_comment.items()
        if (
            later_ids := [
                fetch_id for fetch_id in fetch_times[url] if fetch_id > max(fetch_ids)
            ]
        )
    ]
    assert_same_rows(queries.vanished_comments(spark, data.path), expected)


def test_reply_threads(spark, data):
    predict = brute.build_labeller(data)
    comments_by_url = defaultdict(list)
    expected = []
    for row in brute.page_comments(data.rows("article_pages")):
        comments_by_url[row["url"]].append(
            row | {"sentiment": predict(row["comment_text"])}
        )
    for rows in comments_by_url.values():
        last_fetch_id = max(row["fetch_id"] for row in rows)
        comments = [row for row in rows if row["fetch_id"] == last_fetch_id]
        for row in comments:
            replies = [
                reply for reply in comments if reply["parent_no"] == row["comment_no"]
            ]
            sentiment_pairs = [
                {row["sentiment"], reply["sentiment"]} for reply in replies
            ]
            opposed_count = sentiment_pairs.count({"negative", "positive"})
            expected.append(row | {"opposed_replies": opposed_count})
    actual = queries.reply_threads(spark, data.path)
    assert_same_rows(actual, brute.select_columns(expected, *actual.columns))
