"""Crawl coverage of the feed, and detection of comments removed between page fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    col,
    count,
    explode,
    lit,
    max_by,
    size,
    transform,
    when,
)

from moodwire.functions.text import clean_id, is_non_empty
from moodwire.operators.windows import SkewAwareWindows
from moodwire.sources.feeds import parse_feed_entries
from moodwire.sources.pages import is_readable, read_parsed_pages
from moodwire.sources.tables import read_table
from moodwire.workspace import checkpoint_dataframe

HTTP_OK = 200


def poll_coverage(polls: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each poll's feed entries by fetch outcome, plus pages that its feed did not list.

    An entry is ``fetched`` if any fetch in its poll returned HTTP 200 with a non-empty body,
    ``failed`` if no attempt did, and ``missed`` if there was no attempt.

    Entries and pages are unioned and aggregated per URL to avoid join fan-out from duplicates.
    """
    succeeded = (col("http_status") == HTTP_OK) & is_non_empty("html")
    entries = parse_feed_entries(polls).select(
        "poll_id", "article_url", lit(True).alias("is_entry")
    )
    fetches = pages.select(
        "poll_id",
        col("url").alias("article_url"),
        succeeded.eqNullSafe(True).alias("is_good"),
    )
    url_stats = (
        entries.unionByName(fetches, allowMissingColumns=True)
        .groupBy("poll_id", "article_url")
        .agg(
            count("is_entry").alias("entries"),
            count("is_good").alias("pages"),
            bool_or("is_good").alias("any_good"),
        )
    )
    entry_count = col("entries")
    any_succeeded = col("any_good")
    counts = {
        "entries": entry_count,
        "fetched": when(any_succeeded, entry_count),
        "failed": when(~any_succeeded, entry_count),
        "missed": when(col("pages") == 0, entry_count),
        "unlisted_pages": when(entry_count == 0, col("pages")),
    }
    totals = url_stats.groupBy("poll_id").agg(
        *(F.sum(n).alias(name) for name, n in counts.items())
    )
    return (
        polls.select("poll_id").join(totals, "poll_id", "left").fillna(0, list(counts))
    )


def find_removed_comments(pages: DataFrame) -> DataFrame:
    """Find comments present in an earlier fetch of a URL but missing from its latest fetch.

    ``missing_since`` is the time of the first fetch after the comment was last seen.

    Fetches without any comment ids are ignored, since a failed fetch is not evidence of removal.
    """
    all_ids = transform(
        F.filter("comments", is_readable), lambda c: clean_id(c["element_id"])
    )
    ids = array_remove(array_distinct(all_ids), "")
    fetches = checkpoint_dataframe(
        pages.select("url", "fetch_id", "fetched_at", ids.alias("ids"))
    )
    fetches = fetches.filter(size("ids") > 0)
    return (
        SkewAwareWindows(fetches, ["url"], col("fetch_id"))
        .add(fetches, following=["fetched_at"])
        .withColumn("id", explode("ids"))
        .groupBy("url", "id")
        .agg(
            F.max("fetch_id").alias("last_fetch_id"),
            max_by("fetched_at", "fetch_id").alias("last_seen"),
            max_by("following.fetched_at", "fetch_id").alias("missing_since"),
            count("*").alias("fetches_seen"),
        )
        .filter(col("missing_since").isNotNull())
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of fetched, failed and missed articles for each poll."""
    return poll_coverage(
        read_table(spark, data_dir, "feed_polls"),
        read_table(spark, data_dir, "article_pages"),
    )


def vanished_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments removed from their page, which the master table would otherwise still count."""
    return find_removed_comments(read_parsed_pages(spark, data_dir))
