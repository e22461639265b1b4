"""Extract topics and reader comments from saved article pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType

from moodwire.functions.labels import UNKNOWN_TOPIC
from moodwire.functions.text import clean_id, is_non_empty, read_integer, strip
from moodwire.operators.documents import parse_documents
from moodwire.operators.sizing import repartition_if_small
from moodwire.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from moodwire.sources.feeds import parse_feed_entries
from moodwire.sources.markup import read_page, read_topic
from moodwire.sources.tables import read_table
from moodwire.stores.batches import save_table
from moodwire.workspace import resolve_job_dir

# Sort key for the order in which the collector extracts comments.
EXTRACTION_ORDER_COLUMNS = ("fetch_id", "item_no", "comment_no")

_RAW_COMMENT_SCHEMA = build_schema(
    number=INT,
    element_id=STRING,
    text=STRING,
    score=STRING,
    parent_no=INT,
    root_no=INT,
    depth=INT,
    replies=LONG,
)
_RAW_PAGE_SCHEMA = build_schema(topic=STRING, comments=ArrayType(_RAW_COMMENT_SCHEMA))

PARSED_PAGE_SCHEMA = build_schema(
    build_schema(
        fetch_id=LONG,
        poll_id=LONG,
        url=STRING,
        fetched_at=TIMESTAMP,
        has_html=BooleanType(),
    ),
    _RAW_PAGE_SCHEMA,
)


def _normalize_topic(topic_col: str) -> Column:
    return coalesce(strip(topic_col), lit(UNKNOWN_TOPIC)).alias("topic")


def extract_page_topics(pages: DataFrame) -> DataFrame:
    """Extract each page's topic from its second breadcrumb item, defaulting to ``unknown``."""
    html_df = repartition_if_small(pages, "fetch_id").select("fetch_id", "url", "html")
    breadcrumbs_df = parse_documents(html_df, "html", read_topic, "crumb", STRING)
    return breadcrumbs_df.select("fetch_id", "url", _normalize_topic("crumb"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's HTML into a ``topic`` and an array of raw ``comments``.

    The array is null for a page without a comment list.
    """
    metadata_cols = ["fetch_id", "poll_id", "url", "fetched_at"]
    html_df = repartition_if_small(pages, "fetch_id").select(
        *metadata_cols, is_non_empty("html").alias("has_html"), "html"
    )
    parsed_df = parse_documents(html_df, "html", read_page, "page", _RAW_PAGE_SCHEMA)
    return parsed_df.select(
        *metadata_cols, "has_html", _normalize_topic("page.topic"), "page.comments"
    )


def is_readable(comment: Column) -> Column:
    """Check whether a raw comment has the text element required to be valid."""
    return comment["text"].isNotNull()


def extract_page_comments(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed pages into one cleaned row per comment, including its thread position.

    Comments and replies are numbered in document order. A comment without its own text or score
    element inherits it from its first reply. Unparseable scores default to 0.
    """
    comment = col("comment")
    page_cols = [name for name in parsed_df.columns if name != "comments"]
    return (
        parsed_df.select(*page_cols, explode("comments").alias("comment"))
        .filter(is_readable(comment))
        .select(
            *page_cols,
            comment["number"].alias("comment_no"),
            clean_id(comment["element_id"]).alias("id"),
            strip(comment["text"]).alias("comment_text"),
            coalesce(read_integer(comment["score"]), lit(0)).alias("score"),
            "comment.parent_no",
            "comment.root_no",
            "comment.depth",
            "comment.replies",
        )
    )


def extract_observations(entries_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return one observation per feed entry, article fetch in the same poll, and comment.

    The join runs after parsing and before exploding comments to avoid shuffling HTML or repeated
    titles. Adaptive query execution handles skew from frequently fetched articles.
    """
    pages_df = parsed_df.filter(size("comments") > 0).withColumnRenamed(
        "url", "article_url"
    )
    return extract_page_comments(
        pages_df.join(entries_df, ["poll_id", "article_url"])
    ).select(
        *EXTRACTION_ORDER_COLUMNS,
        "poll_id",
        "id",
        "comment_text",
        "topic",
        "article_title",
        "article_url",
        "score",
        col("fetched_at").alias("created_at"),
    )


def find_extraction_issues(parsed_df: DataFrame) -> DataFrame:
    """Report records that extraction drops or repairs. Page-level issues have ``comment_no`` 0.

    Pages are dropped for ``no_page`` or ``no_comment_list``, and comments for ``no_text``.
    Comments with ``no_id`` are kept with an empty id, and those with ``no_score`` or ``bad_score``
    are kept with a score of 0.
    """
    comment = col("comment")
    drop_reason = (
        when(~col("has_html"), "no_page")
        .when(~col("has_list"), "no_comment_list")
        .when(comment.isNotNull(), "no_text")
    )
    repair_reasons = array(
        when(clean_id(comment["element_id"]) == "", "no_id"),
        when(comment["score"].isNull(), "no_score").when(
            read_integer(comment["score"]).isNull(), "bad_score"
        ),
    )
    reasons = when(is_readable(comment), repair_reasons).otherwise(array(drop_reason))
    return (
        parsed_df.withColumn("has_list", col("comments").isNotNull())
        .withColumn("comment", explode_outer("comments"))
        .select(
            "fetch_id",
            coalesce(comment["number"], lit(0)).alias("comment_no"),
            explode(reasons).alias("reason"),
            "url",
        )
        .filter(col("reason").isNotNull())
    )


def read_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the ``article_pages`` table in ``data_dir``."""
    return parse_pages(read_table(spark, data_dir, "article_pages"))


def extract_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the news topic of every saved page from its breadcrumb."""
    return extract_page_topics(read_table(spark, data_dir, "article_pages"))


def extract_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all comments from the saved pages, including nested replies."""
    comments_df = extract_page_comments(read_parsed_pages(spark, data_dir))
    return comments_df.select("fetch_id", "comment_no", "id", "comment_text", "score")


def harvest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feed entries to pages to produce comment observations with article, topic and time."""
    entries_df = parse_feed_entries(read_table(spark, data_dir, "feed_polls"))
    return extract_observations(entries_df, read_parsed_pages(spark, data_dir))


def extraction_rejects(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Save the pages and comments that extraction drops or repairs, to detect markup changes."""
    issues_df = find_extraction_issues(read_parsed_pages(spark, data_dir))
    return save_table(issues_df, resolve_job_dir(spark, home), "extraction_rejects")
