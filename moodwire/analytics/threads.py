"""Reconstruct the reply threads of each article's comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exists,
    explode,
    first,
    struct,
    when,
)

from moodwire.models import Labeller
from moodwire.models.saved import DEPLOYED, ModelChoice, open_model
from moodwire.operators.ranking import latest_per_key
from moodwire.sources.pages import is_readable, extract_page_comments, read_parsed_pages

_OWN_COLUMNS = ("id", "sentiment", "parent_no", "root_no", "depth", "replies")


def build_threads(pages: DataFrame, model: Labeller) -> DataFrame:
    """Return comments and their reply counts from each URL's latest fetch that has comments.

    ``replies`` counts replies at any depth. ``opposed_replies`` counts direct replies with the
    opposite sentiment: positive replies to a negative comment, or vice versa.

    Each comment is emitted under its own key and its parent's, so one aggregation replaces a
    self-join, and pages are parsed and labelled only once.
    """
    pages_with_comments = pages.filter(exists("comments", is_readable))
    latest_pages = latest_per_key(pages_with_comments, ["url"], ["fetch_id"])
    labelled = model.label(extract_page_comments(latest_pages), "comment_text")
    is_own_key = col("target_no") == col("comment_no")
    exploded = (
        labelled.withColumn("target_no", explode(array("comment_no", "parent_no")))
        .filter(col("target_no").isNotNull())
        .select(
            "url",
            col("target_no").alias("comment_no"),
            when(is_own_key, struct(*_OWN_COLUMNS)).alias("own"),
            when(~is_own_key, col("sentiment")).alias("reply"),
        )
    )
    opposed_count = (
        when(col("own.sentiment") == "negative", col("positive_replies"))
        .when(col("own.sentiment") == "positive", col("negative_replies"))
        .otherwise(0)
    )
    return (
        exploded.groupBy("url", "comment_no")
        .agg(
            first("own", ignorenulls=True).alias("own"),
            count_if(col("reply") == "positive").alias("positive_replies"),
            count_if(col("reply") == "negative").alias("negative_replies"),
        )
        .select("url", "comment_no", "own.*", opposed_count.alias("opposed_replies"))
    )


def reply_threads(
    spark: SparkSession, data_dir: str, model: ModelChoice = DEPLOYED
) -> DataFrame:
    """Reconstruct reply threads and count the replies with the opposite sentiment."""
    return build_threads(
        read_parsed_pages(spark, data_dir), open_model(spark, data_dir, model)
    )
