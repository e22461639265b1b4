"""Article-level comment metrics and URL alias resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    max_by,
    nullif,
    struct,
    when,
    xxhash64,
)

from moodwire.analytics.tallies import net_sentiment, tally_columns
from moodwire.functions.labels import LABEL_COUNTS
from moodwire.operators.components import connected_components
from moodwire.operators.ranking import top_per_group
from moodwire.operators.windows import SkewAwareWindows
from moodwire.sources.tables import read_current_comments, read_table
from moodwire.workspace import checkpoint_dataframe


def article_sentiment_stats(comments: DataFrame) -> DataFrame:
    """Aggregate comment count, score and sentiment per article, with its latest title and topic.

    ``net_sentiment`` ranges from -1 (all negative) to 1 (all positive). ``divisiveness`` is 0 if
    either polarity is absent and 1 if the comments are half positive and half negative.
    """
    latest_metadata = max_by(struct("article_title", "topic"), "seq").alias(
        "last_written"
    )
    minority_count = least("positive_count", "negative_count")
    return (
        comments.filter(col("article_url").isNotNull())
        .groupBy("article_url")
        .agg(*tally_columns(), latest_metadata, F.max("created_at").alias("last_seen"))
        .select(
            "article_url",
            "last_written.*",
            "comments",
            col("score_total").cast("bigint").alias("score_sum"),
            *LABEL_COUNTS,
            net_sentiment().alias("net_sentiment"),
            (2 * minority_count / col("comments")).alias("divisiveness"),
            "last_seen",
        )
    )


def top_articles_per_topic(comments: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each topic's most commented articles, with their share of the topic's comments."""
    article_counts = checkpoint_dataframe(
        comments.dropna(subset=["topic", "article_url"])
        .groupBy("topic", "article_url")
        .agg(*tally_columns())
        .select("topic", "article_url", "comments", "negative_count")
    )
    topic_totals = article_counts.groupBy("topic").agg(
        F.sum("comments").alias("topic_comments")
    )
    order_by = [desc("comments"), "article_url"]
    ranked = top_per_group(article_counts, ["topic"], order_by, top_n, "article_rank")
    return ranked.join(topic_totals, "topic").select(
        "topic",
        "article_url",
        "article_rank",
        "comments",
        "negative_count",
        (col("comments") / col("topic_comments")).alias("topic_share"),
    )


def group_url_aliases(observations: DataFrame) -> DataFrame:
    """Group URLs connected by shared comment ids, using each group's minimum URL as its key.

    Each id's URLs are linked to their minimum (the hub) rather than pairwise, so the edge count
    grows linearly. Counting an id only at its hub counts it exactly once per group.
    """
    url_ids = observations.filter(col("article_url").isNotNull()).select(
        col("article_url").alias("node"), nullif("id", lit("")).alias("id")
    )
    hub = when(col("id").isNull(), col("node")).otherwise(col("least_url"))
    edges = checkpoint_dataframe(
        SkewAwareWindows(url_ids, ["id"], xxhash64("node"))
        .add(url_ids.distinct(), totals={"least_url": (F.min, "node")})
        .groupBy("node", hub.alias("neighbour"))
        .agg(count("id").alias("ids"))
    )
    ids_at_hub = when(col("node") == col("neighbour"), col("ids")).otherwise(0)
    members = checkpoint_dataframe(
        edges.groupBy("node")
        .agg(F.sum(ids_at_hub).alias("ids"))
        .join(connected_components(edges), "node", "left")
        .withColumn("group_url", coalesce("root", "node"))
    )
    totals = {"group_urls": (F.sum, lit(1)), "group_comments": (F.sum, "ids")}
    return (
        SkewAwareWindows(members, ["group_url"], xxhash64("node"))
        .add(members, totals=totals)
        .select(col("node").alias("article_url"), "group_url", *totals)
    )


def article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report comment count, total score, net sentiment and divisiveness per article."""
    return article_sentiment_stats(read_current_comments(spark, data_dir))


def top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most commented articles in each topic."""
    return top_articles_per_topic(read_current_comments(spark, data_dir))


def article_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify renamed articles by their shared comments to avoid double counting."""
    return group_url_aliases(read_table(spark, data_dir, "raw_comments"))
