"""Topic rankings by comment volume and overall sentiment distribution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, inline, lit, struct, when

from moodwire import schemas
from moodwire.analytics.tallies import (
    global_window,
    label_shares,
    rank_topics,
    tally_comments,
)
from moodwire.functions.time import DAY, elapsed_micros, to_utc
from moodwire.sources.tables import (
    rename_comment_column,
    get_current_comments,
    read_current_comments,
    read_master_writes,
    read_table,
)
from moodwire.workspace import checkpoint_dataframe

BATCH_VIEW = "comments_batch"
SPORT_TOPIC = "رياضة"


def trending(comments: DataFrame) -> DataFrame:
    """Rank topics by comment count, including reaction metrics and label counts."""
    return rank_topics(tally_comments(comments, ["topic"]))


def trending_topics_as_of(
    comments: DataFrame, as_of: datetime | None = None, window_micros: int = DAY
) -> DataFrame:
    """Rank topics over the time window ending at ``as_of`` (default: the latest comment time)."""
    if as_of is None:
        comments = checkpoint_dataframe(
            comments.select("id", "topic", "score", "sentiment", "created_at")
        )
    end = (
        comments.agg(F.max("created_at")).scalar()
        if as_of is None
        else lit(to_utc(as_of))
    )
    age = elapsed_micros("created_at", "as_of")
    recent = comments.withColumn("as_of", end).filter(
        (age >= 0) & (age < window_micros)
    )
    ranking = rank_topics(tally_comments(recent, ["as_of", "topic"]), within=["as_of"])
    return ranking.select(*ranking.columns[1:], "as_of")


def latest_comments_in_topic(change_log: DataFrame, topic: str) -> DataFrame:
    """Return the comments whose latest version matches ``topic`` exactly.

    Filtering before deduplication would return stale versions. Versions with other topics are
    deduplicated too, but reduced to their keys to avoid shuffling their text.
    """
    payload = when(col("topic") == topic, struct(*schemas.MASTER_SCHEMA.names)).alias(
        "wanted"
    )
    latest = get_current_comments(change_log.select("id", "seq", payload))
    return latest.filter(col("wanted").isNotNull()).select("wanted.*")


def sentiment_distribution(comments: DataFrame) -> DataFrame:
    """Return the count and percentage of comments for each of the three sentiment labels."""
    return (
        tally_comments(comments, [])
        .agg(label_shares().alias("shares"))
        .select(inline("shares"))
    )


def stored_label_counts(comments: DataFrame) -> DataFrame:
    """Count comments per non-null label, with an overall total that includes null labels."""
    return (
        comments.groupBy("sentiment")
        .agg(count("*").alias("total"))
        .withColumn("all_comments", F.sum("total").over(global_window()))
        .filter(col("sentiment").isNotNull())
    )


def summarize_topics(observations: DataFrame) -> DataFrame:
    """Aggregate the row count, mean score and time range per topic, including the null topic.

    Supports both batch and streaming DataFrames.
    """
    return observations.groupBy("topic").agg(
        count("*").alias("comment_count"),
        avg("score").alias("avg_score"),
        F.min("created_at").alias("earliest_comment"),
        F.max("created_at").alias("latest_comment"),
    )


def trending_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics by current comment count, with reaction and sentiment metrics."""
    return trending(read_current_comments(spark, data_dir))


def trending_last_24h(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Rank topics by the number of current comments last observed within a 24-hour window."""
    return trending_topics_as_of(read_current_comments(spark, data_dir), as_of)


def sentiment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of positive, negative and neutral current comments."""
    return sentiment_distribution(read_current_comments(spark, data_dir))


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current comments per stored label to expose unexpected label values."""
    return stored_label_counts(read_current_comments(spark, data_dir))


def topic_slice(
    spark: SparkSession, data_dir: str, topic: str = SPORT_TOPIC
) -> DataFrame:
    """Return all current comments in one topic for dashboard drill-down."""
    return latest_comments_in_topic(read_master_writes(spark, data_dir), topic)


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register raw comments as the ``comments_batch`` temp view and summarize them per topic."""
    observations = rename_comment_column(read_table(spark, data_dir, "raw_comments"))
    schemas.conform_to_schema(
        observations, schemas.COMMENT_SCHEMA
    ).createOrReplaceTempView(BATCH_VIEW)
    return summarize_topics(spark.table(BATCH_VIEW))
