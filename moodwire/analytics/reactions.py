"""Reader reaction metrics and an OLAP cube of comments. A score is a comment's net reactions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    lit,
    try_divide,
    when,
)

from moodwire.functions.labels import has_valid_label
from moodwire.functions.time import utc_day
from moodwire.operators.ranking import top_per_group
from moodwire.operators.windows import SkewAwareWindows
from moodwire.sources.tables import read_current_comments
from moodwire.workspace import checkpoint_dataframe

_GROUP_KEYS = ("topic", "sentiment")
_CUBE_FLAGS = {
    "topic": "all_topics",
    "seen_day": "all_days",
    "sentiment": "all_sentiments",
}


def top_scoring_comments(comments: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the highest-scoring comments per topic and label, breaking ties by latest write."""
    scored = comments.dropna(subset=["topic", "score"]).filter(has_valid_label())
    order_by = [desc("score"), desc("seq")]
    ranked = top_per_group(scored, _GROUP_KEYS, order_by, top_n, "comment_rank")
    return ranked.select(
        *_GROUP_KEYS, "comment_rank", "id", "article_url", "user_comment", "score"
    )


def reaction_stats(comments: DataFrame) -> DataFrame:
    """Compute approval, disapproval and the exact median score per topic and label.

    Approval is the sum of positive scores and disapproval the absolute sum of negative scores. The
    median is computed from a score histogram to avoid sorting the comments.
    """
    score = col("score")
    scored_count = col("scored")
    histogram = checkpoint_dataframe(
        comments.filter(col("topic").isNotNull() & has_valid_label())
        .groupBy(*_GROUP_KEYS, coalesce(score, lit(0)).alias("score"))
        .agg(count("*").alias("comments"), count(score).alias("scored"))
    )
    cumulative = SkewAwareWindows(histogram, _GROUP_KEYS, score).add(
        histogram,
        running={"reached": scored_count},
        totals={"all_scored": (F.sum, scored_count)},
    )

    def sum_abs_scores(condition: Column) -> Column:
        return F.sum(when(condition, F.abs(score) * scored_count).otherwise(0))

    def min_score_where(condition: Column) -> Column:
        return F.min(when(condition & (scored_count > 0), score)).cast("double")

    midpoint_offset = 2 * col("reached") - col("all_scored")
    middle_pair_sum = min_score_where(midpoint_offset >= 0) + min_score_where(
        midpoint_offset > 0
    )
    topic_approval = F.sum("approval").over(Window.partitionBy("topic"))
    return (
        cumulative.groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("comments").alias("comments"),
            sum_abs_scores(score > 0).alias("approval"),
            sum_abs_scores(score < 0).alias("disapproval"),
            (middle_pair_sum / 2).alias("median_score"),
        )
        .withColumn("approval_share", try_divide("approval", topic_approval))
    )


def comment_cube(comments: DataFrame) -> DataFrame:
    """Build a cube over topic, day and sentiment, with flags to distinguish subtotals from nulls.

    Comments are pre-aggregated per article, so only those rows expand into the eight grouping sets.
    """
    return (
        comments.withColumn("seen_day", utc_day("created_at"))
        .groupBy(*_CUBE_FLAGS, "article_url")
        .agg(count("*").alias("comments"), F.sum("score").alias("score_sum"))
        .cube(*_CUBE_FLAGS)
        .agg(
            *((grouping(name) == 1).alias(flag) for name, flag in _CUBE_FLAGS.items()),
            F.sum("comments").alias("comments"),
            count_distinct("article_url").alias("articles"),
            coalesce(F.sum("score_sum"), lit(0)).alias("score_sum"),
        )
        .select(
            *_CUBE_FLAGS.values(), *_CUBE_FLAGS, "comments", "articles", "score_sum"
        )
    )


def top_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three highest-scoring comments per topic and sentiment as examples."""
    return top_scoring_comments(read_current_comments(spark, data_dir))


def reactions_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reader approval per topic and sentiment, weighting comments by their score."""
    return reaction_stats(read_current_comments(spark, data_dir))


def sentiment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute metrics by topic, day and sentiment with all subtotals, for ad hoc analysis."""
    return comment_cube(read_current_comments(spark, data_dir))
