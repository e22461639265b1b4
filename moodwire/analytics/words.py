"""Keyword extraction by day and by sentiment. Each word is counted once per comment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    unix_date,
)

from moodwire.functions.labels import has_valid_label
from moodwire.functions.text import words
from moodwire.functions.time import utc_day
from moodwire.operators.ranking import top_per_group
from moodwire.sources.tables import read_current_comments


def _comments_per_word(
    comments: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    word = explode(array_distinct(words("user_comment"))).alias("word")
    return (
        comments.select(*keys, word)
        .groupBy(*keys, "word")
        .agg(count("*").alias(count_col))
    )


def rising_words(
    comments: DataFrame, top_n: int = 10, min_comments: int = 3
) -> DataFrame:
    """Return each day's top words by smoothed day-over-day growth.

    ``rise`` is the ratio of the word's comment count to its count on the previous calendar day,
    with add-one smoothing so that new words can be ranked. Ties are broken by word, ascending.
    """
    dated = comments.dropna(subset=["created_at"]).withColumn(
        "seen_day", utc_day("created_at")
    )
    previous_day = (
        Window.partitionBy("word").orderBy(unix_date("seen_day")).rangeBetween(-1, -1)
    )
    candidates = (
        _comments_per_word(dated, ["seen_day"], "comments")
        .withColumn(
            "previous_comments", coalesce(F.sum("comments").over(previous_day), lit(0))
        )
        .filter(col("comments") >= min_comments)
        .withColumn("rise", (col("comments") + 1) / (col("previous_comments") + 1))
    )
    order_by = [desc("rise"), "word"]
    top_words = top_per_group(candidates, ["seen_day"], order_by, top_n, "word_rank")
    return top_words.select(
        "seen_day", "word", "word_rank", "comments", "previous_comments", "rise"
    )


def distinctive_words(
    comments: DataFrame, top_n: int = 10, min_comments: int = 3
) -> DataFrame:
    """Return the top words per topic and label by frequency relative to the topic's other labels.

    ``contrast`` is the ratio of the word's comment count for this label to its count for the other
    two, with add-one smoothing. Ties are broken by word, ascending.
    """
    keys = ["topic", "sentiment"]
    labelled = comments.filter(col("topic").isNotNull() & has_valid_label())
    all_labels_count = F.sum("with_label").over(Window.partitionBy("topic", "word"))
    candidates = (
        _comments_per_word(labelled, keys, "with_label")
        .withColumn("with_others", all_labels_count - col("with_label"))
        .filter(col("with_label") >= min_comments)
        .withColumn("contrast", (col("with_label") + 1) / (col("with_others") + 1))
    )
    top_words = top_per_group(
        candidates, keys, [desc("contrast"), "word"], top_n, "word_rank"
    )
    return top_words.select(
        *keys, "word", "word_rank", "with_label", "with_others", "contrast"
    )


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's top ten words by day-over-day growth."""
    return rising_words(read_current_comments(spark, data_dir))


def sentiment_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most distinctive words for each topic and sentiment label."""
    return distinctive_words(read_current_comments(spark, data_dir))
