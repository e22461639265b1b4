"""Data for the dashboard's table, stacked bar chart, pie chart and scatter plot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    format_number,
    inline,
    lag,
    lit,
    struct,
    try_divide,
)

from moodwire.analytics.tallies import global_window
from moodwire.analytics.topics import sentiment_insights, trending_topics
from moodwire.functions.display import engagement_band, localize, one_decimal
from moodwire.functions.labels import DISPLAY_LABELS, LABEL_COUNTS


def table_rows(ranking: DataFrame, top_n: int = 7) -> DataFrame:
    """Return the top-ranked topics with their colour band and formatted metrics."""
    mean_score = col("mean_score")
    return ranking.filter(col("topic_rank") <= top_n).select(
        "topic",
        "topic_rank",
        "times_mentioned",
        "mean_score",
        engagement_band(mean_score).alias("band"),
        one_decimal(mean_score).alias("mean_text"),
        format_number("times_mentioned", 0).alias("count_text"),
    )


def stacked_bars(ranking: DataFrame, top_n: int = 10) -> DataFrame:
    """Return one bar segment per top topic and label, with its bounds and the chart height."""
    segments, height = [], lit(0).cast("bigint")
    for label, count in zip(DISPLAY_LABELS, map(col, LABEL_COUNTS)):
        bounds = height.alias("lower_bound"), (height + count).alias("upper_bound")
        sentiment = lit(label).alias("sentiment")
        segments.append(
            struct(sentiment, "topic_rank", count.alias("comments"), *bounds)
        )
        height += count
    return (
        ranking.filter(col("topic_rank") <= top_n)
        .withColumn("tallest_stack", F.max(height).over(global_window()))
        .select("topic", inline(array(*segments)), "tallest_stack")
    )


def pie_slices(insights: DataFrame) -> DataFrame:
    """Compute each label's pie slice bounds in [0, 1], excluding unlabelled comments."""
    slice_no = array_position(lit(list(DISPLAY_LABELS)), col("sentiment")).cast("int")
    slice_window = global_window().orderBy("slice_no")
    total = F.max("reached").over(global_window())
    return (
        insights.withColumn("slice_no", slice_no)
        .withColumn("reached", F.sum("percentage").over(slice_window))
        .select(
            "sentiment",
            "slice_no",
            localize(col("sentiment")).alias("local_label"),
            "total",
            "percentage",
            concat(one_decimal(col("percentage")), lit("%")).alias("percentage_text"),
            try_divide(lag("reached", 1, 0.0).over(slice_window), total).alias(
                "start_share"
            ),
            try_divide("reached", total).alias("end_share"),
        )
    )


def scatter_points(ranking: DataFrame) -> DataFrame:
    """Return each topic's total score and positive comment count, with the maximum of each axis."""
    return ranking.select(
        "topic",
        "score_sum",
        "positive_count",
        F.max("score_sum").over(global_window()).alias("max_score_sum"),
        F.max("positive_count").over(global_window()).alias("max_positive_count"),
    )


def top_topics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table of the seven most discussed topics, formatted for display."""
    return table_rows(trending_topics(spark, data_dir))


def sentiment_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stacked bar chart data from the label counts of the ten most discussed topics."""
    return stacked_bars(trending_topics(spark, data_dir))


def sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pie chart data for overall sentiment, with each label's Arabic name."""
    return pie_slices(sentiment_insights(spark, data_dir))


def engagement_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scatter plot data of total score against positive comment count per topic."""
    return scatter_points(trending_topics(spark, data_dir))
