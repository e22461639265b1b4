"""Additive aggregates (tallies) used by most reports, and the topic ranking derived from them.

Tallies can be added and subtracted, so batch reports, daily history and streaming jobs share one
definition of every metric.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from moodwire.functions.display import percentage
from moodwire.functions.labels import DISPLAY_LABELS, LABEL_COUNTS
from moodwire.schemas import LONG, build_schema

# The score total is a decimal so that it cannot overflow and retractions are exact.
TALLY_SCHEMA = build_schema(
    comments=LONG,
    times_mentioned=LONG,
    scored=LONG,
    score_total=DecimalType(38, 0),
    **dict.fromkeys(LABEL_COUNTS, LONG),
)
TOPIC_METRICS = ("times_mentioned", "score_sum", "mean_score", *LABEL_COUNTS)


def tally_columns(sign: Column | None = None) -> list[Column]:
    """Return the aggregate expressions for ``TALLY_SCHEMA``. A ``sign`` of -1 retracts a comment.

    ``comments`` counts all rows, ``times_mentioned`` those with an id and ``scored`` those with a
    score. Null or invalid labels are excluded from all three label counts.
    """
    sign = lit(1) if sign is None else sign

    def count_where(condition: Column, name: str) -> Column:
        return F.sum(when(condition, sign).otherwise(0)).alias(name)

    score = coalesce("score", lit(0)).cast("decimal(19, 0)")
    return [
        F.sum(sign).alias("comments"),
        count_where(col("id").isNotNull(), "times_mentioned"),
        count_where(col("score").isNotNull(), "scored"),
        F.sum(when(sign < 0, -score).otherwise(score)).alias("score_total"),
        *(
            count_where(col("sentiment") == label, f"{label}_count")
            for label in DISPLAY_LABELS
        ),
    ]


def tally_comments(
    comments: DataFrame, keys: Sequence[Column | str], sign: Column | None = None
) -> DataFrame:
    """Group comments by ``keys`` and compute the ``TALLY_SCHEMA`` columns."""
    return comments.groupBy(*keys).agg(*tally_columns(sign))


def global_window() -> WindowSpec:
    """Return an unpartitioned window.

    Use it only on small summaries (one row per site section, label or day), never on comments.
    """
    return Window.partitionBy()


def rank_topics(tallies: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank the non-null topics in per-topic tallies by mentions, with their ``TOPIC_METRICS``.

    Ties are broken by ascending topic name. Topics are compared exactly, so spellings that differ
    in case, whitespace or Unicode form are ranked separately.
    """
    rank_window = Window.partitionBy(*within).orderBy(desc("times_mentioned"), "topic")
    return (
        with_score_metrics(tallies)
        .filter(col("topic").isNotNull())
        .withColumn("topic_rank", row_number().over(rank_window).cast("bigint"))
        .select(*within, "topic", "topic_rank", *TOPIC_METRICS)
    )


def with_score_metrics(tallies: DataFrame) -> DataFrame:
    """Add ``score_sum`` and ``mean_score``; the mean is null for a group without scores."""
    score_sum = col("score_total").cast("double")
    return tallies.withColumns(
        {"score_sum": score_sum, "mean_score": try_divide(score_sum, "scored")}
    )


def label_shares() -> Column:
    """Aggregate tallies into one ``(sentiment, total, percentage)`` per label, in display order.

    The denominator includes unlabelled comments. The result is null if there are no comments.
    """
    shares = [
        struct(
            lit(label).alias("sentiment"),
            F.sum(count_col).alias("total"),
            percentage(F.sum(count_col), F.sum("comments")).alias("percentage"),
        )
        for label, count_col in zip(DISPLAY_LABELS, LABEL_COUNTS)
    ]
    return when(F.sum("comments") > 0, array(*shares))


def net_sentiment() -> Column:
    """Return a tally's positive minus negative comments as a fraction of all its comments."""
    return (col("positive_count") - col("negative_count")) / col("comments")
