"""Daily trends in topic volume and sentiment.

Comments are pre-aggregated by day, so each window partition holds at most one row per day.
"""

from collections.abc import Set
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    inline,
    lead,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
)

from moodwire.analytics.tallies import (
    TALLY_SCHEMA,
    global_window,
    net_sentiment,
    rank_topics,
    tally_comments,
)
from moodwire.functions.labels import LABEL_COUNTS
from moodwire.functions.time import DAY, elapsed_micros, utc_day
from moodwire.operators.ranking import latest_per_key
from moodwire.sources.tables import (
    get_first_observations,
    read_current_comments,
    read_master_history,
    read_table,
)


def _daily_tallies(comments: DataFrame) -> DataFrame:
    valid_comments = comments.dropna(subset=["topic", "created_at"])
    return tally_comments(
        valid_comments, ["topic", utc_day("created_at").alias("seen_day")]
    )


def _calendar_day_window(start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy("topic")
        .orderBy(unix_date("seen_day"))
        .rangeBetween(start, end)
    )


def daily_sentiment(comments: DataFrame) -> DataFrame:
    """Compute net sentiment per topic and UTC day, with previous-day and rolling 7-day values."""
    net_count = col("positive_count") - col("negative_count")

    def net_sentiment_over(window: WindowSpec) -> Column:
        return F.sum(net_count).over(window) / F.sum("comments").over(window)

    return _daily_tallies(comments).select(
        "topic",
        "seen_day",
        "comments",
        *LABEL_COUNTS,
        net_sentiment().alias("net_sentiment"),
        net_sentiment_over(_calendar_day_window(-1, -1)).alias("previous_net"),
        net_sentiment_over(_calendar_day_window(-6, 0)).alias("week_net"),
    )


def find_spikes(
    comments: DataFrame, min_comments: int = 10, min_increase: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Flag days whose negative share exceeds the preceding week's by at least ``min_increase``.

    Both the day and its baseline week must have at least ``min_comments`` comments, to avoid false
    positives on low-volume topics.
    """
    baseline_window = _calendar_day_window(-7, -1)
    daily_counts = _daily_tallies(comments).select(
        "topic",
        "seen_day",
        "comments",
        col("negative_count").alias("negatives"),
        coalesce(F.sum("comments").over(baseline_window), lit(0)).alias(
            "base_comments"
        ),
        coalesce(F.sum("negative_count").over(baseline_window), lit(0)).alias(
            "base_negatives"
        ),
    )
    # Cross-multiply the shares as decimals so an increase exactly at the threshold is flagged.
    total, negatives, base_total, base_negatives = (
        col(name).cast("decimal(18, 0)") for name in daily_counts.columns[2:]
    )
    increase = negatives * base_total - base_negatives * total
    meets_threshold = (
        increase * min_increase.denominator
        >= total * base_total * min_increase.numerator
    )
    return daily_counts.withColumn(
        "is_spike", (least(total, base_total) >= min_comments) & meets_threshold
    )


def momentum(observations: DataFrame, window_micros: int = DAY) -> DataFrame:
    """Compare each topic's count of newly observed comments across the last two time windows.

    Windows are measured back from the latest observation. ``gain`` is the difference between the
    two counts and determines the rank; ``growth`` is the gain relative to the earlier count.
    """
    latest_timestamp = observations.agg(F.max("created_at")).scalar()
    age = col("age")
    rank_window = global_window().orderBy(desc("gain"), "topic")
    return (
        get_first_observations(observations)
        .withColumn("age", elapsed_micros("created_at", latest_timestamp))
        .filter(col("topic").isNotNull() & (age < 2 * window_micros))
        .groupBy("topic")
        .agg(
            count_if(age < window_micros).alias("recent"),
            count_if(age >= window_micros).alias("earlier"),
        )
        .withColumn("gain", col("recent") - col("earlier"))
        .withColumn("growth", try_divide("gain", "earlier"))
        .withColumn("momentum_rank", row_number().over(rank_window).cast("bigint"))
    )


def daily_rankings(
    change_log: DataFrame, epoch_days: Set[int] | None = None
) -> DataFrame:
    """Compute the end-of-day topic ranking for every day present in the change log.

    Each version is added on the day it is written and retracted on the day it is superseded.
    Cumulative sums of these deltas give each day's snapshot without reprocessing the log per day.

    Pass all of the log's days as ``epoch_days`` (days since 1970), if known, to avoid another scan.
    """
    versions = change_log.filter(col("created_at").isNotNull()).withColumn(
        "day", utc_day("created_at")
    )
    comment_window = Window.partitionBy("id").orderBy("day")
    effective_versions = (
        latest_per_key(versions, ["id", "day"], ["seq"])
        .withColumn("highest_seq", F.max("seq").over(comment_window))
        .filter(col("seq") == col("highest_seq"))
        .withColumn("replaced_on", lead("day").over(comment_window))
    )
    deltas = array(
        struct(col("day").alias("changed_on"), lit(1).alias("sign")),
        struct(col("replaced_on").alias("changed_on"), lit(-1).alias("sign")),
    )
    changes = effective_versions.select("*", inline(deltas)).filter(
        col("changed_on").isNotNull()
    )

    topic_window = Window.partitionBy("topic").orderBy("changed_on")
    running_totals = tally_comments(
        changes, ["topic", "changed_on"], col("sign")
    ).select(
        "topic",
        "changed_on",
        lead("changed_on").over(topic_window).alias("next_change"),
        *(F.sum(name).over(topic_window).alias(name) for name in TALLY_SCHEMA.names),
    )

    if epoch_days is None:
        calendar = (
            versions.select("day")
            .distinct()
            .agg(sort_array(collect_list("day")))
            .scalar()
        )
    else:
        dates = [date_from_unix_date(lit(day)) for day in sorted(epoch_days)]
        calendar = array(*dates).cast("array<date>")
    start = array_position("calendar", col("changed_on"))
    stop = coalesce(
        array_position("calendar", col("next_change")), size("calendar") + 1
    )
    effective_days = F.slice("calendar", start.cast("int"), (stop - start).cast("int"))
    daily_snapshots = (
        running_totals.filter(col("comments") > 0)
        .withColumn("calendar", calendar)
        .withColumn("as_of_day", explode(effective_days))
    )
    return rank_topics(daily_snapshots, within=["as_of_day"])


def sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's daily sentiment, with previous-day and rolling 7-day values."""
    return daily_sentiment(read_current_comments(spark, data_dir))


def negative_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in each topic's negative sentiment relative to the preceding week."""
    return find_spikes(read_current_comments(spark, data_dir))


def topic_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics by the change in new comment volume between the last two 24-hour periods."""
    return momentum(read_table(spark, data_dir, "raw_comments"))


def trending_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the historical end-of-day topic rankings."""
    return daily_rankings(read_master_history(spark, data_dir))
