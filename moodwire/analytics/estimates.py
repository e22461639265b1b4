"""Approximate reports that trade a documented error bound for a much smaller shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    shiftrightunsigned,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from moodwire.functions.labels import LABELS
from moodwire.functions.text import words
from moodwire.functions.time import utc_day
from moodwire.models import Labeller
from moodwire.models.saved import DEPLOYED, ModelChoice, open_model
from moodwire.operators.sizing import broadcast_if_small, repartition_if_small
from moodwire.sources.tables import (
    get_current_comments,
    read_current_comments,
    read_master_writes,
    read_table,
)
from moodwire.workspace import checkpoint_dataframe

# 2**14 registers give a standard error of 0.8%, a sixth of the 5% error tolerance.
_HLL_BITS = 14

# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000

# A frequent-items sketch of this size overcounts by less than 0.05% of the total word count.
_TRACKED_WORDS = 6000
_SKETCH_BUCKETS = 64

# By Hoeffding's bound, a share from this many samples is off by 0.03 with probability below 1e-7.
_SAMPLES_PER_TOPIC = 10_000


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch, hashing values first because the sketch would skip empty strings."""
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _HLL_BITS
    )


def approx_distinct_counts(observations: DataFrame) -> DataFrame:
    """Estimate distinct comments and articles per topic and day to within 5%.

    Rolling seven-day comment counts are computed by merging the daily sketches.
    """
    week_window = (
        Window.partitionBy("topic").orderBy(unix_date("seen_day")).rangeBetween(-6, 0)
    )
    return (
        observations.dropna(subset=["topic", "created_at"])
        .groupBy("topic", utc_day("created_at").alias("seen_day"))
        .agg(
            count("*").alias("sightings"),
            _distinct_sketch("id").alias("ids"),
            _distinct_sketch("article_url").alias("urls"),
        )
        .select(
            "topic",
            "seen_day",
            "sightings",
            hll_sketch_estimate("ids").alias("day_comments"),
            hll_sketch_estimate("urls").alias("day_articles"),
            hll_sketch_estimate(hll_union_agg("ids").over(week_window)).alias(
                "week_comments"
            ),
        )
    )


def score_quantiles(
    comments: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate the given score percentiles per topic, with a rank error of at most 0.1%."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        comments.dropna(subset=["topic", "score"])
        .groupBy("topic")
        .agg(
            count("*").alias("scored"),
            percentile_approx("score", probabilities, _QUANTILE_ACCURACY).alias(
                "score"
            ),
        )
        .withColumn("percent_point", lit(list(percentiles)))
        .select("topic", "scored", inline(arrays_zip("percent_point", "score")))
        .select("topic", "percent_point", "scored", "score")
    )


def frequent_words(observations: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find every word that makes up at least ``1 / inverse_support`` of its topic's words.

    Each task shuffles one fixed-size sketch per topic instead of its vocabulary, and sketches are
    merged in two stages. Counts are never underestimated, so no frequent word is missed.
    """
    max_tracked = lit(_TRACKED_WORDS)
    bucket = spark_partition_id() % _SKETCH_BUCKETS
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    return (
        repartition_if_small(observations.filter(col("topic").isNotNull()), "seq")
        .withColumn("lane", bucket)
        .select("topic", "lane", explode(words("comment_text")).alias("word"))
        .groupBy("topic", "lane")
        .agg(
            count("*").alias("topic_words"),
            call_function("approx_top_k_accumulate", col("word"), max_tracked).alias(
                "sketch"
            ),
        )
        .groupBy("topic")
        .agg(
            F.sum("topic_words").alias("topic_words"),
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
        .select("topic", "topic_words", inline(top_k).alias("word", "occurrences"))
        .filter(col("occurrences") * inverse_support >= col("topic_words"))
        .select("topic", "word", "topic_words", "occurrences")
    )


def estimate_label_shares(
    log: DataFrame, model: Labeller, sample_size: int = _SAMPLES_PER_TOPIC
) -> DataFrame:
    """Estimate label shares under ``model`` from about ``sample_size`` comments per topic.

    Smaller topics are labelled in full. Sampling uses keys alone, so only the texts of sampled
    comments are shuffled and labelled.
    """
    keys = checkpoint_dataframe(
        get_current_comments(log).dropna(subset=["topic"]).select("seq", "topic")
    )
    topic_counts = checkpoint_dataframe(
        keys.groupBy("topic").agg(count("*").alias("comments"))
    )
    uniform_hash = shiftrightunsigned(xxhash64("seq"), 11) / 2.0**53
    is_sampled = uniform_hash < sample_size / col("comments")
    sampled = keys.join(broadcast_if_small(topic_counts), "topic").filter(is_sampled)
    texts = (
        log.select("seq", "user_comment")
        .join(broadcast_if_small(sampled), "seq")
        .distinct()
    )

    shares = [
        avg((col("sentiment") == label).cast("int")).alias(label) for label in LABELS
    ]
    return (
        model.label(texts, "user_comment")
        .groupBy("topic", "comments")
        .agg(*shares)
        .unpivot(["topic", "comments"], list(LABELS), "sentiment", "estimated_share")
        .select("topic", "sentiment", "comments", "estimated_share")
    )


def approx_distinct_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct comments and articles per topic, daily and over a rolling week."""
    return approx_distinct_counts(read_table(spark, data_dir, "raw_comments"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per topic to show the spread that the mean does not capture."""
    return score_quantiles(read_current_comments(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.5% of all words in each topic's raw comments."""
    return frequent_words(read_table(spark, data_dir, "raw_comments"))


def approx_sentiment_shares(
    spark: SparkSession, data_dir: str, model: ModelChoice = DEPLOYED
) -> DataFrame:
    """Estimate a model's sentiment shares per topic without labelling every comment."""
    return estimate_label_shares(
        read_master_writes(spark, data_dir), open_model(spark, data_dir, model)
    )
