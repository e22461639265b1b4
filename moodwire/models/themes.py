"""Unsupervised discovery of discussion themes in comments.

Comments are short, so each is assumed to have a single theme. The model is a mixture of word
distributions fitted by expectation maximisation (Nigam et al., 2000), with one Spark pass per
iteration. It has a row for every word that occurs in at least two comments, and downweights very
rare and very common words.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    col,
    desc,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from moodwire.analytics.tallies import global_window, net_sentiment, tally_comments
from moodwire.functions.labels import LABEL_COUNTS
from moodwire.functions.text import words
from moodwire.models.network import softmax
from moodwire.models.vocabulary import Tokenizer
from moodwire.operators.blocks import Blocks, vector_sum
from moodwire.operators.ragged import Ragged
from moodwire.operators.ranking import top_per_group
from moodwire.schemas import INT, build_schema
from moodwire.sources.tables import read_current_comments
from moodwire.workspace import checkpoint_dataframe

_SMOOTHING = 0.1
_WORDS_SHOWN = 10
_COMMENTS_PER_BLOCK = 50_000

# Lower and upper document frequency thresholds at which a word's weight is halved.
_RARE_WORD_COUNT = 20
_COMMON_SHARE = 0.05

# Sentinel feature present in every comment. Its counts are the theme sizes.
_ANY = -1


def _build_weighted_vocabulary(comments: DataFrame, num_comments: int) -> DataFrame:
    """Return each ``word`` in multiple comments with an id, its ``count`` and a ``weight`` below 1.

    Very common words do not discriminate between themes. Very rare words would only bias their
    comments towards their random initial theme.
    """
    word = explode(array_distinct(words("user_comment"))).alias("word")
    word_counts = comments.select(word).groupBy("word").count().filter(col("count") > 1)
    doc_freq = col("count")
    rare_threshold = min(_RARE_WORD_COUNT, math.sqrt(num_comments) / 6)
    weight = (
        1
        / (1 + (rare_threshold / doc_freq) ** 2)
        / (1 + (doc_freq / num_comments / _COMMON_SHARE) ** 2)
    )
    return word_counts.withColumns(
        {"feature": monotonically_increasing_id(), "weight": weight}
    )


def _log_probabilities(
    counts: DataFrame, vocabulary: DataFrame, themes: int
) -> DataFrame:
    """Compute per-theme feature probabilities (``chances``) and weighted logs (``vector``)."""
    weighted = counts.join(vocabulary.drop("count"), "feature", "left").fillna(
        {"weight": 1.0}
    )
    smoothed = transform("vector", lambda count: (count + _SMOOTHING) * col("weight"))
    checkpointed = checkpoint_dataframe(weighted.withColumn("vector", smoothed))
    is_word = col("feature") != _ANY
    sums = dict(
        checkpointed.groupBy(is_word).agg(vector_sum("vector", themes)).collect()
    )
    prior_totals = [sum(sums.get(False, [1.0]))] * themes
    totals = when(is_word, lit(sums.get(True, prior_totals))).otherwise(
        lit(prior_totals)
    )
    normalized = checkpointed.withColumn(
        "chances", zip_with("vector", totals, lambda count, total: count / total)
    )
    return normalized.withColumn(
        "vector", transform("chances", lambda prob: log(prob) * col("weight"))
    )


def _theme_scores(texts: Ragged, weights: np.ndarray) -> np.ndarray:
    return Ragged(weights[texts.values], texts.lengths).sums()


def _expected_counts(_: pa.Table, texts: Ragged, weights: np.ndarray) -> np.ndarray:
    """Run the E-step on one block: count features, weighted by each comment's theme posterior."""
    return texts.totals_per_id(softmax(_theme_scores(texts, weights)), len(weights))


def _with_theme(
    rows: pa.Table, texts: Ragged, weights: np.ndarray, _: pa.Array
) -> pa.Table:
    theme_ids = np.where(
        texts.lengths > 1, _theme_scores(texts, weights).argmax(axis=1) + 1, 0
    )
    metadata = rows.drop_columns(["features", "block"])
    return metadata.append_column("theme_no", pa.array(theme_ids, pa.int32()))


def _random_counts(vocabulary: DataFrame, themes: int, seed: int) -> DataFrame:
    """Initialize equal-sized themes by randomly perturbing the overall word counts."""
    theme_ids = sequence(lit(1), lit(themes))
    noise = transform(
        theme_ids, lambda theme: xxhash64("word", theme, lit(seed)) / 2.0**64
    )
    perturbed = transform(noise, lambda x: col("count") * (1 + x) / themes)
    theme_sizes = vocabulary.sparkSession.range(_ANY, _ANY + 1).select(
        "id", lit([1.0] * themes)
    )
    return vocabulary.select("feature", perturbed.alias("vector")).union(theme_sizes)


def _distinctive_words(weights: DataFrame, themes: int) -> list[list[str]]:
    """Return each theme's top words by divergence from the mean. Theme 0 gets an empty list."""
    mean_prob = aggregate("chances", lit(0.0), lambda acc, x: acc + x) / themes
    exploded = weights.dropna(subset="word").select(
        "word", mean_prob.alias("average"), posexplode("chances")
    )
    divergence = col("col") * log(col("col") / col("average"))
    top_words = top_per_group(
        exploded, ["pos"], [desc(divergence), "word"], _WORDS_SHOWN, "place"
    )
    ranked_rows = sorted(top_words.select("pos", "place", "word").collect())
    return [
        [row.word for row in ranked_rows if row.pos == theme]
        for theme in range(-1, themes)
    ]


def find_themes(
    comments: DataFrame, themes: int = 12, iterations: int = 15, seed: int = 0
) -> DataFrame:
    """Cluster comments into themes and report each theme's top words, sentiment and main section.

    Each comment is assigned to its most likely theme. Comments that share no word with any other
    comment are assigned to theme 0.
    """
    comments = checkpoint_dataframe(
        comments.select("id", "topic", "score", "sentiment", "user_comment")
    )
    num_comments = comments.count()
    vocabulary = checkpoint_dataframe(
        _build_weighted_vocabulary(comments, num_comments)
    )
    encoded = (
        Tokenizer(vocabulary.withColumnRenamed("feature", "token_id"))
        .known_ids(comments, "user_comment", "features")
        .withColumn(
            "features", array_union("features", array(lit(_ANY).cast("bigint")))
        )
        .drop("user_comment")
    )
    blocks = Blocks(
        encoded, "id", max(2, math.ceil(num_comments / _COMMENTS_PER_BLOCK))
    )
    weights = _log_probabilities(
        _random_counts(vocabulary, themes, seed), vocabulary, themes
    )
    for _ in range(iterations if num_comments else 0):
        weights = _log_probabilities(
            blocks.add_up(weights, _expected_counts, themes), vocabulary, themes
        )

    assignments = blocks.apply(
        weights,
        _with_theme,
        build_schema(encoded.drop("features").schema, theme_no=INT),
    )
    theme_words = lit(_distinctive_words(weights, themes))
    return (
        tally_comments(assignments, ["theme_no", "topic"])
        .groupBy("theme_no")
        .agg(
            *(F.sum(name).alias(name) for name in ("comments", *LABEL_COUNTS)),
            F.max(struct("comments", "topic")).alias("main"),
        )
        .select(
            "theme_no",
            theme_words.cast("array<array<string>>")[col("theme_no")].alias("words"),
            "comments",
            (col("comments") / F.sum("comments").over(global_window())).alias(
                "comment_share"
            ),
            *LABEL_COUNTS,
            net_sentiment().alias("net_sentiment"),
            col("main.topic").alias("main_topic"),
            (col("main.comments") / col("comments")).alias("main_topic_share"),
        )
    )


def discussion_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover themes across the site's sections, with each theme's words, size and sentiment."""
    return find_themes(read_current_comments(spark, data_dir))
