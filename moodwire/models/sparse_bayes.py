"""Multinomial naive Bayes for any number of labels, using sparse ``(word, label)`` counts.

A label's score is a baseline that depends only on the text's number of in-vocabulary words, plus a
bonus for each word seen with that label in training. The predicted label therefore has either a
bonus or the highest baseline, which avoids a cross join between texts and labels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    lit,
    log,
    log1p,
    min_by,
    size,
    struct,
    transform,
)

from moodwire.functions.text import words
from moodwire.operators.sizing import broadcast_if_small
from moodwire.workspace import checkpoint_dataframe

# Round scores to this many decimal places so that floating-point error does not break ties.
_DECIMALS = 9


def _label_sort_key(
    label_stats: Column, num_known_words: Column, bonus: Column
) -> Column:
    """Build a sort key that orders by descending score and breaks ties by label name."""
    score = (
        log(label_stats["examples"])
        - num_known_words * log(label_stats["mass"])
        + bonus
    )
    return struct(
        F.round(-score, _DECIMALS).alias("loss"), label_stats["name"].alias("name")
    )


def predict_sparse(
    examples: DataFrame,
    df: DataFrame,
    text_col: str,
    label_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Train on ``examples``; return each ``df`` row's unique ``keys`` and predicted ``label``."""
    tokenized = examples.select(
        col(label_col).alias("name"), words(text_col).alias("words")
    )
    occurrences = tokenized.select("name", explode("words").alias("word"))
    counts = checkpoint_dataframe(occurrences.groupBy("word", "name").count())
    vocabulary = checkpoint_dataframe(counts.select("word").distinct())
    smoothed_total = greatest(F.sum(size("words")) + vocabulary.count(), lit(1)).alias(
        "mass"
    )
    labels = checkpoint_dataframe(
        tokenized.groupBy("name").agg(count("*").alias("examples"), smoothed_total)
    )

    row_key = struct(*keys).alias("row")
    input_words = df.select(row_key, explode(words(text_col)).alias("word"))
    known_words = checkpoint_dataframe(
        input_words.join(broadcast_if_small(vocabulary), "word", "semi")
    )
    lengths = checkpoint_dataframe(
        known_words.unionByName(df.select(row_key), allowMissingColumns=True)
        .groupBy("row")
        .agg(count("word").alias("known_words"))
    )
    label_stats = struct("mass", "name", "examples")
    num_known_words = col("known_words")
    bonus_scores = (
        known_words.join(broadcast_if_small(counts), "word")
        .groupBy("row", "name")
        .agg(F.sum(log1p("count")).alias("bonus"))
        .join(broadcast_if_small(labels), "name")
        .join(lengths, "row")
        .select(
            "row",
            _label_sort_key(label_stats, num_known_words, col("bonus")).alias(
                "standing"
            ),
        )
    )
    # Among labels with the same example count, the best baseline belongs to the one with the lowest
    # mass, or to the first by name if the text has no known words. With n examples there are at
    # most sqrt(2n) distinct example counts.
    min_by_mass = F.min(label_stats)
    min_by_name = min_by(label_stats, "name")
    best_per_count = labels.groupBy("examples").agg(
        array(min_by_mass, min_by_name).alias("best")
    )
    candidates = best_per_count.agg(flatten(collect_list("best"))).scalar()
    baselines = transform(
        "contenders", lambda stats: _label_sort_key(stats, num_known_words, lit(0.0))
    )
    baseline_scores = lengths.withColumn("contenders", candidates).select(
        "row", array_min(baselines)
    )
    predictions = (
        bonus_scores.union(baseline_scores)
        .groupBy("row")
        .agg(F.min("standing")["name"].alias("label"))
    )
    return predictions.select("row.*", "label")
