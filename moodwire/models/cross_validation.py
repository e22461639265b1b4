"""Cross-validation of the naive Bayes model, with all folds trained in one pass.

Counts are additive, so each fold's training counts are the overall counts minus its own.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    log,
    row_number,
    struct,
    when,
)

from moodwire.functions.labels import LABELS, best_label
from moodwire.functions.text import words
from moodwire.models.bayes import TIE_TOLERANCE
from moodwire.models.examples import read_examples, valid_examples
from moodwire.operators.sizing import broadcast_if_small
from moodwire.workspace import checkpoint_dataframe


def _terms(examples: DataFrame) -> DataFrame:
    """Explode examples into one row per word, plus an empty-word sentinel row per example."""
    word = explode(array_append(words("comment_text"), "")).alias("word")
    return examples.select("fold_no", "example_id", "sentiment", word)


def _sum_over_other_folds(count: Column, window: WindowSpec) -> Column:
    return F.sum(count).over(window) - count


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count each word by label, both within each fold (``own``) and outside it (``other``)."""
    fold_counts = [count_if(col("sentiment") == label) for label in LABELS]
    window = Window.partitionBy("word")
    return (
        _terms(examples)
        .groupBy("fold_no", "word")
        .agg(
            array(*fold_counts).alias("own"),
            array(
                *(_sum_over_other_folds(count, window) for count in fold_counts)
            ).alias("other"),
            (row_number().over(window.orderBy("fold_no")) == 1).alias("is_first_fold"),
        )
    )


def _smoothed_lengths(counts: DataFrame) -> DataFrame:
    """For each fold, return the other folds' total words per label plus their vocabulary size."""
    is_word = col("word") != ""
    window = Window.partitionBy()
    total_vocab_size = F.sum(count_if(is_word & col("is_first_fold"))).over(window)
    vocab_size = total_vocab_size - count_if(is_word & (array_max("other") == 0))
    lengths = [
        _sum_over_other_folds(F.sum(when(is_word, col("own")[i]).otherwise(0)), window)
        for i in range(len(LABELS))
    ]
    return counts.groupBy("fold_no").agg(
        array(*(length + vocab_size for length in lengths)).alias("lengths")
    )


def _fold_weights(examples: DataFrame) -> DataFrame:
    """Compute a log weight per label for each word of a fold that also occurs in other folds.

    The empty-word row stores the log priors, which are null for labels absent from the other folds.
    """
    counts = checkpoint_dataframe(_word_counts(examples))
    train_counts = [col("other")[i] for i in range(len(LABELS))]
    is_prior = col("word") == ""
    probabilities = [
        when(is_prior, count / sum(train_counts)).otherwise(
            (count + 1) / col("lengths")[i]
        )
        for i, count in enumerate(train_counts)
    ]
    return (
        counts.filter(sum(train_counts) > 0)
        .join(_smoothed_lengths(counts), "fold_no")
        .select(
            "fold_no",
            "word",
            *(
                log(probability).alias(label)
                for probability, label in zip(probabilities, LABELS)
            ),
        )
    )


def confusion_by_fold(examples: DataFrame) -> DataFrame:
    """Return all nine cells of the confusion matrix for each fold of valid examples."""
    weights = broadcast_if_small(checkpoint_dataframe(_fold_weights(examples)))
    scores = [F.sum(coalesce(label, lit(float("-inf")))) for label in LABELS]
    predictions = (
        _terms(examples)
        .join(weights, ["fold_no", "word"])
        .groupBy("fold_no", "example_id", "sentiment")
        .agg(array(*scores).alias("scores"))
        .withColumn("predicted", best_label(col("scores"), slack=TIE_TOLERANCE))
    )
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            count_if(
                (col("sentiment") == actual) & (col("predicted") == predicted)
            ).alias("examples"),
        )
        for actual in LABELS
        for predicted in LABELS
    ]
    matrices = predictions.groupBy("fold_no").agg(array(*cells).alias("cells"))
    return matrices.select("fold_no", inline("cells"))


def cross_validate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a retrained model's performance, with a confusion matrix per held-out fold."""
    return confusion_by_fold(valid_examples(read_examples(spark, data_dir)))
