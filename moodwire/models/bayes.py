"""Multinomial naive Bayes with add-one smoothing, trained from word counts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    arrays_zip,
    col,
    count_if,
    explode,
    inline,
    lit,
    log,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from moodwire.functions.labels import best_label
from moodwire.functions.text import words
from moodwire.models.examples import quarantine_invalid_examples, training_examples
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.sizing import repartition_if_small
from moodwire.schemas import DOUBLE, LONG, STRING, build_schema
from moodwire.sources.tables import read_table
from moodwire.stores.batches import empty_dataframe, save_table
from moodwire.workspace import checkpoint_dataframe, resolve_job_dir, run_concurrently

# One row per vocabulary word, with a count and a log likelihood per label. A single row with a null
# word stores the label names, their example counts and their log priors.
PARAMETERS_SCHEMA = build_schema(
    word=STRING,
    labels=ArrayType(STRING),
    counts=ArrayType(LONG),
    log_weights=ArrayType(DOUBLE),
)

# Log scores that differ by less than this count as tied, to allow for floating-point error.
TIE_TOLERANCE = 1e-9


def fit_bayes(examples: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """Fit a model that predicts the non-null ``label_col`` from ``text_col``.

    The returned parameters follow ``PARAMETERS_SCHEMA``. They are dense, which suits a small number
    of labels; ``sparse_bayes`` implements the same model for many labels.
    """
    labels = sorted(row[0] for row in examples.select(label_col).distinct().collect())
    if not labels:
        return empty_dataframe(examples.sparkSession, PARAMETERS_SCHEMA)

    classes = range(len(labels))
    vocabulary = checkpoint_dataframe(
        examples.withColumn("class_no", array_position(lit(labels), col(label_col)) - 1)
        .withColumn(
            "word", explode(array_append(words(text_col), lit(None).cast(STRING)))
        )
        .groupBy("word")
        .agg(array(*(count_if(col("class_no") == i) for i in classes)).alias("counts"))
    )
    is_word = col("word").isNotNull()
    class_sizes, totals, vocab_size = vocabulary.agg(
        F.max(when(~is_word, col("counts"))),
        array(*(F.sum(col("counts")[i]) for i in classes)),
        F.count("word"),
    ).first()

    lengths = lit(
        [float(total - size + vocab_size) for size, total in zip(class_sizes, totals)]
    )
    likelihoods = zip_with(
        "counts", lengths, lambda count, length: log((count + 1) / length)
    )
    priors = lit([math.log(size / sum(class_sizes)) for size in class_sizes])
    return vocabulary.select(
        "word",
        when(~is_word, lit(labels)).alias("labels"),
        "counts",
        when(is_word, likelihoods).otherwise(priors).alias("log_weights"),
    )


def _log_priors(parameters: DataFrame) -> dict[str, float]:
    prior_rows = parameters.filter(col("word").isNull()).collect()
    return (
        dict(zip(prior_rows[0].labels, prior_rows[0].log_weights)) if prior_rows else {}
    )


class BayesModel:
    """Predicts from a ``PARAMETERS_SCHEMA`` table. Ties go to the label that sorts first."""

    def __init__(self, parameters: DataFrame):
        self._priors = _log_priors(parameters)
        entries = parameters.withColumnRenamed("log_weights", "vector")
        self._lexicon = Lexicon(entries, len(self._priors)) if self._priors else None

    def label(self, df: DataFrame, text_col: str, into: str = "sentiment") -> DataFrame:
        """Predict the column ``into`` from the full text. An empty model returns no rows."""
        if self._lexicon is None:
            return df.withColumn(into, lit(None).cast(STRING)).filter(lit(False))
        scored = self._lexicon.add_up(
            df, text_col, list(self._priors.values()), "_scores"
        )
        prediction = best_label(col("_scores"), list(self._priors), TIE_TOLERANCE)
        return scored.withColumn(into, prediction).drop("_scores")


def weights_per_label(parameters: DataFrame) -> DataFrame:
    """Explode a sentiment model's parameters into one readable row per label and word."""
    priors = _log_priors(parameters)
    per_label = arrays_zip(
        lit(list(priors)).cast(ArrayType(STRING)),
        "counts",
        "log_weights",
        lit(list(priors.values())).cast(ArrayType(DOUBLE)),
    )
    names = ("sentiment", "occurrences", "log_likelihood", "log_prior")
    exploded = parameters.dropna(subset=["word"]).select(
        "word", inline(per_label).alias(*names)
    )
    return exploded.select("sentiment", "word", *names[1:])


def train_and_save(examples: DataFrame, home: str) -> DataFrame:
    """Fit a sentiment model to the training examples, then save and return its parameters."""
    parameters, _ = run_concurrently(
        examples.sparkSession,
        lambda: fit_bayes(
            repartition_if_small(training_examples(examples), "example_id"),
            "comment_text",
            "sentiment",
        ),
        lambda: quarantine_invalid_examples(examples, home),
    )
    return save_table(parameters, home, "sentiment_model")


def train_sentiment(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Train and save the baseline sentiment model, and return its weights per label and word."""
    examples = read_table(spark, data_dir, "labelled_comments")
    return weights_per_label(train_and_save(examples, resolve_job_dir(spark, home)))
