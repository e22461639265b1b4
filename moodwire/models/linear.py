"""The deployed sentiment model: three integer weights per token, summed over the model input."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from moodwire.functions.labels import LABELS, best_label
from moodwire.models.vocabulary import INPUT_LENGTH, PADDING_ID
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.ragged import Ragged
from moodwire.operators.sizing import repartition_if_small
from moodwire.sources.tables import read_table

WEIGHT_COLUMNS = tuple(f"w_{label}" for label in LABELS)


class LinearModel:
    """Scores texts with ``(word, token_id)`` and ``(token_id, w_negative, ...)`` tables.

    A vocabulary word without weights contributes zero but still occupies an input position.
    """

    def __init__(self, vocabulary: DataFrame, weights: DataFrame):
        vector = array(
            *(coalesce(name, lit(0)).cast("bigint") for name in WEIGHT_COLUMNS)
        )
        entries = vocabulary.join(weights, "token_id", "left").withColumn(
            "vector", vector
        )
        self._lexicon = Lexicon(entries, len(LABELS))
        padding = (
            weights.filter(col("token_id") == PADDING_ID)
            .select(*WEIGHT_COLUMNS)
            .first()
        )
        self._padding = np.array(padding or [0] * len(LABELS), dtype=np.int64)

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the ``class_scores`` array and the highest-scoring label as ``sentiment``."""
        padding = self._padding

        def sum_weights(weights: Ragged) -> Ragged:
            inputs = weights.last(INPUT_LENGTH)
            return Ragged.from_matrix(
                inputs.sums() + np.outer(INPUT_LENGTH - inputs.lengths, padding)
            )

        scored = self._lexicon.apply(df, text_col, sum_weights, "class_scores")
        return scored.withColumn("sentiment", best_label(col("class_scores")))

    def label(self, df: DataFrame, text_col: str) -> DataFrame:
        """Predict ``sentiment`` from ``text_col``, treating null text as empty."""
        return self.score(df, text_col).drop("class_scores")


def load_linear_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the linear model saved in ``data_dir``."""
    return LinearModel(
        read_table(spark, data_dir, "tokenizer_words"),
        read_table(spark, data_dir, "token_weights"),
    )


def label_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every raw comment with the deployed model."""
    raw_comments = repartition_if_small(
        read_table(spark, data_dir, "raw_comments"), "seq"
    )
    scored = load_linear_model(spark, data_dir).score(raw_comments, "comment_text")
    scores = (
        col("class_scores")[i].alias(f"{label}_score") for i, label in enumerate(LABELS)
    )
    return scored.select("seq", "id", *scores, "sentiment")
