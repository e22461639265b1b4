"""Scoring with a saved recurrent network: embedding, tanh recurrence, dense layer and softmax."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from moodwire.functions.labels import LABELS, best_label
from moodwire.models.vocabulary import INPUT_LENGTH, PADDING_ID
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.ragged import Ragged
from moodwire.operators.sizing import repartition_if_small
from moodwire.sources.tables import read_table

NETWORK_TABLES = ("tokenizer_words", "token_weights", "network_layers")
LAYERS = ("recurrent", "dense", "bias")


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _final_states(
    embeddings: Ragged, padding: np.ndarray, recurrent: np.ndarray
) -> np.ndarray:
    """Compute the final hidden state of each text, vectorised over the batch.

    Inputs are left-padded, so the state after the padding depends only on the padding length. These
    states are precomputed, and each text takes only as many steps as it has words.
    """
    padding_states = np.zeros((INPUT_LENGTH + 1, len(padding)))
    for step in range(INPUT_LENGTH):
        padding_states[step + 1] = np.tanh(padding + padding_states[step] @ recurrent)
    states = padding_states[INPUT_LENGTH - embeddings.lengths]
    ends = embeddings.ends
    for remaining in range(embeddings.lengths.max(initial=0), 0, -1):
        active = np.flatnonzero(embeddings.lengths >= remaining)
        inputs = embeddings.values[ends[active] - remaining]
        states[active] = np.tanh(inputs + states[active] @ recurrent)
    return states


class RecurrentModel:
    """Scores texts with ``(word, token_id)``, ``(token_id, embedding)`` and ``(layer, weights)``.

    Matrices are stored in row-major order. Missing embeddings default to the zero vector.
    """

    def __init__(self, vocabulary: DataFrame, embeddings: DataFrame, layers: DataFrame):
        required_layers = layers.filter(col("layer").isin(*LAYERS))
        layer_weights = {row.layer: row.weights for row in required_layers.collect()}
        self._bias = np.array(layer_weights["bias"])
        self._dense = np.reshape(layer_weights["dense"], (-1, len(LABELS)))
        hidden_size = len(self._dense)
        self._recurrent = np.reshape(
            layer_weights["recurrent"], (hidden_size, hidden_size)
        )

        padding = embeddings.filter(col("token_id") == PADDING_ID).first()
        self._padding = (
            np.array(padding.embedding) if padding else np.zeros(hidden_size)
        )
        vector = coalesce(
            col("embedding").cast("array<double>"), lit([0.0] * hidden_size)
        )
        entries = vocabulary.join(embeddings, "token_id", "left").withColumn(
            "vector", vector
        )
        self._lexicon = Lexicon(entries, hidden_size)

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the ``probabilities`` array and the most probable label as ``sentiment``."""
        padding = self._padding
        recurrent = self._recurrent
        dense = self._dense
        bias = self._bias

        def forward(embeddings: Ragged) -> Ragged:
            states = _final_states(embeddings.last(INPUT_LENGTH), padding, recurrent)
            return Ragged.from_matrix(softmax(states @ dense + bias))

        scored = self._lexicon.apply(df, text_col, forward, "probabilities")
        return scored.withColumn("sentiment", best_label(col("probabilities")))

    def label(self, df: DataFrame, text_col: str) -> DataFrame:
        """Predict ``sentiment`` from ``text_col``, treating null text as empty."""
        return self.score(df, text_col).drop("probabilities")


def load_recurrent_model(spark: SparkSession, data_dir: str) -> RecurrentModel:
    """Load the recurrent network saved in ``data_dir``."""
    return RecurrentModel(
        *(read_table(spark, data_dir, name) for name in NETWORK_TABLES)
    )


def score_with_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class probabilities for every raw comment with the saved recurrent network."""
    raw_comments = repartition_if_small(
        read_table(spark, data_dir, "raw_comments"), "seq"
    )
    scored = load_recurrent_model(spark, data_dir).score(raw_comments, "comment_text")
    prob_cols = (
        col("probabilities")[i].alias(f"p_{label}") for i, label in enumerate(LABELS)
    )
    return scored.select("seq", *prob_cols, "sentiment")
