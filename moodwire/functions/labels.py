"""Constants and column expressions for sentiment labels and the unknown topic."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    lit,
    transform,
)

# Model class order, also used to break ties.
LABELS = ("negative", "neutral", "positive")

# Display order for reports and charts.
DISPLAY_LABELS = ("positive", "negative", "neutral")
LABEL_COUNTS = tuple(f"{label}_count" for label in DISPLAY_LABELS)

UNKNOWN_TOPIC = "unknown"


def has_valid_label() -> Column:
    """Check whether ``sentiment`` exactly matches one of the three labels. Never returns null."""
    return col("sentiment").isNotNull() & col("sentiment").isin(*LABELS)


def has_known_topic() -> Column:
    """Check that ``topic`` is not null, empty or ``UNKNOWN_TOPIC``. Never returns null."""
    return col("topic").isNotNull() & ~col("topic").isin("", UNKNOWN_TOPIC)


def class_index(label_col: str) -> Column:
    """Map a label column to its zero-based model class index."""
    return (array_position(lit(list(LABELS)), col(label_col)) - 1).cast("int")


def best_label(
    scores: Column, labels: Sequence[str] = LABELS, slack: float = 0
) -> Column:
    """Return the first label whose score is within ``slack`` of the maximum."""
    threshold = array_max(scores) - slack
    position = array_position(transform(scores, lambda score: score >= threshold), True)
    return element_at(lit(list(labels)), position.cast("int"))
