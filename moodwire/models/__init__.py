"""Training, scoring and evaluation of the text models."""

from typing import Protocol

from pyspark.sql import DataFrame


class Labeller(Protocol):
    """The sentiment model interface that jobs use; any object with this method can be plugged in."""

    def label(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return ``df`` with ``sentiment`` predicted from ``text_col``."""
