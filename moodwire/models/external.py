"""Labelling with a model from another framework, such as Keras or ONNX."""

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodwire.functions.labels import best_label
from moodwire.models.vocabulary import INPUT_LENGTH, Tokenizer
from moodwire.schemas import FLOAT_ARRAY

Predict = Callable[[np.ndarray], np.ndarray]


class ExternalModel:
    """Wraps a function that maps token ids of shape (n, 100) to class scores of shape (n, 3).

    ``make_predict_fn`` returns that function and is called once in each Python worker.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        make_predict_fn: Callable[[], Predict],
        batch_size: int = 1024,
    ):
        self._tokenizer = tokenizer
        self._predict = predict_batch_udf(
            make_predict_fn,
            return_type=FLOAT_ARRAY,
            batch_size=batch_size,
            input_tensor_shapes=[[INPUT_LENGTH]],
        )

    def label(self, df: DataFrame, text_col: str) -> DataFrame:
        """Predict ``sentiment`` from ``text_col``, treating null text as empty."""
        return (
            self._tokenizer.encode(df, text_col)
            .withColumn("_scores", self._predict("token_ids"))
            .withColumn("sentiment", best_label(col("_scores")))
            .drop("known_words", "token_ids", "_scores")
        )
