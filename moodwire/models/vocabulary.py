"""Vocabulary and input encoding shared by training and inference."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    row_number,
    try_divide,
)

from moodwire.functions.text import words
from moodwire.functions.time import utc_day
from moodwire.models.examples import read_examples
from moodwire.operators.columns import with_expensive_column
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.sizing import repartition_if_small
from moodwire.sources.tables import read_current_comments, read_table
from moodwire.stores.batches import save_table
from moodwire.workspace import resolve_job_dir

# Model input is a text's last 100 in-vocabulary token ids, left-padded to that length.
INPUT_LENGTH = 100
PADDING_ID = 0

VOCABULARY_SIZE = 5000


class Tokenizer:
    """Maps texts to the ids of a ``(word, token_id)`` table, dropping out-of-vocabulary words."""

    def __init__(self, vocabulary: DataFrame):
        self._lexicon = Lexicon(
            vocabulary.withColumn("vector", array("token_id")), width=1
        )

    @classmethod
    def numbering(cls, spark: SparkSession, vocabulary: pa.ChunkedArray) -> "Tokenizer":
        """Create a tokenizer that uses each word's zero-based position as its id."""
        indexed = pa.table({"word": vocabulary, "token_id": np.arange(len(vocabulary))})
        return cls(spark.createDataFrame(indexed))

    def known_ids(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the ids of all in-vocabulary words in ``text_col``, in order."""
        return self._lexicon.apply(df, text_col, lambda ids: ids, output_col)

    def encode(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the ``known_words`` count and the padded model input ``token_ids``."""
        padding = array_repeat(
            lit(PADDING_ID).cast("bigint"), INPUT_LENGTH - F.size("_ids")
        )
        padded = F.slice(concat(padding, "_ids"), -INPUT_LENGTH, INPUT_LENGTH)
        encoded = self.known_ids(df, text_col, "_ids")
        columns = {"known_words": F.size("_ids"), "token_ids": padded}
        return encoded.withColumns(columns).drop("_ids")


def most_frequent_words(
    df: DataFrame, text_col: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``size`` most frequent words, with ids starting at 1.

    Each task keeps only its local top ``size`` words.
    """
    order_by = [desc("occurrences"), "word"]
    tokenized = with_expensive_column(df, "words", words(text_col))
    # Emit all of a text's words for term frequency, then its distinct words for document frequency.
    exploded = tokenized.select(
        F.size("words").alias("length"),
        posexplode(concat("words", array_distinct("words"))).alias("place", "word"),
    )
    is_occurrence = col("place") < col("length")
    token_id = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return (
        exploded.groupBy("word")
        .agg(
            count_if(is_occurrence).alias("occurrences"),
            count_if(~is_occurrence).alias("examples"),
        )
        .orderBy(*order_by)
        .limit(size)
        .select("word", token_id.alias("token_id"), "occurrences", "examples")
    )


def daily_coverage(comments: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute out-of-vocabulary and truncation statistics per UTC day.

    ``blind_comments`` counts comments with no in-vocabulary words. ``cut_comments`` counts those
    truncated because their in-vocabulary words exceed the model's input length.
    """
    num_known_words = F.size("known_ids")
    total_words = F.sum(F.size(words("user_comment")))
    unknown_words = total_words - F.sum(num_known_words)
    return (
        tokenizer.known_ids(comments, "user_comment", "known_ids")
        .groupBy(utc_day("created_at").alias("seen_day"))
        .agg(
            count("*").alias("comments"),
            total_words.alias("words"),
            unknown_words.alias("unknown_words"),
            try_divide(unknown_words, total_words).alias("unknown_share"),
            count_if(num_known_words == 0).alias("blind_comments"),
            count_if(num_known_words > INPUT_LENGTH).alias("cut_comments"),
        )
    )


def load_tokenizer(spark: SparkSession, data_dir: str) -> Tokenizer:
    """Load the tokenizer used by the models saved in ``data_dir``."""
    return Tokenizer(read_table(spark, data_dir, "tokenizer_words"))


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each raw comment as a model input of 100 token ids."""
    raw_comments = repartition_if_small(
        read_table(spark, data_dir, "raw_comments"), "seq"
    )
    encoded = load_tokenizer(spark, data_dir).encode(raw_comments, "comment_text")
    return encoded.select("seq", "known_words", "token_ids")


def fit_vocabulary(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Build and save a vocabulary from the hand-labelled comments, most frequent words first."""
    examples = read_examples(spark, data_dir)
    vocabulary = most_frequent_words(examples, "comment_text", size)
    return save_table(vocabulary, resolve_job_dir(spark, job_dir), "vocabulary")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily out-of-vocabulary rate to help decide when to retrain."""
    comments = read_current_comments(spark, data_dir)
    return daily_coverage(comments, load_tokenizer(spark, data_dir))
