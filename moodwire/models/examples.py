"""Train/test split of the hand-labelled comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodwire.functions.labels import has_valid_label
from moodwire.operators.sizing import repartition_if_small
from moodwire.sources.tables import read_table
from moodwire.stores.batches import save_table

HELD_OUT_FOLD = 0


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hand-labelled comments from ``data_dir``."""
    return repartition_if_small(
        read_table(spark, data_dir, "labelled_comments"), "example_id"
    )


def valid_examples(examples: DataFrame) -> DataFrame:
    """Return the examples whose label exactly matches one of the three sentiment labels."""
    return examples.filter(has_valid_label())


def training_examples(examples: DataFrame) -> DataFrame:
    """Return the valid examples outside the held-out fold, including those with a null fold."""
    return valid_examples(examples).filter(~col("fold_no").eqNullSafe(HELD_OUT_FOLD))


def held_out(examples: DataFrame) -> DataFrame:
    """Return the valid examples that are held out for testing."""
    return valid_examples(examples).filter(col("fold_no") == HELD_OUT_FOLD)


def quarantine_invalid_examples(examples: DataFrame, job_dir: str) -> DataFrame:
    """Save the examples with invalid labels for manual correction."""
    return save_table(examples.filter(~has_valid_label()), job_dir, "unusable_examples")
