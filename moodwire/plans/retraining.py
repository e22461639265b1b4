"""Retrain the sentiment model on hand-labelled comments and relabel the master table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from moodwire.models.bayes import BayesModel, train_and_save
from moodwire.models.examples import held_out
from moodwire.sources.tables import read_current_comments, read_table
from moodwire.stores.batches import save_table
from moodwire.workspace import resolve_job_dir, run_concurrently

log = logging.getLogger(__name__)


def retrain_and_relabel(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Retrain and save the model, evaluate the saved copy, and write a relabelled master table."""
    home = resolve_job_dir(spark, home)
    examples_df = read_table(spark, data_dir, "labelled_comments")
    model = BayesModel(train_and_save(examples_df, home))

    predictions_df = model.label(
        held_out(examples_df), "comment_text", into="predicted"
    )
    comments_df = model.label(read_current_comments(spark, data_dir), "user_comment")
    holdout_df, relabelled_df = run_concurrently(
        spark,
        lambda: save_table(predictions_df, home, "held_out_predictions"),
        lambda: save_table(comments_df, home, "relabelled_master"),
    )
    is_correct = col("predicted") == col("sentiment")
    holdout_count, accuracy = holdout_df.agg(
        count("*"), avg(is_correct.cast("int"))
    ).first()
    log.info("accuracy on %d held-out examples: %s", holdout_count, accuracy)

    master_predictions_df = relabelled_df.select(
        lit("master").alias("origin"), "id", col("sentiment").alias("predicted")
    )
    holdout_predictions_df = holdout_df.select(
        lit("holdout").alias("origin"),
        col("example_id").cast("string").alias("id"),
        "predicted",
    )
    return master_predictions_df.unionByName(holdout_predictions_df)
