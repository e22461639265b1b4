"""Topic prediction from comment text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodwire.functions.labels import has_known_topic
from moodwire.functions.time import HOUR, elapsed_micros
from moodwire.models.bayes import BayesModel, fit_bayes
from moodwire.models.sparse_bayes import predict_sparse
from moodwire.sources.tables import read_current_comments
from moodwire.workspace import checkpoint_dataframe


def suggest_topics(
    comments: DataFrame, holdout_micros: int = 72 * HOUR, dense_up_to: int = 64
) -> DataFrame:
    """Train on older comments with a known topic, and predict a topic for all other comments.

    The most recent comments are held out so that their stored topics can validate the predictions.
    With more than ``dense_up_to`` topics, the same model uses sparse counts instead of vectors.
    """
    comments = checkpoint_dataframe(
        comments.select("id", "topic", "user_comment", "created_at")
    )
    age = elapsed_micros("created_at", comments.agg(F.max("created_at")).scalar())
    flagged = comments.withColumn(
        "trains", (has_known_topic() & (age > holdout_micros)).eqNullSafe(True)
    )
    train_df = flagged.filter("trains")
    inference_df = flagged.filter(~col("trains"))
    if train_df.select("topic").distinct().count() <= dense_up_to:
        model = BayesModel(fit_bayes(train_df, "user_comment", "topic"))
        predictions = model.label(inference_df, "user_comment", "suggested_topic")
        return predictions.select("id", "topic", "suggested_topic")
    predictions = predict_sparse(
        train_df, inference_df, "user_comment", "topic", keys=["id", "topic"]
    )
    return predictions.withColumnRenamed("label", "suggested_topic")


def infer_unknown_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict topics for comments whose page had none, and for the last three days as a holdout."""
    return suggest_topics(read_current_comments(spark, data_dir))
