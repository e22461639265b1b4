"""Sentiment model evaluation: quality metrics, model comparison and label drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from moodwire.functions.labels import LABELS
from moodwire.models import Labeller
from moodwire.models.examples import held_out, read_examples, valid_examples
from moodwire.models.saved import DEPLOYED, NETWORK, ModelChoice, open_model
from moodwire.sources.tables import read_current_comments


def classification_report(examples: DataFrame, model: Labeller) -> DataFrame:
    """Compute per-label precision, recall and F1, and overall accuracy, against the hand labels."""
    scored = model.label(
        examples.withColumnRenamed("sentiment", "hand_label"), "comment_text"
    )
    is_correct = col("hand_label") == col("sentiment")
    per_label = [
        struct(
            lit(label).alias("sentiment"),
            count_if(col("hand_label") == label).alias("actual"),
            count_if(col("sentiment") == label).alias("predicted"),
            count_if(is_correct & (col("sentiment") == label)).alias("correct"),
        )
        for label in LABELS
    ]
    counts = scored.agg(
        array(*per_label).alias("labels"), avg(is_correct.cast("int")).alias("accuracy")
    )
    return counts.select(inline("labels"), "accuracy").select(
        "sentiment",
        "actual",
        "predicted",
        "correct",
        try_divide("correct", "predicted").alias("class_precision"),
        try_divide("correct", "actual").alias("class_recall"),
        try_divide(2 * col("correct"), col("actual") + col("predicted")).alias("f1"),
        "accuracy",
    )


def head_to_head(
    examples: DataFrame, model: Labeller, candidate: Labeller
) -> DataFrame:
    """Compare two models' accuracy per hand label, with the overall result under the null label.

    ``accuracy_gain`` is the candidate's accuracy minus the model's. ``z_score`` is McNemar's
    statistic, computed from the examples that only one of them classifies correctly; an absolute
    value above about 2 indicates a statistically significant difference.
    """
    results = examples.withColumnRenamed("sentiment", "hand_label")
    for name, labeller in {"model_right": model, "candidate_right": candidate}.items():
        labelled = labeller.label(results, "comment_text")
        results = labelled.withColumn(name, col("sentiment") == col("hand_label"))
    losses = count_if(col("model_right") & ~col("candidate_right"))
    wins = count_if(col("candidate_right") & ~col("model_right"))
    return (
        results.rollup("hand_label")
        .agg(
            count("*").alias("examples"),
            count_if(col("model_right") & col("candidate_right")).alias("both_right"),
            losses.alias("only_model_right"),
            wins.alias("only_candidate_right"),
            ((wins - losses) / count("*")).alias("accuracy_gain"),
            try_divide(wins - losses, sqrt(wins + losses)).alias("z_score"),
        )
        .withColumnRenamed("hand_label", "sentiment")
    )


def label_changes(comments: DataFrame, model: Labeller) -> DataFrame:
    """Count comments by topic, stored label and newly predicted label."""
    stored = comments.withColumnRenamed("sentiment", "stored_sentiment")
    relabelled = model.label(stored, "user_comment")
    topic_total = F.sum("comments").over(Window.partitionBy("topic"))
    return (
        relabelled.groupBy(
            "topic", "stored_sentiment", col("sentiment").alias("new_sentiment")
        )
        .agg(count("*").alias("comments"))
        .withColumn("topic_share", col("comments") / topic_total)
    )


def evaluate_model(
    spark: SparkSession, data_dir: str, model: ModelChoice = DEPLOYED
) -> DataFrame:
    """Evaluate a model against hand labels: precision, recall and F1 per class."""
    examples = valid_examples(read_examples(spark, data_dir))
    return classification_report(examples, open_model(spark, data_dir, model))


def compare_models(
    spark: SparkSession,
    data_dir: str,
    model: ModelChoice = DEPLOYED,
    candidate: ModelChoice = NETWORK,
) -> DataFrame:
    """Test whether a candidate significantly outperforms the current model on held-out comments."""
    models = (open_model(spark, data_dir, name) for name in (model, candidate))
    return head_to_head(held_out(read_examples(spark, data_dir)), *models)


def relabel_drift(
    spark: SparkSession, data_dir: str, model: ModelChoice = DEPLOYED
) -> DataFrame:
    """Preview how a model would change each topic's stored labels, before running a replay."""
    return label_changes(
        read_current_comments(spark, data_dir), open_model(spark, data_dir, model)
    )
